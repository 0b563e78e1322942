from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    generate_text,
    make_documents_from_rows,
    tokenizer_path,
)
from tests.support import LARGE_DATA_CONF, configured, read_rows
from viewcast.llm import token_store
from viewcast.llm.perfect_hash import PerfectHash
from viewcast.llm.queries import token_store_digests
from viewcast.llm.token_files import TokenReader
from viewcast.llm.token_store import (
    StoreSettings,
    fetch_tokens,
    read_stored_keys,
    write_tokens,
)
from viewcast.llm.words import string_hashes
from viewcast.small_tables import create_small_dataframe


def expected_rows(texts: dict, end_id: int = 1) -> dict:
    """Return the expected start offset, token count and serialized token IDs for each key."""
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = {}
    offset = 0
    for key in sorted(texts):
        token_ids = [
            *tokenizer.encode(texts[key] or "", add_special_tokens=False).ids,
            end_id,
        ]
        rows[key] = (offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        offset += len(token_ids)
    return rows


def fetched_rows(keys_df, root) -> dict:
    return {
        key: tuple(row[1:])
        for key, row in collect_by_id(fetch_tokens(keys_df, str(root))).items()
    }


@pytest.mark.parametrize("n_keys", [0, 1, 2, 63, 100_000])
def test_perfect_hash_is_minimal_and_compact(n_keys):
    keys = string_hashes(pa.array(map(str, range(n_keys)), pa.string()))
    serialized = PerfectHash.of(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(n_keys))
    assert 8 * len(serialized) < 3.5 * n_keys + 1000


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(string_hashes(pa.array(["a", "b", "a"])))


@pytest.mark.parametrize("config", [{}, LARGE_DATA_CONF])
def test_round_trip_across_multiple_shards(spark, tmp_path, config):
    texts = [
        *EDGE_CASE_TEXTS,
        "long text, " * 250_000,
        *(generate_text(n, n) for n in range(120)),
    ]
    texts = {7 * i - 40: text for i, text in enumerate(texts)}
    settings = StoreSettings(shard_tokens=500, keys_per_part=10)
    expected = expected_rows(texts)
    with configured(spark, config):
        write_tokens(
            make_documents_from_rows(spark, texts.items()),
            str(tmp_path),
            settings=settings,
        )
        assert (
            fetched_rows(read_stored_keys(spark, str(tmp_path)), tmp_path) == expected
        )

    reader = TokenReader(str(tmp_path))
    catalog = spark.read.parquet(reader.catalog).orderBy("key").collect()
    shard_paths = [
        tmp_path / f"shards/{s:016x}.bin"
        for s in dict.fromkeys(r.shard for r in catalog)
    ]
    payload = np.concatenate([np.fromfile(path, "<u2") for path in shard_paths]).astype(
        "<u4"
    )
    assert len(shard_paths) > 1
    assert payload.tobytes() == b"".join(
        token_bytes for _, _, token_bytes in expected.values()
    )

    for key in range(-50, 1000):
        token_ids = reader.get(key)
        assert (token_ids is not None) == (key in texts)
        assert (
            token_ids is None or token_ids.astype("<u4").tobytes() == expected[key][2]
        )


def test_handles_null_duplicate_and_unknown_keys_and_extra_columns(spark, tmp_path):
    rows = [(None, "nameless"), (1, "same"), (1, "same"), (2, None), (2, "b"), (2, "a")]
    write_tokens(
        support.with_conflicting_columns(make_documents_from_rows(spark, rows)),
        str(tmp_path),
    )
    lookup_df = support.with_conflicting_columns(
        make_documents_from_rows(spark, [*rows, (3, "")])
    )
    assert fetched_rows(lookup_df, tmp_path) == expected_rows({1: "same", 2: "b"})


def test_supports_string_keys_and_token_ids_over_16_bits(spark, tmp_path):
    texts = {"b/é": "second", "a": "first", "": "no name"}
    documents_df = create_small_dataframe(
        spark, texts.items(), "doc_id string, text string"
    )
    write_tokens(documents_df, str(tmp_path), settings=StoreSettings(end_id=70_000))
    assert fetched_rows(documents_df, tmp_path) == expected_rows(texts, 70_000)


def test_empty_input_creates_empty_store(spark, tmp_path):
    write_tokens(make_documents_from_texts(spark, []), str(tmp_path))
    assert read_stored_keys(spark, str(tmp_path)).collect() == []
    assert fetched_rows(make_documents_from_texts(spark, ["any"]), tmp_path) == {}


def test_failed_write_can_be_retried_but_completed_store_is_not_overwritten(
    spark, tmp_path, monkeypatch
):
    documents_df = make_documents_from_texts(spark, ["one", "two"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(token_store, "_write_index", lambda *_: 1 / 0)
        write_tokens(
            make_documents_from_texts(spark, ["other", "texts", "before"]),
            str(tmp_path),
        )
    with pytest.raises(FileNotFoundError):
        TokenReader(str(tmp_path))
    write_tokens(documents_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_tokens(documents_df, str(tmp_path))
    keys_df = read_stored_keys(spark, str(tmp_path))
    assert fetched_rows(keys_df, tmp_path) == expected_rows({0: "one", 1: "two"})


def test_write_preserves_existing_files(spark, tmp_path):
    unrelated_file = tmp_path / "catalog" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("mine")
    write_tokens(make_documents_from_texts(spark, ["one"]), str(tmp_path))
    assert unrelated_file.read_text() == "mine"
    assert fetched_rows(
        read_stored_keys(spark, str(tmp_path)), tmp_path
    ) == expected_rows({0: "one"})


def test_query_matches_tokenizers_library(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    expected = [
        (key, *row[:2], zlib.crc32(row[2])) for key, row in expected_rows(texts).items()
    ]
    assert sorted(token_store_digests(spark, small_dir).collect()) == expected
