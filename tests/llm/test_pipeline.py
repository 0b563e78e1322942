"""Tests for the corpus pipeline. All documents, low-quality text and credentials are synthetic."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    tokenizer_path,
)
from viewcast.llm.secret_scan import MASK
from viewcast.llm.tables import SCHEMAS
from viewcast.small_tables import create_small_dataframe
from viewcast.sources.tables import schema_to_ddl

BENCHMARK_ITEM = generate_text(30, "item")
GOOD_DOCS = {n: generate_text(100 + n, n) for n in range(60)}
LOW_QUALITY_DOCS = {
    n: generate_text(100, n).upper().replace(" ", "!!! ") for n in range(100, 130)
}
DUPLICATE_DOCS = {200: GOOD_DOCS[1], 201: GOOD_DOCS[2] + " One more."}
CONTAMINATED_DOCS = {
    300: f"{generate_text(60, 'before')} {BENCHMARK_ITEM} {generate_text(60, 'after')}"
}
DOCS_WITH_SECRETS = {
    400: f"{generate_text(120, 'secret')} password=hunter22 {generate_text(20, 'rest')}"
}


def make_corpus_df(spark, table_name, rows):
    return create_small_dataframe(spark, rows, schema_to_ddl(SCHEMAS[table_name]))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        GOOD_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | DOCS_WITH_SECRETS
    )
    tables = {
        "documents": [
            (doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()
        ],
        "labels": [
            (doc_id, int(doc_id in GOOD_DOCS))
            for doc_id in GOOD_DOCS | LOW_QUALITY_DOCS
        ],
        "benchmark": [(0, BENCHMARK_ITEM)],
    }
    for table_name, rows in tables.items():
        make_corpus_df(spark, table_name, rows).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


def test_pipeline_applies_each_stage_and_keeps_clean_documents(
    spark, corpus_dir, tmp_path
):
    result = collect_by_id(corpus_pipeline.run(spark, corpus_dir, str(tmp_path)))
    masked_docs = GOOD_DOCS | {
        400: DOCS_WITH_SECRETS[400].replace("password=hunter22", MASK)
    }
    expected = [
        GOOD_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | DOCS_WITH_SECRETS,
        GOOD_DOCS | CONTAMINATED_DOCS | DOCS_WITH_SECRETS,
        GOOD_DOCS | DOCS_WITH_SECRETS,
        masked_docs,
    ]
    for (name, _), texts in zip(corpus_pipeline.STAGES, expected):
        stage_df = spark.read.parquet(str(tmp_path / name))
        assert dict(stage_df.dtypes) == SCHEMAS["documents"]
        assert collect_by_id(stage_df) == {
            n: (n, text, "xx", "web", len(text)) for n, text in texts.items()
        }
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected_token_ids = {
        doc_id: tokenizer.encode(text).ids for doc_id, text in masked_docs.items()
    }
    assert {doc_id: row.ids for doc_id, row in result.items()} == expected_token_ids
    assert all(row.decoded == tokenizer.decode(row.ids) for row in result.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_extra_columns_and_empty_input(
    spark, corpus_dir, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, GOOD_DOCS[0]),
        (50, GOOD_DOCS[1]),
        (50, GOOD_DOCS[1]),
    ]
    rows.append((51, generate_text(100_000, "long")))
    documents = make_corpus_df(
        spark, "documents", [(*row, None, None, None) for row in rows]
    )
    result = stage(spark, support.with_conflicting_columns(documents), corpus_dir)
    doc_ids = [row.doc_id for row in result.collect()]
    assert [doc_ids.count(doc_id) for doc_id in (None, 50, 51)] == [
        1,
        1 + (name != "near_duplicates"),
        1,
    ]
    assert name == "quality_classifier" or set(range(len(EDGE_CASE_TEXTS))) <= set(
        doc_ids
    )
    assert name == "bpe_encoding" or result.columns == documents.columns
    empty_df = stage(spark, make_corpus_df(spark, "documents", []), corpus_dir)
    assert (empty_df.columns, empty_df.collect()) == (result.columns, [])
