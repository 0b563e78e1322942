"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizer's JSON file."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce
from tokenizers import Tokenizer

from viewcast.functions.names import column_named
from viewcast.llm.arrays import lengths_to_offsets, to_list_array, to_struct_array
from viewcast.llm.frames import clean_text_column, with_struct_fields
from viewcast.llm.kernels import apply_kernel
from viewcast.llm.word_cache import WordCache, read_tokenizer

_TOMBSTONE = -1


def encode(
    documents: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Tokenize each text into an ``ids`` column, replacing any existing column of that name.

    Special tokens are not added, but any that appear in the text map to their ids. Rows are encoded
    independently without a shuffle: duplicate rows get the same ids, and empty input stays empty.
    Null or empty text yields no ids, and long text is never truncated. Other columns pass through.
    """
    text = clean_text_column(text_column)
    return documents.withColumn(
        "ids", _apply_codec(documents, tokenizer_path, Codec.encode, text, "array<int>")
    )


def decode(
    df: DataFrame, tokenizer_path: str | None = None, ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, replacing any existing column of that name.

    A byte-level decoder restores the text. Without a decoder, tokens are joined with spaces.
    Special tokens are kept. Null and unknown ids are skipped; no ids yields an empty string.
    """
    ids = coalesce(column_named(ids_column).cast("array<bigint>"), array())
    return df.withColumn(
        "decoded", _apply_codec(df, tokenizer_path, Codec.decode, ids, "string")
    )


def round_trip(
    documents: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single pass through the Python worker."""
    schema = "ids array<int>, decoded string"
    text = clean_text_column(text_column)
    return with_struct_fields(
        documents,
        _apply_codec(documents, tokenizer_path, Codec.round_trip, text, schema),
    )


def _apply_codec(
    df: DataFrame,
    path: str | None,
    method: Callable[..., pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    spark = df.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer(path))
    return apply_kernel(
        spark,
        lambda batch: method(_get_codec(definition.value), batch),
        column,
        return_type,
    )


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    return Codec(definition)


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply merges, given as pair -> (rank, result): lowest rank first, then leftmost.

    Symbols are stored in a doubly linked list and candidate merges in a heap. A merge leaves stale
    heap entries for its neighbours, which are skipped when popped. Runs in O(n log n).
    """
    # A single sentinel terminates both ends of the list, since index -1 also points to it.
    symbols = [*symbols, _TOMBSTONE]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    candidates = enumerate(map(merges.get, zip(symbols, symbols[1:])))
    heap = [(merge[0], position) for position, merge in candidates if merge]
    heapq.heapify(heap)
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        merge = merges.get((symbols[left], symbols[right]))
        if merge is None or merge[0] != rank:
            continue
        symbols[left], symbols[right] = merge[1], _TOMBSTONE
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        if merge := merges.get((symbols[prev_index[left]], symbols[left])):
            heapq.heappush(heap, (merge[0], prev_index[left]))
        if merge := merges.get((symbols[left], symbols[next_index[left]])):
            heapq.heappush(heap, (merge[0], left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class Codec:
    """Per-worker BPE encoder and decoder for a single tokenizer.

    Normalisation and pre-tokenization follow the file's config and are delegated to ``tokenizers``
    so that its Unicode tables apply. It is given no vocabulary: merging and decoding happen here.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        added_tokens = config["added_tokens"]
        _validate_bpe_config(model, decoder, added_tokens)
        vocab = self._ids = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._word_end = model.get("end_of_word_suffix") or ""
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        stripped_config = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(stripped_config))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._byte_level = decoder == "ByteLevel"
        self._strings = _strings_by_id({**vocab, **self._added}, self._byte_level)
        self._cache = WordCache(
            definition, lambda texts: list(map(self.encode_text, texts))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._strings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._strings)))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            offsets = lengths_to_offsets(is_known)[offsets]
        if not self._byte_level:
            return pc.binary_join(to_list_array(tokens, offsets), b" ").cast(
                pa.string()
            )
        joined = pc.binary_join(to_list_array(tokens, offsets), b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))

    def encode_text(self, text: str) -> list[int]:
        ids: list[int] = []
        for segment in self._added_pattern.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
                continue
            for word in self._split(segment):
                symbols = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
                ids += merge_symbols(
                    [s for s in symbols if s is not None], self._merges
                )
        return ids

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None or not text:
            return [text] if text else []
        return [word for word, _ in self._splitter.pre_tokenize_str(text) if word]


def _validate_bpe_config(
    model: dict, decoder: str | None, added_tokens: list[dict]
) -> None:
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    unsupported += [
        option
        for option in ("lstrip", "rstrip", "single_word")
        if any(t[option] for t in added_tokens)
    ]
    if model.get("type", "BPE") != "BPE":
        unsupported.append(f"model {model['type']}")
    if decoder not in (None, "ByteLevel"):
        unsupported.append(f"decoder {decoder}")
    if unsupported:
        raise ValueError(
            f"the tokenizer uses what is not supported: {', '.join(unsupported)}"
        )


def _strings_by_id(vocab: Mapping[str, int], byte_level: bool) -> pa.Array:
    """Return each token's bytes, indexed by token id.

    Byte-level vocabularies represent unprintable bytes as code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = np.setdiff1d(np.arange(256), printable).tolist()
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(0x100 + index): byte for index, byte in enumerate(unprintable)}
    tokens: list[bytes | None] = [None] * (max(vocab.values(), default=-1) + 1)
    for token, token_id in vocab.items():
        is_byte_encoded = byte_level and all(
            character in char_to_byte for character in token
        )
        tokens[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_encoded else token.encode()
        )
    return pa.array(tokens, pa.binary())
