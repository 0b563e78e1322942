"""Compute digests of fixed-size sliding windows over the words of a text.

A window's anchor is the minimum hash of its short n-grams, so identical windows have the same
anchor regardless of position (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for
Document Fingerprinting", 2003). Adjacent windows usually share an anchor and form one segment.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewcast.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    offsets_to_row_indices,
    ranges,
    row_sums,
    run_offsets,
    run_start_mask,
    mix64,
    to_struct_array,
)
from viewcast.llm.words import Words, string_hashes

# Shorter n-grams give fewer segments but more anchor collisions. Results are unaffected.
_ANCHOR_WORDS = 8


def cut_segments(texts: pa.Array, size: int) -> pa.ListArray:
    """Split each text into segments. Each segment's span includes its trailing whitespace."""
    words = Words.of(texts)
    hashes, (rows, first_words) = word_hashes(words), _window_starts(words, size)
    ngram_size = min(_ANCHOR_WORDS, size)
    ngram_hashes = _sliding_reduce(hashes[0], ngram_size, _combine_hashes)
    anchors = _sliding_reduce(ngram_hashes, size - ngram_size + 1, np.minimum)[
        first_words
    ]
    is_segment_start = run_start_mask(rows, anchors)
    # A window that starts with its anchor ends a segment, so no segment has duplicate windows.
    is_segment_start[1:] |= (ngram_hashes[first_words] == anchors)[:-1]
    bounds = run_offsets(is_segment_start)
    digests = [
        row_sums(mix64(_sliding_reduce(h, size, _combine_hashes)[first_words]), bounds)
        for h in hashes
    ]
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    starts, ends = _to_char_offsets(
        words, rows[first_idx], first_words[first_idx], first_words[last_idx] + size
    )
    anchors = anchors[first_idx].view(np.int64)
    return _to_list_array(
        len(texts), rows[first_idx], digests, starts, ends, anchor=anchors
    )


def cut_windows(documents: pa.StructArray, size: int) -> pa.ListArray:
    """Return the windows of each ``text`` that lie within one of its sorted, disjoint ``spans``."""
    span_texts = [
        row["text"][span["start"] : span["end"]]
        for row in documents.to_pylist()
        for span in row["spans"]
    ]
    words = Words.of(pa.array(span_texts, pa.string()))
    spans = documents.field("spans")
    span_indices, first_words = _window_starts(words, size)
    digests = [
        _sliding_reduce(hashes, size, _combine_hashes)[first_words]
        for hashes in word_hashes(words)
    ]
    starts, ends = _to_char_offsets(
        words, span_indices, first_words, first_words + size
    )
    rows = offsets_to_row_indices(
        lengths_to_offsets(pc.list_value_length(spans).to_numpy())
    )[span_indices]
    span_starts = spans.flatten().field("start").to_numpy()[span_indices]
    return _to_list_array(
        len(documents), rows, digests, span_starts + starts, span_starts + ends
    )


def word_hashes(words: Words) -> list[np.ndarray]:
    """Return two independent hashes of each word after NFKC normalisation and lowercasing."""
    normalised = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC"))
    return [hashes[words.codes] for hashes in string_hashes(normalised)]


def flag_repeated_digests(
    digest_a: np.ndarray, digest_b: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return a mask of the digests that already occurred earlier in the same row."""
    order = np.lexsort((digest_b, digest_a))
    is_repeat = np.empty(len(rows), bool)
    is_repeat[order] = ~run_start_mask(digest_a[order], digest_b[order], rows[order])
    return is_repeat


def _window_starts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of each window."""
    counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
    return offsets_to_row_indices(lengths_to_offsets(counts)), ranges(
        words.bounds[:-1], counts
    )


def _sliding_reduce(
    values: np.ndarray,
    size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``size`` values by doubling. The two halves may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left) + right


def _to_char_offsets(
    words: Words, rows: np.ndarray, first_words: np.ndarray, end_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word ranges to code point offsets within each text, including trailing whitespace."""
    ends = np.minimum(
        np.append(words.starts, len(words.data))[end_words], words.text_bounds[rows + 1]
    )
    byte_offsets = np.stack([words.text_bounds[rows], words.starts[first_words], ends])
    text_starts, starts, ends = words.in_characters(byte_offsets)
    return starts - text_starts, ends - text_starts


def _to_list_array(
    n_rows: int,
    rows: np.ndarray,
    digests: list[np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.ListArray:
    structs = to_struct_array(
        digest_a=digests[0].view(np.int64),
        digest_b=digests[1].view(np.int64),
        start=starts.astype(np.int32),
        end=ends.astype(np.int32),
        seen_above=flag_repeated_digests(*digests, rows),
        **extra_fields,
    )
    return to_list_array(structs, np.searchsorted(rows, np.arange(n_rows + 1)))
