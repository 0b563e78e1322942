"""Build shingle sets: the distinct word n-grams of each text after ASCII lowercasing.

A text with fewer than n words yields a single shingle. A text with no words yields an empty set.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    row_sums,
    run_start_mask,
    mix64,
)
from viewcast.llm.words import Words, string_hashes

_PADDING_WORD_ID = -1


class ShingleSets(NamedTuple):
    """One sorted shingle set per text, stored as a ragged array."""

    members: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def digests(self) -> np.ndarray:
        """One digest per set, computed as the sum of its shingle hashes."""
        return row_sums(self.members, self.bounds).view(np.int64)

    def take(self, row_indices: np.ndarray) -> ShingleSets:
        sizes = self.sizes[row_indices]
        return ShingleSets(
            self.members[ranges(self.bounds[row_indices], sizes)],
            lengths_to_offsets(sizes),
        )


class Shingles:
    """Word shingles for a batch of texts."""

    def __init__(self, texts: pa.Array, n_words: int) -> None:
        words = Words.of(pc.ascii_lower(texts))
        word_counts = np.diff(words.bounds)
        padding = np.where(word_counts > 0, np.maximum(n_words - word_counts, 0), 0)
        shingle_counts = np.maximum(word_counts + padding - n_words + 1, 0)
        self._n_words = n_words
        self._vocabulary = words.vocabulary
        self._codes = np.insert(
            words.codes, np.repeat(words.bounds[1:], padding), _PADDING_WORD_ID
        )
        self._starts = ranges(
            lengths_to_offsets(word_counts + padding)[:-1], shingle_counts
        )
        self._bounds = lengths_to_offsets(shingle_counts)

    def hashed(self, n_hashes: int = 1) -> list[ShingleSets]:
        """Return shingle sets for one or two independent 64-bit hashes, stable across batches."""
        return [
            self._hashed(hashes)
            for hashes in string_hashes(self._vocabulary)[:n_hashes]
        ]

    def numbered(self) -> ShingleSets:
        """Return dictionary-encoded shingle sets. Ids are collision-free but local to the batch."""
        windows = self._codes[self._starts[:, None] + np.arange(self._n_words)]
        binary_type = pa.binary(windows.itemsize * self._n_words)
        packed = pa.Array.from_buffers(
            binary_type, len(windows), [None, pa.py_buffer(windows.tobytes())]
        )
        return self._distinct(packed.dictionary_encode().indices.to_numpy().copy())

    def _hashed(self, vocabulary_hashes: np.ndarray) -> ShingleSets:
        word_hashes = np.append(vocabulary_hashes, np.uint64(0))[self._codes]
        hashes = np.zeros(max(len(word_hashes) - self._n_words + 1, 0), np.uint64)
        for offset in range(self._n_words):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> 32
        return self._distinct(mix64(hashes[self._starts]))

    def _distinct(self, values: np.ndarray) -> ShingleSets:
        offsets = self._bounds.tolist()
        for start, end in zip(offsets, offsets[1:]):
            values[start:end].sort()
        is_run_start = run_start_mask(values, offsets_to_row_indices(self._bounds))
        return ShingleSets(
            values[is_run_start],
            lengths_to_offsets(row_sums(is_run_start, self._bounds)),
        )
