"""Feature extraction that represents a text as a bag of passages with features in [0, 1]."""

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

PASSAGE_WORDS = 64

# One bin per ASCII character, plus one for all other bytes.
_BYTE_BINS = 129
_WORD_BINS = 64
_LENGTH_BINS = 16
_N_METRICS = 6
N_FEATURES = _BYTE_BINS + _WORD_BINS + _LENGTH_BINS + _N_METRICS


class Bags(NamedTuple):
    """One feature row per passage, quantized to steps of 1/255. No bag is empty."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, indices: np.ndarray) -> Bags:
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return Bags(
            self.features[ranges(self.bounds[indices], sizes)],
            lengths_to_offsets(sizes),
        )


def extract_passage_bags(texts: pa.Array) -> Bags:
    """Split texts evenly into passages of at most ``PASSAGE_WORDS`` words and extract features.

    Texts are not truncated. A text without words yields one empty passage.
    """
    words = Words.of(texts)
    n_words = np.diff(words.bounds)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    bag_offsets = lengths_to_offsets(n_passages)
    rows = offsets_to_row_indices(bag_offsets)
    passage_indices = ranges(0, n_passages)
    first_words = (
        words.bounds[rows] + passage_indices * n_words[rows] // n_passages[rows]
    )
    word_offsets = np.append(first_words, len(words.codes))
    first_bytes = np.append(words.starts, 0)[first_words]
    first_bytes[bag_offsets[:-1]] = words.text_bounds[:-1]
    hashes = string_hashes(pc.utf8_lower(words.vocabulary))[0][words.codes]
    byte_bins = np.minimum(words.data, _BYTE_BINS - 1)
    length_bins = np.minimum(words.ends - words.starts, _LENGTH_BINS) - 1
    features = [
        _histograms(byte_bins, np.append(first_bytes, len(words.data)), _BYTE_BINS),
        _histograms((hashes % _WORD_BINS).view(np.int64), word_offsets, _WORD_BINS),
        _histograms(length_bins, word_offsets, _LENGTH_BINS),
        *_repetition_features(hashes, words.bounds, word_offsets),
        np.diff(word_offsets) / PASSAGE_WORDS,
        np.minimum(np.log1p(n_words[rows]) / 10, 1),
    ]
    return Bags(np.rint(255 * np.column_stack(features)).astype(np.uint8), bag_offsets)


def _histograms(values: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the square root of each row's normalized histogram, which upweights rare values."""
    n_rows = len(offsets) - 1
    counts = np.bincount(
        offsets_to_row_indices(offsets) * n_bins + values, minlength=n_rows * n_bins
    )
    return np.sqrt(
        counts.reshape(n_rows, n_bins) / np.maximum(np.diff(offsets), 1)[:, None]
    )


def _repetition_features(
    hashes: np.ndarray, text_offsets: np.ndarray, passage_offsets: np.ndarray
) -> list[np.ndarray]:
    """Return, per passage, the fractions of words that repeat the previous word, recur in the
    passage, end a bigram that recurs in the text, and end a trigram that recurs in the text.
    """
    rows = offsets_to_row_indices(text_offsets)
    has_previous = ~run_start_mask(rows)
    text_unigrams = hashes + mix64(rows)
    bigrams = text_unigrams + mix64(np.roll(text_unigrams, 1)) * has_previous
    trigrams = text_unigrams + mix64(np.roll(bigrams, 1)) * has_previous
    passage_unigrams = hashes + mix64(offsets_to_row_indices(passage_offsets))
    masks = [
        ~run_start_mask(text_unigrams),
        *map(_duplicate_mask, (passage_unigrams, bigrams, trigrams)),
    ]
    return [
        row_sums(mask, passage_offsets) / np.maximum(np.diff(passage_offsets), 1)
        for mask in masks
    ]


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_run_start = run_start_mask(values[order])
    is_duplicate = np.empty(len(values), bool)
    is_duplicate[order] = ~(is_run_start & np.roll(is_run_start, -1))
    return is_duplicate
