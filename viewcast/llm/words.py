"""Split a batch of texts into words on ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from viewcast.llm.arrays import lengths_to_offsets, to_byte_array, to_string_array


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Offsets are byte positions in ``data``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Text i contains words bounds[i]:bounds[i + 1], and word j is vocabulary[codes[j]].
    bounds: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, text_bounds = to_byte_array(texts)
        in_word = ~is_space(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        encoded = to_string_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_bounds)
        codes = encoded.indices.to_numpy()
        return cls(data, text_bounds, starts, ends, bounds, codes, encoded.dictionary)

    def in_characters(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        return offsets - np.searchsorted(continuations, offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes of each string, as an array of shape (2, n)."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, strings.cast(pa.binary()).to_numpy(False))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()
