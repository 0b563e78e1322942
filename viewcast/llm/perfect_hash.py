"""A minimal perfect hash that maps n distinct keys to slots 0 to n - 1 without storing the keys.

Each level is a bit array. A key sets its bit if it has no collision, and colliding keys move to the
next level; a key's slot is the number of set bits before its own (Limasset et al., "Fast and
Scalable Minimal Perfect Hashing for Massive Key Sets", 2017). This takes about 3.3 bits per key,
and a lookup visits 1.6 levels on average regardless of n.
"""

from __future__ import annotations

import numpy as np

from viewcast.llm.arrays import lengths_to_offsets, mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash:
    """A minimal perfect hash over 128-bit key hashes, passed as two rows of 64-bit integers."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray) -> None:
        self._level_words = level_words
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while keys.shape[1]:
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_bits = 64 * -(-_BITS_PER_KEY * keys.shape[1] // 64)
            bits = _bit_positions(keys, len(levels), n_bits)
            collision_free = np.bincount(bits, minlength=n_bits) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[:, ~collision_free[bits]]
        sizes = np.array([len(level) for level in levels], "<u8")
        return cls(sizes, np.concatenate([np.zeros(0, "<u8"), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(keys.shape[1], -1)
        pending = np.arange(keys.shape[1])
        level_offset = 0
        for level, n_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            bits = _bit_positions(keys[:, pending], level, 64 * n_words)
            word_indices = level_offset + bits // 64
            masks = np.uint64(1) << (bits % 64).astype(np.uint64)
            ranks = self._set_before[word_indices] + np.bitwise_count(
                self._words[word_indices] & (masks - 1)
            )
            is_set = (self._words[word_indices] & masks) != 0
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
        return slots

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: level count, level sizes in words, bit arrays."""
        header = np.array([len(self._level_words)], "<u8")
        return np.concatenate([header, self._level_words, self._words]).tobytes()

    @classmethod
    def from_bytes(cls, content: bytes) -> PerfectHash:
        words = np.frombuffer(content, "<u8")
        data_offset = 1 + int(words[0])
        return cls(words[1:data_offset], words[data_offset:])


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix64(keys[0] + np.uint64(level) * keys[1]) % np.uint64(n_bits)).astype(
        np.int64
    )
