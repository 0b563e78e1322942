"""Cache token ids by word so that a worker avoids re-tokenizing repeated words."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewcast.llm.arrays import to_byte_array, to_list_array, to_string_array
from viewcast.llm.words import is_space

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_CACHE_BYTES = 48 * 1024 * 1024
_WORDS_PER_BATCH = 4096
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
# Covers every kind of boundary at which texts are split.
_PROBE_TEXT = "It's  one\tprobe,\n\n 12,345.6 words:é (don't) split_it!? \r\nEnd. "


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


class WordCache:
    """Produces the same ids as ``encode`` on whole texts, but calls it only on uncached words.

    Texts are split before whitespace and before punctuation that follows a word, as word-level
    and byte-level tokenizers do. Falls back to whole texts for tokenizers that split differently.
    """

    def __init__(
        self, definition: str, encode: Callable[[list[str]], Sequence[list[int]]]
    ) -> None:
        self._encode = encode
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int32)
        added_tokens = json.loads(definition).get("added_tokens", [])
        reserved_chars = set("".join(token["content"] for token in added_tokens))
        self._cuts_before = np.isin(
            np.arange(256), [*map(ord, set(string.punctuation) - reserved_chars)]
        )
        self._by_word = reserved_chars.isdisjoint(string.whitespace) and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        self._by_word &= self.encode(pa.array([_PROBE_TEXT])).to_pylist() == list(
            encode([_PROBE_TEXT])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_bounds = to_byte_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = self._word_ends(data)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_string_array(data, word_bounds).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        first_words = np.searchsorted(word_bounds, text_bounds)
        return to_list_array(ids.values, ids.offsets.to_numpy()[first_words])

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of whether to split after each byte, excluding the last."""
        spaces = is_space(data)
        # Non-ASCII whitespace starts with 0xC2 or 0xE1-0xE3, and whitespace runs must not be split.
        maybe_space = spaces.copy()
        maybe_space[1:] |= data[:-1] == 0xC2
        maybe_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
        before_punctuation = _IS_ALPHANUMERIC.take(data[:-1]) & self._cuts_before.take(
            data[1:]
        )
        return (spaces[1:] & ~maybe_space[:-1]) | before_punctuation

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        self._make_room()
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        slots = np.full(len(words), -1)
        slots[word_indices[hits]] = hits
        self._uses[hits] += 1
        misses = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(misses))
        encoded = [
            pa.array(
                self._encode(misses[start : start + _WORDS_PER_BATCH].to_pylist()),
                _TOKEN_IDS_TYPE,
            )
            for start in range(0, len(misses), _WORDS_PER_BATCH)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._uses = np.append(self._uses, np.zeros(len(misses), np.int32))
        return self._ids.take(slots)

    def _make_room(self) -> None:
        """Evict words with no hits and halve the other hit counts until the cache fits."""
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            has_hits = self._uses > 0
            self._words, self._ids = self._words.filter(has_hits), self._ids.filter(
                has_hits
            )
            self._uses = self._uses[has_hits] // 2
