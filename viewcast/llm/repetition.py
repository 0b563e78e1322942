"""Quality rules that flag repetitive text, using metrics from a word-level suffix array."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewcast.llm.arrays import (
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    to_struct_array,
)
from viewcast.llm.frames import clean_text_column, with_struct_fields
from viewcast.llm.kernels import apply_kernel
from viewcast.llm.words import Words

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COMPARISON_BATCH_SIZE = 1 << 20
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " n_repeat_words bigint, n_repeats bigint, covered_chars bigint, longest_repeat bigint"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition thresholds. Lengths are in words, and all limits are inclusive."""

    # Base rules: minimum word count and maximum percentage of words in repeated windows.
    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    # Maximal-repeat rules: limits on character coverage and on the longest repeat.
    min_repeat_words: int = 5
    max_covered_percent: int = 30
    max_repeat_words: int = 200


def evaluate_repetition(
    documents: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    text_column: str = "text",
) -> DataFrame:
    """Compute repetition metrics for each text and flag whether to keep it, without a shuffle.

    Adds these columns, replacing any with the same names:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in a repeated window, including its first occurrence;
    - ``n_repeats``: occurrences of maximal repeats not contained in a longer repeat;
    - ``covered_chars``: word characters in the union of those occurrences;
    - ``longest_repeat``: words in the longest repeated sequence, whose occurrences may overlap;
    - ``base_failed``: whether any base rule fails;
    - ``kept``: whether all rules pass.

    Rows are evaluated independently, so duplicates get identical results and empty input gives
    empty output. Null or empty texts have all-zero metrics and ``kept`` set to false. Long texts
    are not truncated and use memory proportional to their length. Other columns pass through
    unchanged, including nulls.
    """
    kernel = partial(measure, rules=rules)
    metrics = apply_kernel(
        documents.sparkSession, kernel, clean_text_column(text_column), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_percent * n_words
    )
    is_repetitive = (col("longest_repeat") > rules.max_repeat_words) | (
        100 * col("covered_chars") > rules.max_covered_percent * col("word_chars")
    )
    flag_columns = {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    return with_struct_fields(documents, metrics).withColumns(flag_columns)


def measure(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    words = Words.of(texts)
    word_lengths = words.in_characters(words.ends) - words.in_characters(words.starts)
    depths = repeat_depths(words)
    # A repeat that is a suffix of the previous one extends to the left, so it is not maximal.
    is_maximal = depths >= np.append(0, depths[:-1])
    is_repeat_start = is_maximal & (depths >= rules.min_repeat_words)
    in_repeated_window = _union_of_spans(
        is_maximal & (depths >= rules.window_words), depths
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, offsets_to_row_indices(words.bounds), depths)
    duplicate_line_counts = map(
        _count_duplicate_lines, texts.cast(pa.binary()).to_pylist()
    )
    return to_struct_array(
        n_words=np.diff(words.bounds),
        word_chars=row_sums(word_lengths, words.bounds),
        n_symbols=row_sums(_IS_SYMBOL[words.data], words.text_bounds),
        n_dup_lines=np.fromiter(duplicate_line_counts, np.int64),
        n_repeat_words=row_sums(in_repeated_window, words.bounds),
        n_repeats=row_sums(is_repeat_start, words.bounds),
        covered_chars=row_sums(
            word_lengths * _union_of_spans(is_repeat_start, depths), words.bounds
        ),
        longest_repeat=longest_repeat,
    )


def repeat_depths(words: Words) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that repeats in its text.

    This is the depth of the innermost longest-common-prefix (LCP) interval containing the word's
    suffix. The batch shares one suffix array, with separate symbols and a sentinel for each text.
    """
    alphabet_size = len(words.vocabulary) + 1
    sentinels = np.arange(len(words.bounds) - 1) * alphabet_size
    symbols = offsets_to_row_indices(words.bounds) * alphabet_size + words.codes + 1
    symbols = np.insert(symbols, words.bounds[1:], sentinels)
    suffixes = suffix_array(symbols)
    lcp = lcp_array(symbols, suffixes)
    depths = np.empty(len(symbols), np.int64)
    depths[suffixes] = np.maximum(lcp, np.append(lcp[1:], 0))
    return np.delete(depths, words.bounds[1:] + np.arange(len(sentinels)))


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The last symbol must be unique.

    Each pass sorts only the suffixes that are still tied. In typical prose, ties resolve quickly.
    """
    suffixes = np.argsort(symbols)
    keys = symbols[suffixes]
    active_slots = np.arange(len(symbols))
    step = 1
    ranks = np.empty(len(symbols), np.int64)
    while len(active_slots):
        is_run_start = run_start_mask(keys)
        ranks[suffixes[active_slots]] = np.maximum.accumulate(
            np.where(is_run_start, active_slots, 0)
        )
        active_slots = active_slots[~(is_run_start & np.append(is_run_start[1:], True))]
        tied_suffixes = suffixes[active_slots]
        keys = ranks[tied_suffixes] * len(symbols) + ranks[tied_suffixes + step]
        order = np.argsort(keys)
        suffixes[active_slots], keys, step = tied_suffixes[order], keys[order], 2 * step
    return suffixes


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``suffixes`` with its predecessor.

    Only adjacent suffixes preceded by different symbols are compared. Every other LCP is one less
    than that of the previous text position, so the cost is O(n log n) even for repetitive text
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    curr, prev = suffixes[1:], suffixes[:-1]
    needs_comparison = (symbols[curr] == symbols[prev]) & (
        symbols[curr - 1] != symbols[prev - 1]
    )
    curr, prev = curr[needs_comparison], prev[needs_comparison]
    positions = np.arange(len(symbols))
    match_ends, n_matched = positions.copy(), 1
    while len(curr):
        offsets = n_matched + np.arange(
            min(n_matched, 1 + _COMPARISON_BATCH_SIZE // len(curr))
        )
        curr_block, prev_block = (
            symbols.take(starts[:, None] + offsets, mode="clip")
            for starts in (curr, prev)
        )
        mismatches = curr_block != prev_block
        done = mismatches.any(axis=1)
        match_ends[curr[done]] += n_matched + mismatches[done].argmax(axis=1)
        curr, prev, n_matched = curr[~done], prev[~done], n_matched + len(offsets)
    return (np.maximum.accumulate(match_ends) - positions)[suffixes]


def _union_of_spans(is_start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    positions = np.arange(len(is_start))
    return np.maximum.accumulate(np.where(is_start, positions + lengths, 0)) > positions


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
