from __future__ import annotations

import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    make_documents_from_texts,
    generate_text,
    make_documents_from_rows,
)
from viewcast.llm.queries import repetition_verdicts
from viewcast.llm.queries_sql import REPETITION_MEASURES
from viewcast.llm.repetition import (
    RepetitionRules,
    lcp_array,
    evaluate_repetition,
    measure,
    suffix_array,
)


def brute_force_metrics(text: str, rules: RepetitionRules) -> dict[str, int]:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]

    def find_repeated_spans(n: int) -> set[tuple[int, int]]:
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        return {
            (start, start + n)
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
        }

    def find_covered_indices(n: int) -> set[int]:
        return {i for span in find_repeated_spans(n) for i in range(*span)}

    spans = set().union(*map(find_repeated_spans, range(1, len(words))))
    maximal_spans = [(a, b) for a, b in spans if not {(a - 1, b), (a, b + 1)} & spans]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(find_covered_indices(rules.window_words)),
        "n_repeats": sum(b - a >= rules.min_repeat_words for a, b in maximal_spans),
        "covered_chars": sum(
            len(words[i]) for i in find_covered_indices(rules.min_repeat_words)
        ),
        "longest_repeat": max((b - a for a, b in spans), default=0),
    }


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_and_lcp_arrays_match_brute_force(values):
    symbols = [*values, 0]
    order = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in zip(order, order[1:])
    ]
    assert lcp_array(np.array(symbols), order).tolist() == [0, *expected_lcp]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "é# ", "b\n", "c"])), min_size=1, max_size=4
    )
)
def test_batched_metrics_match_per_text_brute_force(parts):
    texts = ["".join(p) for p in parts]
    rules = RepetitionRules(window_words=3, min_repeat_words=2)
    assert measure(pa.array(texts), rules).to_pylist() == [
        brute_force_metrics(t, rules) for t in texts
    ]


def test_edge_case_texts_match_brute_force(spark):
    rows = collect_by_id(
        evaluate_repetition(make_documents_from_texts(spark, EDGE_CASE_TEXTS))
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (
            brute_force_metrics(text or "", RepetitionRules()).items()
            <= rows[doc_id].asDict().items()
        )
        assert (rows[doc_id].base_failed, rows[doc_id].kept) == (True, False)


def test_each_rule_rejects_independently(spark):
    repeated_phrase_text = " ".join(
        f"{generate_text(6, 'refrain')} {generate_text(6, n)}" for n in range(10)
    )
    text_at_threshold = (
        f"{generate_text(15, 1)} {generate_text(70, 2)} {generate_text(15, 1)}"
    )
    cases = {
        generate_text(20, 0): (False, True),
        generate_text(19, 0): (True, False),
        f"{generate_text(16, 1)} {generate_text(68, 2)} {generate_text(16, 1)}": (
            True,
            False,
        ),
        repeated_phrase_text: (False, False),
        f"{generate_text(200, 3)} {generate_text(3000, 4)} {generate_text(200, 3)}": (
            False,
            True,
        ),
        f"{generate_text(201, 3)} {generate_text(3000, 4)} {generate_text(201, 3)}": (
            False,
            False,
        ),
    }
    rows = evaluate_repetition(
        make_documents_from_texts(spark, [*cases, text_at_threshold])
    ).collect()
    actual = {row.text: (row.base_failed, row.kept) for row in rows}
    assert not actual.pop(text_at_threshold)[0]
    assert actual == cases


def test_measures_long_texts_without_truncation(spark):
    texts = [
        "la " * 1_000_000,
        f"{generate_text(9, 1)} {generate_text(400_000, 2)} {generate_text(9, 1)}",
    ]
    rows = collect_by_id(
        evaluate_repetition(make_documents_from_texts(spark, texts)).drop("text")
    )
    assert (rows[0].n_repeat_words, rows[0].longest_repeat) == (1_000_000, 999_999)
    assert (rows[1].n_repeat_words, rows[1].kept) == (18, True)


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_input(spark):
    documents = make_documents_from_rows(
        spark,
        [
            (1, generate_text(30, 0)),
            (1, generate_text(30, 0)),
            (None, generate_text(30, 0)),
        ],
    )
    result = evaluate_repetition(support.with_conflicting_columns(documents))
    support.assert_columns_preserved(result, "n_words", "kept")
    assert [row.kept for row in result.collect()] == [True] * 3
    assert evaluate_repetition(make_documents_from_texts(spark, [])).collect() == []


def test_query_matches_sql(spark, medium_dir):
    result = repetition_verdicts(spark, medium_dir)
    support.assert_matches_sql(result, medium_dir, REPETITION_MEASURES)
