from __future__ import annotations

import random
import re
import unicodedata
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    make_documents_from_texts,
    generate_text,
    make_documents_from_rows,
)
from tests.support import LARGE_DATA_CONF, configured, read_rows, recorded_plans
from viewcast.llm import line_dedup
from viewcast.llm.line_dedup import remove_repeated_units
from viewcast.llm.queries import MIN_REPEATED_WORDS, repeated_passages
from viewcast.llm.tables import SCHEMAS
from viewcast.small_tables import create_small_dataframe
from viewcast.sources.tables import schema_to_ddl

UNIT_DELIMITERS = {
    "paragraph": r"\n[^\S\n]*\n\s*",
    "line": r"\n\s*",
    "sentence": r"""\n\s*|[.!?]["')]*\s+""",
}


def expected_unit_spans(
    texts: list[str | None], unit: str, min_words: int
) -> list[list[tuple[int, int]]]:
    """Return the duplicate unit spans to remove from each text, processing the texts in order."""
    seen, removed_spans = set(), []
    for text in (text or "" for text in texts):
        boundaries = {
            match.end()
            for match in re.finditer(rf"^\s*|{UNIT_DELIMITERS[unit]}", text, re.ASCII)
        }
        boundaries, units = sorted(boundaries | {len(text)}), []
        for start, end in zip(boundaries, boundaries[1:]):
            words = WORD_PATTERN.findall(text[start:end])
            dedup_key = tuple(
                unicodedata.normalize("NFKC", word).lower() for word in words
            )
            units.append((dedup_key in seen, start, end, len(words)))
            seen.add(dedup_key)
        runs = [
            list(run)
            for is_duplicate, run in groupby(units, lambda u: u[0])
            if is_duplicate
        ]
        removed_spans.append(
            [(r[0][1], r[-1][2]) for r in runs if sum(u[3] for u in r) >= min_words]
        )
    return removed_spans


def expected_window_spans(
    texts: list[str | None], size: int
) -> list[list[tuple[int, int]]]:
    """Return the spans of previously seen ``size``-word windows in each text."""
    seen, duplicate_spans = set(), []
    for text in (text or "" for text in texts):
        words = [
            unicodedata.normalize("NFKC", word).lower()
            for word in WORD_PATTERN.findall(text)
        ]
        offsets = [*(match.start() for match in WORD_PATTERN.finditer(text)), len(text)]
        duplicate_spans.append([])
        for start in range(len(words) - size + 1):
            ngram = tuple(words[start : start + size])
            if ngram in seen:
                duplicate_spans[-1].append((offsets[start], offsets[start + size]))
            seen.add(ngram)
    return duplicate_spans


def expected_passage_spans(
    texts: list[str | None], min_words: int
) -> list[list[tuple[int, int]]]:
    """Return the merged spans of duplicate sentences and windows to remove from each text."""
    removed_spans = []
    sentence_spans = expected_unit_spans(texts, "sentence", min_words)
    for runs, windows in zip(sentence_spans, expected_window_spans(texts, min_words)):
        spans = []
        for start, end in sorted(runs + windows):
            if spans and start <= spans[-1][1]:
                start, prev_end = spans.pop()
                end = max(end, prev_end)
            spans.append((start, end))
        removed_spans.append(spans)
    return removed_spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


@pytest.mark.parametrize(
    "unit, min_words, config",
    [
        ("line", 1, {}),
        ("paragraph", 1, {}),
        ("sentence", 9, {}),
        ("line", 9, LARGE_DATA_CONF),
    ],
)
def test_matches_brute_force(spark, unit, min_words, config):
    rng = random.Random(0)
    lines = [generate_text(n, n) for n in (1, 3, 5, 8, 14, 25)] + ["😀 ﬁn.", "😀  FIN."]

    def generate_line() -> str:
        line = rng.choice([*lines, generate_text(6, rng.random())])
        return rng.choice([line, line.upper()]) + rng.choice(
            [" ", "\n", "\r\n", "\n \n"]
        )

    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(generate_line() for _ in range(8)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
    ]
    with configured(spark, config):
        rows = collect_by_id(
            remove_repeated_units(
                make_documents_from_texts(spark, texts), unit, min_words
            )
        )
    for doc_id, spans in enumerate(expected_unit_spans(texts, unit, min_words)):
        assert rows[doc_id].removed == spans
        assert rows[doc_id].text == remove_spans(texts[doc_id], spans)
        assert rows[doc_id].n_removed_chars == sum(end - start for start, end in spans)


def test_rank_takes_precedence_over_id_with_nulls_last(spark):
    ranks = lit([None, 2, 1, 1])[col("doc_id")]
    documents = make_documents_from_texts(spark, ["the same line"] * 4).withColumn(
        "priority", ranks
    )
    rows = collect_by_id(remove_repeated_units(documents, rank_column="priority"))
    assert [doc_id for doc_id, row in rows.items() if row.text] == [2]


def test_detects_duplicate_passage_at_end_of_long_line(spark):
    passage = generate_text(60, "passage")
    long_text = generate_text(400_000, 1)
    documents = make_documents_from_texts(
        spark, [f"and so {passage} more", f"{long_text} {passage}"]
    )
    rows = collect_by_id(remove_repeated_units(documents, "sentence", 25))
    assert rows[0].removed == []
    assert rows[1].text == f"{long_text} {passage.split('. ')[0]}. "


def test_query_removes_whole_passages_that_start_and_end_mid_sentence(spark, tmp_path):
    passages = []
    for n_words, sentence_ends in [(60, ()), (51, (20, 30)), (25, (12,)), (24, (12,))]:
        words = generate_text(n_words, n_words).replace(".", "").split()
        passages.append(
            " ".join(word + "." * (i in sentence_ends) for i, word in enumerate(words))
        )
    texts = [
        f"{padding} {passage} {padding}"
        for padding in ("first", "later")
        for passage in passages
    ]
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in enumerate(texts)]
    documents = create_small_dataframe(spark, rows, schema_to_ddl(SCHEMAS["documents"]))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(repeated_passages(spark, str(tmp_path)))
    assert [actual[n].text for n in range(8)] == [
        *texts[:4],
        *["later later"] * 3,
        texts[7],
    ]


@pytest.mark.parametrize("min_words, config", [(25, LARGE_DATA_CONF), (5, {})])
def test_passages_match_brute_force(spark, min_words, config):
    rng = random.Random(1)
    source_words = (
        generate_text(300, "source").replace("ka", "😀ﬁ").split()
        + ["la"] * 60
        + ["a", "b"] * 30
    )

    def generate_excerpt() -> str:
        start = rng.randrange(len(source_words))
        words = (
            source_words[start : start + rng.randint(1, 70)]
            + generate_text(2, rng.random()).split()
        )
        return "".join(word + rng.choice([" "] * 20 + ["\n", "  "]) for word in words)

    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(generate_excerpt() for _ in range(3)) for _ in range(60)),
    ]
    texts += [
        texts[-1],
        generate_text(80, "twice"),
        generate_text(80, "twice").upper(),
        f"{generate_text(33, 0)} " * 3,
    ]
    texts += ["echo " * 40, "round and round " * 20]
    documents = make_documents_from_rows(
        spark, [(-n, text) for n, text in enumerate(texts)]
    )
    with configured(spark, config):
        ranked_df = documents.withColumn("age", -col("doc_id"))
        rows = collect_by_id(
            remove_repeated_units(
                ranked_df, "sentence", min_words, "age", passages=True
            )
        )
    for n, spans in enumerate(expected_passage_spans(texts, min_words)):
        assert (rows[-n].removed, rows[-n].text) == (
            spans,
            remove_spans(texts[n], spans),
        )


def spy_on_row_counts(monkeypatch, function_name: str) -> list[int]:
    """Patch a ``line_dedup`` function to record the input row count of each call."""
    original = getattr(line_dedup, function_name)
    row_counts = []

    def count_and_call(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(line_dedup, function_name, count_and_call)
    return row_counts


def test_only_hot_lines_are_shuffled_for_salted_join(spark, monkeypatch):
    texts = [f"footer\nline {n // 2}\nfooter\n" for n in range(300)]
    join_row_counts = spy_on_row_counts(monkeypatch, "salted_join")
    with recorded_plans(spark) as plans:
        rows = collect_by_id(
            remove_repeated_units(make_documents_from_texts(spark, texts))
        )
    assert [rows[n].removed for n in range(300)] == expected_unit_spans(
        texts, "line", 1
    )
    assert join_row_counts == [300]
    assert "rank#" not in "".join(plans)


def test_duplicate_passages_do_not_increase_window_count(spark, monkeypatch):
    passage = generate_text(60, "passage").split()
    texts = [" ".join(passage[start : start + 30]) for start in range(0, 30, 3)] * 20
    row_counts = spy_on_row_counts(monkeypatch, "_later_occurrences")
    rows = collect_by_id(
        remove_repeated_units(
            make_documents_from_texts(spark, texts), "sentence", 25, passages=True
        )
    )
    assert [rows[n].removed for n in range(200)] == expected_passage_spans(texts, 25)
    assert 0 < row_counts[-1] <= 10 * 6


@pytest.mark.parametrize("rank_column", [None, "age"])
def test_handles_hot_passages_with_null_texts_and_duplicate_ids(spark, rank_column):
    passage = generate_text(45, "hot")
    phrase = generate_text(20, "phrase")
    texts = [
        f"{generate_text(4, n)} {passage} {generate_text(9, n % 150)} {phrase} {n}"
        for n in range(300)
    ]
    texts += [None, "", f"{passage} {passage}"]
    documents = make_documents_from_rows(
        spark, [*enumerate(texts), (0, texts[0]), (1, None), (None, passage)]
    )
    with configured(spark, LARGE_DATA_CONF):
        ranked_df = documents.withColumn("age", when(col("doc_id") < 200, 1))
        rows = collect_by_id(
            remove_repeated_units(ranked_df, "sentence", 25, rank_column, passages=True)
        )
    assert rows[None].text == passage
    for n, spans in enumerate(expected_passage_spans(texts, 25)):
        assert (rows[n].removed, rows[n].text) == (spans, remove_spans(texts[n], spans))


@pytest.mark.parametrize("texts", [[], [None, "", "one"]])
def test_passage_dedup_preserves_input_with_no_full_window(spark, texts):
    rows = collect_by_id(
        remove_repeated_units(
            make_documents_from_texts(spark, texts), min_words=25, passages=True
        )
    )
    assert {doc_id: row.text for doc_id, row in rows.items()} == dict(enumerate(texts))


def test_handles_duplicate_and_null_ids_extra_columns_and_empty_input(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, None),
        (2, "b\na"),
        (None, "a"),
        (None, "a"),
        (3, "b"),
    ]
    with configured(spark, LARGE_DATA_CONF):
        result = remove_repeated_units(
            support.with_conflicting_columns(make_documents_from_rows(spark, rows))
        )
        support.assert_columns_preserved(result, "removed")
        actual = sorted((str(row.doc_id), row.text) for row in result.collect())
    assert actual == [("1", "a"), ("2", "b\n"), ("3", ""), ("None", "a"), ("None", "a")]
    assert remove_repeated_units(make_documents_from_texts(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    documents = sorted(
        read_rows(medium_dir, "documents"), key=lambda row: row["doc_id"]
    )
    texts = [row["text"] for row in documents]
    expected_spans = expected_passage_spans(texts, MIN_REPEATED_WORDS)
    rows = collect_by_id(repeated_passages(spark, medium_dir))
    for document, spans in zip(documents, expected_spans):
        row = rows[document["doc_id"]]
        assert (row.has_repeats, row.text) == (
            bool(spans),
            remove_spans(document["text"], spans),
        )
    for document, windows in zip(documents, expected_window_spans(texts, 51)):
        spans = re.findall(r"(\d+):(\d+)", rows[document["doc_id"]].removed)
        for start, end in windows:
            assert any(
                int(span_start) <= start and end <= int(span_end)
                for span_start, span_end in spans
            )
