"""Detect licences in each row by sentence matching, using only built-in Spark functions.

Based on German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files", 2010.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from viewcast.llm.expressions import let
from viewcast.llm.frames import clean_text_column, with_struct_fields
from viewcast.llm.licence_rules import (
    CATEGORIES,
    CUES,
    GRANT,
    LEGAL_WORDING,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN,
)

# Notices are line-wrapped, so a newline ends a sentence only before a blank line or a new notice.
_LINE_PREFIX = r"[^\p{L}\p{N}\n]*+"
_ABBREVIATIONS = r"v|inc|ltd|corp|e\.g|i\.e"
_SENTENCE_BREAK = (
    rf"""[.!?](?<!\b({_ABBREVIATIONS})\.)["')]*+\s|\n(?={_LINE_PREFIX}"""
    r"(\n|copyright (\(c\)|©|\d)|spdx|licen[cs]e:|licen[cs]ed under|released under|all rights))"
)
# Placeholder for non-licence text between licence sentences, so rules cannot match across it.
_PROSE = "PROSE"


def scan_licences(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Detect the licences declared anywhere in each document, without a shuffle.

    Adds the following columns, overwriting existing columns of the same name:

    - ``licence_sentences``: the identifiers of the text's licence sentences, in order;
    - ``licences``: the sorted, distinct licences that the rules match in that sequence;
    - ``licence_category``: the most restrictive matched category. If no licence matches, it is
      ``unknown`` when the text contains a licence sentence and ``none`` otherwise.

    Null and empty texts have no sentences. Duplicate rows get identical results, and empty input
    gives empty output. Other columns pass through, including nulls.
    """

    def scan_text(text: Column) -> Column:
        empty_array = array().cast("array<string>")
        result = let(_classify_sentences(text), _apply_rules)
        return when(_has_cue(text), result).otherwise(
            _build_result_struct(empty_array, empty_array, lit("none"))
        )

    return with_struct_fields(
        documents, let(lower(clean_text_column(text_column)), scan_text)
    )


def _has_cue(text: Column) -> Column:
    return reduce(or_, [text.contains(cue) for cue in CUES])


def _classify_sentences(text: Column) -> Column:
    def match_patterns(sentence: Column) -> Column:
        matches = [
            when(sentence.rlike(pattern), name)
            for name, pattern in SENTENCE_PATTERNS.items()
        ]
        fallback = when(sentence.rlike(LEGAL_WORDING), UNKNOWN)
        return let(
            concat_ws(" ", *matches),
            lambda ids: when(ids != "", ids).otherwise(fallback),
        )

    def classify(sentence: Column) -> Column:
        sentence_ids = let(_normalise_sentence(sentence), match_patterns)
        # Fragments with fewer than three words, such as clause numbers, do not count as prose.
        is_prose = sentence.rlike(r"\p{L}\P{L}++\p{L}++\P{L}++\p{L}")
        return coalesce(when(_has_cue(sentence), sentence_ids), when(is_prose, _PROSE))

    return array_join(transform(split(text, _SENTENCE_BREAK), classify), " ")


def _normalise_sentence(sentence: Column) -> Column:
    normalised = replace(sentence, lit("licenc"), lit("licens"))
    normalised = replace(normalised, lit("©"), lit(" copyright "))
    without_dots = regexp_replace(normalised, r"(?<!\d)\.|\.(?!\d)", " ")
    words = trim(regexp_replace(without_dots, r"[^\p{L}\p{N}.]+", " "))
    return regexp_replace(words, GRANT, "$0:")


def _apply_rules(sequence: Column) -> Column:
    """Apply the licence rules in order to a space-separated sequence of sentence identifiers."""
    rules = [
        struct(
            lit(rf"(?<!\S){' '.join(rule.sentences)}(?!\S)").alias("pattern"),
            lit(rule.licence).cast("string").alias("licence"),
            lit(rule.category).cast("string").alias("category"),
        )
        for rule in RULES
    ]

    def build_state(remaining: Column, matched: Column) -> Column:
        return struct(remaining.alias("rest"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        marker = when(rule["licence"].isNull(), "SET_ASIDE").otherwise("GRANTED")
        remaining = regexp_replace(acc["rest"], rule["pattern"], marker)
        next_state = build_state(remaining, array_append(acc["matched"], rule))
        return when(regexp_like(acc["rest"], rule["pattern"]), next_state).otherwise(
            acc
        )

    def build_result(acc: Column) -> Column:
        sentence_ids = F.filter(
            split(sequence, " "), lambda name: ~name.isin(_PROSE, "")
        )
        licences = sort_array(array_distinct(array_compact(acc["matched"]["licence"])))
        categories = array_intersect(
            array(*map(lit, CATEGORIES)), acc["matched"]["category"]
        )
        fallback = when(size(sentence_ids) > 0, "unknown").otherwise("none")
        return _build_result_struct(
            sentence_ids, licences, coalesce(get(categories, 0), fallback)
        )

    empty_matches = array().cast(
        "array<struct<pattern: string, licence: string, category: string>>"
    )
    return aggregate(
        array(*rules), build_state(sequence, empty_matches), apply_rule, build_result
    )


def _build_result_struct(
    sentences: Column, licences: Column, category: Column
) -> Column:
    return struct(
        sentences.alias("licence_sentences"),
        licences.alias("licences"),
        category.alias("licence_category"),
    )
