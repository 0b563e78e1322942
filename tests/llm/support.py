"""Test data builders and assertions for the corpus tests. All data is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import assert_same_rows, plan_of
from viewcast.llm.tables import SCHEMAS
from viewcast.small_tables import create_small_dataframe

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Null, empty and blank texts, non-Latin scripts, combining marks, control and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nline\n\nline\r\nline\n",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße é ́a ǅ",
    "漢字　かな  x  y\x85 z",
    "😀 emoji 👩‍👩‍👧 \x00 nul \x1c﻿",
]

# Column names that the operators use for intermediate and output columns.
_CONFLICTING_COLUMNS = (
    "key row id _ __ _salt _key_hash count size spans found rank digest position part original"
    " overlaps removed score predicted n_words kept ids decoded secrets licences n_links"
).split()


def generate_text(n_words: int, seed: object) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds share no passages."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "dklmnprstv" for vowel in "aeiou"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 10]) for start in range(0, n_words, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_documents_from_rows(spark, enumerate(texts))


def make_documents_from_rows(
    spark: SparkSession, rows: Iterable[Sequence]
) -> DataFrame:
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    conflicting_columns = {name: lit("mine") for name in _CONFLICTING_COLUMNS}
    edge_case_columns = {
        "a.b": lit(None).cast("int"),
        "tags": create_map(lit("k"), lit(1)),
    }
    return df.withColumns({**conflicting_columns, **edge_case_columns})


def assert_columns_preserved(result: DataFrame, *overwritten: str) -> None:
    """Assert each ``with_conflicting_columns`` column appears once and only ``overwritten`` changed."""
    assert len(set(result.columns)) == len(result.columns)
    rows = result.collect()
    assert rows
    for row in rows:
        assert {name for name in _CONFLICTING_COLUMNS if row[name] != "mine"} == set(
            overwritten
        )
        assert (row["a.b"], row["tags"]) == (None, {"k": 1})


def collect_by_id(result: DataFrame) -> dict[int, Row]:
    rows = result.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def assert_native_plan(result: DataFrame) -> None:
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan_of(result)
    )


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert ``result`` matches a DuckDB query over the corpus tables on the query's columns."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert_same_rows(result.select(*expected.columns), expected.fetchall())


def tokenizer_path(name: str = "word_bpe_49k") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], f"{name}.json"))
