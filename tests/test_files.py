"""Tests for reading raw input files. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import os
import random
import re
from datetime import datetime

import pytest

from tests.support import assert_same_rows, configured
from viewcast.sources.files import read_deliveries, read_facts, read_sightings

CATEGORIES_JSON = '{\n"items": [\n{"id": "1", "snippet": {"title": "Music"}}\n]\n}'
SIGHTINGS_CSV = (
    "view_count,notes,categoryId,channelTitle,likes,trending_date,comment_count\n"
    '4,"two\nlines",1,"say ""hi"", \\",2.0,2024-01-31T12:00:00Z,3\n'
    "\n"
    "5,,1,NA,null,2024-01-31 12:00:00.5+02:00\n"
    "6,,99,Unlisted,1,2024-01-31,1\n"
)


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read_facts(sightings_csv: str | None, categories_json: str | None):
        paths = [tmp_path / "sightings.csv", tmp_path / "categories.json"]
        for path, text in zip(paths, (sightings_csv, categories_json)):
            if text is not None:
                path.write_text(text)
        return read_facts(spark, *map(str, paths))

    return write_and_read_facts


def test_reads_typed_facts_from_csv_and_json(read):
    assert_same_rows(
        read(SIGHTINGS_CSV, CATEGORIES_JSON),
        [
            ('say "hi", \\', datetime(2024, 1, 31, 12), "Music", 2, 3, 4),
            (None, datetime(2024, 1, 31, 12, 0, 0, 500_000), "Music", None, None, 5),
        ],
    )


@pytest.mark.parametrize(
    ("sightings", "document", "error", "message"),
    [
        (None, CATEGORIES_JSON, FileNotFoundError, "sightings.csv"),
        (SIGHTINGS_CSV, None, FileNotFoundError, "categories.json"),
        (
            SIGHTINGS_CSV.replace("likes", "Likes"),
            CATEGORIES_JSON,
            ValueError,
            "columns: likes",
        ),
        (
            SIGHTINGS_CSV,
            CATEGORIES_JSON.replace("title", "name"),
            ValueError,
            "an id and a title",
        ),
        (SIGHTINGS_CSV, "", ValueError, "an id and a title"),
        (
            SIGHTINGS_CSV.replace("2.0", "1.2M"),
            CATEGORIES_JSON,
            Exception,
            "unreadable likes: 1.2M",
        ),
        (
            SIGHTINGS_CSV.replace("01-31T", "02-31T"),
            CATEGORIES_JSON,
            Exception,
            "unreadable trending_date",
        ),
        (
            SIGHTINGS_CSV.replace('lines"', "lines"),
            CATEGORIES_JSON,
            ValueError,
            "sightings.csv has a quote",
        ),
        (
            SIGHTINGS_CSV.replace(",,", ',"open,'),
            CATEGORIES_JSON,
            Exception,
            "quoting in .*sightings.csv",
        ),
        (
            SIGHTINGS_CSV.replace("6,,", "1,234,,"),
            CATEGORIES_JSON,
            Exception,
            "surplus .* .*sightings.csv",
        ),
        ("", CATEGORIES_JSON, ValueError, "sightings.csv has no header"),
    ],
    ids=(
        "no-csv no-json column title empty-json counter date open-quote two-quotes surplus empty"
    ).split(),
)
def test_invalid_input_fails_fast(read, sightings, document, error, message):
    with pytest.raises(error, match=message):
        read(sightings, document)


def test_csv_reader_handles_per_file_headers_and_arbitrary_input_splits(
    spark, tmp_path
):
    headers = (
        "channelTitle trending_date categoryId likes comment_count view_count".split()
    )
    rng, expected = random.Random(0), []
    for name, line_ending, encoding in (
        ("a", "\n", "utf-8"),
        ("b", "\r\n", "utf-8-sig"),
    ):
        titles = [
            "x" + "".join(rng.choices([*'",\né', "\r\n"], k=n)) for n in range(60)
        ]
        rows = [
            (title, datetime(2024, 1, 2), 1, None, 3, n)
            for n, title in enumerate(titles)
        ]
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding=encoding) as file:
            writer = csv.DictWriter(
                file, rng.sample(headers, 6), lineterminator=line_ending
            )
            writer.writeheader()
            writer.writerows(dict(zip(headers, row)) for row in rows)
        expected += rows
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_same_rows(read_sightings(spark, str(tmp_path)), expected)


@pytest.fixture
def long_notes(tmp_path) -> str:
    """Write a CSV of 500 records, each with a random three-line note, and return its path."""
    rng = random.Random(0)
    path = tmp_path / "notes.csv"
    notes = ["\n".join(rng.randbytes(200).hex() for _ in range(3)) for _ in range(500)]
    path.write_text(
        "id,notes\n" + "".join(f'{n},"{note}"\n' for n, note in enumerate(notes))
    )
    return str(path)


def test_rejects_parquet_missing_required_columns(spark, small_dir):
    categories_path = f"{small_dir}/video_categories.parquet"
    with pytest.raises(ValueError, match="channel_title, trending_date, likes"):
        read_facts(spark, categories_path, categories_path)


def test_reads_deliveries_from_directory(spark, tmp_path):
    files = {
        "7/facts.csv": "é\r\n",
        "7/categories.json": CATEGORIES_JSON,
        "8/facts.csv": "x",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, (0, 86_400))
    fetched_at = datetime(1970, 1, 2)
    assert_same_rows(
        read_deliveries(spark, str(tmp_path)),
        [(7, fetched_at, "é\r\n", CATEGORIES_JSON), (8, fetched_at, "x", None)],
    )
