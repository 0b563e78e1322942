"""Tests for matching requests to sightings in a seven-day window without shuffling a copy per day."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    plan_of,
)
from viewcast.operators.outcomes import find_affected_forecast_periods, with_outcomes
from viewcast.small_tables import create_small_dataframe
from viewcast.sources.tables import read_table

LOOKUP_SCHEMA = "channel string, category string, as_of date"
DAILY_SCHEMA = (
    "channel string, category string, trending_day date,"
    " n_rows bigint, log_views double, max_views bigint"
)


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def convert_days_to_dates(rows: list[tuple]) -> list[tuple]:
    return [
        (channel, category, day(offset), *rest)
        for channel, category, offset, *rest in rows
    ]


def test_outcome_plans_have_one_shuffle_and_no_explode(spark):
    lookups_df, daily_df = (
        spark.createDataFrame(spark.sparkContext.parallelize([], 2), schema)
        for schema in (LOOKUP_SCHEMA, DAILY_SCHEMA)
    )
    for plan in map(
        plan_of,
        (with_outcomes(lookups_df, daily_df), find_affected_forecast_periods(daily_df)),
    ):
        assert re.findall(r"^\(\d+\) (Exchange|Generate)\b", plan, re.MULTILINE) == [
            "Exchange"
        ]


def test_outcome_window_covers_seven_days_and_null_keys_never_match(spark):
    daily_rows = [
        ("A", "Fun", offset, 1, 1.0, offset) for offset in (0, 1, 7, 7, 8, None)
    ]
    daily_rows += [
        (None, "Fun", 1, 1, 1.0, 1),
        ("A", None, 1, 1, 1.0, 1),
        ("B", "Fun", 1, 2, None, -5),
    ]
    unmatched_lookups = [
        ("A", "Fun", 9),
        ("A", "Fun", None),
        (None, "Fun", 1),
        ("A", None, 1),
    ]
    expected = convert_days_to_dates(
        [
            ("A", "Fun", -6, 1, 1.0, 0),
            ("A", "Fun", 1, 3, 1.0, 7),
            ("B", "Fun", 1, 2, None, -5),
            *[(*lookup, 0, None, None) for lookup in unmatched_lookups],
        ]
    )
    lookups_df = create_small_dataframe(
        spark, [row[:3] for row in expected], LOOKUP_SCHEMA
    )
    assert_same_rows(
        with_outcomes(
            lookups_df,
            create_small_dataframe(
                spark, convert_days_to_dates(daily_rows), DAILY_SCHEMA
            ),
        ),
        expected,
    )
    assert_same_rows(
        with_outcomes(lookups_df, create_small_dataframe(spark, [], DAILY_SCHEMA)),
        [(*row[:3], 0, None, None) for row in expected],
    )


def test_affected_forecast_periods_split_at_unaffected_dates(spark):
    daily_rows = [("A", "Fun", offset, 1, 1.0, 1) for offset in (0, 0, 7, 15)]
    assert_same_rows(
        find_affected_forecast_periods(
            create_small_dataframe(
                spark, convert_days_to_dates(daily_rows), DAILY_SCHEMA
            )
        ),
        [("A", "Fun", day(-6), day(7)), ("A", "Fun", day(9), day(15))],
    )
