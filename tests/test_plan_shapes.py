"""Tests for the physical plan properties that keep queries efficient on large tables."""

from __future__ import annotations

import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.support import (
    assert_matches_sql,
    plan_of,
    recorded_plans,
)
from viewcast.columns import DAY
from viewcast.operators.periods import latest_time
from viewcast.plans import exploration, feature_store, features
from viewcast.plans.feature_store_sql import CHANNEL_FEATURE_TABLE
from viewcast.plans.features_sql import ROLLING_FEATURES
from viewcast.sources.tables import read_table


@pytest.fixture
def plans_of(spark, small_dir):
    """Return a function that captures a query's checkpoint and write plans, then its result plan."""

    def capture_plans(query, data_dir: str = small_dir) -> list[str]:
        with recorded_plans(spark) as plans:
            result_df = query(spark, data_dir)
        return [*plans, plan_of(result_df)]

    return capture_plans


def count_operators(plans: list[str], operator: str) -> int:
    return sum(
        len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE)) for plan in plans
    )


@pytest.mark.parametrize(
    "query",
    [
        features.rolling_features,
        features.point_in_time_features,
        feature_store.channel_feature_table,
    ],
)
def test_time_filter_is_pushed_down_and_description_column_is_pruned(plans_of, query):
    plan_text = "".join(plans_of(query))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(trending_date", plan_text)
    assert "description" not in plan_text
    assert "Python" not in plan_text


def test_extra_horizons_add_no_shuffles_or_sorts(plans_of):
    single_horizon = plans_of(features.leak_free_features)
    multi_horizon = plans_of(features.multi_horizon_features)
    assert (
        count_operators(single_horizon, "Exchange")
        == count_operators(multi_horizon, "Exchange")
        == 5
    )
    assert (
        count_operators(single_horizon, "Sort")
        == count_operators(multi_horizon, "Sort")
        == 2
    )


def test_top_channels_applies_window_group_limit_before_shuffle(plans_of):
    assert count_operators(plans_of(exploration.top_channels), "WindowGroupLimit") == 2


def test_exploratory_report_scans_raw_sightings_once(plans_of):
    plan_text = "".join(plans_of(exploration.exploratory_report))
    assert len(re.findall(r"Location: .*trending_videos", plan_text)) == 1


def test_frequent_channels_uses_single_scan_without_coalesce(plans_of):
    plans = plans_of(exploration.approx_frequent_channels)
    assert (
        count_operators(plans, "Scan parquet"),
        count_operators(plans, "Coalesce"),
    ) == (1, 0)


def test_latest_time_prunes_old_partitions(spark, tmp_path):
    for day in (1, 2, 3):
        path = tmp_path / f"{DAY}=2024-01-0{day}" / "rows.parquet"
        path.parent.mkdir()
        pq.write_table(pa.table({"trending_date": [datetime(2024, 1, day, 12)]}), path)
    df = spark.read.parquet(str(tmp_path))
    first_day_df = df.where("day(trending_date) = 1")
    assert df.select(latest_time(first_day_df)).first()[0] == datetime(2024, 1, 1, 12)
    # Corrupt the oldest partition so that any attempt to read it fails.
    (tmp_path / f"{DAY}=2024-01-01" / "rows.parquet").write_text("damaged")
    assert spark.range(1).select(latest_time(df)).first()[0] == datetime(2024, 1, 3, 12)
