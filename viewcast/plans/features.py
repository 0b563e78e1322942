"""Queries for rolling totals and features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from viewcast.checkpoints import checkpointed
from viewcast.columns import DAY
from viewcast.functions.dates import days_before
from viewcast.jobs.channel_totals import RollingChannelTotals
from viewcast.operators.as_known import (
    features_at_request_time,
    weekly_channel_features,
)
from viewcast.operators.cleaning import clean
from viewcast.operators.periods import checkpoint_with_day_range, latest_time
from viewcast.operators.rolling import (
    explode_by_entity,
    totals_by_day,
    totals_by_frame,
    with_rolling_features,
)
from viewcast.operators.snapshot import padding_effect
from viewcast.operators.training_rows import build_feature_rows
from viewcast.plans.inputs import load_facts, load_requests
from viewcast.settings import DEFAULT_FEATURES, FeatureSettings
from viewcast.sources.day_table import DayPartitionedTable, get_distinct_dates
from viewcast.sources.tables import read_table
from viewcast.sources.workspace import Workspace

_ENTITY_KEYS = ("entity", "name")


def rolling_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """For each recent sighting, how its category and its channel did over the trailing days.

    Per frame: the number of sightings, their average views and comments, and views per like, which
    is infinite without likes and null without views as well. Nothing is imputed or scaled.
    """
    return build_feature_rows(load_facts(spark, data_dir), settings).drop("split")


def multi_horizon_features(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (3, 7, 28)
) -> DataFrame:
    """Compute rolling features over multiple horizons for every historical observation.

    Each horizon adds eight columns, suffixed with its length in days.
    """
    return _build_historical_features(
        spark, data_dir, FeatureSettings(horizons=tuple(horizons))
    )


def leak_free_features(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (7,)
) -> DataFrame:
    """Compute rolling features from prior days only, to prevent target leakage.

    Returns one row per cleaned historical observation. Entity keys with no prior observations in
    the window have a count of 0 and nulls for the other features.
    """
    settings = FeatureSettings(horizons=tuple(horizons), include_current_day=False)
    return _build_historical_features(spark, data_dir, settings)


def daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily totals of observations, views, likes and comments for each entity key.

    Returns one row per ``entity`` (channel or category), ``name`` and day with cleaned
    observations. Each time series is stored within a single file, sorted by day.
    """
    daily_df = (
        _build_daily_totals(spark, data_dir)
        .repartition(*_ENTITY_KEYS)
        .sortWithinPartitions(*_ENTITY_KEYS, DAY)
    )
    return Workspace.at(spark, output).write("daily_totals", daily_df)


def rolling_sums(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Compute rolling totals per entity key and day, including days with no observations.

    Returns one row per ``entity``, ``name`` and ``frame_end`` with a non-empty window, up to the
    latest day.
    """
    daily_df, _, last_day = checkpoint_with_day_range(
        _build_daily_totals(spark, data_dir), DAY
    )
    return totals_by_frame(daily_df, _ENTITY_KEYS, days, last_day)


def incremental_rolling_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write channel totals as of a week before the latest arrival, then merge in later arrivals.

    The result matches a full recompute. ``change_kind`` is ``insert``, ``update`` or ``same``.
    """
    last_arrival = latest_time(
        read_table(spark, data_dir, "trending_videos"), "arrived_at"
    )
    facts_df = load_facts(spark, data_dir, "arrived_at")
    in_initial_batch = facts_df["arrived_at"] <= days_before(last_arrival, 7)
    totals = RollingChannelTotals(Workspace.at(spark, output))
    totals.fold_in(facts_df.where(in_initial_batch))
    totals.fold_in(facts_df.where(~in_initial_batch))
    return totals.read()


def weekly_snapshot_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 26
) -> DataFrame:
    """Backfill unscaled channel features as of each of the last ``runs`` weekly run dates.

    Each run uses only observations that arrived before it. A channel appears from the first run
    that observed it, with a count of 0 in inactive weeks. The table is partitioned by run date. A
    later backfill overwrites and returns only its own partitions, preserving older ones.
    """
    snapshots_df, run_dates_col = weekly_channel_features(
        load_facts(spark, data_dir, "arrived_at"), runs
    )
    partition_dates = get_distinct_dates(spark.range(1), explode(run_dates_col))
    table = DayPartitionedTable(
        Workspace.at(spark, output).log("weekly_snapshots"), "snapshots", "run_date"
    )
    with table.log.commit() as commit:
        table.write(commit, snapshots_df, replacing=partition_dates)
    return table.read(partition_dates)


def point_in_time_features(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compute point-in-time features for each historical request as of the start of its day.

    Windows end on the day before ``as_of`` and exclude observations that arrived after that day.
    """
    facts_df = load_facts(spark, data_dir, "arrived_at")
    return features_at_request_time(load_requests(spark, data_dir), facts_df, days)


def training_serving_skew(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compare each entity key's training averages with its serving averages, which include padding.

    Returns one row for each channel or category ever observed, excluding ``unk``. The skew is
    largest for keys with few observations: with only one, serving averages are half the true ones.
    """
    return padding_effect(load_facts(spark, data_dir), days)


def _build_historical_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings
) -> DataFrame:
    return with_rolling_features(
        checkpointed(clean(load_facts(spark, data_dir))), settings
    )


def _build_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by_day(
        explode_by_entity(clean(load_facts(spark, data_dir))), _ENTITY_KEYS
    )
