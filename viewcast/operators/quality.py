"""Data quality checks for raw observations and the channel feature store."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from viewcast.columns import UNKNOWN
from viewcast.functions.dates import day_of, next_run_day
from viewcast.functions.numbers import total
from viewcast.operators.cleaning import SIGHTING_COLUMNS, filter_usable
from viewcast.operators.joins import join_lookup
from viewcast.operators.ordered import MAX, OrderedRows
from viewcast.operators.periods import checkpoint_with_latest_time

IDLE_AFTER_DAYS = 7


def consistency_checks(observations: DataFrame, categories: DataFrame) -> DataFrame:
    """Count the rows that fail each of six consistency checks. A row may fail several."""
    counts = _single_row_failures(observations, categories).unionByName(
        _view_history_failures(observations), allowMissingColumns=True
    )
    checks = [
        struct(
            lit(name).alias("check_name"),
            total("n_rows").alias("n_rows"),
            total(name).alias("n_failed"),
            (total(name) == 0).alias("passed"),
        )
        for name in counts.columns
        if name != "n_rows"
    ]
    return counts.agg(array(*checks).alias("checks")).select(inline("checks"))


def _single_row_failures(observations: DataFrame, categories: DataFrame) -> DataFrame:
    failure_conditions = {
        "missing_required": reduce(or_, map(isnull, SIGHTING_COLUMNS)),
        "unlisted_category": isnotnull("category_id") & isnull("listed"),
        "likes_over_views": col("likes") > col("view_count"),
        "before_publication": col("trending_date") < col("published_at"),
    }
    category_lookup = categories.select("category_id", lit(True).alias("listed"))
    df = join_lookup(
        observations.select(*SIGHTING_COLUMNS, "published_at"),
        category_lookup,
        ["category_id"],
    )
    return df.agg(
        count("*").alias("n_rows"),
        *[
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )


def _view_history_failures(observations: DataFrame) -> DataFrame:
    keys = ["video_id", "trending_date", "view_count"]
    deduplicated_df = (
        observations.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("copies"))
    )
    # Ties sort by ascending view count, so a higher preceding count has an earlier timestamp.
    ordered = OrderedRows.of(
        deduplicated_df, "video_id", ["trending_date", "view_count"]
    )
    views_decreased = col("peak") > col("view_count")
    return (
        ordered.with_earlier("peak", MAX, col("view_count"))
        .rows.groupBy("video_id", "trending_date")
        .agg(
            when(count("*") > 1, F.sum("copies")).alias("conflicting"),
            F.sum(when(views_decreased, col("copies"))).alias("fallen"),
        )
        .agg(
            F.sum("conflicting").alias("conflicting_views"),
            F.sum("fallen").alias("views_fell"),
        )
    )


def late_arrivals(observations: DataFrame) -> DataFrame:
    """Count the observations due for each weekly run and those that arrived too late for it."""
    days_late = datediff(day_of("arrived_at"), next_run_day("trending_date"))
    runs_missed = greatest(floor(days_late / 7) + 1, lit(0)).cast("int")
    channel_days = (
        observations.dropna(subset=["trending_date"])
        .groupBy(
            coalesce("channel_title", lit(UNKNOWN)),
            day_of("trending_date").alias("day"),
        )
        .agg(
            count("*").alias("n_rows"),
            count_if(days_late >= 0).alias("n_late"),
            F.max(runs_missed).alias("runs_missed"),
        )
    )
    return channel_days.groupBy(next_run_day("day").alias("run_date")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_late").alias("n_late"),
        count_if(col("n_late") > 0).alias("n_channel_days"),
        F.max("runs_missed").alias("max_runs_missed"),
    )


def reconcile_channels(facts: DataFrame, channel_store: DataFrame) -> DataFrame:
    """Classify each channel in the facts or the store as unpublished, orphan, idle or active."""
    last_seen_df, latest = checkpoint_with_latest_time(
        filter_usable(facts)
        .groupBy("channel_title")
        .agg(F.max("trending_date").alias("trending_date"))
    )
    stored_channels = channel_store.select(
        "channel_title", lit(True).alias("is_stored")
    )
    last_day = day_of("trending_date")
    idle_days = datediff(day_of(latest), last_day)
    status = (
        when(isnull("is_stored"), "unpublished")
        .when(last_day.isNull(), "orphan")
        .when(idle_days >= IDLE_AFTER_DAYS, "idle")
        .otherwise("active")
    )
    return (
        last_seen_df.join(stored_channels, "channel_title", "full")
        .where(col("channel_title") != UNKNOWN)
        .select(
            "channel_title",
            last_day.alias("last_day"),
            idle_days.alias("idle_days"),
            status.alias("status"),
        )
    )
