"""Time range filters and splits relative to the latest observation.

The latest timestamp is collected once and used as a literal to allow predicate pushdown. Spark
cannot skip Parquet data on a ``timestamp_ntz`` predicate, though, so cutoffs are also applied to
the date-typed day column when it is present.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when

from viewcast.checkpoints import checkpoint_with_metrics
from viewcast.columns import DAY, TRAIN, VALIDATION
from viewcast.functions.dates import day_of, days_before, timestamp_literal
from viewcast.settings import FeatureSettings


def latest_time(df: DataFrame, column: str = "trending_date") -> Column:
    """Return the maximum of a timestamp column as a literal, or null if there is none.

    Observations partitioned by day are scanned starting with the most recent partitions.
    """
    days = _list_partition_days(df) if column == "trending_date" else []
    recent_dfs = [
        df.where(col(DAY) >= lit(days[-n]).cast("date")) for n in (2, 32) if days[:-n]
    ]
    for candidate_df in [*recent_dfs, df]:
        latest = candidate_df.agg(F.max(column).cast("string")).collect()[0][0]
        if latest is not None:
            break
    return timestamp_literal(latest)


def checkpoint_with_latest_time(df: DataFrame) -> tuple[DataFrame, Column]:
    """Checkpoint observations and compute their latest timestamp in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, latest=F.max("trending_date").cast("string")
    )
    return checkpointed_df, timestamp_literal(metrics["latest"])


def checkpoint_with_day_range(
    df: DataFrame, column: str
) -> tuple[DataFrame, Column, Column]:
    """Checkpoint a DataFrame and compute a column's min and max date in the same pass."""
    day = day_of(column)
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, first=F.min(day).cast("string"), last=F.max(day).cast("string")
    )
    return (
        checkpointed_df,
        lit(metrics["first"]).cast("date"),
        lit(metrics["last"]).cast("date"),
    )


def filter_trailing_days(df: DataFrame, latest: Column, days: int) -> DataFrame:
    """Keep observations at most ``days`` days before ``latest``, comparing full timestamps."""
    start = days_before(latest, days)
    return _prune_partitions(df, col(DAY) >= day_of(start)).where(
        col("trending_date") >= start
    )


def filter_day_range(df: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Keep observations within an inclusive range of calendar days."""
    event_time = col("trending_date")
    start = first_day.cast("timestamp_ntz")
    end = date_add(last_day, 1).cast("timestamp_ntz")
    pruned_df = _prune_partitions(df, col(DAY).between(first_day, last_day))
    return pruned_df.where((event_time >= start) & (event_time < end))


def day_column_if_present(df: DataFrame) -> list[str]:
    """Return ``[DAY]`` if that date column exists, otherwise ``[]``, for use in a projection."""
    return [DAY] if (DAY, "date") in df.dtypes else []


def sort_partitions_by_day(df: DataFrame) -> DataFrame:
    """Add the day column and sort each partition by it, for data skipping without a shuffle."""
    return df.withColumn(DAY, day_of("trending_date")).sortWithinPartitions(DAY)


def with_split(df: DataFrame, latest: Column, settings: FeatureSettings) -> DataFrame:
    """Assign rows to train or validation by age, dropping those before the labelled period."""
    is_validation = col("trending_date") >= days_before(
        latest, settings.validation_days
    )
    return filter_trailing_days(df, latest, settings.labelled_days).select(
        when(is_validation, VALIDATION).otherwise(TRAIN).alias("split"), "*"
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(col("split") == split)


def _list_partition_days(df: DataFrame) -> list[str]:
    files = df.inputFiles() if day_column_if_present(df) else []
    return sorted(
        {day for file in files for day in re.findall(rf"/{DAY}=([\d-]{{10}})/", file)}
    )


def _prune_partitions(df: DataFrame, day_condition: Column) -> DataFrame:
    return df.where(day_condition) if day_column_if_present(df) else df
