"""Trend analytics: channel rankings, consecutive-day streaks and subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, log1p, unix_date

from viewcast.columns import UNKNOWN
from viewcast.functions.dates import calendar_features, day_of, month_of


def rank_top_channels(clean_facts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` channels per category and month, by observation count, then views."""
    rank_window = Window.partitionBy("category", "trending_month").orderBy(
        desc("n_rows"), desc("views"), "channel_title"
    )
    # Spark applies the row number limit within each task before the shuffle.
    return (
        clean_facts.where(col("channel_title") != UNKNOWN)
        .groupBy(
            "category",
            month_of("trending_date").alias("trending_month"),
            "channel_title",
        )
        .agg(count("*").alias("n_rows"), F.sum("view_count").alias("views"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "category", "trending_month", "place", "channel_title", "n_rows", "views"
        )
    )


def trending_runs(observations: DataFrame) -> DataFrame:
    """Find each video's streaks of consecutive trending days, with their min and max views."""
    daily_df = (
        observations.dropna(subset=["video_id", "trending_date"])
        .groupBy("video_id", day_of("trending_date").alias("day"))
        .agg(
            F.min("view_count").alias("min_views"),
            F.max("view_count").alias("max_views"),
        )
    )
    # Gaps and islands: day minus row number is constant within a streak, so it identifies it.
    row_number = F.row_number().over(Window.partitionBy("video_id").orderBy("day"))
    return (
        daily_df.withColumn("run", unix_date("day") - row_number)
        .groupBy("video_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.min("min_views").alias("min_views"),
            F.max("max_views").alias("max_views"),
        )
        .drop("run")
    )


def label_subtotals(clean_facts: DataFrame) -> DataFrame:
    """Cube row count, distinct channels and mean log views by category, month and weekday flag."""
    dimensions = ["category", "trending_month", "is_weekday"]
    # The cube expands each row into eight, so pre-aggregate by channel first.
    channel_totals = (
        clean_facts.withColumns(calendar_features("trending_date"))
        .withColumn("trending_month", month_of("trending_date"))
        .groupBy(*dimensions, "channel_title")
        .agg(count("*").alias("n_rows"), F.sum(log1p("view_count")).alias("log_views"))
    )
    return channel_totals.cube(*dimensions).agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("channel_title").alias("n_channels"),
        (F.sum("log_views") / F.sum("n_rows")).alias("mean_log_views"),
    )
