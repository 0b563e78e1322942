"""Exploratory queries over trending observations and prediction requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewcast.operators import sketches, trends
from viewcast.operators.cleaning import clean, fill_unknown, filter_usable
from viewcast.operators.exploration import render_markdown, explore
from viewcast.operators.statistics import profile_columns
from viewcast.plans.inputs import load_facts, load_requests
from viewcast.sources import filesystem
from viewcast.sources.tables import read_table
from viewcast.sources.workspace import Workspace


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, distinct counts and ranges for each column of the raw observations.

    String ranges are measured by length, and timestamp ranges in microseconds since the Unix
    epoch.
    """
    return profile_columns(read_table(spark, data_dir, "trending_videos"))


def exploratory_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write distributions, interactions, null patterns and alerts as a table and as Markdown.

    Returns one row per finding, with ``section``, ``subject``, ``bucket``, ``metric`` and
    ``value`` columns.
    """
    findings_df = explore(
        read_table(spark, data_dir, "trending_videos"),
        read_table(spark, data_dir, "video_categories"),
    )
    workspace = Workspace.at(spark, output)
    report_df = workspace.write("exploratory_report", findings_df)
    filesystem.write_text(
        spark, workspace.path("exploratory_report.md"), render_markdown(report_df)
    )
    return report_df


def top_channels(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank the most frequently trending channels per category and month.

    Ranks by observation count, breaking ties by highest views and then by title. Excludes ``unk``.
    """
    return trends.rank_top_channels(clean(load_facts(spark, data_dir)), places)


def video_trending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each video's runs of consecutive trending days, to show how often features count it.

    Returns one row per run, with its minimum and maximum view count. A one-day gap ends a run.
    """
    return trends.trending_runs(read_table(spark, data_dir, "trending_videos"))


def category_calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the label over a cube of category, month and weekday flag.

    A null in a grouping column marks a subtotal across all values of that column.
    """
    return trends.label_subtotals(clean(load_facts(spark, data_dir)))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of view counts per category and month.

    Each estimate is an observed view count, with a rank error well below 0.5%.
    """
    return sketches.view_quantiles(clean(load_facts(spark, data_dir)))


def approx_active_channels(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate the number of distinct trending channels per category and day over trailing windows.

    The estimates have a standard error of about 1% and are nearly exact at low cardinalities.
    """
    # Duplicates do not affect a distinct count, so skip deduplication to avoid a shuffle.
    return sketches.active_channels(
        fill_unknown(filter_usable(load_facts(spark, data_dir))), horizons
    )


def approx_frequent_channels(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequently requested channels, which are the feature store's hot keys.

    Includes every channel with at least ``share`` of the requests. Retries are counted because they
    also add load to the store.
    """
    return sketches.frequent_channels(load_requests(spark, data_dir), share)
