"""Queries that clean trending records and report on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from viewcast.checkpoints import checkpointed
from viewcast.functions.dates import month_of
from viewcast.operators.cleaning import KEPT_OUTCOMES, clean, classify_cleaning_outcomes
from viewcast.operators.identity import assign_identity_groups
from viewcast.operators.quality import consistency_checks, late_arrivals
from viewcast.plans.inputs import load_facts
from viewcast.sources.tables import read_table
from viewcast.sources.workspace import Workspace


def clean_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join category titles, deduplicate, drop incomplete records and fill missing names.

    The deduplication key is channel, timestamp, category and engagement counts, so two videos that
    match on all of these count as one record.
    """
    return clean(load_facts(spark, data_dir))


def cleaning_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rows by month and cleaning outcome, and write the dropped rows with the reason.

    Every raw row has exactly one ``outcome``: ``no_category``, ``duplicate``, ``no_date``,
    ``no_views``, ``kept_as_unk`` or ``kept``. Rows with a null timestamp get the month ``none``.
    """
    outcomes = checkpointed(
        classify_cleaning_outcomes(
            read_table(spark, data_dir, "trending_videos"),
            read_table(spark, data_dir, "video_categories"),
        )
    )
    dropped_rows = outcomes.where(~col("outcome").isin(*KEPT_OUTCOMES))
    Workspace.at(spark, output).write("dropped_sightings", dropped_rows)
    month = coalesce(month_of("trending_date"), lit("none")).alias("trending_month")
    return outcomes.groupBy(month, "outcome").agg(F.sum("n_rows").alias("n_rows"))


def data_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trending records that fail each consistency check.

    Checks that required columns are non-null, the category exists in the lookup table, likes do not
    exceed views, a video does not trend before publication, it has one view count per timestamp,
    and that count never decreases.
    """
    trending_videos = read_table(spark, data_dir, "trending_videos")
    return consistency_checks(
        trending_videos, read_table(spark, data_dir, "video_categories")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving records per weekly run, to determine how far to backfill features.

    A record is due at the first Sunday run after its event time, and is late if it had not arrived
    by then. ``n_channel_days`` counts the daily channel aggregates affected by late records.
    """
    return late_arrivals(read_table(spark, data_dir, "trending_videos"))


def channel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channel ids by shared titles, to find histories split or merged by keying on title.

    Returns one row per id. Groups are connected components; missing titles create no edges.
    """
    return assign_identity_groups(read_table(spark, data_dir, "trending_videos"))
