"""Cleaning and deduplication of raw sightings into facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

from viewcast.columns import ENTITY_KEYS, FACT_COLUMNS, UNKNOWN
from viewcast.operators.joins import join_lookup
from viewcast.operators.periods import (
    checkpoint_with_latest_time,
    day_column_if_present,
    latest_time,
    filter_trailing_days,
)
from viewcast.settings import FeatureSettings

SIGHTING_COLUMNS = tuple(
    "category_id" if name == "category" else name for name in FACT_COLUMNS
)

KEPT_OUTCOMES = ("kept", "kept_as_unk")


def join_category_titles(
    sightings: DataFrame, categories: DataFrame, *extra_columns: str
) -> DataFrame:
    """Replace each category id with its title, keeping the fact columns and ``extra_columns``.

    Sightings with a null or unmatched id are dropped. An id that appears twice in ``categories``
    produces two rows.
    """
    passthrough_columns = [*extra_columns, *day_column_if_present(sightings)]
    joined_df = join_lookup(
        sightings.select(*SIGHTING_COLUMNS, *passthrough_columns),
        categories.select("category_id", "category"),
        ["category_id"],
        "inner",
    )
    return joined_df.select(*FACT_COLUMNS, *passthrough_columns)


def filter_usable(facts: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``trending_date`` and ``view_count``."""
    return facts.where(col("trending_date").isNotNull() & col("view_count").isNotNull())


def deduplicate_usable(facts: DataFrame) -> DataFrame:
    """Return the usable rows, deduplicated on all fact columns."""
    return filter_usable(facts).select(*FACT_COLUMNS).distinct()


def fill_unknown(facts: DataFrame) -> DataFrame:
    """Fill null channel and category names with ``unk``."""
    return facts.fillna(UNKNOWN, list(ENTITY_KEYS.values()))


def clean(facts: DataFrame) -> DataFrame:
    """Drop duplicate and incomplete rows, then fill null names.

    Names are filled last, so a row with a null name is not a duplicate of one named ``unk``.
    """
    return fill_unknown(deduplicate_usable(facts))


def clean_with_arrival(facts: DataFrame) -> DataFrame:
    """Clean facts and add ``known_at``, the earliest arrival time among each row's duplicates."""
    deduplicated_df = (
        filter_usable(facts)
        .groupBy(*FACT_COLUMNS)
        .agg(F.min("arrived_at").alias("known_at"))
    )
    return fill_unknown(deduplicated_df)


def clean_recent(
    facts: DataFrame, settings: FeatureSettings
) -> tuple[DataFrame, Column]:
    """Clean the training lookback period; return the checkpointed rows and their latest timestamp.

    The period ends at the latest sighting even if cleaning then drops it, so the returned
    timestamp may be earlier than the end of the period.
    """
    recent_df = filter_trailing_days(facts, latest_time(facts), settings.loaded_days)
    return checkpoint_with_latest_time(clean(recent_df))


def classify_cleaning_outcomes(
    sightings: DataFrame, categories: DataFrame
) -> DataFrame:
    """Label every raw sighting with its cleaning outcome.

    Identical rows with the same ``outcome`` are returned once, with their count in ``n_rows``. They
    are counted rather than ranked, so partial aggregation collapses duplicates before the shuffle.
    """
    category_lookup = categories.select(
        "category_id", "category", lit(True).alias("listed")
    )
    row_counts = (
        join_lookup(
            sightings.select(*SIGHTING_COLUMNS), category_lookup, ["category_id"]
        )
        .withColumn("unlisted_category_id", when(isnull("listed"), col("category_id")))
        .groupBy(*FACT_COLUMNS, "unlisted_category_id", "listed")
        .agg(count("*").alias("copies"))
    )
    first_outcome = (
        when(isnull("listed"), "no_category")
        .when(isnull("trending_date"), "no_date")
        .when(isnull("view_count"), "no_views")
        .when(isnull("channel_title") | isnull("category"), "kept_as_unk")
        .otherwise("kept")
    )
    n_duplicates = when(col("listed"), col("copies") - 1).otherwise(0)
    outcomes = array(
        struct(
            first_outcome.alias("outcome"),
            (col("copies") - n_duplicates).alias("n_rows"),
        ),
        struct(lit("duplicate").alias("outcome"), n_duplicates.alias("n_rows")),
    )
    return row_counts.select(
        *FACT_COLUMNS, "unlisted_category_id", inline(outcomes)
    ).where(col("n_rows") > 0)
