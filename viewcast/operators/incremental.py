"""Incremental updates of rolling channel totals from new sightings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    every,
    lit,
    some,
    struct,
    when,
    xxhash64,
)

from viewcast.columns import DAY, FACT_COLUMNS, TOTALS
from viewcast.operators.cleaning import fill_unknown
from viewcast.operators.joins import join_lookup
from viewcast.operators.rolling import (
    summed_totals,
    totals_by_day,
    totals_over,
    trailing_frame,
)
from viewcast.operators.upsert import get_latest_per_key

_KEY = "channel_title"


def filter_new_rows(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the batch rows that are not in ``history_df``. Both inputs must be deduplicated.

    History is first filtered to the batch's row hashes, so a small batch does not shuffle it.
    """
    row_hash = xxhash64(*FACT_COLUMNS).alias("row_hash")
    batch_hashes = batch_df.select(row_hash)
    candidates = join_lookup(
        history_df.select("*", row_hash), batch_hashes, ["row_hash"], "left_semi"
    )
    is_duplicate = [
        col(f"batch.{name}").eqNullSafe(col(f"seen.{name}")) for name in FACT_COLUMNS
    ]
    return batch_df.alias("batch").join(
        candidates.alias("seen"), is_duplicate, "left_anti"
    )


def recompute_affected_totals(
    new_facts: DataFrame, stored_totals: DataFrame | None, window_days: int
) -> DataFrame:
    """Return rolling totals for the channel-days that new sightings create or change.

    Each row keeps its own day's totals in ``daily``, from which later batches recompute windows.
    ``stored_totals`` holds such rows, possibly in several revisions. Only those near a channel's
    range of new dates are reprocessed.
    """
    partial_totals = totals_by_day(fill_unknown(new_facts), [_KEY]).withColumn(
        "is_fresh", lit(True)
    )
    if stored_totals is not None:
        date_ranges = partial_totals.groupBy(_KEY).agg(
            date_sub(F.min(DAY), window_days - 1).alias("first_needed"),
            date_add(F.max(DAY), window_days - 1).alias("last_needed"),
        )
        in_range_df = join_lookup(stored_totals, date_ranges, [_KEY], "inner").where(
            col(DAY).between(col("first_needed"), col("last_needed"))
        )
        latest_df = get_latest_per_key(in_range_df, [_KEY, DAY], ["revision"])
        partial_totals = partial_totals.unionByName(
            latest_df.select(_KEY, DAY, "daily.*", lit(False).alias("is_fresh"))
        )
    daily_totals = partial_totals.groupBy(_KEY, DAY).agg(
        *summed_totals(),
        some("is_fresh").alias("has_fresh"),
        every("is_fresh").alias("is_new"),
    )
    window = trailing_frame([_KEY], window_days)
    return (
        daily_totals.withColumn("daily", struct(*TOTALS))
        .withColumns(
            {**totals_over(window), "has_fresh": F.max("has_fresh").over(window)}
        )
        .where("has_fresh")
        .select(
            _KEY,
            DAY,
            *TOTALS,
            when(col("is_new"), "insert").otherwise("update").alias("change_kind"),
            "daily",
        )
    )
