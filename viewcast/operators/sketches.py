"""Approximate aggregations that use small, mergeable sketches to avoid large shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    xxhash64,
)

from viewcast.checkpoints import checkpoint_with_metrics
from viewcast.columns import DAY
from viewcast.functions.dates import month_of
from viewcast.operators.rolling import trailing_frame, with_day_column

VIEW_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size returns values present in the input, with a rank error below 0.1%.
_KLL_SIZE = 4096

# HyperLogLog with 2**14 registers estimates distinct counts with a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14


def view_quantiles(clean_facts: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of views per category and month."""
    sketch = kll_sketch_agg_bigint("view_count", _KLL_SIZE)
    estimates = kll_sketch_get_quantile_bigint(
        sketch, lit(list(VIEW_QUANTILES.values()))
    )
    return clean_facts.groupBy(
        "category", month_of("trending_date").alias("trending_month")
    ).agg(
        count("*").alias("n_rows"),
        *[estimates[index].alias(name) for index, name in enumerate(VIEW_QUANTILES)],
    )


def active_channels(facts: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Estimate distinct channels per category over trailing windows by merging daily sketches."""
    # Hash the title first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("channel_title"), _HLL_LOG_REGISTERS)
    daily_df = (
        with_day_column(facts).groupBy("category", DAY).agg(sketch.alias("channels"))
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("channels").over(trailing_frame(["category"], days))
        ).alias(f"channels_{days}d")
        for days in horizons
    ]
    return daily_df.select("category", DAY, *estimates)


def frequent_channels(requests: DataFrame, min_share: float) -> DataFrame:
    """Return the channels with at least ``min_share`` of the requests that specify a channel.

    With map-side aggregation, a hot channel shuffles only one row per task. The resulting counts
    are exact.
    """
    by_channel = requests.dropna(subset="channel").groupBy("channel")
    counts, metrics = checkpoint_with_metrics(
        by_channel.agg(count("*").alias("est_requests")), n_total=F.sum("est_requests")
    )
    n_total = lit(metrics["n_total"]).cast("bigint")
    frequent_df = counts.where(col("est_requests") / n_total >= min_share)
    return frequent_df.withColumn("n_total", n_total)
