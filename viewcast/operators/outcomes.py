"""Compute request outcomes from observations of the channel and category in the forecast week.

Requests and observations are each aggregated to one row per channel, category and day before they
are combined, which avoids a many-to-many row explosion on hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    log1p,
    sqrt,
    unix_date,
    when,
)

from viewcast.columns import DAY
from viewcast.functions.dates import day_of, week_start
from viewcast.functions.numbers import total, weighted_mean
from viewcast.operators.cleaning import clean
from viewcast.operators.periods import checkpoint_with_day_range, filter_day_range

OUTCOME_DAYS = 7

PAIR_KEYS = ("channel", "category")

# Identifies a forecast. Requests with the same key have the same forecast and outcome.
FORECAST_KEYS = (*PAIR_KEYS, "as_of")


def daily_outcomes(clean_facts: DataFrame) -> DataFrame:
    """Aggregate row count, total log views and max views per channel, category and day."""
    return clean_facts.groupBy(
        col("channel_title").alias("channel"),
        "category",
        day_of("trending_date").alias(DAY),
    ).agg(
        count("*").alias("n_rows"),
        F.sum(log1p("view_count")).alias("log_views"),
        F.max("view_count").alias("max_views"),
    )


def find_affected_forecast_periods(daily_df: DataFrame) -> DataFrame:
    """Return the ranges of forecast dates whose outcome window includes any of the given days.

    Ranges span ``first_as_of`` to ``last_as_of`` and never overlap within a channel-category pair.
    """
    day_window = Window.partitionBy(*PAIR_KEYS).orderBy(DAY)
    return (
        daily_df.withColumn(
            "opens", datediff(DAY, lag(DAY).over(day_window)) > OUTCOME_DAYS
        )
        .withColumn("period", count_if("opens").over(day_window))
        .groupBy(*PAIR_KEYS, "period")
        .agg(
            date_sub(F.min(DAY), OUTCOME_DAYS - 1).alias("first_as_of"),
            F.max(DAY).alias("last_as_of"),
        )
        .drop("period")
    )


def with_outcomes(forecasts: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``mean_log_views`` and ``max_views`` to rows with unique forecast keys.

    Forecasts and daily outcomes are unioned and shuffled once by channel and category, so even a
    hot key has only a few rows per day. A forecast with a null key column matches no observations.
    """
    tagged_df = forecasts.withColumns({DAY: col("as_of"), "_asked": lit(True)})
    timeline = tagged_df.unionByName(
        daily_df.dropna(subset=[*PAIR_KEYS, DAY]), allowMissingColumns=True
    )
    window = (
        Window.partitionBy(*PAIR_KEYS)
        .orderBy(unix_date(DAY))
        .rangeBetween(0, OUTCOME_DAYS - 1)
    )
    return (
        timeline.select(
            *forecasts.columns,
            "_asked",
            F.sum("n_rows").over(window).alias("n_rows"),
            F.sum("log_views").over(window).alias("log_views"),
            F.max("max_views").over(window).alias("max_views"),
        )
        .where("_asked")
        .select(
            *forecasts.columns,
            coalesce("n_rows", lit(0)).alias("n_rows"),
            (col("log_views") / col("n_rows")).alias("mean_log_views"),
            "max_views",
        )
    )


def weekly_forecast_errors(forecasts: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare forecasts with outcomes per week and category.

    ``forecasts`` has one row per forecast key, with its ``n_requests`` and the model's ``output``.
    """
    checkpointed_df, first_day, last_day = checkpoint_with_day_range(forecasts, "as_of")
    observations = clean(
        filter_day_range(facts, first_day, date_add(last_day, OUTCOME_DAYS - 1))
    )
    error = col("output") - col("mean_log_views")
    weight = col("n_requests")
    return (
        with_outcomes(checkpointed_df, daily_outcomes(observations))
        .groupBy(week_start("as_of").alias("week_start"), "category")
        .agg(
            F.sum(weight).alias("n_requests"),
            total(when(col("n_rows") > 0, weight)).alias("n_matched"),
            weighted_mean(F.abs(error), weight).alias("mae"),
            sqrt(weighted_mean(error * error, weight)).alias("rmse"),
        )
    )
