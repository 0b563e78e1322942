"""Point-in-time features that exclude late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    sequence,
    when,
)

from viewcast.checkpoints import checkpointed
from viewcast.columns import DAY, ENTITIES, ENTITY_KEYS, TOTALS, window_feature_names
from viewcast.functions.dates import day_of, next_run_day
from viewcast.operators.cleaning import clean_with_arrival, fill_unknown, filter_usable
from viewcast.operators.joins import join_lookup
from viewcast.operators.periods import (
    checkpoint_with_day_range,
    checkpoint_with_latest_time,
    filter_day_range,
)
from viewcast.operators.rolling import (
    frame_features,
    sighting_totals,
    summed_totals,
    totals_by_day,
    cast_counters_to_double,
)


def features_at_request_time(
    requests: DataFrame, facts: DataFrame, window_days: int
) -> DataFrame:
    """Compute each request's rolling features over the ``window_days`` days before its ``as_of``.

    Requests are never joined directly to sightings. Totals are pre-aggregated per entity and as-of
    date and then equi-joined, so a frequently requested channel costs no more than any other.
    """
    result_df, first_day, last_day = checkpoint_with_day_range(
        requests.distinct(), "as_of"
    )
    in_range_df = filter_day_range(
        facts, date_sub(first_day, window_days), date_sub(last_day, 1)
    )
    available_df = checkpointed(
        cast_counters_to_double(clean_with_arrival(in_range_df))
        .withColumn("visible_from", date_add(day_of(_available_at("known_at")), 1))
        .where(col("visible_from") <= date_add(day_of("trending_date"), window_days))
    )
    for entity in reversed(ENTITIES):
        key = ENTITY_KEYS[entity]
        window_totals = (
            totals_by_day(available_df, [key, "visible_from"])
            .repartition(key)
            .withColumn(
                "as_of", explode(sequence("visible_from", date_add(DAY, window_days)))
            )
            .groupBy(key, "as_of")
            .agg(*summed_totals())
            .withColumnRenamed(key, entity)
        )
        joined_df = join_lookup(result_df, window_totals, [entity, "as_of"])
        result_df = joined_df.select(
            *result_df.columns, *frame_features(entity, window_days)
        )
    return result_df.select(
        "request_id",
        *[
            name
            for entity in ENTITIES
            for name in window_feature_names(entity, window_days)
        ],
    )


def weekly_channel_features(facts: DataFrame, n_runs: int) -> tuple[DataFrame, Column]:
    """Compute channel features for the week before each of the last ``n_runs`` weekly runs.

    A channel is included from the first run for which any of its sightings was available. An early
    run may have no rows, so the array of all run dates is returned as well.
    """
    channels, latest_timestamp = checkpoint_with_latest_time(
        fill_unknown(filter_usable(facts))
        .groupBy("channel_title")
        .agg(
            next_run_day(F.min(_available_at("arrived_at"))).alias("first_run"),
            F.max("trending_date").alias("trending_date"),
        )
    )
    last_run = next_run_day(latest_timestamp)
    first_run = date_sub(last_run, 7 * (n_runs - 1))
    channel_first_runs = channels.where(col("first_run") <= last_run).select(
        "channel_title", greatest("first_run", first_run).alias("run_date")
    )
    on_time_df = (
        clean_with_arrival(filter_day_range(facts, date_sub(first_run, 7), last_run))
        .withColumn("run_date", next_run_day("trending_date"))
        .where(day_of("known_at") < col("run_date"))
    )
    run_totals = (
        cast_counters_to_double(on_time_df)
        .unionByName(channel_first_runs, allowMissingColumns=True)
        .groupBy("channel_title", col("run_date").alias("own_run"))
        .agg(*sighting_totals(counted=isnotnull("view_count")))
    )
    # Fill in runs with no activity by expanding each row up to the channel's next row.
    next_active_run = lead("own_run").over(
        Window.partitionBy("channel_title").orderBy("own_run")
    )
    run_dates = sequence("own_run", "until", expr("INTERVAL 7 DAYS"))
    totals = {
        name: when(col("run_date") == col("own_run"), col(name)) for name in TOTALS
    }
    snapshots = (
        run_totals.withColumn("until", coalesce(date_sub(next_active_run, 7), last_run))
        .withColumn("run_date", explode(run_dates))
        .select("run_date", "channel_title", *frame_features("channel", 7, totals))
    )
    return snapshots, sequence(first_run, last_run, expr("INTERVAL 7 DAYS"))


def _available_at(arrival_column: str) -> Column:
    """Return when a sighting becomes available: the later of its event time and arrival time."""
    return greatest("trending_date", arrival_column)
