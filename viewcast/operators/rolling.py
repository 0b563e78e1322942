"""Rolling totals and features over trailing windows of calendar days.

Observations are pre-aggregated by key and day before windowing, so each window partition has one
row per day regardless of how many observations the key has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
)

from viewcast.columns import (
    CALENDAR_FEATURES,
    COUNTERS,
    DAY,
    ENTITIES,
    ENTITY_KEYS,
    TOTALS,
    window_feature_names,
)
from viewcast.functions.dates import calendar_features, day_of
from viewcast.functions.numbers import safe_divide, total
from viewcast.operators.joins import join_lookups
from viewcast.settings import FeatureSettings


def with_day_column(facts: DataFrame) -> DataFrame:
    return facts.withColumn(DAY, day_of("trending_date"))


def cast_counters_to_double(facts: DataFrame) -> DataFrame:
    """Cast counters to doubles, whose sums are exact up to 2**53 and cannot overflow."""
    return facts.withColumns({name: col(name).cast("double") for name in COUNTERS})


def explode_by_entity(facts: DataFrame) -> DataFrame:
    """Explode each row into a category row and a channel row, keyed by ``entity`` and ``name``."""
    entity_structs = [
        struct(lit(entity).alias("entity"), col(key).alias("name"))
        for entity, key in ENTITY_KEYS.items()
    ]
    return facts.select(inline(array(*entity_structs)), "*").drop(*ENTITY_KEYS.values())


def sighting_totals(counted: Column | None = None) -> list[Column]:
    """Return aggregate expressions for observation totals. ``counted`` filters only ``n_rows``."""
    return [
        (count("*") if counted is None else count_if(counted)).alias("n_rows"),
        total("view_count").alias("views"),
        total("likes").alias("likes"),
        total("comment_count").alias("comments"),
    ]


def summed_totals() -> list[Column]:
    """Return aggregate expressions that roll totals up to a coarser grain."""
    return [total(name).alias(name) for name in TOTALS]


def totals_by_day(
    facts: DataFrame, keys: Sequence[str], counted: Column | None = None
) -> DataFrame:
    """Aggregate observations to one row of totals per key and calendar day."""
    return with_day_column(facts).groupBy(*keys, DAY).agg(*sighting_totals(counted))


def trailing_frame(
    keys: Sequence[str], days: int, include_current_day: bool = True
) -> WindowSpec:
    """Return a window of ``days`` days, counting gaps, ending on a row's day or the day before."""
    end = 0 if include_current_day else -1
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(DAY))
        .rangeBetween(end - days + 1, end)
    )


def totals_over(window: WindowSpec) -> dict[str, Column]:
    """Sum the daily totals over a window."""
    return {name: F.sum(name).over(window) for name in TOTALS}


def explode_frame_ends(day: Column | str, days: int) -> Column:
    """Generate the end date of every window of ``days`` days that contains ``day``."""
    return explode(array(*[date_add(day, offset) for offset in range(days)]))


def totals_by_frame(
    daily_df: DataFrame, keys: Sequence[str], days: int, last_day: Column
) -> DataFrame:
    """Compute trailing totals per ``frame_end`` up to ``last_day``, including days with no data."""
    # Repartition by key before exploding, so the exploded rows do not need to be shuffled.
    return (
        daily_df.repartition(*keys)
        .withColumn("frame_end", explode_frame_ends(DAY, days))
        .where(col("frame_end") <= last_day)
        .groupBy(*keys, "frame_end")
        .agg(*summed_totals())
    )


def frame_features(
    entity: str, days: int, totals: Mapping[str, Column] | None = None
) -> list[Column]:
    """Compute a window's four features from ``totals``, defaulting to the row's total columns.

    Ratios are computed from sums, not averaged per day. An empty window yields 0 and three nulls.
    """
    n_rows, views, likes, comments = (
        totals[name] if totals else col(name) for name in TOTALS
    )
    values = [
        coalesce(n_rows, lit(0)),
        try_divide(views, n_rows),
        try_divide(comments, n_rows),
        safe_divide(views, likes),
    ]
    return [
        value.alias(name)
        for value, name in zip(values, window_feature_names(entity, days))
    ]


def features_by_day(
    facts: DataFrame,
    entity: str,
    settings: FeatureSettings,
    counted: Column | None = None,
) -> DataFrame:
    """Compute an entity's features per key and observed day. All horizons share one sort."""
    key = ENTITY_KEYS[entity]
    features = []
    for days in settings.horizons:
        window = trailing_frame([key], days, settings.include_current_day)
        features += frame_features(entity, days, totals_over(window))
    return totals_by_day(cast_counters_to_double(facts), [key], counted).select(
        key, DAY, *features
    )


def with_rolling_features(
    facts: DataFrame, settings: FeatureSettings, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Add calendar features and rolling category and channel features to cleaned observations.

    ``facts`` is read once per entity and once more for the result, so it should be checkpointed.
    """
    # Join channel features first, so the rows are still narrow if that join needs a shuffle.
    feature_lookups = {
        (ENTITY_KEYS[entity], DAY): features_by_day(facts, entity, settings)
        for entity in reversed(entities)
    }
    joined_df = join_lookups(
        with_day_column(facts).drop("likes", "comment_count"), feature_lookups
    )
    return joined_df.withColumns(calendar_features(DAY)).select(
        "channel_title",
        "trending_date",
        "category",
        "view_count",
        *CALENDAR_FEATURES,
        *settings.rolling_features(entities),
    )
