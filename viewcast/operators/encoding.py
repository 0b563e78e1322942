"""Feature scaling, one-hot encoding, and the fitted state shared between jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    lit,
    log1p,
    map_from_arrays,
    try_element_at,
    when,
)

from viewcast.columns import one_hot_name
from viewcast.functions.numbers import finite_or_null
from viewcast.settings import DEFAULT_FEATURES
from viewcast.small_tables import create_small_dataframe

# The minimum and maximum of each min-max scaled feature, and the equivalent Spark SQL type.
Ranges = Mapping[str, Sequence[float | None]]
RANGES_TYPE = "map<string, array<double>>"

_STATE_SCHEMA = (
    "slot int, feature string, category string, min_value double, max_value double,"
    " encoded_column string"
)


def log_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each column ``x`` with ``log_x``, which is ``ln(1 + x)``."""
    return df.withColumns({f"log_{name}": log1p(name) for name in columns}).drop(
        *columns
    )


def ranges_literal(ranges: Ranges) -> Column:
    entries = [
        lit(item) for name, bounds in ranges.items() for item in (name, list(bounds))
    ]
    return create_map(*entries).cast(RANGES_TYPE)


def rescale(df: DataFrame, source_ranges: Column, target_ranges: Ranges) -> DataFrame:
    """Convert min-max scaled features from ``source_ranges`` to ``target_ranges``.

    A value is left exactly as is if its two ranges match or its source range is missing.
    """

    def range_width(bounds: Column) -> Column:
        return when(bounds[0] == bounds[1], 1.0).otherwise(bounds[1] - bounds[0])

    rescaled_columns = {}
    for feature in target_ranges.keys() & set(df.columns):
        old = try_element_at(source_ranges, lit(feature))
        new = ranges_literal(target_ranges)[feature]
        value = (col(feature) * range_width(old) + old[0] - new[0]) / range_width(new)
        rescaled_columns[feature] = when(old != new, value).otherwise(col(feature))
    return df.withColumns(rescaled_columns)


@dataclass(frozen=True)
class FittedState:
    """Preprocessing parameters fitted on the training set.

    Attributes:
        ranges: The minimum and maximum of each min-max scaled feature.
        vocabularies: The values of each one-hot encoded column, as strings. Numbers are ordered by
            value, and names by code point.
    """

    ranges: dict[str, tuple[float | None, float | None]]
    vocabularies: dict[str, tuple[str, ...]]

    def __post_init__(self) -> None:
        name_counts = Counter(name.lower() for name in self.one_hot_columns)
        colliding_values = [
            value for _, value, name in self._entries() if name_counts[name.lower()] > 1
        ]
        if colliding_values:
            raise ValueError(f"values would share a one-hot column: {colliding_values}")

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        range_features: Sequence[str],
        categorical_columns: Sequence[str] = DEFAULT_FEATURES.one_hot,
        max_columns: int = DEFAULT_FEATURES.max_one_hot_columns,
    ) -> FittedState:
        """Fit the vocabularies and the ranges of the finite values in a single pass."""
        min_max_exprs = [
            array(
                F.min(finite_or_null(col(name))), F.max(finite_or_null(col(name)))
            ).alias(name)
            for name in range_features
        ]
        # One row per distinct value, with the other categorical columns set to null.
        groups = train_df.groupingSets(
            [[column] for column in categorical_columns] or [[]], *categorical_columns
        )
        value_stats = groups.agg(count("*").alias("n_rows"), *min_max_exprs).where(
            "n_rows > 0"
        )
        rows = (
            value_stats.orderBy(*categorical_columns, "n_rows")
            .limit(max_columns + 1)
            .collect()
        )
        if not rows:
            raise ValueError("the train set is empty")
        if len(rows) > max_columns:
            raise ValueError(
                f"more than {max_columns} values cannot be encoded as columns"
            )
        ranges = {}
        for name in range_features:
            bounds = [bound for row in rows for bound in row[name] if bound is not None]
            ranges[name] = (min(bounds, default=None), max(bounds, default=None))
        vocabularies = {
            column: tuple(str(row[column]) for row in rows if row[column] is not None)
            for column in categorical_columns
        }
        return cls(ranges, vocabularies)

    @classmethod
    def from_table(cls, state_df: DataFrame) -> FittedState:
        """Restore the state from the output of :meth:`to_table`."""
        rows = sorted(state_df.collect(), key=lambda row: row.slot)
        columns = dict.fromkeys(
            row.encoded_column for row in rows if row.encoded_column
        )
        return cls(
            {
                row.feature: (row.min_value, row.max_value)
                for row in rows
                if row.category is None
            },
            {
                c: tuple(row.category for row in rows if row.encoded_column == c)
                for c in columns
            },
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the state as one numbered row per scaled feature, then one per encoded value."""
        rows = [
            (feature, None, *bounds, None) for feature, bounds in self.ranges.items()
        ]
        rows += [
            (name, value, None, None, column) for column, value, name in self._entries()
        ]
        return create_small_dataframe(
            spark, [(slot, *row) for slot, row in enumerate(rows)], _STATE_SCHEMA
        )

    @property
    def one_hot_columns(self) -> list[str]:
        return [name for _, _, name in self._entries()]

    def one_hot_columns_of(self, source_column: str) -> list[str]:
        return [name for column, _, name in self._entries() if column == source_column]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.encode(self.scale(df))

    def scale(self, df: DataFrame) -> DataFrame:
        """Min-max scale the fitted features present in ``df``, mapping the training range to 0..1.

        Values are not clipped, and a zero-width range uses a divisor of 1.
        """
        scaled_columns = {}
        for feature, (low, high) in self.ranges.items():
            if feature in df.columns:
                scaled_columns[feature] = (col(feature) - low) / (
                    1.0 if low == high else high - low
                )
        return df.withColumns(scaled_columns)

    def encode(self, df: DataFrame) -> DataFrame:
        """One-hot encode the fitted categorical columns present in ``df``.

        ``hot_column`` holds the name of the indicator column for the row's category. A value unseen
        in training is encoded as all zeros, and an unseen category has a null ``hot_column``.
        """
        input_columns = set(df.columns)
        indicators = {
            name: col(column).cast("string").eqNullSafe(value).cast("double")
            for column, value, name in self._entries()
            if column in input_columns
        }
        categories_and_names = list(
            self.vocabularies.get("category", ())
        ), self.one_hot_columns_of("category")
        name_by_category = map_from_arrays(
            *[lit(items).cast("array<string>") for items in categories_and_names]
        )
        return df.withColumns(
            {**indicators, "hot_column": try_element_at(name_by_category, "category")}
        )

    def _entries(self) -> list[tuple[str, str, str]]:
        """Return the source column, value and output column name of each one-hot feature."""
        return [
            (column, value, one_hot_name(column, value))
            for column, values in self.vocabularies.items()
            for value in values
        ]
