"""Running aggregates for skewed keys whose rows may not fit in one task.

A window partitioned by key alone sends all rows of a hot key to one task. Here the rows are
first range-partitioned into evenly sized slices. The window is computed within each slice, then
merged with the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    spark_partition_id,
)

from viewcast.checkpoints import checkpointed

_SLICE = "_slice"


class MergeableAggregate(NamedTuple):
    """An aggregate function and a null-safe function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda a, b: coalesce(a + b, a, b))
MAX = MergeableAggregate(F.max, greatest)
MIN = MergeableAggregate(F.min, least)


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. The ``order`` columns must have no ties within a key."""

    sliced: DataFrame
    key: str
    order: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, key: str, order: Sequence[str]) -> OrderedRows:
        """Range-partition ``df``. The boundaries are sampled, so a checkpoint keeps them stable."""
        partitioned_df = df.repartitionByRange(key, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(checkpointed(partitioned_df), key, tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> OrderedRows:
        return replace(self, sliced=checkpointed(self.sliced.where(condition)))

    def with_earlier(
        self, name: str, aggregator: MergeableAggregate, value: Column
    ) -> OrderedRows:
        """Add the aggregate of ``value`` over the key's preceding rows; null on its first row."""
        return self._with_running(name, aggregator, value, asc)

    def with_later(
        self, name: str, aggregator: MergeableAggregate, value: Column
    ) -> OrderedRows:
        """Add the aggregate of ``value`` over the key's following rows; null on its last row."""
        return self._with_running(name, aggregator, value, desc)

    def _with_running(
        self,
        name: str,
        aggregator: MergeableAggregate,
        value: Column,
        direction: Callable[[str], Column],
    ) -> OrderedRows:
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        slice_window = preceding_frame.partitionBy(self.key).orderBy(direction(_SLICE))
        row_window = preceding_frame.partitionBy(self.key, _SLICE).orderBy(
            *map(direction, self.order)
        )
        # Only a slice's first and last keys can span slices, which bounds the broadcast size.
        boundary_keys = self.sliced.groupBy(_SLICE).agg(
            explode(array(F.min(self.key), F.max(self.key))).alias(self.key)
        )
        prefix_aggregates = (
            self.sliced.join(broadcast(boundary_keys), [self.key, _SLICE], "left_semi")
            .groupBy(self.key, _SLICE)
            .agg(aggregator.aggregate(value).alias("_summary"))
            .withColumn(
                "_carry", aggregator.aggregate(col("_summary")).over(slice_window)
            )
            .where(col("_carry").isNotNull())
            .drop("_summary")
        )
        result_df = (
            self.sliced.withColumn(name, aggregator.aggregate(value).over(row_window))
            .join(broadcast(prefix_aggregates), [self.key, _SLICE], "left")
            .select(
                *self.sliced.columns,
                aggregator.merge(col("_carry"), col(name)).alias(name),
            )
        )
        return replace(self, sliced=result_df)
