"""Shared DataFrame helpers for input cleaning, column handling and materialization."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)

from viewcast.checkpoints import (
    materialize_as_parquet,
    checkpoint_with_metrics,
    get_checkpoint_dir,
)
from viewcast.functions.names import column_named
from viewcast.operators.joins import join_lookup
from viewcast.sources import filesystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def clean_text_column(name: str) -> Column:
    """Read a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column_named(name).cast("string"), lit("")))


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    temp_column = unique_column_name(df)
    df = df.withColumn(temp_column, struct_column)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def beside(
    df: DataFrame, join_key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to the ``key`` column of ``lookup``, nesting input columns in a ``row`` struct.

    Nesting prevents name collisions with the lookup's columns and those used by the join.
    """
    nested = df.select(struct("*").alias("row"), join_key.alias("key"))
    return join_lookup(nested, lookup, ["key"], how)


def deduplicate_by_id(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Deduplicate by id, keeping the row whose text sorts last. All rows with a null id are kept.

    Only ids are shuffled to detect duplicates. Full rows are shuffled only for duplicated ids.
    """
    key = column_named(id_column)
    counts = documents.where(key.isNotNull()).groupBy(key.alias("key")).count()
    duplicate_ids, metrics = checkpoint_with_metrics(
        counts.where("count > 1").select("key"), n=count("*")
    )
    if not metrics["n"]:
        return documents
    sort_key = struct(col("row")[text_column], col("row").cast("string"))
    deduplicated = (
        beside(documents, key, duplicate_ids, "left_semi")
        .groupBy("key")
        .agg(max_by("row", sort_key).alias("row"))
    )
    return (
        beside(documents, key, duplicate_ids, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def compute_num_partitions(
    spark: SparkSession, total: int | None, partition_size: int
) -> int:
    """Return ``ceil(total / partition_size)``, with the shuffle partition count as a minimum."""
    return max(
        -(-(total or 0) // partition_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder on shared storage. Its tables must not be read after exit."""
    with filesystem.temporary_folder(spark, get_checkpoint_dir(spark)) as folder:
        yield folder


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet table on shared storage and read it back.

    This truncates the lineage, so upstream shuffle files are released immediately.
    """
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_parquet(df, folder=folder)
    finally:
        # With concurrent writes, only the one that changed the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_with_metrics(
    df: DataFrame, folder: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        materialize(df.observe(observation, *metric_columns), folder),
        observation.get,
    )
