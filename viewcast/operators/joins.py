"""Lookup joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from viewcast.checkpoints import checkpointed, checkpoint_with_metrics
from viewcast.functions.names import column_named
from viewcast.functions.numbers import total
from viewcast.parallel import run_concurrently

# Spark session config keys and their defaults.
BROADCAST_BYTES = "spark.viewcast.join.broadcastBytes"
ROWS_PER_SALT = "spark.viewcast.join.rowsPerSalt"
_DEFAULTS = {BROADCAST_BYTES: 32 * 1024 * 1024, ROWS_PER_SALT: 500_000}

_MAX_SALTED_KEYS = 1_000_000
_SAMPLED_ROWS_PER_SALT = 100
_MAX_STREAM_SALTS = 64
_MAX_COPIED_BYTES_PER_BATCH = 2 * 1024**3
_BYTES_PER_ROW = 32
_BYTES_PER_FIELD = 8


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per key.

    The lookup is materialized once and its size estimated. A small lookup is broadcast to avoid
    shuffling ``df``. Otherwise both sides are shuffled, and hot keys are salted across several
    tasks. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return MaterializedLookup.of(lookup_df).join(df, join_keys, how)


def join_lookups(
    df: DataFrame, lookups: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Materialize the lookups concurrently, then left-join each in order on its join keys."""
    for join_keys, lookup in zip(
        lookups,
        run_concurrently(df.sparkSession, MaterializedLookup.of, lookups.values()),
    ):
        df = lookup.join(df, join_keys)
    return df


@dataclass(frozen=True)
class MaterializedLookup:
    """A checkpointed lookup table and its estimated size, reusable across joins."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, lookup_df: DataFrame) -> MaterializedLookup:
        checkpointed_df, metrics = checkpoint_with_metrics(
            lookup_df, size=total(_estimate_row_bytes(lookup_df))
        )
        return cls(checkpointed_df, metrics["size"])

    def join(
        self, df: DataFrame, join_keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        if self.n_bytes <= _get_int_conf(df, BROADCAST_BYTES):
            return df.join(broadcast(self.table), list(join_keys), how)
        if df.isStreaming:
            # A stream cannot be sampled in advance, so salt all keys within the replication budget.
            max_replicas = _MAX_COPIED_BYTES_PER_BATCH // max(self.n_bytes, 1)
            n_salts = min(max(max_replicas, 1), _MAX_STREAM_SALTS)
            sides = (
                side_df.withColumn("_salts", lit(n_salts))
                for side_df in (df, self.table)
            )
            return _join_by_salt(*sides, join_keys, how)
        return salted_join(df, self.table, list(join_keys), how)

    def for_batch(
        self, batch_df: DataFrame, join_keys: Sequence[str]
    ) -> MaterializedLookup:
        """Filter a large lookup to a small batch's keys to avoid shuffling the whole table."""
        if self.n_bytes <= _get_int_conf(batch_df, BROADCAST_BYTES):
            return self
        return MaterializedLookup.of(
            join_lookup(
                self.table,
                batch_df.select(*join_keys).distinct(),
                join_keys,
                "left_semi",
            )
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join by salting each hot key's rows and replicating its lookup rows for every salt."""
    hot_keys = broadcast(_estimate_hot_keys(df, join_keys))

    def add_salt_counts(side_df: DataFrame) -> DataFrame:
        hashed_df = side_df.withColumn("_key_hash", xxhash64(*join_keys))
        return hashed_df.join(hot_keys, "_key_hash", "left").drop("_key_hash")

    return _join_by_salt(
        add_salt_counts(df), add_salt_counts(lookup_df), join_keys, how
    )


def _join_by_salt(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` plus a salt.

    Both inputs must hold each key's salt count in ``_salts``, where null means one.
    """

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.withColumn("_salt", salt).drop("_salts")

    n_salts = coalesce("_salts", lit(1))
    # Derive the salt from the row hash and partition id, so exact duplicates are also spread out
    # and a retried task assigns the same salts. Only rows with hot keys are hashed.
    raw_salt = pmod(row_hash(df), n_salts) + spark_partition_id()
    salted_df = add_salt(df, when(n_salts > 1, raw_salt % n_salts).otherwise(0))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps or variants, so columns with them are cast to string."""
    columns = [
        (
            column_named(name).cast("string")
            if re.search("map<|variant", data_type)
            else column_named(name)
        )
        for name, data_type in df.dtypes
    ]
    return xxhash64(*columns)


def _estimate_hot_keys(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Return a bounded table of hot key hashes and their estimated salt counts.

    The estimate only affects load balancing. A missed key is still fully joined on a single salt.
    """
    rows_per_salt = _get_int_conf(df, ROWS_PER_SALT)
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    return checkpointed(
        df.select(xxhash64(*join_keys).alias("_key_hash"))
        .sample(fraction=sample_fraction, seed=0)
        .groupBy("_key_hash")
        .agg(ceil(count("*") / (sample_fraction * rows_per_salt)).alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in bytes in a broadcast hash table."""
    field_sizes = [
        _estimate_value_bytes(column_named(field.name), field.dataType)
        for field in df.schema
    ]
    return sum(field_sizes, lit(_BYTES_PER_ROW).cast("bigint"))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = lit(_BYTES_PER_FIELD).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        size = aggregate(
            value,
            base_size,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
        return coalesce(size, base_size)
    if isinstance(data_type, (StringType, BinaryType, MapType)):
        return coalesce(base_size + octet_length(value.cast("string")), base_size)
    return base_size


def _get_int_conf(df: DataFrame, conf_key: str) -> int:
    return int(df.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))
