"""Deduplication, upserts and change history for tables with one record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    every,
    isnotnull,
    isnull,
    lit,
    max_by,
    some,
    struct,
    when,
)

from viewcast.operators.ordered import MAX, MIN, OrderedRows

# Last write wins; timestamp ties are broken by the higher update ID.
UPDATE_ORDER = ("written_at", "update_id")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_record = max_by(struct(*value_columns), struct(*order_by)).alias("_newest")
    return (
        df.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "_newest.*")
        .select(*df.columns)
    )


def upsert(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Fully replace matching target records, insert new ones and keep the rest.

    Both sides must have one record per key. A column missing from one side is null for its records.
    ``change_kind`` reports the action for each key: ``insert``, ``replace`` or ``keep``.
    """
    union_df = target_df.withColumn("_is_new", lit(False)).unionByName(
        source_df.withColumn("_is_new", lit(True)), allowMissingColumns=True
    )
    value_columns = [
        name for name in union_df.columns if name not in (key, "_is_new", "change_kind")
    ]
    change_kind = (
        when(every("_is_new"), "insert")
        .when(some("_is_new"), "replace")
        .otherwise("keep")
    )
    merged_df = union_df.groupBy(key).agg(
        max_by(struct(*value_columns), "_is_new").alias("_kept"),
        change_kind.alias("change_kind"),
    )
    return merged_df.select(key, "_kept.*", "change_kind")


def split_null_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and rows rejected for a null key column, which get a ``reason``."""
    reason = coalesce(*[when(isnull(key), f"no_{key}") for key in keys])
    rejected_df = df.withColumn("reason", reason).where(isnotnull("reason"))
    return df.dropna(subset=list(keys)), rejected_df


def build_validity_periods(
    updates: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 validity periods for each key from a changelog of full records.

    An update with unchanged values starts no new period. The last period has a null ``valid_to``.
    """
    changelog = get_latest_per_key(
        updates.dropna(subset=[key]), [key, "written_at"], ["update_id"]
    )
    record = struct(*value_columns)
    previous = col("previous")
    return (
        OrderedRows.of(changelog, key, ["written_at"])
        .with_earlier("previous", MAX, struct("written_at", record.alias("record")))
        .where(~previous["record"].eqNullSafe(record))
        .with_later("valid_to", MIN, col("written_at"))
        .rows.select(
            key, col("written_at").alias("valid_from"), "valid_to", *value_columns
        )
    )
