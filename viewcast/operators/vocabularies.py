"""Sparse one-hot encoding for vocabularies too large for one column per value.

Vocabularies are kept as lookup tables, and each row stores only its active indices (slots).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    lit,
    replace,
    sort_array,
    struct,
    substring_index,
    zeroifnull,
)

from viewcast.operators.joins import join_lookups
from viewcast.operators.ordered import SUM, OrderedRows
from viewcast.sources.tables import require_columns

SPARSE_COLUMNS = ("n_slots", "hot_slots", "hot_names")


def fit_vocabularies(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Build a vocabulary per column, mapping each distinct ``value`` to a ``slot`` and ``name``.

    Slots are zero-based indices across all columns, assigned by column, then by ascending value.
    """
    require_columns(train_df, columns, "the train set")
    vocabularies, slot_offset = {}, 0
    for column in columns:
        values = train_df.select(col(column).alias("value")).dropna().distinct()
        ordered = OrderedRows.of(
            values.withColumn("column", lit(column)), "column", ["value"]
        )
        suffix = replace(substring_index(col("value").cast("string"), "_", 1), lit(" "))
        vocabularies[column] = ordered.with_earlier("n_lower", SUM, lit(1)).rows.select(
            "value",
            (slot_offset + zeroifnull("n_lower")).alias("slot"),
            concat_ws("_", "column", suffix).alias("name"),
        )
        slot_offset += ordered.rows.count()
    return vocabularies


def encode_sparsely(df: DataFrame, vocabularies: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``n_slots``, each row's ``hot_slots`` in ascending order and the matching ``hot_names``.

    Out-of-vocabulary values are ignored.
    """
    require_columns(df, vocabularies, "the encoded table")
    entry_columns = [f"_{column}_entry" for column in vocabularies]
    lookups = {
        (column,): table.select("value", struct("slot", "name")).toDF(
            column, entry_column
        )
        for (column, table), entry_column in zip(vocabularies.items(), entry_columns)
    }
    entries = array(*entry_columns).cast("array<struct<slot: bigint, name: string>>")
    active_entries = sort_array(array_compact(entries))
    n_slots = lit(sum(table.count() for table in vocabularies.values())).cast("bigint")
    encoded = dict(
        zip(SPARSE_COLUMNS, (n_slots, active_entries["slot"], active_entries["name"]))
    )
    return join_lookups(df, lookups).withColumns(encoded).drop(*entry_columns)
