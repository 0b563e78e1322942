"""Blocking: group candidates into tasks of bounded size without shuffling document pairs.

Shingle sets with the same leader (their lowest candidate) are hash-partitioned into blocks. Each
task compares one *block pair*, ``left`` and ``right``. Only sets on the pair's ``met_on`` posting
lists are included; a null ``met_on`` includes all sets.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from viewcast.operators.joins import join_lookup

# Target number of shingles per block, and the minimum counted for each set when sizing blocks.
BLOCK_SHINGLES = 256_000
_MIN_SHINGLES = 500


def assign_blocks(shingle_sets: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each leader's sets into ``n_blocks`` blocks, based on their total size."""
    total_weight = F.sum(greatest("size", lit(_MIN_SHINGLES)))
    large_groups = (
        shingle_sets.groupBy("leader")
        .agg(ceil(total_weight / block_shingles).alias("n_blocks"))
        .where(col("n_blocks") > 1)
    )
    with_block_counts = join_lookup(shingle_sets, large_groups, ["leader"]).fillna(
        1, ["n_blocks"]
    )
    return with_block_counts.withColumn("block", xxhash64("leader", _block_index()))


def find_candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Find block pairs where one block probes a posting list that contains the other.

    Adaptive query execution handles join skew from posting lists shared by very many blocks.
    """
    probes = _group_by_posting_list(blocks, "probes", "reader")
    postings = _group_by_posting_list(blocks, "lists", "member")
    return _aggregate_block_pairs(probes.join(postings, "list"))


def find_cross_component_block_pairs(blocks: DataFrame) -> DataFrame:
    """Like ``find_candidate_block_pairs``, but skip pairs within the same known ``component``.

    Probes are first matched to other components on their posting lists, so same-component pairs
    are never enumerated.
    """
    probes = _group_by_posting_list(
        blocks, "probes", "reader", col("component").alias("own")
    )
    postings = _group_by_posting_list(
        blocks, "lists", "member", struct("component").alias("other")
    )
    cross_component_probes = probes.join(
        postings.select("list", "other").distinct(), "list"
    ).where(isnull("own") | ~col("own").eqNullSafe(col("other.component")))
    return _aggregate_block_pairs(
        cross_component_probes.join(postings, ["list", "other"])
    )


def build_tree_block_pairs(blocks: DataFrame) -> DataFrame:
    """Pair each block with itself and with its parent in a binary tree of its leader's blocks."""
    parent = xxhash64("leader", shiftright(_block_index(), 1))
    pair_cols = [
        col("block").alias("left"),
        explode(array("block", parent)).alias("right"),
    ]
    return (
        blocks.select(*pair_cols)
        .distinct()
        .withColumn("met_on", lit(None).cast("array<bigint>"))
    )


def apply_to_block_pairs(
    blocks: DataFrame,
    block_pairs: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``kernel`` once per block pair, on the sets selected by ``met_on``."""
    block_col = explode(array_distinct(array("left", "right"))).alias("block")
    return (
        blocks.join(block_pairs.select("*", block_col), "block")
        .where(isnull("met_on") | arrays_overlap("met_on", concat("probes", "lists")))
        .select(
            "left",
            "right",
            "block",
            "id",
            "text",
            "size",
            "n_copies",
            "probes",
            "lists",
        )
        .groupBy("left", "right")
        .applyInArrow(lambda table: kernel(table), schema)
    )


def _block_index() -> Column:
    return pmod(F.hash("id"), col("n_blocks"))


def _group_by_posting_list(
    blocks: DataFrame, lists_column: str, block_alias: str, *extra_keys: Column
) -> DataFrame:
    list_id = explode(array_distinct(flatten(collect_list(lists_column)))).alias("list")
    return blocks.groupBy(col("block").alias(block_alias), *extra_keys).agg(list_id)


def _aggregate_block_pairs(matches: DataFrame) -> DataFrame:
    left = least("reader", "member")
    right = greatest("reader", "member")
    pairs = matches.groupBy(left.alias("left"), right.alias("right"))
    return pairs.agg(collect_set("list").alias("met_on"))
