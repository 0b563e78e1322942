"""Skew-aware operators match the standard operators' results and balance hot keys across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array,
    col,
    floor,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    plan_of,
    make_input_df,
)
from viewcast.operators.identity import assign_identity_groups
from viewcast.operators.joins import BROADCAST_BYTES, join_lookup
from viewcast.operators.ordered import MAX, MIN, SUM, OrderedRows
from viewcast.streaming.runtime import AVAILABLE_NOW_TRIGGER, start, read_parquet_stream


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="module")
def rows(spark):
    """Skewed input where half of the rows have key 0 and a quarter have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 4 == 1, col("id") % 400)
    value = when(col("id") % 7 > 0, col("id") * 37 % 101)
    return spark.range(4_000).withColumns({"key": key, "value": value})


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(300).select(
        (col("id") % 200).alias("key"), col("id").alias("found")
    )


def max_group_fraction(df, group_col) -> float:
    sizes = [size for _, size in df.groupBy(group_col).count().collect()]
    return max(sizes) / sum(sizes)


def max_partition_fraction(df) -> float:
    return max_group_fraction(df, spark_partition_id())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, as_if_large, how):
    joined_df = join_lookup(rows, lookup, ["key"], how)
    assert "SortMergeJoin" in plan_of(joined_df)
    assert_same_rows(joined_df, rows.join(lookup, "key", how).collect())


def test_salting_distributes_hot_and_null_keys(rows, lookup, as_if_large):
    assert max_partition_fraction(rows.join(lookup, "key", "left")) > 0.5
    assert max_partition_fraction(join_lookup(rows, lookup, ["key"])) < 0.2


def test_salting_distributes_duplicate_rows(spark, lookup, as_if_large):
    zero_key = floor(col("id") / 4_000)
    duplicates_df = spark.range(4_000, numPartitions=64).select(zero_key.alias("key"))
    joined_df = join_lookup(duplicates_df, lookup, ["key"])
    assert max_partition_fraction(joined_df) < 0.3
    assert_same_rows(joined_df, duplicates_df.join(lookup, "key").collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_keys_in_streaming_join(
    spark, rows, lookup, workspace, as_if_large, how
):
    schema = workspace.write("rows", rows).schema
    stream_df = join_lookup(
        read_parquet_stream(spark, workspace.path("rows"), schema), lookup, ["key"], how
    )
    writer = stream_df.withColumn("task", spark_partition_id()).writeStream.format(
        "parquet"
    )
    writer = writer.option("path", workspace.path("joined"))
    start(writer, workspace, "joined", AVAILABLE_NOW_TRIGGER).awaitTermination()

    joined_df = workspace.read("joined")
    assert max_group_fraction(joined_df, "task") < 0.3
    assert_same_rows(joined_df.drop("task"), rows.join(lookup, "key", how).collect())


def test_lookup_is_broadcast_only_below_byte_threshold(spark, rows, lookup):
    wide_lookup_df = lookup.withColumn("found", struct(array(repeat(lit("x"), 1_000))))
    with configured(spark, {BROADCAST_BYTES: "100000"}):
        assert "SortMergeJoin" not in plan_of(join_lookup(rows, lookup, ["key"]))
        assert "SortMergeJoin" in plan_of(join_lookup(rows, wide_lookup_df, ["key"]))


@pytest.mark.parametrize("fold", [SUM, MAX, MIN], ids=["sum", "max", "min"])
def test_sliced_running_aggregates_match_single_window(rows, as_if_large, fold):
    value = col("value")
    keyed_df = rows.dropna(subset=["key"])
    ordered = OrderedRows.of(keyed_df, "key", ["id"])
    assert max_partition_fraction(ordered.sliced) < 0.2

    window = Window.partitionBy("key").orderBy("id")
    expected = keyed_df.select(
        "*",
        fold.aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        fold.aggregate(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    actual = ordered.with_earlier("earlier", fold, value).with_later(
        "later", fold, value
    )
    assert_same_rows(actual.rows, expected.collect())


def test_identity_groups_handle_long_chain_and_widely_shared_title(spark):
    chain_ids = [f"c{i:03}" for i in range(200)]
    random.Random(0).shuffle(chain_ids)
    shared_title_ids = [f"s{i:03}" for i in range(300)]
    id_title_pairs = [
        *[
            (channel_id, f"t{i + offset}")
            for i, channel_id in enumerate(chain_ids)
            for offset in (0, 1)
        ],
        *[(channel_id, "popular") for channel_id in shared_title_ids],
        *[
            (channel_id, title)
            for channel_id in ("c000", "s000", "loner")
            for title in ("unk", None)
        ],
        (None, "t0"),
        (None, "popular"),
    ]
    records = [
        {"channel_id": channel_id, "channel_title": title}
        for channel_id, title in id_title_pairs
    ]
    assert_same_rows(
        assign_identity_groups(make_input_df(spark, "trending_videos", records)),
        [
            *[(channel_id, "c000", 200, 201) for channel_id in chain_ids],
            *[(channel_id, "s000", 300, 1) for channel_id in shared_title_ids],
            ("loner", "loner", 1, 0),
        ],
    )
