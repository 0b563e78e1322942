"""Identity resolution for channel ids that have shared a title."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    nullif,
    some,
    when,
)

from viewcast.checkpoints import checkpointed, checkpoint_with_metrics
from viewcast.columns import UNKNOWN
from viewcast.operators.joins import join_lookup


def assign_identity_groups(sightings: DataFrame) -> DataFrame:
    """Group channel ids connected by shared titles, adding each group's smallest id and size."""
    title = nullif("channel_title", lit(UNKNOWN)).alias("title")
    channel_titles = checkpointed(
        sightings.dropna(subset=["channel_id"]).select("channel_id", title).distinct()
    )
    # Linking each id to its title's smallest id takes one edge per id instead of one per pair.
    shared_titles = (
        channel_titles.dropna()
        .groupBy("title")
        .agg(F.min("channel_id").alias("low"), count("*").alias("n_ids"))
        .where(col("n_ids") > 1)
    )
    links = join_lookup(channel_titles, shared_titles, ["title"], "inner").select(
        col("channel_id").alias("high"), "low"
    )
    roots = connected_components(links.where(col("high") != col("low")))
    members = join_lookup(
        channel_titles, roots.toDF("channel_id", "root"), ["channel_id"]
    ).withColumn("group_id", coalesce("root", "channel_id"))
    group_sizes = members.groupBy("group_id").agg(
        count_distinct("channel_id").alias("n_ids"),
        count_distinct("title").alias("n_titles"),
    )
    assignments = members.select("channel_id", "group_id").distinct()
    return join_lookup(assignments, group_sizes, ["group_id"]).select(
        *assignments.columns, "n_ids", "n_titles"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each node (``high``) to the smallest node (``low``) in its connected component.

    Input edges point from ``high`` to ``low``. Large-star and small-star steps alternate until
    convergence. Neither adds edges, and long chains shrink geometrically (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Root nodes have no output row.
    """
    links = checkpointed(links)
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_links = (
            next(steps)(links).groupBy("high", "low").agg(some("moved").alias("moved"))
        )
        links, metrics = checkpoint_with_metrics(updated_links, moved=count_if("moved"))
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    return links.select("high", "low")


def _min_neighbours(links: DataFrame, node_column: str) -> DataFrame:
    return links.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` node with that node's smallest lower neighbour, if any."""
    return join_lookup(links, _min_neighbours(links, "low"), ["low"]).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Reconnect each node and its other lower neighbours to its smallest neighbour."""
    is_moved = col("low") != col("lowest")
    return join_lookup(links, _min_neighbours(links, "high"), ["high"]).select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        is_moved.alias("moved"),
    )
