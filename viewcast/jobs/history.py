"""The sighting history table, which stores the latest version per video and trending timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from viewcast.checkpoints import checkpointed
from viewcast.columns import COUNTERS
from viewcast.operators.joins import join_lookup
from viewcast.operators.upsert import get_latest_per_key, split_null_keys
from viewcast.parallel import run_concurrently
from viewcast.sources.day_table import DayPartitionedTable, get_distinct_dates
from viewcast.sources.workspace import Workspace

_MERGE_KEY = ("video_id", "trending_date")
_COLUMNS = (
    *_MERGE_KEY,
    "channel_title",
    "category_id",
    *COUNTERS,
    "delivery_id",
    "version_at",
)

# Ordering by every non-key column makes the result independent of the merge order.
_VERSION_ORDER = (
    "version_at",
    "delivery_id",
    "view_count",
    "likes",
    "comment_count",
    "category_id",
    "channel_title",
)


def versions_from_sightings(sightings: DataFrame) -> DataFrame:
    """Convert sightings that have no delivery to history rows, versioned by arrival time."""
    version_cols = {
        "delivery_id": lit(None).cast("bigint"),
        "version_at": col("arrived_at"),
    }
    return sightings.withColumns(version_cols).select(*_COLUMNS)


def versions_from_deliveries(records: DataFrame) -> DataFrame:
    """Convert delivered records to history rows, versioned by fetch time."""
    return records.withColumn("version_at", col("fetched_at")).select(*_COLUMNS)


def merge_history(versions: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert ``versions`` into the history in one commit, quarantining rows with a null key.

    The merge key includes the timestamp, so only affected day partitions are read and rewritten.
    """
    history = _get_history_table(workspace)
    commit_number = history.log.next_number()
    valid_df, null_key_df = split_null_keys(versions, _MERGE_KEY)
    merged_df, affected_dates = (
        get_latest_per_key(valid_df, _MERGE_KEY, _VERSION_ORDER),
        [],
    )
    if commit_number > 0:
        batch = checkpointed(merged_df)
        affected_dates = get_distinct_dates(batch, "trending_date")
        merged_df = _upsert_batch(history.read(affected_dates), batch)
    with history.log.commit(commit_number) as commit:
        writes = [
            lambda: history.write(commit, merged_df, replacing=affected_dates),
            lambda: commit.write("quarantine", null_key_df),
        ]
        run_concurrently(workspace.spark, lambda write: write(), writes)
    return history.read()


def read_history(workspace: Workspace) -> DataFrame:
    """Read the history as of the last committed merge."""
    return _get_history_table(workspace).read()


def _get_history_table(workspace: Workspace) -> DayPartitionedTable:
    return DayPartitionedTable(workspace.log("history"), "sightings", "trending_date")


def _upsert_batch(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch, deduplicating only its keys so a small batch does not shuffle the history."""
    batch_keys = batch.select(*_MERGE_KEY, lit(True).alias("contested"))
    flagged_df = join_lookup(history, batch_keys, _MERGE_KEY)
    candidates = flagged_df.where("contested").drop("contested").unionByName(batch)
    unmatched_df = flagged_df.where(isnull("contested")).drop("contested")
    return unmatched_df.unionByName(
        get_latest_per_key(candidates, _MERGE_KEY, _VERSION_ORDER)
    )
