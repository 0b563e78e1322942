"""A persisted table of rolling channel totals, updated incrementally from batches of facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from viewcast.checkpoints import checkpointed
from viewcast.columns import DAY, TOTALS
from viewcast.operators.cleaning import deduplicate_usable
from viewcast.operators.incremental import recompute_affected_totals, filter_new_rows
from viewcast.operators.periods import (
    checkpoint_with_day_range,
    sort_partitions_by_day,
    filter_day_range,
)
from viewcast.sources.keyed_table import KeyedTable
from viewcast.sources.workspace import Workspace


class RollingChannelTotals:
    """Rolling totals per channel and day that always match a full recompute."""

    def __init__(self, workspace: Workspace, days: int = 7) -> None:
        self._log = workspace.log(f"channel_totals_{days}d")
        self._table = KeyedTable(
            self._log, keys=["channel_title", DAY], order=["revision"]
        )
        self._days = days

    def fold_in(self, facts: DataFrame) -> None:
        """Merge a batch, including arbitrarily late rows. Previously ingested rows are ignored.

        Only the new rows and the changed totals are written, in a single commit.
        """
        revision = self._log.next_number()
        new_df, first_day, last_day = checkpoint_with_day_range(
            deduplicate_usable(facts), "trending_date"
        )
        stored_totals_df = None
        if revision > 0:
            existing_df = filter_day_range(
                self._log.read_all("sightings"), first_day, last_day
            )
            new_df = checkpointed(filter_new_rows(new_df, existing_df))
            stored_totals_df = self._table.versions()
        changes_df = recompute_affected_totals(
            new_df, stored_totals_df, self._days
        ).withColumn("revision", lit(revision))
        self._table.upsert(changes_df, sightings=sort_partitions_by_day(new_df))

    def read(self) -> DataFrame:
        """Return the totals. ``change_kind`` indicates how the latest batch affected each row."""
        is_latest = col("revision") == self._log.next_number() - 1
        change_kind = when(is_latest, col("change_kind")).otherwise("same")
        return self._table.read().select(
            "channel_title", DAY, *TOTALS, change_kind.alias("change_kind")
        )
