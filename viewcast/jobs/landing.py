"""Ingestion: store fetched files, validate them, and load the valid ones into typed tables."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from viewcast.checkpoints import checkpointed, checkpoint_with_metrics
from viewcast.columns import OK
from viewcast.operators.deliveries import (
    accepted_records,
    category_documents,
    category_rows,
    name_delivered_categories,
    parse_lines,
    verdicts,
)
from viewcast.operators.periods import sort_partitions_by_day
from viewcast.operators.upsert import get_latest_per_key
from viewcast.parallel import repartition_small_scan
from viewcast.sources.workspace import Workspace

# Each load broadcasts its delivery ids, so larger backlogs are split into multiple loads.
MAX_LOAD_DELIVERIES = 1_000_000


class LandingZone:
    """Storage for all deliveries ingested into a workspace.

    Each load writes its raw files, validation results, records, categories and facts in one
    commit. Accepted deliveries are never reprocessed, so reruns and restarts are idempotent. A
    rejected delivery is revalidated when its files change.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._log = workspace.log("landing")

    def land(self, deliveries: DataFrame) -> None:
        """Ingest new deliveries and previously rejected ones whose files have changed.

        Only ids are joined against earlier loads, which avoids shuffling file contents.
        """
        commit_number = self._log.next_number()
        if commit_number == 0:
            self._load(deliveries, commit_number)
            return
        pending_df, metrics = checkpoint_with_metrics(
            self._not_accepted(deliveries), n=count("*")
        )
        n_loads = math.ceil(metrics["n"] / MAX_LOAD_DELIVERIES)
        for bucket in range(n_loads):
            ids = pending_df.where(
                pmod(xxhash64("delivery_id"), lit(n_loads)) == bucket
            )
            batch = deliveries.join(broadcast(ids), "delivery_id")
            already_rejected = array_contains(
                "refused_contents", content_hash()
            ).eqNullSafe(True)
            if self._load(
                batch.where(~already_rejected).select(*deliveries.columns),
                commit_number,
            ):
                commit_number += 1

    def raw(self) -> DataFrame:
        """Return both unmodified files of every delivery, one row per validation attempt."""
        return self._log.read_all("raw")

    def verdicts(self) -> DataFrame:
        """Return the latest validation result for each delivery."""
        all_results = self._log.read_all("verdicts")
        return get_latest_per_key(all_results, ["delivery_id"], ["load"]).drop("load")

    def rejected(self) -> DataFrame:
        """Return the currently rejected deliveries, with the reason in ``status``."""
        return self.verdicts().where(col("status") != OK)

    def records(self) -> DataFrame:
        return self._log.read_all("records")

    def facts(self) -> DataFrame:
        """Return the ingested records, each with the category title from its own delivery."""
        return self._log.read_all("facts")

    def _not_accepted(self, deliveries: DataFrame) -> DataFrame:
        """Return the incoming ids not yet accepted, with content hashes of rejected attempts."""
        accepted_df = self._log.read_all("verdicts").where(col("status") == OK)
        ids = (
            deliveries.select("delivery_id")
            .distinct()
            .join(accepted_df, "delivery_id", "left_anti")
        )
        attempts = ids.join(self._log.read_all("contents"), "delivery_id", "left")
        return attempts.groupBy("delivery_id").agg(
            collect_set("content").alias("refused_contents")
        )

    def _load(self, deliveries: DataFrame, commit_number: int) -> bool:
        """Load a batch and return whether it was committed. Only the first commit may be empty."""
        ((n_rows, n_ids),) = deliveries.agg(
            count("*"), count_distinct("delivery_id")
        ).collect()
        if n_rows == 0 and commit_number > 0:
            return False
        if n_ids < n_rows:
            # Deduplication shuffles whole files, so only run it when there are duplicate ids.
            order_cols = ["fetched_at", "facts_csv", "categories_json"]
            deliveries = get_latest_per_key(deliveries, ["delivery_id"], order_cols)
        with self._log.commit(commit_number) as commit:
            raw_df = repartition_small_scan(commit.write("raw", deliveries))
            lines = checkpointed(parse_lines(raw_df))
            tables = commit.write_all(
                verdicts=verdicts(lines).withColumn("load", lit(commit_number)),
                categories=category_rows(category_documents(raw_df)),
                contents=raw_df.select("delivery_id", content_hash().alias("content")),
            )
            records = accepted_records(lines, tables["verdicts"])
            facts = name_delivered_categories(records, tables["categories"])
            commit.write_all(
                records=sort_partitions_by_day(records),
                facts=sort_partitions_by_day(facts),
            )
        return True


def content_hash() -> Column:
    """Hash a delivery's two files, distinguishing a missing file from an empty one."""
    return xxhash64(isnull("facts_csv"), "facts_csv", "categories_json")
