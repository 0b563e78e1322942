"""A day-partitioned table in which each commit writes only the partitions it changes."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from viewcast.functions.dates import day_of
from viewcast.operators.joins import row_hash
from viewcast.sources import filesystem
from viewcast.sources.workspace import CommitLog, Workspace

_MAX_PIECES = 8


def get_distinct_dates(df: DataFrame, time_column: Column | str) -> list[str]:
    """Return the distinct non-null dates in a column as strings."""
    dates_df = (
        df.select(time_column).toDF("moment").select(day_of("moment").cast("string"))
    )
    return [day for (day,) in dates_df.dropna().distinct().collect()]


@dataclass(frozen=True)
class DayPartitionedTable:
    """A day-partitioned table stored in a commit log.

    Each commit has a manifest that maps every day to the commits containing its current rows.
    """

    log: CommitLog
    name: str
    time_column: str

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the given days, or all days by default. Other partitions are never opened."""
        manifest = self._listing()
        partition_paths = [
            self.log.home.path(f"{commit}/{self.name}/day={day}")
            for day in (manifest["days"] if days is None else days)
            for commit in manifest["days"].get(day, ())
        ]
        schema = StructType.fromJson(manifest["schema"])
        return self.log.home.spark.read.schema(schema).parquet(*partition_paths)

    def write(
        self, commit: Workspace, df: DataFrame, replacing: Collection[str]
    ) -> None:
        """Drop the day partitions in ``replacing`` and append ``df`` as part of a commit."""
        commits_by_day = {
            day: commits
            for day, commits in self._days().items()
            if day not in replacing
        }
        partitioned_df = _rebalance_by_day(
            df.withColumn("day", day_of(self.time_column))
        )
        partitioned_df.write.partitionBy("day").parquet(commit.path(self.name))
        for path in filesystem.glob_paths(
            commit.spark, commit.path(f"{self.name}/day=*")
        ):
            commits_by_day.setdefault(path.rpartition("=")[2], []).append(
                commit.root.rpartition("/")[2]
            )
        manifest_json = json.dumps(
            {"schema": df.schema.jsonValue(), "days": commits_by_day}
        )
        filesystem.write_text(
            commit.spark, commit.path(f"{self.name}.json"), manifest_json
        )

    def append(self, commit: Workspace, df: DataFrame) -> None:
        """Append rows and compact fragmented partitions as part of a commit."""
        days_to_compact = [
            day for day, commits in self._days().items() if len(commits) >= _MAX_PIECES
        ]
        self.write(
            commit,
            df.unionByName(self.read(days_to_compact)) if days_to_compact else df,
            days_to_compact,
        )

    def _days(self) -> dict[str, list[str]]:
        return {} if self.log.is_empty() else self._listing()["days"]

    def _listing(self) -> dict:
        path = self.log.latest().path(f"{self.name}.json")
        return json.loads(filesystem.read_text(self.log.home.spark, path))


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    """Repartition by day to avoid small files, splitting large days across several tasks.

    Spark ignores the rebalance hint without adaptive query execution (AQE), which stateful streams
    disable for their micro-batches. Fall back to range partitioning in that case.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", col("day"))
    return df.repartitionByRange("day", row_hash(df))
