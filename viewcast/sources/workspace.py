"""Storage for tables shared between jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from viewcast.checkpoints import get_checkpoint_dir
from viewcast.functions.names import column_named
from viewcast.parallel import run_concurrently
from viewcast.sources import filesystem

_COMPLETE_MARKER = "_COMPLETE"
_COMMITTED_MARKER = "_COMMITTED"
_WITHDRAWN_MARKER = "_WITHDRAWN"


class CommitConflict(RuntimeError):
    """Raised when another job has committed the same version."""


@dataclass(frozen=True)
class Workspace:
    """A directory of named Parquet tables."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Workspace:
        """Return the workspace at ``root``, or a new one in the shared checkpoint directory."""
        return cls(
            spark, root or f"{get_checkpoint_dir(spark)}/workspace-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def has(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path(name))

    def has_table(self, name: str) -> bool:
        """Return whether the table's last write completed.

        Checks the completion marker because an interrupted write also leaves a directory.
        """
        return self.has(f"{name}/{_COMPLETE_MARKER}")

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        filesystem.write_text(self.spark, self.path(name), "")

    def folder(self, name: str) -> Workspace:
        return Workspace(self.spark, self.path(name))

    def log(self, name: str) -> CommitLog:
        return CommitLog(self.folder(name))

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise FileNotFoundError(f"no job has written {self.path(name)} yet")
        return self.spark.read.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the stored files.

        With ``partition_by``, only the partitions present in ``df`` are overwritten.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "dynamic"
            )
        writer.parquet(self.path(name), compression="snappy")
        self.mark(f"{name}/{_COMPLETE_MARKER}")
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return (
            stored_df.select(*map(column_named, df.columns))
            if partition_by
            else stored_df
        )

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite tables concurrently and return DataFrames backed by the stored files."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))


@dataclass(frozen=True)
class CommitLog:
    """An append-only log of versioned workspaces, each published atomically.

    Stores tables that are read while a job updates them. Nothing is ever overwritten: an
    interrupted attempt leaves a directory without a commit marker, which readers skip.
    Only one writer is supported at a time. If two writers overlap, at least one fails.
    """

    home: Workspace

    def commits(self) -> dict[int, Workspace]:
        """Return the completed commits keyed by version, oldest first."""
        names = self._finished()
        commits = {
            int(name.partition("-")[0]): self.home.folder(name) for name in names
        }
        if len(commits) < len(names):
            raise CommitConflict(f"two commits share a number in {self.home.root}")
        return commits

    def is_empty(self) -> bool:
        return not self.commits()

    def latest(self) -> Workspace:
        commits = self.commits()
        if not commits:
            raise FileNotFoundError(
                f"nothing has been committed to {self.home.root} yet"
            )
        return commits[max(commits)]

    def next_number(self) -> int:
        return max(self.commits(), default=-1) + 1

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[Workspace]:
        """Yield a workspace that is committed if the block exits without an error.

        For optimistic concurrency control, call ``next_number`` before reading and pass the result
        as ``version``. The commit then fails if another job has committed in the meantime.
        """
        version = self.next_number() if version is None else version
        version_pattern = f"{version:010d}-*"
        conflict = CommitConflict(f"{self.home.root} already has a commit {version}")
        attempt = self.home.folder(f"{version:010d}-{uuid.uuid4().hex[:8]}")
        yield attempt
        if self._finished(version_pattern):
            raise conflict
        attempt.mark(_COMMITTED_MARKER)
        # If two writers race past the first check, the later one sees both markers here.
        if len(self._finished(version_pattern)) > 1:
            attempt.mark(_WITHDRAWN_MARKER)
            raise conflict

    def read_latest(self, table: str) -> DataFrame:
        """Read the latest version of a table stored as a full snapshot per commit."""
        return self.read(table, [self.latest()])

    def read_all(self, table: str) -> DataFrame:
        """Read an append-only table across all commits."""
        return self.read(table, list(self.commits().values()))

    def read(self, table: str, commits: Sequence[Workspace]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(
                f"nothing has been committed to {self.home.root} yet"
            )
        return self.home.spark.read.parquet(*[commit.path(table) for commit in commits])

    def _finished(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of commits matching a glob, excluding withdrawn ones."""
        marker_pattern = self.home.path(
            f"{pattern}/{{{_COMMITTED_MARKER},{_WITHDRAWN_MARKER}}}"
        )
        markers = [
            path.split("/")[-2:]
            for path in filesystem.glob_paths(self.home.spark, marker_pattern)
        ]
        withdrawn = {name for name, marker in markers if marker == _WITHDRAWN_MARKER}
        return [name for name, _ in markers if name not in withdrawn]
