from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import SimulatedJobFailure, assert_same_rows, configured
from viewcast.checkpoints import get_checkpoint_dir
from viewcast.small_tables import create_small_dataframe
from viewcast.sources import day_table
from viewcast.sources.day_table import DayPartitionedTable
from viewcast.sources.workspace import CommitConflict, Workspace


def test_failed_commit_is_not_visible_and_can_be_retried(spark, workspace):
    log = workspace.log("numbers")
    with pytest.raises(FileNotFoundError):
        log.read_latest("rows")
    with log.commit() as commit:
        commit.write("rows", spark.range(1))
    with pytest.raises(SimulatedJobFailure), log.commit() as commit:
        commit.write("rows", spark.range(100))
        raise SimulatedJobFailure
    assert log.read_latest("rows").count() == 1

    with log.commit() as commit:
        commit.write("rows", spark.range(2))
    assert list(log.commits()) == [0, 1]
    assert (log.read_latest("rows").count(), log.read_all("rows").count()) == (2, 3)


def test_concurrent_commit_finishing_last_raises_conflict(spark, workspace):
    log = workspace.log("numbers")
    with pytest.raises(CommitConflict), log.commit() as slow_commit:
        slow_commit.write("rows", spark.range(7))
        with log.commit() as fast_commit:
            fast_commit.write("rows", spark.range(5))
    assert log.read_all("rows").count() == 5


def test_commit_aborts_on_conflict_just_before_marker_write(workspace, monkeypatch):
    log = workspace.log("numbers")
    original_mark = Workspace.mark

    def mark_after_concurrent_commit(commit_dir: Workspace, name: str) -> None:
        monkeypatch.undo()
        with log.commit(0) as concurrent_commit:
            concurrent_commit.mark("rival")
        original_mark(commit_dir, name)

    monkeypatch.setattr(Workspace, "mark", mark_after_concurrent_commit)
    with pytest.raises(CommitConflict), log.commit():
        pass
    assert log.latest().has("rival")


def test_day_table_prunes_and_compacts_partitions(spark, workspace, monkeypatch):
    monkeypatch.setattr(day_table, "_MAX_PIECES", 2)
    table = DayPartitionedTable(workspace.log("events"), "rows", "seen_on")
    for batch_id, days in enumerate([(1, 2), (2,), (2, 3)]):
        rows = [(date(2024, 1, day), batch_id) for day in days]
        with table.log.commit() as commit:
            table.append(
                commit, create_small_dataframe(spark, rows, "seen_on date, number int")
            )
    second_day_df = table.read(["2024-01-02", "2024-01-09"])
    assert_same_rows(second_day_df.select("number"), [(0,), (1,), (2,)])
    assert len({Path(file).parent for file in second_day_df.inputFiles()}) == 1
    assert (table.read().count(), table.read([]).count()) == (5, 0)


def test_day_table_limits_file_count_without_aqe(spark, workspace):
    table = DayPartitionedTable(workspace.log("events"), "rows", "seen_on")
    # Every input partition spans all 30 days, and half of the rows fall on the first day.
    day_expr = (
        "date_add(DATE '2024-01-01', int(if(id % 60 < 30, id % 60, 0))) AS seen_on"
    )
    df = spark.range(0, 2_400, numPartitions=8).selectExpr("id", day_expr)
    with configured(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ), table.log.commit() as commit:
        table.append(commit, df)
    assert_same_rows(table.read(), df.collect())
    assert len(table.read().inputFiles()) < 30 + 8
    assert len(table.read(["2024-01-01"]).inputFiles()) > 1


def test_partitioned_write_overwrites_only_affected_partitions(spark, workspace):
    schema = "week int, value string"
    workspace.write(
        "weeks",
        create_small_dataframe(spark, [(1, "old"), (2, "old")], schema),
        ["week"],
    )
    stored_df = workspace.write(
        "weeks", create_small_dataframe(spark, [(2, "new")], schema), ["week"]
    )
    assert_same_rows(stored_df, [(1, "old"), (2, "new")])


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf = {"spark.checkpoint.dir": checkpoint_dir}
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session(None))
