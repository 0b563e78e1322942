"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import shutil
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    read_rows,
    write_rows,
    write_tables,
)
from viewcast.operators.cleaning import join_category_titles
from viewcast.sources.tables import SCHEMAS, schema_to_ddl, read_table
from viewcast.streaming.features import (
    ChannelSnapshotStream,
)
from viewcast.streaming.runtime import read_parquet_stream


class Inbox:
    """Streaming source directories that receive the input tables' rows incrementally."""

    def __init__(self, spark, data_dir: str, folder: Path) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder

    def drop(self, table: str, part_index: int, num_parts: int) -> None:
        rows = read_rows(self.data_dir, table)[part_index::num_parts]
        write_rows(
            self.folder / table / f"{part_index}-of-{num_parts}.parquet", table, rows
        )

    def stream(self, table: str):
        df = read_parquet_stream(
            self.spark,
            str(self.folder / table),
            schema_to_ddl(SCHEMAS[table]),
            files_per_batch=1,
        )
        if table != "trending_videos":
            return df
        return join_category_titles(
            df, read_table(self.spark, self.data_dir, "video_categories")
        )


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    categories = [{"category_id": 1, "category": "Fun"}]
    return Inbox(spark, write_tables(tmp_path, video_categories=categories), tmp_path)


def write_sightings(inbox: Inbox, day_offsets: range) -> None:
    """Write one trending record for a single channel at each day offset from 2024-01-01."""
    base_row = {"channel_title": "A", "category_id": 1, "view_count": 1}
    rows = [
        {**base_row, "trending_date": datetime(2024, 1, 1) + timedelta(offset)}
        for offset in day_offsets
    ]
    write_rows(
        inbox.folder / "trending_videos" / f"{day_offsets.start}.parquet",
        "trending_videos",
        rows,
    )


def test_snapshot_state_stays_bounded_as_days_are_added(inbox, workspace):
    job = ChannelSnapshotStream(workspace, compact_every=2)
    state_sizes = []
    for month in range(5):
        write_sightings(inbox, range(30 * month, 30 * month + 30))
        job.start(inbox.stream("trending_videos")).awaitTermination()
        state_sizes.append(job.state().count())
    assert state_sizes == [7, 14, 7, 14, 7]
    assert job.read().first()[:3] == ("A", date(2024, 5, 29), 7)
