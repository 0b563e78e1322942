"""Jobs that update stored tables are restartable, idempotent and accept out-of-order input."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    write_tables,
)
from viewcast.jobs.history import versions_from_sightings, merge_history
from viewcast.jobs.landing import LandingZone
from viewcast.plans.feature_store import feature_refresh, feature_upsert
from viewcast.plans.feature_store_sql import FEATURE_REFRESH
from viewcast.plans.features import rolling_features, weekly_snapshot_backfill
from viewcast.plans.features_sql import INCREMENTAL_ROLLING_REFRESH, ROLLING_FEATURES
from viewcast.plans.quality import clean_facts, cleaning_audit
from viewcast.sources.tables import read_table


def test_corrected_delivery_is_ingested_exactly_once(spark, workspace):
    # Synthetic file contents.
    header = "channelTitle,trending_date,categoryId,likes,comment_count,view_count"
    document = '{"items": [{"id": "1", "snippet": {"title": "Fun"}}]}'
    zone = LandingZone(workspace)

    def ingest(views: int, categories_json: str | None) -> list[str]:
        facts_csv = f"{header}\nA,2024-01-01,1,1,1,{views}"
        delivery = {
            "delivery_id": 1,
            "facts_csv": facts_csv,
            "categories_json": categories_json,
        }
        zone.land(make_input_df(spark, "raw_deliveries", [delivery]))
        return [row.status for row in zone.verdicts().collect()]

    assert ingest(5, None) == ingest(5, None) == ["no_categories_file"]
    assert ingest(5, document) == ingest(5, document) == ingest(6, document) == ["ok"]
    assert_same_rows(zone.facts().select("category", "view_count"), [("Fun", 5)])
    assert zone.raw().count() == 2


def test_single_day_batch_rewrites_only_its_history_partition(spark, workspace):
    def make_versions(days: range, views: int):
        rows = [
            {
                "video_id": "v",
                "trending_date": datetime(2024, 1, day),
                "view_count": views,
            }
            for day in days
        ]
        return versions_from_sightings(make_input_df(spark, "trending_videos", rows))

    before_df = merge_history(make_versions(range(1, 4), 1), workspace)
    after_df = merge_history(make_versions(range(2, 3), 2), workspace)
    new_files = set(after_df.inputFiles()) - set(before_df.inputFiles())
    assert {Path(file).parent.name for file in new_files} == {"day=2024-01-02"}
    assert [row.view_count for row in after_df.orderBy("trending_date").collect()] == [
        1,
        2,
        1,
    ]


def test_backfill_rerun_overwrites_and_returns_only_its_run_dates(
    spark, workspace, tmp_path
):
    def run_backfill(*timestamps: datetime) -> list:
        base_row = {"channel_title": "A", "category_id": 1, "view_count": 1}
        data_dir = write_tables(
            tmp_path / f"from-{timestamps[0]:%m}-to-{timestamps[-1]:%d}",
            trending_videos=[
                {**base_row, "trending_date": t, "arrived_at": t} for t in timestamps
            ],
            video_categories=[{"category_id": 1, "category": "Fun"}],
        )
        result = weekly_snapshot_backfill(spark, data_dir, workspace.root)
        return sorted(row.run_date for row in result.collect())

    initial_dates = run_backfill(datetime(2023, 1, 1), datetime(2024, 3, 1))
    rerun_dates = run_backfill(datetime(2023, 1, 1), datetime(2024, 3, 15))
    assert (len(initial_dates), len(rerun_dates), rerun_dates[:-2]) == (
        26,
        26,
        initial_dates[2:],
    )
    assert run_backfill(datetime(2024, 3, 15)) == rerun_dates[-1:]
