"""Predictions use the outputs published by the batch and streaming jobs."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.support import (
    make_input_df,
)
from viewcast.models.registry import load_production
from viewcast.operators.serving import FeatureStores, find_near_misses

COUNT = "channel_trending_videos_last_7d"
SCALED = "category_avg_n_views_7d"
NOON = datetime(2024, 2, 1, 12)
SIGHTINGS = [
    (channel, f"2024-01-{day:02}", "Fun", 1, 1, views)
    for day in range(1, 32)
    for channel, views in (("A", 10), ("B", 1000))
]


def make_stump_version(
    version_id: int, feature: str, threshold: float, stage: str = "production"
) -> dict:
    """Build a model version that outputs ``10 * version_id``, plus 1 at or above the threshold."""
    split = {"feature": feature, "threshold": threshold, "yes_node": 1, "no_node": 2}
    nodes = enumerate([split, {"leaf": 0.0}, {"leaf": 1.0}])
    return {
        "version_id": version_id,
        "created_at": NOON,
        "stage": stage,
        "base_score": 10.0 * version_id,
        "nodes": [{"tree": 0, "node": node_id, **node} for node_id, node in nodes],
    }


def load_stump_model(spark, feature: str, threshold: float):
    return load_production(
        make_input_df(
            spark, "model_versions", [make_stump_version(0, feature, threshold)]
        )
    )


@pytest.fixture
def stores(spark) -> FeatureStores:
    return FeatureStores(
        channel=make_input_df(
            spark, "channel_store", [{"channel_title": "A", COUNT: 1.0}]
        ),
        category=make_input_df(spark, "category_store", [{"category": "Fun"}]),
    )


def test_find_near_misses_normalizes_unicode_whitespace(spark):
    store = make_input_df(spark, "channel_store", [{"channel_title": "My Show"}])
    names = ["my\u3000show", "My\u00a0Show", "My-Show"]
    requests = make_input_df(
        spark, "prediction_requests", [{"channel": name} for name in names]
    )
    assert {row.channel for row in find_near_misses(requests, store).collect()} == set(
        names[:2]
    )
