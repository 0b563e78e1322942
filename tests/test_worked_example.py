"""A 14-row worked example covering features, training set, baselines and serving tables."""

from __future__ import annotations

from dataclasses import replace
from math import inf, log1p

import pytest

from tests.support import assert_same_rows, make_facts_df
from viewcast.operators.training_rows import build_feature_rows
from viewcast.settings import FeatureSettings

SETTINGS = FeatureSettings(train_days=7, validation_days=2)
TOLERANCE = 1e-6

SIGHTINGS = [
    ("A", "2024-01-01", "Music", 10, 1, 100),
    ("A", "2024-01-01", "Music", 10, 1, 100),
    ("C", "2024-01-01", "Sports", 5, 5, 50),
    ("A", "2024-01-07", "Music", 20, 3, 300),
    ("A", "2024-01-07", "Sports", 10, 2, 200),
    ("B", "2024-01-07", "Sports", 0, 4, 400),
    ("A", "2024-01-08", "Music", 30, 7, 700),
    (None, "2024-01-08", "Music", None, None, 200),
    ("E", "2024-01-09", "Sports", 10, 2, 500),
    ("B", "2024-01-10", "News & Politics", 0, 0, 0),
    ("A", "2024-01-10", "Music", 40, 8, 800),
    ("B", "2024-01-09", "Sports", 1, 1, None),
    ("B", None, "Sports", 1, 1, 10),
    ("D", "2024-01-12", "Sports", 1, 1, None),
]


@pytest.fixture(scope="module")
def facts(spark):
    return make_facts_df(spark, SIGHTINGS)


def test_rolling_features(facts):
    features_df = build_feature_rows(facts, SETTINGS)
    assert_same_rows(
        features_df.select(
            "split", "channel_title", "is_weekday", *SETTINGS.rolling_features()
        ),
        [
            ("train", "A", 1, 1, 100, 1, 10, 1, 100, 1, 10),
            ("train", "C", 1, 1, 50, 5, 10, 1, 50, 5, 10),
            ("train", "A", 0, 2, 200, 2, 40 / 3, 3, 200, 2, 15),
            ("train", "A", 0, 3, 650 / 3, 11 / 3, 130 / 3, 3, 200, 2, 15),
            ("train", "B", 0, 3, 650 / 3, 11 / 3, 130 / 3, 1, 400, 4, inf),
            ("validation", "A", 1, 3, 400, 10 / 3, 24, 3, 400, 4, 20),
            ("validation", "unk", 1, 3, 400, 10 / 3, 24, 1, 200, 0, inf),
            ("validation", "E", 1, 3, 1100 / 3, 8 / 3, 55, 1, 500, 2, 50),
            ("validation", "B", 1, 1, 0, 0, None, 2, 200, 2, inf),
            ("validation", "A", 1, 4, 500, 4.5, 200 / 9, 4, 500, 5, 20),
        ],
    )
