"""Backtest replays reuse precomputed daily features and match a full recompute at each cutoff."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows
from viewcast.functions.dates import timestamp_literal
from viewcast.operators import training_rows
from viewcast.operators.cleaning import clean_recent
from viewcast.operators.rolling import with_rolling_features
from viewcast.operators.training_rows import FeaturedDays, build_feature_rows
from viewcast.plans import training
from viewcast.plans.inputs import load_facts
from viewcast.settings import DEFAULT_FEATURES, FeatureSettings, TrainingSettings
from viewcast.small_tables import create_small_dataframe

SHORT_WINDOW_SETTINGS = FeatureSettings(
    horizons=(2, 4), train_days=8, validation_days=2
)
SCHEMA = (
    "channel_title string, trending_date timestamp_ntz, category string,"
    " likes bigint, comment_count bigint, view_count bigint"
)


@pytest.fixture(scope="module")
def facts(spark):
    """Synthetic facts, each duplicated, with a gap on January 21-23 and null views on 28-30."""
    rows = []
    for i in range(190):
        timestamp = datetime(2024, 1, 1) + timedelta(hours=5 * i)
        views = None if 28 <= timestamp.day <= 30 else 100 + i * i
        if not 21 <= timestamp.day <= 23:
            rows += [
                (("A", "B", None)[i % 3], timestamp, "XY"[i % 2], i % 5, i, views)
            ] * 2
    return create_small_dataframe(spark, rows, SCHEMA)


@pytest.mark.parametrize(
    ("cutoff", "settings"),
    [
        pytest.param("2024-01-27 11:00:00", SHORT_WINDOW_SETTINGS, id="within a day"),
        pytest.param("2024-01-23 12:00:00", SHORT_WINDOW_SETTINGS, id="in a gap"),
        pytest.param(
            "2024-01-30 12:00:00", SHORT_WINDOW_SETTINGS, id="after unusable rows"
        ),
        pytest.param(
            "2024-02-09 00:00:00", SHORT_WINDOW_SETTINGS, id="after the stored days"
        ),
        pytest.param(
            "2023-12-01 00:00:00", SHORT_WINDOW_SETTINGS, id="before all rows"
        ),
        pytest.param(
            "2024-02-03 11:00:00",
            replace(SHORT_WINDOW_SETTINGS, include_current_day=False),
            id="lagged",
        ),
    ],
)
def test_replay_matches_full_recompute(facts, cutoff, settings):
    cutoffs = timestamp_literal("2024-01-23 12:00:00"), timestamp_literal(
        "2024-02-06 12:00:00"
    )
    as_of_df = facts.where(col("trending_date") <= timestamp_literal(cutoff))
    replayed_df = FeaturedDays.of(facts, *cutoffs, settings).replayed(
        as_of_df, settings
    )
    assert_same_rows(replayed_df, build_feature_rows(as_of_df, settings).collect())


def test_backtest_reuses_rolling_features_across_replays(spark, small_dir, monkeypatch):
    row_counts = []

    def rolling_features_spy(df, *args):
        row_counts.append(df.count())
        return with_rolling_features(df, *args)

    monkeypatch.setattr(training_rows, "with_rolling_features", rolling_features_spy)
    monkeypatch.setattr(training, "DEFAULT_TRAINING", TrainingSettings(final_rounds=1))
    assert training.backtest_model(spark, small_dir).count() == 4
    single_replay_df, _ = clean_recent(load_facts(spark, small_dir), DEFAULT_FEATURES)
    assert sum(row_counts) < 2 * single_replay_df.count()
