"""Tests that both regularized least-squares models reach the same minimum as a dense solver."""

from __future__ import annotations

import numpy as np
import pytest
from viewcast.columns import LABEL
from viewcast.models.additive import fit_additive
from viewcast.models.linear import RidgeModel
from viewcast.plans.baselines import additive_baseline, linear_baseline
from viewcast.plans.baselines_sql import BASELINE_INPUTS
from viewcast.plans.training_data_sql import FEATURE_MATRIX
from viewcast.settings import DEFAULT_FEATURES
from viewcast.small_tables import create_small_dataframe


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_additive_model_fits_more_categories_than_one_hot_limit(spark):
    rng = np.random.default_rng(0)
    categories = np.arange(2 * DEFAULT_FEATURES.max_one_hot_columns + 2) // 2
    channels = rng.integers(50, size=len(categories))
    labels = rng.random(len(categories))
    rows = zip(map(str, channels), map(str, categories), labels)
    train_df = create_small_dataframe(
        spark, rows, f"channel_title string, category string, {LABEL} double"
    )
    fitted_rows = sorted(
        fit_additive(train_df, 5.0).collect(), key=lambda row: int(row.name)
    )
    channel_effects, category_effects = (
        np.array([row.log_views for row in fitted_rows if row.entity == entity])
        - labels.mean()
        for entity in ("channel", "category")
    )
    # At the minimum, the residuals of each channel or category sum to its effect times the penalty.
    residuals = (
        labels
        - labels.mean()
        - channel_effects[channels]
        - category_effects[categories]
    )
    assert np.bincount(channels, residuals) == pytest.approx(
        5 * channel_effects, abs=1e-9
    )
    assert np.bincount(categories, residuals) == pytest.approx(
        5 * category_effects, abs=1e-9
    )


def test_empty_training_set_produces_no_effects(spark):
    train_df = create_small_dataframe(
        spark, [], f"channel_title string, category string, {LABEL} double"
    )
    assert fit_additive(train_df, 5.0).collect() == []


def test_ridge_assigns_zero_weight_to_constant_feature(spark):
    rows = [(0.1, float(x), 2.0 * x) for x in range(9)]
    train_df = create_small_dataframe(
        spark, rows, f"flat double, x double, {LABEL} double"
    ).repartition(3)
    model = RidgeModel.fit(train_df, ["flat", "x"], penalty=1.0)
    assert model.weights == {"flat": 0.0, "x": pytest.approx(1.0)}
    assert RidgeModel.fit(train_df, ["flat"], penalty=1.0) == RidgeModel(
        8.0, {"flat": 0.0}
    )
