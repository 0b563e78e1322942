from __future__ import annotations

from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth

from tests.support import assert_same_rows, make_facts_df
from viewcast.functions.numbers import safe_divide
from viewcast.models.matrix import feature_array
from viewcast.operators.cleaning import clean, clean_recent
from viewcast.operators.encoding import FittedState
from viewcast.operators.imputation import impute_by_split
from viewcast.operators.rolling import with_rolling_features
from viewcast.operators.training_rows import (
    prepare_forecast_rows,
    prepare_training_rows,
)
from viewcast.settings import FeatureSettings
from viewcast.small_tables import create_small_dataframe

DAILY_FACTS = [
    ("A", f"2024-01-{day:02}", "Music", day % 3, day, 100 * day) for day in range(1, 21)
]


def test_safe_divide_distinguishes_infinite_from_undefined(spark):
    operands_df = create_small_dataframe(
        spark, [(6, 3), (1, 0), (-1, 0), (0, 0), (None, 0)], "a int, b int"
    )
    ratios = operands_df.select(safe_divide(col("a"), col("b"))).collect()
    assert [value for (value,) in ratios] == [2, inf, -inf, None, None]


def test_deduplication_treats_null_and_unk_channels_as_distinct(spark):
    rows = [
        (channel, "2024-01-01", "Music", None, None, 1)
        for channel in (None, None, "unk")
    ]
    assert [
        row.channel_title for row in clean(make_facts_df(spark, rows)).collect()
    ] == ["unk", "unk"]


def test_invalid_latest_row_shifts_load_window_but_not_split(spark):
    facts_df = make_facts_df(
        spark, [*DAILY_FACTS, ("A", "2024-01-25", "Music", 1, 1, None)]
    )
    cleaned_df, latest_timestamp = clean_recent(
        facts_df, FeatureSettings((2,), train_days=5, validation_days=1)
    )
    assert sorted(row.trending_date.day for row in cleaned_df.collect()) == [
        17,
        18,
        19,
        20,
    ]
    assert cleaned_df.select(dayofmonth(latest_timestamp)).first()[0] == 20


def test_large_counts_do_not_overflow_features(spark):
    rows = [("A", "2024-01-01", "Music", likes, 0, 9 * 10**17) for likes in range(20)]
    features_df = with_rolling_features(make_facts_df(spark, rows), FeatureSettings())
    assert features_df.first().channel_avg_n_views_7d == pytest.approx(9e17)


def test_default_scaling_applies_to_every_horizon(spark):
    settings = FeatureSettings(horizons=(2, 5), train_days=10, validation_days=3)
    prepared = prepare_training_rows(make_facts_df(spark, DAILY_FACTS), settings)
    assert list(prepared.state.ranges) == [
        "category_avg_n_views_2d",
        "category_avg_n_views_5d",
    ]
    assert {"log_channel_avg_n_views_2d", "log_channel_avg_n_views_5d"} < set(
        prepared.features
    )
    min_max_exprs = [
        agg_fn(name) for name in prepared.state.ranges for agg_fn in (F.min, F.max)
    ]
    assert_same_rows(
        prepared.table("train").agg(*min_max_exprs), [(0.0, 1.0, 0.0, 1.0)]
    )


def test_forecast_features_have_no_same_day_leakage(spark):
    settings = FeatureSettings(
        train_days=10, validation_days=3, include_current_day=False
    )

    def collect_day_18_features(views: int) -> list:
        extra_rows = [
            (channel, "2024-01-18", "Music", 1, views, views)
            for channel in ("A", "New")
        ]
        prepared = prepare_forecast_rows(
            make_facts_df(spark, DAILY_FACTS + extra_rows), settings
        )
        return (
            prepared.rows.where("day(trending_date) = 18")
            .select(*prepared.features)
            .collect()
        )

    assert_same_rows(collect_day_18_features(5), collect_day_18_features(5_000_000))


def test_imputation_falls_back_to_finite_train_mean_when_split_contains_infinity(spark):
    train_rows = [("train", value, None) for value in (1.0, 3.0, None, nan)]
    validation_rows = [("validation", value, inf) for value in (10.0, inf, None)]
    df = create_small_dataframe(
        spark, train_rows + validation_rows, "split string, x double, hopeless double"
    )
    imputed_df = impute_by_split(df, ["x", "hopeless"])
    assert [row.x for row in imputed_df.collect()] == [1, 3, 2, 2, 10, 2, 2]
    with pytest.raises(Exception, match="feature hopeless is null"):
        imputed_df.select(feature_array(["x", "hopeless"])).collect()


def test_constant_feature_is_shifted_but_not_scaled(spark):
    df = create_small_dataframe(
        spark, [("a", 3.0), ("b", 5.0)], "category string, x double"
    )
    state = FittedState.fit(df.where("x = 3"), ["x"])
    assert_same_rows(
        state.transform(df), [("a", 0.0, 1.0, "category_a"), ("b", 2.0, 0.0, None)]
    )


def test_vocabulary_is_in_code_point_order(spark):
    categories = ["é", "🎬", "b", "ｚ", "Z z_z"]
    state = FittedState.fit(
        create_small_dataframe(spark, zip(categories), "category string"), []
    )
    assert state.vocabularies == {"category": tuple(sorted(categories))}
    assert state.one_hot_columns[0] == "category_Zz"


@pytest.mark.parametrize("categories", [("a_b", "a_c"), ("A b", "ab")])
def test_rejects_one_hot_column_name_collisions(categories):
    with pytest.raises(ValueError, match="share a one-hot column"):
        FittedState({}, {"category": categories})


def test_oversized_vocabulary_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 values"):
        FittedState.fit(
            create_small_dataframe(spark, zip("abc"), "category string"),
            [],
            max_columns=2,
        )


def test_multi_column_encoding_preserves_order_and_state_round_trips(spark):
    df = create_small_dataframe(
        spark, [("b", 10), ("a", 9), ("a", 2)], "category string, month int"
    )
    state = FittedState.fit(df.where("month > 2"), [], ["month", "category"])
    assert state.one_hot_columns == ["month_9", "month_10", "category_a", "category_b"]
    assert FittedState.from_table(state.to_table(spark)) == state
    assert_same_rows(
        state.encode(df).select("month", *state.one_hot_columns),
        [(10, 0.0, 1.0, 0.0, 1.0), (9, 1.0, 0.0, 1.0, 0.0), (2, 0.0, 0.0, 1.0, 0.0)],
    )


@pytest.mark.parametrize(
    "fields",
    [
        {"horizons": ()},
        {"horizons": (7, 7)},
        {"horizons": (0,)},
        {"train_days": 0},
        {"one_hot": ("no_such_column",)},
        {"one_hot": ("month", "month")},
        {"log_scaled": ("no_such_feature",)},
        {"log_scaled": ("category_avg_n_views",)},
    ],
)
def test_rejects_invalid_feature_settings(fields):
    with pytest.raises(ValueError):
        FeatureSettings(**fields)
