"""Build training and validation datasets from the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, date_sub, greatest, least, log1p

from viewcast.checkpoints import materialize_as_parquet, checkpointed
from viewcast.columns import CALENDAR_FEATURES, ENTITIES, LABEL, TRAIN, VALIDATION
from viewcast.functions.dates import day_of
from viewcast.functions.names import column_named
from viewcast.operators.cleaning import clean, clean_recent, filter_usable
from viewcast.operators.encoding import FittedState, log_scale
from viewcast.operators.imputation import impute_by_split, impute_from
from viewcast.operators.periods import (
    latest_time,
    filter_day_range,
    filter_split,
    filter_trailing_days,
    with_split,
)
from viewcast.operators.rolling import with_rolling_features
from viewcast.settings import FeatureSettings


@dataclass(frozen=True)
class TrainingRows:
    """Preprocessed train and validation rows, including their entity keys and timestamps."""

    rows: DataFrame
    state: FittedState
    settings: FeatureSettings

    @property
    def train(self) -> DataFrame:
        return filter_split(self.rows, TRAIN)

    @property
    def validation(self) -> DataFrame:
        return filter_split(self.rows, VALIDATION)

    @property
    def numeric_features(self) -> list[str]:
        return [*CALENDAR_FEATURES, *self.settings.scaled_features()]

    @property
    def features(self) -> list[str]:
        """All model inputs, in order."""
        return [*self.numeric_features, *self.state.one_hot_columns]

    def table(self, split: str) -> DataFrame:
        """Return a split in its storage schema: features, label and one-hot columns only."""
        columns = [*self.numeric_features, LABEL, *self.state.one_hot_columns]
        return filter_split(self.rows, split).select(*map(column_named, columns))


@dataclass(frozen=True)
class FeaturedDays:
    """Unscaled features for complete days, materialized once for replays of the same facts.

    Windows only look back, so a day's features are the same for any cutoff after that day ends.
    """

    rows: DataFrame
    first_day: Column
    last_day: Column

    @classmethod
    def of(
        cls,
        facts: DataFrame,
        earliest: Column,
        latest: Column,
        settings: FeatureSettings,
    ) -> FeaturedDays:
        """Precompute the features for replays with cutoffs from ``earliest`` to ``latest``."""
        first_day = date_sub(day_of(earliest), settings.labelled_days)
        last_day = day_of(latest)
        input_df = filter_day_range(
            facts, date_sub(first_day, _lookback_days(settings)), last_day
        )
        features_df = with_rolling_features(checkpointed(clean(input_df)), settings)
        return cls(
            materialize_as_parquet(filter_day_range(features_df, first_day, last_day)),
            first_day,
            last_day,
        )

    def replayed(self, snapshot_df: DataFrame, settings: FeatureSettings) -> DataFrame:
        """Return :func:`build_feature_rows` for ``snapshot_df``, reusing precomputed days.

        ``snapshot_df`` must contain the same facts up to some cutoff. Days at either boundary are
        recomputed if it may cover their windows only partially.
        """
        latest_raw = latest_time(snapshot_df)
        lookback = _lookback_days(settings)
        recent_df = filter_trailing_days(snapshot_df, latest_raw, settings.loaded_days)
        latest = latest_time(filter_usable(recent_df))
        first_complete_day = date_sub(day_of(latest_raw), settings.loaded_days - 1)
        reuse_start = greatest(self.first_day, date_add(first_complete_day, lookback))
        reuse_end = least(self.last_day, date_sub(day_of(latest), 1))

        day = day_of("trending_date")
        needs_earlier_days = (
            date_sub(day_of(latest), settings.labelled_days) < reuse_start
        )
        boundary_df = recent_df.where(
            (needs_earlier_days & (day < reuse_start))
            | (day > date_sub(reuse_end, lookback))
        )
        features_df = with_rolling_features(checkpointed(clean(boundary_df)), settings)
        recomputed_df = materialize_as_parquet(
            features_df.where(~day.between(reuse_start, reuse_end))
        )
        return with_split(
            filter_day_range(self.rows, reuse_start, reuse_end).unionByName(
                recomputed_df
            ),
            latest,
            settings,
        )


def _lookback_days(settings: FeatureSettings) -> int:
    """Return how many days before an observation's date its longest window starts."""
    return max(settings.horizons) - (1 if settings.include_current_day else 0)


def build_labelled_rows(facts: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return baseline inputs: the split, entity keys and label of recent cleaned observations."""
    return with_split(*clean_recent(facts, settings), settings).select(
        "split", "channel_title", "category", log1p("view_count").alias(LABEL)
    )


def build_feature_rows(
    facts: DataFrame, settings: FeatureSettings, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Return the split and unscaled features of each recent cleaned observation.

    Warm-up days populate the earliest windows and are then dropped.
    """
    recent_df, latest = clean_recent(facts, settings)
    return with_split(
        with_rolling_features(recent_df, settings, entities), latest, settings
    )


def fit_state(facts: DataFrame, settings: FeatureSettings) -> FittedState:
    """Fit the same state as :func:`prepare_training_rows`, computing only the windows it needs."""
    entities = [
        entity
        for entity in ENTITIES
        if set(settings.rolling_features([entity])) & set(settings.range_features)
    ]
    train_df = filter_split(build_feature_rows(facts, settings, entities), TRAIN)
    return _fit_preprocessing(train_df, settings)


def prepare_training_rows(
    facts: DataFrame, settings: FeatureSettings, precomputed: FeaturedDays | None = None
) -> TrainingRows:
    """Clean, add features, split by time, impute, scale and encode.

    Features ``precomputed`` with the same settings save work without changing the result.
    """
    if precomputed is None:
        features_df = materialize_as_parquet(
            build_feature_rows(facts, settings), ["split"]
        )
    else:
        features_df = precomputed.replayed(facts, settings)
    return _encode_training_rows(
        impute_by_split(features_df, settings.rolling_features()), settings
    )


def prepare_forecast_rows(facts: DataFrame, settings: FeatureSettings) -> TrainingRows:
    """Like :func:`prepare_training_rows`, but without same-day leakage into validation rows.

    Windows end on the previous day, and nulls in both splits are imputed from the train split only.
    """
    if settings.include_current_day:
        raise ValueError("forecast rows need frames that end before the current day")
    latest = latest_time(filter_usable(facts))
    last_day = day_of(latest)
    recent_df = clean(
        filter_day_range(facts, date_sub(last_day, settings.loaded_days), last_day)
    )
    features_df = with_rolling_features(checkpointed(recent_df), settings)
    split_df = materialize_as_parquet(
        with_split(features_df, latest, settings), ["split"]
    )
    imputed_df = impute_from(
        split_df, settings.rolling_features(), filter_split(split_df, TRAIN)
    )
    return _encode_training_rows(imputed_df, settings)


def _encode_training_rows(
    imputed_df: DataFrame, settings: FeatureSettings
) -> TrainingRows:
    log_scaled_df = log_scale(imputed_df, [*settings.log_features, "view_count"])
    state = _fit_preprocessing(filter_split(log_scaled_df, TRAIN), settings)
    return TrainingRows(state.transform(log_scaled_df), state, settings)


def _fit_preprocessing(train_df: DataFrame, settings: FeatureSettings) -> FittedState:
    return FittedState.fit(
        train_df,
        settings.range_features,
        settings.one_hot,
        settings.max_one_hot_columns,
    )
