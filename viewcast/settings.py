"""Feature engineering and training settings, with production defaults."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from viewcast.columns import CATEGORICAL_COLUMNS, ENTITIES, window_feature_names


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for computing features from sightings.

    Attributes:
        horizons: Rolling window lengths, in calendar days.
        train_days: Length of the training period, which ends where validation starts.
        validation_days: Length of the validation period, which ends at the latest sighting.
        include_current_day: Whether a window includes the sighting's own day. If so, its view
            count leaks into its features and validation errors understate forecast errors.
        count_padding: Whether the padding row that gives an inactive entity a current record counts
            as a sighting. If so, published averages use a denominator one larger than in training.
        log_scaled: Features to transform with ``ln(1 + x)``, without the horizon suffix.
        range_scaled: Features to min-max scale using the training set, without the horizon suffix.
        one_hot: Entity and calendar columns to one-hot encode, in order.
        max_one_hot_columns: Maximum vocabulary size to expand into one-hot columns. Exceeding it
            fails the job. Does not apply to sparse encoding.
    """

    horizons: tuple[int, ...] = (7,)
    train_days: int = 150
    validation_days: int = 21
    include_current_day: bool = True
    count_padding: bool = True
    log_scaled: tuple[str, ...] = (
        "channel_avg_n_views",
        "channel_avg_n_comments",
        "channel_view_like_ratio",
    )
    range_scaled: tuple[str, ...] = ("category_avg_n_views",)
    one_hot: tuple[str, ...] = ("category",)
    max_one_hot_columns: int = 10_000

    def __post_init__(self) -> None:
        if min(self.horizons, default=0) < 1 or len(set(self.horizons)) < len(
            self.horizons
        ):
            raise ValueError(
                f"horizons must be different positive numbers, not {self.horizons}"
            )
        if self.train_days < 1 or self.validation_days < 0:
            raise ValueError(
                "train_days must be positive and validation_days not negative"
            )
        scaled = self.log_features + self.range_features
        if len(set(scaled) & set(self.rolling_features())) < len(scaled):
            raise ValueError(
                f"only rolling features can be scaled, each in one way: {scaled}"
            )
        if len(set(self.one_hot) & set(CATEGORICAL_COLUMNS)) < len(self.one_hot):
            raise ValueError(
                f"one_hot must list columns of {CATEGORICAL_COLUMNS} once, not {self.one_hot}"
            )

    @property
    def labelled_days(self) -> int:
        """Combined length of the training and validation periods, in days."""
        return self.train_days + self.validation_days

    @property
    def loaded_days(self) -> int:
        """Days of history needed for the first training day to have complete windows."""
        return self.labelled_days + max(self.horizons)

    @property
    def log_features(self) -> list[str]:
        return [
            f"{prefix}_{days}d" for days in self.horizons for prefix in self.log_scaled
        ]

    @property
    def range_features(self) -> list[str]:
        return [
            f"{prefix}_{days}d"
            for days in self.horizons
            for prefix in self.range_scaled
        ]

    def rolling_features(self, entities: Sequence[str] = ENTITIES) -> list[str]:
        """Return the rolling feature names before scaling, in column order."""
        return [
            name
            for days in self.horizons
            for entity in entities
            for name in window_feature_names(entity, days)
        ]

    def scaled_features(self, entities: Sequence[str] = ENTITIES) -> list[str]:
        """Return the rolling feature names used by the model after scaling, in column order."""
        return [
            f"log_{name}" if name in self.log_features else name
            for name in self.rolling_features(entities)
        ]


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for gradient-boosted regression trees.

    Attributes:
        row_share: Fraction of rows sampled for each tree.
        feature_share: Fraction of features considered at each split.
        learning_rate: Shrinkage factor applied to each tree's contribution.
        max_depth: Maximum number of splits from the root to a leaf.
        seed: Random seed for row and feature sampling.
        min_leaf_rows: Minimum number of rows in each child after a split.
    """

    row_share: float = 1.0
    feature_share: float = 1.0
    learning_rate: float = 0.3
    max_depth: int = 3
    seed: int = 1
    min_leaf_rows: int = 20


@dataclass(frozen=True)
class TrainingSettings:
    """Compute budget for hyperparameter search and final training.

    Attributes:
        trials: Number of hyperparameter sets to evaluate.
        trial_rounds: Boosting rounds per trial.
        time_limit_seconds: Elapsed time after which no new trial starts.
        parallel_trials: Maximum number of trials running concurrently on the cluster.
        final_rounds: Boosting rounds for the production model.
        seed: Random seed that makes the search reproducible.
    """

    trials: int = 20
    trial_rounds: int = 100
    time_limit_seconds: float = 7200
    parallel_trials: int = 4
    final_rounds: int = 50
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.trials, self.trial_rounds, self.parallel_trials, self.final_rounds)
            < 1
        ):
            raise ValueError(
                "numbers of trials and of boosting rounds must be positive"
            )


DEFAULT_FEATURES = FeatureSettings()
DEFAULT_TREES = TreeParams()
DEFAULT_TRAINING = TrainingSettings()
