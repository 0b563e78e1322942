"""Queries that train and evaluate the gradient-boosted model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from viewcast.columns import LABEL, SPLITS
from viewcast.functions.dates import days_before
from viewcast.functions.numbers import rmse
from viewcast.jobs.gate import train_with_validation_gate
from viewcast.jobs.training import (
    best_known_params,
    fit_final_model,
    new_run_id,
    record_predictions,
    record_rounds,
    record_search,
    train_and_promote,
)
from viewcast.jobs.training_set import build_training_set
from viewcast.jobs.weekly import run_week
from viewcast.models.boosting import BoostedModel
from viewcast.models.matrix import FeatureMatrix
from viewcast.models.registry import ModelRegistry
from viewcast.models.search import SEARCH_SPACE, best_of, trials_table
from viewcast.operators.cleaning import filter_usable
from viewcast.operators.periods import latest_time
from viewcast.operators.training_rows import (
    FeaturedDays,
    prepare_forecast_rows,
    prepare_training_rows,
)
from viewcast.parallel import run_concurrently
from viewcast.plans.inputs import load_facts, load_feature_stores
from viewcast.settings import (
    DEFAULT_FEATURES,
    DEFAULT_TRAINING,
    DEFAULT_TREES,
    FeatureSettings,
    TrainingSettings,
    TreeParams,
)
from viewcast.small_tables import create_small_dataframe
from viewcast.sources.tables import read_table
from viewcast.sources.workspace import Workspace

_CURVE_SCHEMA = (
    "boosting_round int, n_train bigint, n_validation bigint,"
    " train_rmse double, validation_rmse double, is_best boolean"
)
_BACKTEST_SCHEMA = "weeks_back int, n_train bigint, n_validation bigint, baseline_rmse double, model_rmse double"


def retrain(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    training: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Build the datasets, run baselines and tuning, then fit and promote the final model.

    Returns one row per baseline, one for the best trial and one for the final model. The final
    model's error is in-sample, since it is trained without a holdout set.
    """
    workspace = Workspace.at(spark, output)
    build_training_set(load_facts(spark, data_dir), workspace, settings)
    return train_and_promote(workspace, training)


def run_promotion_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    params: TreeParams = DEFAULT_TREES,
) -> DataFrame:
    """Train a candidate, and promote it only if it is no worse than the production model.

    Returns one row with both validation errors and the decision. Runs on a copy of the registry.
    """
    workspace = Workspace.at(spark, output)
    ModelRegistry(workspace).adopt(read_table(spark, data_dir, "model_versions"))
    build_training_set(load_facts(spark, data_dir), workspace, settings)
    return train_with_validation_gate(workspace, params)


def weekly_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    training: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Run the weekly pipeline from ingestion to model promotion and summarize its outputs.

    Returns one row per output, as read back from storage. Rerunning in the same workspace resumes
    an interrupted run and skips a completed one.
    """
    deliveries = read_table(spark, data_dir, "raw_deliveries")
    workspace = Workspace.at(spark, output)
    return run_week(
        deliveries, workspace, load_feature_stores(spark, data_dir), settings, training
    )


def parameter_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    training: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Evaluate hyperparameter sets on the validation set and flag the best trial.

    Returns one row per trial. The best trial is saved for ``final_model`` in the same workspace.
    ``l1`` and ``l2`` are null because MLlib does not support leaf weight regularization.
    """
    prepared = prepare_training_rows(load_facts(spark, data_dir), settings)
    datasets = {split: prepared.table(split) for split in SPLITS}
    trials = record_search(
        datasets, training, Workspace.at(spark, output), new_run_id()
    )
    return trials_table(spark, trials).select(
        "trial",
        "n_trees",
        *[lit(None).cast("double").alias(penalty) for penalty in ("l1", "l2")],
        *SEARCH_SPACE,
        "rmse",
        (col("trial") == best_of(trials).number).alias("is_best"),
    )


def boosted_regression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    params: TreeParams = DEFAULT_TREES,
) -> DataFrame:
    """Fit boosted trees on the training set, score the validation set and record the error.

    The features include each row's own day, so target leakage makes the error optimistic; see
    ``leak_free_model``.
    """
    prepared = prepare_training_rows(load_facts(spark, data_dir), settings)
    train = FeatureMatrix.of(prepared.train, prepared.features)
    model = BoostedModel.fit(train, DEFAULT_TRAINING.trial_rounds, params)
    output_folder = Workspace.at(spark, output).folder("boosted_regression")
    return record_predictions(model.predict(prepared.validation), output_folder).drop(
        "category"
    )


def leak_free_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    params: TreeParams = DEFAULT_TREES,
) -> DataFrame:
    """Train and validate on features that exclude each record's own day, to avoid target leakage.

    Returns one row per validation record, with its label and ``prediction``, both in log views.
    """
    lagged_settings = replace(settings, include_current_day=False)
    prepared = prepare_forecast_rows(load_facts(spark, data_dir), lagged_settings)
    train = FeatureMatrix.of(prepared.train, prepared.features)
    model = BoostedModel.fit(train, DEFAULT_TRAINING.final_rounds, params)
    output_folder = Workspace.at(spark, output).folder("leak_free_model")
    return record_predictions(model.predict(prepared.validation), output_folder)


def final_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    params: TreeParams | None = None,
) -> DataFrame:
    """Fit on both splits combined, save the model and return its RMSE after each boosting round.

    If ``params`` is omitted, uses the best hyperparameters found in the same workspace, if any.
    """
    workspace = Workspace.at(spark, output)
    prepared = prepare_training_rows(load_facts(spark, data_dir), settings)
    model, matrix = fit_final_model(prepared, params or best_known_params(workspace))
    saved_model = model.save(workspace.folder("final_model"))
    return record_rounds(model.rmse_by_round(matrix), matrix, saved_model.folder)


def compute_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    params: TreeParams | None = None,
) -> DataFrame:
    """Compute each feature's share of the final model's total error reduction.

    Returns one row per feature in model order, including unused features.
    """
    workspace = Workspace.at(spark, output)
    prepared = prepare_training_rows(load_facts(spark, data_dir), settings)
    model, _ = fit_final_model(prepared, params or best_known_params(workspace))
    return model.save(workspace.folder("final_model")).importances()


def compute_boosting_rounds_curve(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    params: TreeParams = DEFAULT_TREES,
) -> DataFrame:
    """Compute training and validation RMSE per boosting round, to find the best number of trees."""
    prepared = prepare_training_rows(load_facts(spark, data_dir), settings)
    train = FeatureMatrix.of(prepared.train, prepared.features)
    validation = train.held_out(prepared.validation)
    model = BoostedModel.fit(train, DEFAULT_TRAINING.trial_rounds, params)
    train_rmse = model.rmse_by_round(train)
    validation_rmse = model.rmse_by_round(validation)
    best_round = validation_rmse.index(min(validation_rmse)) + 1
    curve = [
        (
            boosting_round,
            train.n_rows,
            validation.n_rows,
            *errors,
            boosting_round == best_round,
        )
        for boosting_round, errors in enumerate(zip(train_rmse, validation_rmse), 1)
    ]
    return create_small_dataframe(spark, curve, _CURVE_SCHEMA)


def backtest_model(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    params: TreeParams = DEFAULT_TREES,
    weeks: int = 4,
) -> DataFrame:
    """Backtest weekly retraining against the global baseline, refitting preprocessing per fold.

    Returns one row per ``weeks_back``. Each fold excludes records after its cutoff.
    """
    facts = load_facts(spark, data_dir)
    latest_ts = latest_time(filter_usable(facts))
    precomputed_features = FeaturedDays.of(
        facts, days_before(latest_ts, 7 * (weeks - 1)), latest_ts, settings
    )

    def evaluate_fold(weeks_back: int) -> tuple:
        fold_facts = facts.where(
            col("trending_date") <= days_before(latest_ts, 7 * weeks_back)
        )
        prepared = prepare_training_rows(fold_facts, settings, precomputed_features)
        train = FeatureMatrix.of(prepared.train, prepared.features)
        model = BoostedModel.fit(train, DEFAULT_TRAINING.final_rounds, params)
        label = col(LABEL)
        rmse_exprs = [rmse(label - train.label_mean), rmse(label - col("prediction"))]
        (metrics,) = (
            model.predict(prepared.validation).agg(count("*"), *rmse_exprs).collect()
        )
        return weeks_back, train.n_rows, *metrics

    return create_small_dataframe(
        spark, run_concurrently(spark, evaluate_fold, range(weeks)), _BACKTEST_SCHEMA
    )
