"""Queries that fit and evaluate baseline models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewcast.columns import LABEL, TRAIN, VALIDATION
from viewcast.jobs.training import record_baselines, record_predictions
from viewcast.jobs.training_set import baseline_tables, read_baseline_inputs
from viewcast.models.additive import fit_additive
from viewcast.models.linear import RidgeModel
from viewcast.operators.baselines import (
    errors_by_segment,
    weekly_errors,
    with_train_means,
)
from viewcast.operators.periods import filter_split
from viewcast.operators.training_rows import build_labelled_rows, prepare_training_rows
from viewcast.plans.inputs import load_facts
from viewcast.settings import DEFAULT_FEATURES, FeatureSettings
from viewcast.sources.workspace import Workspace


def baseline_inputs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Write the channel, category and log views for each split, and return the written rows."""
    workspace = _prepare_baseline_workspace(spark, data_dir, output, settings)
    split_dfs = [
        df.select(lit(split).alias("split"), "*")
        for split, df in read_baseline_inputs(workspace).items()
    ]
    return reduce(DataFrame.unionByName, split_dfs)


def baseline_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Write validation metrics for the global, category and channel mean baselines.

    Errors are measured in log views. ``n_fallback`` counts rows that fall back to the global mean
    because their channel or category is missing from the training set.
    """
    workspace = _prepare_baseline_workspace(spark, data_dir, output, settings)
    return record_baselines(workspace, record=workspace)


def baseline_predictions(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Return validation rows with the training set's global, category and channel label means."""
    labelled_df = build_labelled_rows(load_facts(spark, data_dir), settings)
    return with_train_means(
        filter_split(labelled_df, TRAIN), filter_split(labelled_df, VALIDATION)
    ).select(
        "channel_title",
        "category",
        LABEL,
        "global_mean",
        "category_mean",
        "channel_mean",
    )


def baseline_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    weeks: int = 12,
) -> DataFrame:
    """Backtest the baselines at weekly cutoffs to measure the stability of their errors.

    Returns one row per baseline and ``weeks_back``. Each cutoff has its own train/validation split.
    """
    return weekly_errors(load_facts(spark, data_dir), weeks, settings)


def baseline_errors_by_segment(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Compute baseline errors by category and new or known channel to identify cold starts.

    ``new_channel`` flags validation rows whose channel is missing from the training set.
    """
    labelled_df = build_labelled_rows(load_facts(spark, data_dir), settings)
    return errors_by_segment(
        filter_split(labelled_df, TRAIN), filter_split(labelled_df, VALIDATION)
    )


def additive_baseline(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_FEATURES,
    penalty: float = 5.0,
) -> DataFrame:
    """Jointly fit channel and category effects, with shrinkage for rarely observed keys.

    Returns one row per entity key in the training set. The prediction for a channel/category pair
    is the sum of their ``log_views`` values minus the training mean.
    """
    labelled_df = build_labelled_rows(load_facts(spark, data_dir), settings)
    return fit_additive(filter_split(labelled_df, TRAIN), penalty)


def linear_baseline(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit a ridge regression, write its weights and metrics, and return validation predictions."""
    prepared = prepare_training_rows(load_facts(spark, data_dir), settings)
    model = RidgeModel.fit(prepared.train, prepared.features, penalty)
    run_workspace = Workspace.at(spark, output).folder("linear_baseline")
    run_workspace.write("weights", model.to_table(spark))
    return record_predictions(model.predict(prepared.validation), run_workspace).drop(
        "category"
    )


def _prepare_baseline_workspace(
    spark: SparkSession, data_dir: str, output: str | None, settings: FeatureSettings
) -> Workspace:
    workspace = Workspace.at(spark, output)
    workspace.write_all(
        **baseline_tables(build_labelled_rows(load_facts(spark, data_dir), settings))
    )
    return workspace
