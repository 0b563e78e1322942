"""Queries that build and profile the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewcast.columns import LABEL
from viewcast.jobs.training_set import (
    build_sparse_training_set,
    build_training_set,
    read_sets,
    save_state,
)
from viewcast.models.matrix import feature_array
from viewcast.operators.imputation import compute_fill_values
from viewcast.operators.statistics import correlations, drift, profile_datasets
from viewcast.operators.training_rows import (
    build_feature_rows,
    fit_state,
    prepare_training_rows,
)
from viewcast.operators.vocabularies import SPARSE_COLUMNS
from viewcast.plans.inputs import load_facts
from viewcast.settings import DEFAULT_FEATURES, FeatureSettings
from viewcast.small_tables import create_small_dataframe
from viewcast.sources.workspace import Workspace


def training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Write the training and validation sets and return each row with its active one-hot column.

    Missing values are imputed first; then the channel averages and the label are log-scaled, and
    the category's average views are min-max scaled using the training range. ``hot_column`` is null
    for categories unseen in training.
    """
    prepared = build_training_set(
        load_facts(spark, data_dir), Workspace.at(spark, output), settings
    )
    return prepared.rows.select(
        "split",
        "channel_title",
        "trending_date",
        *prepared.numeric_features,
        LABEL,
        "hot_column",
    )


def fitted_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Fit and save the scaler and category vocabulary, and return the saved state.

    Both are fitted on the training set. The first slots hold the range of each scaled feature; the
    remaining slots hold one category each.
    """
    state = fit_state(load_facts(spark, data_dir), settings)
    return save_state(state, Workspace.at(spark, output)).drop("encoded_column")


def one_hot_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = FeatureSettings(
        one_hot=("category", "channel_title", "month")
    ),
) -> DataFrame:
    """Write both splits with the configured columns one-hot encoded, regardless of cardinality.

    Returns one row per record, with the indices and names of its active slots. Vocabularies are
    fitted on the training set only and saved; values unseen in training have no slot.
    """
    facts = load_facts(spark, data_dir)
    workspace = Workspace.at(spark, output)
    return build_sparse_training_set(facts, workspace, settings).select(
        "split",
        "channel_title",
        "trending_date",
        "category",
        "month",
        LABEL,
        *SPARSE_COLUMNS,
    )


def build_imputation_report(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Report null counts, infinite value counts and fill values per split and feature.

    Fill values are reported even when nothing needs imputing.
    """
    feature_rows = build_feature_rows(load_facts(spark, data_dir), settings)
    return compute_fill_values(feature_rows, settings.rolling_features())


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Write both splits as labelled feature arrays, along with the feature names in array order.

    The job fails if a feature could not be imputed.
    """
    prepared = prepare_training_rows(load_facts(spark, data_dir), settings)
    matrix = prepared.rows.select(
        "split",
        col(LABEL).alias("label"),
        feature_array(prepared.features).alias("features"),
    )
    feature_names = create_small_dataframe(
        spark, enumerate(prepared.features), "slot int, feature string"
    )
    saved_tables = Workspace.at(spark, output).write_all(
        feature_matrix=matrix, feature_names=feature_names
    )
    return saved_tables["feature_matrix"]


def dataset_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
) -> DataFrame:
    """Report the size, columns and content version of each saved dataset, for lineage tracking.

    Returns one row each for ``train``, ``validation`` and ``combined``.
    """
    workspace = Workspace.at(spark, output)
    build_training_set(load_facts(spark, data_dir), workspace, settings)
    return profile_datasets(read_sets(workspace))


def compute_feature_drift(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Measure drift in each rolling feature and the label between training and validation.

    ``psi`` is the population stability index over the training deciles. It is 0 for identical
    distributions; values above 0.25 are commonly considered a large shift.
    """
    prepared = prepare_training_rows(load_facts(spark, data_dir), settings)
    return drift(prepared.rows, [*settings.scaled_features(), LABEL])


def compute_feature_correlations(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Correlate the training set's numeric features and label, to detect redundancy and leakage.

    Returns one row per column pair. The coefficient is null if either column is constant.
    """
    prepared = prepare_training_rows(load_facts(spark, data_dir), settings)
    return correlations(prepared.train, [*prepared.numeric_features, LABEL])
