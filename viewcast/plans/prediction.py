"""Queries that predict view counts and monitor prediction quality."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewcast.columns import ENTITIES, OK
from viewcast.jobs.feature_store import feature_tables, read_feature_tables
from viewcast.jobs.prediction import predict_requests
from viewcast.jobs.training import best_known_params, fit_final_model, new_run_id
from viewcast.models.forecast import (
    compare_versions,
    count_questions,
    forecast_table,
    version_errors,
    with_output,
)
from viewcast.models.registry import ModelRegistry, load_production
from viewcast.operators.outcomes import weekly_forecast_errors
from viewcast.operators.training_rows import prepare_training_rows
from viewcast.parallel import repartition_small_scan
from viewcast.plans.inputs import (
    load_facts,
    load_production_model,
    load_requests,
    load_feature_stores,
)
from viewcast.settings import DEFAULT_FEATURES, FeatureSettings, TreeParams
from viewcast.sources.tables import read_table
from viewcast.sources.workspace import Workspace


def batch_predict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: FeatureSettings = DEFAULT_FEATURES,
    params: TreeParams | None = None,
) -> DataFrame:
    """Train, save and reload a model, then score every request with recomputed features.

    Returns one row per request. ``status`` is ``invalid`` (a null field), ``unknown_channel``,
    ``unknown_category`` or ``ok``; only ``ok`` rows have ``predicted_views``.
    """
    facts = load_facts(spark, data_dir)
    workspace = Workspace.at(spark, output)
    prepared = prepare_training_rows(facts, settings)
    tables = feature_tables(facts, prepared.state, settings)
    workspace.write_all(**{f"{entity}_features": tables[entity] for entity in ENTITIES})

    model, matrix = fit_final_model(prepared, params or best_known_params(workspace))
    registry = ModelRegistry(workspace)
    registry.register(model, matrix, new_run_id(), prepared.state)

    predictions = predict_requests(
        load_requests(spark, data_dir),
        read_feature_tables(workspace),
        load_production(registry.versions()),
        workspace,
    )
    return predictions.select("request_id", "status", "predicted_views")


def production_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every request with the latest production model and the deployed feature stores.

    The model and store vocabularies may differ. A feature missing from the stores follows the
    ``no_node`` branch at every split. Statuses are the same as in ``batch_predict``.
    """
    predictions = predict_requests(
        load_requests(spark, data_dir),
        load_feature_stores(spark, data_dir),
        load_production_model(spark, data_dir),
        Workspace.at(spark, output),
        require_features=False,
    )
    return predictions.select("request_id", "status", "version_id", "predicted_views")


def fallback_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every request that has a date, using fallback records for unknown lookup keys."""
    predictions = predict_requests(
        load_requests(spark, data_dir),
        load_feature_stores(spark, data_dir),
        load_production_model(spark, data_dir),
        Workspace.at(spark, output),
        on_unknown="fallback",
        require_features=False,
    )
    return predictions.select(
        "request_id",
        "status",
        "channel_fallback",
        "category_fallback",
        "predicted_views",
    )


def score_all_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = date(2024, 3, 17),
) -> DataFrame:
    """Precompute and write predictions for every channel-category pair on the ``as_of`` date.

    A service can then serve predictions by key lookup, without loading a model.
    """
    model = load_production_model(spark, data_dir)
    stores = load_feature_stores(spark, data_dir)
    stores = replace(stores, channel=repartition_small_scan(stores.channel))
    predictions = forecast_table(stores, model.ensemble, as_of)
    return Workspace.at(spark, output).write("forecasts", predictions)


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all requests with every registered model and compare each with production.

    Returns one row per version, aggregated over the requests that can be scored. Predictions and
    their differences are in log views.
    """
    return compare_versions(
        load_requests(spark, data_dir).distinct(),
        load_feature_stores(spark, data_dir),
        read_table(spark, data_dir, "model_versions"),
    )


def model_version_errors(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_FEATURES
) -> DataFrame:
    """Evaluate each model version on the current validation set to check if the best is serving."""
    versions = read_table(spark, data_dir, "model_versions")
    prepared = prepare_training_rows(load_facts(spark, data_dir), settings)
    return version_errors(prepared.validation, prepared.features, versions)


def prediction_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's weekly prediction error against actual views.

    A request is matched if its channel trended in its category within a week from ``as_of``. Its
    error is the prediction minus the mean of the matching trending records, in log views.
    """
    model = load_production_model(spark, data_dir)
    request_counts = count_questions(load_requests(spark, data_dir).distinct())
    predictions = with_output(
        request_counts, load_feature_stores(spark, data_dir), model.ensemble
    )
    valid_predictions = predictions.where(col("status") == OK).drop("status")
    return weekly_forecast_errors(valid_predictions, load_facts(spark, data_dir))
