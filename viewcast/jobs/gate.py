"""Retraining with a validation gate that prevents promoting a worse model to production."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from viewcast.columns import LABEL, TRAIN, VALIDATION
from viewcast.functions.numbers import rmse
from viewcast.jobs.training import new_run_id, run_record
from viewcast.jobs.training_set import load_state, read_sets
from viewcast.models.boosting import BoostedModel
from viewcast.models.forecast import version_errors
from viewcast.models.matrix import FeatureMatrix, feature_names
from viewcast.models.registry import (
    NO_STAGE,
    PRODUCTION,
    ModelRegistry,
    get_serving_version,
)
from viewcast.operators.encoding import FittedState, ranges_literal, rescale
from viewcast.settings import DEFAULT_TRAINING, DEFAULT_TREES, TreeParams
from viewcast.small_tables import create_small_dataframe
from viewcast.sources.workspace import Workspace

_DECISION_SCHEMA = (
    "serving_version_id bigint, n_train bigint, n_validation bigint,"
    " serving_rmse double, candidate_rmse double, promoted boolean"
)


def train_with_validation_gate(
    workspace: Workspace,
    params: TreeParams = DEFAULT_TREES,
    rounds: int = DEFAULT_TRAINING.final_rounds,
    run_id: str | None = None,
) -> DataFrame:
    """Train a candidate model and compare its validation RMSE with the serving model's.

    If there is no serving model or the candidate is no worse, the candidate is refitted on the
    train and validation splits and promoted. Otherwise it is registered without a stage. The
    decision is persisted first, so retrying an interrupted run with the same ``run_id`` is
    idempotent. Returns the decision, the candidate's id and the resulting production version ids.
    """
    run_id = run_id or new_run_id()
    run = run_record(workspace, run_id)
    registry = ModelRegistry(workspace)
    splits = read_sets(workspace)
    state = load_state(workspace)
    matrix = FeatureMatrix.of(splits[TRAIN], feature_names(splits[TRAIN]))
    model = BoostedModel.fit(matrix, rounds, params)
    if not run.has_table("decision"):
        rmse_expr = rmse(col("prediction") - col(LABEL))
        ((n_scored, candidate_rmse),) = (
            model.predict(splits[VALIDATION]).agg(count("*"), rmse_expr).collect()
        )
        serving_id, serving_rmse = _evaluate_serving_model(
            registry, splits[VALIDATION], state
        )
        should_promote = serving_id is None or (
            n_scored > 0 and candidate_rmse <= serving_rmse
        )
        row = (
            serving_id,
            matrix.n_rows,
            n_scored,
            serving_rmse,
            candidate_rmse,
            should_promote,
        )
        run.write(
            "decision", create_small_dataframe(workspace.spark, [row], _DECISION_SCHEMA)
        )

    decision, stage = run.read("decision"), NO_STAGE
    if decision.first().promoted:
        matrix = FeatureMatrix.of(
            splits[TRAIN].unionByName(splits[VALIDATION]), matrix.features
        )
        model = BoostedModel.fit(matrix, rounds, params)
        stage = PRODUCTION
    version_id = registry.register(model, matrix, run_id, state, stage)
    production_versions = (
        registry.versions().where(col("stage") == PRODUCTION).select("version_id")
    )
    production_ids = lit(
        sorted(row.version_id for row in production_versions.collect())
    )
    return decision.select(
        lit(version_id).cast("bigint").alias("candidate_version_id"),
        "*",
        production_ids.cast("array<bigint>").alias("production_version_ids"),
    )


def _evaluate_serving_model(
    registry: ModelRegistry, validation_df: DataFrame, state: FittedState
) -> tuple[int | None, float | None]:
    """Return the serving version's id and validation RMSE, using the scaling it was fitted with."""
    serving_df = get_serving_version(registry.versions())
    version = serving_df.select("version_id", "ranges").first()
    if version is None:
        return None, None
    scaled_df = rescale(
        validation_df, ranges_literal(state.ranges), version.ranges or {}
    )
    return (
        version.version_id,
        version_errors(scaled_df, feature_names(scaled_df), serving_df).first().rmse,
    )
