"""Batch prediction job: forecast view counts for a table of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewcast.columns import OK
from viewcast.models.forecast import as_views, with_output
from viewcast.models.registry import ModelVersion
from viewcast.operators.serving import FeatureStores
from viewcast.sources.workspace import Workspace

UNKNOWN_NAME_POLICIES = ("refuse", "fallback", "error")


def predict_requests(
    requests: DataFrame,
    stores: FeatureStores,
    version: ModelVersion,
    workspace: Workspace,
    on_unknown: str = "refuse",
    require_features: bool = True,
    exact_inverse: bool = False,
) -> DataFrame:
    """Write one prediction per distinct request, plus a separate table of rejected requests.

    Args:
        on_unknown: How to handle a name missing from the feature stores: set a rejection status
            (``refuse``), use the ``unk`` record (``fallback``), or fail the job (``error``).
        require_features: Fail fast if any model feature is missing from the feature stores.
            Otherwise missing features are treated as null.
        exact_inverse: Invert the label's ``ln(1 + views)`` exactly instead of using ``exp`` alone.
    """
    if on_unknown not in UNKNOWN_NAME_POLICIES:
        raise ValueError(
            f"on_unknown must be one of {UNKNOWN_NAME_POLICIES}, not {on_unknown!r}"
        )
    if require_features:
        stores.require(version.features)
    stores = stores.scaled_to(version.ranges)
    scored_df = with_output(
        requests.distinct(), stores, version.ensemble, fallback=on_unknown == "fallback"
    ).withColumn("version_id", lit(version.version_id).cast("bigint"))
    predictions = workspace.write("predictions", as_views(scored_df, exact_inverse))
    rejected_df = workspace.write(
        "refused_requests",
        predictions.where(col("status") != OK).drop("predicted_views"),
    )
    if on_unknown == "error":
        n_unknown = rejected_df.where(col("status").startswith("unknown")).count()
        if n_unknown:
            raise LookupError(
                f"{n_unknown} requests name an unknown channel or category"
            )
    return predictions
