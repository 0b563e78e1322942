"""Model registry: tracks model versions and their promotion to production."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc
from viewcast.models.ensemble import Node, TreeEnsemble
from viewcast.models.matrix import FeatureMatrix
from viewcast.operators.encoding import RANGES_TYPE, FittedState, Ranges
from viewcast.small_tables import create_small_dataframe
from viewcast.sources import filesystem
from viewcast.sources.tables import SCHEMAS, schema_to_ddl
from viewcast.sources.workspace import Workspace

PRODUCTION = "production"
ARCHIVED = "archived"
NO_STAGE = "none"

_PROMOTIONS_FILE = "promotions.json"
_VERSION_SCHEMA = {
    **SCHEMAS["model_versions"],
    "features": "array<string>",
    "model_path": "string",
    "run_id": "string",
    "n_rows": "bigint",
    "label_mean": "double",
    "ranges": RANGES_TYPE,
}


@dataclass(frozen=True)
class ModelVersion:
    """A registered model, with the features and scaling ranges used in training, if known."""

    version_id: int
    ensemble: TreeEnsemble
    features: tuple[str, ...]
    ranges: Ranges = field(default_factory=dict)

    @classmethod
    def from_row(cls, row: Row) -> ModelVersion:
        ensemble = TreeEnsemble(
            row.base_score, tuple(Node(*node) for node in row.nodes)
        )
        features = getattr(row, "features", None) or ensemble.features
        return cls(
            row.version_id,
            ensemble,
            tuple(features),
            getattr(row, "ranges", None) or {},
        )


def get_serving_version(versions_df: DataFrame) -> DataFrame:
    """Return the latest production version. An interrupted promotion may have left several."""
    production_df = versions_df.where(col("stage") == PRODUCTION)
    return production_df.orderBy(desc("created_at"), desc("version_id")).limit(1)


def load_production(versions_df: DataFrame) -> ModelVersion:
    """Load the model version currently serving in production."""
    rows = get_serving_version(versions_df).collect()
    if not rows:
        raise LookupError("the registry has no version in production")
    return ModelVersion.from_row(rows[0])


def _read_promotions(commit: Workspace) -> list[int]:
    """Return the ids of the versions promoted as of a commit, oldest first."""
    return json.loads(filesystem.read_text(commit.spark, commit.path(_PROMOTIONS_FILE)))
