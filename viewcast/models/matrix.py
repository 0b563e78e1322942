"""Assemble labelled feature vectors for MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    raise_error,
    xxhash64,
)

from viewcast.checkpoints import materialize_as_parquet, checkpointed
from viewcast.columns import LABEL
from viewcast.functions.names import column_named
from viewcast.models.binning import BinnedRows

# Training runs hundreds of short stages. Below this size, task launch overhead dominates.
_MIN_ROWS_PER_TASK = 20_000

# Up to this row count, native MLlib passes are faster than the Python tasks that scan blocks.
_MOST_UNBINNED_ROWS = 1_000_000

# MLlib trees do not support missing values, so nulls are replaced with this sentinel.
_NULL_SENTINEL = 1e30


def feature_names(df: DataFrame) -> list[str]:
    """Return all column names of a stored training or validation set except the label."""
    return [name for name in df.columns if name != LABEL]


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features, in order, into an array of doubles. A null fails the job."""

    def require_non_null(name: str) -> Column:
        null_error = raise_error(f"feature {name} is null after imputation")
        return coalesce(column_named(name).cast("double"), null_error)

    return array(*map(require_non_null, features))


def tree_inputs(features: Sequence[str]) -> Column:
    """Assemble the features, in order, into an array of doubles.

    Nulls become a sentinel that takes the upper branch of every split.
    """
    return array(
        *[coalesce(column_named(name), lit(_NULL_SENTINEL)) for name in features]
    )


@dataclass(frozen=True)
class FeatureMatrix:
    """Rows of ``features`` and ``label``, checkpointed for reuse across training runs.

    A large matrix checkpoints all its rows in ``binned`` instead. Its ``rows`` are then used only
    for evaluation and are re-read from the source, which should therefore be a stored table.
    """

    rows: DataFrame
    features: tuple[str, ...]
    n_rows: int
    label_mean: float
    binned: BinnedRows | None = None

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], reference: BinnedRows | None = None
    ) -> FeatureMatrix:
        ((n_rows, label_mean),) = df.agg(count("*"), avg(LABEL)).collect()
        if n_rows == 0:
            raise ValueError("a feature matrix needs at least one row")
        # Partitioning, sorting and sampling by content hash makes seeded training reproducible.
        hashed_df = df.select(
            tree_inputs(features).alias("features"), col(LABEL).alias("label")
        ).withColumn("place", xxhash64("label", col("features").cast("array<float>")))

        if n_rows > _MOST_UNBINNED_ROWS:
            binned = BinnedRows.of(hashed_df, reference)
            return cls(
                _to_vectors(hashed_df), tuple(features), n_rows, label_mean, binned
            )

        n_cores = df.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(n_cores, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
        partitioned_df = hashed_df.repartition(n_tasks, "place").sortWithinPartitions(
            "place"
        )
        return cls(
            checkpointed(_to_vectors(partitioned_df)),
            tuple(features),
            n_rows,
            label_mean,
        )

    def held_out(self, df: DataFrame) -> FeatureMatrix:
        """Build a holdout matrix for evaluation, using this matrix's features and bins."""
        return FeatureMatrix.of(df, self.features, self.binned)


def _to_vectors(df: DataFrame) -> DataFrame:
    return df.select(array_to_vector("features").alias("features"), "label")
