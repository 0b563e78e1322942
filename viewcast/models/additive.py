"""An additive baseline: the global mean plus regularised channel and category effects.

Given the category effects, each channel's effect has a closed form, so the channels are eliminated
from the normal equations. The reduced system has one unknown per category and is solved by
conjugate gradients. Its matrix is never materialised: each matrix-vector product is one Spark job
over the (channel, category) aggregates, and only one value per category is collected.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from viewcast.checkpoints import checkpoint_with_metrics
from viewcast.columns import LABEL
from viewcast.operators.joins import join_lookup
from viewcast.small_tables import create_small_dataframe

_EFFECTS_SCHEMA = "entity string, name string, n_rows bigint, log_views double"
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1_000


def fit_additive(train_df: DataFrame, penalty: float) -> DataFrame:
    """Minimise the sum of squared errors plus ``penalty`` times the sum of squared effects.

    Returns ``log_views`` for each channel and category: the mean label plus its effect.
    """
    spark = train_df.sparkSession
    n_rows = col("n_rows")
    aggregates_df, metrics = checkpoint_with_metrics(
        train_df.groupBy("channel_title", "category").agg(
            count("*").alias("n_rows"), F.sum(LABEL).alias("label_sum")
        ),
        mean=try_divide(F.sum("label_sum"), F.sum("n_rows")),
    )
    mean = metrics["mean"]
    if mean is None:
        return create_small_dataframe(spark, [], _EFFECTS_SCHEMA)
    centred_sum = col("label_sum") - mean * n_rows
    categories, counts, rhs = zip(
        *_residuals_by_category(aggregates_df, centred_sum, penalty).collect()
    )

    def join_effects(effects: np.ndarray) -> DataFrame:
        effects_df = create_small_dataframe(
            spark, zip(categories, effects.tolist()), "category string, effect double"
        )
        return join_lookup(aggregates_df, effects_df, ["category"])

    def matvec(effects: np.ndarray) -> np.ndarray:
        residuals_df = _residuals_by_category(
            join_effects(effects), n_rows * col("effect"), penalty
        )
        residuals = {row.category: row.left for row in residuals_df.collect()}
        return (
            np.array([residuals[category] for category in categories])
            + penalty * effects
        )

    effects = _solve_conjugate_gradient(
        matvec, np.array(rhs), np.array(counts) + penalty
    )
    channel_effect = F.sum(centred_sum - n_rows * col("effect")) / (
        F.sum(n_rows) + penalty
    )
    channels_df = (
        join_effects(effects)
        .groupBy(lit("channel").alias("entity"), col("channel_title").alias("name"))
        .agg(F.sum(n_rows).alias("n_rows"), (mean + channel_effect).alias("log_views"))
    )
    category_rows = [
        ("category", *row) for row in zip(categories, counts, (mean + effects).tolist())
    ]
    return channels_df.unionByName(
        create_small_dataframe(spark, category_rows, _EFFECTS_SCHEMA)
    )


def _residuals_by_category(
    aggregates_df: DataFrame, value: Column, penalty: float
) -> DataFrame:
    """Return each category's row count and sum of ``value`` after subtracting channel effects.

    Each window partition has one row per category, however many observations the channel has.
    """
    channel_window = Window.partitionBy("channel_title")
    effect = F.sum(value).over(channel_window) / (
        F.sum("n_rows").over(channel_window) + penalty
    )
    residuals_df = aggregates_df.select(
        "category", "n_rows", (value - col("n_rows") * effect).alias("left")
    )
    return residuals_df.groupBy("category").agg(
        F.sum("n_rows"), F.sum("left").alias("left")
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system, using its approximate diagonal as the preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    for _ in range(_MAX_ITERATIONS):
        if np.abs(residual / diagonal).max() < _TOLERANCE:
            return solution
        product = matvec(direction)
        squared_norm = residual @ (residual / diagonal)
        step = squared_norm / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / squared_norm * direction
        )
    raise ArithmeticError(
        f"the category effects did not settle in {_MAX_ITERATIONS} steps"
    )
