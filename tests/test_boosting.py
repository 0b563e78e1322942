"""Tests for fitting, saving, exporting, tuning and promoting boosted trees on a synthetic signal."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit
from viewcast.columns import LABEL
from viewcast.models.ensemble import Node, TreeEnsemble
from viewcast.models.matrix import FeatureMatrix
from viewcast.settings import TreeParams
from viewcast.small_tables import create_small_dataframe
from viewcast.sources.tables import read_table

FEATURES = ("signal", "weak.one", "flat")
PARAMS = TreeParams(learning_rate=0.5, max_depth=2, min_leaf_rows=2)
ROUNDS = 6


@pytest.fixture(scope="module")
def rows(spark):
    signal = col("id") % 10
    weak_signal = col("id") % 3
    columns = [signal, weak_signal, lit(7), signal + 0.8 * weak_signal]
    return (
        spark.range(300)
        .select(*[c.cast("double") for c in columns])
        .toDF(*FEATURES, LABEL)
    )


@pytest.fixture(scope="module")
def matrix(rows):
    return FeatureMatrix.of(rows, FEATURES)


def test_ensemble_supports_deep_trees_and_routes_missing_values_to_the_no_branch(spark):
    depth = 3_000
    nodes = [Node(4, 2 * n, "x", float(n), 2 * n + 1, 2 * n + 2) for n in range(depth)]
    nodes += [Node(4, 2 * n + 1, leaf=float(n)) for n in range(depth)]
    ensemble = TreeEnsemble(0.5, (*nodes, Node(4, 2 * depth, leaf=-1.0)))
    input_df = create_small_dataframe(
        spark, zip([-5.0, 0.0, 2_500.5, None, math.nan]), "x double"
    )
    outputs = input_df.select(ensemble.output({"x": col("x")})).collect()
    assert [output for (output,) in outputs] == [0.5, 1.5, 2_501.5, -0.5, -0.5]
