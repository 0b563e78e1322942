"""Tests for histogram boosting, which fits large matrices from binned blocks to match MLlib's trees."""

from __future__ import annotations

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, explode, length, lit, nullif, sin, sqrt
from viewcast.columns import LABEL
from viewcast.models import binning
from viewcast.models import matrix as matrix_module
from viewcast.models.matrix import FeatureMatrix
from viewcast.settings import TreeParams

FEATURES = ("fine", "gappy", "flat", *[f"hot_{n}" for n in range(11)])
PARAMS = TreeParams(min_leaf_rows=40)
N_ROWS = 3_000


def make_binned_matrix(rows) -> FeatureMatrix:
    with patch.object(matrix_module, "_MOST_UNBINNED_ROWS", 0):
        return FeatureMatrix.of(rows, FEATURES)


@pytest.fixture(scope="module")
def rows(spark):
    continuous = sqrt(F.abs(F.hash("id")) % 900)
    discrete = col("id") % 7
    category = col("id") % 11
    label = (
        sin(continuous / 5) * 3 + discrete / 3 + category * category / 30 + cos("id")
    )
    columns = [
        continuous,
        nullif(discrete, lit(6)),
        lit(7),
        *[category == n for n in range(11)],
        label,
    ]
    ids_df = spark.range(0, N_ROWS, numPartitions=2)
    return ids_df.select(*[column.cast("double") for column in columns]).toDF(
        *FEATURES, LABEL
    )


@pytest.fixture(scope="module")
def large(rows):
    return make_binned_matrix(rows)


def test_binning_stores_rows_compactly_and_limits_bytes_per_task(rows, monkeypatch):
    monkeypatch.setattr(binning, "_MOST_BYTES_PER_TASK", 2_000)
    blocks_df = make_binned_matrix(rows).binned.blocks
    byte_counts = blocks_df.agg(
        *[F.sum(length(name)) for name in ("codes", "labels")]
    ).first()
    assert tuple(byte_counts) == (3 * N_ROWS, 8 * N_ROWS)
    assert blocks_df.rdd.getNumPartitions() >= 15 * N_ROWS / 2_000


def test_duplicate_rows_do_not_change_sampled_bin_thresholds(rows, monkeypatch):
    monkeypatch.setattr(binning, "_ROWS_FOR_THRESHOLDS", 200)
    duplicated_df = rows.withColumn("copy", explode(lit(list(range(20)))))
    assert (
        make_binned_matrix(duplicated_df).binned.thresholds
        == make_binned_matrix(rows).binned.thresholds
    )


def test_binning_sets_codegen_method_limit_and_restores_session_conf(
    spark, rows, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_checkpointed = binning.checkpointed
    observed_limits = set()

    def record_limit_and_checkpoint(df):
        observed_limits.add(spark.conf.get(conf_key))
        return original_checkpointed(df)

    monkeypatch.setattr(binning, "checkpointed", record_limit_and_checkpoint)
    make_binned_matrix(rows)
    assert observed_limits == {"8000"}
    assert spark.conf.get(conf_key, None) is None
