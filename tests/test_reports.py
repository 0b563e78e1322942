from __future__ import annotations

import math
import random
import statistics
from collections import Counter
from pathlib import Path

import pytest

from tests.support import make_input_df
from viewcast.operators.exploration import explore
from viewcast.plans.exploration import exploratory_report
from viewcast.plans.training_data import dataset_profile


def compute_expected_drift(train: list, validation: list) -> tuple[float, float, float]:
    splits = [
        sorted(value for value in split if value is not None)
        for split in (train, validation)
    ]
    edges = [splits[0][math.ceil(k * len(splits[0]) / 10) - 1] for k in range(1, 10)]
    bin_counts = [
        Counter(sum(edge < value for edge in edges) for value in split)
        for split in splits
    ]
    proportions = [
        [(counts[k] + 0.5) / (counts.total() + 5) for k in range(10)]
        for counts in bin_counts
    ]
    psi = sum(
        (actual - expected) * math.log(actual / expected)
        for expected, actual in zip(*proportions)
    )
    return *(sum(split) / len(split) for split in splits), psi


def test_report_has_no_alerts_for_empty_input(spark):
    empty_dfs = [
        make_input_df(spark, table, [])
        for table in ("trending_videos", "video_categories")
    ]
    report = explore(*empty_dfs)
    assert {row.section for row in report.collect()} == {
        "overview",
        "columns",
        "correlations",
    }


def test_report_quantiles_are_exact_input_values(spark):
    rows = [{"view_count": 1_009_999, "likes": 12_345_600 + i} for i in range(1, 101)]
    empty_categories_df = make_input_df(spark, "video_categories", [])
    report = explore(make_input_df(spark, "trending_videos", rows), empty_categories_df)
    metrics = {(row.subject, row.metric): row.value for row in report.collect()}
    assert {
        metrics["view_count", metric] for metric in ("min", "p05", "p99", "max")
    } == {1_009_999}
    assert [metrics["likes", name] for name in ("p05", "p99")] == [
        12_345_605,
        12_345_699,
    ]
