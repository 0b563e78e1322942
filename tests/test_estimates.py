"""Tests that approximate queries stay within their error bounds of exact, brute-force results."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import assert_same_rows, make_facts_df
from viewcast.operators import sketches
from viewcast.plans.exploration import approx_active_channels, approx_view_quantiles
from viewcast.plans.quality_sql import CLEAN_FACTS
from viewcast.small_tables import create_small_dataframe


@pytest.fixture(scope="module")
def sightings():
    """Generate rows for a tiny category and for one too large for a sketch to represent exactly."""
    rng = random.Random(0)
    big_category_rows = [
        (
            f"c{rng.randrange(40_000)}",
            f"2024-01-{day:02}",
            "big",
            0,
            0,
            int(10 ** (9 * scale)),
        )
        for day, scale in ((rng.randint(1, 31), rng.random()) for _ in range(60_000))
    ]
    tiny_category_rows = [
        ("", "2024-01-01", "tiny", 0, 0, 2**62 + 1),
        ("x", "2024-01-08", "tiny", 0, 0, 0),
    ]
    return big_category_rows + tiny_category_rows


@pytest.fixture(scope="module")
def facts(spark, sightings):
    return make_facts_df(spark, sightings).repartition(5)


def test_quantiles_are_observed_values_within_rank_error(facts, sightings):
    estimates = sketches.view_quantiles(facts).collect()
    assert len(estimates) == 2
    for row in estimates:
        views = sorted(
            sighting[5] for sighting in sightings if sighting[2] == row.category
        )
        assert row.n_rows == len(views)
        for name, quantile in sketches.VIEW_QUANTILES.items():
            lower_rank = bisect_left(views, row[name])
            upper_rank = bisect_right(views, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= math.ceil((quantile + 0.005) * len(views))
            assert upper_rank >= math.floor((quantile - 0.005) * len(views))


def test_active_channel_counts_are_within_three_percent(facts, sightings):
    daily_channels = defaultdict(set)
    for channel, iso_date, category, *_ in sightings:
        daily_channels[category, int(iso_date[-2:])].add(channel)
    estimates = sketches.active_channels(facts, [7, 28]).collect()
    assert len(estimates) == len(daily_channels)
    for row in estimates:
        for days in (7, 28):
            window = [
                daily_channels[row.category, row.trending_day.day - lag]
                for lag in range(days)
            ]
            assert row[f"channels_{days}d"] == pytest.approx(
                len(set().union(*window)), rel=0.03
            )


def test_frequent_channels_finds_heavy_hitters_in_long_tailed_data(spark):
    channels = [f"rare{i}" for i in range(13_000)]
    channels += (
        ["hot"] * 6_881 + [""] * 40 + ["unk"] * 40 + ["almost"] * 39 + [None] * 500
    )
    random.Random(0).shuffle(channels)
    requests_df = create_small_dataframe(
        spark, zip(channels), "channel string"
    ).repartition(7)
    counts = Counter(channels)
    assert_same_rows(
        sketches.frequent_channels(requests_df, 0.002),
        [(channel, counts[channel], 20_000) for channel in ("hot", "", "unk")],
    )
