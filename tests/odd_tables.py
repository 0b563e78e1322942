"""Small input tables with a high density of edge cases. All names and texts are synthetic.

Values are sampled from short lists so that ties, duplicates and collisions are common. Timestamps
fall on both sides of every cutoff, and one skewed channel has about a third of the rows.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from viewcast.columns import CALENDAR_FEATURES
from viewcast.sources.tables import CATEGORY_FEATURES, CHANNEL_FEATURES

# A Sunday, at a local time that does not exist in time zones where DST starts on that day.
LATEST_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

CHANNELS = ["Hot"] * 6 + [
    "hot",
    " Hot",
    "Café",
    "Café",
    "unk",
    "",
    None,
    "NA",
    "🎬",
    "ｚ",
]
CATEGORIES = {
    1: "Tunes",
    2: "Ball Games",
    3: "Ball Games",
    4: None,
    5: "unk",
    6: "Retro_Tech",
    7: "Dr. `Q` & Co/Ltd",
    8: "Épée",
}
_ONE_HOT_COLUMNS = [
    "category_Tunes",
    "category_tunes",
    "category_Dr.`Q`&Co/Ltd",
    "category_Gone",
]
_FEATURE_VALUES = [0.0, -0.0, 1.0, 1.0, 2.5, None]


def _make_sightings(rng: random.Random) -> list[dict]:
    boundary_ages = [0, 1, 6, 7, 8, 14, 21, 28, 171, 178, 185]
    ages = [
        rng.choice([*boundary_ages, *rng.sample(range(260), 6), *range(30)])
        for _ in range(420)
    ]
    offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(hours=-21),
        timedelta(hours=2.5),
    ]
    timestamps = [
        min(
            LATEST_TIMESTAMP,
            LATEST_TIMESTAMP - timedelta(days=age) - rng.choice(offsets),
        )
        for age in ages
    ]
    rows = [_make_sighting(rng, timestamp) for timestamp in timestamps]
    for row in rows:
        row.update(
            {name: None for name in row if name != "arrived_at" and rng.random() < 0.04}
        )

    def make_edge_case(days_ago: int, **overrides: object) -> dict:
        valid_defaults = {"category_id": 1, "view_count": 5, "likes": 0}
        return {
            **_make_sighting(rng, LATEST_TIMESTAMP - timedelta(days=days_ago)),
            **valid_defaults,
            **overrides,
        }

    null_channel_row = make_edge_case(3, channel_title=None)
    rows += [
        make_edge_case(0, channel_title="Unliked"),
        make_edge_case(-3, view_count=None),
        make_edge_case(-9, category_id=99),
        make_edge_case(2, channel_title="Newbie", category_id=9, view_count=0),
        make_edge_case(40, channel_title="Sleeper", view_count=0),
        make_edge_case(250, channel_title="Ancient", category_id=10),
        null_channel_row,
        {**null_channel_row, "channel_title": "unk"},
    ]
    redelivered_rows = [
        {**row, "arrived_at": LATEST_TIMESTAMP + timedelta(days=8)}
        for row in rng.sample(rows, 20)
    ]
    return _shuffle_with_duplicates(rng, rows + redelivered_rows)


def _make_sighting(rng: random.Random, event_time: datetime) -> dict:
    arrival_delay = timedelta(hours=rng.choice([0, 1, 1, 21.5, 100, 900, -30]))
    return {
        "video_id": rng.choice(["v1"] * 4 + ["V1", "v1 ", "", "v2", "v3", "v4"]),
        "title": rng.choice(["", "a", "A", "🎬🎬"]),
        "published_at": event_time - timedelta(days=rng.choice([-1, 0, 5])),
        "channel_id": f"c{rng.randrange(300)}",
        "channel_title": rng.choice(CHANNELS),
        "category_id": rng.choice([*CATEGORIES, 1, 1, 99]),
        "trending_date": event_time,
        "tags": rng.choice(["a|b", "a", ""]),
        "view_count": rng.choice([0, 10, 10, 250, 7_000, 2**31 + 5]),
        "likes": rng.choice([0, 0, 3, 40]),
        "comment_count": rng.choice([0, 2]),
        "description": rng.choice(
            ['"a", b\r\n\r\nc\\', "x" * 90 + "a", "x" * 90 + "b"]
        ),
        "arrived_at": min(
            event_time + arrival_delay, LATEST_TIMESTAMP + timedelta(days=9)
        ),
    }


def _make_request(rng: random.Random, request_id: int) -> dict:
    as_of = LATEST_TIMESTAMP.date() - timedelta(days=rng.randrange(-2, 16))
    return {
        "request_id": request_id,
        "channel": rng.choice([*CHANNELS, "Nobody", "Orphan"]),
        "category": rng.choice(
            ["Tunes"] * 3 + ["tunes", "Ball Games", "unk", "Bare", None]
        ),
        "as_of": rng.choice([as_of] * 9 + [None]),
    }


def _make_request_body(rng: random.Random, body_id: int) -> dict:
    request = _make_request(rng, body_id)
    valid_body = json.dumps({name: request[name] for name in ("channel", "category")})
    invalid_bodies = [
        None,
        "",
        valid_body[:-1],
        f"[{valid_body}]",
        '{"channel": [], "category": "Tunes"}',
    ]
    return {
        "body_id": body_id,
        "received_at": LATEST_TIMESTAMP - timedelta(hours=5 * body_id),
        "body": rng.choice([valid_body] * 12 + invalid_bodies),
    }


def _make_feature_update(rng: random.Random, update_id: int) -> dict:
    overrides = {"log_channel_avg_n_views_7d": rng.choice([0.0, -0.0, None, math.nan])}
    return {
        "update_id": update_id,
        "channel_title": rng.choice(CHANNELS),
        "written_at": LATEST_TIMESTAMP - timedelta(hours=rng.randrange(40)),
        **dict.fromkeys(CHANNEL_FEATURES),
        **overrides,
    }


def _make_model_version(
    rng: random.Random, version_id: int, stage: str, day: int, n_trees: int
) -> dict:
    features = [
        *CALENDAR_FEATURES,
        *CHANNEL_FEATURES,
        *CATEGORY_FEATURES,
        *_ONE_HOT_COLUMNS,
        "absent",
    ]
    nodes = []
    for tree in range(n_trees):
        n_splits = [0, 7, 15][tree % 3]
        for node in range(2 * n_splits + 1):
            split = {
                "feature": rng.choice(features),
                "threshold": rng.choice([0.0, 1.0, 3.0]),
                "yes_node": 2 * node + 2,
                "no_node": 2 * node + 1,
            }
            node_fields = split if node < n_splits else {"leaf": rng.uniform(-1, 1)}
            nodes.append({"tree": 10 * tree, "node": node, **node_fields})
    return {
        "version_id": version_id,
        "created_at": datetime(2024, 1, day),
        "stage": stage,
        "base_score": float(version_id),
        "nodes": rng.sample(nodes, len(nodes)),
    }


def _features(rng: random.Random, schema: dict[str, str]) -> dict:
    return {name: rng.choice(_FEATURE_VALUES) for name in schema}


def _make_encoded_features(rng: random.Random, size: int) -> list[dict]:
    return [
        {"feature": name, "weight": rng.choice(_FEATURE_VALUES)}
        for name in rng.sample(_ONE_HOT_COLUMNS, size)
    ]


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows in random order, with some of them duplicated."""
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))
