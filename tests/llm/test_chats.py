"""Tests for chat deduplication and formatting. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.llm import support
from tests.support import LARGE_DATA_CONF, configured, read_rows
from viewcast.llm.chats import ChatTemplate, format_chats
from viewcast.llm.queries import maximal_chats
from viewcast.small_tables import create_small_dataframe


def make_turns_df(spark, rows):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return create_small_dataframe(spark, rows, schema).repartition(3)


def render_messages(messages) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages)


def brute_force_format_chats(rows) -> dict[int, tuple[int, int, str]]:
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        chats[conv_id].append((role, text))
    deduplicated = {}
    for chat in chats.values():
        if not any(
            other != chat and other[: len(chat)] == chat for other in chats.values()
        ):
            duplicate_ids = [
                conv_id for conv_id, other in chats.items() if other == chat
            ]
            deduplicated[min(duplicate_ids)] = (
                len(chat),
                len(duplicate_ids),
                render_messages(chat),
            )
    return deduplicated


def summary(result) -> dict[int, tuple[int, int, str]]:
    return {
        row.conv_id: (row.n_turns, row.n_copies, row.text) for row in result.collect()
    }


@pytest.mark.parametrize("config", [{}, LARGE_DATA_CONF])
def test_prefixes_duplicates_and_branches_match_brute_force(spark, config):
    rng, rows = random.Random(0), []
    for conv_id in range(300):
        turn_numbers = sorted(rng.sample(range(-3, 30), rng.randint(1, 5)))
        choices = [("user", "a"), ("user", "b"), ("assistant", "a")]
        rows += [(conv_id, turn, *rng.choice(choices)) for turn in turn_numbers]
    with configured(spark, config):
        assert summary(
            format_chats(make_turns_df(spark, rows))
        ) == brute_force_format_chats(rows)


def test_long_conversation_is_deduplicated_and_rendered_in_parts(spark):
    messages = [(("user", "assistant")[n % 2], f"😀 message {n}") for n in range(5000)]
    messages[-1] = ("assistant", "long " * 500_000)
    rows = [(1, n, *message) for n, message in enumerate(messages)]
    rows += [(0, n, *message) for n, message in enumerate(messages[:-1])]
    with configured(spark, LARGE_DATA_CONF):
        result = format_chats(make_turns_df(spark, rows), ChatTemplate(part_turns=1000))
        parts = result.orderBy("part").collect()
    assert [row[:3] for row in parts] == [(1, n, 5000) for n in range(5)]
    assert "".join(row.text for row in parts) == render_messages(messages)
    responses = [
        row.text[start:end] for row in parts for start, end in row.assistant_spans
    ]
    assert responses == [f"{text}<|im_end|>\n" for _, text in messages[1::2]]


def test_handles_nulls_ties_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "assistant", None),
        *[(1, 0, "user", "hi")] * 7,
        (1, 5, None, "who"),
        (2, 0, "user", "hi"),
        (2, 1, "assistant", ""),
        (3, 0, "userh", "i"),
        (None, 0, "user", "stray"),
        *[(conv_id, 0, "user", text) for conv_id, text in zip((4, 4, 5, 5), "xyyx")],
    ]
    actual = summary(
        format_chats(support.with_conflicting_columns(make_turns_df(spark, rows)))
    )
    assert actual.pop(4)[:2] == (2, 2)
    messages = [("user", "hi"), ("assistant", ""), ("unknown", "who"), ("user", "last")]
    assert actual == {
        1: (4, 1, render_messages(messages)),
        3: (1, 1, render_messages([("userh", "i")])),
    }


def test_handles_empty_input(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []


def test_query_is_native_and_matches_brute_force(spark, medium_dir):
    result = maximal_chats(spark, medium_dir)
    support.assert_native_plan(result)
    rows = [tuple(row.values()) for row in read_rows(medium_dir, "conversations")]
    assert summary(result) == brute_force_format_chats(rows)
