"""Tests that operators that shuffle can recompute their results after executor loss."""

from __future__ import annotations

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    simulate_executor_loss,
)
from viewcast.llm import queries

SHUFFLE_QUERIES = [
    queries.repeated_passages,
    queries.token_store_digests,
    queries.near_duplicate_classes,
    queries.maximal_chats,
]


@pytest.mark.parametrize("query", SHUFFLE_QUERIES, ids=lambda query: query.__name__)
def test_result_is_recomputed_after_losing_all_executors(spark, small_dir, query):
    with configured(spark, LARGE_DATA_CONF):
        result = query(spark, small_dir)
        expected_rows = result.collect()
        simulate_executor_loss(spark)
        assert expected_rows
        assert_same_rows(result, expected_rows)
