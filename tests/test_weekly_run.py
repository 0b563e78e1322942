from __future__ import annotations

import inspect

import pytest

from tests.support import assert_matches_sql
from viewcast.plans import training
from viewcast.plans.training_sql import WEEKLY_RUN
from viewcast.sources.tables import read_table


@pytest.mark.parametrize("name", ["retrain", "weekly_run", "parameter_search"])
def test_queries_default_to_full_search_budget(name):
    defaults = inspect.signature(getattr(training, name)).parameters["training"].default
    assert (defaults.trials, defaults.trial_rounds, defaults.seed) == (20, 100, 0)
