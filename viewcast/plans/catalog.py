"""Registry of the named queries exposed by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from viewcast.plans import (
    baselines,
    exploration,
    feature_store,
    features,
    ingestion,
    prediction,
    quality,
    streams,
    training,
    training_data,
)

_MODULES = (
    ingestion,
    quality,
    features,
    training_data,
    baselines,
    feature_store,
    training,
    prediction,
    exploration,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and inspect.getmodule(query) is module
        and name[0] != "_"
    }
