"""Column expression helpers for row-level operators, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. ``combine`` must be associative.

    Doubling the stride takes O(n log n), whereas appending to an accumulator would take O(n²).
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(array: Column) -> Column:
        max_exponent = log2(greatest(size(array), lit(1))).cast("int")
        # The accumulator type cannot change, so its elements must be nullable from the start.
        initial = transform(array, lambda value, i: get(array, i))
        return aggregate(sequence(lit(0), max_exponent), initial, scan_step)

    return let(values, scan)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``value``, ``start`` and ``end`` structs.

    Offsets are in code points, computed from the cumulative lengths of the matches and the gaps
    between them. The pattern must not match the empty string.
    """

    def add_offsets(matches: Column) -> Column:
        increments = zip_with(
            split(text, pattern),
            matches,
            lambda gap, value: length(gap) + length(value),
        )
        ends = when(size(matches) > 0, prefix_scan(increments, lambda a, b: a + b))
        return zip_with(
            matches,
            F.slice(coalesce(ends, F.array()), 1, size(matches)),
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)
