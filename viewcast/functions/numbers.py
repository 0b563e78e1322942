"""Numeric expressions that behave the same with and without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    isnan,
    lit,
    signum,
    sqrt,
    try_divide,
    when,
)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning signed infinity for ``x / 0`` and null for ``0 / 0``.

    The two cases are imputed differently downstream, so ``try_divide`` alone is not enough.
    """
    is_nonzero_over_zero = (denominator == 0) & (numerator != 0)
    return when(is_nonzero_over_zero, signum(numerator) * math.inf).otherwise(
        try_divide(numerator, denominator)
    )


def is_missing(value: Column) -> Column:
    """Return whether a value is null or NaN."""
    return value.isNull() | isnan(value)


def is_infinite(value: Column) -> Column:
    """Return whether a value is positive or negative infinity."""
    return F.abs(value) == math.inf


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null. This covers NaN, which Spark orders above infinity."""
    return when(F.abs(value) < math.inf, value)


def mae(error: Column) -> Column:
    """Compute the mean absolute error."""
    return avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(avg(error * error))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean of non-null values, or null if there are none."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))
