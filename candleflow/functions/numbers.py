"""Numeric predicates and ratios that guard against NaN and do not raise."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LONG = -(2**63)


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinite values. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def all_positive(*column_names: str) -> str:
    """Build a SQL predicate requiring finite, positive columns. Supports Parquet pushdown."""
    return " AND ".join(
        f"`{name}` > 0 AND `{name}` < double('inf')" for name in column_names
    )


def floor_to(value: Column, step: int | Column) -> Column:
    """Round the integer ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change from ``before`` to ``after``; null if ``before`` is zero."""
    return F.try_divide(after - before, before) * 100


def deviates_from_one(ratio: Column, tolerance: float) -> Column:
    """Check whether ``ratio`` is strictly outside ``1 +/- tolerance``."""
    return (ratio > 1 + tolerance) | (ratio < 1 - tolerance)
