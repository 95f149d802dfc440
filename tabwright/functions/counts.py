"""Count arithmetic and conversions to and from the log scale used for modelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.rules import sum_as_bigint
from tabwright.functions.values import clamp

MAX_COUNT = 2**31 - 1


def to_log_scale(count: Column) -> Column:
    """Return ``ln(1 + count)``. Negative counts are data errors and yield null."""
    return F.when(count >= 0, F.log1p(count))


def from_log_scale(log_count: Column) -> Column:
    """Return ``exp(log_count) - 1``. The result is not rounded or clamped, so it can be slightly negative."""
    return F.exp(log_count) - 1


def component_sum(first: Column, second: Column) -> Column:
    """Truncate two estimates toward zero and sum them as an ``int``: 10.9 and 20.9 yield 30."""
    return clamp(sum_as_bigint(first, second), -MAX_COUNT, MAX_COUNT).cast("int")


def weighted_blend(
    first: Column, second: Column, first_percent: Column | int
) -> Column:
    """Return the weighted average of two integer counts, rounded half up.

    The weight is an integer percentage, which keeps the sum exact. With a floating-point weight,
    ties could round in either direction.
    """
    weighted_sum = first.cast("bigint") * first_percent + second.cast("bigint") * (
        100 - first_percent
    )
    return F.floor((weighted_sum + 50) / 100).cast("int")
