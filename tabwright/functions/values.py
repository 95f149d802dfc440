"""Column expressions for missing values and feature vectors."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, F.lit(False))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. The result is never null."""
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if all the named columns are finite, and therefore valid model inputs."""
    return all_of(is_finite(F.col(name)) for name in columns)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null, so that missing values have a single representation."""
    return F.when(is_finite(value), value)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def fixed_width_bin(value: Column, width: float) -> Column:
    """Return ``floor(value / width)`` as a double, even outside the 64-bit integer range."""
    quotient = finite_or_null(value) / width
    return F.when(
        F.abs(quotient) < 2.0**52, F.floor(quotient).cast("double")
    ).otherwise(quotient)


def evenly_spaced_levels(num_levels: int) -> Column:
    """Return a constant array of quantile levels: the midpoints of ``num_levels`` equal intervals of [0, 1]."""
    # Passing the array as a string takes one JVM call instead of one per level.
    return F.split(
        F.lit(" ".join(str((i + 0.5) / num_levels) for i in range(num_levels))), " "
    ).cast("array<double>")


def feature_array(columns: Iterable[str]) -> Column:
    """Assemble numeric columns, in order and unscaled, into one ``array<double>``."""
    return F.array(*[F.col(name).cast("double") for name in columns]).cast(
        "array<double>"
    )
