"""Rule-based features. Thresholds are passed as arguments and defined by the jobs in ``plans``.

Rules return null if any input is null, so that a missing value is never treated as false.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.values import all_of


def _nullable_flag(condition: Column, *inputs: Column) -> Column:
    # In SQL, "false AND null" is false, so the inputs need an explicit null check.
    return F.when(all_of(value.isNotNull() for value in inputs), condition.cast("int"))


def peak_flag(
    hour: Column,
    workingday: Column,
    workday_hours: Iterable[int],
    day_off_hours: Iterable[int],
) -> Column:
    """Return 1 during peak hours, which differ between working and non-working days."""
    is_commute_peak = (workingday == 1) & hour.isin(list(workday_hours))
    is_leisure_peak = (workingday == 0) & hour.isin(list(day_off_hours))
    return _nullable_flag(is_commute_peak | is_leisure_peak, hour, workingday)


def ideal_weather_flag(
    temperature: Column, windspeed: Column, min_temp: float, max_windspeed: float
) -> Column:
    """Return 1 if the temperature is above ``min_temp`` and the wind speed below ``max_windspeed`` (both exclusive)."""
    return _nullable_flag(
        (temperature > min_temp) & (windspeed < max_windspeed), temperature, windspeed
    )


def humid_workday_flag(
    humidity: Column, workingday: Column, min_humidity: float
) -> Column:
    """Return 1 on a working day with a humidity of at least ``min_humidity``."""
    return _nullable_flag(
        (workingday == 1) & (humidity >= min_humidity), humidity, workingday
    )


def bucketize(
    value: Column, upper_bounds: Mapping[str, float], overflow_label: str
) -> Column:
    """Return the label of the smallest upper bound greater than the value, or ``overflow_label`` if there is none."""
    bucket = F.when(value.isNull(), None)
    for label in sorted(upper_bounds, key=upper_bounds.get):
        bucket = bucket.when(value < upper_bounds[label], label)
    return bucket.otherwise(overflow_label)


def presence_flag(value: Column, present: str = "YES", absent: str = "NO") -> Column:
    """Reduce a sparse column to a null/non-null indicator. Blank strings count as present."""
    return F.when(value.isNotNull(), present).otherwise(absent)


def sum_as_bigint(first: Column, second: Column) -> Column:
    """Add two counts as 64-bit integers, so that 32-bit inputs cannot overflow."""
    return first.cast("bigint") + second.cast("bigint")


def category_cross(*categories: Column) -> Column:
    """Build a feature cross by concatenating categorical values, e.g. ``3male``."""
    return F.concat(*[category.cast("string") for category in categories])
