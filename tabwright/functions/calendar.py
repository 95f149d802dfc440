"""Calendar expressions for wall-clock timestamps.

``date_format`` is deliberately avoided. It converts a ``timestamp_ntz`` through the session time
zone, which shifts hours that fall into a daylight-saving gap.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.values import any_of

WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)


def day_of_week(timestamp: Column, sunday_last: bool = False) -> Column:
    """Return the weekday number: Monday is 1, Saturday is 6, and Sunday is 0 (or 7 with ``sunday_last``)."""
    return F.weekday(timestamp) + 1 if sunday_last else F.dayofweek(timestamp) - 1


def weekday_name(timestamp: Column) -> Column:
    """Return the full English weekday name, regardless of locale."""
    return F.element_at(F.lit(list(WEEKDAY_NAMES)), F.dayofweek(timestamp))


def format_date(timestamp: Column) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def format_timestamp(timestamp: Column) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def is_full_hour(timestamp: Column) -> Column:
    """Return true if the timestamp is exactly on the hour, to microsecond precision."""
    return (F.minute(timestamp) == 0) & (F.extract(F.lit("SECOND"), timestamp) == 0)


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate the timestamp to the first date of its day, week, month, quarter or year."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"Unknown period: {period!r}")
    day = timestamp.cast("date")
    return day if period == "day" else F.trunc(day, period)


def is_on_dates(timestamp: Column, dates: Iterable[str]) -> Column:
    """Return true if the timestamp falls on one of the ``yyyy-MM-dd`` dates."""
    # Spark rewrites each equality as a timestamp range, enabling predicate pushdown. It does not for an IN list.
    return any_of(
        timestamp.cast("date") == date.fromisoformat(date_str) for date_str in dates
    )


@dataclass(frozen=True)
class DateOverride:
    """Overrides a day flag with ``value`` on specific ``dates`` (``yyyy-MM-dd``) and ``yearly`` days (``MM-dd``)."""

    value: int
    dates: tuple[str, ...] = ()
    yearly: tuple[str, ...] = ()

    def applies(self, day: Column) -> Column:
        """Return true if the override applies to the given day."""
        month_day = F.month(day) * 100 + F.dayofmonth(day)
        yearly_month_days = [int(date_str.replace("-", "")) for date_str in self.yearly]
        return is_on_dates(day, self.dates) | month_day.isin(yearly_month_days)


def override_flag(
    flag: Column, day: Column, overrides: Sequence[DateOverride]
) -> Column:
    """Return the first matching override's value, falling back to the flag. A null flag or day yields null."""
    corrected_flag = F.when(flag.isNull() | day.isNull(), None)
    for override in overrides:
        corrected_flag = corrected_flag.when(override.applies(day), override.value)
    return corrected_flag.otherwise(flag)
