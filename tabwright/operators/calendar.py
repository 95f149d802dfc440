"""Calendar features and rule-based overrides of day flags for any DataFrame with a timestamp column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.calendar import (
    DateOverride,
    format_date,
    override_flag,
    weekday_name,
    day_of_week,
)
from tabwright.operators.lookup import LookupTable

CALENDAR_COLUMNS = ("month", "hour", "dow", "day", "woy", "date", "year")


def with_calendar_features(df: DataFrame, timestamp_col: str = "datetime") -> DataFrame:
    """Add the ``CALENDAR_COLUMNS`` and ``weekday_name``.

    ``dow`` is 0 on Sunday. ``woy`` is the ISO week while ``year`` is the calendar year, so
    1 January 2011 has week 52 and year 2011.
    """
    timestamp = F.col(timestamp_col)
    return df.withColumns(
        {
            "month": F.month(timestamp),
            "hour": F.hour(timestamp),
            "dow": day_of_week(timestamp),
            "day": F.dayofmonth(timestamp),
            "woy": F.weekofyear(timestamp),
            "date": format_date(timestamp),
            "year": F.year(timestamp),
            "weekday_name": weekday_name(timestamp),
        }
    )


def apply_date_overrides(
    df: DataFrame,
    overrides: Mapping[str, Sequence[DateOverride]],
    timestamp_col: str = "datetime",
) -> DataFrame:
    """Apply the first matching date override to each day flag column in ``overrides``."""
    # Use a temporary column so the date is computed once instead of in every branch.
    with_date_df = df.withColumn("_day", F.col(timestamp_col).cast("date"))
    updated_flags = {
        flag: override_flag(F.col(flag), F.col("_day"), rules)
        for flag, rules in overrides.items()
    }
    return with_date_df.withColumns(updated_flags).drop("_day")


def apply_calendar_rules(
    df: DataFrame,
    rules_df: DataFrame,
    flag_cols: Sequence[str],
    place: str,
    timestamp_col: str = "datetime",
) -> DataFrame:
    """Override day flags from a rules table, recording the applied rule in ``<flag>_rule_id``.

    Each rule has a ``rule_id``, ``rule_month`` and ``rule_day``, a ``rule_year`` and a ``place`` column
    (null matches any year or place), and a value per flag (null leaves the flag unchanged). For each
    flag, the matching rule with the lowest id takes precedence. Null flags stay null.

    Rules are first aggregated to one per flag and scope (place, year, month, day). Each row then looks up
    its four possible scopes, so overlapping rules cause no join fan-out and rows need no re-aggregation.
    """

    def build_scope_key(
        location: Column, year: Column, month: Column, day: Column
    ) -> Column:
        # Nulls compare equal inside a struct, so wildcard places and years work as ordinary join keys.
        location = location.cast(df.schema[place].dataType)
        return F.struct(
            location.alias("place"),
            year.cast("int").alias("year"),
            month.alias("month"),
            day.alias("day"),
        )

    def select_top_rule(flag: str) -> Column:
        candidate_rule = F.when(
            F.col(flag).isNotNull(), F.struct("rule_id", F.col(flag).alias("value"))
        )
        return F.min(candidate_rule).alias(f"_{flag}")

    rule_scope_key = build_scope_key(
        F.col(place), F.col("rule_year"), F.col("rule_month"), F.col("rule_day")
    )
    rule_lookup = LookupTable(
        rules_df.groupBy(rule_scope_key.alias("_scope")).agg(
            *map(select_top_rule, flag_cols)
        ),
        ["_scope"],
    )

    timestamp = F.col(timestamp_col)
    matched_df = df.withColumns(
        {
            "_year": F.year(timestamp),
            "_month": F.month(timestamp),
            "_day": F.dayofmonth(timestamp),
        }
    )
    scopes = list(product((F.col(place), F.lit(None)), (F.col("_year"), F.lit(None))))
    for i, (location, year) in enumerate(scopes):
        keyed_df = matched_df.withColumn(
            "_scope", build_scope_key(location, year, F.col("_month"), F.col("_day"))
        )
        matched_df = rule_lookup.attach(keyed_df).withColumnsRenamed(
            {f"_{flag}": f"_{flag}_{i}" for flag in flag_cols}
        )

    updated_cols = {}
    for flag in flag_cols:
        applied_rule = F.when(
            F.col(flag).isNotNull(),
            F.least(*[f"_{flag}_{i}" for i in range(len(scopes))]),
        )
        updated_cols[flag] = F.coalesce(applied_rule["value"], F.col(flag))
        updated_cols[f"{flag}_rule_id"] = applied_rule["rule_id"]
    return matched_df.withColumns(updated_cols).select(
        *df.columns, *[f"{flag}_rule_id" for flag in flag_cols]
    )
