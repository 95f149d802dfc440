"""Validation, deduplication and latest-version selection for rental reports.

A report can be redelivered as an exact duplicate, or corrected under a new ``record_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.calendar import is_full_hour
from tabwright.functions.rules import sum_as_bigint
from tabwright.functions.values import all_finite, all_of, any_of, finite_or_null
from tabwright.operators.lookup import LookupTable
from tabwright.operators.records import latest_per_key
from tabwright.operators.validation import with_failed_checks
from tabwright.sources.screened_table import QUARANTINED, ValidatedTable
from tabwright.sources.storage import new_work_folder
from tabwright.sources.tables import read_table

CODE_COLUMNS = ("season", "holiday", "workingday", "weather")
MEASUREMENT_COLUMNS = ("temp", "atemp", "humidity", "windspeed")
CONDITION_COLUMNS = (*CODE_COLUMNS, *MEASUREMENT_COLUMNS)
COMPONENT_COLUMNS = ("casual", "registered")
COUNT_COLUMNS = (*COMPONENT_COLUMNS, "count")

STATION_HOUR_KEY = ("station_id", "datetime")
# Ordering columns for reports on the same station hour. The latest report is the current one.
ARRIVAL_ORDER = ("received_at", "record_id")

CODE_RANGES = {
    "season": (1, 4),
    "holiday": (0, 1),
    "workingday": (0, 1),
    "weather": (1, 4),
}


def has_valid_conditions() -> Column:
    """True if all eight condition columns are non-null and finite, and so usable as model inputs."""
    return all_finite(CONDITION_COLUMNS)


def has_valid_counts() -> Column:
    """True if all three counts are non-null and non-negative. Never null."""
    return all_of(
        F.col(name).isNotNull() & (F.col(name) >= 0) for name in COUNT_COLUMNS
    )


def deduplicate_records(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``record_id`` and the given columns, dropping duplicate deliveries."""
    return reports.select("record_id", *columns).distinct()


def get_valid_records(
    reports: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated records that are valid for training or evaluation."""
    return deduplicate_records(
        reports.filter(has_valid_conditions() & has_valid_counts()),
        ["datetime", *CONDITION_COLUMNS, *COUNT_COLUMNS, *extra_columns],
    )


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each station hour. Values from older versions are not merged in."""
    return latest_per_key(reports, STATION_HOUR_KEY, ARRIVAL_ORDER)


def select_reported_counts(reports: DataFrame) -> DataFrame:
    """Select the counts, with the key and ordering columns needed to identify the current report."""
    return reports.select(
        *STATION_HOUR_KEY, "record_id", "city_id", *COUNT_COLUMNS, "received_at"
    )


def validate_rentals(
    reports: DataFrame, cities: DataFrame, folder: str
) -> ValidatedTable:
    """Deduplicate records and write each to the accepted table, or to quarantine with all its ``failed_checks``."""
    failure_conditions = {
        "missing_condition": ~has_valid_conditions(),
        "bad_code": any_of(
            ~F.col(name).between(*bounds) for name, bounds in CODE_RANGES.items()
        ),
        "bad_reading": ~F.col("humidity").between(0, 100)
        | (finite_or_null(F.col("windspeed")) < 0),
        "bad_count": ~has_valid_counts(),
        "sum_mismatch": F.col("count")
        != sum_as_bigint(F.col("casual"), F.col("registered")),
        "off_hour": ~is_full_hour(F.col("datetime")),
        "unknown_city": F.col("known_city").isNull(),
    }
    city_lookup = LookupTable(
        cities.select("city_id", F.lit(True).alias("known_city")), ["city_id"]
    )
    checked_df = with_failed_checks(
        city_lookup.attach(reports.distinct()), failure_conditions
    ).drop("known_city")
    table = ValidatedTable(
        reports.sparkSession,
        folder,
        accepted=reports.schema,
        quarantined=checked_df.schema,
    )
    table.write(checked_df, passes=F.array_size("failed_checks") == 0)
    return table


def rental_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the rental records into accepted and quarantined tables, and return one row per failed check."""
    reports = read_table(spark, sf_dir, "rental_train")
    cities = read_table(spark, sf_dir, "cities")
    quarantined_df = validate_rentals(
        reports, cities, new_work_folder(spark, "validated-rentals")
    ).read(QUARANTINED)
    return quarantined_df.select(
        "record_id",
        F.explode("failed_checks").alias("failed_check"),
        "city_id",
        "station_id",
    )


def latest_station_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest counts for each station hour, with its number of versions and deliveries."""
    reports = select_reported_counts(read_table(spark, sf_dir, "rental_train"))
    records = reports.groupBy(*reports.columns).agg(F.count("*").alias("copies"))
    history_aggs = (F.count("*").alias("versions"), F.sum("copies").alias("deliveries"))
    return latest_per_key(records, STATION_HOUR_KEY, ARRIVAL_ORDER, *history_aggs).drop(
        "copies"
    )
