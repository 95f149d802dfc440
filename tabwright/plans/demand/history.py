"""Point-in-time demand history features, using only data reported before the forecast cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators.records import union_train_and_score
from tabwright.operators.spans import with_active_span_max, with_active_span_sums
from tabwright.plans.demand.records import (
    ARRIVAL_ORDER,
    STATION_HOUR_KEY,
    deduplicate_records,
)
from tabwright.sources.storage import materialize
from tabwright.sources.tables import read_table

LEAD_TIME = "INTERVAL 24 HOURS"
CITY_LOOKBACK_WINDOW = "INTERVAL 28 DAYS"

_SERIES_KEY = ("station_id", "hour")


def build_validity_intervals(reports: DataFrame) -> DataFrame:
    """Deduplicate records and add the interval in which each was the current version of its station hour.

    A record is valid from the later of its event time and arrival time until its correction becomes valid.
    ``outdated`` is the earliest time at which a later day for the same station and hour of day received
    a valid count that no later correction invalidated.
    """
    records = deduplicate_records(
        reports, ["city_id", *STATION_HOUR_KEY, "count", "received_at"]
    ).withColumns(
        {
            "hour": F.hour("datetime"),
            "start": F.greatest("datetime", "received_at"),
            "counted": (F.col("count") >= 0).eqNullSafe(True),
        }
    )
    version_window = Window.partitionBy(*_SERIES_KEY, "datetime").orderBy(
        *map(F.desc, ARRIVAL_ORDER)
    )
    versions = records.repartition(*_SERIES_KEY).withColumns(
        {
            "end": F.lag("start").over(version_window),
            "lasting": F.bool_and("counted").over(version_window),
        }
    )
    # Newer versions of the same record also precede it in this window, but none starts before its interval ends.
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy(
        F.desc("datetime"), *map(F.desc, ARRIVAL_ORDER)
    )
    outdated_at = F.min(F.when(F.col("lasting"), F.col("start"))).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return versions.withColumn("outdated", outdated_at).drop("lasting")


def with_demand_history(df: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add history features as of each row's ``cutoff``, from the output of ``build_validity_intervals``.

    ``last_datetime`` and ``last_count`` give the latest count for the same station and hour of day.
    ``city_hours`` and ``city_mean`` aggregate the city's counts over the 28 days before the cutoff.
    Reports that arrive later never affect a row.
    """
    counted_intervals = intervals.filter("counted")
    last_observation = F.struct(
        F.col("datetime").alias("last_datetime"), F.col("count").alias("last_count")
    ).alias("last")
    station_intervals = counted_intervals.select(
        *_SERIES_KEY, "start", F.least("end", "outdated").alias("end"), last_observation
    )
    features = with_active_span_max(
        df.withColumn("hour", F.hour("datetime")),
        "cutoff",
        station_intervals,
        _SERIES_KEY,
        "last",
    )

    city_intervals = counted_intervals.select(
        "city_id",
        "start",
        F.least("end", F.col("datetime") + F.expr(CITY_LOOKBACK_WINDOW)).alias("end"),
        F.lit(1).alias("city_hours"),
        F.col("count").cast("bigint").alias("city_rides"),
    )
    # Materialize the input, because splitting each city into balanced ranges scans it twice.
    features = with_active_span_sums(
        materialize(features),
        "cutoff",
        city_intervals,
        ["city_id"],
        ["city_hours", "city_rides"],
    )
    city_mean = F.try_divide("city_rides", "city_hours").alias("city_mean")
    return features.select(*df.columns, "last.*", "city_hours", city_mean)


def demand_history_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute station and city demand history for every record and request, as of 24 hours before its event time.

    A request received earlier than that uses its arrival time as the cutoff.
    """
    intervals = materialize(
        build_validity_intervals(read_table(spark, sf_dir, "rental_train"))
    )
    day_ahead_cutoff = F.col("datetime") - F.expr(LEAD_TIME)
    train = intervals.select(
        F.col("record_id").alias("row_id"),
        "city_id",
        *STATION_HOUR_KEY,
        day_ahead_cutoff.alias("cutoff"),
    )
    score = read_table(spark, sf_dir, "rental_score").select(
        F.col("request_id").alias("row_id"),
        "city_id",
        *STATION_HOUR_KEY,
        F.least(day_ahead_cutoff, "received_at").alias("cutoff"),
    )
    return with_demand_history(union_train_and_score(train, score), intervals).drop(
        "city_id", *STATION_HOUR_KEY
    )
