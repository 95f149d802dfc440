"""Detect dates with anomalous demand for their calendar flags, as candidates for the override lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.calendar import format_date
from tabwright.functions.counts import to_log_scale
from tabwright.plans.demand.records import (
    ARRIVAL_ORDER,
    STATION_HOUR_KEY,
    current_reports,
)
from tabwright.sources.tables import read_table

# Residual standard deviations within this tolerance are treated as equal.
SPREAD_TOLERANCE = 1e-6


def compute_daily_anomaly_scores(reports: DataFrame) -> DataFrame:
    """Compare each date's counts with its peers: the same hour on other days of that month, across all cities.

    ``level`` is the mean log residual against peers with the same working-day flag, and ``quiet_rank``
    ranks it in ascending order. The flag is suspect if residuals against peers with the opposite flag have
    a lower standard deviation, since the hourly profile then matches the other day type. Reports are
    pre-aggregated by date, hour and flag, so all windows run over a small, calendar-sized table.
    """
    latest_reports = current_reports(
        reports.select(*STATION_HOUR_KEY, *ARRIVAL_ORDER, "workingday", "count")
    )
    valid_reports = latest_reports.filter(
        (F.col("count") >= 0) & F.col("workingday").isin(0, 1)
    )
    log_count = to_log_scale(F.col("count"))
    num_hours = F.col("hours")
    grouped = valid_reports.groupBy(
        F.col("datetime").cast("date").alias("day"),
        F.hour("datetime").alias("hour"),
        "workingday",
    )
    hourly_stats = grouped.agg(
        F.count("*").alias("hours"),
        F.avg(log_count).alias("mean"),
        F.var_pop(log_count).alias("variance"),
    )

    def peer_mean(flag: int) -> Column:
        def sum_over_other_days(value: Column) -> Column:
            total = F.sum(F.when(F.col("workingday") == flag, value).otherwise(0))
            month_hour_window = Window.partitionBy(F.trunc("day", "month"), "hour")
            day_hour_window = Window.partitionBy("day", "hour")
            return total.over(month_hour_window) - total.over(day_hour_window)

        return F.try_divide(
            sum_over_other_days(num_hours * F.col("mean")),
            sum_over_other_days(num_hours),
        )

    peer_means = F.array(peer_mean(0), peer_mean(1))
    flags = {"given": F.col("workingday"), "flipped": 1 - F.col("workingday")}
    residuals = hourly_stats.withColumns(
        {name: F.col("mean") - peer_means[flag] for name, flag in flags.items()}
    ).dropna()
    day_window = Window.partitionBy("day")
    residuals_with_levels = residuals.withColumns(
        {
            f"{name}_level": F.sum(num_hours * F.col(name)).over(day_window)
            / F.sum(num_hours).over(day_window)
            for name in flags
        }
    )

    def residual_stddev(name: str) -> Column:
        mean_squared_deviation = F.col("variance") + F.pow(
            F.col(name) - F.col(f"{name}_level"), 2
        )
        return F.sqrt(
            F.sum(num_hours * mean_squared_deviation) / F.sum(num_hours)
        ).alias(f"{name}_spread")

    daily_stats = residuals_with_levels.groupBy(
        format_date(F.col("day")).alias("date")
    ).agg(
        F.sum(num_hours).alias("hours"),
        F.max("given_level").alias("level"),
        *map(residual_stddev, flags),
    )
    is_flag_suspect = F.col("given_spread") - F.col("flipped_spread") > SPREAD_TOLERANCE
    rank_window = Window.orderBy(F.round("level", 6), "date")
    return daily_stats.withColumns(
        {
            "flag_suspect": is_flag_suspect,
            "quiet_rank": F.row_number().over(rank_window),
        }
    )


def calendar_override_discovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score dates for manual review, to find counts that contradict the working-day flag or are unusually low."""
    return compute_daily_anomaly_scores(read_table(spark, sf_dir, "rental_train"))
