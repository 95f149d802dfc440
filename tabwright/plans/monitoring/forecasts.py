"""Combine separately logged demand predictions into ride counts and compute their error metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.counts import component_sum, from_log_scale
from tabwright.functions.errors import mae, rmse, rmsle
from tabwright.operators.calendar import with_calendar_features
from tabwright.operators.profiling import group_percentiles
from tabwright.plans.demand.features import MODEL_FAMILIES
from tabwright.plans.demand.model import (
    blended_count,
    get_ensemble_members,
    with_family_counts,
)
from tabwright.plans.demand.records import (
    ARRIVAL_ORDER,
    COMPONENT_COLUMNS,
    STATION_HOUR_KEY,
    current_reports,
)
from tabwright.sources.tables import read_table, create_small_dataframe

# A prediction whose absolute value exceeds this limit is a sentinel value, not a real forecast.
MAX_LOG_PREDICTION = 20

PREDICTION_COLUMNS = tuple(
    member.output for member in get_ensemble_members(MODEL_FAMILIES)
)
ENTRY_ID_COLUMNS = {output: f"{output}_entry" for output in PREDICTION_COLUMNS}


def filter_valid_entries(log_df: DataFrame) -> DataFrame:
    """Keep the log entries with an in-range prediction of casual or registered rides."""
    in_range = F.col("log_prediction").between(-MAX_LOG_PREDICTION, MAX_LOG_PREDICTION)
    return log_df.filter(in_range & F.col("component").isin(*COMPONENT_COLUMNS))


def pivot_entries_by_member(log_df: DataFrame) -> DataFrame:
    """Pivot each valid entry into ``PREDICTION_COLUMNS`` and ``ENTRY_ID_COLUMNS``, null for the other ensemble members."""
    pivot_columns = []
    for member in get_ensemble_members(MODEL_FAMILIES):
        matches_member = (F.col("family") == member.family) & (
            F.col("component") == member.target
        )
        pivot_columns.append(
            F.when(matches_member, F.col("log_prediction")).alias(member.output)
        )
        pivot_columns.append(
            F.when(matches_member, F.col("entry_id")).alias(
                ENTRY_ID_COLUMNS[member.output]
            )
        )
    return (
        filter_valid_entries(log_df)
        .filter(F.col("family").isin(*MODEL_FAMILIES))
        .select(*STATION_HOUR_KEY, *pivot_columns)
    )


def get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return one row per station hour with each model's latest entry. The result can be re-aggregated.

    A single aggregation deduplicates repeated entries and reruns and combines the four models. The
    alternative would need three extra joins and fan out on any remaining duplicate. The aggregation
    buffers are numeric primitives, so no sort is required.
    """
    predictions = [
        F.max_by(output, entry_id_col).alias(output)
        for output, entry_id_col in ENTRY_ID_COLUMNS.items()
    ]
    return entries_df.groupBy(*STATION_HOUR_KEY).agg(
        *predictions, *[F.max(name).alias(name) for name in ENTRY_ID_COLUMNS.values()]
    )


def with_blend(latest_df: DataFrame) -> DataFrame:
    """Add per-family counts and the blended ``count`` to ``get_latest_entries`` output; null if an entry is missing."""
    return with_family_counts(latest_df).withColumn("count", blended_count())


def blend_logged_forecasts(log_df: DataFrame) -> DataFrame:
    """Compute the blended forecast for each station hour that has predictions from all four models."""
    return with_blend(
        get_latest_entries(pivot_entries_by_member(log_df)).dropna(
            subset=PREDICTION_COLUMNS
        )
    ).drop(*PREDICTION_COLUMNS, *ENTRY_ID_COLUMNS.values())


def select_forecasts(blend_df: DataFrame) -> DataFrame:
    """Select the key and the blended count, aliased to ``forecast`` so it does not collide with the actual ``count``."""
    return blend_df.select(*STATION_HOUR_KEY, F.col("count").alias("forecast"))


def error_aggregates() -> list[Column]:
    """Return aggregate expressions that compare ``forecast`` with the actual ``count``."""
    return [
        F.count("*").alias("hours"),
        F.sum("forecast").alias("forecast_rides"),
        F.sum("count").alias("actual_rides"),
        rmsle(F.col("forecast"), F.col("count")).alias("rmsle"),
    ]


def _current(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    reports_df = read_table(spark, sf_dir, "rental_train").select(
        *STATION_HOUR_KEY, *ARRIVAL_ORDER, *columns
    )
    return current_reports(reports_df)


def _join_forecasts_to_actuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each blended ``forecast`` to the latest reported ``count``, dropping invalid counts.

    Both sides have just been reduced to one row per station hour, so the join reuses their
    partitioning and has no key skew.
    """
    forecasts_df = forecast_blend(spark, sf_dir).withColumnRenamed("count", "forecast")
    actuals_df = _current(spark, sf_dir, "city_id", "count").filter(F.col("count") >= 0)
    return forecasts_df.join(actuals_df, list(STATION_HOUR_KEY))


def forecast_component_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the latest casual and registered predictions into a ride count per station hour and model family."""
    latest_predictions = [
        F.max_by(
            "log_prediction", F.when(F.col("component") == name, F.col("entry_id"))
        )
        for name in COMPONENT_COLUMNS
    ]
    return (
        filter_valid_entries(read_table(spark, sf_dir, "forecast_log"))
        .groupBy(*STATION_HOUR_KEY, "family")
        .agg(
            *[
                from_log_scale(value).alias(name)
                for name, value in zip(COMPONENT_COLUMNS, latest_predictions)
            ]
        )
        .dropna(subset=COMPONENT_COLUMNS)
        .withColumn("count", component_sum(*map(F.col, COMPONENT_COLUMNS)))
    )


def forecast_blend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Blend the logged forest and boosted predictions into the final ride count per station hour."""
    return blend_logged_forecasts(read_table(spark, sf_dir, "forecast_log"))


def forecast_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each logged model's log-scale RMSE and MAE against the latest reported ride counts."""
    predictions_df = (
        filter_valid_entries(read_table(spark, sf_dir, "forecast_log"))
        .groupBy(*STATION_HOUR_KEY, "family", "component")
        .agg(F.max_by("log_prediction", "entry_id").alias("predicted"))
    )
    actual_rides = F.coalesce(
        *[F.when(F.col("component") == name, F.col(name)) for name in COMPONENT_COLUMNS]
    )
    predicted = F.col("predicted")
    actual = F.log1p(actual_rides)
    return (
        predictions_df.join(
            _current(spark, sf_dir, *COMPONENT_COLUMNS), list(STATION_HOUR_KEY)
        )
        .filter(actual_rides >= 0)
        .groupBy("family", "component")
        .agg(
            F.count("*").alias("hours"),
            rmse(predicted, actual).alias("rmse"),
            mae(predicted, actual).alias("mae"),
        )
    )


def blend_weight_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-search the forest weight from 0 to 1 in steps of 0.1, reporting the blend's RMSLE for each."""
    weight_tenths = range(11)
    rmsle_exprs = [
        rmsle(blended_count(10 * weight), F.col("count")) for weight in weight_tenths
    ]
    hour_count, *errors = (
        _join_forecasts_to_actuals(spark, sf_dir)
        .agg(F.count("*"), *rmsle_exprs)
        .first()
    )
    results = []
    if hour_count:
        # Round so that floating-point summation order does not break ties between candidates.
        best_weight = min(weight_tenths, key=lambda weight: round(errors[weight], 9))
        results = [
            (weight, hour_count, errors[weight], weight == best_weight)
            for weight in weight_tenths
        ]
    return create_small_dataframe(
        spark, results, "forest_tenths int, hours bigint, rmsle double, best boolean"
    )


def worst_forecast_stations(
    spark: SparkSession, sf_dir: str, per_city: int = 5
) -> DataFrame:
    """Return the ``per_city`` stations in each city with the highest blended-forecast RMSLE."""
    station_errors_df = (
        _join_forecasts_to_actuals(spark, sf_dir)
        .groupBy("city_id", "station_id")
        .agg(*error_aggregates())
    )
    # Spark applies the window limit per task before the shuffle, so no task receives all of a large city's stations.
    rank_window = Window.partitionBy("city_id").orderBy(
        F.round("rmsle", 6).desc(), "station_id"
    )
    worst_df = station_errors_df.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= per_city)
    enriched_df = worst_df.join(read_table(spark, sf_dir, "cities"), "city_id", "left")
    return enriched_df.select(
        "city_id", "position", "city_name", *station_errors_df.columns[1:]
    )


def forecast_error_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the p50, p90 and p99 absolute error of the blended forecast per city, in rides."""
    abs_error = F.abs(F.col("forecast").cast("bigint") - F.col("count"))
    errors_df = _join_forecasts_to_actuals(spark, sf_dir).withColumn("miss", abs_error)
    percentiles_df = group_percentiles(errors_df, ["city_id"], "miss", (50, 90, 99))
    return percentiles_df.select(
        "city_id", "percent", F.col("value_count").alias("hours"), "miss"
    )


def forecast_bias_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the blended forecast's error per hour of the week. A positive ``log_bias`` means overprediction."""
    hourly_df = with_calendar_features(_join_forecasts_to_actuals(spark, sf_dir))
    bias = F.avg(F.log1p("forecast") - F.log1p("count"))
    return hourly_df.groupBy("dow", "hour").agg(
        *error_aggregates(), bias.alias("log_bias")
    )
