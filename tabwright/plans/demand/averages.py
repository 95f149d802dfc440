"""Jobs based on group means of rental data: weather imputation, target encoding and a baseline forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.counts import from_log_scale, to_log_scale
from tabwright.operators.group_means import (
    GroupMeans,
    fill_with_group_mean,
    first_nonempty_grouping,
)
from tabwright.operators.records import union_train_and_score, with_finite_numbers
from tabwright.plans.demand.records import MEASUREMENT_COLUMNS, deduplicate_records
from tabwright.sources.storage import materialize
from tabwright.sources.tables import read_table

TARGET_ENCODING_GROUPINGS = {
    "city": ("city_id",),
    "station_hour": ("station_id", "hour"),
}
# Ordered from most to least specific.
BASELINE_GROUPINGS = {
    "city": ("city_id", "hour", "workingday"),
    "hour": ("hour",),
    "all": (),
}


def _read_with_hour(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return read_table(spark, sf_dir, table_name).withColumn("hour", F.hour("datetime"))


def weather_mean_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing weather readings with the mean for the same city and day, so sensor outages do not drop rows."""
    reports_df = with_finite_numbers(read_table(spark, sf_dir, "rental_train"))
    deduped_df = deduplicate_records(
        reports_df.withColumn("day", F.col("datetime").cast("date")),
        ["city_id", "day", *MEASUREMENT_COLUMNS],
    )
    with_null_counts_df = deduped_df.withColumn(
        "missing_values",
        sum(F.col(name).isNull().cast("int") for name in MEASUREMENT_COLUMNS),
    )
    return fill_with_group_mean(
        with_null_counts_df, MEASUREMENT_COLUMNS, ["city_id", "day"]
    ).select("record_id", *MEASUREMENT_COLUMNS, "missing_values")


def demand_target_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Target-encode training and scoring rows with leave-one-out mean training demand per city and per station hour."""
    keys = ["city_id", "station_id", "hour"]
    reports_df = _read_with_hour(spark, sf_dir, "rental_train").withColumn(
        "rides", F.when(F.col("count") >= 0, F.col("count"))
    )
    train_df = materialize(
        deduplicate_records(reports_df, [*keys, "rides"]).withColumnRenamed(
            "record_id", "row_id"
        )
    )
    score_df = _read_with_hour(spark, sf_dir, "rental_score").select(
        F.col("request_id").alias("row_id"), *keys
    )
    encoded_df = GroupMeans(train_df, "rides", TARGET_ENCODING_GROUPINGS).attach(
        union_train_and_score(train_df, score_df), leave_out=F.col("rides")
    )
    return encoded_df.drop(*keys, "rides")


def baseline_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast every requested hour from historical means, as a model baseline and a fallback for rows the models drop."""
    reports_df = _read_with_hour(spark, sf_dir, "rental_train").filter(
        F.col("count") >= 0
    )
    history_df = deduplicate_records(reports_df, [*BASELINE_GROUPINGS["city"], "count"])
    group_means = GroupMeans(
        history_df.withColumn("count_log", to_log_scale(F.col("count"))),
        "count_log",
        BASELINE_GROUPINGS,
    )
    requests_df = group_means.attach(_read_with_hour(spark, sf_dir, "rental_score"))
    return requests_df.withColumn(
        "best", first_nonempty_grouping(BASELINE_GROUPINGS)
    ).select(
        "request_id",
        "best.basis",
        "best.records",
        from_log_scale(F.col("best.mean")).alias("forecast"),
    )
