"""Per-city demand models, with a pooled fallback model for cities that have little data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.values import clamp
from tabwright.learning.grouped_ridge import GroupedRidge
from tabwright.plans.demand.evaluation import split_by_day
from tabwright.plans.demand.features import with_hour_features, with_log_targets
from tabwright.sources.tables import read_table

MIN_CITY_RECORDS = 100
RIDGE_PENALTY = 3.0
DAILY_HARMONICS = 4


def _fourier_terms(time_index: Column, period: int, num_harmonics: int) -> list[Column]:
    angles = [
        time_index * (2 * math.pi * harmonic / period)
        for harmonic in range(1, num_harmonics + 1)
    ]
    return [trig_fn(angle) for angle in angles for trig_fn in (F.sin, F.cos)]


def linear_terms() -> list[Column]:
    """Return the random forest features encoded for a linear model, each scaled to roughly unit magnitude.

    Fourier terms capture daily seasonality, and their interactions with the working-day flag capture how
    working and non-working days differ. Readings are clamped so a faulty sensor cannot distort a city's model.
    """
    centered_workingday = (F.col("workingday") == 1).cast("double") - 0.5
    scaled_temp = clamp(F.col("temp"), -30, 50) / 20 - 1
    daily_terms = _fourier_terms(F.col("hour"), 24, DAILY_HARMONICS)
    return [
        *daily_terms,
        *[term * centered_workingday for term in daily_terms],
        *[term / 4 for term in _fourier_terms(F.col("woy"), 52, 1)],
        centered_workingday,
        F.col("peak"),
        F.col("sticky") / 2,
        (F.col("holiday") == 1).cast("double") / 2,
        F.col("dow").isin(0, 6).cast("double") / 2,
        clamp(F.col("season"), 1, 4) / 8,
        clamp(F.col("weather"), 1, 4) / 2,
        scaled_temp,
        scaled_temp * scaled_temp,
        clamp(F.col("atemp"), -40, 60) / 20 - 1,
        clamp(F.col("windspeed"), 0, 80) / 20,
    ]


def city_demand_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a ridge regression per city on the early days of each month, and predict log demand for the held-out days."""
    train_df, holdout_df = split_by_day(
        read_table(spark, sf_dir, "rental_train"), also=["city_id"]
    )
    train_features_df = with_log_targets(with_hour_features(train_df))
    models = GroupedRidge.fit(
        train_features_df,
        "city_id",
        linear_terms(),
        "count_log",
        MIN_CITY_RECORDS,
        RIDGE_PENALTY,
    )
    predictions_df = models.transform(with_hour_features(holdout_df))
    return predictions_df.select(
        "record_id", "city_id", "own_model", "count_log", "prediction"
    )
