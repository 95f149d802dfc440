"""Evaluation metrics for deployed survival classifiers, computed from the classifier log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.values import is_finite
from tabwright.learning.calibration import fit_logistic_curves
from tabwright.operators.metrics import (
    approximate_roc_auc,
    best_threshold,
    confusion_metrics,
    roc_auc,
    roc_curve,
)
from tabwright.plans.survival.features import is_labelled
from tabwright.sources.tables import read_table

MODEL_KEY = ("model_name",)


def get_latest_labelled_entries(log_df: DataFrame) -> DataFrame:
    """Return the latest entry per model and passenger, if labelled. There is no fallback to older entries."""
    latest_values = [
        F.max_by(name, "entry_id").alias(name)
        for name in ("score", "prediction", "survived")
    ]
    return (
        log_df.groupBy(*MODEL_KEY, "passenger_id")
        .agg(*latest_values)
        .filter(is_labelled())
    )


def _read_labelled_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return get_latest_labelled_entries(read_table(spark, sf_dir, "classifier_log"))


def _read_scored_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _read_labelled_entries(spark, sf_dir).filter(is_finite(F.col("score")))


def classifier_weighted_f1(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy and weighted F1 (the tuning metric) for each logged classifier."""
    predictions_df = _read_labelled_entries(spark, sf_dir).filter(
        F.col("prediction").isin(0, 1)
    )
    return confusion_metrics(predictions_df, MODEL_KEY, "survived", "prediction")


def classifier_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each logged classifier."""
    return roc_auc(_read_scored_entries(spark, sf_dir), MODEL_KEY, "survived", "score")


def classifier_roc_auc_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each classifier's ROC AUC to within 0.005, for frequent checks on logs too large to rank."""
    return approximate_roc_auc(
        _read_scored_entries(spark, sf_dir),
        MODEL_KEY,
        "survived",
        "score",
        tolerance=0.005,
    )


def classifier_roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each logged classifier's TPR, FPR and precision at every threshold, for threshold selection."""
    return roc_curve(
        _read_scored_entries(spark, sf_dir), MODEL_KEY, "survived", "score"
    )


def classifier_best_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the threshold that maximizes each logged classifier's weighted F1, to compare with the default 0.5."""
    return best_threshold(
        _read_scored_entries(spark, sf_dir), MODEL_KEY, "survived", "score"
    )


def score_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a logistic curve per logged classifier that maps its scores to calibrated probabilities."""
    entries_df = _read_labelled_entries(spark, sf_dir).filter(
        F.col("score").between(0, 1)
    )
    return fit_logistic_curves(
        entries_df, MODEL_KEY, "survived", "score"
    ).withColumnRenamed("members", "passengers")
