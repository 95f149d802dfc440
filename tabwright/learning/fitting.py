"""Helpers for fitting MLlib estimators to a training set and reading their output."""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.learning.groves import fit_and_average, split_forest
from tabwright.learning.training_set import TrainingSet, choose_num_partitions

# Seed every estimator explicitly: PySpark's default is a string hash, which differs between runs.
SEED = 42

MIN_TREES_PER_CHECKPOINT = 3
MAX_TREES_PER_CHECKPOINT = 25
ROWS_PER_SERIALIZED_LEAF = 200

DEEP_TREE_DEPTH = 10
NUM_SUBFORESTS = 4


def fit_model(estimator: Estimator, training_set: TrainingSet) -> Transformer:
    """Fit an MLlib estimator on the full training set, using the same algorithm regardless of data size.

    A deep regression forest spends much of its time serialising partially built trees on a single
    thread, so it is split into ``NUM_SUBFORESTS`` subforests that are trained concurrently.
    """
    is_deep_forest = (
        isinstance(estimator, RandomForestRegressor)
        and estimator.getMaxDepth() >= DEEP_TREE_DEPTH
    )
    if is_deep_forest and estimator.getNumTrees() >= NUM_SUBFORESTS:
        return fit_and_average(
            split_forest(estimator, NUM_SUBFORESTS),
            training_set,
            estimator.getPredictionCol(),
        )
    if isinstance(estimator, (GBTClassifier, GBTRegressor)) and not estimator.isSet(
        "checkpointInterval"
    ):
        estimator = estimator.copy().setCheckpointInterval(
            trees_per_checkpoint(training_set, estimator.getMaxDepth())
        )
    return training_set.fit(estimator)


def trees_per_checkpoint(training_set: TrainingSet, max_depth: int) -> int:
    """Choose the checkpoint interval for boosting's intermediate predictions. It does not affect the model.

    A checkpoint writes one record per row, while every task receives all the trees built since the last
    checkpoint. The interval is therefore short for small tasks and deep trees, and long otherwise.
    """
    rows_per_task = training_set.size // choose_num_partitions(
        training_set.size, training_set.folds
    )
    interval = rows_per_task // (ROWS_PER_SERIALIZED_LEAF * 2**max_depth)
    return min(max(interval, MIN_TREES_PER_CHECKPOINT), MAX_TREES_PER_CHECKPOINT)


def binary_label(input_col: str, output_col: str) -> Column:
    """Add two-class metadata to a 0/1 column. This applies even if only one class occurs and saves MLlib a pass."""
    return (
        F.col(input_col)
        .cast("double")
        .alias(output_col, metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )


def positive_probability(probability_col: str = "probability") -> Column:
    """Extract the probability of class 1 from a binary classifier's probability vector."""
    return vector_to_array(F.col(probability_col))[1]
