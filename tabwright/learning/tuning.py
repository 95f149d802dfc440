"""Cross-validation.

Unlike MLlib's ``CrossValidator``, this keeps per-fold scores, runs the folds concurrently,
and lets several searches share one set of folds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame

from tabwright.learning.concurrency import map_concurrently
from tabwright.learning.ensembles import transform_with_first_trees
from tabwright.learning.fitting import fit_model
from tabwright.learning.training_set import TrainingSet
from tabwright.operators.records import union_all

ParamGrid = Mapping[str, Sequence[Any]]


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination and its score on each fold."""

    settings: Mapping[str, Any]
    fold_scores: Sequence[float]

    @property
    def mean_score(self) -> float:
        """The unweighted mean of the fold scores."""
        return fmean(self.fold_scores)


@dataclass(frozen=True)
class SearchResult:
    """All trials in grid order, and the trial with the best mean score. Ties go to the earliest trial."""

    trials: Sequence[Trial]
    best: Trial


def copy_with_params(estimator: Estimator, settings: Mapping[str, Any]) -> Estimator:
    """Return a copy of the estimator with the named parameters overridden."""
    return estimator.copy(
        {estimator.getParam(name): value for name, value in settings.items()}
    )


def _validate_folds(training: TrainingSet) -> None:
    if not 2 <= training.folds <= training.size:
        raise ValueError(
            f"Cannot cross-validate {training.size} rows in {training.folds} folds."
        )


def grid_search(
    estimator: Estimator, grid: ParamGrid, evaluator: Evaluator, training: TrainingSet
) -> SearchResult:
    """Cross-validate every parameter combination in the grid.

    GBT classifiers that differ only in ``maxIter`` share the longest fit, as the others are exact prefixes of it.
    """
    _validate_folds(training)
    candidates = [dict(zip(grid, values)) for values in product(*grid.values())]
    overrides = (
        {"maxIter": max(grid["maxIter"])}
        if isinstance(estimator, GBTClassifier) and "maxIter" in grid
        else {}
    )

    def fit_and_score(task: tuple[dict[str, Any], int]) -> dict[int, float]:
        """Return one fold's score for each candidate that shares this fit, keyed by grid index."""
        settings, fold = task
        model = fit_model(
            copy_with_params(estimator, settings), training.without_fold(fold)
        )
        validation_df = training.fold(fold)
        return {
            index: evaluator.copy().evaluate(
                model.transform(validation_df)
                if candidate == settings
                else transform_with_first_trees(
                    model, validation_df, candidate["maxIter"]
                )
            )
            for index, candidate in enumerate(candidates)
            if candidate | overrides == settings
        }

    to_fit = [
        candidate for candidate in candidates if candidate | overrides == candidate
    ]
    results = map_concurrently(
        training.rows.sparkSession,
        fit_and_score,
        product(to_fit, range(training.folds)),
    )
    trials = [
        Trial(candidate, [scores[index] for scores in results if index in scores])
        for index, candidate in enumerate(candidates)
    ]
    select_best = max if evaluator.isLargerBetter() else min
    return SearchResult(trials, select_best(trials, key=lambda trial: trial.mean_score))


def predict_out_of_fold(estimator: Estimator, training: TrainingSet) -> DataFrame:
    """Score each training row with a model fitted on the other folds."""
    _validate_folds(training)

    def predict_fold(fold: int) -> DataFrame:
        return fit_model(estimator, training.without_fold(fold)).transform(
            training.fold(fold)
        )

    return union_all(
        map_concurrently(
            training.rows.sparkSession, predict_fold, range(training.folds)
        )
    )
