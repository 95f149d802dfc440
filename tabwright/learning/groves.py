"""Train a random forest regressor as a weighted average of smaller sub-forests.

The trees of a random forest are independent, so they can be trained in separate fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressor

from tabwright.learning.concurrency import map_concurrently
from tabwright.learning.training_set import TrainingSet

# Each partition seeds its RNG with the seed plus its partition index, so space the seeds far apart to avoid overlap.
_SEED_STEP = 2**32


def split_forest(
    forest: RandomForestRegressor, num_splits: int
) -> list[RandomForestRegressor]:
    """Split the trees across ``num_splits`` sub-forests, each with its own seed and prediction column."""
    # "auto" would disable feature subsampling for a sub-forest with a single tree.
    strategy = forest.getFeatureSubsetStrategy().replace("auto", "onethird")
    return [
        forest.copy().setParams(
            numTrees=len(range(index, forest.getNumTrees(), num_splits)),
            featureSubsetStrategy=strategy,
            seed=forest.getSeed() + index * _SEED_STEP,
            predictionCol=f"_{forest.getPredictionCol()}_{index}",
        )
        for index in range(num_splits)
    ]


def fit_and_average(
    forests: Sequence[RandomForestRegressor], training: TrainingSet, output_col: str
) -> PipelineModel:
    """Fit the sub-forests concurrently and return a model that writes the mean of all trees to ``output_col``."""
    tree_counts = {
        f"`{forest.getPredictionCol()}`": forest.getNumTrees() for forest in forests
    }
    weighted_sum = " + ".join(
        f"{num_trees} * {column}" for column, num_trees in tree_counts.items()
    )
    columns = ", ".join(tree_counts)
    # Clamp the mean so that rounding errors cannot push it outside the range of the sub-forest predictions.
    mean = f"least(greatest(({weighted_sum}) / {sum(tree_counts.values())}, least({columns})), greatest({columns}))"
    averager = SQLTransformer(
        statement=f"SELECT * EXCEPT ({columns}), {mean} AS `{output_col}` FROM __THIS__"
    )
    return PipelineModel(
        [*map_concurrently(training.rows.sparkSession, training.fit, forests), averager]
    )


def forest_importances(model: Transformer) -> list[float]:
    """Return normalised impurity-based feature importances for a forest or a pipeline of sub-forests.

    Importances are uniform if no tree has a split.
    """
    forests = model.stages[:-1] if isinstance(model, PipelineModel) else [model]
    gains = sum(
        forest.featureImportances.toArray() * forest.getNumTrees for forest in forests
    )
    return (
        (gains / gains.sum()).tolist()
        if gains.sum() > 0
        else [1 / len(gains)] * len(gains)
    )
