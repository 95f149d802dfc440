"""Staged predictions for gradient-boosted classifiers.

The first N trees of a boosted model equal the model trained for N iterations, so one fit covers every smaller size.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def transform_with_first_trees(
    model: GBTClassificationModel, df: DataFrame, num_trees: int
) -> DataFrame:
    """Return the output of ``model.transform`` using only the first ``num_trees`` trees.

    The margin is the weighted sum of the tree predictions, so the later trees' contributions are subtracted.
    """
    scored_df = model.transform(df)
    margin = vector_to_array(F.col(model.getRawPredictionCol()))[1]
    for i, (tree, weight) in enumerate(
        zip(model.trees[num_trees:], model.treeWeights[num_trees:])
    ):
        scored_df = (
            tree.setFeaturesCol(model.getFeaturesCol())
            .setPredictionCol(f"_tree_{i}")
            .transform(scored_df)
        )
        margin -= weight * F.col(f"_tree_{i}")
    raw_scores = F.array(-F.col("_margin"), F.col("_margin"))
    # Round the margin so that floating-point error from the subtraction cannot break an exact tie.
    return scored_df.withColumn("_margin", F.rint(margin * 1e12) / 1e12).select(
        *df.columns,
        array_to_vector(raw_scores).alias(model.getRawPredictionCol()),
        array_to_vector(
            F.transform(raw_scores, lambda x: 1 / (1 + F.exp(-2 * x)))
        ).alias(model.getProbabilityCol()),
        (F.col("_margin") > 0).cast("double").alias(model.getPredictionCol()),
    )
