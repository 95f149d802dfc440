"""Single-pass ridge regression per group, for any number of groups of any size.

A linear model depends on its data only through the Gram matrix (the sums of pairwise column products).
Each task computes partial sums over its rows, so only one small matrix per group is shuffled and solved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.lookup import LookupTable
from tabwright.sources.storage import materialize


@dataclass(frozen=True)
class GroupedRidge:
    """Per-group ridge weights, with ``pooled`` weights as the fallback for groups without enough rows."""

    terms: Sequence[Column]
    own: LookupTable
    pooled: Sequence[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        group_col: str,
        terms: Sequence[Column],
        label_col: str,
        fewest_rows: int,
        penalty: float,
    ) -> GroupedRidge:
        """Fit a separate model for each group with at least ``fewest_rows`` rows, and a pooled model on all rows.

        The terms must be finite and of similar scale, since ``penalty`` applies equally to all of
        them. An unpenalised intercept is added.
        """
        moments_sum = Summarizer.sum(F.col("_moments")).alias("_moments")
        moments_df = materialize(
            _moments_per_batch(df, group_col, terms, label_col)
            .groupBy(group_col)
            .agg(moments_sum)
        )
        if moments_df.isEmpty():
            raise ValueError("There are no rows to fit a regression to.")
        flat_gram = vector_to_array(F.col("_moments"))
        weights = _solve_ridge(flat_gram, penalty).alias("_weights")
        # The first entry is the sum of squares of the intercept column, which equals the row count.
        weights_df = moments_df.where(flat_gram[0] >= fewest_rows).select(
            group_col, weights
        )
        return cls(
            terms,
            LookupTable(weights_df, [group_col]),
            moments_df.agg(moments_sum).select(weights).first()[0],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and an ``own_model`` flag that is true when group-specific weights were used."""
        joined_df = self.own.attach(df).withColumns(
            {
                "own_model": F.col("_weights").isNotNull(),
                "_weights": F.coalesce("_weights", F.lit(list(self.pooled))),
            }
        )
        products = F.zip_with(
            F.array(F.lit(1.0), *self.terms),
            "_weights",
            lambda term, weight: term * weight,
        )
        prediction = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
        return joined_df.withColumn("prediction", prediction).drop("_weights")


def _moments_per_batch(
    df: DataFrame, group_col: str, terms: Sequence[Column], label_col: str
) -> DataFrame:
    """Compute the flattened Gram matrix of (1, terms, label) for each group in each Arrow batch."""
    columns = [F.lit(1.0), *terms, F.col(label_col)]
    design_df = df.select(
        group_col,
        *[column.cast("double").alias(f"_x{i}") for i, column in enumerate(columns)],
    )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, *values = batch.columns
            matrix = np.column_stack([column.to_numpy() for column in values])
            row_indices = pa.table({"key": keys, "place": np.arange(len(keys))})
            groups = row_indices.group_by("key", use_threads=False).aggregate(
                [("place", "list")]
            )
            blocks = (
                matrix[indices.values.to_numpy()] for indices in groups["place_list"]
            )
            gram_matrices = pa.array(
                [(block.T @ block).ravel() for block in blocks], pa.list_(pa.float64())
            )
            yield pa.record_batch(
                {group_col: groups["key"].combine_chunks(), "_moments": gram_matrices}
            )

    schema = f"`{group_col}` {df.schema[group_col].dataType.simpleString()}, _moments array<double>"
    return design_df.mapInArrow(compute_moments, schema).withColumn(
        "_moments", array_to_vector(F.col("_moments"))
    )


def _solve_ridge(moments: Column, penalty: float) -> Column:
    """Solve for the ridge weights, intercept first, given a flattened Gram matrix."""

    def solve_normal_equations(flat_gram: np.ndarray) -> np.ndarray:
        gram = flat_gram.reshape(math.isqrt(len(flat_gram)), -1)
        penalty_matrix = np.diag([0.0] + [penalty] * (len(gram) - 2))
        return np.linalg.solve(gram[:-1, :-1] + penalty_matrix, gram[:-1, -1])

    @F.pandas_udf("array<double>")
    def solve_batch(gram_matrices: pd.Series) -> pd.Series:
        return gram_matrices.map(solve_normal_equations)

    return solve_batch(moments)
