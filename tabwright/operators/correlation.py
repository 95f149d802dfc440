"""Single-pass Pearson correlations between many features and a few targets.

Each pair uses only the rows where both values are finite (pairwise deletion). With built-in
aggregates that takes hundreds of buffer updates per row, so each task computes partial aggregates
per batch with NumPy instead, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.operators.records import with_finite_numbers
from tabwright.sources.tables import create_small_dataframe

_PARTIAL_AGGREGATES = (
    "n",
    "x",
    "y",
    "xx",
    "yy",
    "xy",
    "min_x",
    "max_x",
    "min_y",
    "max_y",
)


def compute_correlations(
    df: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Return the ``correlation`` of each ``feature`` with each ``target``, over the ``pairs`` where both are finite.

    The correlation is null when either column is constant. This is detected by comparing min and max,
    since floating-point error can leave a constant column with a tiny variance.
    """
    pairs = list(product(features, targets))
    columns = list(dict.fromkeys([*features, *targets]))
    # Shift each column by one of its own values to avoid losing precision when squaring large numbers.
    offsets = df.select(columns).transform(
        with_finite_numbers
    ).dropna().first() or dict.fromkeys(columns, 0)
    shifted_df = df.select(
        *[(F.col(name).cast("double") - offsets[name]).alias(name) for name in columns]
    )

    def sum_centered_products(left: str, right: str) -> Column:
        return F.sum(left + right) - F.sum(left) * F.sum(right) / F.sum("n")

    has_variance = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    correlation = F.try_divide(
        sum_centered_products("x", "y"),
        F.sqrt(sum_centered_products("x", "x") * sum_centered_products("y", "y")),
    )
    all_pairs_df = create_small_dataframe(
        df.sparkSession, pairs, "feature string, target string"
    )
    return (
        _aggregate_batches(shifted_df, pairs)
        .unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy("feature", "target")
        .agg(
            F.zeroifnull(F.sum("n")).cast("bigint").alias("pairs"),
            F.when(has_variance, correlation).alias("correlation"),
        )
    )


def _aggregate_batches(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    schema = pa.schema(
        {
            "feature": pa.string(),
            "target": pa.string(),
            **dict.fromkeys(_PARTIAL_AGGREGATES, pa.float64()),
        }
    )

    def compute_partial_aggregates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.column_names
            }
            records = []
            for feature, target in pairs:
                finite_mask = np.isfinite(arrays[feature]) & np.isfinite(arrays[target])
                x = arrays[feature][finite_mask]
                y = arrays[target][finite_mask]
                if len(x):
                    aggregates = (
                        len(x),
                        x.sum(),
                        y.sum(),
                        x @ x,
                        y @ y,
                        x @ y,
                        x.min(),
                        x.max(),
                        y.min(),
                        y.max(),
                    )
                    records.append(
                        dict(zip(schema.names, (feature, target, *aggregates)))
                    )
            yield pa.RecordBatch.from_pylist(records, schema)

    return df.mapInArrow(compute_partial_aggregates, from_arrow_schema(schema))
