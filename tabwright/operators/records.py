"""Common DataFrame transformations: deduplication, unions, unpivoting and non-finite value handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.values import finite_or_null


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the entire row that sorts last by the ``order_by`` columns.

    ``extra_aggs`` are additional aggregates over all rows of the key. Partial aggregation means each
    task shuffles one candidate per key, however often the key occurs. All columns are carried
    through the shuffle, so select the ones you need first.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_cols), F.struct(*order_by)).alias("_latest"),
        *extra_aggs,
    )
    return latest_df.select(*keys, "_latest.*", *latest_df.columns[len(keys) + 1 :])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs_by_name: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union named DataFrames, recording each row's source in a leading ``source_col`` column."""
    return union_all(
        df.select(F.lit(name).alias(source_col), "*")
        for name, df in dfs_by_name.items()
    )


def union_train_and_score(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Union the training and scoring data, recording each row's source in ``side``."""
    return union_with_source({"train": train_df, "score": score_df}, "side")


def with_finite_numbers(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [
        name for name, data_type in rows.dtypes if data_type in ("float", "double")
    ]
    return rows.withColumns({name: finite_or_null(F.col(name)) for name in float_cols})


def unpivot_categories(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and string ``value`` rows, so that one pass covers all columns."""
    string_df = rows.select(*keep, *[F.col(name).cast("string") for name in columns])
    return string_df.unpivot(list(keep), list(columns), "feature", "value")
