"""Data profiling statistics. Each is computed in a single pass, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabwright.operators.records import (
    union_train_and_score,
    unpivot_categories,
    with_finite_numbers,
)

# The rank error of an approximate quantile is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
# With 2^14 registers the standard error of a distinct count is about 0.8%.
DISTINCT_SKETCH_BITS = 14


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row of aggregates per ``column_name``, even for an empty table. NaN and infinities count as null."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[expr.alias(stat) for stat, expr in build_aggregates(name).items()],
        )
        for name in columns
    ]
    return (
        with_finite_numbers(df)
        .agg(F.array(*summaries).alias("columns"))
        .select(F.inline("columns"))
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return typed counts, mean, sample standard deviation, min and max. Strings get only counts, min and max."""

    def build_aggregates(name: str) -> dict[str, Column]:
        is_string = isinstance(df.schema[name].dataType, StringType)
        numeric_aggs = {
            "mean": F.avg,
            "stddev": F.stddev_samp,
            "min_value": F.min,
            "max_value": F.max,
        }
        string_aggs = {"min_text": F.min, "max_text": F.max}
        return {
            "filled": F.count(name),
            "missing": F.count("*") - F.count(name),
            **{
                stat: (F.lit(None) if is_string else agg_fn(name)).cast("double")
                for stat, agg_fn in numeric_aggs.items()
            },
            **{
                stat: (agg_fn(name) if is_string else F.lit(None)).cast("string")
                for stat, agg_fn in string_aggs.items()
            },
        }

    return _aggregate_per_column(df, columns, build_aggregates)


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null count (``filled``) and a HyperLogLog ``distinct_estimate`` per column."""

    def build_aggregates(name: str) -> dict[str, Column]:
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        sketch = F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), DISTINCT_SKETCH_BITS
        )
        return {
            "filled": F.count(name),
            "distinct_estimate": F.least(F.hll_sketch_estimate(sketch), F.count(name)),
        }

    return _aggregate_per_column(df, columns, build_aggregates)


def equal_frequency_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Compute the ``num_bins - 1`` approximate quantiles that split each column into equal-frequency bins.

    Returns ``column_name``, ``edge_no`` (1-based), ``value_count`` and ``edge``, which is an actual
    value from the column. A column with no values produces no rows.
    """
    probabilities = F.lit([i / num_bins for i in range(1, num_bins)])

    def build_aggregates(name: str) -> dict[str, Column]:
        edges = F.percentile_approx(
            F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
        )
        return {"value_count": F.count(name), "edges": edges}

    edges_df = _aggregate_per_column(df, columns, build_aggregates).select(
        "*", F.posexplode("edges").alias("place", "edge")
    )
    return edges_df.select(
        "column_name", (F.col("place") + 1).alias("edge_no"), "value_count", "edge"
    )


def group_percentiles(
    df: DataFrame, group_cols: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Return a column's approximate percentiles, one row per group and ``percent``, with the exact ``value_count``."""
    percentiles_df = df.groupBy(*group_cols).agg(
        F.count(column).alias("value_count"),
        F.percentile_approx(
            column, [percent / 100 for percent in percents], QUANTILE_ACCURACY
        ).alias(column),
    )
    percentile_map = F.map_from_arrays(F.lit(list(percents)), column)
    return percentiles_df.select(
        *group_cols, "value_count", F.explode(percentile_map).alias("percent", column)
    )


def rates_by_category(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Return ``members``, ``positives`` and the positive ``rate`` per ``feature`` and ``value``, including null."""
    return (
        unpivot_categories(df, columns, keep=[label_col])
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.col(label_col) == 1).alias("positives"),
        )
        .withColumn("rate", F.col("positives") / F.col("members"))
    )


def distribution_drift(
    train_df: DataFrame, score_df: DataFrame, bin_exprs: Mapping[str, Column]
) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring data.

    ``bin_exprs`` maps each feature to its binning expression; null is treated as its own bin.
    Returns, per ``feature``, the number of non-empty ``bins``, the ``unseen_bins`` found only in
    ``score_df``, and the total variation ``distance`` from 0 to 1, which is null if either table is empty.
    """
    binned_dfs = [
        df.select(*[expr.alias(name) for name, expr in bin_exprs.items()])
        for df in (train_df, score_df)
    ]
    feature = F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in bin_exprs])
    bin_counts_df = (
        union_train_and_score(*binned_dfs)
        .groupingSets([[name] for name in bin_exprs], *bin_exprs)
        .agg(
            feature.alias("feature"),
            F.count_if(F.col("side") == "train").alias("in_train"),
            F.count_if(F.col("side") == "score").alias("in_score"),
        )
        .select("feature", "in_train", "in_score")
    )
    all_features_df = train_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(bin_exprs))).alias("feature")
    )
    train_count, score_count = (
        df.agg(F.count("*")).scalar() for df in (train_df, score_df)
    )
    proportion_diff = F.abs(
        F.try_divide("in_train", train_count) - F.try_divide("in_score", score_count)
    )
    return (
        bin_counts_df.withColumn("gap", proportion_diff)
        .unionByName(all_features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.count("in_train").alias("bins"),
            F.count_if(F.col("in_train") == 0).alias("unseen_bins"),
            (F.sum("gap") / 2).alias("distance"),
        )
    )
