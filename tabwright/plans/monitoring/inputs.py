"""Data profiling for the training and scoring tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.values import fixed_width_bin
from tabwright.operators.profiling import (
    describe_columns,
    distribution_drift,
    equal_frequency_edges,
    estimate_cardinalities,
)
from tabwright.operators.records import union_with_source, union_all
from tabwright.plans.demand.records import CODE_COLUMNS, MEASUREMENT_COLUMNS
from tabwright.sources.tables import read_table

# Raw features by domain. Each domain has a ``<domain>_train`` and a ``<domain>_score`` table.
DISCRETE_FEATURES = {
    "rental": CODE_COLUMNS,
    "passenger": ("pclass", "sex", "sibsp", "parch"),
}
CONTINUOUS_FEATURES = {"rental": MEASUREMENT_COLUMNS, "passenger": ("age", "fare")}
DOMAINS = tuple(DISCRETE_FEATURES)

SPLIT_BINS = 32
DRIFT_BIN_WIDTH = 5


def _read_input_tables(
    spark: SparkSession, sf_dir: str, splits: Sequence[str]
) -> dict[str, DataFrame]:
    table_names = [f"{domain}_{split}" for domain in DOMAINS for split in splits]
    return {name: read_table(spark, sf_dir, name) for name in table_names}


def _value_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, data_type in df.dtypes
        if not (name.endswith("_id") or data_type.startswith("timestamp"))
    ]


def input_column_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute counts, mean, stddev, min and max per column of the four input tables, excluding IDs and timestamps."""
    tables = _read_input_tables(spark, sf_dir, ["train", "score"])
    return union_with_source(
        {name: describe_columns(df, _value_columns(df)) for name, df in tables.items()},
        "table_name",
    )


def column_cardinalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each training column, to identify candidates for categorical encoding."""
    tables = _read_input_tables(spark, sf_dir, ["train"])
    return union_with_source(
        {name: estimate_cardinalities(df, df.columns) for name, df in tables.items()},
        "table_name",
    )


def feature_bin_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute equal-frequency bin edges for each continuous feature: the candidate split points for a tree."""
    edges_df = union_all(
        equal_frequency_edges(
            read_table(spark, sf_dir, f"{domain}_train"), columns, SPLIT_BINS
        )
        for domain, columns in CONTINUOUS_FEATURES.items()
    )
    return edges_df.withColumnRenamed("column_name", "feature")


def train_score_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and scoring tables."""

    def compute_drift(domain: str) -> DataFrame:
        bin_exprs = {name: F.col(name) for name in DISCRETE_FEATURES[domain]}
        bin_exprs |= {
            name: fixed_width_bin(F.col(name), DRIFT_BIN_WIDTH)
            for name in CONTINUOUS_FEATURES[domain]
        }
        return distribution_drift(
            *[
                read_table(spark, sf_dir, f"{domain}_{split}")
                for split in ("train", "score")
            ],
            bin_exprs,
        )

    return union_all(map(compute_drift, DOMAINS))
