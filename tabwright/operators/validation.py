"""Row-level data quality checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_failed_checks(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add ``failed_checks``, the names of the checks whose failure condition is true. A null condition passes."""
    failed_names = F.array(
        *[F.when(condition, name) for name, condition in failure_conditions.items()]
    )
    return df.withColumn("failed_checks", F.array_compact(failed_names))
