"""Point-in-time lookups that aggregate the spans (validity intervals) active at each row's timestamp.

A span is active over the half-open interval (``start``, ``end``]: start exclusive, end inclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.ordering import with_running_totals
from tabwright.operators.records import union_all

_BOUNDARY_SIGNS = (("start", 1), ("end", -1))


def with_active_span_sums(
    df: DataFrame,
    timestamp_col: str,
    spans_df: DataFrame,
    keys: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add the sum of each amount over the spans with the row's key that are active at its timestamp, or 0 if none.

    Each span emits a positive delta at its start and a negative one at its end. The rows are sorted together
    with the deltas and take the running total, which avoids a range join and scales to any number of rows per key.
    """
    boundaries = F.inline(
        F.array(
            *[
                F.struct(F.col(boundary).alias("_at"), F.lit(sign).alias("_sign"))
                for boundary, sign in _BOUNDARY_SIGNS
            ]
        )
    )
    boundaries_df = spans_df.filter(F.col("start") < F.col("end")).select(
        *keys, *amount_cols, boundaries
    )
    deltas_df = boundaries_df.groupBy(*keys, "_at").agg(
        *[F.sum(F.col(name) * F.col("_sign")).alias(name) for name in amount_cols]
    )
    input_rows_df = df.select(
        *keys, F.col(timestamp_col).alias("_at"), F.struct("*").alias("_row")
    )
    timeline_df = union_all([input_rows_df, deltas_df]).na.fill(
        dict.fromkeys(amount_cols, 0)
    )
    running_totals_df = with_running_totals(
        timeline_df, keys, [F.col("_at"), F.col("_row").asc_nulls_last()], amount_cols
    )
    sums = [F.col(f"{name}_so_far").alias(name) for name in amount_cols]
    return running_totals_df.filter(F.col("_row").isNotNull()).select("_row.*", *sums)


def with_active_span_max(
    df: DataFrame,
    timestamp_col: str,
    spans_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` over the spans with the row's key that are active at its timestamp, or null if none.

    A null ``end`` means the span is open-ended. Each key's rows are numbered in time order, and each span is
    exploded to only the row numbers it covers. Each key is sorted in a single task, so use keys whose row
    count does not grow with the table.
    """
    span = F.struct("start", value_col).alias("_span")
    nonempty_spans_df = spans_df.filter(
        F.col("end").isNull() | (F.col("start") < F.col("end"))
    )
    boundaries_df = nonempty_spans_df.select(
        *keys, span, F.explode(F.array("start", "end")).alias("_at")
    )
    timeline_df = union_all(
        [
            df.select(
                *keys, F.col(timestamp_col).alias("_at"), F.struct("*").alias("_row")
            ),
            boundaries_df,
        ]
    )

    running_row_count = F.count("_row").over(
        Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_at"))
    )
    numbered_df = timeline_df.withColumn("_last", running_row_count)
    is_input_row = F.col("_row").isNotNull()
    first_row_number = F.when(is_input_row, F.col("_last")).otherwise(
        F.min("_last").over(Window.partitionBy(*keys, "_span")) + 1
    )
    ranges_df = numbered_df.withColumn("_first", first_row_number).filter(
        F.col("_first") <= F.col("_last")
    )
    exploded_df = ranges_df.withColumn(
        "_number", F.explode(F.sequence("_first", "_last"))
    )
    max_value = F.max(f"_span.{value_col}").over(Window.partitionBy(*keys, "_number"))
    return (
        exploded_df.withColumn("_greatest", max_value)
        .filter(is_input_row)
        .select("_row.*", F.col("_greatest").alias(value_col))
    )
