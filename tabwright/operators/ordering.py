"""Running totals and row numbers over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.lookup import LookupTable
from tabwright.sources.storage import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total ``<amount>_so_far`` and the overall ``<amount>_total`` within each group.

    A plain window would sort a whole group in one task. Instead, the rows are range-partitioned, and
    each partition computes a local running total that is offset by the totals of preceding partitions.
    ``order_by`` must be unique within a group, and the amounts must not be null.
    """
    # Range boundaries are sampled, so materialize to give both consumers below the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.struct(*group_cols, F.spark_partition_id().alias("_number"))
        )
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_slices_window = group_window.orderBy("_slice._number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals_df = partitioned_df.groupBy(*group_cols, "_slice").agg(
        *[F.sum(name).alias(name) for name in amount_cols]
    )
    offsets_df = slice_totals_df.select(
        "_slice",
        *[
            F.coalesce(F.sum(name).over(preceding_slices_window), F.lit(0)).alias(
                f"{name}_so_far"
            )
            for name in amount_cols
        ],
        *[
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in amount_cols
        ],
    )
    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(slice_window)
        for name in amount_cols
    }
    return (
        LookupTable(offsets_df, ["_slice"])
        .attach(partitioned_df)
        .withColumns(running_totals)
        .drop("_slice")
    )


def with_file_origin(scan_df: DataFrame) -> DataFrame:
    """Add each row's source ``file`` and block offset. Must be applied directly to a file scan."""
    return scan_df.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def with_file_position(df: DataFrame, output_col: str, *, per_file: bool) -> DataFrame:
    """Add a 1-based row number that follows the row order in the source files.

    ``df`` must come from ``with_file_origin``, unshuffled. Numbering restarts in each file if ``per_file``
    is set, and otherwise continues across files in name order. Large files are still read in parallel:
    the block offsets are computed from just one aggregated row per block.
    """
    indexed_df = materialize(df.withColumn("_stamp", F.monotonically_increasing_id()))
    blocks_df = indexed_df.groupBy("file", "_block").agg(
        F.count("*").alias("_rows"), F.max("_stamp").alias("_last")
    )
    block_window = (
        Window.partitionBy("file").orderBy("_block")
        if per_file
        else Window.orderBy("file", "_block")
    )
    offsets_df = blocks_df.select(
        "file",
        "_block",
        (F.sum("_rows").over(block_window) - F.col("_last")).alias("_shift"),
    )
    joined_df = LookupTable(offsets_df, ["file", "_block"]).attach(indexed_df)
    return joined_df.withColumn(output_col, F.col("_stamp") + F.col("_shift")).drop(
        "_block", "_stamp", "_shift"
    )
