"""Skew-resistant joins and checkpointing for tables that grow with the corpus and so are never broadcast."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.session import session_settings
from tabwright.sources.storage import materialize

# Hot keys are split finely enough that a task gets this many splits on average, which balances hash partitioning.
SPLITS_PER_TASK = 8
MIN_SPLIT_ROWS = 64

_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each Arrow batch are held off-heap, and by default a batch can reach 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def checkpoint_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint and delete the shuffle files used to compute it.

    By default, shuffle files stay on disk until Spark's garbage collection runs, so a job with many
    stages would need enough space for all of them at once.
    """
    with session_settings(rows.sparkSession, _LOW_FOOTPRINT_SETTINGS):
        # The cleanup setting is read when a DataFrame is created, so create a new one.
        return materialize(rows.select("*"))


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed on ``key``, to a lookup table with one row per key.

    Each key's rows are salted across all shuffle partitions by hashing ``spread_by``. A lookup row is replicated
    only to the salts that occur for its key, so rare keys add no overhead. ``rows`` is read twice.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)).cast("int")
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


class HotKeys:
    """The skewed values of ``key``: those with more rows than fit in one evenly sized split.

    There are fewer hot keys than splits, so they are safe to broadcast. Unlike ``salted_join``,
    ``join`` shuffles the lookup table only once, which suits tables with large rows.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        num_splits = SPLITS_PER_TASK * int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_split = max(math.ceil(rows.count() / num_splits), MIN_SPLIT_ROWS)
        salt_counts_df = rows.groupBy(key).agg(
            F.ceil(F.count("*") / rows_per_split).alias("_salts")
        )
        self._key = key
        self._hot = F.broadcast(salt_counts_df.filter(F.col("_salts") > 1))

    def join(self, rows: DataFrame, lookup_df: DataFrame, spread_by: str) -> DataFrame:
        """Inner join ``rows`` to a lookup table with one row per key, salting the hot keys by ``spread_by``."""
        num_salts = F.coalesce("_salts", F.lit(1))
        left_df, right_df = (
            df.join(self._hot, self._key, "left") for df in (rows, lookup_df)
        )
        salted_df = left_df.select(
            *rows.columns, F.pmod(F.xxhash64(spread_by), num_salts).alias("_salt")
        )
        replicated_df = right_df.select(
            *lookup_df.columns,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
        )
        return salted_df.join(replicated_df, [self._key, "_salt"]).drop("_salt")
