"""Skew-resistant many-to-one joins for lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.sources.storage import materialize

BROADCAST_SETTING = "spark.tabwright.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Any key outside the 2,000 most frequent accounts for at most 1/2,000 of the rows.
MAX_HOT_KEYS = 2_000
NUM_SALTS = 512


class LookupTable:
    """A materialized table with one row per join key, for joining to larger tables.

    If its estimated size is within ``spark.tabwright.broadcastBytes``, it is broadcast and the large
    table is not shuffled. Otherwise both sides are shuffled, with hot keys salted across many tasks.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self.table = materialize(lookup_df)
        self.keys = list(keys)
        broadcast_threshold = int(
            lookup_df.sparkSession.conf.get(
                BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        # JSON length is a conservative estimate of row size that works for any column type.
        estimated_bytes = self.table.agg(
            F.sum(
                F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
            )
        ).first()[0]
        self.is_small = (estimated_bytes or 0) <= broadcast_threshold

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup columns to ``df``. Unmatched rows get nulls, or are dropped if ``how`` is ``inner``."""
        if self.is_small:
            joined_df = df.join(F.broadcast(self.table), self.keys, how)
        elif df.isStreaming:
            joined_df = df.join(self.table, self.keys, how)
        else:
            joined_df = self._salted_join(df, how)
        return joined_df.select(
            *df.columns, *[name for name in self.table.columns if name not in self.keys]
        )

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        # Nulls compare equal inside a struct, so frequent null keys are salted like any other hot key.
        join_key = F.struct(*self.keys)
        top_keys_df = (
            df.groupBy(join_key.alias("_key"))
            .count()
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
        )
        hot_keys_df = F.broadcast(
            materialize(
                top_keys_df.select(
                    "_key", F.least("count", F.lit(NUM_SALTS)).alias("_salts")
                )
            )
        )
        salt_count = F.coalesce("_salts", F.lit(1))

        def with_salt_count(side_df: DataFrame) -> DataFrame:
            return side_df.withColumn("_key", join_key).join(
                hot_keys_df, "_key", "left"
            )

        # Salting by source partition ID spreads even exact duplicates and is stable across task retries.
        left_df = with_salt_count(df).select(
            *df.columns, (F.spark_partition_id() % salt_count).alias("_salt")
        )
        exploded_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
        right_df = with_salt_count(self.table).select(
            *self.table.columns, exploded_salts.alias("_salt")
        )
        return left_df.join(right_df.hint("merge"), [*self.keys, "_salt"], how)
