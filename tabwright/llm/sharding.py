"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and the shard count, so no hash ring or lookup table is needed.
When shards are added, each new shard takes an equal share from the existing ones, and no other rows move.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.shuffles import checkpoint_and_clean_shuffles
from tabwright.operators.lookup import LookupTable

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. A key jumps to higher shards until the next jump would be out of range."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def shard_id(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard for a key of any type. Keys are hashed as strings, and null is a valid key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    def assign_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), num_shards))

    return F.arrow_udf(assign_shards, "int")(F.xxhash64(key.cast("string")))


def with_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns, where ``slot`` is a contiguous, zero-based index per shard.

    All rows and other columns are preserved. Rows with the same key, including null, go to the same
    shard and get distinct slots, and a shard may be empty. Within a shard, rows are in a pseudorandom
    order determined by their content. The result is sorted by shard and slot and evenly
    range-partitioned, so a shard, or even a single key, can span many tasks.
    """
    payload_df = df.drop("shard", "slot")
    row_struct = F.struct(*[df[f"`{name}`"] for name in payload_df.columns])
    keyed_df = df.select(
        shard_id(F.col(key), num_shards).alias("shard"), row_struct.alias("row")
    ).withColumns(
        {
            "order": F.xxhash64(F.col("row").cast("string")),
            "origin": F.spark_partition_id(),
        }
    )
    sort_cols = ["shard", "order", "origin"]
    sorted_df = keyed_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    id_cols = [
        F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().alias("stamp"),
    ]
    indexed_df = checkpoint_and_clean_shuffles(
        sorted_df.select("shard", "row", *id_cols)
    )

    range_stats_df = indexed_df.groupBy("shard", "range").agg(
        F.count("*").alias("rows"), F.max("stamp").alias("last")
    )
    last_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("range")) - 1
    offsets = LookupTable(
        range_stats_df.select(
            "shard", "range", (last_slot - F.col("last")).alias("shift")
        ),
        ["shard", "range"],
    )
    return offsets.attach(indexed_df).select(
        "row.*", "shard", (F.col("stamp") + F.col("shift")).alias("slot")
    )


def find_moved_keys(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the keys that are reassigned when the shard count changes, with ``from_shard`` and ``to_shard``."""
    old_shard, new_shard = (
        shard_id(F.col(key), count) for count in (num_shards, new_num_shards)
    )
    assignments_df = (
        df.select(key)
        .distinct()
        .select(key, old_shard.alias("from_shard"), new_shard.alias("to_shard"))
    )
    return assignments_df.filter(F.col("from_shard") != F.col("to_shard"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``with_shards`` as Parquet partitioned by shard, failing if ``path`` exists."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
