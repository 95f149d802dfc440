"""Tests for jump consistent hashing and slot assignment within shards."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabwright.llm.queries import shard_manifest
from tabwright.llm.sharding import jump_hash, find_moved_keys, with_shards, write_shards
from tabwright.session import session_settings
from tests.helpers import assert_same_rows, to_pandas, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 48_000)


def reference_jump_hash(key, num_shards):
    """Return the shard for a single key using the published jump consistent hash algorithm."""
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(pdf):
    for _, slots in pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("shards", [1, 2, 24, 10**6])
def test_vectorised_jump_hash_matches_scalar_reference(shards):
    assert jump_hash(KEYS[:500], shards).tolist() == [
        reference_jump_hash(key, shards) for key in KEYS[:500].tolist()
    ]


def test_shards_are_balanced_and_adding_one_moves_minimal_keys():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 25)
    assert np.bincount(before) == pytest.approx(2000, rel=0.08)
    assert set(after[before != after]) == {24}
    assert np.mean(before != after) == pytest.approx(1 / 25, rel=0.08)


def test_resharding_moves_keys_only_to_new_shards(spark):
    moved = to_pandas(find_moved_keys(spark.range(6000).toDF("doc_id"), 10, 12))
    assert set(moved.to_shard) == {10, 11}
    assert len(moved) == pytest.approx(1000, rel=0.1)


def test_hot_key_maps_to_one_shard_but_spreads_across_tasks(spark):
    skewed_df = spark.range(9000, numPartitions=12).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("doc_id")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_pdf = to_pandas(
            with_shards(skewed_df, 3).withColumn("task", F.spark_partition_id())
        )
    assert_contiguous_slots(sharded_pdf)
    assert sharded_pdf.shard[sharded_pdf.doc_id.isna()].value_counts().tolist() == [
        4500
    ]
    assert sharded_pdf.task.value_counts().max() < 2000


def test_edge_case_rows_round_trip_in_slot_order(spark, folder):
    docs = documents(spark, EDGE_CASE_TEXTS * 2, [None, *range(9)] * 2)
    sharded_df = with_shards(
        docs.withColumns({"shard": F.lit("old"), "slot": F.lit("old")}), 2
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert_same_rows(
        collect_tuples(sharded_df), collect_tuples(with_shards(docs.repartition(3), 2))
    )
    write_shards(sharded_df, str(folder / "out"))
    assert_same_rows(
        collect_tuples(spark.read.parquet(str(folder / "out")).drop("shard", "slot")),
        collect_tuples(docs),
    )
    for shard_dir in (folder / "out").glob("shard=*"):
        slots = pd.concat(
            map(pd.read_parquet, sorted(shard_dir.glob("*.parquet")))
        ).slot.tolist()
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS * 30, []], ids=["odd", "empty"])
def test_manifest_describes_every_record(spark, folder, texts):
    documents(spark, texts).write.parquet(str(folder / "documents.parquet"))
    manifest_pdf = to_pandas(shard_manifest(spark, str(folder))).sort_values("doc_id")
    payloads = [(text or "").encode() for text in texts]
    assert manifest_pdf["size"].tolist() == [len(payload) + 8 for payload in payloads]
    assert manifest_pdf.text_crc32.tolist() == list(map(zlib.crc32, payloads))
    assert (
        (manifest_pdf.grown_shard == manifest_pdf.shard)
        | (manifest_pdf.grown_shard == 24)
    ).all()
    assert manifest_pdf.shard.between(0, 23).all()
    assert_contiguous_slots(manifest_pdf)
