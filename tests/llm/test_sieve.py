"""Tests that the Bloom filter has no false negatives and few false positives."""

import pytest
from pyspark.sql import functions as F

from tabwright.llm.sieve import apply_bloom_filter
from tests.helpers import collect_tuples


def make_hashed_rows(spark, count):
    return spark.range(count).withColumn("hash", F.xxhash64("id"))


@pytest.mark.parametrize("cells, most_others", [(2**21, 2), (100, 1_500), (1, 20_000)])
def test_no_false_negatives_at_any_filter_size(spark, cells, most_others):
    matched_ids = sorted(
        row_id
        for row_id, _ in collect_tuples(
            apply_bloom_filter(
                make_hashed_rows(spark, 21_000),
                make_hashed_rows(spark, 1000),
                "hash",
                cells,
            )
        )
    )
    assert matched_ids[:1000] == list(range(1000))
    assert len(matched_ids) - 1000 <= most_others


def test_null_hashes_and_empty_filter_match_nothing(spark):
    null_hashes_df = spark.range(3).withColumn("hash", F.lit(None).cast("bigint"))
    assert (
        collect_tuples(apply_bloom_filter(null_hashes_df, null_hashes_df, "hash"))
        == collect_tuples(
            apply_bloom_filter(
                make_hashed_rows(spark, 3), make_hashed_rows(spark, 0), "hash"
            )
        )
        == []
    )
