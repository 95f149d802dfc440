"""Tests that the demand models' training features are computed only once."""

from contextlib import nullcontext

import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from tabwright.learning.training_set import PARTITION_SETTING
from tabwright.plans.demand import model
from tabwright.plans.demand.records import (
    CODE_COLUMNS,
    COUNT_COLUMNS,
    MEASUREMENT_COLUMNS,
    get_valid_records,
)
from tabwright.session import session_settings
from tabwright.sources import storage

NUM_REPORTS = 900


@pytest.fixture
def reports(spark):
    """Return synthetic reports in which the last third are duplicates apart from their IDs."""
    capped_id = F.least("id", F.lit(600)).cast("int")
    return spark.range(NUM_REPORTS, numPartitions=2).select(
        F.col("id").alias("record_id"),
        F.timestamp_add(
            "HOUR", capped_id, F.lit("2011-01-01").cast("timestamp_ntz")
        ).alias("datetime"),
        *[(capped_id % 2).alias(name) for name in CODE_COLUMNS],
        *[(capped_id % 37 / 2).alias(name) for name in MEASUREMENT_COLUMNS],
        *[capped_id.alias(name) for name in COUNT_COLUMNS],
    )


@pytest.mark.parametrize(
    "families, for_season_totals",
    [(["forest"], 0), (["boosted"], 1), (["boosted", "forest"], 1)],
)
def test_reports_are_scanned_once_for_features(
    spark, reports, families, for_season_totals
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    training, _ = model.build_training_set(
        get_valid_records(reports.mapInArrow(count_rows, reports.schema)), families
    )
    assert training.size == training.rows.count() == NUM_REPORTS
    assert rows_read.value == (1 + for_season_totals) * NUM_REPORTS


def test_caching_preserves_partitioning_with_many_duplicates(
    spark, reports, monkeypatch
):
    def collect_with_partition_ids():
        with session_settings(spark, {PARTITION_SETTING: "300"}):
            training, _ = model.build_training_set(
                get_valid_records(reports), ["boosted", "forest"], folds=3
            )
        return training.rows.withColumn("partition", F.spark_partition_id()).collect()

    cached_rows = collect_with_partition_ids()
    monkeypatch.setattr(model, "cached", nullcontext)
    assert {row.partition for row in cached_rows} == {0, 1, 2}
    assert cached_rows == collect_with_partition_ids()


def test_cached_dataframe_is_unpersisted_on_error(spark, reports):
    original_conf = spark.conf.getAll
    with pytest.raises(LookupError), storage.cached(reports) as cached_df:
        assert cached_df.storageLevel == StorageLevel.DISK_ONLY
        raise LookupError
    assert reports.storageLevel == StorageLevel.NONE
    assert spark.conf.getAll == original_conf
