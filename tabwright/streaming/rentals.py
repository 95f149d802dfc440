"""Streaming jobs that maintain current counts and season totals from rental reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabwright.plans.demand.features import totals_by_season
from tabwright.plans.demand.records import current_reports, select_reported_counts
from tabwright.session import session_settings
from tabwright.sources.storage import new_work_folder
from tabwright.sources.versioned_table import VersionedTable
from tabwright.streaming.job import REPLAY_PERIOD, BatchwiseJob, StreamJob, replay_table

SEASON_STATE_PARTITIONS = 4


class CurrentCounts(BatchwiseJob):
    """Upserts the latest report for each station and hour. An older report never overwrites a newer one."""

    def __init__(self, spark: SparkSession, folder: str, period: str = "day") -> None:
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark, f"{folder}/station_hours", "datetime", period, current_reports
        )

    def narrow(self, stream_df: DataFrame) -> DataFrame:
        return select_reported_counts(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class SeasonTotals(StreamJob):
    """Publishes total rides per season after every micro-batch. The state store holds one row per season."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, f"{folder}/season_totals")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        totals_writer = totals_by_season(stream_df).writeStream.outputMode("complete")
        return totals_writer.foreachBatch(
            lambda batch_df, _: self.table.replace_all(batch_df)
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Use few shuffle partitions: each has its own state store, and all are committed in every micro-batch.
        with session_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(SEASON_STATE_PARTITIONS)}
        ):
            return super().start(stream_df, trigger_interval)

    def read(self) -> DataFrame:
        return self.table.read()


def stream_rental_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all rental reports into the current counts table and return that table."""
    job = CurrentCounts(spark, new_work_folder(spark, "current-counts"), REPLAY_PERIOD)
    return replay_table(job, sf_dir, "rental_train", "received_at")


def stream_season_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all rental reports into the season totals table and return the final totals."""
    job = SeasonTotals(spark, new_work_folder(spark, "season-totals"))
    return replay_table(job, sf_dir, "rental_train", "received_at")
