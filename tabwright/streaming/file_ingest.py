"""Streaming ingestion of CSV files from a landing directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.csv_lines import Feed
from tabwright.operators.ordering import with_file_origin
from tabwright.plans.feeds.ingest import LineLoader, to_numbered_lines
from tabwright.sources.screened_table import ACCEPTED, QUARANTINED
from tabwright.sources.storage import read_parquet
from tabwright.streaming.job import BatchwiseJob

LISTING_TASKS_PER_CORE = 2
# Opening a text file costs about as much as parsing this many bytes of it.
OPEN_COST_BYTES = 64 * 1024


def stream_file_lines(
    spark: SparkSession,
    landing_dir: str,
    files_per_batch: int | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Stream the lines of all files under ``landing_dir``. Files must arrive atomically, via a rename.

    Lines are split on ``line_sep``, or by default on LF, CRLF or CR. A file's byte order mark is dropped.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return with_file_origin(
        reader.text(landing_dir, lineSep=line_sep, recursiveFileLookup=True)
    )


class FileIngest(BatchwiseJob):
    """Appends valid lines from ``stream_file_lines`` to a typed table and quarantines the rest.

    Each file is parsed using its own header, and large files are split across tasks.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed) -> None:
        super().__init__(spark, folder)
        self._loader = LineLoader(spark, f"{folder}/lines", feed)
        self.table = self._loader.table
        self._seen_files = f"{folder}/seen_files"

    def source_settings(self) -> Mapping[str, str]:
        """Return Spark settings that scale the task count with cores and data size rather than file count.

        By default Spark lists each path in a separate task and packs few small files into each read task,
        and every task returns a result far larger than a file name.
        """
        listing_tasks = (
            LISTING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_tasks
            ),
            "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
        }

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_load(batch_id):
            return
        lines_df = to_numbered_lines(batch_df)
        # If the batch fails after this write, the retry records its files again. Duplicates do not affect the totals.
        lines_df.filter(F.col("line_no") == 1).select("file_id").write.parquet(
            self._seen_files, mode="append"
        )
        self._loader.load(lines_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def totals_by_file(
        self, *aggregates: Column, whole_file: Column | None = None
    ) -> DataFrame:
        """Return ``loaded_lines``, ``rejected_lines`` and ``aggregates`` per file, including header-only files.

        For multipart files, ``whole_file`` maps a part's path (its ``file_id``) to the file it belongs to.
        """
        seen_files_df = read_parquet(self.spark, self._seen_files, "file_id string")
        return (
            self.read()
            .unionByName(seen_files_df, allowMissingColumns=True)
            .groupBy("file_id" if whole_file is None else whole_file.alias("file_id"))
            .agg(
                F.count_if(F.col("outcome") == ACCEPTED).alias("loaded_lines"),
                F.count_if(F.col("outcome") == QUARANTINED).alias("rejected_lines"),
                *aggregates,
            )
        )


def rental_totals_by_file(
    job: FileIngest, whole_file: Column | None = None
) -> DataFrame:
    """Return the line counts, first and last hour, and total rides of each rental file."""
    time_range_aggs = [
        F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"),
    ]
    return job.totals_by_file(
        *time_range_aggs, F.sum("count").alias("rides"), whole_file=whole_file
    )
