"""Ingest raw CSV files with varying layouts into typed tables, quarantining invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.operators.csv_lines import OK, Feed, infer_file_schemas, parse_lines
from tabwright.operators.ordering import with_file_origin, with_file_position
from tabwright.operators.records import union_with_source
from tabwright.plans.feeds.layouts import MANIFEST_FEED, RENTAL_FEED
from tabwright.sources.screened_table import ValidatedTable
from tabwright.sources.storage import new_work_folder
from tabwright.sources.tables import read_table

# Lineage columns that identify a line read from a file or from a table of raw lines.
FILE_ORIGIN_SCHEMA = "file_id string, line_no bigint"
TABLE_ORIGIN_SCHEMA = "line_id bigint, file_id bigint, line_no int"


def to_numbered_lines(text_df: DataFrame) -> DataFrame:
    """Convert a text scan with ``with_file_origin`` columns into numbered raw lines, using the path as ``file_id``."""
    numbered_df = with_file_position(text_df, "line_no", per_file=True)
    return numbered_df.select(
        F.col("file").alias("file_id"), "line_no", F.col("value").alias("raw_line")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a file, or of all files in a folder recursively."""
    return to_numbered_lines(
        with_file_origin(spark.read.text(path, recursiveFileLookup=True))
    )


class LineLoader:
    """Writes a feed's valid lines as typed rows, and quarantines invalid lines with their raw text and status.

    Both outputs keep the ``origin`` lineage columns, which identify the source line.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: Feed,
        origin: str = FILE_ORIGIN_SCHEMA,
    ) -> None:
        fields_ddl = ", ".join(
            f"`{field.name}` {field.data_type}" for field in feed.fields
        )
        accepted_schema = StructType.fromDDL(f"{origin}, {fields_ddl}")
        quarantine_schema = StructType.fromDDL(
            f"{origin}, raw_line string, status string"
        )
        self.table = ValidatedTable(spark, folder, accepted_schema, quarantine_schema)
        self._feed = feed

    def load(self, lines: DataFrame, load_id: int = 0) -> None:
        """Parse and write ``lines``, which must cover complete files. Fails if ``load_id`` already exists."""
        self.table.write(parse_lines(lines, self._feed), F.col("status") == OK, load_id)


def _ingest_table(
    spark: SparkSession, sf_dir: str, table_name: str, feed: Feed
) -> DataFrame:
    loader = LineLoader(
        spark, new_work_folder(spark, table_name), feed, TABLE_ORIGIN_SCHEMA
    )
    loader.load(read_table(spark, sf_dir, table_name))
    return loader.table.read().select(
        "line_id", F.coalesce("status", F.lit(OK)).alias("status"), *feed.columns
    )


def rental_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw rental lines, and return each line's status and parsed values."""
    return _ingest_table(spark, sf_dir, "rental_lines", RENTAL_FEED)


def manifest_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw passenger lines, and return each line's status and parsed values."""
    return _ingest_table(spark, sf_dir, "manifest_lines", MANIFEST_FEED)


def csv_schema_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the column types of each raw file, to reveal schema drift between files of the same feed."""
    source_tables = ("rental_lines", "manifest_lines")
    return union_with_source(
        {
            name: infer_file_schemas(read_table(spark, sf_dir, name))
            for name in source_tables
        },
        "source",
    )
