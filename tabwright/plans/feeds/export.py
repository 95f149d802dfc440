"""CSV exports. Each export reads its files back so that the written output can be verified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.calendar import format_timestamp
from tabwright.operators.ordering import with_file_origin, with_file_position
from tabwright.operators.records import union_train_and_score
from tabwright.sources.csv_files import read_back, write_csv
from tabwright.sources.storage import new_work_folder
from tabwright.sources.tables import read_table


def export_hourly_counts(
    reports: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Write every report's count in chronological order, and return a scan of the written files."""
    counts = reports.select(
        "record_id",
        "station_id",
        format_timestamp(F.col("datetime")).alias("datetime"),
        "count",
    )
    write_csv(
        counts,
        path,
        order_by=["datetime", "station_id", "record_id"],
        single_file=single_file,
    )
    return read_back(counts, path)


def export_passengers(
    train: DataFrame, score: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Write labelled and unlabelled passengers with one schema, and return a scan of the written files.

    Most CSV readers cannot distinguish an empty string from null, so both are written as an empty field.
    """
    passengers = union_train_and_score(train, score).replace("", None)
    write_csv(passengers, path, single_file=single_file)
    return read_back(passengers, path, verbatim=True)


def rental_sorted_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all hourly counts as CSV in chronological order, and number the written rows to verify the ordering."""
    exported_df = export_hourly_counts(
        read_table(spark, sf_dir, "rental_train"),
        new_work_folder(spark, "hourly-counts"),
    )
    numbered_df = with_file_position(
        with_file_origin(exported_df), "position", per_file=False
    )
    return numbered_df.select("position", *exported_df.columns)


def passenger_csv_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the union of both passenger tables as CSV, preserving quotes, commas, line breaks and Unicode."""
    train = read_table(spark, sf_dir, "passenger_train")
    score = read_table(spark, sf_dir, "passenger_score")
    return export_passengers(train, score, new_work_folder(spark, "passengers"))
