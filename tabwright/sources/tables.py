"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the input directory."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_STATION_HOUR_DDL = "city_id bigint, station_id bigint, datetime timestamp_ntz"
_CONDITIONS_DDL = "season int, holiday int, workingday int, weather int, temp double, atemp double, humidity int, windspeed double"
_COUNTS_DDL = "casual int, registered int, count int"
_PASSENGER_DDL = (
    "pclass int, name string, sex string, age double, sibsp int, parch int, "
    "ticket string, fare double, cabin string, embarked string"
)
_LINES_DDL = "line_id bigint, file_id bigint, line_no int, raw_line string"

SCHEMAS = {
    "rental_train": f"record_id bigint, {_STATION_HOUR_DDL}, {_CONDITIONS_DDL}, {_COUNTS_DDL}, received_at timestamp_ntz",
    "rental_score": f"request_id bigint, {_STATION_HOUR_DDL}, {_CONDITIONS_DDL}, received_at timestamp_ntz",
    "forecast_log": (
        f"entry_id bigint, {_STATION_HOUR_DDL}, family string, component string, "
        "log_prediction double, issued_at timestamp_ntz"
    ),
    "passenger_train": f"passenger_id bigint, survived int, {_PASSENGER_DDL}",
    "passenger_score": f"passenger_id bigint, {_PASSENGER_DDL}",
    "classifier_log": (
        "entry_id bigint, model_name string, passenger_id bigint, score double, prediction double, survived int"
    ),
    "rental_lines": _LINES_DDL,
    "manifest_lines": _LINES_DDL,
    "cities": "city_id bigint, city_name string",
    "calendar_rules": (
        "rule_id bigint, city_id bigint, rule_year int, rule_month int, rule_day int, "
        "workingday int, holiday int, reason string"
    ),
}


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{input_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a table's Parquet files from a landing directory, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Uses Arrow so that reading it starts no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
