"""A table of accepted and quarantined rows, written in one pass and committed atomically."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tabwright.sources.storage import HadoopFiles, read_parquet

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


class ValidatedTable:
    """A Parquet table whose rows are validated on write and partitioned by load and outcome.

    Each load writes ``load=<n>/outcome=accepted`` and ``load=<n>/outcome=quarantined``. Both come
    from a single scan and are committed by a single rename, so every row is in exactly one partition
    and a load retried after a failure is stored only once. Both partitions use the union of the two
    schemas, with nulls in the columns that apply only to the other outcome.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        accepted: StructType,
        quarantined: StructType,
    ) -> None:
        self._spark = spark
        self._folder = table_dir
        self._files = HadoopFiles(spark)
        self._columns = {ACCEPTED: accepted.names, QUARANTINED: quarantined.names}
        self._fields = list(
            {field.name: field for field in [*accepted, *quarantined]}.values()
        )

    def has_load(self, load_id: int) -> bool:
        """Return whether the given load has already been committed."""
        return self._files.exists(f"{self._folder}/load={load_id}")

    def write(self, df: DataFrame, passes: Column, load_id: int = 0) -> None:
        """Write one load, failing if it already exists. Rows where ``passes`` is false or null are quarantined."""
        target_dir = f"{self._folder}/load={load_id}"
        self._files.require_absent(target_dir)

        is_accepted = F.col("_accepted")

        def project_field(field: StructField) -> Column:
            value = F.col(field.name).cast(field.dataType)
            if field.name not in self._columns[QUARANTINED]:
                value = F.when(is_accepted, value)
            elif field.name not in self._columns[ACCEPTED]:
                value = F.when(~is_accepted, value)
            return value.alias(field.name)

        outcome = F.when(is_accepted, ACCEPTED).otherwise(QUARANTINED).alias("outcome")
        output_df = df.withColumn("_accepted", passes.eqNullSafe(True)).select(
            *map(project_field, self._fields), outcome
        )
        staging_dir = f"{self._folder}/_draft-{uuid4().hex}"
        output_df.write.partitionBy("outcome").parquet(staging_dir)
        self._files.publish(staging_dir, target_dir)

    def read(self, outcome: str | None = None) -> DataFrame:
        """Read the ``ACCEPTED`` or ``QUARANTINED`` rows with their own columns, or by default all rows with ``outcome``."""
        schema = StructType(list(self._fields)).add("outcome", "string")
        df = read_parquet(self._spark, self._folder, schema).select(*schema.names)
        return (
            df
            if outcome is None
            else df.filter(F.col("outcome") == outcome).select(*self._columns[outcome])
        )
