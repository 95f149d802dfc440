"""Training data that is partitioned, sorted and checkpointed once, then reused across training passes."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.values import feature_array
from tabwright.learning.concurrency import WeightedSemaphore
from tabwright.sources.storage import materialize

FOLD = "fold"

# The fixed overhead of a task is roughly the cost of processing this many rows.
ROWS_WORTH_A_TASK = 20_000
PARTITION_SETTING = "spark.tabwright.trainingRowsPerTask"
MAX_PARTITION_ROWS = 2_000_000
MAX_CONCURRENT_FITS = 12
QUEUED_TASKS_PER_CORE = 6

# A fit caches up to about 450 bytes per row, and about half of the heap is available for caching. Rows that spill
# are reread from disk on every pass. All training sets share the heap; two fits can always run, to keep cores busy.
HEAP_BYTES_PER_ROW = 900
_HEAP_SEMAPHORE = WeightedSemaphore(fewest=2)

# Rows are counted in this many hash buckets. A count far above the mean indicates a heavily duplicated row.
SKEW_DETECTION_BUCKETS = 16_384
SKEW_FACTOR = 8
MIN_SKEWED_BUCKET_ROWS = 100


def feature_vector(columns: Sequence[str]) -> Column:
    """Assemble numeric columns, in order and unscaled, into an MLlib vector."""
    return array_to_vector(feature_array(columns))


def slice_vector(vector_col: str, indices: Iterable[int]) -> Column:
    """Return a vector of the elements of ``vector_col`` at the given indices."""
    values = vector_to_array(F.col(vector_col))
    return array_to_vector(F.array(*[values[index] for index in indices]))


def choose_num_partitions(
    size: int, side_by_side: int = 1, largest: int = MAX_PARTITION_ROWS
) -> int:
    """Return the partition count for training on ``size`` rows with ``side_by_side`` concurrent fits.

    Each pass has a per-partition cost (task overhead and histograms) and a per-row cost. Scaling with
    the square root of the row count balances the two, until partitions reach ``largest`` rows.
    """
    balanced_partitions = math.ceil(
        math.sqrt(size / (ROWS_WORTH_A_TASK * side_by_side))
    )
    min_partitions = 1 if size < 2 * ROWS_WORTH_A_TASK else 2
    return max(min_partitions, balanced_partitions, math.ceil(size / largest))


@dataclass(frozen=True)
class TrainingSet:
    """Evenly partitioned, deterministically ordered rows, stored in a reliable checkpoint.

    Even with a fixed seed, an MLlib estimator depends on partitioning and row order. Here both are
    derived from row content alone, so the same rows produce the same model regardless of storage
    layout or executor loss. The exception is heavily duplicated rows, which are salted by source
    partition because nothing else distinguishes them.
    """

    rows: DataFrame
    size: int
    folds: int
    _fit_slots: threading.Semaphore

    @classmethod
    def lay_out(
        cls,
        rows: DataFrame,
        columns: Sequence[Column | str],
        sort_by: Sequence[str] = (),
        folds: int = 1,
        sparse_sizes: Mapping[str, int] | None = None,
    ) -> TrainingSet:
        """Partition, sort and checkpoint rows for training, and assign them to ``folds`` of roughly equal size.

        Args:
            rows: The labels, features and any passthrough columns. Duplicates are retained, and
                identical rows share a fold unless they fall in a skewed bucket.
            columns: The columns to select or derive after partitioning, such as labels and vectors.
            sort_by: The most informative features, used as leading sort keys. Keeping similar rows
                adjacent improves CPU cache locality for deep trees and stratifies the folds.
            sparse_sizes: The size of each vector column that holds mostly zeros. These are stored as
                sparse vectors, because estimators validate every stored value on each read.
        """
        row_hash = F.xxhash64(*rows.columns)
        bucket = F.pmod(row_hash, F.lit(SKEW_DETECTION_BUCKETS))
        size, skewed_buckets = _count_rows_and_detect_skew(rows, bucket)
        # Folds are fitted concurrently, so each needs fewer tasks to keep the cores busy.
        partitions = choose_num_partitions(
            size, side_by_side=folds, largest=_max_partition_rows(rows.sparkSession)
        )

        # Salt skewed buckets with the source partition ID, which spreads duplicates and is stable across retries.
        salt = F.when(bucket.isin(skewed_buckets), F.spark_partition_id()).otherwise(0)
        keyed_df = rows.withColumn(
            "_partition",
            ((F.pmod(row_hash, F.lit(partitions)) + salt) % partitions).cast("int"),
        )
        sort_keys = list(dict.fromkeys([*sort_by, *rows.columns]))
        window = Window.partitionBy("_partition").orderBy(*sort_keys)
        rank = F.when(
            bucket.isin(skewed_buckets), F.row_number().over(window)
        ).otherwise(F.dense_rank().over(window))
        training_df = (
            keyed_df.repartitionById(partitions, "_partition")
            .sortWithinPartitions("_partition", *sort_keys)
            .withColumn(FOLD, (rank - 1) % folds if folds > 1 else F.lit(0))
            .select(*columns, FOLD)
        )
        for name, length in (sparse_sizes or {}).items():
            training_df = _compress_vectors(training_df, name, length)
        return cls(
            materialize(training_df),
            size,
            folds,
            _create_fit_semaphore(rows.sparkSession, partitions),
        )

    def regrouped(
        self, columns: Sequence[str], sort_by: Sequence[Column], fits_per_fold: int
    ) -> TrainingSet:
        """Repartition the same rows and folds into fewer partitions, sized for ``fits_per_fold`` concurrent fits.

        The copy keeps only ``columns`` and the fold, sorted by ``sort_by``. Returns ``self`` if the
        partition count would not decrease.
        """
        spark = self.rows.sparkSession
        largest = _max_partition_rows(spark)
        # Data that fits in two partitions or fewer is too small to be worth copying.
        partitions = max(
            choose_num_partitions(self.size, self.folds * fits_per_fold, largest), 2
        )
        if partitions >= choose_num_partitions(self.size, self.folds, largest):
            return self
        # A row's position in the checkpoint is stable. It breaks sort ties and spreads even exact duplicates.
        keys = {f"_near_{i}": expr for i, expr in enumerate(sort_by)} | {
            "_place": F.monotonically_increasing_id()
        }
        shuffled_df = (
            self.rows.withColumns(keys)
            .select(*columns, FOLD, *keys)
            .repartition(partitions, "_place")
        )
        rows = materialize(shuffled_df.sortWithinPartitions(*keys).drop(*keys))
        return replace(
            self, rows=rows, _fit_slots=_create_fit_semaphore(spark, partitions)
        )

    def fold(self, fold_index: int) -> DataFrame:
        """Return the rows of the given fold."""
        return self.rows.filter(F.col(FOLD) == fold_index)

    def without_fold(self, fold_index: int) -> TrainingSet:
        """Return a training set that excludes the given fold. Its ``size`` is approximate."""
        size = self.size * (self.folds - 1) // self.folds
        return replace(
            self, rows=self.rows.filter(F.col(FOLD) != fold_index), size=size
        )

    def with_columns(self, column_exprs: Mapping[str, Column]) -> TrainingSet:
        """Return a training set with columns added or replaced, preserving partitioning and row order."""
        return replace(self, rows=self.rows.withColumns(dict(column_exprs)))

    def fit(self, estimator: Estimator) -> Model:
        """Fit an estimator to the rows. Thread-safe; blocks until a fit slot and enough heap are available."""
        if self.size == 0:
            raise ValueError(f"There are no rows to fit {type(estimator).__name__} to.")
        spark = self.rows.sparkSession
        with self._fit_slots, _HEAP_SEMAPHORE.hold(
            self.size * HEAP_BYTES_PER_ROW, _cluster_heap_bytes(spark)
        ):
            return _drop_training_summary(estimator.copy().fit(self.rows), spark)


def _max_partition_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(PARTITION_SETTING, str(MAX_PARTITION_ROWS)))


def _create_fit_semaphore(spark: SparkSession, partitions: int) -> threading.Semaphore:
    """Limit concurrent fits. Each caches its own copy of the rows, so allow fewer when the data fills the cluster."""
    slots = QUEUED_TASKS_PER_CORE * spark.sparkContext.defaultParallelism // partitions
    return threading.Semaphore(min(max(slots, 2), MAX_CONCURRENT_FITS))


def _cluster_heap_bytes(spark: SparkSession) -> int:
    """Return the total heap size in bytes of the active executors, or of the single JVM in local mode."""
    context = spark.sparkContext._jsc.sc()
    if context.isLocal():
        return spark.sparkContext._jvm.Runtime.getRuntime().maxMemory()
    # The memory status also lists the driver.
    num_executors = context.getExecutorMemoryStatus().size() - 1
    return (
        num_executors
        * context.getConf().getSizeAsMb("spark.executor.memory", "1g")
        * 2**20
    )


def _count_rows_and_detect_skew(
    rows: DataFrame, bucket: Column
) -> tuple[int, list[int]]:
    """Return the row count and the skewed buckets. Only per-bucket partial counts are shuffled."""
    buckets, counts = (
        column.to_numpy() for column in rows.groupBy(bucket).count().toArrow().columns
    )
    size = int(counts.sum())
    return (
        size,
        buckets[
            counts
            > MIN_SKEWED_BUCKET_ROWS + SKEW_FACTOR * size / SKEW_DETECTION_BUCKETS
        ].tolist(),
    )


def _compress_vectors(rows: DataFrame, column: str, length: int) -> DataFrame:
    """Convert vectors to sparse format where that is smaller. Size metadata saves MLlib a job to infer the length."""
    metadata = {"ml_attr": {"num_attrs": length}}
    packed_df = VectorAssembler(inputCols=[column], outputCol="_packed").transform(
        rows.withMetadata(column, metadata)
    )
    return (
        packed_df.withColumn(column, F.col("_packed"))
        .withMetadata(column, metadata)
        .drop("_packed")
    )


def _drop_training_summary(model: Model, spark: SparkSession) -> Model:
    """Drop a model's training summary, which would otherwise be serialised into every scoring task.

    The summary references the session. In Spark 4.1 a session can no longer be serialised once it has
    used an ``Observation``, and scoring would then fail.
    """
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(spark.sparkContext._jvm.scala.Option.empty())
    return model
