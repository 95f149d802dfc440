"""Mix sources to target weights using weighted fair queueing, implemented with DataFrame operations.

Each source is a queue of its documents in random order, reshuffled for every epoch. A document's
virtual finish time is the cumulative size of its queue up to and including it, divided by the source's
weight. Documents are selected in finish time order until the budget is reached. Every contiguous range
of the mix therefore follows the weights, and an exhausted source's share is redistributed to the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.words import word_count
from tabwright.operators.lookup import LookupTable
from tabwright.operators.ordering import with_running_totals
from tabwright.sources.storage import materialize

MAX_EPOCHS = 3
SEED = 42


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("sources", F.lit(1))
    numbered_sources = with_running_totals(
        sources, [], [F.col("source").asc_nulls_last()], ["sources"]
    )
    weight_index = ((F.col("sources_so_far") - 1) % len(weights)).cast("int")
    return numbered_sources.select(
        "source",
        F.array(*[F.lit(float(weight)) for weight in weights])[weight_index].alias(
            "weight"
        ),
    )


class WeightedSourceMix:
    """Mix documents (``doc_id``, ``source``, ``text``) according to ``weights`` (``source``, ``weight``).

    A document's size is its word count, and documents are never split. Null is a valid source.
    Documents without words and sources without a positive weight are never selected. Multiple weights
    for the same source are summed. Duplicate rows count as separate documents. Ties in finish time are
    broken by source. The mix is deterministic for the same rows and seed, regardless of partitioning or
    row order. Ids may be null, other columns are ignored, and empty input gives an empty mix.

    Args:
        budget: Maximum number of words in the mix. Defaults to the total word count of the documents.
        most_passes: Maximum number of epochs, i.e. how many times a document can be selected.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: int | None = None,
        most_passes: int = MAX_EPOCHS,
        seed: int = SEED,
    ) -> None:
        if most_passes < 1:
            raise ValueError("A mix needs at least one pass over its sources.")
        # Wrap the join key in a struct to make joins null-safe.
        source_key = F.struct("source").alias("queue")
        self._key = F.struct(
            "doc_id", F.xxhash64(source_key, "text").alias("content")
        ).alias("document")
        self._docs = docs
        doc_sizes = docs.select(self._key, source_key, word_count().alias("size"))
        self._rows = materialize(
            doc_sizes.withColumn("row_id", F.monotonically_increasing_id())
        )
        self._most_passes = most_passes
        self.budget = (
            (self._rows.agg(F.sum("size")).first()[0] or 0)
            if budget is None
            else budget
        )

        valid_weights = weights.filter(~F.isnan("weight") & (F.col("weight") > 0))
        source_weights = valid_weights.groupBy(source_key).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        source_sizes = self._rows.groupBy("queue").agg(
            F.sum("size").alias("source_size")
        )
        self._sources = LookupTable(
            source_sizes.join(source_weights, "queue", "left").na.fill({"weight": 0.0}),
            ["queue"],
        )
        self._taken = self._serve(seed)

    def schedule(self) -> DataFrame:
        """Return the read schedule: ``position`` (0-based), ``doc_id``, ``source``, ``epoch`` (0-based), ``size``."""
        position = (F.col("turns_so_far") - 1).alias("position")
        return self._taken.select(
            position, "document.doc_id", "queue.source", "epoch", "size"
        )

    def report(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and its words ``taken`` and ``copies``."""
        copy_counts = self._taken.groupBy("row_id").agg(F.count("*").alias("copies"))
        rows = (
            self._sources.attach(self._rows)
            .join(copy_counts, "row_id", "left")
            .na.fill({"copies": 0})
        )
        target_words = F.least(
            F.col("weight") * self._level(),
            F.col("source_size") * float(self._most_passes),
        )
        selected_words = F.col("size") * F.col("copies")
        return rows.select(
            "document.doc_id",
            "size",
            "source_size",
            target_words.alias("target"),
            selected_words.alias("taken"),
            "copies",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with their original columns, repeated once for each time they were selected.

        Rows with the same id, source and text are treated as duplicates, and one of them represents the group.
        """
        unique_docs = self._docs.select(
            self._key, F.struct("*").alias("row")
        ).dropDuplicates(["document"])
        copy_counts = self._taken.groupBy("document").agg(
            F.count("*").cast("int").alias("copies")
        )
        repeated_docs = unique_docs.join(copy_counts, "document").withColumn(
            "copy", F.explode(F.array_repeat(F.lit(True), "copies"))
        )
        return repeated_docs.select("row.*")

    def _serve(self, seed: int) -> DataFrame:
        """Select the (document, epoch) rows within the budget. Both sorts use even range partitions to avoid skew."""
        eligible_docs = self._sources.attach(self._rows).filter(
            (F.col("size") > 0) & (F.col("weight") > 0)
        )
        epochs = F.explode(F.sequence(F.lit(0), F.lit(self._most_passes - 1)))
        doc_epochs = eligible_docs.drop("source_size").withColumn("epoch", epochs)
        shuffle_order = [
            F.col("epoch"),
            F.xxhash64("document", "epoch", F.lit(seed)),
            F.col("row_id"),
        ]
        queued_docs = with_running_totals(
            doc_epochs, ["queue"], shuffle_order, ["size"]
        )

        finish_time = (F.col("size_so_far") / F.col("weight")).alias("finish")
        with_finish_times = materialize(
            queued_docs.select(
                *doc_epochs.drop("weight").columns, finish_time, F.lit(1).alias("turns")
            )
        )
        scheduled_docs = with_running_totals(
            with_finish_times,
            [],
            [F.col("finish"), F.col("queue"), *shuffle_order],
            ["size", "turns"],
        )
        return scheduled_docs.filter(F.col("size_so_far") <= self.budget)

    def _level(self) -> float:
        """Return the virtual time at which the budget would be reached if documents could be split (water-filling).

        Sources are exhausted in order of capacity divided by weight. For each source, assume all earlier
        ones are exhausted and divide the remaining budget by the remaining weight. The level is the
        maximum of these ratios.
        """
        capacity = F.col("source_size") * self._most_passes
        sources = self._sources.table.filter(F.col("weight") > 0).withColumn(
            "capacity", capacity
        )
        exhaustion_order = [F.col("capacity") / F.col("weight"), F.col("queue")]
        ranked_sources = with_running_totals(
            sources, [], exhaustion_order, ["capacity", "weight"]
        )
        remaining_budget = self.budget - (F.col("capacity_so_far") - F.col("capacity"))
        remaining_weight = (
            F.col("weight_total") - F.col("weight_so_far") + F.col("weight")
        )
        return (
            ranked_sources.agg(F.max(remaining_budget / remaining_weight)).first()[0]
            or 0.0
        )
