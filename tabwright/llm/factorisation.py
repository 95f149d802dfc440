"""A factorisation machine (Rendle, 2010) for binary labels, trained by iterative parameter mixing.

Each feature i has a weight and a latent vector v_i, and the interaction of two features is the dot product
of their vectors. The pairwise sum is never computed explicitly: it equals half of
``|sum(x_i v_i)|^2 - sum(x_i^2 |v_i|^2)``, which takes time linear in the number of non-zero features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.shipping import CodeBroadcast
from tabwright.llm.shuffles import checkpoint_and_clean_shuffles

RANK = 8
ROUNDS = 4
SEED = 42

# Approximate number of feature values per shard. Each shard is trained within a single task.
SHARD_VALUES = 2_000_000
BATCH_SIZE = 64
MIN_STEPS = 120
LEARNING_RATE = 0.3
# Initial value of AdaGrad's squared-gradient accumulator, which damps updates to rare features.
INITIAL_ACCUMULATOR = 0.01
INIT_SCALE = 0.01
WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``r`` spans ``offsets[r]:offsets[r + 1]`` of ``features`` and ``values``, and cannot be empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.StructArray) -> SparseRows:
        """Build from an Arrow struct array with the list fields ``features`` and ``values``."""
        features = rows.field("features")
        values = rows.field("values")
        offsets = features.offsets.to_numpy()
        return cls(
            offsets - offsets[0],
            features.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def to_arrow(self) -> pa.StructArray:
        """One ``struct<features array<int>, values array<float>>`` per row."""
        flat_arrays = (self.features.astype(np.int32), self.values.astype(np.float32))
        list_arrays = [
            pa.ListArray.from_arrays(self.offsets.astype(np.int32), array)
            for array in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        lengths = np.diff(self.offsets)[rows]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        indices = np.repeat(self.offsets[rows] - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return SparseRows(offsets, self.features[indices], self.values[indices])


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one column of ``parameters`` per feature: its weight, followed by its latent vector.

    A bias term is represented as a feature that is present in every row.
    """

    parameters: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds of label 1 for each row."""
        return self._forward(rows)[0]

    def scores(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(self.margins(rows))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values.astype(
            np.float32
        )
        sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1, dtype=np.float64)
        sum_of_squares = np.add.reduceat(
            np.square(terms[1:]).sum(axis=0), rows.offsets[:-1], dtype=np.float64
        )
        return sums[0] + (sum(np.square(sums[1:])) - sum_of_squares) / 2, terms, sums

    def improved(
        self, rows: SparseRows, labels: np.ndarray, seed: int
    ) -> FactorisationMachine:
        """Return a copy of the model trained with AdaGrad on shuffled mini-batches for at least one epoch."""
        model = FactorisationMachine(self.parameters.copy())
        accumulator = np.full_like(self.parameters, INITIAL_ACCUMULATOR)
        rng = np.random.default_rng(seed)
        num_batches = math.ceil(len(labels) / BATCH_SIZE)
        for _ in range(math.ceil(MIN_STEPS / num_batches)):
            for batch in np.array_split(rng.permutation(len(labels)), num_batches):
                feature_ids, gradient = model.gradient(rows.take(batch), labels[batch])
                gradient += WEIGHT_DECAY * model.parameters[:, feature_ids]
                accumulator[:, feature_ids] += np.square(gradient)
                model.parameters[:, feature_ids] -= (
                    LEARNING_RATE * gradient / np.sqrt(accumulator[:, feature_ids])
                )
        return model

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features present in the rows, and the mean log loss gradient with respect to their parameters."""
        margins, terms, sums = self._forward(rows)
        lengths = np.diff(rows.offsets)
        partials = np.repeat(sums, lengths, axis=1) - terms
        partials[0] = 1
        partials *= (
            np.repeat((sigmoid(margins) - labels) / len(labels), lengths) * rows.values
        )
        feature_ids, inverse = np.unique(rows.features, return_inverse=True)
        return feature_ids, np.array(
            [np.bincount(inverse, partial) for partial in partials]
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_factorisation_machine(
    examples: DataFrame,
    dimension: int,
    rank: int = RANK,
    rounds: int = ROUNDS,
    seed: int = SEED,
) -> FactorisationMachine:
    """Minimise the log loss on ``label`` (0 or 1), ``features`` (indices below ``dimension``) and ``values``.

    In each round, every shard trains the current model with AdaGrad, and the updates are averaged.
    Shard assignment and row order are derived from the examples' content, so fits are reproducible.
    If there are no examples, every score is 0.5.
    """
    example = F.struct("label", "features", "values")
    rows = checkpoint_and_clean_shuffles(
        examples.select(
            F.xxhash64(example).alias("order"), "label", "features", "values"
        )
    )
    num_values = rows.agg(F.sum(F.size("features"))).first()[0]
    parameters = np.zeros((1 + rank, dimension), np.float32)
    if not num_values:
        return FactorisationMachine(parameters)
    by_shard = rows.groupBy(
        F.pmod("order", F.lit(math.ceil(num_values / SHARD_VALUES)))
    )
    shards = checkpoint_and_clean_shuffles(
        by_shard.agg(
            F.sort_array(F.collect_list(F.struct("*"))).alias("examples")
        ).select("examples")
    )
    num_shards = shards.count()

    parameters[1:] = np.random.default_rng(seed).normal(
        0, INIT_SCALE, (rank, dimension)
    )
    for round_index in range(rounds):
        totals = _sum_shard_updates(
            shards, FactorisationMachine(parameters), seed + round_index
        ).toArrow()
        feature_ids, *deltas = (column.to_numpy() for column in totals.columns)
        parameters[:, feature_ids] += np.array(deltas) / num_shards
    return FactorisationMachine(parameters)


def _sum_shard_updates(
    shards: DataFrame, model: FactorisationMachine, seed: int
) -> DataFrame:
    """Train the model on each shard and sum the parameter updates per feature."""
    parameter_cols = [f"parameter_{index}" for index in range(len(model.parameters))]
    broadcast_model = CodeBroadcast(shards.sparkSession, model)

    def compute_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for examples in (
            shard.values for batch in batches for shard in batch["examples"]
        ):
            initial = broadcast_model.value
            updated = initial.improved(
                SparseRows.from_arrow(examples),
                examples.field("label").to_numpy(),
                seed,
            )
            delta = updated.parameters - initial.parameters
            feature_ids = np.flatnonzero(delta.any(axis=0))
            yield pa.record_batch(
                [feature_ids, *(row[feature_ids] for row in delta)],
                ["feature", *parameter_cols],
            )

    schema = ", ".join(
        ["feature bigint", *(f"{name} float" for name in parameter_cols)]
    )
    return (
        shards.mapInArrow(compute_updates, schema)
        .groupBy("feature")
        .sum(*parameter_cols)
    )
