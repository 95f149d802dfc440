"""Build each document's set of word shingles, ordered by ascending corpus frequency.

Shuffling one row per shingle would move many times the size of the text. Instead, documents are
partitioned into evenly sized blocks. Each block sends the counter partitions one 4-byte hash bucket id per
distinct shingle and gets a 1-byte frequency level back. Even a shingle that occurs in every document reaches
its counter only once per block, so large groups of duplicates do not cause task skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tabwright.llm.shuffles import checkpoint_and_clean_shuffles
from tabwright.llm.words import (
    TokenizedTexts,
    chunks,
    string_hashes,
    value_counts,
    text_or_empty,
)

BLOCK_BYTES = 8 * 1024 * 1024
# Per-document overhead, added to the text size when sizing blocks.
ROW_BYTES = 128
BITMAP_COLUMNS = [f"bitmap_{i}" for i in range(8)]

_LEVELS_PER_DOUBLING = 6
_COUNT_REQUEST_SCHEMA = "block int, counter int, cells binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "block int, counter int, levels binary"
_SHINGLE_SET_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("size", pa.int64()),
        ("fingerprint", pa.binary()),
        ("shared", pa.list_(pa.int64())),
    ]
    + [("typicality", pa.float64())]
    + [(name, pa.int64()) for name in BITMAP_COLUMNS]
)


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per row of ``docs``, with its ``doc_id`` and the ``size`` of its shingle set.

    A set can only be similar to another if at least ``threshold`` of its shingles occur in other documents.
    The remaining columns are populated only for those sets:

    * ``shared``: the 64-bit hashes of those shingles, rarest first, in a consistent order across the corpus.
    * ``fingerprint``: a 128-bit hash that is identical for identical sets.
    * ``typicality``: the mean log frequency of the shingles, highest for the original among many variants.
    * ``BITMAP_COLUMNS``: a 512-bit parity bitmap of the shared shingles. The Hamming distance between two
      bitmaps is a lower bound on the number of shingles in which the sets differ.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    total_bytes = (
        texts_df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    )
    num_blocks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / block_bytes),
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counter = _ShingleFrequencyCounter(width, threshold, num_blocks)

    def group_by_id(df: DataFrame, id_col: str) -> GroupedData:
        # Partition by id, since hash partitioning would give some tasks several times as many groups as others.
        return df.repartitionById(min(num_blocks, num_partitions), id_col).groupBy(
            id_col
        )

    # Including the source partition id spreads out even identical rows, and is stable across task retries.
    row_hash = F.xxhash64("doc_id", "text", F.spark_partition_id())
    blocks = group_by_id(
        texts_df.withColumn("block", F.pmod(row_hash, F.lit(num_blocks)).cast("int")),
        "block",
    )
    requests_df = blocks.applyInArrow(
        lambda block: counter.ask(block), _COUNT_REQUEST_SCHEMA
    )
    responses_df = group_by_id(requests_df, "counter").applyInArrow(
        lambda requests: counter.answer(requests), _COUNT_RESPONSE_SCHEMA
    )
    cogrouped = blocks.cogroup(group_by_id(responses_df, "block"))
    return checkpoint_and_clean_shuffles(
        cogrouped.applyInArrow(
            lambda block, responses: counter.order(block, responses),
            from_arrow_schema(_SHINGLE_SET_SCHEMA),
        )
    )


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


@dataclass(frozen=True)
class _ShingleFrequencyCounter:
    """Counts shingles in three stages. Bucket collisions inflate frequencies, which adds work but never loses a match."""

    width: int
    threshold: Fraction
    counters: int

    def ask(self, block):
        """Pack the block's distinct buckets and their counts into one request row per counter partition."""
        buckets, counts = value_counts(self._cells(self._sets(block)))
        counter_ids, starts = np.unique(buckets >> np.uint64(32), return_index=True)

        def pack(values: np.ndarray) -> pa.Array:
            return pa.array(
                [part.tobytes() for part in np.split(values, starts)[1:]], pa.binary()
            )

        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(counter_ids)),
                "counter": counter_ids.astype(np.int32),
                "cells": pack(buckets.astype(np.uint32)),
                "counts": pack(np.minimum(counts, 255).astype(np.uint8)),
            }
        )

    def answer(self, requests):
        """Return each bucket's total count as a log-scale level, in request order. Level 0 means a single occurrence."""
        counts = requests["counts"]
        _, inverse = np.unique(
            _unpack(requests["cells"], np.uint32), return_inverse=True
        )
        totals = np.bincount(inverse, _unpack(counts, np.uint8))
        levels = np.minimum(np.log2(totals) * _LEVELS_PER_DOUBLING, 255).astype(
            np.uint8
        )[inverse]
        parts = np.split(levels, np.cumsum(pc.binary_length(counts).to_numpy())[:-1])
        return requests.select(["block", "counter"]).append_column(
            "levels", [[part.tobytes() for part in parts]]
        )

    def order(self, block, responses):
        """Build the block's output rows, with each document's shared shingles sorted by frequency."""
        shingle_sets = self._sets(block)
        _, inverse = np.unique(self._cells(shingle_sets), return_inverse=True)
        levels = _unpack(responses.sort_by("counter")["levels"], np.uint8)[inverse]
        levels_by_set = np.split(
            levels, np.cumsum([len(shingles) for shingles in shingle_sets])[:-1]
        )
        rows = [
            self._describe(*args)
            for args in zip(block["doc_id"].to_pylist(), shingle_sets, levels_by_set)
        ]
        return pa.Table.from_pylist(rows, _SHINGLE_SET_SCHEMA)

    def _sets(self, block: pa.Table) -> list[np.ndarray]:
        shingle_sets = []
        for texts in block["text"].chunks:
            for chunk in chunks(texts):
                words = TokenizedTexts.of(pc.ascii_lower(texts[chunk]))
                window_hashes = words.window_hashes(
                    string_hashes(words.vocabulary)[words.codes], self.width
                )
                for doc_hashes in np.split(window_hashes, np.cumsum(words.counts))[:-1]:
                    sorted_hashes = np.sort(
                        doc_hashes[: max(len(doc_hashes) - self.width + 1, 1)]
                    )
                    shingle_sets.append(
                        np.concatenate(
                            [
                                sorted_hashes[:1],
                                sorted_hashes[1:][
                                    sorted_hashes[1:] != sorted_hashes[:-1]
                                ],
                            ]
                        )
                    )
        return shingle_sets

    def _cells(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Map each shingle to a key with the counter partition in the high 32 bits and the bucket in the low 32."""
        shingles = np.concatenate(shingle_sets)
        shift = np.uint64(32)
        return (
            (shingles >> shift) % np.uint64(self.counters)
        ) << shift | shingles.astype(np.uint32)

    def _describe(
        self, doc_id: int | None, shingles: np.ndarray, levels: np.ndarray
    ) -> dict:
        row = {"doc_id": doc_id, "size": len(shingles)}
        num_shared = int(np.count_nonzero(levels))
        if (
            doc_id is None
            or not num_shared
            or num_shared < self.threshold * len(shingles)
        ):
            return row
        shared = shingles[np.argsort(levels, kind="stable")[-num_shared:]].view(
            np.int64
        )
        num_bits = 64 * len(BITMAP_COLUMNS)
        bitmap = np.packbits(
            np.bincount(shared % num_bits, minlength=num_bits) % 2
        ).view(np.int64)
        features = {
            "fingerprint": xxhash.xxh3_128_digest(shingles),
            "shared": shared,
            "typicality": levels.mean(),
        }
        return row | features | dict(zip(BITMAP_COLUMNS, bitmap.tolist()))
