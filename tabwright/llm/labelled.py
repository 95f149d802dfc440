"""Sampling and fold assignment of labelled training examples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.shuffles import checkpoint_and_clean_shuffles
from tabwright.llm.words import text_or_empty

MAX_EXAMPLES = 50_000


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    most_examples: int = MAX_EXAMPLES,
    **extra_cols: Column,
) -> DataFrame:
    """Return distinct rows of ``text``, ``label`` and ``extra_cols`` for up to ``most_examples`` labelled documents.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels. If the limit is exceeded,
    the ids with the smallest hashes are kept. The limit makes it safe to broadcast the ids, which avoids
    shuffling texts outside the sample.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    matched_labels = checkpoint_and_clean_shuffles(
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )

    # Pre-filter by hash so that each task emits few rows for the top-k, regardless of the number of labels.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    candidates = matched_labels.filter(
        sample_key < (2 * most_examples + 100) / max(matched_labels.count(), 1)
    )
    sampled_labels = F.broadcast(
        candidates.orderBy(sample_key, "doc_id").limit(most_examples)
    )
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    examples = docs.select("doc_id", "text", *aliased_cols).join(
        sampled_labels, "doc_id"
    )
    return examples.select(
        text_or_empty().alias("text"), F.col("label").cast("int"), *extra_cols
    ).distinct()
