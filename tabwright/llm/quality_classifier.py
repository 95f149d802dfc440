"""Text quality classifier: a factorisation machine over hashed words, structural metrics and metadata.

Pairwise interactions let the effect of one feature depend on the others. For example, a high symbol
ratio can be weighted differently depending on the length of the text and the words it contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.factorisation import (
    RANK,
    ROUNDS,
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from tabwright.llm.labelled import MAX_EXAMPLES, sample_labelled_texts
from tabwright.llm.measures import compute_text_metrics
from tabwright.llm.shipping import CodeBroadcast
from tabwright.llm.words import (
    TokenizedTexts,
    map_text_batches,
    string_hashes,
    value_counts,
)
from tabwright.sources.storage import HadoopFiles

# Document-level categorical features: length bucketed by powers of four, and whether the text is all ASCII.
TEXT_METADATA = ("floor(log(4, 1 + length(text)))", "length(text) = octet_length(text)")

# Structural features, as (numerator, denominator) pairs of text metrics.
RATIO_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_words", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_letter_words", "n_words"),
    ("n_shouted_words", "n_words"),
    ("n_stutters", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_bullet_lines", "n_lines"),
    ("n_ellipsis_lines", "n_lines"),
)
METADATA_BUCKETS = 2**10
WORD_BUCKETS = 2**16
METADATA_VALUE = 0.25

# Feature layout: the bias at index 0, followed by the ratios, metadata buckets and word buckets.
_METADATA_OFFSET = 1 + len(RATIO_FEATURES)
_WORD_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class QualityClassifier:
    """Score text quality from 0 to 1, where higher is better. Null text is scored as an empty string.

    ``metadata`` holds SQL expressions over the document columns, whose values are used as categorical
    features. The defaults read only the text, so identical texts get the same score regardless of source.
    Each row is scored independently on its full text, whatever its length, id or other columns.
    """

    machine: FactorisationMachine
    metadata: Sequence[str] = TEXT_METADATA

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        metadata: Sequence[str] = TEXT_METADATA,
        max_examples: int = MAX_EXAMPLES,
        rank: int = RANK,
        rounds: int = ROUNDS,
    ) -> QualityClassifier:
        """Train on at most ``max_examples`` labelled documents. With no examples, every score is 0.5."""
        examples = sample_labelled_texts(
            docs,
            labels,
            label_col,
            max_examples,
            categories=_metadata_buckets(metadata),
        )
        schema = "features array<int>, values array<float>"
        features = map_text_batches(
            lambda *inputs: _encode_features(*inputs).to_arrow(),
            schema,
            "text",
            "categories",
        )
        training_df = examples.select("label", features.alias("encoded")).select(
            "label", "encoded.*"
        )
        return cls(
            fit_factorisation_machine(
                training_df, _WORD_OFFSET + WORD_BUCKETS, rank, rounds
            ),
            metadata,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier written by ``save``."""
        model_data = HadoopFiles(spark).read_json(path)
        return cls(
            FactorisationMachine(np.array(model_data["parameters"], np.float32)),
            model_data["metadata"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as a single JSON file. Fails if the file already exists."""
        HadoopFiles(spark).write_json(
            path,
            {"metadata": self.metadata, "parameters": self.machine.parameters.tolist()},
        )

    def score(self, spark: SparkSession) -> Column:
        """Return a column expression that computes each document's quality score."""
        broadcast_model = CodeBroadcast(spark, self.machine)

        def score_batch(texts: pa.Array, categories: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_model.value.scores(_encode_features(texts, categories))
            )

        return map_text_batches(
            score_batch, "double", "text", _metadata_buckets(self.metadata)
        )

    def accepted(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows scoring at least ``min_score``, with their original columns. Requires no shuffle."""
        return docs.filter(self.score(docs.sparkSession) >= min_score)


def _metadata_buckets(metadata: Sequence[str]) -> Column:
    """Hash each metadata expression into a bucket. Null or empty text gives an empty array."""
    hashes = [
        F.xxhash64(F.lit(index), F.expr(expression).cast("string"))
        for index, expression in enumerate(metadata)
    ]
    buckets = F.array(
        *[F.pmod(hash_value, F.lit(METADATA_BUCKETS)) for hash_value in hashes]
    )
    return F.when(F.col("text") != "", buckets).otherwise(F.array()).cast("array<int>")


def _encode_features(texts: pa.Array, categories: pa.ListArray) -> SparseRows:
    """Encode texts and metadata buckets as sparse feature vectors.

    Word features are square roots of relative term frequencies, so they have unit L2 norm for each text.
    """
    words = TokenizedTexts.of(texts)
    metrics = compute_text_metrics(texts, words)
    ratios = [
        metrics[numerator] / np.maximum(metrics[denominator], 1)
        for numerator, denominator in RATIO_FEATURES
    ]
    dense_features = np.sqrt(np.column_stack([np.ones(len(texts)), *ratios]))

    normalised_vocabulary = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    vocabulary_buckets = (
        string_hashes(normalised_vocabulary) % np.uint64(WORD_BUCKETS)
    ).astype(np.int64)
    row_bucket_keys, counts = value_counts(
        words.owners * WORD_BUCKETS + vocabulary_buckets[words.codes]
    )
    word_row_indices, word_buckets = np.divmod(row_bucket_keys, WORD_BUCKETS)

    category_buckets = categories.flatten().to_numpy()
    coo_triplets = [
        (*np.indices(dense_features.shape).reshape(2, -1), dense_features.ravel()),
        (
            pc.list_parent_indices(categories).to_numpy(),
            _METADATA_OFFSET + category_buckets,
            np.full(len(category_buckets), METADATA_VALUE),
        ),
        (
            word_row_indices,
            _WORD_OFFSET + word_buckets,
            np.sqrt(counts / words.counts[word_row_indices]),
        ),
    ]
    row_indices, feature_indices, values = map(np.concatenate, zip(*coo_triplets))
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(
        np.searchsorted(row_indices[order], np.arange(len(texts) + 1)),
        feature_indices[order],
        values[order],
    )
