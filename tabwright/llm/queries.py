"""Queries that run each operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text) and ``labels``
(doc_id, quality, toxic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.decontamination import BenchmarkJoin
from tabwright.llm.jaccard_join import JaccardJoin
from tabwright.llm.labelled import in_fold
from tabwright.llm.mixing import WeightedSourceMix, cyclic_weights
from tabwright.llm.quality_classifier import QualityClassifier
from tabwright.llm.quality_rules import BASE_POLICY, RuleResults
from tabwright.llm.secret_scan import SecretScan
from tabwright.llm.sharding import shard_id, with_shards
from tabwright.llm.token_counts import LengthHistogram
from tabwright.llm.toxicity import ToxicityModel
from tabwright.sources.storage import materialize

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 24


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and the items it matches."""
    return BenchmarkJoin(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "benchmark")
    ).report()


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is sampled into a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_corpus_table(spark, sf_dir)
    return WeightedSourceMix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85 on 4-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, sf_dir), width=4, threshold=0.85
    ).components()


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard, slot, record size and checksum, plus its shard after adding one more shard.

    A record is an 8-byte length prefix followed by the UTF-8 text. Null text is treated as empty.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records_df = read_corpus_table(spark, sf_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    # Range partitioning reads its input twice, so materialize first to avoid rescanning the texts.
    return with_shards(materialize(records_df), SHARDS).withColumn(
        "grown_shard", shard_id(F.col("doc_id"), SHARDS + 1)
    )


def token_length_histogram(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the documents and tokens at and above each token length, and what that context length would retain."""
    return LengthHistogram.of(read_corpus_table(spark, sf_dir), vocabulary).table


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate the credentials in each document using regex patterns and randomness tests."""
    return SecretScan(read_corpus_table(spark, sf_dir)).report()


def quality_rule_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and outcome under the base and current policies."""
    verdicts_df = (
        RuleResults.of(read_corpus_table(spark, sf_dir))
        .verdicts()
        .withColumn("base_failed", ~BASE_POLICY.keeps())
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts_df.select(*dict.fromkeys([*leading_cols, *verdicts_df.columns]))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the documents from training."""
    return _score_documents(
        spark, sf_dir, QualityClassifier, held_out=in_fold(1, folds=3)
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents from training."""
    return _score_documents(spark, sf_dir, ToxicityModel, held_out=in_fold(0, folds=5))


def _score_documents(
    spark: SparkSession,
    folder: str,
    kind: type[QualityClassifier | ToxicityModel],
    held_out: Column,
) -> DataFrame:
    docs = read_corpus_table(spark, folder)
    model = kind.fit(docs, read_corpus_table(spark, folder, "labels").filter(~held_out))
    scored_df = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(spark).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
