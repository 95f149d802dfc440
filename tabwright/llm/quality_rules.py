"""Heuristic quality rules, with the results stored as a failure bitmask per document.

The texts are scanned once. The results table holds each document's metrics and one bit per failed rule,
so later steps, such as applying a new policy or running an ablation, only need bitwise operations on it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.measures import METRICS, compute_text_metrics
from tabwright.llm.words import TokenizedTexts, map_text_batches

# Failure condition of each rule. A rule's position is its bit index in saved results, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 20 * n_words",
    "shouting": "100 * n_shouted_words > 50 * n_words",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "digit_heavy": "100 * n_digits > 40 * word_chars",
    "punctuation_heavy": "100 * n_punctuation > 20 * word_chars",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "giant_word": "longest_word > 1000",
}


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(RULES).index(name) for name in set(rules))


@dataclass(frozen=True)
class FilterPolicy:
    """A policy that keeps documents failing no ``fatal`` rule and at most ``tolerated`` of the ``minor`` rules."""

    version: int
    fatal: Sequence[str]
    minor: Sequence[str] = ()
    tolerated: int = 0

    def keeps(self) -> Column:
        """Return a boolean column that is true where the ``failures`` bitmask passes this policy."""
        fatal_bits, minor_bits = (
            F.col("failures").bitwiseAND(rule_bitmask(rules))
            for rules in (self.fatal, self.minor)
        )
        return (fatal_bits == 0) & (F.bit_count(minor_bits) <= self.tolerated)

    def without(self, rule: str) -> FilterPolicy:
        """Return a copy of this policy that ignores ``rule``."""
        fatal, minor = (
            [name for name in rules if name != rule]
            for rules in (self.fatal, self.minor)
        )
        return replace(self, fatal=fatal, minor=minor)


# Never modify a published version, so that past filtering runs stay reproducible.
BASE_POLICY = FilterPolicy(1, fatal=("too_few_words", "repeated_passages"))
CURRENT_POLICY = FilterPolicy(
    2,
    fatal=(
        "too_few_words",
        "repeated_passages",
        "symbol_heavy",
        "shouting",
        "stuttering",
    ),
    minor=(
        "repeated_lines",
        "odd_word_length",
        "few_letter_words",
        "digit_heavy",
        "punctuation_heavy",
        "one_word_dominates",
        "bullet_list",
        "teasers",
        "giant_word",
    ),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


@dataclass(frozen=True)
class RuleResults:
    """Rule results in a ``table`` with one row per input row: ``doc_id``, the ``METRICS`` and a ``failures`` bitmask.

    Null text is treated as empty: all its metrics are 0 and it fails ``too_few_words``.
    Texts are never truncated, and a value exactly at a rule's threshold passes. Rows with a null or duplicate
    id are evaluated like any other, extra columns are ignored, and empty input produces an empty table.
    """

    table: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> RuleResults:
        """Compute the text metrics and evaluate every rule in a single pass, without a shuffle."""
        schema = ", ".join(f"{name} bigint" for name in METRICS)
        metrics_df = docs.select(
            "doc_id",
            map_text_batches(_compute_metrics_struct, schema).alias("measured"),
        )
        return cls(metrics_df.select("doc_id", "measured.*")).with_current_rules()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleResults:
        """Load results written by ``save``."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> RuleResults:
        """Write the results, failing if ``path`` exists, and reload them so that the texts are not scanned again."""
        self.table.write.parquet(path)
        return self.load(self.table.sparkSession, path)

    def with_current_rules(self) -> RuleResults:
        """Recompute ``failures`` from the metrics, so that saved results pick up rules added since."""
        bits = [
            F.when(F.expr(condition), rule_bitmask([name])).otherwise(0).cast("bigint")
            for name, condition in RULES.items()
        ]
        return RuleResults(self.table.withColumn("failures", sum(bits)))

    def verdicts(self, policy: FilterPolicy = CURRENT_POLICY) -> DataFrame:
        """Return the results with a ``kept`` flag and the ``policy`` version that was applied."""
        return self.table.withColumns(
            {"kept": policy.keeps(), "policy": F.lit(policy.version)}
        )

    def yields(self, policies: Sequence[FilterPolicy] = POLICIES) -> DataFrame:
        """Count the ``documents`` and ``words`` kept by each ``policy`` version. Empty results produce no rows."""
        policy_structs = [
            F.struct(
                F.lit(policy.version).alias("policy"), policy.keeps().alias("kept")
            )
            for policy in policies
        ]
        evaluated_df = self._patterns().select("*", F.inline(F.array(*policy_structs)))
        return evaluated_df.groupBy("policy").agg(
            *[_sum_if("kept", name).alias(name) for name in ("documents", "words")]
        )

    def ablations(self, policy: FilterPolicy = CURRENT_POLICY) -> DataFrame:
        """For each ``rule``, count the documents ``failing`` it and the documents and words regained by disabling it."""
        rule_structs = [
            F.struct(
                F.lit(name).alias("rule"),
                (F.col("failures").bitwiseAND(rule_bitmask([name])) != 0).alias(
                    "fails"
                ),
                (policy.without(name).keeps() & ~policy.keeps()).alias("decides"),
            )
            for name in RULES
        ]
        return (
            self._patterns()
            .select("*", F.inline(F.array(*rule_structs)))
            .groupBy("rule")
            .agg(
                _sum_if("fails", "documents").alias("failing"),
                _sum_if("decides", "documents").alias("documents_regained"),
                _sum_if("decides", "words").alias("words_regained"),
            )
        )

    def _patterns(self) -> DataFrame:
        return self.table.groupBy("failures").agg(
            F.count("*").alias("documents"), F.sum("n_words").alias("words")
        )


def _sum_if(condition_col: str, value_col: str) -> Column:
    return F.sum(F.when(F.col(condition_col), F.col(value_col)).otherwise(0))


def _compute_metrics_struct(texts: pa.Array) -> pa.Array:
    return (
        pa.record_batch(compute_text_metrics(texts, TokenizedTexts.of(texts)))
        .select(list(METRICS))
        .to_struct_array()
    )
