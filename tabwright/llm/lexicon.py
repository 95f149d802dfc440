"""Learn a lexicon of abusive terms from document-level labels.

A word's *weight* is the probability that it is abusive. The prior is low unless the word is a fuzzy
match for a term. Each toxic document containing the word raises the odds, and each clean document
lowers them. An unseen misspelling is therefore flagged, while a common word that happens to
resemble a term is not.

Near-duplicates of one toxic text would make all of its rare words look abusive. To prevent this, a word's
toxic document count is capped at its number of distinct *contexts* (following tokens) in those documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.factorisation import sigmoid
from tabwright.llm.fuzzy_trie import NO_TERM, FuzzyTrie
from tabwright.llm.shipping import CodeBroadcast
from tabwright.llm.shuffles import checkpoint_and_clean_shuffles
from tabwright.llm.words import (
    TokenizedTexts,
    to_list_array,
    map_text_batches,
    string_hashes,
)

# Model size limits: the number of fuzzy-matched terms, and the number of words with stored evidence.
MAX_TERMS = 2_000
MAX_VOCABULARY_SIZE = 100_000

# Priors: the expected number of abusive words, and the probability that a document containing one is labelled toxic.
EXPECTED_TERMS = 100
MIN_VOCABULARY_SIZE = 10_000
TOXIC_GIVEN_TERM = 0.98
# Fraction of a term's weight that a word inherits at edit distance 0, 1 and 2.
WEIGHT_BY_EDIT_DISTANCE = (1.0, 0.7, 0.4)
SEED_WEIGHT = 0.99
MIN_WEIGHT = 0.05

_CONTEXT_BITS = 63
# These characters can mask letters inside a word. At either end they are treated as punctuation.
_MASK_CHARS = "*@$!"
_WORD_SEPARATOR = rf"[^\pL\pN\pM{_MASK_CHARS}]+"


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term. Short terms must match exactly to avoid false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 8 else 2


def normalise_words(tokens: pa.Array) -> TokenizedTexts:
    """Split each token into lowercase words with punctuation removed."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(tokens), _WORD_SEPARATOR)
    return TokenizedTexts.from_lists(
        pa.ListArray.from_arrays(
            word_lists.offsets, pc.utf8_trim(word_lists.values, _MASK_CHARS)
        )
    )


@dataclass
class Lexicon:
    """Weighted ``terms`` (highest first), per-word ``evidence`` in log odds, and the default ``prior`` probability."""

    terms: Mapping[str, float]
    evidence: Mapping[str, float]
    prior: float

    def __post_init__(self) -> None:
        self._trie = FuzzyTrie(
            list(self.terms), [allowed_edits(term) for term in self.terms]
        )
        self._known = pa.array(list(self.evidence), pa.string())
        # The trailing zeros are the defaults for words with no matching term or no evidence.
        self._term_weights = np.array([*self.terms.values(), 0.0])
        self._evidence = np.array([*self.evidence.values(), 0.0])

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each normalised word's weight (0 below ``MIN_WEIGHT``), nearest term index and edit distance."""
        term_indices, distances = self._trie.nearest(words)
        inherited_weights = self._term_weights[term_indices] * np.take(
            WEIGHT_BY_EDIT_DISTANCE, distances
        )
        prior = np.clip(inherited_weights, self.prior, WEIGHT_BY_EDIT_DISTANCE[1])
        evidence = self._evidence[
            pc.index_in(words, self._known).fill_null(-1).to_numpy()
        ]
        is_term = (term_indices != NO_TERM) & (distances == 0)
        weights = np.where(
            is_term, inherited_weights, sigmoid(np.log(prior / (1 - prior)) + evidence)
        )
        return np.where(weights < MIN_WEIGHT, 0.0, weights), term_indices, distances


def learn_lexicons(
    examples: DataFrame, num_folds: int, seed_terms: Sequence[str] = ()
) -> list[Lexicon]:
    """Train one lexicon per held-out fold, followed by one on all folds.

    ``examples`` must have ``text``, ``label`` and ``fold`` columns. ``seed_terms`` are always
    included as terms, regardless of the training data.
    """
    word_counts = _word_counts(examples, num_folds)
    vocabulary_size, toxic_total, clean_total = word_counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    prior = EXPECTED_TERMS / max(vocabulary_size, MIN_VOCABULARY_SIZE)
    prior_log_odds = math.log(prior / (1 - prior))
    toxic_base_rate = min(
        ((toxic_total or 0) + 1) / ((toxic_total or 0) + (clean_total or 0) + 2),
        TOXIC_GIVEN_TERM,
    )

    def compute_evidence(held_out_fold: int | None) -> Column:
        def get_fold_cols(prefix: str) -> list[Column]:
            return [
                F.col(f"{prefix}_{fold}")
                for fold in range(num_folds)
                if fold != held_out_fold
            ]

        # Estimate distinct contexts from the unset bits (linear counting). A saturated bitmap gives null, so no cap.
        unset_bits = _CONTEXT_BITS - F.bit_count(
            reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), get_fold_cols("contexts"))
        )
        num_contexts = F.when(
            unset_bits > 0, -_CONTEXT_BITS * F.log(unset_bits / _CONTEXT_BITS)
        )
        toxic_count = F.least(sum(get_fold_cols("toxic")), num_contexts)
        clean_count = sum(get_fold_cols("clean"))
        clean_log_ratio = math.log((1 - TOXIC_GIVEN_TERM) / (1 - toxic_base_rate))
        return (
            toxic_count * math.log(TOXIC_GIVEN_TERM / toxic_base_rate)
            + clean_count * clean_log_ratio
        )

    evidence_by_split = F.array(*map(compute_evidence, [*range(num_folds), None]))
    scored_words = word_counts.select(
        "word",
        evidence_by_split.alias("evidence"),
        (F.array_max(evidence_by_split) + prior_log_odds).alias("odds"),
    )
    term_rows = (
        scored_words.filter(F.col("odds") > 0)
        .orderBy(F.desc("odds"), "word")
        .limit(MAX_TERMS)
        .collect()
    )
    seed_weights = dict.fromkeys(map(str.lower, seed_terms), SEED_WEIGHT)

    exceeds_min_odds = F.col("odds") > math.log(MIN_WEIGHT)
    relevant_words = scored_words.filter(
        exceeds_min_odds
        | _fuzzy_matches_terms(
            examples, [*seed_weights, *(row.word for row in term_rows)]
        )
    )
    vocabulary_rows = (
        relevant_words.orderBy(F.abs(F.col("odds") - prior_log_odds).desc(), "word")
        .limit(MAX_VOCABULARY_SIZE)
        .collect()
    )

    def build_lexicon(split: int) -> Lexicon:
        ranked_terms = sorted(
            ((row.evidence[split] + prior_log_odds, row.word) for row in term_rows),
            reverse=True,
        )
        terms = {
            word: float(sigmoid(log_odds))
            for log_odds, word in ranked_terms
            if log_odds > 0 and word not in seed_weights
        }
        return Lexicon(
            seed_weights | terms,
            {row.word: row.evidence[split] for row in vocabulary_rows},
            prior,
        )

    return [build_lexicon(split) for split in range(num_folds + 1)]


def _word_counts(examples: DataFrame, num_folds: int) -> DataFrame:
    """Count ``toxic`` and ``clean`` examples per word, overall and by fold, with per-fold toxic context bitmaps."""
    words = map_text_batches(
        _distinct_words, "array<struct<word string, contexts bigint>>"
    )
    label_conditions = {"toxic": F.col("label") == 1, "clean": F.col("label") == 0}
    aggregations = [
        F.count_if(condition).alias(name)
        for name, condition in label_conditions.items()
    ]
    for fold in range(num_folds):
        is_in_fold = F.col("fold") == fold
        aggregations += [
            F.count_if(is_in_fold & condition).alias(f"{name}_{fold}")
            for name, condition in label_conditions.items()
        ]
        toxic_contexts = F.when(
            is_in_fold & label_conditions["toxic"], F.col("contexts")
        ).otherwise(0)
        aggregations.append(F.bit_or(toxic_contexts).alias(f"contexts_{fold}"))
    return checkpoint_and_clean_shuffles(
        examples.select("label", "fold", F.inline(words))
        .groupBy("word")
        .agg(*aggregations)
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    """Return the distinct words of each text, each with a bitmap of its hashed contexts."""
    tokens = TokenizedTexts.of(texts)
    normalised = normalise_words(tokens.vocabulary)
    word_codes_by_token = to_list_array(normalised.counts, normalised.codes).take(
        tokens.codes
    )
    token_indices = pc.list_parent_indices(word_codes_by_token).to_numpy()
    text_word_keys, key_indices = np.unique(
        tokens.owners[token_indices] << 32 | word_codes_by_token.flatten().to_numpy(),
        return_inverse=True,
    )

    bigram_hashes = tokens.window_hashes(
        string_hashes(tokens.vocabulary)[tokens.codes], 2
    )
    context_bitmaps = np.zeros(len(text_word_keys), np.int64)
    np.bitwise_or.at(
        context_bitmaps,
        key_indices,
        1 << (bigram_hashes[token_indices] % np.uint64(_CONTEXT_BITS)).astype(np.int64),
    )
    batch = pa.record_batch(
        {
            "word": normalised.vocabulary.take(text_word_keys & 0xFFFFFFFF),
            "contexts": context_bitmaps,
        }
    )
    return to_list_array(
        np.bincount(text_word_keys >> 32, minlength=len(texts)), batch.to_struct_array()
    )


def _fuzzy_matches_terms(examples: DataFrame, terms: Sequence[str]) -> Column:
    trie = CodeBroadcast(
        examples.sparkSession, FuzzyTrie(terms, [allowed_edits(term) for term in terms])
    )
    return map_text_batches(
        lambda words: pa.array(trie.value.nearest(words)[0] != NO_TERM),
        "boolean",
        "word",
    )
