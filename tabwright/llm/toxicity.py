"""Toxicity scoring based on fuzzy lexicon matching, with each hit weighted by its context.

Every word is looked up in the lexicon. A hit is down-weighted inside a quotation or after a word
like "said", and up-weighted near a word like "you". A logistic regression over features aggregated
from a document's hits produces the score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.labelled import MAX_EXAMPLES, sample_labelled_texts
from tabwright.llm.lexicon import Lexicon, learn_lexicons, normalise_words
from tabwright.llm.shipping import CodeBroadcast
from tabwright.llm.shuffles import checkpoint_and_clean_shuffles
from tabwright.llm.words import TokenizedTexts, to_list_array, map_text_batches
from tabwright.operators.records import union_all
from tabwright.sources.storage import HadoopFiles

FOLDS = 4

# Window sizes in tokens: maximum distance to a quotation mark or cue word, and the assumed length of an abusive passage.
QUOTE_WINDOW = 25
CUE_WINDOW = 4
PASSAGE_WINDOW = 50

QUOTED_FACTOR = 0.2
REPORTED_FACTOR = 0.5
ADDRESSED_FACTOR = 1.5

# Words that introduce reported speech or the mention of a term, in English, German, French and Spanish.
REPORTING_WORDS = (
    *(
        "said",
        "says",
        "wrote",
        "writes",
        "called",
        "quoted",
        "word",
        "words",
        "term",
        "slur",
    ),
    *(
        "sagte",
        "schrieb",
        "nannte",
        "wort",
        "dit",
        "écrit",
        "traité",
        "mot",
        "dijo",
        "escribió",
        "llamó",
        "palabra",
    ),
)
# Words that address the reader, in the same languages.
ADDRESSING_WORDS = (
    *("you", "your", "yourself"),
    *(
        "bist",
        "dich",
        "dir",
        "dein",
        "deine",
        "toi",
        "vous",
        "votre",
        "tú",
        "usted",
        "vosotros",
    ),
)
_OPENS_QUOTE = r"""^[(\[]*["'“‘«„]"""
_CLOSES_QUOTE = r"""["'”’»“][.,;:!?)\]]*$"""

FEATURE_NAMES = ("amount", "density", "worst_passage", "second_hit")
# Smoothing term added to the token count so that density stays finite for very short texts.
DENSITY_PADDING = 20
# Fallback parameters for training data that lacks both classes: one unweighted hit in a passage scores as just toxic.
DEFAULT_INTERCEPT = -3.0
DEFAULT_COEFFICIENTS = (0.0, 0.0, 6.0, 0.0)

_HIT_SCHEMA = "token int, word string, term string, distance int, quoted boolean, reported boolean, addressed boolean"


@dataclass(frozen=True)
class ToxicityModel:
    """Scores full texts from 0 to 1. Texts with no hits, including null or empty ones, get the minimum score.

    Rows of any length are scored independently of their id and other columns, so identical texts get equal scores.
    """

    lexicon: Lexicon
    intercept: float = DEFAULT_INTERCEPT
    slopes: Sequence[float] = DEFAULT_COEFFICIENTS

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        *,
        seeds: Sequence[str] = (),
        max_examples: int = MAX_EXAMPLES,
    ) -> ToxicityModel:
        """Fit the lexicon and the logistic regression on at most ``max_examples`` labelled documents.

        A lexicon overfits its training examples, so the regression is fitted on out-of-fold features.
        Coefficients are constrained to be non-negative, so an additional hit never lowers a score.
        The default intercept and coefficients are used unless both classes are present.
        """
        sample_df = sample_labelled_texts(docs, labels, label_col, max_examples)
        examples_df = checkpoint_and_clean_shuffles(
            sample_df.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)))
        )
        *out_of_fold_lexicons, lexicon = learn_lexicons(examples_df, FOLDS, seeds)
        if examples_df.select("label").distinct().count() < 2:
            return cls(lexicon)

        def featurize_fold(fold: int) -> DataFrame:
            features = array_to_vector(
                _feature_column(docs.sparkSession, out_of_fold_lexicons[fold])
            ).alias("features")
            return examples_df.filter(F.col("fold") == fold).select("label", features)

        training_df = checkpoint_and_clean_shuffles(
            union_all(map(featurize_fold, range(FOLDS))).repartition(FOLDS)
        )
        lower_bounds = Matrices.dense(1, len(FEATURE_NAMES), [0.0] * len(FEATURE_NAMES))
        lr_model = LogisticRegression(
            regParam=1e-4, tol=1e-5, lowerBoundsOnCoefficients=lower_bounds
        ).fit(training_df)
        return cls(
            lexicon, lr_model.intercept, lr_model.coefficients.toArray().tolist()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        params = HadoopFiles(spark).read_json(path)
        return cls(**params | {"lexicon": Lexicon(**params["lexicon"])})

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file with human-editable terms. Fails if the file already exists."""
        HadoopFiles(spark).write_json(path, asdict(self))

    def score(self, spark: SparkSession) -> Column:
        """Return a column expression that computes each document's toxicity score."""
        weighted_features = F.zip_with(
            _feature_column(spark, self.lexicon),
            F.lit(list(self.slopes)),
            lambda x, coef: x * coef,
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    weighted_features, F.lit(self.intercept), lambda acc, x: acc + x
                )
            )
        )

    def hits(self, docs: DataFrame) -> DataFrame:
        """Explain the scores with one row per hit: ``doc_id``, token index, nearest term, context flags and strength."""
        broadcast_lexicon = CodeBroadcast(docs.sparkSession, self.lexicon)

        def find_batch_hits(texts: pa.Array) -> pa.Array:
            text_indices, hits = _find_hits(
                TokenizedTexts.of(texts), broadcast_lexicon.value
            )
            return to_list_array(
                np.bincount(text_indices, minlength=len(texts)),
                pa.record_batch(hits).to_struct_array(),
            )

        return docs.select(
            "doc_id",
            F.inline(
                map_text_batches(
                    find_batch_hits, f"array<struct<{_HIT_SCHEMA}, strength double>>"
                )
            ),
        )


def _find_hits(tokens: TokenizedTexts, lexicon: Lexicon) -> tuple[np.ndarray, dict]:
    """Return each hit's text index, and the hits as columns. A token is scored by its highest-weighted word."""
    normalised = normalise_words(tokens.vocabulary)
    weights, term_indices, distances = lexicon.look_up(normalised.vocabulary)
    match_indices = np.flatnonzero(weights[normalised.codes])
    match_indices = match_indices[
        np.argsort(-weights[normalised.codes[match_indices]], kind="stable")
    ]
    token_codes, first_indices = np.unique(
        normalised.owners[match_indices], return_index=True
    )
    top_word_by_token = np.full(len(tokens.vocabulary), -1)
    top_word_by_token[token_codes] = normalised.codes[match_indices[first_indices]]

    hit_indices = np.flatnonzero(top_word_by_token[tokens.codes] >= 0)
    word_codes = top_word_by_token[tokens.codes[hit_indices]]
    text_indices = tokens.owners[hit_indices]
    # Pack the text index into the high 32 bits of each position so that no window spans two texts.
    token_offsets = tokens.counts[tokens.owners] - tokens.remaining()
    positions = tokens.owners << 32 | token_offsets
    hit_positions = positions[hit_indices]

    def find_pattern_positions(pattern: str) -> np.ndarray:
        return positions[
            tokens.each(pc.match_substring_regex(tokens.vocabulary, pattern))
        ]

    def find_cue_positions(cues: Sequence[str]) -> np.ndarray:
        return positions[
            (
                normalised.total(
                    normalised.each(pc.is_in(normalised.vocabulary, pa.array(cues)))
                )
                > 0
            )[tokens.codes]
        ]

    last_open_quote = _last(find_pattern_positions(_OPENS_QUOTE), hit_positions)
    close_quotes = find_pattern_positions(_CLOSES_QUOTE)
    in_open_quote = (hit_positions - last_open_quote <= QUOTE_WINDOW) & (
        _last(close_quotes, hit_positions - 1) < last_open_quote
    )
    is_quoted = in_open_quote & (
        _last(close_quotes, hit_positions + QUOTE_WINDOW) >= hit_positions
    )
    span_starts = np.where(is_quoted, last_open_quote, hit_positions)
    is_reported = (
        _last(find_cue_positions(REPORTING_WORDS), span_starts - 1)
        >= span_starts - CUE_WINDOW
    )
    is_addressed = ~is_quoted & (
        _last(find_cue_positions(ADDRESSING_WORDS), hit_positions + CUE_WINDOW)
        >= hit_positions - CUE_WINDOW
    )
    return text_indices, {
        "token": token_offsets[hit_indices].astype(np.int32),
        "word": normalised.vocabulary.take(word_codes),
        "term": pa.array(
            np.array([*lexicon.terms, None], object)[term_indices[word_codes]],
            pa.string(),
        ),
        "distance": distances[word_codes].astype(np.int32),
        "quoted": is_quoted,
        "reported": is_reported,
        "addressed": is_addressed,
        "strength": weights[word_codes]
        * QUOTED_FACTOR**is_quoted
        * REPORTED_FACTOR**is_reported
        * ADDRESSED_FACTOR**is_addressed,
    }


def _last(sorted_markers: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the last marker at or before each position, or a large negative sentinel if there is none."""
    return np.concatenate([[-(2**32)], sorted_markers])[
        np.searchsorted(sorted_markers, positions, side="right")
    ]


def _extract_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    tokens = TokenizedTexts.of(texts)
    text_indices, hits = _find_hits(tokens, lexicon)
    features = np.zeros((len(texts), len(FEATURE_NAMES)))
    texts_with_hits, starts = np.unique(text_indices, return_index=True)
    for text_index, offsets, strengths in zip(
        texts_with_hits,
        *(np.split(hits[name], starts[1:]) for name in ("token", "strength")),
    ):
        prefix_sums = np.concatenate([[0], np.cumsum(strengths)])
        passage_sums = (
            prefix_sums[np.searchsorted(offsets, offsets + PASSAGE_WINDOW)]
            - prefix_sums[:-1]
        )
        density = prefix_sums[-1] / (tokens.counts[text_index] + DENSITY_PADDING)
        second_strongest = np.partition(strengths, -2)[-2] if len(strengths) > 1 else 0
        features[text_index] = (
            np.log1p(prefix_sums[-1]),
            np.sqrt(density),
            np.log1p(passage_sums.max()),
            second_strongest,
        )
    return features


def _feature_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    broadcast_lexicon = CodeBroadcast(spark, lexicon)

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            np.full(len(texts), len(FEATURE_NAMES)),
            _extract_features(texts, broadcast_lexicon.value).ravel(),
        )

    return map_text_batches(featurize_batch, "array<double>")
