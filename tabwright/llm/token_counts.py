"""Exact token counts, stored as a histogram of document lengths.

The corpus is tokenized once. The histogram is small, because n distinct lengths require at least
n * (n - 1) / 2 tokens, and its suffix sums answer all later queries without rescanning the corpus.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.shipping import CodeBroadcast
from tabwright.llm.words import map_text_batches
from tabwright.operators.ordering import with_running_totals
from tabwright.sources.storage import materialize

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE vocabularies stored as rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Match whitespace runs long enough to risk a stack overflow in the tokenizer's regex engine.
_SPACE = r"[^\S\x1c-\x1f]"
_MAX_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE_RUN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{{_MAX_WHITESPACE_RUN},}})(?={_SPACE}|\Z)"
)

TokenCounter = Callable[[str], int]


def _build_tiktoken_counter(content: bytes) -> TokenCounter:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    split_encoding, unsplit_encoding = (
        tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for pattern in (SPLIT_PATTERN, r"(?s).+")
    )

    def count_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_RUN.split(text)
            if len(text) > _MAX_WHITESPACE_RUN
            else [text]
        )
        return sum(
            len((unsplit_encoding if i % 2 else split_encoding).encode_ordinary(part))
            for i, part in enumerate(parts)
        )

    return count_tokens


def _build_huggingface_counter(content: bytes) -> TokenCounter:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _build_sentencepiece_counter(content: bytes) -> TokenCounter:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(model.encode(text))


# Each format imports its library lazily, so only the one in use has to be installed.
_COUNTER_FACTORIES = {
    ".tiktoken": _build_tiktoken_counter,
    ".json": _build_huggingface_counter,
    ".model": _build_sentencepiece_counter,
}


class _LazyTokenizer:
    """Vocabulary file contents to broadcast to executors. Each worker builds the tokenizer once and caches it."""

    def __init__(
        self, factory: Callable[[bytes], TokenCounter], content: bytes
    ) -> None:
        self._build = factory
        self._content = content
        self._count = None

    def lengths(self, texts: pa.Array) -> pa.Array:
        self._count = self._count or self._build(self._content)
        return pa.array(map(self._count, texts.to_pylist()), pa.int64())


def token_count(
    spark: SparkSession, vocabulary_path: str | None = None, text: Column | str = "text"
) -> Column:
    """Count the tokens in the full text, returning 0 for null. Special tokens are encoded as ordinary text.

    Args:
        vocabulary_path: Path on the driver to a ``.tiktoken`` rank file, a ``tokenizers`` ``.json`` file or
            a SentencePiece ``.model`` file. Defaults to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(
        os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY
    )
    factory = _COUNTER_FACTORIES.get(os.path.splitext(path)[1])
    if factory is None:
        raise ValueError(
            f"{path} is none of the known kinds of vocabulary: {', '.join(_COUNTER_FACTORIES)}."
        )
    with open(path, "rb") as file:
        broadcast_tokenizer = CodeBroadcast(spark, _LazyTokenizer(factory, file.read()))
    return map_text_batches(
        lambda texts: broadcast_tokenizer.value.lengths(texts), "bigint", text
    )


class LengthHistogram:
    """Histogram of document lengths in tokens. Every row is counted; null or empty text has length 0.

    Texts are tokenized without truncation, duplicate rows are counted separately, and only the text
    column is read. ``table`` has one row per distinct ``length``, and is empty for an empty corpus:

    * ``documents`` and ``tokens``: counts for documents of exactly this length.
    * ``documents_from`` and ``tokens_from``: counts for documents of at least this length.
    * ``share_up_to``: the fraction of documents of at most this length.
    * ``truncated_tokens``: the tokens remaining if every document is truncated to this length.
    """

    def __init__(self, counts: DataFrame) -> None:
        """Aggregate ``length`` and ``documents`` rows. Lengths may repeat, so histograms can be merged by union."""
        histogram_df = materialize(
            counts.groupBy("length").agg(F.sum("documents").alias("documents"))
        )
        with_tokens_df = histogram_df.withColumn(
            "tokens", F.col("length") * F.col("documents")
        )
        cumulative_df = with_running_totals(
            with_tokens_df, [], [F.col("length").desc()], ["documents", "tokens"]
        )
        longer_doc_count = F.col("documents_so_far") - F.col("documents")
        shorter_doc_tokens = F.col("tokens_total") - F.col("tokens_so_far")
        self.table = cumulative_df.select(
            *with_tokens_df.columns,
            F.col("documents_so_far").alias("documents_from"),
            F.col("tokens_so_far").alias("tokens_from"),
            (
                (F.col("documents_total") - longer_doc_count) / F.col("documents_total")
            ).alias("share_up_to"),
            (shorter_doc_tokens + F.col("length") * F.col("documents_so_far")).alias(
                "truncated_tokens"
            ),
        )

    @classmethod
    def of(cls, docs: DataFrame, vocabulary_path: str | None = None) -> LengthHistogram:
        """Tokenize the documents and build their histogram. Tasks shuffle one count per length, never the tokens."""
        length = token_count(docs.sparkSession, vocabulary_path).alias("length")
        return cls(docs.select(length, F.lit(1).alias("documents")))

    def totals(self) -> DataFrame:
        """Return a single row with the total ``documents`` and ``tokens``."""
        return self.table.agg(
            _max_or_zero("documents_from").alias("documents"),
            _max_or_zero("tokens_from").alias("tokens"),
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the smallest ``length`` covering each ``share`` of documents. An empty corpus yields no rows."""
        exploded_df = self.table.withColumn(
            "share", F.explode(F.lit([float(p) for p in probabilities]))
        )
        return (
            exploded_df.filter(F.col("share_up_to") >= F.col("share"))
            .groupBy("share")
            .agg(F.min("length").alias("length"))
        )

    def truncation(self, limits: Sequence[int]) -> DataFrame:
        """Return ``documents_cut``, ``tokens_lost`` and ``tokens_kept`` per context ``limit``. An empty corpus yields no rows."""
        exploded_df = self.table.withColumn(
            "limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        exceeds_limit = F.col("length") > F.col("limit")
        truncated_doc_count = _max_or_zero(
            F.when(exceeds_limit, F.col("documents_from"))
        )
        tokens_lost = _max_or_zero(
            F.when(exceeds_limit, F.col("tokens_from"))
        ) - truncated_doc_count * F.col("limit")
        tokens_kept = (_max_or_zero("tokens_from") - tokens_lost).alias("tokens_kept")
        return exploded_df.groupBy("limit").agg(
            truncated_doc_count.alias("documents_cut"),
            tokens_lost.alias("tokens_lost"),
            tokens_kept,
        )


def _max_or_zero(suffix_sum: Column | str) -> Column:
    return F.coalesce(F.max(suffix_sum), F.lit(0))
