"""Detect benchmark text in a corpus with a prefix-filtered set similarity join in plain DataFrame operations.

Each benchmark item is split into sliding *windows* of words, and each window is a set of word shingles.

1. Count the benchmark's shingles across the corpus, and sort each window's shingles rarest first.
2. A document span that matches a window must contain one of its first few shingles, the *prefix*.
   Documents are joined on prefix shingles only, so common phrases generate no candidates.
3. A candidate span must lie within the document when aligned on its shingle (length filter), and must
   match enough prefix shingles at that position to still reach the threshold (positional filter).
4. Verify each candidate by comparing its words with the window's, so hash collisions cannot cause a match.

Corpus shingles are prefiltered against a size-bounded broadcast, so only potential matches are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.sieve import apply_bloom_filter
from tabwright.operators.lookup import LookupTable
from tabwright.sources.storage import materialize

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[a-z\x80-\x{10FFFF}A-Z0-9]+"
WINDOW_WORDS = 13
SHINGLE_WORDS = 3
CONTAMINATION_THRESHOLD_PERCENT = 5


def _tokenize() -> Column:
    text = F.coalesce("text", F.lit(""))
    # lower() is faster than translate() but also changes non-ASCII letters, so use it only for pure ASCII text.
    is_ascii = F.length(text) == F.octet_length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _document_key() -> Column:
    """Return a composite key that identifies a document even if its ID is null or shared by different texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _shingle_hash(width: int) -> Column:
    """Hash the ``width`` words starting at index ``place``."""
    return F.xxhash64(
        F.lit(width),
        *[F.get("words", F.col("place") + offset) for offset in range(width)],
    )


class BenchmarkJoin:
    """Finds the document spans that match windows of the benchmark's items (``item_id``, ``text``).

    ASCII letters are lowercased, and ASCII punctuation is treated as whitespace. An item shorter than a
    window forms a single window. Null text has no words, in either input. Duplicate items count once, and
    an item with a null ID counts towards matched words but is not listed. Each row of ``docs`` is evaluated
    on its own full text, even if its ID is null or duplicated. Either input may be empty, and extra
    columns are ignored.

    Args:
        containment: The fraction of a window's shingles that a span of the same length must match at
            the same positions. A value of 1 requires an exact word-for-word match.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        containment: float = 1.0,
        shingle_words: int = SHINGLE_WORDS,
    ) -> None:
        if min(window_words, shingle_words) < 1 or not 0 < containment <= 1:
            raise ValueError(
                "Windows and shingles need a word, and the containment must be above 0 and at most 1."
            )
        self._docs = docs
        self._texts = docs.select(_document_key(), _tokenize().alias("words"))
        self._item_windows = materialize(_item_windows(benchmark, window_words))

        length = F.size("words")
        width = F.least(length, F.lit(shingle_words))
        n_shingles = length - width + 1
        min_matches = F.greatest(
            F.ceil(n_shingles * F.lit(containment).cast("decimal(10, 9)")), F.lit(1)
        ).cast("int")
        sizes = {
            "length": length,
            "width": width,
            "shingles": n_shingles,
            "needed": min_matches,
        }
        self._windows = LookupTable(
            self._item_windows.select("window", "words").distinct().withColumns(sizes),
            ["window"],
        )
        self._widths = sorted(
            row.width
            for row in self._windows.table.select("width").distinct().collect()
        ) or [1]
        self._found = materialize(self._verified(self._candidates(self._prefixes())))

    def occurrences(self) -> DataFrame:
        """Return one row per item and span: ``doc_id``, ``item_id``, and the 0-based word range ``[start, end)``."""
        matches = self._items().attach(self._found)
        return matches.select(
            "document.doc_id", F.explode("item_ids").alias("item_id"), "start", "end"
        ).distinct()

    def report(
        self, threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT
    ) -> DataFrame:
        """Return the word, matched word and matched item counts and a contamination flag for each document row.

        ``items_sha256`` is the digest of the matched item IDs, sorted as strings and joined by commas. A
        document is ``contaminated`` if it has matched words and they make up at least ``threshold_percent``
        of its words.
        """
        windows = self._items().attach(
            self._found.select("document", "window").distinct()
        )
        items_by_doc = windows.select(
            "document", F.explode("item_ids").alias("item_id")
        ).groupBy("document")
        item_ids_df = items_by_doc.agg(
            F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias(
                "item_ids"
            )
        )
        match_stats = materialize(
            self._hits().drop("n_words").join(item_ids_df, "document", "left")
        )

        item_ids = F.coalesce("item_ids", F.array().cast("array<string>"))
        n_words = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
            "bigint"
        )
        word_counts = self._docs.select(_document_key(), n_words.alias("n_words"))
        return (
            word_counts.join(match_stats, "document", "left")
            .na.fill({"n_hit": 0})
            .select(
                "document.doc_id",
                "n_words",
                "n_hit",
                F.size(item_ids).cast("bigint").alias("n_items"),
                F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
                _is_contaminated(threshold_percent).alias("contaminated"),
            )
        )

    def clean_documents(
        self, threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT
    ) -> DataFrame:
        """Return the rows that ``report`` does not flag as contaminated, with their original columns."""
        contaminated = LookupTable(
            self._hits().filter(_is_contaminated(threshold_percent)).drop("n_words"),
            ["document"],
        )
        joined_df = contaminated.attach(
            self._docs.select(_document_key(), F.struct("*").alias("row"))
        )
        return joined_df.filter(F.col("n_hit").isNull()).select("row.*")

    def _items(self) -> LookupTable:
        return LookupTable(
            self._item_windows.groupBy("window").agg(
                F.collect_set("item_id").alias("item_ids")
            ),
            ["window"],
        )

    def _hits(self) -> DataFrame:
        hit_positions = F.array_distinct(
            F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
        )
        return self._found.groupBy("document", "n_words").agg(
            F.size(hit_positions).cast("bigint").alias("n_hit")
        )

    def _document_shingles(self) -> DataFrame:
        # A non-outer explode would make Spark tokenize every text a second time to filter out empty arrays.
        positions = self._texts.select(
            "*", F.posexplode_outer("words").alias("place", "word")
        )
        hashes = [_shingle_hash(width) for width in self._widths]
        shingle = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
        return positions.select("document", "words", "place", shingle.alias("shingle"))

    def _prefixes(self) -> LookupTable:
        """Build an inverted index from each prefix shingle to its windows and its offsets within them."""
        positions = self._windows.table.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.col("shingles") - 1))
        )
        shingle = F.coalesce(
            *[
                F.when(F.col("width") == width, _shingle_hash(width))
                for width in self._widths
            ]
        )
        window_shingles = positions.select(
            "window", "length", "shingles", "needed", "place", shingle.alias("shingle")
        )

        benchmark_counts = window_shingles.groupBy("shingle").agg(
            F.count("*").alias("in_benchmark")
        )
        corpus_shingles = apply_bloom_filter(
            self._document_shingles().select("shingle"), window_shingles, "shingle"
        )
        corpus_counts = corpus_shingles.groupBy("shingle").agg(
            F.count("*").alias("in_corpus")
        )
        frequencies = LookupTable(
            benchmark_counts.join(corpus_counts, "shingle", "left").na.fill(
                {"in_corpus": 0}
            ),
            ["shingle"],
        )

        by_rarity = Window.partitionBy("window").orderBy(
            "in_corpus", "in_benchmark", "shingle", "place"
        )
        ranked = frequencies.attach(window_shingles).withColumn(
            "rank", F.row_number().over(by_rarity)
        )
        prefixes = ranked.filter(F.col("rank") <= _prefix_length())
        entry = F.struct("window", "length", F.col("place").alias("offset"))
        return LookupTable(
            prefixes.groupBy("shingle").agg(F.collect_list(entry).alias("entries")),
            ["shingle"],
        )

    def _candidates(self, prefixes: LookupTable) -> DataFrame:
        """Return the candidate spans that lie within their document, with the number of prefix shingles matched."""
        shingles = self._document_shingles()
        if prefixes.is_small:
            matches = prefixes.attach(shingles, "inner")
        else:
            # Avoid shuffling the full text with every shingle: match first, then join back to the documents.
            prefiltered = materialize(
                apply_bloom_filter(shingles.drop("words"), prefixes.table, "shingle")
            )
            grouped = prefixes.attach(prefiltered, "inner").groupBy("document")
            doc_matches = grouped.agg(
                F.collect_set(F.struct("place", "entries")).alias("matches")
            )
            matches = self._texts.join(materialize(doc_matches), "document").select(
                "document", "words", F.inline("matches")
            )
        start = F.col("place") - F.col("offset")
        aligned = matches.select(
            "document", "words", "place", F.inline("entries")
        ).withColumn("start", start)
        in_bounds = aligned.filter(
            F.col("start").between(0, F.size("words") - F.col("length"))
        )
        span = F.slice("words", F.col("start") + 1, F.col("length")).alias("stretch")
        by_span = in_bounds.groupBy(
            "document", F.size("words").alias("n_words"), "window", "start", span
        )
        return by_span.agg(F.size(F.collect_set("offset")).alias("matched"))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        def matches_at(position: Column) -> Column:
            return F.slice("stretch", position, F.col("width")) == F.slice(
                "words", position, F.col("width")
            )

        can_reach_threshold = F.col("matched") + F.col(
            "shingles"
        ) - _prefix_length() >= F.col("needed")
        meets_threshold = F.size(
            F.filter(F.sequence(F.lit(1), "shingles"), matches_at)
        ) >= F.col("needed")
        matches = self._windows.attach(candidates, "inner").filter(
            can_reach_threshold & meets_threshold
        )
        return matches.select(
            "document",
            "n_words",
            "window",
            "start",
            (F.col("start") + F.col("length")).alias("end"),
        )


def _prefix_length() -> Column:
    """Return the allowed shingle mismatches plus two: one for the prefix filter, one for the positional filter."""
    return F.least(F.col("shingles") - F.col("needed") + 2, F.col("shingles"))


def _is_contaminated(threshold_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= threshold_percent * F.col("n_words").cast("bigint")
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Split each item into sliding windows of ``words``, with a ``window`` hash key shared by identical windows."""
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.select(
        "item_id",
        F.explode(F.transform(starts, lambda pos: F.slice("words", pos, window_words))),
    )
    return windows.toDF("item_id", "words").withColumn(
        "window", F.unhex(F.sha1(F.array_join("words", " ")))
    )
