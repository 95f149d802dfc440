"""Exact Jaccard similarity self-join on word shingles, using a size-aware heavy-light join.

Two sets that meet the threshold share at least two shingles in their *prefixes* (the rarest
shingles of each set). Such pairs are found with the overlap join of Deng, Tao and Li (SIGMOD 2018):

* A set with a short prefix is *small*. It enumerates the two-shingle subsets of its prefix and is
  paired only with the small sets that share one of them.
* Any other set is *large*. It probes the inverted lists of its prefix, which contain both small and
  large sets, and counts the matches with each set.
* The size boundary between the two is increased for as long as the measured cost decreases.

A *signature* is a subset or a single shingle, and a *block* is the group of sets sharing a signature.
Candidate pairs from each block pass length, position and bitmap filters before exact verification.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.components import connected_components, relabel_components
from tabwright.llm.shingle_sets import BITMAP_COLUMNS, BLOCK_BYTES, build_shingle_sets
from tabwright.llm.shuffles import HotKeys, salted_join, checkpoint_and_clean_shuffles

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8

SUBSET_SIZE = 2
# Shuffling and sorting one posting costs about as much as comparing this many pairs within a block.
POSTING_COST = 64
# Approximate maximum number of sets on each side of a tile when a block is split for comparison.
TILE_SETS = 256
# Resample leaders while each round reduces the remaining pairs to at most this fraction.
RESAMPLE_THRESHOLD = 0.75

_SET_METADATA_COLUMNS = ("set_id", "component", "size", "reach")


class JaccardJoin:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words forms a single shingle. Null texts and texts without words have no shingles and are never
    linked; rows with a null ``doc_id`` are not linked either. Rows that share an id are treated as one
    document with the links of all their texts. Identical sets are deduplicated before the join and keyed
    by their smallest id. Texts are never truncated, other columns are ignored, and empty input gives
    empty output.

    Args:
        threshold: Minimum similarity, in (0.5, 1]. Compared exactly, using its decimal value as written.
        boundary: Maximum prefix length of a small set. Chosen by cost if omitted. Does not affect results.
        block_bytes: Bytes of text that a task processes per batch when counting shingles.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        threshold: float = SIMILARITY_THRESHOLD,
        *,
        boundary: int | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        if width < 1 or not 0.5 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0.5 and at most 1."
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._documents = build_shingle_sets(docs, width, self._threshold, block_bytes)

        linkable_docs = self._documents.filter(F.col("fingerprint").isNotNull())
        doc_fingerprints = linkable_docs.select("fingerprint", "doc_id").distinct()
        set_ids = doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("set_id")
        )
        self._members = checkpoint_and_clean_shuffles(
            salted_join(doc_fingerprints, set_ids, "fingerprint", spread_by="doc_id")
        )
        representatives = self._members.filter(F.col("doc_id") == F.col("set_id"))
        distinct_sets = linkable_docs.dropDuplicates(["fingerprint", "doc_id"]).join(
            representatives, ["fingerprint", "doc_id"]
        )
        derived_cols = {
            "n_shared": F.size("shared"),
            "prefix": self._prefix(),
            "component": F.col("set_id"),
        }
        self._sets = checkpoint_and_clean_shuffles(
            distinct_sets.drop("fingerprint", "doc_id").withColumns(derived_cols)
        )
        self.boundary = self._cheapest_boundary() if boundary is None else boundary

    def members(self) -> DataFrame:
        """Map each linkable ``doc_id`` to its ``set_id``, the smallest id with an identical shingle set."""
        return self._members.select("doc_id", "set_id")

    def links(self) -> DataFrame:
        """Return all links between distinct sets: ``left_id`` < ``right_id``, ``intersection`` and ``union``.

        The output is quadratic in the size of a near-duplicate cluster. ``components`` does not need every link.
        """
        postings = _build_postings(self._sets, self.boundary)
        links = self._verified(
            self._candidates(
                postings,
                checkpoint_and_clean_shuffles(
                    _find_unresolved_blocks(postings, F.col("set_id"))
                ),
            )
        )
        id_cols = [
            F.col("right_id").alias("left_id"),
            F.col("left_id").alias("right_id"),
        ]
        return links.select(*id_cols, "intersection", "union")

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other documents linked to it, for each input row.

        Exact duplicates are counted without generating their pairs. For an id with several distinct
        texts, the counts of its sets are summed.
        """
        members = self.members().distinct()
        member_counts = checkpoint_and_clean_shuffles(
            members.groupBy("set_id").agg(F.count("*").alias("copies"))
        )
        links = checkpoint_and_clean_shuffles(
            self.links().select("left_id", "right_id").toDF("set_id", "other_id")
        )
        symmetric_links = links.union(links.select("other_id", "set_id"))
        neighbours = salted_join(
            symmetric_links,
            member_counts.toDF("other_id", "copies"),
            "other_id",
            spread_by="set_id",
        )
        set_totals = (
            neighbours.select(*member_counts.columns)
            .union(member_counts)
            .groupBy("set_id")
            .agg(F.sum("copies").alias("reached"))
        )
        by_document = salted_join(
            members, set_totals, "set_id", spread_by="doc_id"
        ).groupBy("doc_id")
        counts = by_document.agg(F.sum(F.col("reached") - 1).alias("n_links"))
        return (
            self._documents.select("doc_id")
            .join(counts, "doc_id", "left")
            .na.fill({"n_links": 0})
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) for each input row.

        Sets in the same connected component need no comparison. Each set is therefore first compared
        with one leader from its blocks, which merges a near-duplicate cluster of any size in linear time.
        The remaining cross-component pairs in each block are compared exhaustively, so no link between
        components is missed.
        """
        labels = connected_components(self.members())
        prev_num_pairs = float("inf")
        for iteration in count():
            postings = _build_postings(self._labelled(labels), self.boundary)
            # The first round picks leaders by typicality and breaks ties by hash. Later rounds use only the hash.
            jitter = F.xxhash64("set_id", F.lit(iteration)) / 2.0**80
            leader_score = jitter if iteration else jitter + F.col("typicality")
            blocks = checkpoint_and_clean_shuffles(
                _find_unresolved_blocks(postings, leader_score)
            )
            num_postings, num_pairs = blocks.agg(
                F.sum("sets"), F.sum(F.col("outsiders") * 1.0 * F.col("sets"))
            ).first()
            if not num_pairs:
                break
            is_full_join_cheap = (
                iteration > 0 and num_pairs <= POSTING_COST * num_postings
            )
            if is_full_join_cheap or (
                iteration > 1 and num_pairs > RESAMPLE_THRESHOLD * prev_num_pairs
            ):
                labels = self._merged(labels, self._candidates(postings, blocks))
                break
            labels = self._merged(labels, self._leader_candidates(postings, blocks))
            prev_num_pairs = num_pairs

        labelled_docs = self._documents.join(
            labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        return labelled_docs.select(
            "doc_id", F.col("size").alias("n_shingles"), component_id
        )

    def _prefix(self) -> Column:
        """Return enough of the rarest shared shingles that linked sets' prefixes overlap by ``SUBSET_SIZE``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = F.expr(
            f"(size * {numerator} + {denominator - 1}) div {denominator}"
        )
        return F.slice(
            "shared", 1, (F.size("shared") - min_overlap + SUBSET_SIZE).cast("int")
        )

    def _labelled(self, labels: DataFrame) -> DataFrame:
        pruned_sets = self._sets.drop("shared", "component")
        return checkpoint_and_clean_shuffles(
            pruned_sets.join(labels.withColumnRenamed("node", "set_id"), "set_id")
        )

    def cost(self, boundary: int) -> float:
        """Estimate the join cost for ``boundary``, in comparisons, from its postings and within-block pairs."""
        by_block = _build_postings(self._sets, boundary).groupBy("signature")
        blocks = by_block.agg(
            F.count("*").cast("double").alias("sets"),
            F.count_if("probes").alias("probing"),
        )
        return (
            blocks.agg(
                F.sum(F.col("sets") * (POSTING_COST + F.col("probing")))
            ).first()[0]
            or 0.0
        )

    def _cheapest_boundary(self) -> int:
        boundary = SUBSET_SIZE
        cost = self.cost(SUBSET_SIZE)
        while (next_cost := self.cost(2 * boundary)) < cost:
            boundary, cost = 2 * boundary, next_cost
        return boundary

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for two sets whose sizes sum to ``total_size``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap.cast("bigint") * (numerator + denominator) >= total_size * numerator
        )

    def _within_reach(self, left: str, right: str) -> Column:
        """Check that two postings of a block are in different components and pass the length and position filters.

        ``left`` and ``right`` are the names of the struct columns that hold the postings.
        """
        left_col, right_col = F.col(left), F.col(right)
        is_cross_component = left_col["component"] != right_col["component"]
        return is_cross_component & self._suffices(
            F.least(left_col["reach"], right_col["reach"]),
            left_col["size"] + right_col["size"],
        )

    def _bitmaps_allow(self, left: str, right: str) -> Column:
        left_col, right_col = F.col(left), F.col(right)
        hamming_distance = sum(
            F.bit_count(left_col[name].bitwiseXOR(right_col[name]))
            for name in BITMAP_COLUMNS
        )
        return self._suffices(
            left_col["n_shared"] + right_col["n_shared"] - hamming_distance,
            2 * (left_col["size"] + right_col["size"]),
        )

    def _leader_candidates(self, postings: DataFrame, blocks: DataFrame) -> DataFrame:
        """Pair each set with the eligible leader that has the most matches across its blocks."""
        with_leaders = salted_join(
            postings,
            blocks.select("signature", "leader"),
            "signature",
            spread_by="set_id",
        )
        eligible_pairs = with_leaders.withColumn(
            "own", F.struct(*_SET_METADATA_COLUMNS)
        ).filter(self._within_reach("own", "leader"))
        match_counts = _count_pair_matches(eligible_pairs, "own", "leader")
        best_leader = F.max_by(
            F.struct("right_id", "right_component"), F.struct("matches", "right_id")
        )
        return (
            match_counts.groupBy("left_id", "left_component")
            .agg(best_leader.alias("best"))
            .select("*", "best.*")
            .drop("best")
        )

    def _candidates(self, postings: DataFrame, blocks: DataFrame) -> DataFrame:
        """Return all cross-component pairs that pass the filters and share at least two prefix shingles.

        Every such pair includes a set outside the block's largest component, so only those sets are
        joined with the whole block. Large blocks are split into a grid of tiles to spread them across tasks.
        """
        block_postings = checkpoint_and_clean_shuffles(
            salted_join(
                postings, blocks.drop("leader"), "signature", spread_by="set_id"
            )
        )

        def assign_tile(count_col: str) -> Column:
            return F.pmod(F.xxhash64("set_id"), F.ceil(F.col(count_col) / TILE_SETS))

        def explode_tiles(count_col: str) -> Column:
            return F.explode(
                F.sequence(F.lit(0), F.ceil(F.col(count_col) / TILE_SETS) - 1)
            )

        is_outside_largest = F.col("component") != F.col("largest")
        set_metadata = F.struct(
            *_SET_METADATA_COLUMNS, "n_shared", "probes", *BITMAP_COLUMNS
        )
        outside_postings = block_postings.filter(is_outside_largest).select(
            "signature",
            assign_tile("outsiders").alias("row"),
            explode_tiles("sets").alias("column"),
            set_metadata.alias("own"),
        )
        all_postings = block_postings.select(
            "signature",
            explode_tiles("outsiders").alias("row"),
            assign_tile("sets").alias("column"),
            set_metadata.alias("other"),
            "matches",
            is_outside_largest.alias("outside"),
        )
        is_canonical_pair = ~F.col("outside") | (
            F.col("own.set_id") < F.col("other.set_id")
        )
        is_probed_pair = is_canonical_pair & (
            F.col("own.probes") | F.col("other.probes")
        )
        is_candidate = (
            is_probed_pair
            & self._within_reach("own", "other")
            & self._bitmaps_allow("own", "other")
        )
        pairs = outside_postings.join(
            all_postings, ["signature", "row", "column"]
        ).filter(is_candidate)
        # A pair's sides can swap between blocks, so order them consistently before summing its matches.
        endpoints = [
            F.struct(f"{side}.set_id", f"{side}.component") for side in ("own", "other")
        ]
        match_counts = _count_pair_matches(
            pairs.withColumns(
                {"higher": F.greatest(*endpoints), "lower": F.least(*endpoints)}
            ),
            "higher",
            "lower",
        )
        return match_counts.filter(F.col("matches") >= SUBSET_SIZE).drop("matches")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the similarity threshold. Hot set ids are spread across tasks to avoid skew."""
        joined_pairs = pairs = checkpoint_and_clean_shuffles(pairs)
        for side, other_side in (("left", "right"), ("right", "left")):
            sets = self._sets.select("set_id", "size", "shared").toDF(
                f"{side}_id", f"{side}_size", side
            )
            joined_pairs = HotKeys(pairs, f"{side}_id").join(
                joined_pairs, sets, spread_by=f"{other_side}_id"
            )

        overlap = F.size(F.array_intersect("left", "right")).cast("bigint")
        total_size = F.col("left_size") + F.col("right_size")
        similar_pairs = joined_pairs.filter(self._suffices(overlap, total_size))
        return similar_pairs.select(
            *pairs.columns,
            overlap.alias("intersection"),
            (total_size - overlap).alias("union"),
        )

    def _merged(self, labels: DataFrame, candidates: DataFrame) -> DataFrame:
        """Verify the candidates, merge the components they link, and return the updated labels."""
        links = checkpoint_and_clean_shuffles(
            self._verified(candidates)
            .select("left_component", "right_component")
            .distinct()
        )
        return (
            labels
            if links.isEmpty()
            else checkpoint_and_clean_shuffles(
                relabel_components(labels, connected_components(links))
            )
        )


def _build_postings(sets: DataFrame, boundary: int) -> DataFrame:
    """Build the inverted index, with one row per set and signature.

    ``matches`` is the number of common shingles implied by sharing the signature. ``probes`` is true
    if the set searches the block for candidates, and false if it is only indexed there. ``reach`` is the
    maximum possible overlap for a pair whose first two common shingles include those of the signature.
    """
    is_small = F.size("prefix") <= boundary
    shingles = sets.select("*", F.posexplode("prefix").alias("place", "shingle"))
    # The appended null produces the single-shingle signature, i.e. the shingle's own inverted list.
    preceding_shingles = F.array_append(
        F.slice("prefix", 1, F.when(is_small, F.col("place")).otherwise(0)), F.lit(None)
    )
    is_subset = F.col("earlier").isNotNull()
    max_overlap = F.least(
        F.col("n_shared"), F.col("n_shared") - F.col("place") + SUBSET_SIZE - 1
    )
    return shingles.withColumn("earlier", F.explode(preceding_shingles)).select(
        F.xxhash64("shingle", "earlier").alias("signature"),
        F.when(is_subset, SUBSET_SIZE).otherwise(1).alias("matches"),
        (is_subset | ~is_small).alias("probes"),
        max_overlap.alias("reach"),
        *["set_id", "component", "size", "n_shared", "typicality", *BITMAP_COLUMNS],
    )


def _count_pair_matches(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Sum the shingle matches of each pair of sets across their shared blocks."""
    nested_cols = [
        f"{side}.{name}" for side in (left, right) for name in ("set_id", "component")
    ]
    key_cols = ["left_id", "left_component", "right_id", "right_component"]
    return (
        pairs.select(*nested_cols, "matches")
        .toDF(*key_cols, "matches")
        .groupBy(*key_cols)
        .agg(F.sum("matches").alias("matches"))
    )


def _find_unresolved_blocks(postings: DataFrame, leader_score: Column) -> DataFrame:
    """Return the blocks that span multiple components and contain a probing set.

    Each block has its set count (``sets``), its ``largest`` component, the number of sets outside
    that component (``outsiders``), and its highest-scoring probing set (``leader``).
    """
    leader_cols = [
        F.max_by(name, "merit").alias(name) for name in _SET_METADATA_COLUMNS
    ]
    scored_postings = postings.withColumn(
        "merit", F.when(F.col("probes"), leader_score)
    )
    by_component = scored_postings.groupBy(
        "signature", F.col("component").alias("part")
    )
    component_stats = by_component.agg(
        F.count("*").alias("sets"), F.max("merit").alias("merit"), *leader_cols
    )
    blocks = component_stats.groupBy("signature").agg(
        F.sum("sets").alias("sets"),
        F.max_by("part", "sets").alias("largest"),
        (F.sum("sets") - F.max("sets")).alias("outsiders"),
        F.struct(*leader_cols).alias("leader"),
    )
    return blocks.filter((F.col("outsiders") > 0) & F.col("leader.set_id").isNotNull())


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving the input columns.

    Documents without words are never linked, so they are all kept. Rows with a null id are
    deduplicated by exact text.
    """
    components = JaccardJoin(docs, width, threshold).components()
    duplicates = components.filter(F.col("component_id") != F.col("doc_id"))
    duplicate_keys = duplicates.select(
        F.struct("doc_id", F.lit("").alias("content")).alias("document")
    )
    content_hash = (
        F.when(F.col("doc_id").isNull(), F.sha2("text", 256))
        .otherwise("")
        .alias("content")
    )
    doc_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), content_hash
    ).alias("document")
    unique_docs = docs.select(doc_key, F.struct("*").alias("row")).dropDuplicates(
        ["document"]
    )
    return unique_docs.join(duplicate_keys, "document", "left_anti").select("row.*")
