"""Tests for the heavy-light Jaccard join and its connected components, against a brute-force reference."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tabwright.llm import jaccard_join
from tabwright.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tabwright.llm.queries import near_duplicate_groups
from tabwright.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.helpers import assert_matches_sql, assert_same_rows, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    random_sentence,
    split_words,
)


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        pair
        for pair in pairs
        if pair[2] and pair[2] >= Fraction(str(threshold)) * pair[3]
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def families():
    """Generate texts of varying length with variants above and below the threshold, including chained edits."""
    rng = random.Random(1)
    texts = []
    footer = random_words("footer", 12)
    for length in (3, 6, 12, 20, 23, 40, 70, 120, 400):
        variants = [random_words(length, length)]
        for _ in range(24):
            words = list(rng.choice([variants[0], variants[-1]]))
            for _ in range(rng.randint(0, 1 + length // 40)):
                position = rng.choice([0, len(words), rng.randint(0, len(words))])
                words[position : position + rng.randint(0, 1)] = random_words(
                    rng.random(), rng.randint(0, 1)
                )
            variants.append(words)
        texts += [" ".join(words + footer * (length % 20 == 0)) for words in variants]
    texts += EDGE_CASE_TEXTS * 2 + [texts[0].upper()]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, boundary",
    [(4, 0.85, 0), (2, 0.6, 9), (5, 0.8, 1000)],
    ids=["all large", "mixed", "all small"],
)
def test_links_and_components_match_brute_force_at_any_boundary(
    spark, monkeypatch, width, threshold, boundary
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 4)
    texts = families()
    sets = {doc_id: shingles(text, width) for doc_id, text in enumerate(texts)}
    links = brute_force_similar_pairs(sets, threshold)
    join = JaccardJoin(
        documents(spark, texts), width, threshold, boundary=boundary, block_bytes=20_000
    )

    canonical_ids = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(sets.items())
    }.values()
    assert sorted(collect_tuples(join.links())) == [
        link for link in links if link[0] in canonical_ids and link[1] in canonical_ids
    ]
    component_ids = find_connected_components(sets, links)
    assert sorted(collect_tuples(join.components())) == [
        (doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets
    ]


def test_link_counts_include_exact_duplicates_on_both_sides(spark):
    texts = families()
    links = brute_force_similar_pairs(
        {doc_id: shingles(text, 5) for doc_id, text in enumerate(texts)}, 0.8
    )
    endpoints = [endpoint for link in links for endpoint in link[:2]]
    ids = [*range(len(texts)), endpoints[0], None]
    docs = documents(spark, [*texts, texts[endpoints[0]], texts[endpoints[0]]], ids)
    assert_same_rows(
        collect_tuples(JaccardJoin(docs).link_counts()),
        [(doc_id, endpoints.count(doc_id)) for doc_id in ids],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = random_words(0, 23)
    join = JaccardJoin(
        documents(spark, [" ".join(words[:size]) for size in (23, 20, 19)]), 4, 0.85
    )
    assert sorted(collect_tuples(join.links())) == [(0, 1, 17, 20), (1, 2, 16, 17)]


def test_uses_subset_keys_when_all_shingles_are_frequent(spark):
    rng = random.Random(2)
    texts = [" ".join(map(str, rng.sample(range(40), 10))) for _ in range(3000)]
    join = JaccardJoin(documents(spark, texts), width=1)
    assert join.boundary == 4
    assert join.cost(4) < join.cost(0)


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.delattr(JaccardJoin, "_candidates")
    docs = documents(
        spark, [f"{random_sentence(3, 100)} visitor{i}" for i in range(3000)]
    )
    assert collect_tuples(
        JaccardJoin(docs).components().groupBy("component_id").count()
    ) == [(0, 3000)]


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark):
    long_text = random_sentence(4, 200_000)
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (9, long_text),
        (1, None),
        (2, None),
    ]
    rows += [(None, long_text), (None, long_text), (None, "other")]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        collect_tuples(deduplicated_df.select("doc_id", "text")),
        [rows[i] for i in (1, 4, 5, 6, 8)],
    )


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert collect_tuples(join.components()) == collect_tuples(join.links()) == []


def test_rejects_threshold_reachable_with_one_shared_shingle(spark):
    with pytest.raises(ValueError, match="above 0.5"):
        JaccardJoin(documents(spark, []), threshold=0.5)


def test_near_duplicate_groups_match_reference_sql(spark, typical):
    assert_matches_sql(
        near_duplicate_groups(spark, typical), typical, NEAR_DUPLICATE_GROUPS_SQL
    )
