"""Tests for weighted source mixing: per-source targets, budget limits and edge cases."""

import random

import pytest

from tabwright.llm.mixing import WeightedSourceMix, cyclic_weights
from tabwright.llm.queries import source_mix
from tabwright.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, to_pandas, query_pandas, collect_tuples
from tests.llm.corpora import documents, random_sentence

# Sorted by code point. Small sources with high weights are exhausted before reaching their share.
SOURCE_SIZES = {"": 20, "B": 200, "a": 2, "é": 40, "～": 18, "😀": 60, None: 30}


def reference_water_filling(sizes, weights):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        level = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if weights[source] * level > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: weights[source] * level for source in uncapped}
        capped |= newly_capped


def test_edge_case_rows_and_weights_when_budget_exceeds_capacity(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, "d", "zero"),
        (4, "e", "unlisted"),
    ]
    ids, texts, sources = zip(*rows, (5, random_sentence(0, 100_000), "x"))
    weights = create_small_dataframe(
        spark,
        [("x", 1.0), ("zero", 0.0), ("absent", 5.0)],
        "source string, weight double",
    )
    report = WeightedSourceMix(
        documents(spark, texts, ids, sources), weights, budget=10**6, most_passes=2
    ).report()
    expected = [(1, 4), (1, 4), (None, 2), (2, 0), (3, 0), (4, 0), (5, 200_000)]
    assert_same_rows(collect_tuples(report.select("doc_id", "taken")), expected)
    assert set(collect_tuples(report.select("source_size", "target"))) == {
        (100_005, 200_010.0),
        (1, 0.0),
    }


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    report = WeightedSourceMix(docs, cyclic_weights(docs, (1, 2))).report()
    assert sorted(collect_tuples(report)) == [
        (doc_id, 0, 0, 0.0, 0, 0) for doc_id in range(len(texts))
    ]


def test_each_source_is_within_one_document_of_its_target(spark, typical):
    mix_pdf = to_pandas(source_mix(spark, typical)).merge(
        query_pandas(typical, "SELECT doc_id, source FROM documents")
    )
    by_source = mix_pdf.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), largest=("size", "max")
    )
    assert ((by_source.taken - by_source.target).abs() <= by_source.largest).all()
    assert by_source.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
