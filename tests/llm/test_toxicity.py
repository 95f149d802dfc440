"""Tests for fuzzy matching against edit distance, and for toxicity score context and accuracy. Insults are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest

from tabwright.llm import fuzzy_trie
from tabwright.llm.fuzzy_trie import NO_TERM, FuzzyTrie
from tabwright.llm.lexicon import Lexicon
from tabwright.llm.queries import toxicity_scores
from tabwright.llm.toxicity import ToxicityModel
from tabwright.sources.tables import create_small_dataframe
from tests.helpers import collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_sentence

HANDCRAFTED_MODEL = ToxicityModel(
    Lexicon({"dolt": 0.99, "nincompoop": 0.99}, evidence={}, prior=1e-4)
)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def scores(spark, model, texts):
    return [
        score
        for (score,) in collect_tuples(
            documents(spark, texts).coalesce(1).select(model.score(spark))
        )
    ]


def make_labels(spark, values):
    return create_small_dataframe(
        spark, list(enumerate(values)), "doc_id bigint, toxic int"
    )


@pytest.mark.parametrize("seed", range(5))
def test_fuzzy_trie_finds_nearest_term_within_max_edits(monkeypatch, seed):
    monkeypatch.setattr(fuzzy_trie, "MOST_TRANSITIONS", 100 * seed)
    rng = random.Random(seed)
    terms = list(
        {
            "".join(rng.choices("ab😀", k=rng.randint(1, 7))): None
            for _ in range(4 * seed)
        }
    )
    max_edits = [rng.randint(0, 2) for _ in terms]
    trie = FuzzyTrie(terms, max_edits)
    for length in range(7):
        words = ["".join(letters) for letters in product("ab😀x", repeat=length)][::3]
        candidates = [
            [(edit_distance(word, term), i) for i, term in enumerate(terms)]
            for word in words
        ]
        expected = [
            min(
                (pair for pair in pairs if pair[0] <= max_edits[pair[1]]),
                default=(0, NO_TERM),
            )
            for pairs in candidates
        ]
        term_indices, distances = trie.nearest(pa.array(words))
        assert list(zip(distances, term_indices)) == expected


def test_hits_include_misspelled_and_masked_terms(spark):
    docs_df = documents(
        spark, ["What a D0LT! Such a n*ncompop, truly,dolt; doubt it", None]
    )
    assert collect_tuples(
        HANDCRAFTED_MODEL.hits(docs_df).select(
            "doc_id", "token", "word", "term", "distance"
        )
    ) == [
        (0, 2, "d0lt", "dolt", 1),
        (0, 5, "n*ncompop", "nincompoop", 2),
        (0, 6, "dolt", "dolt", 0),
    ]


def test_context_distinguishes_quotation_from_abuse(spark):
    texts_by_toxicity = [
        "a calm remark",
        'The witness said: "you are a dolt", and left.',
        "On the wall: « dolt » in red.",
        "They called someone a dolt.",
        "What a dolt.",
        "You are a dolt.",
    ]
    actual = scores(spark, HANDCRAFTED_MODEL, texts_by_toxicity)
    assert actual == sorted(set(actual))
    assert [score >= 0.5 for score in actual] == [False] * 4 + [True] * 2
    unquoted_texts = [
        '"Open only, what a dolt',
        '"Closed" before a dolt and "another"',
        'ends with "you',
        'dolt" starts',
    ]
    assert scores(spark, HANDCRAFTED_MODEL, unquoted_texts) == [
        actual[4],
        actual[4],
        actual[0],
        actual[4],
    ]


def test_edge_case_texts_score_lowest_and_long_text_is_not_truncated(spark):
    *edge_case_scores, long_text_score = scores(
        spark,
        HANDCRAFTED_MODEL,
        [*EDGE_CASE_TEXTS, f"{random_sentence(0, 400_000)} dolt"],
    )
    assert len(set(edge_case_scores)) == 1
    assert edge_case_scores[0] < 0.5 < long_text_score


def test_learned_lexicon_matches_misspellings_but_not_similar_benign_words(
    spark, folder
):
    pairs = [("blockhead", "dullard"), ("mallard", "pond"), ("dollard", "shop")] * 80
    texts = [
        f"{first} {random_sentence(i, 20)} {second} {random_sentence(f'{i}b', 20)}"
        for i, (first, second) in enumerate(pairs)
    ]
    labels_df = make_labels(spark, [int(i % 3 == 0) for i in range(240)])
    ToxicityModel.fit(documents(spark, texts), labels_df).save(
        spark, str(folder / "model.json")
    )
    model = ToxicityModel.load(spark, str(folder / "model.json"))
    assert set(model.lexicon.terms) == {"dullard", "blockhead"}
    unseen_texts = [
        f"{random_sentence('new', 40)} {suffix}"
        for suffix in ("blokhead dulard bl0ckhead", "dollard dollard dollard", "")
    ]
    assert [score >= 0.5 for score in scores(spark, model, unseen_texts)] == [
        True,
        False,
        False,
    ]


def test_empty_training_set_uses_only_seed_terms(spark):
    model = ToxicityModel.fit(
        documents(spark, []), make_labels(spark, []), seeds=["Dolt"]
    )
    assert [
        score >= 0.5 for score in scores(spark, model, ["a dolt", "a cat", None])
    ] == [True, False, False]
    assert scores(spark, model, []) == []


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(spark):
    texts = [
        f"{random_sentence(i, 20)} {'dullard' * (i % 8 == 0)} {random_sentence(-i, 20)}"
        for i in range(200)
    ]
    near_duplicates = [
        f"{random_sentence(i, 3)} the marmalade of a dullard" for i in range(40)
    ]
    labels_df = make_labels(
        spark, [int("dullard" in text) for text in texts + near_duplicates]
    )
    assert list(
        ToxicityModel.fit(
            documents(spark, texts + near_duplicates), labels_df
        ).lexicon.terms
    ) == ["dullard"]
