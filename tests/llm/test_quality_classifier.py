"""Tests for the factorisation machine's formulas and the quality classifier's held-out accuracy."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.llm import factorisation
from tabwright.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from tabwright.llm.labelled import sample_labelled_texts
from tabwright.llm.quality_classifier import QualityClassifier
from tabwright.llm.queries import read_corpus_table, quality_scores, toxicity_scores
from tabwright.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, to_pandas, query_pandas, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words, random_sentence

ROWS = SparseRows(
    np.array([0, 1, 4, 8]), np.array([3, 0, 2, 5, 1, 2, 3, 4]), np.linspace(-1, 2, 8)
)
PARAMETERS = np.random.default_rng(0).normal(size=(4, 6))


def make_labels(spark, values):
    return create_small_dataframe(
        spark, list(enumerate(values)), "doc_id bigint, quality int"
    )


def test_linear_time_margin_matches_pairwise_sum():
    expected = []
    for start, end in zip(ROWS.offsets, ROWS.offsets[1:]):
        terms = [
            value * PARAMETERS[:, feature]
            for feature, value in zip(ROWS.features[start:end], ROWS.values[start:end])
        ]
        expected.append(
            sum(term[0] for term in terms)
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    assert FactorisationMachine(PARAMETERS).margins(ROWS) == pytest.approx(expected)


def test_log_loss_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])

    def log_loss(parameters):
        margins = FactorisationMachine(parameters).margins(ROWS)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    perturbations = 1e-5 * np.eye(PARAMETERS.size).reshape(-1, *PARAMETERS.shape)
    numerical_gradient = [
        (log_loss(PARAMETERS + delta) - log_loss(PARAMETERS - delta)) / 2e-5
        for delta in perturbations
    ]
    assert FactorisationMachine(PARAMETERS).gradient(ROWS, labels)[
        1
    ].ravel() == pytest.approx(numerical_gradient, abs=1e-5)


def test_sharded_training_learns_xor(spark, monkeypatch):
    monkeypatch.setattr(factorisation, "SHARD_VALUES", 400)
    train_rows = [
        (i % 2 ^ i // 2 % 2, [i % 2, 2 + i // 2 % 2, 4], [1.0, 1.0, i / 4000])
        for i in range(400)
    ]
    train_df = create_small_dataframe(
        spark, train_rows, "label int, features array<int>, values array<float>"
    )
    xor_inputs = SparseRows(
        np.arange(0, 9, 2), np.array([0, 2, 1, 2, 0, 3, 1, 3]), np.ones(8)
    )
    assert fit_factorisation_machine(train_df, dimension=5).scores(
        xor_inputs
    ) == pytest.approx([0, 1, 1, 0], abs=0.05)


def test_sampling_caps_examples_and_requires_one_valid_label(spark):
    docs = documents(spark, [f"text {i}" for i in range(300)] + ["text 4", None])
    label_rows = [
        (0, 1),
        (0, 0),
        (1, 9),
        (2, None),
        (None, 1),
        (4, 1),
        (4, 1),
        (300, 1),
        (301, 0),
        (999, 1),
    ]
    edge_case_labels = create_small_dataframe(
        spark, label_rows, "doc_id bigint, quality int"
    )
    assert sorted(
        collect_tuples(sample_labelled_texts(docs, edge_case_labels, "quality"))
    ) == [("", 0), ("text 4", 1)]
    assert (
        sample_labelled_texts(
            docs, make_labels(spark, [1] * 300), "quality", most_examples=20
        ).count()
        == 20
    )


def test_reloaded_classifier_rejects_unseen_low_quality_texts_and_scores_edge_cases(
    spark, folder
):
    texts = [
        (" | " if i % 4 == 0 else " ").join(random_words(i, 20 + i)) for i in range(120)
    ]
    docs = documents(spark, texts)
    labels = [int(i % 4 > 0) for i in range(120)]
    fitted = QualityClassifier.fit(docs, make_labels(spark, labels[:60]))
    fitted.save(spark, str(folder / "model.json"))
    loaded = QualityClassifier.load(spark, str(folder / "model.json"))

    accepted_df = loaded.accepted(docs)
    assert accepted_df.dtypes == docs.dtypes
    assert sorted(to_pandas(accepted_df).doc_id) == np.flatnonzero(labels).tolist()
    low_quality_with_clean_prefix = (
        f"{random_sentence(0, 2000)} {' | '.join(random_words(0, 200_000))}"
    )
    edge_case_docs = documents(spark, [*EDGE_CASE_TEXTS, low_quality_with_clean_prefix])
    fitted_scores, loaded_scores = np.array(
        collect_tuples(
            edge_case_docs.select(
                fitted.score(spark).alias("a"), loaded.score(spark).alias("b")
            )
        )
    ).T
    assert fitted_scores.tolist() == loaded_scores.tolist()
    assert ((fitted_scores >= 0) & (fitted_scores <= 1)).all()
    assert fitted_scores[0] == fitted_scores[1]
    assert fitted_scores[-1] < 0.5


def test_metadata_features_distinguish_identical_texts(spark):
    docs = documents(
        spark,
        [random_sentence(i // 2, 30) for i in range(40)],
        sources=["spam", None] * 20,
    )
    classifier = QualityClassifier.fit(
        docs, make_labels(spark, [0, 1] * 15), metadata=["source"]
    )
    assert sorted(to_pandas(classifier.accepted(docs)).doc_id) == list(range(1, 40, 2))


def test_empty_training_set_rejects_nothing(spark):
    classifier = QualityClassifier.fit(documents(spark, []), make_labels(spark, [1]))
    assert set(
        collect_tuples(
            documents(spark, EDGE_CASE_TEXTS).select(classifier.score(spark))
        )
    ) == {(0.5,)}
    assert classifier.accepted(documents(spark, [])).count() == 0


def test_held_out_accuracy_on_typical_tables(spark, typical):
    scores_pdf = to_pandas(quality_scores(spark, typical))
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        query_pandas(typical, "FROM labels")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.9


@pytest.mark.parametrize(
    "query, label", [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_scores_ignore_held_out_labels_and_non_text_columns(
    spark, small, folder, query, label
):
    baseline_df = query(spark, small)
    is_held_out = F.col("doc_id").isin(
        to_pandas(baseline_df.where("held_out")).doc_id.tolist()
    )
    flipped_label = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    read_corpus_table(spark, small, "labels").withColumn(
        label, flipped_label
    ).write.parquet(str(folder / "labels.parquet"))
    read_corpus_table(spark, small).select("doc_id", "text").repartition(
        3
    ).write.parquet(str(folder / "documents.parquet"))
    assert_same_rows(
        collect_tuples(query(spark, str(folder))), collect_tuples(baseline_df)
    )
