"""End-to-end tests that each corpus pipeline stage takes effect and drops only the intended rows."""

import pandas as pd
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tabwright.llm.__main__ import QUERIES, main
from tabwright.sources.tables import create_small_dataframe
from tests.helpers import to_pandas
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words, random_sentence

QUESTION = random_sentence("question", 20)


@pytest.fixture
def run(spark, folder, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "new_work_folder", lambda *_: str(folder / "work")
    )

    def run_pipeline(docs, labels, benchmark_items):
        docs.write.parquet(str(folder / "documents.parquet"))
        create_small_dataframe(
            spark, labels, "doc_id bigint, quality int"
        ).write.parquet(str(folder / "labels.parquet"))
        create_small_dataframe(
            spark, benchmark_items, "item_id bigint, text string"
        ).write.parquet(str(folder / "benchmark.parquet"))
        result = to_pandas(corpus_pipeline.run(spark, str(folder)))
        intermediate_outputs = [
            pd.read_parquet(folder / "work" / name)
            for name, _ in corpus_pipeline.STAGES[:-1]
        ]
        assert all(
            list(output.columns) == docs.columns for output in intermediate_outputs
        )
        assert list(result.columns) == [*docs.columns, "shard", "slot"]
        return *intermediate_outputs, result

    return run_pipeline


def test_each_stage_removes_expected_documents(spark, run):
    clean = {doc_id: random_sentence(doc_id, 80) for doc_id in range(90)}
    low_quality = {
        doc_id: " | ".join(random_words(doc_id, 80)) for doc_id in range(100, 120)
    }
    duplicates = {200: clean[1], 201: f"{clean[2]} postscript"}
    contaminated = {300: f"{random_sentence(300, 80)} {QUESTION}"}
    texts_by_id = clean | low_quality | duplicates | contaminated
    rows = [
        *texts_by_id.items(),
        (0, clean[0]),
        (None, random_sentence("no id", 80)),
        *enumerate(EDGE_CASE_TEXTS, 400),
    ]
    sources = [("a", "b", None)[i % 3] for i in range(len(rows))]
    docs = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows], sources
    )
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in [*range(40), *range(100, 110)]
    ]

    *filtered, mixed, sharded = run(docs, labels, [(1, QUESTION)])

    remaining_ids = [set(output.doc_id) & set(texts_by_id) for output in filtered]
    assert remaining_ids == [
        set(clean | duplicates | contaminated),
        set(clean | contaminated),
        set(clean),
    ]
    words_by_source = (
        mixed.text.str.split().str.len().groupby(mixed.source.fillna("none")).sum()
    )
    assert (words_by_source / words_by_source.sum()).tolist() == pytest.approx(
        [1 / 6, 2 / 6, 3 / 6], abs=0.02
    )
    assert sorted(sharded.text) == sorted(mixed.text)
    assert not sharded.duplicated(["shard", "slot"]).any()


def test_empty_input_produces_empty_outputs(spark, run):
    assert all(output.empty for output in run(documents(spark, []), [], []))


def test_failed_run_resumes_after_last_completed_stage(
    spark, small, typical, folder, monkeypatch
):
    calls, work_dir = [], str(folder / "work")

    def filter_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.where("doc_id % 2 = 0")

    def fails_once(spark, docs, sf_dir):
        calls.append("fails_once")
        return (
            docs.where("assert_true(doc_id < 0, 'cut short') IS NULL")
            if len(calls) == 2
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("fails_once", fails_once)],
    )
    with pytest.raises(PySparkException, match="cut short"):
        corpus_pipeline.run(spark, small, work_dir)
    expected = sorted(
        pd.read_parquet(f"{small}/documents.parquet").query("doc_id % 2 == 0").doc_id
    )
    for _ in range(2):
        assert (
            sorted(to_pandas(corpus_pipeline.run(spark, small, work_dir)).doc_id)
            == expected
        )
    assert calls == ["even", "fails_once", "fails_once"]
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, typical, work_dir)


def test_cli_runs_query(spark, small, folder):
    assert len(QUERIES) == 9
    main(["quality_rule_ledger", small, str(folder / "out")])
    assert len(pd.read_parquet(folder / "out")) == len(
        pd.read_parquet(f"{small}/documents.parquet")
    )
