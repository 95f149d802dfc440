"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tabwright.llm.queries import secret_findings
from tabwright.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    combine_p_values,
    infer_encoding,
)
from tabwright.llm.secret_scan import P_VALUE_THRESHOLDS, SecretScan
from tests.helpers import assert_same_rows, query_tuples, collect_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_sentence

# Maps each kind of secret to (regex, capture group to check, minimum length of that group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def random_token(encoding, length, seed):
    return "".join(random.Random(seed).choices("".join(ENCODINGS[encoding]), k=length))


def p_value(token):
    return combine_p_values(run_randomness_tests(token, infer_encoding(token)))


def reference_pattern_scan(text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        *(serialised_spans.count(kind) for kind in SECRET_PATTERNS),
        sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("length", [20, 64])
def test_random_tokens_have_nearly_uniform_p_values(encoding, length):
    p_values = np.array(
        [
            combine_p_values(
                run_randomness_tests(random_token(encoding, length, seed), encoding)
            )
            for seed in range(2000)
        ]
    )
    assert np.mean(p_values < P_VALUE_THRESHOLDS[0]) < 0.015
    assert np.mean(p_values < 0.1) == pytest.approx(0.1, abs=0.04)
    assert np.mean(p_values >= 0.5) == pytest.approx(0.52, abs=0.06)
    assert infer_encoding(random_token(encoding, 400, 0)) == encoding


@pytest.mark.parametrize(
    "token, test",
    [
        ("a1a1b1a11ab1a1b11a1ab1a1", "uniformity"),
        ("0f1e2d3c4b5a69780f1e2d3c4b5a6978", "runs"),
    ]
    + [
        ("00112233445566778899aabbccddeeff", "serial_correlation"),
        ("uncopyrightablemuffles", "classes"),
    ],
)
def test_each_randomness_test_detects_its_target_pattern(token, test):
    assert run_randomness_tests(token, infer_encoding(token))[test] < 1e-4
    assert p_value(token) < P_VALUE_THRESHOLDS[0]


def test_pattern_matches_use_code_point_offsets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é PassWord\" = 'abc.def' token:12345 api_key=123456",
        "token=token=abcdef secret=a secret: secret=abcdef toKen=abcdef ſecret=abcdef",
        f"xAKIA{'A' * 15} AKIA{'B' * 16} AKIAAKIA{'1' * 24}z {'0' * 23} g{'ab' * 12}",
        f"{random_sentence(0, 100_000)} passwd={'0123456789abcdef' * 2}",
    ]
    texts, ids = [*texts, texts[-2]], [None, *range(len(texts) - 1), 11]
    # None of these tokens passes the randomness tests, so only regex matches are reported.
    expected = [
        (doc_id, *reference_pattern_scan(text), 0) for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(
        collect_tuples(SecretScan(documents(spark, texts, ids)).report()), expected
    )


def test_detects_and_redacts_random_tokens_but_not_ordinary_ones(spark):
    key = random_token("base62", 40, 1)
    texts = [
        f"é {key}.",
        f"https://example.com/some-long/path_to/{key}/index",
        f"token={random_token('hex', 40, 2)} and {key}",
        "donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean 12345678901234567890123",
        "a_long_snake_case_identifier 123e4567-e89b-12d3-a456-426614174000 ------------------------",
        None,
    ]
    docs = documents(spark, texts)
    scan = SecretScan(docs)
    random_spans = sorted(collect_tuples(scan.spans().filter("p_value IS NOT NULL")))
    assert [
        (row[0], row[1], texts[row[0]][row[2] : row[3]]) for row in random_spans
    ] == [
        *[(doc_id, "random_base62", key) for doc_id in range(3)],
        (2, "random_hex", random_token("hex", 40, 2)),
    ]
    redacted_texts = [
        texts[0].replace(key, "*"),
        texts[1].replace(key, "*"),
        "* and *",
        *texts[3:],
    ]
    assert scan.redact(docs).dtypes == docs.dtypes
    assert sorted(
        collect_tuples(scan.redact(docs, "*").select("doc_id", "text"))
    ) == list(enumerate(redacted_texts))


def test_p_value_threshold_rises_only_for_lengths_with_false_positives(spark):
    def make_borderline_tokens(length, count):
        tokens = (random_token("base62", length, seed) for seed in range(10_000, 10**6))
        borderline = (
            token
            for token in tokens
            if infer_encoding(token) == "base62" and 0.001 < p_value(token) < 0.01
        )
        return [next(borderline) for _ in range(count)]

    keys = [
        random_token("base62", length, seed)
        for length in (21, 60)
        for seed in range(100)
    ]
    texts = [
        " ".join(keys),
        " ".join(make_borderline_tokens(21, 150)),
        " ".join(make_borderline_tokens(60, 1) * 500),
    ]
    n_random_by_doc = dict(
        collect_tuples(
            SecretScan(documents(spark, texts)).report().select("doc_id", "n_random")
        )
    )
    assert n_random_by_doc[0] >= 190
    assert (n_random_by_doc[1], n_random_by_doc[2]) == (0, 500)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(SecretScan(documents(spark, [])).report()) == []


def test_randomness_tests_confirm_pattern_matches_and_flag_no_other_documents(
    spark, typical
):
    texts = dict(query_tuples(typical, "SELECT doc_id, text FROM documents"))
    rows = collect_tuples(secret_findings(spark, typical))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, *pattern_summary, spans, n_random in rows:
        pattern_spans = [
            span for span in spans.split(",") if not span.startswith("random_")
        ]
        assert (*pattern_summary, ",".join(pattern_spans)) == reference_pattern_scan(
            texts[doc_id]
        )
        assert any(pattern_spans) or n_random == 0
    assert sum(row[-1] for row in rows) >= 0.9 * sum(row[3] for row in rows) > 0
