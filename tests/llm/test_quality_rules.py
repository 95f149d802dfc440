"""Tests for text quality metrics and filter policies, against plain Python reference implementations."""

import random
from collections import Counter

from tabwright.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    FilterPolicy,
    RuleResults,
    rule_bitmask,
)
from tabwright.llm.queries import quality_rule_ledger
from tests.helpers import (
    assert_same_rows,
    to_pandas,
    get_physical_plan,
    query_pandas,
    collect_tuples,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_sentence,
    split_words,
)

FAILING_TEXT_BY_RULE = {
    "too_few_words": random_sentence(0, 9),
    "repeated_passages": f"{random_sentence(0, 30)} {random_sentence(0, 5)}",
    "symbol_heavy": " | ".join(random_words(0, 20)),
    "shouting": random_sentence(0, 20).upper(),
    "stuttering": " ".join(f"{word} {word}" for word in random_words(0, 20)),
    "repeated_lines": f"{random_sentence(0, 40)}\nmenu\nmenu\nmenu",
    "odd_word_length": " ".join("abcdefghijklmnop"),
    "few_letter_words": f"{random_sentence(0, 10)} 100 200 300 400 500",
    "digit_heavy": " ".join(f"{word}20240101" for word in random_words(0, 20)),
    "punctuation_heavy": "?!? ".join(random_words(0, 20)),
    "one_word_dominates": " buy ".join(random_words(0, 20)),
    "bullet_list": "\n".join(f"• {random_sentence(line, 6)}" for line in range(5)),
    "teasers": "\n".join(f"{random_sentence(line, 6)}…" for line in range(5)),
    "giant_word": f"{random_sentence(0, 300)} {'x' * 1001}",
}


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_case_and_repetitive_texts(spark, folder):
    rng = random.Random(0)
    fragments = ["a ", "a ", "A ", "é# ", "\n", "\r\n", " \n", "<b>"]
    texts = [
        *EDGE_CASE_TEXTS,
        random_sentence(1, 400_000),
        *("".join(rng.choices(fragments, k=size % 60)) for size in range(300)),
    ]
    ids = [None, 1, *range(1, len(texts) - 1)]
    documents(spark, texts, ids).coalesce(1).write.parquet(
        str(folder / "documents.parquet")
    )
    result = quality_rule_ledger(spark, str(folder))
    rows = collect_tuples(result)
    assert_same_rows(
        [row[:7] for row in rows],
        [(doc_id, *measured(text)) for doc_id, text in zip(ids, texts)],
    )
    assert not any(row[6] and row[7] for row in rows)
    assert "Exchange" not in get_physical_plan(result)


def test_each_rule_sets_its_bit_and_clean_text_sets_none(spark):
    results = RuleResults.of(
        documents(
            spark, [*map(FAILING_TEXT_BY_RULE.get, RULES), random_sentence(0, 50)]
        )
    )
    *failure_masks, clean_mask = (
        mask
        for _, mask in sorted(
            collect_tuples(results.table.select("doc_id", "failures"))
        )
    )
    assert [mask >> bit & 1 for bit, mask in enumerate(failure_masks)] == [1] * len(
        RULES
    )
    assert clean_mask == 0


def test_saved_rule_results_can_evaluate_any_policy(spark, folder):
    results = RuleResults.of(
        documents(spark, [*FAILING_TEXT_BY_RULE.values(), *EDGE_CASE_TEXTS] * 2)
    ).save(str(folder / "ledger"))
    saved_rows = collect_tuples(results.table.select("n_words", "failures"))
    rows = [
        (n_words, {name for name in RULES if mask & rule_bitmask([name])})
        for n_words, mask in saved_rows
    ]

    def get_kept_word_counts(policy, ignored_rule=None):
        effective_failures = [
            (n_words, failed_rules - {ignored_rule}) for n_words, failed_rules in rows
        ]
        return [
            n_words
            for n_words, failed_rules in effective_failures
            if failed_rules.isdisjoint(policy.fatal)
            and len(failed_rules.intersection(policy.minor)) <= policy.tolerated
        ]

    policies = [BASE_POLICY, CURRENT_POLICY, FilterPolicy(9, fatal=list(RULES))]
    expected_yields = [
        (
            policy.version,
            len(get_kept_word_counts(policy)),
            sum(get_kept_word_counts(policy)),
        )
        for policy in policies
    ]
    assert sorted(collect_tuples(results.yields(policies))) == expected_yields
    baseline = get_kept_word_counts(CURRENT_POLICY)
    assert results.verdicts().where("kept").count() == len(baseline)
    expected_ablations = [
        (
            name,
            sum(name in failed_rules for _, failed_rules in rows),
            len(ablated) - len(baseline),
            sum(ablated) - sum(baseline),
        )
        for name in RULES
        for ablated in [get_kept_word_counts(CURRENT_POLICY, name)]
    ]
    assert_same_rows(collect_tuples(results.ablations()), expected_ablations)
    assert_same_rows(
        collect_tuples(
            RuleResults(results.table.drop("failures")).with_current_rules().table
        ),
        collect_tuples(results.table),
    )


def test_empty_input_returns_no_rows(spark):
    results = RuleResults.of(documents(spark, []))
    assert (
        collect_tuples(results.verdicts())
        == collect_tuples(results.ablations())
        == collect_tuples(results.yields())
        == []
    )


def test_current_policy_agrees_with_labels_on_typical_tables(spark, typical):
    labelled_pdf = to_pandas(quality_rule_ledger(spark, typical)).merge(
        query_pandas(typical, "FROM labels")
    )
    assert (
        labelled_pdf.kept[
            (labelled_pdf.quality == 1) & ~labelled_pdf.base_failed
        ].mean()
        > 0.99
    )
    assert labelled_pdf.kept[labelled_pdf.quality == 0].mean() < 0.05
