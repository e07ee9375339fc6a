"""Tests for text metrics, rule cascade ordering and quality filter results."""

import re
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from curbline.llm import jobs
from curbline.llm.quality import (
    STANDARD_RULES,
    Outcome,
    Rule,
    TextMetrics,
    order_rules_by_efficiency,
    drop_rejected,
    evaluate_quality,
    plan_cascade,
)
from tests.assertions import collect_sorted_rows
from tests.llm import corpus

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeat_starts = [
        i for i in range(len(words) - 2) if trigram_counts[tuple(words[i : i + 3])] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


@given(st.text("ab É#<\n\t\x0b\x1c 😀", max_size=60))
def test_metrics_match_reference_implementation(text):
    metrics = TextMetrics(text.encode())
    assert tuple(
        getattr(metrics, name) for name in METRIC_COLUMNS
    ) == compute_expected_metrics(text)


def test_computes_metrics_for_every_edge_case_row(spark):
    docs_df = corpus.documents(spark, corpus.make_edge_case_rows())
    evaluated_df = evaluate_quality(docs_df, plan_cascade(docs_df), METRIC_COLUMNS)
    expected = [
        (doc_id, *compute_expected_metrics(text))
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    assert collect_sorted_rows(
        evaluated_df.select("doc_id", *METRIC_COLUMNS)
    ) == corpus.sort_rows(expected)


def test_each_rule_rejects_matching_text_and_keeps_clean_text(spark):
    clean_text = corpus.generate_text(0, 100)
    failing_text_by_rule = {
        "too_short": corpus.generate_text(1, 49),
        "repeated_phrases": "buy this now " * 30,
        "repeated_lines": clean_text + "\nmenu" * 3 + "\nhome" * 3,
        "symbols": clean_text.replace(" ", "# "),
        "word_length": " ".join(word * 4 for word in clean_text.split()),
        "shouting": clean_text.upper(),
        "few_letters": " ".join(map(str, range(100, 200))),
    }
    docs_df = corpus.documents(
        spark, [*enumerate(failing_text_by_rule.values()), (50, clean_text), (51, None)]
    )
    reasons = [
        reason
        for _, reason, _ in collect_sorted_rows(
            evaluate_quality(docs_df, STANDARD_RULES)
        )
    ]
    assert reasons == [*failing_text_by_rule, None, "too_short"]

    filtered_df = drop_rejected(docs_df, STANDARD_RULES[::-1])
    assert collect_sorted_rows(filtered_df.select("doc_id", "text")) == [
        (50, clean_text)
    ]
    corpus.assert_extra_columns_intact(filtered_df)


def test_redundant_rule_is_ordered_last():
    # Rules 0 and 1 reject the same 60 documents. Rule 2 rejects a disjoint set of only 10.
    outcomes = [
        Outcome([True, True, False], 60, [120, 60, 60]),
        Outcome([False, False, True], 10, [20, 10, 10]),
        Outcome([False, False, False], 30, [60, 30, 30]),
    ]
    assert order_rules_by_efficiency(outcomes, 3) == [1, 2, 0]


def test_plan_orders_cheap_selective_rule_before_slow_rule(spark):
    rules = [
        Rule("idle", lambda m: False),
        Rule("slow", lambda m: sum(range(200_000)) > 0 and m.n_words % 2 == 0),
        Rule("cheap", lambda m: m.n_words % 3 == 0),
    ]
    docs_df = corpus.documents(
        spark, [(n, corpus.generate_text(n, n)) for n in range(120)]
    )
    assert [rule.name for rule in plan_cascade(docs_df, rules, 60)] == [
        "cheap",
        "slow",
        "idle",
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [
        Rule("empty", lambda m: not m.n_words),
        Rule("long", lambda m: 9 / m.n_words < 1),
    ]
    docs_df = corpus.documents(spark, [(1, ""), (2, "a word")])
    assert collect_sorted_rows(evaluate_quality(docs_df, cascade)) == [
        (1, "empty", False),
        (2, None, True),
    ]


def test_empty_table_preserves_rule_order(spark):
    docs_df = corpus.documents(spark, [])
    assert plan_cascade(docs_df) == list(STANDARD_RULES)
    assert evaluate_quality(docs_df, STANDARD_RULES).count() == 0


def test_filter_results_agree_with_quality_labels(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    label_by_doc_id = dict(zip(labels["doc_id"], labels["quality"]))
    results = jobs.apply_quality_rules(spark, sample_dir).collect()
    assert not any(row.kept and row.base_failed for row in results)
    labeled_rows = [
        row for row in results if row.doc_id in label_by_doc_id and not row.base_failed
    ]
    assert sum(
        row.kept == label_by_doc_id[row.doc_id] for row in labeled_rows
    ) >= 0.98 * len(labeled_rows)
