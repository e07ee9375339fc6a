"""Tests for benchmark overlap detection, checked against a brute-force n-gram search."""

import random
import re
from collections import defaultdict
from unittest import mock

import duckdb
import pytest
from pyspark.sql import functions as F

from curbline.llm import decontamination, jobs
from curbline.llm.decontamination import remove_overlap, drop_contaminated, find_overlap
from curbline.operators.lookup import BROADCAST_LIMIT_SETTING
from curbline.sql_files import read_job_sql
from tests.assertions import assert_same_table, collect_sorted_rows
from tests.llm import corpus


def brute_force_overlaps(rows, items):
    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lowercase_ascii(text))
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - 12, 1)):
                item_ids_by_ngram[words[start : start + 13]].add(item_id)
    results = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if (ngram := words[start : start + length]) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                contaminated,
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return corpus.sort_rows(results)


def compute_overlap_rows(spark, rows, items):
    overlap_df = find_overlap(
        corpus.documents(spark, rows), corpus.make_benchmark_df(spark, items)
    )
    return collect_sorted_rows(overlap_df.drop("spans"))


@pytest.mark.parametrize("broadcast_bytes", [2**26, 4096])
def test_injected_passages_and_edge_case_rows_match_brute_force(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    rng = random.Random(9)
    items = [
        (n, corpus.generate_text(100 + n, n_words))
        for n, n_words in enumerate([1, 3, 12, 13, 14, 40])
    ]
    items += [
        (10, items[5][1]),
        (10, "É a b"),
        (None, "one"),
        (11, None),
        (12, "?!"),
        items[3],
    ]
    rows = corpus.make_edge_case_rows()
    for doc_id in range(100, 220):
        passage = rng.choice(items[:6])[1].split()[
            rng.choice([0, 0, 1]) : rng.choice([13, 20, 40])
        ]
        reformatted = rng.choice([" ", ", ", "_\n"]).join(
            word.title() for word in passage
        )
        prefix = corpus.generate_text(
            doc_id + 500, rng.choice([0, 3, 243, 244, 250, 255, 256, 600])
        )
        rows.append(
            (
                doc_id,
                f"{prefix} {reformatted}" + rng.choice(["", f". {reformatted} end"]),
            )
        )
    assert compute_overlap_rows(spark, rows, items) == brute_force_overlaps(rows, items)


@pytest.mark.parametrize("broadcast_bytes, scans", [(4096, 1), (1024, 3)])
def test_documents_are_scanned_once_per_broadcast_hash_batch(
    spark, configure, broadcast_bytes, scans
):
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    items = [(n, corpus.generate_text(n % 3, 112)) for n in range(6)]
    rows = [
        (n, f"{corpus.generate_text(50 + n, 250)} {corpus.generate_text(n, 40 * n)}")
        for n in range(4)
    ]
    with mock.patch.object(
        decontamination, "_scan", wraps=decontamination._scan
    ) as scan_spy:
        assert compute_overlap_rows(spark, rows, items) == brute_force_overlaps(
            rows, items
        )
    assert scan_spy.call_count == scans


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_window_hash", lambda words: F.xxhash64(words) % 2
    )
    monkeypatch.setattr(decontamination, "_HEAD_SLOTS", 2)
    items = [(1, corpus.generate_text(1, 30)), (2, "two words")]
    rows = [
        (1, corpus.generate_text(1, 15)),
        (2, corpus.generate_text(2, 300)),
        (3, "words two words two"),
    ]
    assert compute_overlap_rows(spark, rows, items) == [
        (1, 15, 15, True, ["1"]),
        (2, 300, 0, False, []),
        (3, 4, 2, True, ["2"]),
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(
            read_job_sql(jobs.find_benchmark_overlap)
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(jobs.find_benchmark_overlap(spark, sample_dir), expected)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    passage = corpus.generate_text(1, 13)
    rows = [(n, f"{corpus.generate_text(n, n - 13)} {passage}") for n in (260, 261)] + [
        (1, None),
        (2, ""),
    ]
    cleaned_df = drop_contaminated(
        corpus.documents(spark, rows), corpus.make_benchmark_df(spark, [(1, passage)])
    )
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == corpus.sort_rows(
        rows[1:]
    )
    corpus.assert_extra_columns_intact(cleaned_df)


def test_remove_overlap_preserves_surrounding_text(spark):
    rows = [
        (1, "  Ask: What IS two\nplus two? Oh, fine."),
        (2, "what is two plus two"),
        (3, None),
    ]
    benchmark_df = corpus.make_benchmark_df(spark, [(1, "What is two plus two?")])
    cleaned_df = remove_overlap(corpus.documents(spark, rows), benchmark_df)
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (1, "  Ask: Oh, fine."),
        (2, ""),
        (3, None),
    ]
    corpus.assert_extra_columns_intact(cleaned_df)


def test_empty_tables(spark):
    assert compute_overlap_rows(spark, [], [(1, "a b")]) == []
    assert compute_overlap_rows(spark, [(1, "a b")], []) == [(1, 2, 0, False, [])]
