"""Tests that winnowing finds exactly the same repeated line runs as a brute-force comparison."""

import random

import pytest

from curbline.llm import jobs
from curbline.llm.line_dedup import (
    RunThreshold,
    drop_repeated_runs,
    remove_repeated_runs,
)
from tests.assertions import physical_plan, collect_sorted_rows
from tests.llm import corpus


def brute_force_deduplicate(rows, threshold):
    """Return each document's nonblank lines, minus previously seen runs that meet the threshold."""
    seen_runs, deduped_rows = set(), []
    for doc_id, text in sorted(rows):
        lines = [line.strip() for line in text.split("\n") if line.strip()]
        duplicate_indices = set()
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:stop])
                if (
                    len(run) >= threshold.lines
                    or len(" ".join(run).split()) >= threshold.words
                ):
                    duplicate_indices.update(
                        range(start, stop) if run in seen_runs else ()
                    )
                    seen_runs.add(run)
        deduped_rows.append(
            (
                doc_id,
                [line for i, line in enumerate(lines) if i not in duplicate_indices],
            )
        )
    return deduped_rows


def collect_nonblank_lines(docs_df):
    rows = collect_sorted_rows(docs_df.select("doc_id", "text"))
    return [
        (doc_id, [line.strip() for line in text.split("\n") if line.strip()])
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "minimum", [RunThreshold(), RunThreshold(1, 1), RunThreshold(5, 40)]
)
def test_random_documents_from_small_line_pool_match_brute_force(spark, minimum):
    rng = random.Random(5)
    line_pool = [
        "",
        " ",
        *(
            corpus.generate_text(n, rng.choice([1, 2, 5, 14, 16, 35]))
            for n in range(14)
        ),
    ]
    line_pool += [f"  {line}\r" for line in line_pool[2:5]]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(1, 14))))
        for n in range(150)
    ]
    deduped_df = remove_repeated_runs(corpus.documents(spark, rows), minimum)
    assert collect_nonblank_lines(deduped_df) == brute_force_deduplicate(rows, minimum)


def test_job_matches_brute_force(spark, sample_dir):
    deduped_df = jobs.deduplicate_lines(spark, sample_dir)
    assert "Python" not in physical_plan(deduped_df)
    assert collect_nonblank_lines(deduped_df) == brute_force_deduplicate(
        corpus.read_stored_rows(sample_dir), RunThreshold()
    )


def test_extends_match_in_both_directions_and_keeps_isolated_short_line(spark):
    passage = f"before\n\n{corpus.generate_text(1, 51)}\nafter"
    rows = [(7, f"thanks\nx\n{passage}\ny"), (3, f"{passage}\nz\nthanks")]
    deduped_df = remove_repeated_runs(corpus.documents(spark, rows))
    assert collect_sorted_rows(deduped_df.select("doc_id", "text", "removed_runs")) == [
        (3, rows[1][1], []),
        (7, "thanks\nx\ny", [{"first": 2, "last": 5}]),
    ]


def test_keeps_one_copy_of_frequent_passage_with_auto_broadcast_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    passage = corpus.generate_text(0, 60)
    rows = [(n, f"{corpus.generate_text(n, 5)}\n{passage}") for n in range(1, 900)]
    deduped_rows = collect_sorted_rows(
        drop_repeated_runs(corpus.documents(spark, rows)).select("doc_id", "text")
    )
    assert deduped_rows == [
        rows[0],
        *((n, corpus.generate_text(n, 5)) for n in range(2, 900)),
    ]


def test_keeps_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    *unchanged_rows, (last_id, _) = rows = corpus.make_edge_case_rows()
    duplicates = [(20, dict(rows)[10]), (None, corpus.generate_text(4, 80))]
    deduped_df = drop_repeated_runs(corpus.documents(spark, rows + duplicates))
    expected = [*unchanged_rows, (last_id, corpus.generate_text(11, 55) + "\r\n\r")]
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == corpus.sort_rows(
        expected
    )
    corpus.assert_extra_columns_intact(deduped_df)


def test_empty_table(spark):
    assert remove_repeated_runs(corpus.documents(spark, [])).count() == 0
