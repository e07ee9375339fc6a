"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from curbline.llm import jobs, near_dedup
from curbline.llm.components import connected_components
from curbline.llm.minhash import SIGNATURE_TYPE, MinHash
from curbline.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.assertions import collect_sorted_rows
from tests.llm import corpus


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def shingle_set(text):
    words = corpus.split_words(corpus.lowercase_ascii(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(rows):
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in rows}
    inverted_index, edges = defaultdict(list), []
    for a, shingles in shingle_sets.items():
        overlaps = Counter(b for shingle in shingles for b in inverted_index[shingle])
        edges += [
            (a, b)
            for b, n_shared in overlaps.items()
            if 4 * n_shared >= 3 * len(shingles | shingle_sets[b])
        ]
        for shingle in shingles:
            inverted_index[shingle].append(a)
    roots = find_connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_shingles", [200_000, 20_000])
def test_groups_near_similarity_threshold_match_brute_force(
    spark, configure, block_shingles
):
    configure(
        "spark.sql.autoBroadcastJoinThreshold",
        -1 if block_shingles < 100_000 else 2**20,
    )
    rng = random.Random(7)
    texts = [
        apply_random_edits(rng, corpus.generate_text(0, 200), rng.randrange(2, 6))
        for _ in range(120)
    ]
    suffixes = [corpus.generate_text(n, rng.randrange(12, 40)) for n in range(2, 60)]
    texts += [f"{corpus.generate_text(1, 100)} {suffix}" for suffix in suffixes]
    edit_chain = [corpus.generate_text(99, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts += (
        edit_chain
        + [corpus.generate_text(98, 30).upper().replace("É", "é")] * 90
        + [corpus.generate_text(98, 30)]
    )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = near_duplicate_groups(
        corpus.documents(spark, rows), block_shingles=block_shingles
    )
    assert collect_sorted_rows(groups_df) == brute_force_near_dedup(rows)


@pytest.mark.parametrize("own_words", [20, 50])
def test_shared_passage_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch, own_words
):
    original_compare = near_dedup._compare
    row_counts = []

    def compare_spy(tiles_df, minhash):
        row_counts.append(tiles_df.count())
        return original_compare(tiles_df, minhash)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    rows = [
        (n, f"{corpus.generate_text(0, 100)} {corpus.generate_text(n, own_words)}")
        for n in range(1, 3001)
    ]
    rows += [(doc_id + 5000, f"{text} more") for doc_id, text in rows[::10]]
    groups_df = near_duplicate_groups(corpus.documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_rows(groups_df) == [
        (doc_id, doc_id % 5000) for doc_id, _ in rows
    ]
    # The first pass replicates a document once per bucket; all-pairs tiling needs several times as many rows.
    assert (
        row_counts[0] <= MinHash().bands * len(rows)
        and row_counts[1] < 2 * row_counts[0]
    )


def test_job_matches_brute_force(spark, sample_dir):
    groups_df = jobs.group_near_duplicates(spark, sample_dir)
    assert collect_sorted_rows(groups_df) == brute_force_near_dedup(
        corpus.read_stored_rows(sample_dir)
    )


def test_threshold_is_inclusive_and_edge_case_rows_have_defined_groups(spark):
    rows = [
        *[
            (1, "a b c d e f g h"),
            (2, "A b c\nd e f g"),
            (3, "p q r s t u v"),
            (4, "p q r s t u"),
        ],
        *[(5, "two words"), (6, "Two  words"), (6, "Two  words"), (None, "two words")],
        *[(7, None), (8, ""), (9, " "), (None, "no id")],
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(corpus.documents(spark, rows))
    ) == [
        *[(1, 4, 1, True), (2, 3, 1, False), (3, 3, 3, True), (4, 2, 4, True)],
        *[(5, 1, 5, True), (6, 1, 5, False), (6, 1, 5, False)],
        *[(7, 0, 7, True), (8, 0, 8, True), (9, 0, 9, True)],
        *[(None, 1, 5, False), (None, 1, None, True)],
    ]


def test_keeps_one_row_per_group(spark):
    rows = corpus.make_edge_case_rows()
    near_duplicate = (30, dict(rows)[10] + " and a new end")
    deduped_df = drop_near_duplicates(corpus.documents(spark, [near_duplicate, *rows]))
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == corpus.sort_rows(
        set(rows)
    )
    corpus.assert_extra_columns_intact(deduped_df)


def test_empty_table(spark):
    assert near_duplicate_groups(corpus.documents(spark, [])).count() == 0


def test_signature_agreement_estimates_jaccard_similarity():
    minhash, agreement_rates = MinHash(), []
    for seed in range(200):
        words = corpus.generate_text(seed, 84).split()
        shingle_sets = (
            minhash.shingles(" ".join(part).encode()) for part in (words, words[:64])
        )
        a, b = (
            np.frombuffer(minhash.signature(shingles), SIGNATURE_TYPE)
            for shingles in shingle_sets
        )
        agreement_rates.append(np.mean(a == b))
    assert np.mean(agreement_rates) == pytest.approx(0.75, abs=0.01)
    assert np.std(agreement_rates) == pytest.approx(
        (0.75 * 0.25 / minhash.size) ** 0.5, rel=0.2
    )
    assert min(agreement_rates) * minhash.size >= minhash.min_agreement


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 300)),
        (7, 7),
        (999, 100),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(110)]
    edges_df = spark.createDataFrame([*edges, (None, 5)], "a long, b long")
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
