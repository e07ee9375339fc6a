"""Tests for HMM recursions against path enumeration, and corpus scores against direct counts."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbline.llm import jobs
from curbline.llm.hidden_markov import HiddenMarkovModel
from curbline.llm.language_model import LanguageModel, TrainingConfig, score_texts
from tests.assertions import collect_sorted_rows
from tests.llm import corpus

FAST_TRAINING_CONFIG = TrainingConfig(states=3, iterations=2, min_symbol_count=2)
SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0]]


def build_small_model():
    return HiddenMarkovModel.from_counts(
        np.random.default_rng(1).random((1 + 3 + 4, 3))
    )


def flatten_sequences(sequences):
    return np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )


def enumerate_state_paths(model, sequence):
    for path in itertools.product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            model.transition[a, b] for a, b in itertools.pairwise(path)
        )
        yield path, model.start[path[0]] * transition_prob * model.emission[
            sequence, path
        ].prod()


def test_forward_algorithm_matches_sum_over_all_paths():
    model = build_small_model()
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(model, s)))
        for s in SEQUENCES
    ]
    assert model.log10_likelihoods(*flatten_sequences(SEQUENCES)) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_posterior_weighted_path_counts():
    model = build_small_model()
    expected = np.zeros((8, 3))
    for sequence in SEQUENCES:
        path_probs = dict(enumerate_state_paths(model, sequence))
        for path, probability in path_probs.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(
                expected,
                (row_indices, path + path),
                probability / sum(path_probs.values()),
            )
    np.testing.assert_allclose(
        model.expected_counts(*flatten_sequences(SEQUENCES)), expected, rtol=1e-5
    )


def test_training_increases_likelihood_without_underflow_on_long_sequences():
    data = flatten_sequences([([0, 1] * 20 + [2, 3] * 20) * 50])
    model = build_small_model()
    log_likelihoods = []
    for _ in range(8):
        log_likelihoods.append(model.log10_likelihoods(*data)[0])
        model = HiddenMarkovModel.from_counts(model.expected_counts(*data))
    assert np.isfinite(log_likelihoods).all() and (np.diff(log_likelihoods) > 0).all()


def assert_counts_are_exact(scores, rows, is_held_out):
    tokenized_docs = [
        [*corpus.split_words(corpus.lowercase_ascii(text)), None] for _, text in rows
    ]
    held_out_flags = [is_held_out(doc_id) for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized_docs, held_out_flags)
        if not held_out
        for token in tokens
    )
    total = counts.total()
    expected = corpus.sort_rows(
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (doc_id, _), held_out, tokens in zip(rows, held_out_flags, tokenized_docs)
    )
    assert [row[:5] for row in scores] == [row[:5] for row in expected]
    assert [row[5] for row in scores] == pytest.approx(
        [row[5] for row in expected], abs=1e-6
    )
    assert all(-math.inf < row[6] < 0 for row in scores)


def test_job_has_exact_counts_and_outperforms_unigram_on_held_out_texts(
    spark, sample_dir
):
    scores = collect_sorted_rows(jobs.score_language(spark, sample_dir))
    rows = corpus.read_stored_rows(sample_dir)
    assert_counts_are_exact(
        scores, rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    beats_baseline = [
        score > baseline for _, held_out, *_, baseline, score in scores if held_out
    ]
    assert np.mean(beats_baseline) > 0.95


def test_scores_every_edge_case_row(spark):
    scores_df = score_texts(
        corpus.documents(spark, corpus.make_edge_case_rows()),
        F.col("doc_id") == 5,
        FAST_TRAINING_CONFIG,
    )
    assert_counts_are_exact(
        collect_sorted_rows(scores_df),
        corpus.make_edge_case_rows(),
        lambda doc_id: doc_id == 5,
    )


def test_scores_depend_on_word_order_but_not_partitioning_or_broadcast_size(spark):
    rng = random.Random(2)
    topics = [corpus.generate_text(n, 15).split() for n in range(2)]
    rows = [
        (n, " ".join(rng.choices(topics[n % 2], range(1, 16), k=60))) for n in range(80)
    ]
    rows += [
        (-1, " ".join(topics[0] + topics[1])),
        (-2, " ".join(sum(zip(*topics), ()))),
    ]

    def compute_scores(partitions, broadcast_words):
        config = TrainingConfig(4, 4, word_symbols=10, broadcast_words=broadcast_words)
        docs_df = corpus.documents(spark, rows, partitions)
        return [
            row[-1]
            for row in collect_sorted_rows(
                score_texts(docs_df, F.col("doc_id") < 0, config)
            )
        ]

    interleaved_score, coherent_score, *_ = reference_scores = compute_scores(1, 1000)
    assert coherent_score > interleaved_score + 5
    assert compute_scores(5, 12) == pytest.approx(reference_scores, rel=1e-5)


def test_fitted_model_scores_new_data_like_held_out_rows(spark):
    train_rows = [(100 + n, corpus.generate_text(100 + n % 2, 30)) for n in range(20)]
    eval_rows = [
        (20, train_rows[0][1]),
        (21, corpus.generate_text(21, 30)),
        (22, None),
        (None, ""),
        (None, ""),
    ]
    model = LanguageModel.fit(corpus.documents(spark, train_rows), FAST_TRAINING_CONFIG)
    scores = collect_sorted_rows(model.score(corpus.documents(spark, eval_rows)))

    is_held_out = F.isnull("doc_id") | (F.col("doc_id") < 100)
    combined_scores_df = score_texts(
        corpus.documents(spark, train_rows + eval_rows),
        is_held_out,
        FAST_TRAINING_CONFIG,
    )
    expected = collect_sorted_rows(
        combined_scores_df.filter("held_out").drop("held_out")
    )
    assert [row[:4] for row in scores] == [row[:4] for row in expected]
    assert [row[4:6] for row in scores] == [
        pytest.approx(row[4:], rel=1e-5) for row in expected
    ]
    seen_perplexity, unseen_perplexity, *_ = (perplexity for *_, perplexity in scores)
    assert 1 < seen_perplexity < 100 < unseen_perplexity
    assert model.score(corpus.documents(spark, [])).count() == 0


def test_empty_training_set_and_empty_table(spark):
    rows = [(1, "never seen"), (2, None)]
    scores = collect_sorted_rows(
        score_texts(corpus.documents(spark, rows), F.lit(True), FAST_TRAINING_CONFIG)
    )
    assert_counts_are_exact(scores, rows, lambda _: True)
    assert (
        score_texts(
            corpus.documents(spark, []), F.lit(False), FAST_TRAINING_CONFIG
        ).count()
        == 0
    )
