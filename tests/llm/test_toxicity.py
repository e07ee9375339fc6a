"""Toxicity classification with positive-unlabelled (PU) learning. The insults are synthetic."""

import random
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbline.llm import jobs
from curbline.llm.pu_learning import SparseRows, fit_non_negative_pu
from curbline.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.assertions import collect_sorted_rows
from tests.llm import corpus

INSULTS = ["grumbleworm", "snotgoblin", "mudbrain"]
VOCABULARY = corpus.generate_text(0, 300).split()


def message(doc_id: int) -> tuple[int, str]:
    """Generate a ``(doc_id, text)`` row. Every fifth message is toxic."""
    rng = random.Random(doc_id)
    insults = rng.choices(INSULTS, k=2) if doc_id % 5 == 0 else []
    return doc_id, " ".join(rng.choices(VOCABULARY, k=rng.randrange(20, 200)) + insults)


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(rows, columns, matrix[rows, columns], matrix.shape)


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id long")


@pytest.mark.parametrize(
    "fitting", [TrainingConfig(), TrainingConfig(max_toxic=40, bag_size=400)]
)
def test_detects_unlabelled_and_unseen_toxic_documents(spark, fitting):
    train_df = corpus.documents(
        spark, [*map(message, range(100, 1100)), *corpus.make_edge_case_rows()]
    )
    positive_ids_df = ids(spark, [*range(100, 1100, 20), 100, None, 99_999])
    model = fit_toxicity(train_df, positive_ids_df, prior=0.2, fitting=fitting)

    inflected_row = (2000, "what utter SNOTGOBLINS, such mudbrained talk")
    test_df = corpus.documents(spark, [*map(message, range(900, 1400)), inflected_row])
    scores_df = score_toxicity(test_df, model)
    assert (
        np.mean(
            [
                (score >= 0.5) == (doc_id % 5 == 0)
                for doc_id, score in collect_sorted_rows(scores_df)
            ]
        )
        > 0.98
    )
    assert collect_sorted_rows(scores_df)[-1][1] > 0.5

    edge_case_scores = collect_sorted_rows(
        score_toxicity(corpus.documents(spark, corpus.make_edge_case_rows()), model)
    )
    assert len(edge_case_scores) == len(corpus.make_edge_case_rows()) and all(
        0 <= score < 0.5 for _, score in edge_case_scores
    )


def test_prior_correction_recovers_true_probability():
    # 200 of the 1,000 examples are positive. The feature is set for 160 positives and 40 negatives.
    positive = to_sparse_rows(np.repeat([[1.0], [0.0]], [80, 20], axis=0))
    unlabelled = to_sparse_rows(np.repeat([[1.0], [0.0]], [200, 800], axis=0))
    classifier = fit_non_negative_pu(positive, unlabelled, prior=0.2, penalty=0)
    probabilities = classifier.probabilities(to_sparse_rows(np.array([[1.0], [0.0]])))
    assert probabilities == pytest.approx([160 / 200, 40 / 800], abs=0.01)


def test_negative_risk_stays_near_zero_when_model_can_overfit_positives():
    positive = to_sparse_rows(np.eye(20))
    unlabelled = to_sparse_rows(np.zeros((100, 20)))
    classifier = fit_non_negative_pu(positive, unlabelled, prior=0.3, penalty=0)
    assert classifier.negative_risk(positive, unlabelled, prior=0.3) > -0.02


def test_scores_default_to_prior_without_training_examples(spark):
    docs_df = corpus.documents(spark, [(1, "text"), (2, None)])
    empty_df = corpus.documents(spark, [])
    for train_df, positive_ids in ((docs_df, []), (empty_df, [1])):
        model = fit_toxicity(train_df, ids(spark, positive_ids), prior=0.1)
        assert dict(
            collect_sorted_rows(score_toxicity(docs_df, model))
        ) == pytest.approx({1: 0.1, 2: 0.1})
    assert score_toxicity(empty_df, model).count() == 0


def test_job_is_accurate_on_holdout_without_label_leakage(spark, sample_dir, tmp_path):
    scores = collect_sorted_rows(jobs.flag_toxic_documents(spark, sample_dir))
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    is_toxic = dict(zip(labels["doc_id"], labels["toxic"]))
    holdout_preds = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in scores
        if is_held_out and doc_id in is_toxic
    }
    assert (
        np.mean(
            [
                flagged
                for doc_id, flagged in holdout_preds.items()
                if not is_toxic[doc_id]
            ]
        )
        < 0.05
    )
    assert (
        np.mean(
            [flagged for doc_id, flagged in holdout_preds.items() if is_toxic[doc_id]]
        )
        >= 0.5
    )

    flipped_labels = [
        label ^ (doc_id in holdout_preds) for doc_id, label in is_toxic.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(is_toxic), "toxic": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert (
        collect_sorted_rows(jobs.flag_toxic_documents(spark, str(tmp_path))) == scores
    )
