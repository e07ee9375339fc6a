"""Tests for the pipeline on synthetic documents, and for jobs on empty tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from curbline.llm import jobs
from curbline.sources.tables import read_table
from curbline.workspace import materialize
from tests.assertions import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import generate_text

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def write_tables(data_dir, rows, benchmark_items):
    docs = corpus.make_arrow_documents(rows)
    docs = docs.append_column(
        "n_chars", pa.array([text and len(text) for _, text in rows], pa.int64())
    )
    empty_column = pa.array([], pa.int64())
    tables = {
        "documents": docs.append_column("doc", docs["text"]),
        "benchmark": corpus.make_arrow_documents(benchmark_items).rename_columns(
            ["item_id", "text"]
        ),
        "labels": pa.table({"doc_id": empty_column, "toxic": empty_column}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rows = [
        (1, f"{generate_text(1, 80)}\n{generate_text(100, 60)}"),
        (2, None),
        (3, "buy this now " * 40),
        (4, f"{generate_text(4, 80)}\n{generate_text(100, 60)}"),
        (5, generate_text(5, 200)),
        (6, generate_text(5, 200)),
        (7, generate_text(5, 200) + " the end"),
        (8, f"{generate_text(8, 100)} {generate_text(200, 20)}"),
        (9, generate_text(9, 30_000)),
        (9, generate_text(9, 30_000)),
        (None, generate_text(10, 70)),
    ]
    data_dir = write_tables(tmp_path, rows, [(1, generate_text(200, 20))])
    docs_df, doc_ids_by_stage = read_table(spark, data_dir, "documents"), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))
        ]
        assert docs_df.dtypes == input_dtypes
    assert doc_ids_by_stage == {
        "quality_rules": [1, 4, 5, 6, 7, 8, 9, 9, None],
        "line_dedup": [1, 4, 5, 7, 8, 9, 9, None],
        "near_dedup": [1, 4, 5, 8, 9, None],
        "decontamination": [1, 4, 5, 9, None],
    }
    assert collect_sorted_rows(docs_df.drop("doc"))[1] == (
        4,
        generate_text(4, 80),
        len(generate_text(4, 80)),
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_sorted_rows(jobs.pack_for_training(docs_df))


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.flag_toxic_documents,
        jobs.reshard_documents,
        jobs.score_language,
    ],
)
def test_empty_tables_produce_empty_output(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, [], [])).collect() == []
