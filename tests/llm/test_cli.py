"""Tests for the text operator CLI."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from curbline.llm import cli
from tests.assertions import collect_sorted_rows
from tests.llm import corpus


@pytest.fixture
def corpus_dir(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rows = [(1, "Hello world"), (2, None)]
    pq.write_table(corpus.make_arrow_documents(rows), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_runs_with_same_cache_dir_reuse_token_counts(spark, corpus_dir, tokenizer_dir):
    dir_args = ["--cache-dir", f"{corpus_dir}/cache", "--tokenizer-dir", tokenizer_dir]
    for output_path, cached in (f"{corpus_dir}/first", False), (
        f"{corpus_dir}/second",
        True,
    ):
        cli.main(["count_document_tokens", corpus_dir, output_path, *dir_args])
        counts_df = spark.read.parquet(output_path).select(
            "doc_id", "n_tokens", "cached"
        )
        assert collect_sorted_rows(counts_df) == [(1, 2, cached), (2, 0, cached)]


def test_does_not_overwrite_existing_table(corpus_dir):
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(["apply_quality_rules", corpus_dir, f"{corpus_dir}/documents.parquet"])
    assert len(corpus.read_stored_rows(corpus_dir)) == 2


def test_previews_result_when_output_path_is_omitted(corpus_dir, capsys):
    cli.main(["apply_quality_rules", corpus_dir])
    assert "base_failed" in capsys.readouterr().out


def test_rejects_directory_option_unsupported_by_job(corpus_dir):
    with pytest.raises(SystemExit):
        cli.main(["score_language", corpus_dir, "--cache-dir", corpus_dir])
