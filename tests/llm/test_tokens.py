"""Tests for token IDs against the tokenizer libraries, and for the token count cache."""

import functools
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbline.llm import jobs
from curbline.llm.token_counts import count_tokens
from curbline.llm.tokenizer import Tokenizer, pack_ids
from tests.assertions import collect_sorted_rows
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85  ́aZΣé1.'😀",
    "  ",
    "'s",
    " word",
    " Éß",
    "<|endoftext|>",
]
TEXT_FRAGMENT_STRATEGY = (
    st.sampled_from(TEXT_FRAGMENTS)
    | st.characters(codec="latin-1")
    | st.characters(codec="utf-8")
)


@functools.cache
def library(name):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def library_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@functools.cache
def by_word(name):
    return Tokenizer.named(name, by_word=True)


pytestmark = pytest.mark.usefixtures("tokenizer_dir")


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER])
@settings(max_examples=400, deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENT_STRATEGY, max_size=25).map("".join), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoded = by_word(name).encode(pa.array(["sliced off", *texts])[1:])
    assert encoded.to_pylist() == [pack_ids(library_ids(name, text)) for text in texts]


def expected_counts(rows):
    encode = functools.partial(library_ids, jobs.COUNTING_TOKENIZER)
    return corpus.sort_rows(
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    )


def test_job_counts_match_tokenizer_library(spark, sample_dir):
    counts = collect_sorted_rows(
        jobs.count_document_tokens(spark, sample_dir).drop("cached")
    )
    expected = expected_counts(corpus.read_stored_rows(sample_dir))
    assert counts == [(*row, row[2] > 1024) for row in expected]


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def run_and_get_cache_stats(rows):
        docs_df = corpus.documents(spark, rows)
        counts = collect_sorted_rows(
            count_tokens(docs_df, by_word(jobs.COUNTING_TOKENIZER), str(tmp_path))
        )
        assert [row[:3] for row in counts] == expected_counts(rows)
        return [doc_id for doc_id, *_, cached in counts if not cached], pq.read_table(
            tmp_path
        ).num_rows

    rows = corpus.make_edge_case_rows()
    n_distinct = len({text or "" for _, text in rows})
    assert run_and_get_cache_stats(rows) == (
        [doc_id for doc_id, _ in corpus.sort_rows(rows)],
        n_distinct,
    )
    rows += [(20, "One"), (21, "a new text"), (22, "a new text")]
    assert run_and_get_cache_stats(rows) == ([21, 22], n_distinct + 1)
    assert run_and_get_cache_stats(rows) == ([], n_distinct + 1)
    assert run_and_get_cache_stats([]) == ([], n_distinct + 1)


def test_cache_is_isolated_per_tokenizer(spark, tmp_path, tokenizer_dir):
    text = corpus.generate_text(1, 30)
    docs_df = corpus.documents(spark, [(1, text)])
    count_tokens(docs_df, by_word(jobs.COUNTING_TOKENIZER), str(tmp_path))
    model = sentencepiece.SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    counts_df = count_tokens(
        docs_df, Tokenizer.named("piece_bpe_32k.model"), str(tmp_path)
    )
    assert collect_sorted_rows(counts_df.select("n_tokens", "cached")) == [
        (len(model.encode(text)), False)
    ]


def test_cache_is_keyed_by_normalized_text_and_tolerates_duplicate_entries(
    spark, tmp_path
):
    def count_normalized_tokens():
        docs_df = corpus.documents(spark, [(1, "a\r\nb"), (2, "a\nb")])
        tokenizer = by_word(jobs.COUNTING_TOKENIZER)
        return count_tokens(
            docs_df, tokenizer, str(tmp_path), lambda text: F.translate(text, "\r", "")
        )

    assert collect_sorted_rows(count_normalized_tokens()) == [
        (1, 3, 3, False),
        (2, 3, 3, False),
    ]
    (cache_table_dir,) = tmp_path.iterdir()
    entries = pq.read_table(cache_table_dir, partitioning=None)
    assert entries.num_rows == 1
    pq.write_table(entries, cache_table_dir / "from-a-concurrent-run.parquet")
    assert collect_sorted_rows(count_normalized_tokens()) == [
        (1, 3, 3, True),
        (2, 3, 3, True),
    ]
