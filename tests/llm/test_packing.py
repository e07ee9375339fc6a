"""Tests for tournament-tree packing against linear first fit, and packed sequence round trips."""

import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st

from curbline.llm import jobs
from curbline.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from curbline.llm.tokenizer import pack_ids
from tests.assertions import collect_sorted_rows
from tests.llm import corpus
from tests.llm.test_tokens import by_word, library_ids


@given(st.lists(st.integers(1, 20), max_size=80))
def test_tournament_tree_matches_linear_first_fit(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            i for i, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += sizes[item]
    assert first_fit_decreasing(sizes, 20) == [
        expected[item] for item in range(len(sizes))
    ]


def expected_pieces(rows, sequence_length):
    for doc_id, text in rows:
        ids = [*library_ids(jobs.PACKING_TOKENIZER, text), 2]
        for start in range(0, len(ids), sequence_length):
            yield doc_id, len(ids), start, pack_ids(
                ids[start : start + sequence_length]
            )


def get_validated_pack_lengths(pieces):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


def run_packing(spark, rows, partitions=3, **packing_options):
    docs_df = corpus.documents(spark, rows, partitions)
    return pack_documents(
        docs_df, by_word(jobs.PACKING_TOKENIZER), 2, 256, **packing_options
    )


def test_job_packs_every_token_once_with_little_padding(
    spark, sample_dir, tokenizer_dir
):
    pieces = jobs.pack_sequences(spark, sample_dir, tokenizer_dir).collect()
    expected = expected_pieces(corpus.read_stored_rows(sample_dir), 4096)
    actual = sorted(
        (p.doc_id, p.doc_tokens, p.start, p.ids_crc32, p.length) for p in pieces
    )
    assert actual == sorted(
        (*metadata, zlib.crc32(ids), len(ids) // 4) for *metadata, ids in expected
    )
    lengths = get_validated_pack_lengths(pieces)
    assert max(lengths) <= 4096 and sum(lengths) > 0.98 * 4096 * len(lengths)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, tokenizer_dir):
    packed_df = run_packing(spark, corpus.make_edge_case_rows(), group_bytes=100_000)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 256).collect()
    }

    def extract_piece(piece):
        ids = sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        return piece.doc_id, piece.doc_tokens, piece.start, bytes(ids)

    expected = expected_pieces(corpus.make_edge_case_rows(), 256)
    assert Counter(map(extract_piece, packed_df.collect())) == Counter(expected)
    for _, ids, lengths in sequences.values():
        assert ids[4 * sum(lengths) :] == pack_ids([7] * (256 - sum(lengths)))


def test_groups_depend_on_seed_but_not_partitioning(spark, tokenizer_dir):
    rows = [(n, corpus.generate_text(n, n % 40)) for n in range(200)]
    packed_rows = collect_sorted_rows(run_packing(spark, rows, group_bytes=5000))
    assert (
        collect_sorted_rows(
            run_packing(spark, rows[::-1], partitions=7, group_bytes=5000)
        )
        == packed_rows
    )
    assert (
        collect_sorted_rows(run_packing(spark, rows, group_bytes=5000, seed=1))
        != packed_rows
    )


def test_many_identical_rows_are_distributed_across_groups(spark, tokenizer_dir):
    pieces = run_packing(
        spark, [(1, "same")] * 2000, partitions=8, group_bytes=5000
    ).collect()
    assert len(pieces) == 2000 and max(get_validated_pack_lengths(pieces)) <= 256
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) <= 1000


def test_empty_table(spark, tokenizer_dir):
    assert run_packing(spark, []).count() == 0
