"""Tests for min-cost flow against brute force and known optima, and for resharded data integrity."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbline.llm import jobs, resharding
from curbline.llm.min_cost_flow import FlowNetwork
from tests.assertions import collect_sorted_rows
from tests.llm import corpus


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 9), min_size=5, max_size=5), min_size=5, max_size=5
    )
)
def test_min_cost_flow_matches_brute_force_assignment(costs):
    network = FlowNetwork("source", "sink")
    for n in range(5):
        network.add_arc("source", ("worker", n), 1)
        network.add_arc(("task", n), "sink", 1)
        for task in range(5):
            network.add_arc(("worker", n), ("task", task), 1, costs[n][task])
    paths = network.cheapest_flow()
    assignments = itertools.permutations(range(5))
    total_costs = (
        sum(costs[worker][task] for worker, task in enumerate(assignment))
        for assignment in assignments
    )
    assert len(paths) == 5
    assert sum(costs[path[1][1]][path[2][1]] for path, _ in paths) == min(total_costs)


@pytest.mark.parametrize("seed", range(20))
def test_plan_moves_only_excess_and_minimizes_cross_site_transfers(seed):
    rng = random.Random(seed)
    sizes = {shard: rng.randrange(100) for shard in range(rng.randrange(1, 12))}
    capacities = [rng.randrange(100) for _ in range(rng.randrange(1, 12))]
    capacities[0] += max(sum(sizes.values()) - sum(capacities), 0)
    sites = {shard: rng.choice("abc") for shard in range(12)}
    excess = Counter(sizes)
    site_excess = Counter()
    sent = Counter()
    received = Counter()
    excess.subtract(dict(enumerate(capacities)))
    for shard, size in excess.items():
        site_excess[sites[shard]] += size

    transfers = resharding.plan_transfers(sizes, capacities, sites)
    for transfer in transfers:
        sent[transfer.old] += transfer.size
        received[transfer.new] += transfer.size
    assert sent == Counter(sizes) and received <= Counter(dict(enumerate(capacities)))
    assert sum(t.size for t in transfers if t.old != t.new) == (+excess).total()
    assert (
        sum(t.size for t in transfers if sites[t.old] != sites[t.new])
        == (+site_excess).total()
    )


def test_plan_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="do not fit"):
        resharding.plan_transfers({0: 10}, [4, 5])


def get_validated_ids_by_shard(sharded_df):
    """Return the document IDs in each shard, asserting that slots are contiguous from zero."""
    ids_by_shard = defaultdict(list)
    for shard, slot, doc_id in collect_sorted_rows(
        sharded_df.select("shard", "slot", "doc_id")
    ):
        assert slot == len(ids_by_shard[shard])
        ids_by_shard[shard].append(doc_id)
    return ids_by_shard


def test_scale_out_rewrites_only_trailing_files_and_scale_in_merges_shards(
    spark, tmp_path
):
    table_dir = tmp_path / "old 100%"
    table_dir.mkdir()
    for file_index in range(8):
        rows = [(n, "x" * 92) for n in range(300 * file_index, 300 * file_index + 300)]
        pq.write_table(
            corpus.make_arrow_documents(rows),
            table_dir / f"{file_index}.parquet",
            row_group_size=70,
        )
    old_manifest = resharding.build_manifest(spark, str(table_dir), shards=2)
    new_manifest = resharding.reshard(
        spark, old_manifest, [1, 1, 1], str(tmp_path / "grown")
    )
    assert [file for file in new_manifest if file in old_manifest] == old_manifest[:4]

    ids_before, ids_after = (
        get_validated_ids_by_shard(resharding.read_shards(spark, manifest))
        for manifest in (old_manifest, new_manifest)
    )
    assert [len(ids_after[shard]) for shard in range(3)] == [800] * 3
    assert sorted(ids_after[2]) == sorted(ids_before[0][800:] + ids_before[1][800:])
    assert (
        resharding.reshard(spark, new_manifest, [1, 1, 1], str(tmp_path / "unused"))
        == new_manifest
    )

    resharding.write_manifest(spark, new_manifest, str(tmp_path / "manifest"))
    stored_manifest = resharding.read_manifest(spark, str(tmp_path / "manifest"))
    merged_manifest = resharding.reshard(
        spark, stored_manifest, [1, 2], str(tmp_path / "shrunk")
    )
    merged_ids = get_validated_ids_by_shard(
        resharding.read_shards(spark, merged_manifest)
    )
    assert merged_ids[0] == ids_after[0] and sorted(merged_ids[1]) == sorted(
        ids_after[1] + ids_after[2]
    )


def test_reshard_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    docs_df = corpus.documents(spark, corpus.make_edge_case_rows())
    docs_df.withColumns({"shard": docs_df.doc_id, "slot": docs_df.text}).write.parquet(
        str(tmp_path / "old")
    )
    old_manifest = resharding.build_manifest(spark, str(tmp_path / "old"), shards=2)
    new_manifest = resharding.reshard(
        spark, old_manifest, [1] * 24, str(tmp_path / "new")
    )
    sharded_df = resharding.read_shards(spark, new_manifest)
    assert set(get_validated_ids_by_shard(sharded_df)) <= set(range(24))
    assert collect_sorted_rows(sharded_df.select("doc_id", "text")) == corpus.sort_rows(
        corpus.make_edge_case_rows()
    )
    corpus.assert_extra_columns_intact(sharded_df)


def test_job_balances_shard_sizes_to_within_one_document(spark, sample_dir):
    sharded_df = jobs.reshard_documents(spark, sample_dir)
    encoded_rows = [
        (doc_id, text.encode()) for doc_id, text in corpus.read_stored_rows(sample_dir)
    ]
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    assert (
        collect_sorted_rows(sharded_df.select("doc_id", "size", "text_crc32"))
        == expected
    )
    assert set(get_validated_ids_by_shard(sharded_df)) == set(range(24))
    sizes = [
        size for _, size in collect_sorted_rows(sharded_df.groupBy("shard").sum("size"))
    ]
    assert all(
        abs(size - sum(sizes) / 24) <= max(row[1] for row in expected) for size in sizes
    )
