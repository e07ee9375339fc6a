"""Test the graph jobs against dense-matrix references and synthetic graphs with known results."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from curbline.network import iteration, jobs
from curbline.network.catchments import find_catchments
from curbline.network.communities import find_communities
from curbline.network.paths import find_fastest_paths
from curbline.schema import ROUTE
from tests.assertions import collect_sorted_rows
from tests.plain import drop_null_rows, count_routes, filter_plausible_trips, read_rows


@pytest.fixture(params=["hostile_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def build_routes_df(spark, route_counts: dict[tuple, int]):
    rows = [(*route, count) for route, count in route_counts.items()]
    return spark.createDataFrame(
        rows, "pulocationid long, dolocationid long, trip_count long"
    )


def test_flow_rank_matches_stationary_distribution(spark, data_dir):
    route_counts = count_routes(read_rows(data_dir))
    zones = sorted({zone for route in route_counts for zone in route})
    n = len(zones)
    trips = np.array([[route_counts[a, b] for b in zones] for a in zones]).reshape(n, n)
    transitions = np.array(
        [row / row.sum() if row.any() else np.ones(n) / n for row in trips]
    )
    scores = np.linalg.solve(
        np.eye(n) - 0.85 * transitions.reshape(n, n).T, np.full(n, 0.15) / n
    )

    actual = collect_sorted_rows(jobs.zone_flow_rank(spark, data_dir))
    assert [row[:3] for row in actual] == list(
        zip(zones, trips.sum(axis=1), trips.sum(axis=0))
    )
    assert [row[3] for row in actual] == pytest.approx(list(scores), rel=1e-8)


def test_balanced_matrix_matches_twenty_proportional_fitting_iterations(
    spark, data_dir
):
    targets = Counter(), Counter()
    for route, count in count_routes(read_rows(data_dir, "trips_recent")).items():
        for axis, zone in enumerate(route):
            targets[axis][zone] += count
    base = count_routes(read_rows(data_dir))
    matrix = {
        (a, b): n
        for (a, b), n in sorted(base.items())
        if targets[0][a] and targets[1][b]
    }
    for axis in (0, 1) * 20:
        marginals = Counter()
        for route, value in matrix.items():
            marginals[route[axis]] += value
        matrix = {
            r: v * targets[axis][r[axis]] / marginals[r[axis]]
            for r, v in matrix.items()
        }

    actual = collect_sorted_rows(jobs.balance_route_matrix(spark, data_dir))
    assert [row[:3] for row in actual] == [(*route, base[route]) for route in matrix]
    assert [row[3] for row in actual] == pytest.approx(list(matrix.values()), rel=1e-9)


def floyd_warshall(edges: dict[tuple, int]) -> list[tuple]:
    zones = sorted({zone for edge in edges for zone in edge})
    best = {edge: (seconds, 1) for edge, seconds in edges.items()}
    for via, start, end in itertools.product(zones, repeat=3):
        if start != end and (start, via) in best and (via, end) in best:
            candidate = tuple(map(sum, zip(best[start, via], best[via, end])))
            best[start, end] = min(best.get((start, end), candidate), candidate)
    return sorted((*pair, *cost, edges.get(pair)) for pair, cost in best.items())


def test_fastest_paths_match_floyd_warshall_on_median_durations(spark, data_dir):
    durations = defaultdict(list)
    for row in filter_plausible_trips(drop_null_rows(read_rows(data_dir), *ROUTE)):
        durations[tuple(row[column] for column in ROUTE)].append(row["seconds"])
    edges = {
        (start, end): sorted(seconds)[math.ceil(len(seconds) / 2) - 1]
        for (start, end), seconds in durations.items()
        if start != end and len(seconds) >= 3
    }
    assert collect_sorted_rows(
        jobs.fastest_zone_paths(spark, data_dir)
    ) == floyd_warshall(edges)


def test_fastest_paths_handle_long_chains_and_break_ties_by_fewest_hops(spark):
    edges = {(n, n + 1): 100 for n in range(11)} | {
        (0, 2): 200,
        (3, 9): 601,
        (20, 21): 60,
    }
    rows = [(*edge, seconds) for edge, seconds in edges.items()]
    edges_df = spark.createDataFrame(
        rows, "from_zone long, to_zone long, direct_seconds long"
    )
    assert collect_sorted_rows(find_fastest_paths(edges_df)) == floyd_warshall(edges)


def test_catchment_spans_long_chain_ending_in_cycle(spark):
    ids = random.Random(2).sample(range(100, 400), 40)
    edges = dict.fromkeys([*itertools.pairwise(ids), (ids[-1], ids[30]), (1, 2)], 1)
    actual = {
        row[0]: row[2:]
        for row in collect_sorted_rows(find_catchments(build_routes_df(spark, edges)))
    }
    assert actual == dict.fromkeys(ids, (min(ids), 40)) | dict.fromkeys([1, 2], (1, 2))


@pytest.mark.parametrize("edges_per_task", [iteration.EDGES_PER_TASK, 500])
def test_community_detection_recovers_known_clusters(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(iteration, "EDGES_PER_TASK", edges_per_task)
    rng = random.Random(4)
    route_counts = {
        (a, b): rng.randrange(20, 60) if a // 10 == b // 10 else rng.randrange(1, 4)
        for a, b in itertools.product(range(40), repeat=2)
        if rng.random() < 0.7
    } | {(99, 99): 5}
    actual = collect_sorted_rows(find_communities(build_routes_df(spark, route_counts)))
    assert [row[:3] for row in actual] == [
        *((z, z // 10 * 10, 10) for z in range(40)),
        (99, 99, 1),
    ]

    internal_degree = sum(2 * n for route, n in route_counts.items() if max(route) < 10)
    total_degree = sum(
        n for route, n in route_counts.items() for zone in route if zone < 10
    )
    assert actual[0][-1] == pytest.approx(internal_degree / total_degree)


def test_every_zone_is_in_one_community(spark, data_dir):
    zones = sorted(
        {zone for route in count_routes(read_rows(data_dir)) for zone in route}
    )
    actual = collect_sorted_rows(jobs.zone_communities(spark, data_dir))
    assert [row[0] for row in actual] == zones
    for _, community, size, *_ in actual:
        members = [row[0] for row in actual if row[1] == community]
        assert (community, size) == (min(members), len(members))


def test_graph_loop_raises_on_non_convergence(spark):
    loop = iteration.GraphLoop(edge_count=1, steps_per_plan=2, max_steps=4)
    with pytest.raises(iteration.ConvergenceError):
        loop.run(
            spark.range(3), "id", lambda state, _: state, has_settled=lambda _: False
        )
