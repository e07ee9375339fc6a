"""Test the DataFrame operators against brute-force references on data with key skew."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbline.functions.clock import MICROS_PER_DAY, MICROS_PER_SECOND
from curbline.operators.as_of import match_next_target
from curbline.operators.bloom import bloom_filter_rows
from curbline.operators.clipping import sigma_clip
from curbline.operators.comparison import Comparison, SchemaMismatchError
from curbline.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from curbline.operators.ordering import sort_and_number
from curbline.operators.percentiles import exact_percentiles
from tests.assertions import physical_plan, collect_sorted_rows


@pytest.fixture
def many_partitions(configure):
    configure("spark.sql.shuffle.partitions", 7)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.mark.parametrize(
    ("days_ahead", "piece_size"), [(1, 10_000), (1, 40), (1, 0), (3, 40)]
)
def test_as_of_join_matches_across_chunk_boundaries(
    spark, many_partitions, days_ahead, piece_size
):
    rng = random.Random(5)
    events = [(1, -2, False)] * 300
    for _ in range(600):
        midnight = rng.choice([0, 0, 0, 1, 2, 5]) * MICROS_PER_DAY
        offset = rng.randrange(-20, 20) * MICROS_PER_SECOND + rng.choice(
            [0, 0, 1, 999_999]
        )
        events.append(
            (rng.choice([1, 1, 1, 2, 3]), midnight + offset, rng.random() < 0.2)
        )

    expected = Counter()
    for key, ts, _ in (event for event in events if not event[2]):
        horizon = (ts // MICROS_PER_DAY + 1 + days_ahead) * MICROS_PER_DAY
        targets = [
            t
            for k, t, is_target in events
            if is_target and k == key and ts <= t < horizon
        ]
        expected[key, ts, min(targets, default=None)] += 1

    events_df = spark.createDataFrame(
        events, "zone long, moment long, is_target boolean"
    )
    actual = Counter()
    for *match, count in collect_sorted_rows(
        match_next_target(events_df, "zone", days_ahead, piece_size)
    ):
        actual[tuple(match)] += count
    assert actual == expected


@pytest.mark.parametrize("banded", [False, True])
def test_exact_percentiles_use_nearest_rank(spark, many_partitions, banded):
    rng = random.Random(6)
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(-50, 400)) for _ in range(900)]
    rows += [(1, 7)] * 450 + [(4, 9)]
    groups = defaultdict(list)
    for key, value in sorted(rows):
        groups[key].append(value)
    percentiles = {"p1": 1, "p50": 50, "p100": 100}

    band = F.floor(F.col("value") / 16) if banded else None
    df = spark.createDataFrame(rows, "key long, value long")
    assert collect_sorted_rows(
        exact_percentiles(df, ["key"], "value", percentiles, band)
    ) == [
        (
            key,
            len(values),
            *(values[math.ceil(p * len(values) / 100) - 1] for p in (1, 50, 100)),
        )
        for key, values in groups.items()
    ]


def test_binned_sigma_clip_matches_row_level_clipping(spark, many_partitions):
    rng = np.random.default_rng(9)
    groups = {
        "long tail": np.append(rng.lognormal(2, 1, 4000), [7.0] * 2000),
        "within one cell": 10 + rng.standard_t(2, 2000) * 1e-5,
        "all equal": np.full(50, 0.1),
        "on the limit": np.array([1.0] * 9 + [11.0]),
    }
    expected = []
    for name, values in sorted(groups.items()):
        for pass_number in range(1, 7):
            is_outlier = abs(values - values.mean()) > 3 * values.std()
            if is_outlier.any():
                expected.append(
                    (name, pass_number, is_outlier.sum(), values[is_outlier].sum())
                )
            values = values[~is_outlier]
        expected.append((name, None, len(values), values.sum()))

    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "name string, value double")
    actual = collect_sorted_rows(
        sigma_clip(df, "name", "value", ["value"], sigmas=3, max_passes=6)
    )
    assert actual == [(*row[:3], pytest.approx(row[3])) for row in expected]


def test_sigma_clip_skips_group_with_infinite_value(spark):
    rows = [(1, value) for value in (1.0, 1.001, 900.0, math.inf, math.inf)]
    df = spark.createDataFrame(rows, "key long, value double")
    assert collect_sorted_rows(
        sigma_clip(df, "key", "value", [], sigmas=3, max_passes=2)
    ) == [(1, None, 5)]


def test_rows_are_numbered_and_returned_in_key_order(spark, many_partitions):
    keys = [(a, b) for a in (-1, 2, 10, None) for b in (*range(40), None)]
    unsorted_df = spark.createDataFrame(
        random.Random(7).sample(keys, len(keys)), "a long, b long"
    )
    numbered_df = sort_and_number(unsorted_df, ["a", "b"], "place")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (*key, row_number) for row_number, key in enumerate(keys, start=1)
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_under_size_limit(spark, configure, limit, join):
    configure(BROADCAST_LIMIT_SETTING, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = Lookup.of(
        spark.createDataFrame([(1, "x" * 200), (2, None)], "id long, label string")
    )
    facts_df = spark.createDataFrame(
        [(1,)] * 50 + [(2,), (3,), (None,)], "id long"
    ).repartition(5)

    matched = [(1, "x" * 200)] * 50 + [(2, None)]
    assert join in physical_plan(lookup.join_to(facts_df, ["id"]))
    assert collect_sorted_rows(lookup.join_to(facts_df, ["id"])) == matched
    assert collect_sorted_rows(lookup.join_to(facts_df, ["id"], "left")) == [
        *matched,
        (3, None),
        (None, None),
    ]
    assert collect_sorted_rows(lookup.join_to(facts_df, ["id"], "left_anti")) == [
        (3,),
        (None,),
    ]


def test_lookup_rejects_nested_columns_and_unsupported_join_types(spark):
    with pytest.raises(TypeError, match="nested"):
        Lookup.of(spark.range(1).select(F.array("id").alias("ids")))
    with pytest.raises(ValueError, match="how"):
        Lookup.of(spark.range(1)).join_to(spark.range(1), ["id"], "full")


def build_comparison(spark, baseline: list[tuple], other: list[tuple]) -> Comparison:
    dfs = (
        spark.createDataFrame(rows, "key string, value double")
        for rows in (baseline, other)
    )
    return Comparison(*dfs, ["key"])


def test_deviation_skips_zero_baseline_and_unmatched_keys(spark):
    comparison = build_comparison(
        spark,
        [("a", 100.0), ("b", 0.0), ("c", 50.0), ("gone", 1.0)],
        [("added", 1.0), ("c", 50.0), ("b", 5.0), ("a", 110.0)],
    )
    assert collect_sorted_rows(comparison.verdict()) == [(3, 1, 1, 2, False)]
    assert collect_sorted_rows(comparison.mean_deviations()) == [("value", 2, 5.0)]
    assert collect_sorted_rows(comparison.differences()) == [
        ("a", "changed", 100.0, 110.0),
        ("added", "only_other", None, 1.0),
        ("b", "changed", 0.0, 5.0),
        ("gone", "only_baseline", 1.0, None),
    ]


def test_null_nan_and_infinity_equal_themselves(spark):
    rows = [(None, 1.0), ("N/A", None), ("nan", math.nan), ("infinite", math.inf)]
    assert collect_sorted_rows(build_comparison(spark, rows, rows[::-1]).verdict()) == [
        (4, 0, 0, 0, True)
    ]


def test_duplicate_key_is_counted_once_and_marked_changed(spark):
    comparison = build_comparison(spark, [("a", 1.0)] * 3, [("a", 1.0)] * 2)
    assert collect_sorted_rows(comparison.verdict()) == [(1, 0, 0, 1, False)]


def test_comparison_raises_on_schema_mismatch(spark):
    with pytest.raises(SchemaMismatchError):
        Comparison(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("id", "nullif(id % 7, 0) AS other")
    filtered_df = bloom_filter_rows(
        df, df.filter("id < 2000"), ["id", "other"], count=2000
    )
    assert filtered_df.filter("id < 2000").count() == 2000
    assert filtered_df.count() < 2000 + 200
