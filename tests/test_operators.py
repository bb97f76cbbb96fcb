"""Test generic operators against brute-force results on both small-data and large-data code paths."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan, records, to_sorted_tuples
from valuewatch.operators import joins, linear_system, quantiles
from valuewatch.operators.execution import (
    MAX_TASKS_PER_SPLIT,
    measure,
    measure_stored,
    repartition_for_compute,
    stage,
)
from valuewatch.operators.ranking import number_rows, top_n_per_group, with_running_sums
from valuewatch.sources.tables import literal_table

QUANTILES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1.0}


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)


@pytest.fixture
def partitions_stay_apart(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_edge_case_groups():
    rng = random.Random(3)
    return {
        "single": [4.0],
        "pair": [1.0, 1.001],
        "copies": [7.0] * 900 + [7.0001, 6.9999],
        "crowded": [1e9 + rng.random() for _ in range(1500)],
        "nested": [1 + 2.0**-power for power in range(8, 52) for _ in range(power)],
        "signed": [rng.gauss(0, 1) for _ in range(500)] + [0.0, -0.0] * 50,
        "extreme": [-1e300, -5e-324, 5e-324, 1e-300, 1e300],
    }


def assert_stats_match_numpy(spark):
    groups = make_edge_case_groups()
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ] + [("empty", None)]
    df = literal_table(spark, rows, "name string, x double")
    stats = {
        row["name"]: row
        for row in records(quantiles.describe(df, ["name"], "x", QUANTILES))
    }
    assert stats.keys() == groups.keys()
    for name, values in groups.items():
        row = stats[name]
        assert (row["n"], row["min"], row["max"]) == (
            len(values),
            min(values),
            max(values),
        )
        expected = np.quantile(values, list(QUANTILES.values()))
        assert [row[label] for label in QUANTILES] == pytest.approx(
            expected, rel=1e-15, abs=0
        ), name


def test_quantiles_are_exact(spark):
    assert_stats_match_numpy(spark)


def test_quantiles_are_exact_with_repeated_range_splits(
    spark, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(quantiles, "SORT_LIMIT", 10)
    monkeypatch.setattr(quantiles, "SPLIT_PARTS", 256)
    assert_stats_match_numpy(spark)


def test_weights_count_as_repeated_rows(spark):
    latencies = literal_table(spark, [(3.0, 5), (4.0, 1)], "ms double, copies long")
    stats = quantiles.describe(
        latencies, [], "ms", {"p50": 0.5, "p95": 0.95}, weight="copies"
    )
    assert to_sorted_tuples(stats, "n", "p50", "p95", "max", "mean") == [
        (6, 3.0, 3.75, 4.0, 19 / 6)
    ]


def make_skewed_df(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, (F.col("id") % 100).cast("string")
    )
    return spark.range(3000, numPartitions=8).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, nothing_is_small, how):
    lookup_df = literal_table(
        spark,
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("absent", 5)],
        "key string, value int",
    )
    joined = joins.skew_aware_join(make_skewed_df(spark), lookup_df, ["key"], how)
    assert "salt" in get_physical_plan(joined)
    assert to_sorted_tuples(joined) == to_sorted_tuples(
        make_skewed_df(spark).join(lookup_df, "key", how)
    )


def test_salting_distributes_duplicate_rows_across_partitions(
    spark, nothing_is_small, partitions_stay_apart
):
    lookup_df = literal_table(spark, [("hot",)], "key string").hint("merge")
    partition_sizes = Counter(
        to_sorted_tuples(
            joins.salted_join(make_skewed_df(spark), lookup_df, ["key"]).select(
                F.spark_partition_id()
            )
        )
    )
    assert partition_sizes.total() == 1000
    assert max(partition_sizes.values()) < 500


def test_key_skewed_only_by_join_fanout_is_salted(
    spark, monkeypatch, partitions_stay_apart
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    # Use two partitions: Spark skips the shuffle when it knows both sides have a single partition.
    left, right = (
        spark.range(900, numPartitions=2).selectExpr("'hot' AS key", f"id AS {name}")
        for name in "ab"
    )
    joined = joins.salted_join(left, right, ["key"], spread_by=["a", "b"])
    partition_sizes = [
        size
        for (size,) in to_sorted_tuples(
            joined.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 900**2 > 3 * max(partition_sizes)


def test_size_estimate_includes_nested_values(spark):
    df = literal_table(
        spark,
        [(["abc", None], {"name": "de"})],
        "texts array<string>, inner struct<name: string>",
    )
    assert measure(df).n_bytes == 2 * 8 + (2 * 8 + 3) + (8 + 2)


def test_broadcast_threshold_uses_bytes_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1000)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    for text, is_broadcast in (("short", True), ("long" * 300, False)):
        lookup_df = literal_table(spark, [("hot", text)], "key string, text string")
        assert (
            "salt"
            not in get_physical_plan(
                joins.skew_aware_join(make_skewed_df(spark), lookup_df, ["key"])
            )
        ) == is_broadcast


def test_table_of_unknown_size_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    lookup_df = literal_table(
        spark, [("hot", [("a", "b")])], "key string, texts map<string, string>"
    )
    assert "salt" in get_physical_plan(
        joins.skew_aware_join(make_skewed_df(spark), lookup_df, ["key"])
    )


@pytest.mark.parametrize("materialize", [measure, stage, measure_stored])
@pytest.mark.parametrize("size", [0, 50])
def test_materialization_collects_metrics_in_same_pass(spark, materialize, size):
    result = materialize(spark.range(size), last=F.max("id"))
    assert (result.rows.count(), result.n_rows, result.n_bytes) == (
        size,
        size,
        8 * size,
    )
    assert result.metrics == {"last": size - 1 if size else None}


def test_measured_size_is_zero_when_no_tasks_run(spark):
    result = measure_stored(literal_table(spark, [], "id bigint").repartition(2))
    assert (result.n_rows, result.n_bytes) == (0, 0)


@pytest.mark.parametrize(
    ("hot_key_rows", "uses_window"), [(10_000, True), (100, False)]
)
def test_group_totals_use_window_only_for_small_inputs(
    spark, monkeypatch, hot_key_rows, uses_window
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    df = make_skewed_df(spark).dropna()
    totals_df = joins.with_group_totals(measure(df), ["key"], size=F.count("*")).rows
    group_sizes = Counter(key for (key,) in to_sorted_tuples(df))
    assert ("Window" in get_physical_plan(totals_df)) == uses_window
    assert to_sorted_tuples(totals_df) == [
        (key, group_sizes[key]) for (key,) in to_sorted_tuples(df)
    ]


def test_scan_is_repartitioned_only_when_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    assert repartition_for_compute(
        spark.range(100, numPartitions=1)
    ).rdd.getNumPartitions() == min(cores, MAX_TASKS_PER_SPLIT)
    assert "Exchange" not in get_physical_plan(
        repartition_for_compute(spark.range(100, numPartitions=cores + 1))
    )


def test_rows_are_numbered_across_range_partitions(spark, partitions_stay_apart):
    numbered = number_rows(spark.range(500).repartition(5), [F.desc("id")], "number")
    assert sorted(to_sorted_tuples(numbered)) == [
        (value, 499 - value) for value in range(500)
    ]


def test_running_sums_reset_per_group(spark, partitions_stay_apart):
    running_sums = with_running_sums(
        spark.range(200).withColumn("odd", F.col("id") % 2),
        ["odd"],
        ["id"],
        x=F.col("id"),
    )
    expected = [
        (value, sum(range(value % 2, value, 2)), sum(range(value % 2, 200, 2)))
        for value in range(200)
    ]
    assert (
        sorted(to_sorted_tuples(running_sums, "id", "x_before", "x_total")) == expected
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("odd", F.col("id") % 2), ["odd"], [F.desc("id")], 2
    )
    assert to_sorted_tuples(top_df, "odd", "place", "id") == [
        (0, 1, 98),
        (0, 2, 96),
        (1, 1, 99),
        (1, 2, 97),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("direct_limit", [0, 100])
def test_direct_and_iterative_solvers_match_numpy(spark, monkeypatch, direct_limit):
    monkeypatch.setattr(linear_system, "DIRECT_SOLVE_LIMIT", direct_limit)
    rng = np.random.default_rng(1)
    factor = rng.normal(size=(20, 5))
    rhs = rng.normal(size=5)
    matrix = factor.T @ factor
    entries = [
        (f"t{row}", f"t{column}", matrix[row, column])
        for row in range(5)
        for column in range(row, 5)
    ]
    entries += [(f"t{row}", None, rhs[row]) for row in range(5)]
    solution = linear_system.solve(
        literal_table(spark, entries, "term string, other string, value double")
    )
    assert [weight for _, weight in to_sorted_tuples(solution)] == pytest.approx(
        np.linalg.solve(matrix, rhs), rel=1e-9
    )
