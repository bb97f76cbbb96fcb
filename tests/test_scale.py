"""Test performance properties on large and skewed data, and correctness of the large-data code paths."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    get_physical_plan,
    prediction,
    get_reference_queries,
    run_sql,
)
from valuewatch.catalog import jobs
from valuewatch.functions.numbers import NUMBER_PATTERN, PLAIN_NUMBER_PATTERN
from valuewatch.operators import (
    accuracy,
    error_median,
    joins,
    quantiles,
    responses,
    trade_files,
    trades,
)
from valuewatch.operators.csv_files import CsvTexts
from valuewatch.sources.prediction_log import parse_lines, read_log
from valuewatch.sources.tables import read_table

JOBS = jobs()


@pytest.fixture
def everything_is_large(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(accuracy, "CROWDED_PRICES", 2)
    monkeypatch.setattr(quantiles, "SORT_LIMIT", 2)


@pytest.mark.parametrize(
    "name",
    [
        "prepare_index_trades",
        "land_city_trades",
        "encode_features",
        "match_actuals",
        "unmatched_actuals",
        "live_metrics",
        "high_mae_wards",
        "residual_histogram",
        "actual_vs_predicted",
        "fresh_match_accuracy",
        "mae_by_segment",
        "metrics_by_model_tag",
        "metrics_by_production_run",
        "feed_back_outcomes",
        "refresh_landed_trades",
        "create_baseline",
        "drift_trend",
        "drift_category_detail",
        "drift_by_prefecture",
        "stream_live_mae",
        "stream_match_outcomes",
    ],
)
def test_large_data_paths_match_reference_sql(
    spark, odd_dir, everything_is_large, name
):
    assert_same_rows(
        JOBS[name](spark, odd_dir), run_sql(odd_dir, get_reference_queries()[name])
    )


def test_metrics_avoid_join_explosion_for_hot_key_on_both_sides(spark):
    size = 100_000
    prices = spark.range(3 * size).selectExpr(
        "if(id % 3 = 0, '', string(id)) AS external_id", "1D + id div 3 AS price"
    )
    sales = accuracy.materialize_sales(
        prices.withColumnRenamed("price", "sale_price_yen")
    )
    pairs = accuracy.aggregate_pairs(
        prices.withColumnRenamed("price", "prediction_yen"), sales
    ).where("external_id = ''")
    n_rows, *metrics = pairs.agg(
        F.count("*"), *accuracy.error_metrics("n_matches", "mae", "rmse", "bias")
    ).first()
    assert n_rows <= 2 * size
    # Closed-form MAE and RMSE over all pairs of integers from 1 to `size`.
    expected = [size**2, (size**2 - 1) / (3 * size), math.sqrt((size**2 - 1) / 6), 0]
    assert metrics == pytest.approx(expected, rel=1e-12, abs=1e-6)


def test_pair_aggregation_scales_linearly_with_many_hot_keys(spark):
    size, n_listings = 3000, 101
    listing_expr = (
        f"string(if(id < {size * n_listings}, id div {size}, id)) AS external_id"
    )
    prices = spark.range(1_000_000 + size * n_listings).selectExpr(
        listing_expr, f"1D + id % {size} AS price"
    )
    sales = accuracy.materialize_sales(
        prices.withColumnRenamed("price", "sale_price_yen")
    )
    predictions = prices.where(f"bigint(external_id) < {n_listings}").withColumnRenamed(
        "price", "prediction_yen"
    )
    pairs = accuracy.aggregate_pairs(predictions, sales)
    n_rows, n_matches, mae = pairs.agg(
        F.count("*"), *accuracy.error_metrics("n_matches", "mae")
    ).first()
    assert n_rows <= 2 * size * n_listings
    assert (n_matches, mae) == (
        n_listings * size**2,
        pytest.approx((size**2 - 1) / (3 * size)),
    )


def test_median_error_for_hot_keys_is_exact_and_avoids_join_explosion(
    spark, monkeypatch
):
    rng, size = np.random.default_rng(3), 2000
    sale_prices = {
        "": rng.integers(0, 10**6, size) / 4,
        "tied": np.arange(150.0).repeat(2),
        "plain": np.array([0, 7.0, 9e5]),
    }
    predicted_prices = [
        ("mixed", "", rng.random(size) * 3e5),
        ("mixed", "plain", rng.random(501) * 1e6),
        ("ties", "tied", np.arange(150.0).repeat(3)),
        ("far middles", "tied", np.array([75.0, 1e5])),
        ("ordinary", "plain", np.array([7.0])),
    ]
    sales = [
        (listing, price)
        for listing, prices in sale_prices.items()
        for price in prices.tolist()
    ]
    sales = accuracy.materialize_sales(
        spark.createDataFrame(sales, "external_id string, sale_price_yen double")
    )
    rows = [
        (kind, listing, price)
        for kind, listing, prices in predicted_prices
        for price in prices.tolist()
    ]
    rows += [("unsold", "other", 1.0), ("mixed", None, 1.0), ("mixed", "", None)]
    predictions = spark.createDataFrame(
        rows, "kind string, external_id string, prediction_yen double"
    )
    captured_pairs = []
    monkeypatch.setattr(
        error_median,
        "with_errors",
        lambda pairs: captured_pairs.append(pairs) or accuracy.with_errors(pairs),
    )
    medians = dict(
        map(tuple, error_median.median_errors(predictions, sales, ["kind"]).collect())
    )

    errors = {}
    for kind, listing, prices in predicted_prices:
        errors.setdefault(kind, []).append(
            np.abs(prices[:, None] - sale_prices[listing]).ravel()
        )
    assert medians == {
        kind: np.median(np.concatenate(parts)) for kind, parts in errors.items()
    }
    assert (
        captured_pairs[0].count()
        <= 2 * error_median.LISTED_PER_PREDICTION * len(rows)
        < size**2 / 4
    )


def test_count_pairs_by_deadline_avoids_join_explosion(spark):
    size = 5000
    sales = spark.range(size).selectExpr(
        "'' AS external_id",
        "double(id * 37 % 1009) AS sale_price_yen",
        "if(id % 50 > 0, timestamp_seconds(id * 7 % 3001), NULL) AS ts_utc",
    )
    predictions = spark.range(size).selectExpr(
        "'' AS external_id",
        "double(id % 800) AS prediction_yen",
        "timestamp_seconds(id % 3200 - 100) AS deadline",
    )
    pairs = (
        accuracy.count_pairs_by_deadline(predictions, sales.union(sales))
        .toArrow()
        .to_pandas()
    )
    assert len(pairs) <= 2 * accuracy.CROWDED_PRICES * size

    ids = np.arange(size)
    timestamped_ids = ids[ids % 50 > 0, None]
    is_timely = timestamped_ids * 7 % 3001 <= ids % 3200 - 100
    total_error = np.abs(timestamped_ids * 37 % 1009 - ids % 800)[is_timely].sum()
    timely, late = (pairs[pairs.is_timely.eq(value)] for value in (True, False))
    assert (timely.copies.sum(), late.copies.sum()) == (
        2 * is_timely.sum(),
        2 * (~is_timely).sum(),
    )
    assert pairs.copies.sum() == 2 * size**2
    assert (timely.copies * timely.abs_error).sum() == pytest.approx(
        2 * total_error, rel=1e-12
    )


@pytest.mark.parametrize("name", ["top_wards", "best_worst_wards"])
def test_scan_pushes_down_time_filter_and_prunes_nested_columns(
    spark, small_dir, everything_is_large, name
):
    [scan] = [
        line
        for line in get_physical_plan(JOBS[name](spark, small_dir)).splitlines()
        if "prediction_log" in line
    ]
    assert "GreaterThanOrEqual(ts_utc" in scan
    assert (
        "city_ward:string" in scan
        and "prefecture" not in scan
        and "latency_ms" not in scan
    )


def test_date_partitioned_log_reads_only_boundary_and_window_partitions(spark, data):
    for day in (0, 20, 40):
        append_rows(data / "rows" / str(day), prediction_log=[prediction(at(days=day))])
        df = spark.read.parquet(f"{data}/rows/{day}/prediction_log.parquet")
        df.write.parquet(
            f"{data}/prediction_log.parquet/event_date={at(days=day).date()}"
        )
    (data / "prediction_log.parquet/event_date=2025-01-01").mkdir()
    assert read_log(spark, str(data)).dates == (at().date(), at(days=40).date())

    df.withColumn("ts_utc", F.lit(at(days=-59))).write.mode("append").parquet(
        f"{data}/prediction_log.parquet/event_date=2025-01-01"
    )
    (data / "prediction_log.parquet/event_date=2025-03-21/damaged.parquet").write_text(
        "Made-up damage: not Parquet."
    )
    assert read_log(spark, str(data)).last_days(7).count() == 1


def test_cleaning_parses_each_number_once_and_does_not_shuffle(spark, small_dir):
    plan = get_physical_plan(
        trades.clean(
            trades.parse_registry_trades(read_table(spark, small_dir, "trades"))
        )
    )
    assert re.findall(r"RLIKE\(trade_price#\d+, (.*?\\z)\)", plan) == [
        PLAIN_NUMBER_PATTERN,
        NUMBER_PATTERN,
    ]
    assert "Exchange" not in plan and "remarks" not in plan


def test_parsing_codegen_stays_within_jit_method_size_limit(spark, small_dir, capsys):
    def read(name):
        return read_table(spark, small_dir, name)

    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        trades.clean(trades.parse_registry_trades(read("trades"))).explain("codegen")
        csv_trades = trade_files.parse_records(
            trade_files.priced_records(CsvTexts(read("trade_files")))
        )
        trades.clean(csv_trades.observe("intake", F.count("*"))).explain("codegen")
        parse_lines(read("log_lines")).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_each_response_is_parsed_once(spark, small_dir):
    parsed = responses.parse_responses(read_table(spark, small_dir, "trade_responses"))
    assert (
        get_physical_plan(responses.explode_records(parsed)).count(
            "StructField(data,ArrayType"
        )
        == 1
    )


def test_each_log_line_is_parsed_once(spark, small_dir):
    plan = get_physical_plan(JOBS["log_line_quality"](spark, small_dir))
    assert plan.count("StructField(ts_utc,StringType") == 1
