"""Test boundary cases against hand-calculated results: exclusive and inclusive thresholds, month ends and ties."""

import math
from datetime import UTC, date, datetime

import pytest

from tests.support import (
    append_rows,
    at,
    make_model_run,
    prediction,
    sale,
    make_trade,
    to_sorted_tuples,
)
from valuewatch.plans.monitoring import accuracy, dashboard, decisions, drift
from valuewatch.plans.trades.preparation import prepare_index_trades
from valuewatch.streaming.accuracy import stream_match_outcomes
from valuewatch.streaming.metrics import stream_request_rates


def test_alert_grid_thresholds_are_exclusive(spark, data):
    log = [prediction(external_id=None, latency_ms=100.0)] * 98 + [
        prediction(latency_ms=100.0)
    ]
    log.append(prediction(status="error", latency_ms=None, prediction_yen=None))
    runs = [
        make_model_run("20250101T000000Z", 4e6, "b"),
        make_model_run("20250101T000000Z", 8e6, "a"),
        make_model_run("bad", 1.0),
    ]
    data_dir = append_rows(data, prediction_log=log, actuals=[sale()], model_runs=runs)
    assert to_sorted_tuples(decisions.alert_grid(spark, data_dir)) == [
        ("error_rate", 0.01, "OK"),
        ("jsd", 0.0, "OK"),
        ("latency_p95", 100.0, "WARN"),
        ("mae_increase", 0.25, "ALERT"),
        ("psi", 0.0, "OK"),
    ]


def test_ward_degradation_is_measured_only_against_previous_calendar_month(spark, data):
    sales_by_month = {
        "march": (at(), 60e6),
        "april": (at(days=31), 61.4e6),
        "may": (at(days=92, microseconds=-1), 63.2e6),
    }
    sales_by_month["july"] = (at(days=122), 90e6)
    log = [
        prediction(ts, external_id=name, latency_ms=100.0)
        for name, (ts, _) in sales_by_month.items()
    ]
    log.append(prediction(at(days=153), latency_ms=100.5))
    actuals = [sale(name, price) for name, (_, price) in sales_by_month.items()]
    assert to_sorted_tuples(
        decisions.monthly_retrain_rule(
            spark, append_rows(data, prediction_log=log, actuals=actuals)
        )
    ) == [
        (date(2025, 3, 1), 0, 0, 100.0, False),
        (date(2025, 4, 1), 0, 0, 100.0, False),
        (date(2025, 5, 1), 0, 1, 100.0, True),
        (date(2025, 7, 1), 0, 0, 100.0, False),
        (date(2025, 8, 1), 0, 0, 100.5, True),
    ]


def test_prediction_at_promotion_time_is_attributed_to_new_run(spark, data):
    run_specs = {
        "old": ("20250301T000000Z", 10e6),
        "tie": ("20250302T000000Z", 10e6),
        "new": ("20250401T000000Z", 8e6),
    }
    runs = [
        make_model_run(ts, mae, name)
        for name, (ts, mae) in {**run_specs, "idle": ("20260101T000000Z", 1e6)}.items()
    ]
    log = [
        prediction(at(days=days, microseconds=offset_us))
        for days in (0, 31)
        for offset_us in (0, -1)
    ]
    data_dir = append_rows(
        data, prediction_log=log, actuals=[sale("a", 62e6)], model_runs=runs
    )
    run_metrics_df = accuracy.metrics_by_production_run(spark, data_dir)
    assert to_sorted_tuples(
        run_metrics_df, "run_dir", "n_matches", "live_mae", "degraded"
    ) == [
        ("idle", 0, None, False),
        ("new", 1, 12e6, True),
        ("old", 2, 12e6, False),
    ]


def test_six_month_match_window_from_august_31_clamps_to_end_of_february(spark, data):
    cutoff = datetime(2026, 2, 28, 20, tzinfo=UTC)
    sold_at_by_price = {
        52e6: cutoff,
        54e6: at(),
        70e6: cutoff.replace(microsecond=1),
        80e6: None,
    }
    log = [prediction(datetime(2025, 8, 31, 20, tzinfo=UTC), property_type=None)] * 2
    data_dir = append_rows(
        data,
        prediction_log=log,
        actuals=[sale("a", price, ts_utc=ts) for price, ts in sold_at_by_price.items()],
    )
    assert to_sorted_tuples(accuracy.fresh_match_accuracy(spark, data_dir)) == [
        ("unknown", 4, 2, 2, 3e6)
    ]


def test_high_mae_wards_excludes_exactly_20_percent_and_counts_sale_once_per_prediction(
    spark, data
):
    log = [
        prediction(city_ward="on", prediction_yen=40e6),
        prediction(external_id="c", city_ward=None),
    ]
    log += [
        prediction(external_id=listing_id, city_ward="over") for listing_id in "bbcd"
    ]
    actuals = [sale("a", 50e6), sale("b", 20e6), sale("c", 40e6), sale("d", 100e6)]
    high_mae_df = accuracy.high_mae_wards(
        spark, append_rows(data, prediction_log=log, actuals=actuals)
    )
    assert to_sorted_tuples(high_mae_df) == [("over", 4, 30e6, 30e6)]


def test_live_metrics_cover_eight_dates_and_exclude_zero_prices_from_mape(spark, data):
    log = [
        prediction(at(microseconds=-1)),
        prediction(),
        prediction(at(days=7), external_id="b", city_ward="All"),
    ]
    data_dir = append_rows(
        data, prediction_log=log, actuals=[sale("a", 40e6), sale("b", 0.0)]
    )
    metrics_df = (
        dashboard.live_metrics(spark, data_dir)
        .where("property_type = 'All'")
        .drop("property_type")
    )
    expected_overall = ("All", 2, 30e6, pytest.approx(math.sqrt(1300e12)), 25.0, 30e6)
    assert to_sorted_tuples(metrics_df) == [
        expected_overall,
        ("柊沢区", 1, 10e6, 10e6, 25.0, 10e6),
    ]


def test_drift_uses_separate_baseline_per_prefecture(spark, data):
    log = [
        prediction(at(days=day), effective_area_m2=area)
        for day, area in ((0, 1.0), (23, 40.0), (30, 80.0))
    ]
    log += [
        prediction(at(days=30), prefecture="small"),
        prediction(at(days=23), prefecture="quiet"),
    ]
    scores_df = drift.drift_by_prefecture(
        spark, append_rows(data, prediction_log=log)
    ).where("feature = 'effective_area_m2'")
    psi = pytest.approx(0.5 * math.log(2) + 0.5 * math.log(0.5e12))
    expected = [("small", 0.0, "OK", 1, 1), ("東京都", psi, "ALERT", 2, 1)]
    assert (
        to_sorted_tuples(
            scores_df, "prefecture", "value", "status", "n_baseline", "n_recent"
        )
        == expected
    )


def test_train_serve_drift_imputes_default_ratios_and_preserves_request_categories(
    spark, data
):
    home_features = {
        "property_type": "戸建て",
        "effective_area_m2": 100.0,
        "building_age_years": 12.0,
    }
    log = [
        prediction(
            building_structure="SRC",
            coverage_ratio=None,
            floor_area_ratio=None,
            **home_features,
        )
    ]
    trades = [
        make_trade(1, structure_raw="SRC"),
        make_trade(2, period_raw="20241", prefecture="朧都府"),
    ]
    data_dir = append_rows(
        data, prediction_log=[*log, prediction(request=None)], trades=trades
    )
    scores = dict(
        to_sorted_tuples(drift.train_serve_drift(spark, data_dir), "feature", "value")
    )
    assert scores.pop("building_structure") == pytest.approx(math.sqrt(math.log(2)))
    assert list(scores.values()) == [0.0] * 9


def test_proxy_prices_apply_only_to_unpriced_files_and_cutoff_clamps_to_month_end(
    spark, data
):
    rows = [
        ("index", "2024-08-31", None, None, math.nan),
        ("index", "2024-02-29", 5.0, 2.0, None),
        ("priced", "2024-03-01", 100.0, 2.0, 1_000_001.0),
        ("priced", "2024-03-01", 100.0, 2.0, 1_000_000.0),
        ("priced", "2024-03-01", 100.0, 2.0, None),
        ("index", "2024-08-31", 40.0, None, None),
    ]
    columns = (
        "source_file",
        "transaction_date",
        "exclusive_area_m2",
        "ward_price_index_t",
        "sale_price_yen",
    )
    location = {"prefecture": "東京都", "city_ward": "柊沢区"}
    index_trades = [
        {"record_id": record_id, **location, **dict(zip(columns, row))}
        for record_id, row in enumerate(rows)
    ]
    prepared_df = prepare_index_trades(
        spark, append_rows(data, index_trades=index_trades)
    )
    assert to_sorted_tuples(
        prepared_df,
        "record_id",
        "sale_price_yen",
        "is_proxy",
        "effective_area_m2",
        "split",
    ) == [
        (1, 100e6, True, 10, "train"),
        (2, 1_000_001, False, 100, "test"),
        (5, 400e6, True, 40, "test"),
    ]


def test_rate_window_includes_start_and_excludes_end(spark, data):
    log = [prediction(), prediction(at(minutes=5, microseconds=-1), status=None)]
    log.append(prediction(at(minutes=5), status="error"))
    rates = {
        row[0]: row[1:]
        for row in to_sorted_tuples(
            stream_request_rates(spark, append_rows(data, prediction_log=log))
        )
    }
    assert sorted(rates) == [at(minutes=minute) for minute in range(-4, 6)]
    assert rates[at()] == (2, 1 / 300, 0, 0.2, 0.5, 0)
    assert rates[at(minutes=1)] == (2, 0, 1 / 300, 0, 0, 0.5)


def test_sale_exactly_180_days_from_prediction_matches_in_either_arrival_order(
    spark, data, out
):
    sale_times = [
        at(days=180 * sign, microseconds=offset_us * sign)
        for sign in (-1, 1)
        for offset_us in (0, 1)
    ]
    data_dir = append_rows(
        data, prediction_log=[], actuals=[sale(ts_utc=ts) for ts in sale_times[:2]]
    )
    stream_match_outcomes(spark, data_dir, str(out))
    stream_match_outcomes(
        spark, append_rows(data, prediction_log=[prediction()]), str(out)
    )
    matches_df = stream_match_outcomes(
        spark,
        append_rows(data, actuals=[sale(ts_utc=ts) for ts in sale_times[2:]]),
        str(out),
    )
    assert to_sorted_tuples(matches_df, "sold_at", "abs_error") == [
        (at(days=-180), 10e6),
        (at(days=180), 10e6),
    ]
