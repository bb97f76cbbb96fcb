"""Tests for monitoring job outputs, input validation, overwrite behavior and hand-computed results."""

import json
import math
from datetime import date

import pytest

from tests.support import (
    DEFAULT_PROPERTY,
    append_rows,
    assert_same_rows,
    at,
    make_model_run,
    prediction,
    read_json,
    records,
    sale,
    to_sorted_tuples,
)
from valuewatch.errors import InvalidInputError, JobError, MissingInputError
from valuewatch.plans.monitoring import (
    accuracy,
    dashboard,
    decisions,
    drift,
    ingestion,
    report_history,
    reports,
    sales,
)
from valuewatch.plans.monitoring.distributions import latency_trend
from valuewatch.sources import storage


def test_identical_distributions_have_no_drift_and_reports_are_appended(
    spark, data, out
):
    log = [
        prediction(at(hours=n), effective_area_m2=30.0 + n * n, city_ward=f"{n % 3}区")
        for n in range(7)
    ]
    for _ in range(2):
        report = drift.drift_report(
            spark, append_rows(data, prediction_log=log), str(out)
        )
        assert to_sorted_tuples(report, "value", "status") == [(0.0, "OK")] * 8
    assert (
        to_sorted_tuples(
            report_history.drift_report_rollup(spark, str(out)), "n_features", "n_ok"
        )
        == [(8, 8)] * 2
    )


def test_disjoint_categories_have_maximum_drift(spark, data):
    log = [
        prediction(),
        prediction(
            at(days=60), city_ward="新区", effective_area_m2=500.0, coverage_ratio=None
        ),
    ]
    report = drift.drift_from_launch(spark, append_rows(data, prediction_log=log))
    scores = {row["feature"]: row for row in records(report)}
    assert scores["city_ward"]["value"] == pytest.approx(math.sqrt(math.log(2)))
    assert scores["effective_area_m2"]["value"] == pytest.approx(math.log(1e12))
    assert (scores["coverage_ratio"]["value"], scores["coverage_ratio"]["status"]) == (
        None,
        "OK",
    )
    assert {name for name, row in scores.items() if row["n_outside"]} == {
        "city_ward",
        "effective_area_m2",
    }


def test_stored_baseline_is_used_until_overwritten(spark, data, out):
    def get_ward_status():
        scores = drift.drift_from_launch(spark, str(data), baseline_dir=str(out))
        return scores.where("feature = 'city_ward'").first().status

    append_rows(data, prediction_log=[prediction(None)])
    with pytest.raises(MissingInputError):
        drift.create_baseline(spark, str(data), str(out))
    append_rows(data, prediction_log=[prediction()])
    with pytest.raises(MissingInputError):
        get_ward_status()
    drift.create_baseline(spark, str(data), str(out), from_launch=True)
    append_rows(data, prediction_log=[prediction(at(days=10), city_ward="新区")] * 99)
    assert get_ward_status() == "ALERT"
    drift.create_baseline(spark, str(data), str(out), from_launch=True)
    assert get_ward_status() == "OK"
    drift.create_baseline(spark, str(data), str(out), window_days=5, from_launch=True)
    assert get_ward_status() == "ALERT"


def test_rolling_baseline_in_same_directory_preserves_launch_baseline(
    spark, small_dir, out
):
    drift.create_baseline(spark, small_dir, str(out))
    before = drift.drift_from_launch(spark, small_dir, str(out))
    assert_same_rows(before, drift.drift_from_launch(spark, small_dir))
    reports.monitor_run(spark, small_dir, str(out), with_actuals=False)
    assert_same_rows(drift.drift_from_launch(spark, small_dir, str(out)), before)


def test_baseline_supports_derived_features(spark, data, out):
    drift.create_baseline(
        spark,
        append_rows(data, prediction_log=[prediction()]),
        str(out),
        with_derived=True,
    )
    append_rows(
        data,
        prediction_log=[
            prediction(at(days=60), prefecture="朧都府", building_age_years=30.0)
        ],
    )
    summary = reports.monitor_run(spark, str(data), str(out), create_baseline=False)
    assert to_sorted_tuples(summary, "numeric_alerts", "categorical_alerts") == [(2, 2)]


def test_empty_bins_are_smoothed_with_epsilon(spark, data):
    data_dir = append_rows(
        data,
        prediction_log=[prediction(), prediction(at(days=20), effective_area_m2=90.0)],
    )
    scores = dict(
        to_sorted_tuples(
            drift.drift_report(spark, data_dir, epsilon=0.01), "feature", "value"
        )
    )
    assert scores["effective_area_m2"] == pytest.approx(
        0.5 * math.log(2) + 0.49 * math.log(50)
    )


def test_monitor_run_writes_reports_for_downstream_jobs(spark, data, out):
    log = [
        prediction(
            external_id=str(n), city_ward=f"{n}区", latency_ms=4.0 if n == 5 else 3.0
        )
        for n in range(6)
    ]
    data_dir = append_rows(data, prediction_log=log)
    with pytest.raises(MissingInputError, match="baseline"):
        reports.monitor_run(spark, data_dir, str(out), create_baseline=False)
    unmatched = reports.monitor_run(spark, data_dir, str(out))
    assert to_sorted_tuples(unmatched) == [(at(), 6, 3.0, 3.75, 4.0, 0, 0, 0, None, 0)]
    assert not list(out.glob("report_files/mae_by_ward_*"))

    append_rows(data, actuals=[sale("0", 59e6), sale("1", 47e6)])
    matched = reports.monitor_run(spark, data_dir, str(out), create_baseline=False)
    assert to_sorted_tuples(matched, "n_matches", "mae", "mae_by_ward_rows") == [
        (2, 6e6, 2)
    ]
    summary = read_json(max(out.glob("report_files/summary_*.json")))
    assert [
        row.city_ward
        for row in spark.read.csv(summary["mae_by_ward_csv"], header=True).collect()
    ] == ["1区", "0区"]
    assert spark.read.csv(summary["drift_csv"], header=True).columns == [
        "feature",
        "type",
        "metric",
        "value",
        "status",
    ]
    series = report_history.monitor_summary_series(spark, str(out))
    assert to_sorted_tuples(series, "is_latest", "p95_ms") == [
        (False, 3.75),
        (True, 3.75),
    ]
    assert to_sorted_tuples(
        reports.analysis_report(spark, str(out)).groupBy("section").count()
    ) == [("drift", 8)]


def test_actuals_without_price_column_are_treated_as_empty(spark, data):
    (data / "actuals").mkdir()
    (data / "actuals" / "week.csv").write_text("external_id,price\na,1\n")
    assert (
        reports.monitor_run(spark, append_rows(data, prediction_log=[prediction()]))
        .first()
        .n_matches
        == 0
    )


def test_analysis_report_tolerates_unreadable_inputs_and_overwrites_output(
    spark, odd_dir, data, out
):
    reports.analysis_report(spark, odd_dir, str(out))
    sections_path = read_json(out / "analysis_report/headline.json")["sections"]
    assert (
        spark.read.parquet(f"{out}/analysis_report/{sections_path}")
        .where("lower_edge < upper_edge")
        .count()
        == 60
    )
    assert (
        read_json(out / "analysis_report/headline.json")["latest_summary"][
            "generated_at_utc"
        ]
        == "yesterday"
    )
    (data / "prediction_log.parquet").write_text("Made-up damage: this is not Parquet.")
    runs = [
        make_model_run("20250101T000000Z", 5e6),
        make_model_run("20250108T000000Z", 4e6, tag="trees"),
    ]
    report = reports.analysis_report(
        spark, append_rows(data, model_runs=runs), str(out)
    )
    assert to_sorted_tuples(report, "section", "value") == [
        ("model_mae", 4e6),
        ("model_mae", 5e6),
    ]
    headline = read_json(out / "analysis_report/headline.json")
    assert (headline["production_model"]["tag"], headline["latest_summary"]) == (
        "trees",
        None,
    )


def test_non_input_failure_preserves_previous_report(spark, odd_dir, out, monkeypatch):
    def raise_job_error(_):
        raise JobError("Made-up failure: there is no shared folder.")

    reports.analysis_report(spark, odd_dir, str(out))
    headline = read_json(out / "analysis_report/headline.json")
    failures = [
        (storage, "shared_folder", raise_job_error),
        (
            reports,
            "_daily_volume",
            lambda *_: spark.range(1).selectExpr(
                "string(raise_error('Made-up failure')) item"
            ),
        ),
    ]
    for module, name, replacement in failures:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="Made-up failure"
        ):
            patch.setattr(module, name, replacement)
            reports.analysis_report(spark, odd_dir, str(out))
        assert read_json(out / "analysis_report/headline.json") == headline


def test_dashboard_date_range_is_inclusive(spark, data, out):
    timestamps = [at(microseconds=-1), at(), at(days=2, microseconds=-1), at(days=2)]
    data_dir = append_rows(
        data,
        prediction_log=[
            prediction(ts, city_ward=ward) for ts, ward in zip(timestamps, "dcba")
        ],
    )
    date_range = {"first_date": date(2025, 3, 1), "last_date": date(2025, 3, 2)}
    tiles = dashboard.dashboard_refresh(spark, data_dir, str(out), **date_range).where(
        "property_type = 'All'"
    )
    expected = [("All", 2, 0.0002), ("b", 1, 0.0002), ("c", 1, 0.0002)]
    assert (
        to_sorted_tuples(tiles, "city_ward", "n_predictions", "cost_per_1k") == expected
    )
    assert [
        row.choice
        for row in spark.read.parquet(f"{out}/filter_options.parquet").collect()
    ] == ["b", "c", "マンション"]
    assert read_json(out / "log_dates.json") == {
        "first_date": "2025-02-28",
        "last_date": "2025-03-03",
    }
    ward_histograms = dashboard.dashboard_histograms(
        spark, data_dir, city_ward="b", property_type="All", **date_range
    )
    assert to_sorted_tuples(ward_histograms.where("n > 0"), "column_name", "n") == [
        ("latency_ms", 1),
        ("prediction_yen", 1),
    ]


def test_mae_by_ward_is_written_in_ascending_order(spark, odd_dir, out):
    ward_errors = accuracy.mae_by_ward(spark, odd_dir, str(out))
    [path] = out.glob("report_files/mae_by_ward_*.csv")
    csv_rows = spark.read.csv(str(path), header=True, escape='"').collect()
    assert [float(row.MAE) for row in csv_rows] == sorted(
        row.mae for row in ward_errors.collect()
    )


def test_any_fired_trigger_recommends_retraining(spark, data, out):
    runs = [make_model_run("20250101T000000Z", 10e6)]
    data_dir = append_rows(
        data,
        prediction_log=[prediction()],
        actuals=[sale("a", 62e6)],
        model_runs=runs,
        report_files=[],
    )
    decisions.retrain_triggers(spark, data_dir, str(out))
    assert read_json(out / "retrain_recommendation.json")["retrain"] is False
    decisions.retrain_triggers(
        spark, append_rows(data, actuals=[sale("a", 63e6)]), str(out)
    )
    recommendation = read_json(out / "retrain_recommendation.json")
    assert (recommendation["retrain"], recommendation["triggers"]) == (
        True,
        ["mae_degraded"],
    )


def test_raw_logs_are_ingested_into_monitoring_table(spark, data, out):
    with pytest.raises(MissingInputError):
        ingestion.ingest_prediction_log(spark, str(data), str(out))
    (data / "log_lines").mkdir()
    # Synthetic log lines; the first ones are intentionally malformed.
    (data / "log_lines" / "a.jsonl").write_text('{"ts_utc": "2025-03-01T\n\n')
    with pytest.raises(MissingInputError):
        ingestion.ingest_prediction_log(spark, str(data), str(out))
    line = json.dumps(
        {
            "ts_utc": "2025-03-01T23:00:00",
            "request": DEFAULT_PROPERTY,
            "latency_ms": "7.5",
        }
    )
    (data / "log_lines" / "b.jsonl").write_text(f"{line}\n{line}\n{{}}\n")
    for _ in range(2):
        ingestion.ingest_prediction_log(spark, str(data), str(out))
    assert (out / "flat_log.parquet" / "event_date=2025-03-01").is_dir()
    assert to_sorted_tuples(
        latency_trend(spark, str(out)), "event_date", "n", "max_ms"
    ) == [(date(2025, 3, 1), 2, 7.5)]
    quarantined = spark.read.parquet(f"{out}/quarantined_lines.parquet")
    assert to_sorted_tuples(quarantined, "reason") == [
        ("bad_time",),
        ("blank",),
        ("malformed",),
    ]


def test_appended_and_new_log_files_are_ingested_incrementally(spark, data, out):
    def ingest(subdir, *latencies):
        # Synthetic log lines, plus one intentionally malformed line.
        lines = [
            json.dumps({"ts_utc": "2025-03-01T23:00:00", "latency_ms": ms})
            for ms in latencies
        ] + ["{"]
        (data / subdir / "log_lines").mkdir(parents=True, exist_ok=True)
        (data / subdir / "log_lines" / "log.jsonl").write_text("\n".join(lines))
        ingestion.ingest_prediction_log(spark, str(data / subdir), str(out))
        return [
            ms
            for (ms,) in to_sorted_tuples(
                spark.read.parquet(f"{out}/flat_log.parquet"), "latency_ms"
            )
        ]

    assert ingest("first", 1, 2) == [1, 2]
    assert ingest("first", 1, 2, 2) == [1, 2, 2]
    for _ in range(2):
        assert ingest("late", 1, 3) == [1, 1, 2, 2, 3]
    assert spark.read.parquet(f"{out}/quarantined_lines.parquet").count() == 2


def test_upsert_is_independent_of_delivery_order(spark, odd_dir, data, out, stop_once):
    actuals = records(spark.read.parquet(f"{odd_dir}/actuals.parquet"))
    first_dir, second_dir, third_dir = (
        append_rows(
            data / str(day),
            actuals=[row for row in actuals if row["delivered_on"] == day],
        )
        for day in sorted({row["delivered_on"] for row in actuals})
    )
    sales.upsert_actuals(spark, third_dir, str(out))
    with stop_once(storage, "write_json"):
        sales.upsert_actuals(spark, first_dir, str(out))
    for data_dir in (first_dir, third_dir, second_dir):
        merged = sales.upsert_actuals(spark, data_dir, str(out))
    assert_same_rows(merged, sales.upsert_actuals(spark, odd_dir))
    invalid_rows = [
        row
        for row in actuals
        if not row["external_id"] or not math.isfinite(row["sale_price_yen"] or 0)
    ]
    null_price_rows = [
        row for row in actuals if row["external_id"] and row["sale_price_yen"] is None
    ]
    assert spark.read.parquet(f"{out}/rejected_sales.parquet").count() == len(
        invalid_rows
    ) + len(null_price_rows)


def test_csv_deliveries_are_parsed_with_per_file_headers(spark, data):
    (data / "sales_2025-03-10.csv").write_text(
        "external_id,sale_price_yen\na,1\nb,2\nc,n/a\n", encoding="utf-8-sig"
    )
    (data / "sales_2025-03-17.csv").write_text(
        "ts_utc, sale_price_yen ,external_id\n2025-03-01T00:00:00Z,5,a\n"
    )
    assert to_sorted_tuples(
        sales.upsert_actuals(spark, str(data), deliveries_dir=str(data))
    ) == [
        ("a", 5, at(), None, date(2025, 3, 17), date(2025, 3, 10)),
        ("b", 2, None, None, date(2025, 3, 10), date(2025, 3, 10)),
    ]
    (data / "sales_2025-03-24.csv").write_text("id,sale_price_yen\na,1\n")
    with pytest.raises(InvalidInputError, match="external_id"):
        sales.upsert_actuals(spark, str(data), deliveries_dir=str(data))


def test_corrected_sale_replaces_its_training_rows(spark, data, out):
    log = [prediction(external_id=listing) for listing in "abc"]
    initial_dir = append_rows(
        data / "first", prediction_log=log, actuals=list(map(sale, "abc"))
    )
    sales.feed_back_outcomes(spark, initial_dir, str(out))
    corrected_dir = append_rows(
        data / "later", prediction_log=log, actuals=[sale("a", 70e6), sale("b", 0.0)]
    )
    for _ in range(2):
        outcomes = sales.feed_back_outcomes(spark, corrected_dir, str(out))
        assert to_sorted_tuples(outcomes, "external_id", "sale_price_yen") == [
            ("a", 70e6),
            ("c", 60e6),
        ]
