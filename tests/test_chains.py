"""Test multi-stage and chained jobs against dense reference models and reference SQL."""

import json
from datetime import UTC, date, datetime, time, timedelta

import pandas as pd
import pytest

from tests.brute_force import NUMBERS, DenseRidge
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    prediction,
    make_price_request,
    read_json,
    records,
    make_response,
    run_sql,
    sale,
    make_trade,
    to_sorted_tuples,
)
from tests.test_ridge import six_months_before, approx_yen
from tests.test_trade_jobs import LOCATION_TABLES
from valuewatch.models.normal_equations import SufficientStatistics
from valuewatch.models.registry import ModelRegistry
from valuewatch.operators.responses import ENGLISH_NAMES, TRADE_FIELDS
from valuewatch.plans.common_sql import AGE_BUCKET, IS_TOKYO, LOG
from valuewatch.plans.modelling import (
    from_landing,
    replay,
    retraining,
    scoring,
    training,
)
from valuewatch.plans.modelling.scoring_sql import REQUEST_FEATURES
from valuewatch.plans.monitoring import drift_sql, sales
from valuewatch.plans.monitoring.rebaselining import monitor_and_rebaseline
from valuewatch.plans.monitoring.sales_sql import FEED_BACK_OUTCOMES
from valuewatch.plans.trades.files_sql import ROUTE_TRADE_FILES
from valuewatch.plans.trades.preparation import (
    PREPARED_COLUMNS,
    prepare_trades,
    load_prepared_trades,
)
from valuewatch.plans.trades.preparation_sql import PREPARE_TRADE_FOLDER, PREPARE_TRADES
from valuewatch.sources import sinks, storage

WARDS = ("柊沢区", " 柊沢区 ", 'two\nlines, "quoted"', "carriage\r\nreturns\r")


def make_varied_trade(index):
    numeric_fields = {
        "area": str(60 + index),
        "trade_price": f"{30 + index * index % 17}e6",
    }
    return make_trade(
        index,
        municipality=WARDS[index % 4],
        period_raw=f"202{2 + index % 3}{1 + index % 4}",
        **numeric_fields,
    )


def test_land_prepare_train_is_idempotent(spark, data, out):
    japanese_names = {english: source for source, english in ENGLISH_NAMES.items()}
    trades = [make_varied_trade(i) for i in range(60)] + [
        make_trade(60, trade_price="n/a")
    ]
    api_records = [
        {TRADE_FIELDS[name]: row[name] for name in TRADE_FIELDS if name in row}
        for row in trades
    ]
    responses = [
        make_response(1, api_records[:9], page_id=2),
        make_response(2, api_records[:40]),
        make_response(
            3,
            [
                {japanese_names[name]: text for name, text in row.items()}
                for row in api_records[40:]
            ],
            city_code="26701",
        ),
        make_response(4, api_records, city_code="99999"),
        make_response(5, [{"種類": "土地"}], from_period=20191),
    ]
    prepared = run_sql(
        append_rows(data / "plain", trades=trades), PREPARE_TRADES
    ).to_pandas()
    reference_model = DenseRidge(prepared[prepared.split == "train"])
    expected = [("13", 20191, 20222, 1, 0, 0, None, None)]
    for code, n_landed, mask in (
        ("13", 40, prepared.trade_id < 40),
        ("26", 21, prepared.trade_id >= 40),
    ):
        splits = [
            prepared[mask & (prepared.split == split)] for split in ("train", "test")
        ]
        expected.append(
            approx_yen(
                (
                    code,
                    20221,
                    20222,
                    n_landed,
                    *map(len, splits),
                    *(reference_model.errors(s)[0] for s in splits),
                )
            )
        )
    data_dir = append_rows(
        data / "fetched", trade_responses=responses, **LOCATION_TABLES
    )
    for _ in range(2):
        assert (
            to_sorted_tuples(from_landing.land_prepare_train(spark, data_dir, str(out)))
            == expected
        )
    assert {
        ward
        for (ward,) in to_sorted_tuples(
            load_prepared_trades(spark, str(out)).rows, "city_ward"
        )
    } == set(WARDS)
    assert len(list(ModelRegistry(spark, str(out)).runs())) == 2
    assert prepare_trades(spark, str(out)).count() == 2 * len(prepared)


def test_each_route_trains_on_its_own_rows_and_features(spark, odd_dir, data, out):
    results = {
        row.pop("route"): row
        for row in records(
            from_landing.train_per_price_source(spark, odd_dir, str(out))
        )
    }
    assert set(results) == {"direct", "normalize", "proxy_area", "proxy_index"}
    routes = dict(
        to_sorted_tuples(run_sql(odd_dir, ROUTE_TRADE_FILES), "file_name", "route")
    )
    for route, result in results.items():
        texts = [
            file["file_text"]
            for file in generate_edge_case_tables()["trade_files"]
            if routes.get(file["file_name"]) == route
        ]
        files = [
            {"file_name": f"{i}.csv", "file_text": text} for i, text in enumerate(texts)
        ]
        prepared = run_sql(
            append_rows(data / route, trade_files=files), PREPARE_TRADE_FOLDER
        ).to_pandas()
        feature_cols = [
            name
            for name in PREPARED_COLUMNS[:10]
            if prepared[prepared.split == "train"][name].notna().any()
        ]
        numeric_cols = [name for name in NUMBERS if name in feature_cols]
        train, test = (
            prepared[prepared.split == split].dropna(subset=numeric_cols)
            for split in ("train", "test")
        )
        errors = (
            DenseRidge(train, numbers=numeric_cols).errors(test)
            if len(train) and len(test)
            else (None, None)
        )
        row_counts = (len(train), len(test), len(prepared) - len(train) - len(test))
        expected = (
            six_months_before(prepared.transaction_date.max()),
            ",".join(sorted(feature_cols)),
            *row_counts,
            *errors,
        )
        assert tuple(result.values())[:-1] == approx_yen(expected)


def test_datasets_without_zoning_ratios_support_training_serving_and_monitoring(
    spark, odd_dir, data, out
):
    header = "prefecture,city_ward,sale_price_yen,transaction_date,exclusive_area_m2,build_year"
    lines = [
        f"東京都,{n % 3}区,{30 + n}e6,202{n % 4}-03-01,{40 + n},{1990 + n % 9}"
        for n in range(40)
    ]
    data_dir = append_rows(
        data,
        trade_files=[{"file_name": "a.csv", "file_text": "\n".join([header, *lines])}],
    )
    result = from_landing.train_per_price_source(spark, data_dir, str(out)).first()
    data_dirs = f"{out}/direct,{odd_dir}"
    ridge = training.train_and_promote(spark, data_dirs, n_rounds=1).first()
    assert (ridge.n_train, ridge.mae) == (
        30,
        pytest.approx(result.mae),
    ) and "ratio" not in result.features
    assert (
        load_prepared_trades(spark, data_dirs).n_kept
        == load_prepared_trades(spark, data_dirs, ["city_ward"]).n_kept
        == 40
    )
    scored_df = scoring.score_requests(spark, odd_dir, registry_dir=f"{out}/direct")
    assert (
        scored_df.where("prediction_yen IS NOT NULL").count() == scored_df.count() > 0
    )


def test_upserted_actuals_and_outcomes_can_replace_source_tables(
    spark, odd_dir, data, out
):
    sales.upsert_actuals(spark, odd_dir, str(out))
    log_dir = append_rows(
        data / "log", prediction_log=generate_edge_case_tables()["prediction_log"]
    )
    outcomes_df = sales.feed_back_outcomes(spark, f"{out},{log_dir}", str(out))
    assert_same_rows(outcomes_df, run_sql(odd_dir, FEED_BACK_OUTCOMES))
    data_dirs = f"{out},{append_rows(data / 'trades', trades=generate_edge_case_tables()['trades'])}"
    assert_same_rows(
        *(
            retraining.retrain_with_outcomes(spark, source)
            for source in (data_dirs, odd_dir)
        )
    )


def test_requests_are_scored_by_production_model_at_request_time(
    spark, data, out, stop_once
):
    months = [date(2025, month, 1) for month in (2, 3, 4, 5)]
    trades = [
        make_varied_trade(i) | {"period_raw": "20243" if i % 3 else "20251"}
        for i in range(45)
    ]
    log = [
        prediction(external_id=str(i), effective_area_m2=70.0 + i) for i in range(30)
    ]
    actuals = [
        sale(str(i), 38e6, ts_utc=at(days=1), delivered_on=months[2]) for i in range(30)
    ]
    month_starts = [datetime.combine(month, time(), UTC) for month in months]
    requests = [
        make_price_request(i, received_at=start) for i, start in enumerate(month_starts)
    ] * 2
    tables = {
        "trades": trades,
        "prediction_log": log,
        "price_requests": [*requests, make_price_request(9, prefecture=None)],
    }
    data_dir = append_rows(data, actuals=actuals, **tables)

    prepared = run_sql(data_dir, PREPARE_TRADES).to_pandas()
    features = run_sql(data_dir, f"{REQUEST_FEATURES} ORDER BY request_id").to_pandas()[
        :1
    ]
    reference_results = []
    for dataset in (
        prepared,
        pd.concat([prepared, run_sql(data_dir, FEED_BACK_OUTCOMES).to_pandas()]),
    ):
        is_train = dataset.transaction_date <= six_months_before(
            dataset.transaction_date.max()
        )
        reference_model = DenseRidge(dataset[is_train])
        reference_results.append(
            (
                reference_model.predict(features)[0],
                reference_model.errors(dataset[~is_train])[0],
            )
        )
    (march_price, march_mae), (may_price, may_mae) = reference_results
    assert may_mae < march_mae
    # February has no training data yet, and April's training data is the same as March's.
    expected = [(0, None, None, None, None)]
    expected += [
        (request_id, march_price, "ridge", month_starts[1], march_mae)
        for request_id in (1, 2)
    ]
    expected.append((3, may_price, "ridge", month_starts[3], may_mae))

    for target, name in (
        (ModelRegistry, "promote_if_better"),
        (sinks, "append_unseen"),
    ):
        with stop_once(target, name, 1):
            replay.retrain_and_serve(spark, data_dir, str(out))
    assert to_sorted_tuples(replay.retrain_and_serve(spark, data_dir, str(out))) == [
        approx_yen(row) for row in expected
    ]
    assert len(list(ModelRegistry(spark, str(out)).runs())) == 3
    assert to_sorted_tuples(
        spark.read.parquet(f"{out}/quarantined_requests.parquet"), "request_id"
    ) == [(9,)]


def test_monthly_run_does_not_read_full_log_or_reaggregate_trades(
    spark, data, monkeypatch
):
    trades = [
        make_varied_trade(i) | {"period_raw": "20241" if i % 3 else "20244"}
        for i in range(45)
    ]
    log = [prediction(external_id=str(i)) for i in range(30)]
    actuals = [
        sale(str(month), 38e6, ts_utc=at(days=1), delivered_on=date(2025, month, 9))
        for month in (3, 4)
    ]
    requests = [
        make_price_request(month, received_at=datetime(2025, month, 2, tzinfo=UTC))
        for month in (4, 5)
    ]
    data_dir = append_rows(
        data,
        trades=trades,
        prediction_log=log,
        actuals=actuals,
        price_requests=requests,
    )
    merge = replay.merge_outcomes
    compute_statistics = SufficientStatistics.of
    joined_counts = []
    aggregated_counts = []

    def track_row_counts(func, counts):
        def wrapper(df, *args, **kwargs):
            counts.append(df.count())
            return func(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        replay, "merge_outcomes", track_row_counts(merge, joined_counts)
    )
    monkeypatch.setattr(
        SufficientStatistics,
        "of",
        track_row_counts(compute_statistics, aggregated_counts),
    )
    assert (
        replay.retrain_and_serve(spark, data_dir)
        .where("prediction_yen IS NOT NULL")
        .count()
        == 2
    )
    assert joined_counts == [1, 1] and sum(aggregated_counts) == len(trades)


def run_weekly_checks_sql(data_dir):
    timestamps = [
        ts.replace(tzinfo=None)
        for (ts,) in to_sorted_tuples(
            run_sql(data_dir, f"WITH {LOG} SELECT ts FROM log")
        )
    ]
    derived_cols = f"{AGE_BUCKET} AS age_bucket, if(prefecture IS NULL, NULL, {IS_TOKYO})::DOUBLE AS is_tokyo"
    numeric_cols = "effective_area_m2, building_age_years, coverage_ratio, floor_area_ratio, is_tokyo"
    categorical_cols = (
        "prefecture, city_ward, property_type, building_structure, age_bucket"
    )

    def build_window_query(end, days):
        predicate = (
            f"ts > TIMESTAMP '{end - timedelta(days)}' AND ts <= TIMESTAMP '{end}'"
        )
        return f"SELECT *, {derived_cols}, 0 AS scope, 0 AS period FROM log WHERE {predicate}"

    monitoring_start = min(timestamps) + timedelta(30)
    baseline_end, checks = max(ts for ts in timestamps if ts < monitoring_start), []
    for sunday in pd.date_range(
        min(timestamps).date(), max(timestamps) + timedelta(7), freq="W-SUN"
    ):
        latest = max(
            (ts for ts in timestamps if sunday - timedelta(7) <= ts < sunday),
            default=None,
        )
        if latest and sunday >= monitoring_start:
            ctes = drift_sql.drift_ctes(
                build_window_query(baseline_end, 30),
                build_window_query(latest, 7),
                numeric_cols,
                categorical_cols,
            )
            scores = to_sorted_tuples(
                run_sql(
                    data_dir, f"WITH {LOG}, {ctes} SELECT {drift_sql.SCORE} FROM scores"
                )
            )
            rebaselined = sum(score[-1] == "ALERT" for score in scores) > 3
            checks += [
                (sunday.date(), *score, baseline_end.replace(tzinfo=UTC), rebaselined)
                for score in scores
            ]
            baseline_end = latest if rebaselined else baseline_end
    return [
        (*check[:4], pytest.approx(check[4], abs=1e-9), *check[5:]) for check in checks
    ]


def test_weekly_checks_refresh_baseline_and_rerun_skips_completed_checks(
    spark, data, out, stop_once
):
    def make_request_fields(day):
        if day < 50:
            return {
                "prefecture": None if day % 7 == 0 else "東京都",
                "effective_area_m2": 50.0 + day % 7,
            }
        return {
            "prefecture": "朧都府",
            "city_ward": f"{day % 2}区",
            "building_age_years": 25.0 + day % 7,
        }

    days = [day for day in range(6, 100) if not 64 <= day < 71]
    data_dir = append_rows(
        data,
        prediction_log=[
            prediction(at(days=day), **make_request_fields(day)) for day in days
        ],
    )
    with stop_once(storage, "write_json", 5):
        monitor_and_rebaseline(spark, data_dir, str(out))
    mtimes = {path: path.stat().st_mtime_ns for path in out.glob("*/*.json")}
    result = to_sorted_tuples(monitor_and_rebaseline(spark, data_dir, str(out)))
    assert result == run_weekly_checks_sql(data_dir) and {
        row[-1] for row in result
    } == {False, True}
    assert result[0][0] == at(days=36).date() and at(days=71).date() not in {
        row[0] for row in result
    }
    assert mtimes and all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
    )
    baseline_names = {
        json.loads(path.read_text())["baseline"]
        for path in out.glob("drift_checks/*.json")
    }
    assert all(
        "is_tokyo" in read_json(out / f"baseline_history/{name}.json")["edges"]
        for name in baseline_names
    )
