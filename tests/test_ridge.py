"""Test the ridge model and every job that uses it against a dense least-squares reference model."""

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import NUMBERS, DenseRidge
from tests.support import (
    append_rows,
    assert_same_rows,
    read_json,
    records,
    run_sql,
    make_trade,
    to_sorted_tuples,
)
from valuewatch.errors import MissingInputError
from valuewatch.models.encoding import Encoding, filter_complete_rows
from valuewatch.models.normal_equations import SufficientStatistics
from valuewatch.models.registry import ModelRegistry
from valuewatch.models.ridge import RidgeModel
from valuewatch.operators import joins, linear_system
from valuewatch.plans.common_sql import AGE_BUCKET, IS_TOKYO, PAIRS
from valuewatch.plans.modelling import retraining, scoring, training
from valuewatch.plans.modelling.scoring_sql import REQUEST_FEATURES
from valuewatch.plans.monitoring.sales_sql import FEED_BACK_OUTCOMES
from valuewatch.plans.trades.preparation import load_prepared_trades
from valuewatch.plans.trades.preparation_sql import PREPARE_TRADES
from valuewatch.streaming.scoring import stream_score_requests


def approx_yen(expected):
    if isinstance(expected, tuple):
        return tuple(
            approx_yen(value) if isinstance(value, float) else value
            for value in expected
        )
    return pytest.approx(expected, rel=1e-8, abs=0.01)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trades(data_dir):
    return run_sql(data_dir, PREPARE_TRADES).to_pandas().dropna(subset=NUMBERS)


@pytest.fixture(scope="module")
def dense(trades):
    return DenseRidge(trades[trades.split == "train"])


def six_months_before(day):
    return (pd.Timestamp(day) - pd.DateOffset(months=6)).date()


def test_weights_and_reloaded_model_match_reference(spark, data_dir, dense, out):
    assert dict(
        to_sorted_tuples(training.train_ridge(spark, data_dir, str(out)))
    ) == approx_yen(dense.terms())
    [metadata] = map(read_json, out.glob("model_runs/*/metadata.json"))
    prepared = load_prepared_trades(spark, data_dir)
    assert (
        metadata["n_left_out"]
        == prepared.train.count() - filter_complete_rows(prepared.train).count()
        > 0
    )
    predictions = (
        ModelRegistry(spark, str(out))
        .load(metadata)
        .predict(filter_complete_rows(prepared.rows))
        .toArrow()
        .to_pandas()
    )
    assert predictions.prediction_yen.to_numpy() == approx_yen(
        dense.predict(predictions)
    )


def test_evaluation_metrics_match_reference(spark, data_dir, trades, dense):
    groups = pd.concat(
        [trades.assign(kind=trades.property_type), trades.assign(kind="All")]
    ).groupby(["split", "kind"])
    results = {
        (row["split"], row["property_type"]): row
        for row in records(training.evaluate_ridge(spark, data_dir))
    }
    assert results.keys() == groups.groups.keys()
    for key, rows in groups:
        price = rows.sale_price_yen
        mae, rmse = dense.errors(rows)
        mape = 100 * ((price - dense.predict(rows)).abs() / price).mean()
        r2 = 1 - rmse**2 / price.var(ddof=0) if price.nunique() > 1 else None
        assert list(results[key].values())[2:] == pytest.approx(
            [len(rows), mae, rmse, mape, r2], rel=1e-8
        )


@pytest.mark.parametrize("job", [scoring.score_requests, stream_score_requests])
def test_request_predictions_match_reference(spark, data_dir, dense, job):
    valid_requests = run_sql(
        data_dir, f"{REQUEST_FEATURES} ORDER BY request_id"
    ).to_pandas()
    predictions = job(spark, data_dir).toArrow().to_pandas().sort_values("request_id")
    assert predictions.request_id.tolist() == valid_requests.request_id.tolist()
    assert set(predictions.model_tag) == {"ridge"}
    assert predictions.prediction_yen.to_numpy() == approx_yen(
        dense.predict(valid_requests)
    )


def test_backtest(spark, data_dir, trades):
    dates, expected = trades.transaction_date, []
    for as_of in dates.groupby([day.year for day in dates]).max():
        cutoff = six_months_before(as_of)
        train = trades[dates <= cutoff]
        test = trades[(dates > cutoff) & (dates <= as_of)]
        if len(train):
            mae, rmse = DenseRidge(train).errors(test)
            expected.append(
                (
                    as_of,
                    len(train),
                    len(test),
                    mae,
                    rmse,
                    all(mae < row[3] for row in expected),
                )
            )
    assert to_sorted_tuples(retraining.rolling_backtest(spark, data_dir)) == [
        approx_yen(row) for row in expected
    ]


def test_retraining_with_outcomes(spark, data_dir, trades, out):
    outcomes = run_sql(data_dir, FEED_BACK_OUTCOMES).to_pandas().dropna(subset=NUMBERS)
    combined = pd.concat([trades, outcomes])
    cutoff = six_months_before(combined.transaction_date.max())
    test = combined[combined.transaction_date > cutoff]
    expected = []
    for name, rows in (("trades_only", trades), ("with_outcomes", combined)):
        train = rows[rows.transaction_date <= cutoff]
        expected.append(
            (name, cutoff, len(train), len(test), *DenseRidge(train).errors(test))
        )
    best_candidate = min(expected, key=lambda row: row[4])[0]
    result = retraining.retrain_with_outcomes(spark, data_dir, str(out))
    assert to_sorted_tuples(result) == [
        approx_yen((*row, row[0] == best_candidate)) for row in expected
    ]
    assert read_json(out / "production.json")["candidate"] == best_candidate
    assert len(list(out.glob("model_runs/*/metadata.json"))) == 2


def test_shadow_scoring(spark, data_dir, dense):
    query = f"""
        WITH {PAIRS} SELECT *, {AGE_BUCKET} AS age_bucket, {IS_TOKYO} AS is_tokyo FROM pairs
        WHERE building_age_years + effective_area_m2 IS NOT NULL"""
    pairs = run_sql(data_dir, query).to_pandas()
    pairs = pairs.fillna(
        {"coverage_ratio": 60, "floor_area_ratio": 200, "model_tag": "unknown"}
    )
    expected = [
        (
            tag,
            len(rows),
            rows.abs_error.mean(),
            dense.errors(rows)[0],
            np.abs(rows.prediction_yen - dense.predict(rows)).mean(),
        )
        for tag, rows in pairs.groupby("model_tag")
    ]
    assert to_sorted_tuples(retraining.shadow_score_log(spark, data_dir)) == [
        approx_yen(row) for row in expected
    ]


def test_feature_importance_ranks_top_ten_absolute_weights(spark, data_dir, dense):
    ranked = (
        training.feature_importance(spark, data_dir, n_rounds=3)
        .toArrow()
        .to_pandas()
        .sort_values("place")
    )
    ridge, trees = (ranked[ranked.model_tag == tag] for tag in ("ridge", "trees"))
    weights = sorted(
        (abs(weight) for term, weight in dense.terms().items() if term != "intercept"),
        reverse=True,
    )
    assert ridge.importance.tolist() == approx_yen(weights[:10])
    assert ridge.importance.tolist() == approx_yen(
        [abs(dense.terms()[term]) for term in ridge.term]
    )
    assert (
        trees.importance.is_monotonic_decreasing
        and trees.importance.sum() == pytest.approx(1)
    )


def test_model_matches_reference_when_levels_exceed_collect_and_broadcast_limits(
    spark, data, monkeypatch
):
    monkeypatch.setattr(linear_system, "DIRECT_SOLVE_LIMIT", 0)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    rows = [
        make_trade(
            n,
            municipality=f"{n % 3}区",
            area=f"{60 + n}",
            trade_price=f"{30 + n * n % 17}e6",
            coverage_ratio="0.1",
        )
        for n in range(30)
    ]
    data_dir = append_rows(
        data, trades=[*rows, make_trade(99, period_raw="20241", municipality="新区")]
    )
    prepared = load_prepared_trades(spark, data_dir)
    dense = DenseRidge(prepared.train.toArrow().to_pandas().assign(coverage_ratio=0.0))
    model = training.fit_ridge(prepared)
    assert dict(to_sorted_tuples(model.terms())) == approx_yen(dense.terms())
    predictions = model.predict(prepared.rows).toArrow().to_pandas()
    assert predictions.prediction_yen.to_numpy() == approx_yen(
        dense.predict(predictions)
    )


def test_distributed_elimination_matches_direct_solver(spark, medium_dir, monkeypatch):
    stats = SufficientStatistics.of(
        filter_complete_rows(load_prepared_trades(spark, medium_dir).train)
    )
    direct_weights = dict(to_sorted_tuples(RidgeModel.from_sums(stats).terms()))
    monkeypatch.setattr(linear_system, "DIRECT_SOLVE_LIMIT", 30)
    assert len(direct_weights) > 600 and dict(
        to_sorted_tuples(RidgeModel.from_sums(stats).terms())
    ) == approx_yen(direct_weights)


def test_training_requires_at_least_one_complete_row(spark, data):
    data_dir = append_rows(
        data,
        trades=[make_trade(1, building_year=None), make_trade(2, period_raw="20241")],
    )
    with pytest.raises(MissingInputError):
        training.train_ridge(spark, data_dir)


def test_reloaded_encoding_produces_same_features(spark, odd_dir, out):
    encoded = training.encode_features(spark, odd_dir, str(out))
    reencoded = Encoding.load(spark, f"{out}/encoding").transform(
        filter_complete_rows(load_prepared_trades(spark, odd_dir).rows)
    )
    columns = ["trade_id", "z_area", "level_ids", "n_unseen"]
    assert_same_rows(
        reencoded.withColumnRenamed("effective_area_m2", "z_area").select(columns),
        encoded.select(columns),
    )
