"""Test model registration, promotion and serving, and the end-to-end pipeline."""

import json
import shutil

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_rows,
    assert_same_rows,
    make_price_request,
    read_json,
    records,
    run_sql,
    to_sorted_tuples,
)
from valuewatch.errors import InvalidInputError, JobError, MissingInputError
from valuewatch.models.encoding import filter_complete_rows
from valuewatch.models.registry import ModelRegistry, Run
from valuewatch.models.ridge import RidgeModel
from valuewatch.operators.trades import SplitTrades
from valuewatch.plans.end_to_end import end_to_end_run
from valuewatch.plans.modelling import history, retraining, scoring, training
from valuewatch.plans.monitoring.drift_sql import DRIFT_REPORT
from valuewatch.plans.trades.preparation import prepare_trades, load_prepared_trades
from valuewatch.plans.trades.preparation_sql import PREPARE_TRADES
from valuewatch.sources import storage


@pytest.fixture(scope="module")
def trades(spark, odd_dir):
    return load_prepared_trades(spark, odd_dir)


@pytest.fixture(scope="module")
def ridge(trades):
    return training.fit_ridge(trades)


def record_and_promote_if_better(registry, model, mae):
    return registry.promote_if_better(
        registry.record(Run(model, 1.0, 10, mae, mae, 12.0))
    )


def test_promotion_requires_strictly_lower_mae_and_matches_timeline(spark, ridge, out):
    registry = ModelRegistry(spark, str(out))
    promotions = [
        record_and_promote_if_better(registry, ridge, mae)
        for mae in (5e6, 5e6, 6e6, 4e6)
    ]
    assert promotions == [True, False, False, True]
    assert not record_and_promote_if_better(registry, ridge, None)
    timeline = records(history.promotion_timeline(spark, str(out)).orderBy("saved_at"))
    assert [run["promoted"] for run in timeline] == promotions
    assert timeline[-1]["production_run_dir"] == registry.production()["run_dir"]


# Synthetic examples of corrupt production metadata.
@pytest.mark.parametrize(
    "text",
    [
        '{"tag": "ri',
        "[]",
        '{"test_metrics": {"mae": NaN}}',
        json.dumps({"test_metrics": "lost"}),
    ],
)
def test_unreadable_production_mae_is_treated_as_infinite(spark, ridge, out, text):
    registry = ModelRegistry(spark, str(out))
    record_and_promote_if_better(registry, ridge, 1.0)
    (out / "production.json").write_text(text)
    assert record_and_promote_if_better(registry, ridge, 9e9)


def test_interrupted_registration_leaves_production_model_usable(
    spark, ridge, out, stop_once
):
    registry = ModelRegistry(spark, str(out))
    record_and_promote_if_better(registry, ridge, 5e6)
    with stop_once(storage, "write_json"):
        record_and_promote_if_better(registry, ridge, 1e6)
    assert isinstance(registry.load_production(), RidgeModel)
    assert to_sorted_tuples(history.model_history(spark, str(out)), "mae") == [(5e6,)]


def test_importance_explanation_and_shadow_scoring_reuse_registered_models(
    spark, odd_dir, trades, ridge, out
):
    registry = ModelRegistry(spark, str(out))
    record_and_promote_if_better(registry, ridge, 5e6)
    with pytest.raises(MissingInputError, match="trees"):
        training.feature_importance(spark, odd_dir, registry_dir=str(out))
    trees = training.fit_trees(trades, n_rounds=2)
    assert not record_and_promote_if_better(registry, trees, 6e6)
    (out / "model_runs" / "29990101T000000Z_trees").mkdir()

    importance_df = training.feature_importance(
        spark, str(out), registry_dir=str(out)
    ).where("model_tag = 'trees'")
    assert_same_rows(importance_df.select("term", "importance"), trees.importances())
    columns = ["request_id", "prediction_yen"]
    explanations_df = scoring.explain_tree_prices(spark, odd_dir, registry_dir=str(out))
    assert_same_rows(
        explanations_df.select(columns),
        trees.predict(scoring.request_features(spark, odd_dir)).select(columns),
    )
    first_df = explanations_df.orderBy("request_id").limit(1)
    single_request_df = scoring.explain_tree_prices(
        spark, odd_dir, request_id=first_df.first().request_id, registry_dir=str(out)
    )
    assert_same_rows(single_request_df, first_df)
    shadow_scores_df = retraining.shadow_score_log(
        spark, odd_dir, registry_dir=str(out)
    )
    assert_same_rows(shadow_scores_df, retraining.shadow_score_log(spark, odd_dir))


def write_datasets(trades, output_dir, *columns):
    paths = {"train_path": f"{output_dir}/train", "test_path": f"{output_dir}/test"}
    for df, path in zip((trades.train, trades.test), paths.values()):
        df.select(*columns).write.parquet(path)
    return paths


@pytest.mark.parametrize("feature", ["city_ward", "building_age_years"])
def test_training_uses_available_features(spark, trades, data, out, feature):
    paths = write_datasets(trades, data, feature, "sale_price_yen")
    ridge, trees = records(
        training.train_and_promote(spark, str(data), str(out), n_rounds=2, **paths)
    )
    assert ridge["promoted"]
    assert (
        trees["promoted"]
        == trees["is_best"]
        == (trees["mae"] < ridge["mae"])
        != ridge["is_best"]
    )
    assert (
        ridge["n_train"]
        == (
            trades.train
            if feature == "city_ward"
            else trades.train.dropna(subset=feature)
        ).count()
    )
    summary = read_json(out / "training_summary.json")
    assert [*summary["features"]["categorical"], *summary["features"]["numeric"]] == [
        feature
    ]
    assert summary["best_model"] == read_json(out / "production.json")["tag"]


def test_training_accepts_csv_datasets(spark, trades, data):
    columns = ["property_type", "building_age_years", "sale_price_yen"]
    parquet_paths = write_datasets(trades, data, *columns)
    for path in parquet_paths.values():
        spark.read.parquet(path).write.csv(f"{path}.csv", header=True)
    csv_paths = {name: f"{path}.csv" for name, path in parquet_paths.items()}
    results = [
        training.train_and_promote(spark, str(data), n_rounds=1, **paths)
        for paths in (csv_paths, parquet_paths)
    ]
    assert_same_rows(
        *(
            result.where("model_tag = 'ridge'").select("n_train", "n_test", "mae")
            for result in results
        )
    )


def test_run_metadata_accepts_uppercase_metric_names(spark, data):
    metadata = {
        "tag": "xgb",
        "saved_at_utc": "20250101T000000Z",
        "test_metrics": {"MAE": 5e6, "MAPE": 12},
    }
    # The second file is a synthetic example of corrupt metadata.
    for name, text in (
        ("first", json.dumps(metadata, indent=2)),
        ("second", '{"tag": "xg'),
    ):
        (data / "model_runs" / name).mkdir(parents=True)
        (data / "model_runs" / name / "metadata.json").write_text(text)
    assert to_sorted_tuples(
        history.model_history(spark, str(data)), "run_dir", "mae", "rmse", "mape"
    ) == [("first", 5e6, 0, 12)]


def test_training_rejects_missing_datasets_targets_and_features(spark, trades, data):
    with pytest.raises(MissingInputError):
        training.train_and_promote(
            spark, str(data), train_path=f"{data}/absent", test_path=f"{data}/absent"
        )
    for column in ("city_ward", "sale_price_yen"):
        with pytest.raises(InvalidInputError):
            training.train_and_promote(
                spark, str(data), **write_datasets(trades, data / column, column)
            )


def test_valid_and_invalid_requests_are_written_to_separate_tables(spark, data, out):
    requests = [
        make_price_request(1, building_structure="鉄骨"),
        make_price_request(2, building_structure="鉄骨", api_version=2),
    ]
    scoring.validate_requests(
        spark, append_rows(data, price_requests=requests), str(out)
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{out}/valid_requests.parquet"), "request_id"
    ) == [(1,)]
    invalid_df = spark.read.parquet(f"{out}/invalid_requests.parquet")
    assert to_sorted_tuples(invalid_df, "request_id", "broken_fields") == [
        (2, "building_structure")
    ]


def read_stage_results(output_dir):
    return {
        name: stage["success"]
        for name, stage in read_json(max(output_dir.glob("runs/run_*.json")))[
            "stages"
        ].items()
    }


def test_end_to_end_run_and_rerun_with_missing_inputs(spark, odd_dir, data, out):
    result = end_to_end_run(spark, odd_dir, str(out), n_rounds=2).first()
    splits = run_sql(odd_dir, PREPARE_TRADES)["split"].to_pylist()
    cutoff = run_sql(
        odd_dir,
        f"SELECT (max(transaction_date) - INTERVAL 6 MONTH)::DATE FROM ({PREPARE_TRADES})",
    )
    assert [(result.cutoff_date,)] == to_sorted_tuples(cutoff)
    alerts = [
        row["feature_type"]
        for row in records(run_sql(odd_dir, DRIFT_REPORT))
        if row["status"] == "ALERT"
    ]
    assert (result.n_train, result.n_test) == (
        splits.count("train"),
        splits.count("test"),
    )
    assert (result.numeric_alerts, result.categorical_alerts) == (
        alerts.count("numeric"),
        alerts.count("categorical"),
    )
    days = run_sql(odd_dir, "SELECT count(DISTINCT ts_utc::DATE) FROM prediction_log")
    assert [(result.report_days,)] == to_sorted_tuples(days)
    holdout_metrics = (
        training.evaluate_ridge(spark, odd_dir)
        .where("split = 'test' AND property_type = 'All'")
        .first()
    )
    assert result.best_mae <= result.ridge_mae == pytest.approx(holdout_metrics.mae)
    assert result.success and result.gate_passed == (
        result.best_mae < 20e6 and result.best_mape < 50
    )
    assert read_stage_results(out) == dict.fromkeys(
        ["preparation", "training", "quality_gate", "drift", "report"], True
    )
    assert (
        read_json(out / "analysis_report/headline.json")["production_model"]["tag"]
        == result.best_model
    )

    shutil.copytree(f"{odd_dir}/model_runs.parquet", data / "model_runs.parquet")
    rerun = end_to_end_run(spark, str(data), str(out), n_rounds=2).first()
    assert (rerun.success, rerun.numeric_alerts, rerun.ridge_mae) == (
        True,
        None,
        pytest.approx(result.ridge_mae),
    )
    assert [
        name for name, success in read_stage_results(out).items() if not success
    ] == ["preparation", "drift"]
    assert history.model_history(spark, str(out)).count() == 4


def test_training_falls_back_to_previous_datasets_after_failed_write(
    spark, odd_dir, out, monkeypatch
):
    def fail_on_first_row(split):
        return split.rows.where(F.raise_error("Made-up failure").isNull())

    n_complete_rows = (
        filter_complete_rows(prepare_trades(spark, odd_dir, str(out)))
        .where("split = 'train'")
        .count()
    )
    monkeypatch.setattr(SplitTrades, "train", property(fail_on_first_row))
    assert end_to_end_run(spark, odd_dir, str(out), n_rounds=1).first().success
    assert not read_stage_results(out)["preparation"]
    assert read_json(out / "training_summary.json")["train_rows"] == n_complete_rows


def test_training_failure_aborts_pipeline(spark, data, out):
    with pytest.raises(JobError, match="Training failed"):
        end_to_end_run(spark, str(data), str(out))
    assert read_stage_results(out) == {"preparation": False, "training": False}
