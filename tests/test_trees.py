"""Test boosted trees: holdout accuracy, persistence, and Shapley values against a brute-force reference."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, read_json, run_sql
from valuewatch.functions.homes import MODEL_FEATURES, FeatureColumns
from valuewatch.models.explanation import explain
from valuewatch.models.registry import ModelRegistry
from valuewatch.models.trees import BoostedTrees, TreeSettings
from valuewatch.plans.modelling import scoring, training
from valuewatch.plans.trades.preparation import load_prepared_trades
from valuewatch.plans.trades.preparation_sql import PREPARE_TRADES


@pytest.mark.parametrize(
    "options", [{"n_rounds": 20}, pytest.param({}, marks=pytest.mark.slow)]
)
def test_trees_outperform_mean_baseline_on_holdout(spark, medium_dir, options):
    trades_pdf = run_sql(medium_dir, PREPARE_TRADES).to_pandas()
    train_pdf = trades_pdf[trades_pdf.split == "train"]
    test_pdf = trades_pdf[trades_pdf.split == "test"]
    predictions_pdf = (
        training.train_boosted_trees(spark, medium_dir, **options).toArrow().to_pandas()
    )
    assert sorted(predictions_pdf.trade_id) == sorted(test_pdf.trade_id)
    assert set(predictions_pdf.n_rounds) == {options.get("n_rounds", 600)}
    baseline_mae = (
        (test_pdf.sale_price_yen - train_pdf.sale_price_yen.mean()).abs().mean()
    )
    assert (
        predictions_pdf.sale_price_yen - predictions_pdf.prediction_yen
    ).abs().mean() <= 0.8 * baseline_mae


def test_tree_candidate_trained_on_4000_rows_outperforms_mean_baseline(
    spark, medium_dir, data
):
    trades_pdf = (
        run_sql(medium_dir, PREPARE_TRADES)
        .to_pandas()
        .dropna(subset=list(MODEL_FEATURES.numeric))
    )
    trades_pdf = trades_pdf.sort_values(["transaction_date", "trade_id"])
    train_pdf = trades_pdf[:4000]
    test_pdf = trades_pdf[4000:]
    paths = {"train_path": f"{data}/train", "test_path": f"{data}/test"}
    for split_pdf, path in zip((train_pdf, test_pdf), paths.values()):
        split_pdf.to_parquet(path, index=False)
    tree_metrics = (
        training.train_and_promote(spark, str(data), n_rounds=10, **paths)
        .where("model_tag = 'trees'")
        .first()
    )
    assert (
        tree_metrics.n_train == 4000
        and tree_metrics.mae
        < (test_pdf.sale_price_yen - train_pdf.sale_price_yen.mean()).abs().mean()
    )


def test_subsequent_trees_correct_5_percent_of_residual(spark):
    train_df = spark.range(40).selectExpr(
        "id % 2 AS a", "id div 20 AS b", "100D * a + 10 * b AS sale_price_yen"
    )
    settings = TreeSettings(n_rounds=2, max_depth=1, row_sample=1.0, feature_sample=1.0)
    predictions_df = BoostedTrees.fit(
        train_df, FeatureColumns((), ("a", "b")), settings
    ).predict(train_df)
    # The first tree splits on `a` and leaves residuals of +/-5.
    assert sorted(
        {row.prediction_yen for row in predictions_df.collect()}
    ) == pytest.approx([4.75, 5.25, 104.75, 105.25])


def test_fit_is_independent_of_partitioning(spark, small_dir):
    trades = load_prepared_trades(spark, small_dir)
    models = (
        BoostedTrees.fit(
            trades.train.repartition(n_partitions), settings=TreeSettings(3)
        )
        for n_partitions in (1, 7)
    )
    assert_same_rows(
        *(
            model.predict(trades.test).select("trade_id", "prediction_yen")
            for model in models
        )
    )


def test_reloaded_model_reproduces_predictions_and_handles_null_features(
    spark, odd_dir, out
):
    predictions_df = training.train_boosted_trees(spark, odd_dir, str(out), n_rounds=3)
    [metadata] = map(read_json, out.glob("model_runs/*/metadata.json"))
    assert (
        metadata["parameters"]["n_rounds"] == 3
        and metadata["test_metrics"]["train_seconds"] > 0
    )
    model = ModelRegistry(spark, str(out)).load(metadata)
    test_df = load_prepared_trades(spark, odd_dir).test
    columns = ["trade_id", "prediction_yen"]
    assert_same_rows(
        model.predict(test_df).select(columns), predictions_df.select(columns)
    )
    null_features_df = test_df.withColumns(
        {
            name: F.lit(None).cast(test_df.schema[name].dataType)
            for name in MODEL_FEATURES.names
        }
    )
    [price] = {row.prediction_yen for row in model.predict(null_features_df).collect()}
    assert math.isfinite(price)


def test_base_value_and_contributions_sum_to_prediction(spark, small_dir):
    explanations_pdf = (
        scoring.explain_tree_prices(spark, small_dir, n_rounds=5).toArrow().to_pandas()
    )
    assert len(explanations_pdf) == scoring.request_features(spark, small_dir).count()
    contributions_pdf = explanations_pdf[
        [f"{name}_yen" for name in ("base", *MODEL_FEATURES.names)]
    ]
    assert contributions_pdf.sum(axis=1).to_numpy() == pytest.approx(
        explanations_pdf.prediction_yen.to_numpy(), rel=1e-9
    )


def expected_value(node, inputs, fixed_features):
    """Return a tree's expected output given only `fixed_features`, weighting other splits by training row count."""
    if node.numDescendants() == 0:
        return node.prediction()
    children = (node.leftChild(), node.rightChild())
    feature = node.split().featureIndex()
    if feature in fixed_features:
        return expected_value(
            children[int(inputs[feature] > node.split().threshold())],
            inputs,
            fixed_features,
        )
    row_counts = [child.impurityStats().rawCount() for child in children]
    return np.average(
        [expected_value(child, inputs, fixed_features) for child in children],
        weights=row_counts,
    )


def test_contributions_match_brute_force_shapley_values(spark, odd_dir):
    features = FeatureColumns(
        ("city_ward",), ("effective_area_m2", "building_age_years")
    )
    trades = load_prepared_trades(spark, odd_dir)
    model = BoostedTrees.fit(
        trades.train, features, TreeSettings(n_rounds=2, max_depth=4)
    )
    roots = [tree._java_obj.rootNode() for tree in model.ensemble.trees]
    for row in model.inputs.transform(
        explain(model, trades.test.orderBy("trade_id").limit(4))
    ).collect():
        coalition_values = {
            frozenset(coalition): np.dot(
                model.ensemble.treeWeights,
                [expected_value(root, row.inputs, coalition) for root in roots],
            )
            for size in range(4)
            for coalition in combinations(range(3), size)
        }
        shapley_values = [
            sum(
                (coalition_values[coalition | {feature}] - coalition_values[coalition])
                / (3 * math.comb(2, len(coalition)))
                for coalition in coalition_values
                if feature not in coalition
            )
            for feature in range(3)
        ]
        assert list(row.contributions) == pytest.approx(shapley_values, abs=1e-3)
        assert row.base_yen == pytest.approx(coalition_values[frozenset()])
