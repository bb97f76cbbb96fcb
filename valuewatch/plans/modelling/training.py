"""Fit, evaluate and promote the two price models."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.errors import InvalidInputError, MissingInputError
from valuewatch.functions.homes import MODEL_FEATURES, TARGET, FeatureColumns
from valuewatch.functions.labels import ALL
from valuewatch.functions.numbers import is_finite, parse_number
from valuewatch.functions.times import format_file_timestamp
from valuewatch.models.encoding import (
    Encoding,
    filter_complete_rows,
    populated_features,
)
from valuewatch.models.evaluation import regression_metrics
from valuewatch.models.registry import ModelRegistry, Run
from valuewatch.models.ridge import RidgeModel
from valuewatch.models.trees import BOOSTING_ROUNDS, BoostedTrees, TreeSettings
from valuewatch.operators.execution import run_together
from valuewatch.operators.ranking import top_n_per_group
from valuewatch.operators.trades import SplitTrades
from valuewatch.plans.trades.preparation import load_prepared_trades
from valuewatch.sources import storage
from valuewatch.sources.folders import read_csv
from valuewatch.sources.tables import literal_table

logger = logging.getLogger(__name__)

TOP_TERMS = 10

_Z_SCORE_NAMES = {
    "effective_area_m2": "z_area",
    "building_age_years": "z_age",
    "coverage_ratio": "z_coverage",
    "floor_area_ratio": "z_floor_ratio",
    "is_tokyo": "z_tokyo",
}
_RUNS_SCHEMA = """
    model_tag string, n_train bigint, n_test bigint, mae double, rmse double, mape double,
    promoted boolean, is_best boolean"""


def fit_ridge(trades: SplitTrades) -> RidgeModel:
    """Fit a ridge model on the training rows with no missing numeric features."""
    return RidgeModel.fit(filter_complete_rows(trades.train))


def fit_trees(trades: SplitTrades, n_rounds: int) -> BoostedTrees:
    """Fit boosted trees on all training rows."""
    return BoostedTrees.fit(trades.train, settings=TreeSettings(n_rounds))


def ridge_run(trades: SplitTrades) -> Run:
    """Fit a model with `fit_ridge` and evaluate it on the test rows with no missing numeric features."""
    return Run.train(lambda: fit_ridge(trades), filter_complete_rows(trades.test))


def encode_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize numeric features and index categorical levels, fitting both on the training rows only.

    Encodes the prepared trades with no missing numeric features. The encoding is saved in `encoding` for scoring.
    """
    trades = load_prepared_trades(spark, data_dir)
    encoding = Encoding.fit(filter_complete_rows(trades.train))
    encoding.save(
        f"{storage.resolve_output_folder(spark, output_dir, 'encode_features')}/encoding"
    )
    z_scores = (F.col(feature).alias(name) for feature, name in _Z_SCORE_NAMES.items())
    return encoding.transform(filter_complete_rows(trades.rows)).select(
        "trade_id", "split", *z_scores, "level_ids", "n_unseen"
    )


def train_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the ridge baseline for the sale price and return its weights in yen.

    The run is recorded with the number of training rows dropped for missing numeric features.
    """
    trades = load_prepared_trades(spark, data_dir)
    run, n_rows = run_together(spark, lambda: ridge_run(trades), trades.train.count)
    n_train = run.model.n_train
    logger.info(
        "Left out %d of %d train rows for missing numbers.", n_rows - n_train, n_rows
    )
    registry = ModelRegistry(
        spark, storage.resolve_output_folder(spark, output_dir, "train_ridge")
    )
    registry.record(run, n_train=n_train, n_left_out=n_rows - n_train)
    return run.model.terms()


def evaluate_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ridge model on the training and test sets, overall (`All`) and by property type."""
    trades = load_prepared_trades(spark, data_dir)
    predictions = fit_ridge(trades).predict(filter_complete_rows(trades.rows))
    groups = predictions.groupingSets(
        [["split"], ["split", "property_type"]], "split", "property_type"
    )
    return groups.agg(*regression_metrics("n", "mae", "rmse", "mape", "r2")).fillna(
        ALL, ["property_type"]
    )


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Fit gradient-boosted trees on the training set, record the run, and score the held-out last six months."""
    trades = load_prepared_trades(spark, data_dir)
    run = Run.train(lambda: fit_trees(trades, n_rounds), trades.test)
    ModelRegistry(
        spark, storage.resolve_output_folder(spark, output_dir, "train_boosted_trees")
    ).record(run)
    predictions = run.model.predict(trades.test)
    return predictions.select(
        "trade_id", TARGET, "prediction_yen", F.lit(n_rounds).alias("n_rounds")
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    n_rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Rank the ten most important terms of each model: by absolute weight for ridge, by share of gain for trees.

    Uses the current models in `registry_dir`, or fits them if no registry is given.
    """
    if registry_dir:
        models = [
            ModelRegistry(spark, registry_dir).load_current(cls.tag)
            for cls in (RidgeModel, BoostedTrees)
        ]
    else:
        trades = load_prepared_trades(spark, data_dir)
        models = run_together(
            spark, lambda: fit_ridge(trades), lambda: fit_trees(trades, n_rounds)
        )
    ridge_terms, tree_terms = (
        model.importances().withColumn("model_tag", F.lit(model.tag))
        for model in models
    )
    ranked = top_n_per_group(
        ridge_terms.union(tree_terms),
        ["model_tag"],
        [F.desc("importance"), "term"],
        TOP_TERMS,
    )
    return ranked.select("model_tag", "place", "term", "importance")


def train_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_path: str | None = None,
    test_path: str | None = None,
    n_rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Train ridge and boosted trees, record both runs, and promote each only if it lowers the production test MAE.

    Reads the Parquet or `.csv` datasets at `train_path` and `test_path`, or uses `load_prepared_trades` if neither is
    given. Both models use the features present in both datasets and populated in at least one training row. Rows
    missing any selected numeric feature are dropped. The output folder is a `ModelRegistry` and also receives
    `training_summary.json`.
    """
    if train_path is None and test_path is None:
        trades = load_prepared_trades(spark, data_dir)
        train, test = trades.train, trades.test
    else:
        train, test = _read_dataset(spark, train_path), _read_dataset(spark, test_path)
    features = populated_features(train, MODEL_FEATURES.among(test.columns))
    if not features.names:
        raise InvalidInputError(
            "The train and test sets share none of the model's features."
        )
    train, test = (
        filter_complete_rows(rows, features).where(is_finite(F.col(TARGET)))
        for rows in (train, test)
    )
    ridge, trees = run_together(
        spark,
        lambda: Run.train(lambda: RidgeModel.fit(train, features), test),
        lambda: Run.train(
            lambda: BoostedTrees.fit(train, features, TreeSettings(n_rounds)), test
        ),
    )
    folder = storage.resolve_output_folder(spark, output_dir, "train_and_promote")
    return record_runs(spark, folder, [ridge, trees], features, ridge.model.n_train)


def record_runs(
    spark: SparkSession,
    folder: str,
    runs: list[Run],
    features: FeatureColumns,
    n_train: int,
) -> DataFrame:
    """Record each run and apply the promotion rule in order, write the training summary, and return one row per run."""
    registry = ModelRegistry(spark, folder)
    best_run = min(runs, key=lambda run: run.comparable_mae)
    rows = []
    for run in runs:
        promoted = registry.promote_if_better(registry.record(run, n_train=n_train))
        rows.append(
            (
                run.model.tag,
                n_train,
                run.n_test,
                run.mae,
                run.rmse,
                run.mape,
                promoted,
                run is best_run,
            )
        )
    summary = {
        "best_model": best_run.model.tag,
        "best_metrics": best_run.test_metrics,
        "trained_at_utc": format_file_timestamp(),
        "features": asdict(features),
        "train_rows": n_train,
        "test_rows": best_run.n_test,
        "production_run": (registry.production() or {}).get("run_dir"),
    }
    storage.write_json(spark, f"{folder}/training_summary.json", summary)
    return literal_table(spark, rows, _RUNS_SCHEMA)


def _read_dataset(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None or not storage.exists(spark, path):
        raise MissingInputError(
            f"Training needs both a train and a test set, but there is none at {path}."
        )
    rows = read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)
    if TARGET not in rows.columns:
        raise InvalidInputError(f"The set at {path} lacks the target {TARGET}.")
    columns_to_parse = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name in (TARGET, *MODEL_FEATURES.numeric)
    ]
    return rows.withColumns(
        {name: parse_number(F.col(name)) for name in columns_to_parse}
    )
