"""Evaluate whether retraining improves accuracy before relying on a retrained model."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.homes import MODEL_FEATURES, TARGET, serving_features
from valuewatch.functions.labels import null_as_unknown
from valuewatch.models.encoding import filter_complete_rows, is_complete
from valuewatch.models.normal_equations import SufficientStatistics
from valuewatch.models.registry import ModelRegistry, PriceModel, Run
from valuewatch.models.ridge import RidgeModel
from valuewatch.operators.accuracy import (
    materialize_sales,
    matchable_predictions,
    aggregate_pairs,
)
from valuewatch.operators.execution import run_together, filter_without_pushdown
from valuewatch.operators.runs import with_promotions
from valuewatch.operators.trades import (
    TEST_MONTHS,
    clean,
    parse_registry_trades,
    split_by_time,
)
from valuewatch.plans.modelling.training import fit_ridge
from valuewatch.plans.monitoring.sales import load_outcome_training_rows
from valuewatch.plans.trades.preparation import load_prepared_trades, read_raw_trades
from valuewatch.sources import storage
from valuewatch.sources.prediction_log import read_log
from valuewatch.sources.tables import literal_table, read_table

_TRIAL_COLUMNS = "n_train bigint, n_test bigint, mae double, rmse double"


def _ridge_trial(sums: SufficientStatistics, test: DataFrame) -> Run:
    return Run.train(lambda: RidgeModel.from_sums(sums), test)


def _trial_metrics(run: Run) -> tuple:
    return run.model.n_train, run.n_test, run.mae, run.rmse


def retrain_with_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ridge with and without closed sales in the training data, and evaluate both on the same latest six months.

    Both runs are recorded in the output folder's `ModelRegistry`, and each replaces the production model only
    if its MAE is strictly lower. `is_production` marks the better of the two runs.
    """
    columns = [*MODEL_FEATURES.names, TARGET, "transaction_date"]
    trades = clean(parse_registry_trades(read_raw_trades(spark, data_dir)))
    outcomes = load_outcome_training_rows(spark, data_dir)
    combined = trades.select(*columns, F.lit(True).alias("is_trade")).union(
        outcomes.select(*columns, F.lit(False))
    )
    split = split_by_time(filter_without_pushdown(combined, is_complete()))
    train_stats = SufficientStatistics.of(split.train, by=["is_trade"])
    candidates = {
        "trades_only": train_stats.where("is_trade"),
        "with_outcomes": train_stats,
    }
    runs = run_together(
        spark,
        *(partial(_ridge_trial, stats, split.test) for stats in candidates.values()),
    )

    registry = ModelRegistry(
        spark, storage.resolve_output_folder(spark, output_dir, "retrain_with_outcomes")
    )
    best_run = min(runs, key=lambda run: run.comparable_mae)
    rows = []
    for name, run in zip(candidates, runs):
        registry.promote_if_better(
            registry.record(run, candidate=name, n_train=run.model.n_train)
        )
        rows.append((name, split.cutoff, *_trial_metrics(run), run is best_run))
    return literal_table(
        spark,
        rows,
        f"candidate string, cutoff_date date, {_TRIAL_COLUMNS}, is_production boolean",
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly retraining: fit ridge on the data as of each year's last trade and apply the promotion rule.

    Each yearly fold holds out its last six months. Folds with no earlier training rows are skipped. Sufficient
    statistics are aggregated once, grouped by the first cutoff that includes each trade, and reused for all folds.
    """
    trades = filter_complete_rows(load_prepared_trades(spark, data_dir).rows)
    traded_on = F.col("transaction_date")
    date_ranges = trades.groupBy(F.year(traded_on)).agg(
        F.min(traded_on).alias("first"), F.max(traded_on).alias("as_of")
    )
    years = date_ranges.withColumn(
        "cutoff", F.add_months("as_of", -TEST_MONTHS)
    ).collect()
    earliest_date = min((year.first for year in years), default=None)
    folds = sorted(
        (year.cutoff, year.as_of) for year in years if earliest_date <= year.cutoff
    )
    first_cutoff = F.coalesce(
        *(F.when(traded_on <= cutoff, cutoff) for cutoff, _ in folds),
        F.lit(None).cast("date"),
    )
    train = trades.withColumn("first_cutoff", first_cutoff).where(
        "first_cutoff IS NOT NULL"
    )
    train_stats = SufficientStatistics.of(train, by=["first_cutoff"])

    def evaluate_fold(cutoff: date, as_of: date) -> tuple:
        test = trades.where((traded_on > cutoff) & (traded_on <= as_of))
        return as_of, *_trial_metrics(
            _ridge_trial(train_stats.where(F.col("first_cutoff") <= cutoff), test)
        )

    results = run_together(spark, *(partial(evaluate_fold, *fold) for fold in folds))
    return with_promotions(
        literal_table(spark, results, f"as_of date, {_TRIAL_COLUMNS}"), ["as_of"]
    )


def shadow_score_log(
    spark: SparkSession, data_dir: str, *, registry_dir: str | None = None
) -> DataFrame:
    """Rescore logged requests with a shadow model, and evaluate served and shadow predictions on the same sales.

    The shadow model is the production model in `registry_dir`, or a newly fitted ridge model if no registry is given.
    Returns one row per served model; `mean_gap` is the mean absolute difference between the two predictions.
    """

    def load_or_fit_model() -> PriceModel:
        if registry_dir:
            return ModelRegistry(spark, registry_dir).load_production()
        return fit_ridge(load_prepared_trades(spark, data_dir))

    scorable = read_log(spark, data_dir).rows.where(
        "building_age_years IS NOT NULL AND effective_area_m2 IS NOT NULL"
    )
    model, sales = run_together(
        spark,
        load_or_fit_model,
        lambda: materialize_sales(read_table(spark, data_dir, "actuals")),
    )
    rescored = model.predict(
        matchable_predictions(scorable).withColumns(serving_features()), "shadow_yen"
    )
    stacked_predictions = rescored.select(
        "external_id",
        null_as_unknown("model_tag").alias("model_tag"),
        F.expr("abs(prediction_yen - shadow_yen) AS gap"),
        F.expr(
            "stack(2, false, prediction_yen, true, shadow_yen) AS (is_shadow, prediction_yen)"
        ),
    )
    n_matches = "sum(copies) FILTER (WHERE is_shadow)"
    by_model = aggregate_pairs(stacked_predictions, sales).groupBy("model_tag")
    return by_model.agg(
        F.expr(f"{n_matches} AS n_matches"),
        F.expr(
            f"sum(copies * abs_error) FILTER (WHERE NOT is_shadow) / {n_matches} AS served_mae"
        ),
        F.expr(
            f"sum(copies * abs_error) FILTER (WHERE is_shadow) / {n_matches} AS shadow_mae"
        ),
        F.expr("sum(copies * gap) / sum(copies) AS mean_gap"),
    )
