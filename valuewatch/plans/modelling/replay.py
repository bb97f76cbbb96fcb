"""Replay the service month by month: retrain on point-in-time data, then score that month's requests."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import cached_property, partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.homes import MODEL_FEATURES, REQUEST_FEATURES, TARGET
from valuewatch.functions.times import format_file_timestamp, parse_stamp
from valuewatch.models.encoding import filter_complete_rows, is_complete
from valuewatch.models.normal_equations import SufficientStatistics, compute_centres
from valuewatch.models.registry import ModelRegistry, Run
from valuewatch.models.ridge import RidgeModel
from valuewatch.operators import requests
from valuewatch.operators.execution import (
    checkpoint,
    measure,
    run_together,
    stage,
    filter_without_pushdown,
)
from valuewatch.operators.joins import skew_aware_join
from valuewatch.operators.trades import (
    TEST_MONTHS,
    SplitTrades,
    clean,
    parse_registry_trades,
)
from valuewatch.plans.modelling.scoring import LOG_TABLE, ServedModel, log_predictions
from valuewatch.plans.monitoring.sales import merge_deliveries, merge_outcomes
from valuewatch.plans.trades.preparation import read_raw_trades
from valuewatch.sources import storage
from valuewatch.sources.prediction_log import read_log
from valuewatch.sources.tables import literal_table, read_table

_COLUMNS = [*MODEL_FEATURES.names, TARGET, "transaction_date"]
_LOGGED = "request_id bigint, prediction_yen double, model_tag string, model_saved_at timestamp, event_date date"


def retrain_and_serve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the ridge model monthly and score each request with the model that was in production at the time.

    A run takes place on the first day of each month that has requests. It merges the sales delivered before that date
    into `current_sales` and `outcome_training_rows` in the output folder, then trains on those and on earlier trades.
    The model is promoted only if its test MAE is strictly lower than the production model's recorded one. Completed
    months are tracked in `replay.json` and skipped on later calls.

    Predictions and invalid requests are written as in `score_requests`. Returns every valid request with its predicted
    price and its model's tag, timestamp and test MAE. These are all null for requests that predate the first model.
    """
    folder = storage.resolve_output_folder(spark, output_dir, "retrain_and_serve")
    month = F.trunc("event_date", "month").cast("string")
    cleaned_df = clean(parse_registry_trades(read_raw_trades(spark, data_dir))).select(
        _COLUMNS
    )
    validated, trades = run_together(
        spark,
        lambda: measure(
            requests.validate(read_table(spark, data_dir, "price_requests")),
            months=F.collect_set(month),
        ),
        lambda: _FingerprintedTrades(
            stage(filter_without_pushdown(cleaned_df, is_complete())).rows
        ),
    )
    progress = storage.read_json(spark, f"{folder}/replay.json") or {
        "finished": [],
        "promoted": {},
    }
    pending_days = sorted(
        day
        for day in validated.metrics["months"]
        if day > max(progress["finished"], default="")
    )
    actuals = read_table(spark, data_dir, "actuals")
    predictions = read_log(spark, data_dir).rows
    for day, run_predictions in zip(
        pending_days, _predictions_by_run(predictions, actuals, pending_days)
    ):
        batch_df = actuals.where(F.col("delivered_on") < day)
        actuals = actuals.where(F.col("delivered_on") >= day)
        changed_df = merge_deliveries(batch_df, folder).join(
            batch_df.select("external_id"), "external_id", "left_semi"
        )
        outcomes = filter_complete_rows(
            merge_outcomes(run_predictions, changed_df, folder)
        ).select(_COLUMNS)
        if metadata := _retrain(
            trades, outcomes, date.fromisoformat(day), ModelRegistry(spark, folder)
        ):
            progress["promoted"][day] = metadata
        progress["finished"].append(day)
        storage.write_json(spark, f"{folder}/replay.json", progress)
    return _score_requests(validated.rows, progress["promoted"], folder)


@dataclass(frozen=True)
class _FingerprintedTrades:
    """Registry trades with per-date aggregates. The trades never change between runs, so these are computed once."""

    rows: DataFrame

    @cached_property
    def contents(self) -> DataFrame:
        return checkpoint(_fingerprint_by_date(self.rows))

    @cached_property
    def first_date(self) -> str | None:
        return self.contents.agg(F.min("transaction_date").cast("string")).first()[0]

    @cached_property
    def sums(self) -> SufficientStatistics:
        # Centre on the earliest trades to avoid test data leakage: they are in the training set whenever any trade is.
        centres = compute_centres(
            self.rows.where(F.col("transaction_date") == self.first_date)
        )
        return SufficientStatistics.of(
            self.rows, by=["transaction_date"], centres=centres
        )

    def fit_with(self, outcomes: DataFrame, iso_cutoff: str) -> RidgeModel:
        """Fit a ridge model on the trades and outcomes dated on or before the cutoff."""
        is_train = F.col("transaction_date") <= iso_cutoff
        if self.contents.where(is_train).isEmpty():
            return RidgeModel.fit(outcomes.where(is_train))
        return RidgeModel.from_sums(
            self.sums.where(is_train).plus(outcomes.where(is_train))
        )


def _fingerprint_by_date(rows: DataFrame) -> DataFrame:
    """Return the row count and the sum of row hashes for each transaction date."""
    hash_sum = F.sum(F.xxhash64(F.to_json(F.struct(*_COLUMNS))).cast("decimal(20, 0)"))
    return rows.groupBy("transaction_date").agg(
        F.count("*").alias("n_rows"), hash_sum.alias("content")
    )


def _predictions_by_run(
    predictions: DataFrame, actuals: DataFrame, days: list[str]
) -> list[DataFrame]:
    """Return the predictions for the listings in each run's sales deliveries, using a single join for all runs."""
    if not days:
        return []
    run_index = F.coalesce(
        *(F.when(F.col("delivered_on") < day, index) for index, day in enumerate(days))
    )
    listings_df = (
        actuals.where(run_index.isNotNull())
        .groupBy("external_id")
        .agg(F.collect_set(run_index).alias("runs"))
    )
    features_df = predictions.select("external_id", "ts_utc", *REQUEST_FEATURES.names)
    matched_df = stage(skew_aware_join(features_df, listings_df, ["external_id"])).rows
    return [
        matched_df.where(F.array_contains("runs", index)) for index in range(len(days))
    ]


def _retrain(
    trades: _FingerprintedTrades,
    outcomes: DataFrame,
    day: date,
    registry: ModelRegistry,
) -> dict[str, Any] | None:
    """Train and record the run for `day`, unless an interrupted call already did. Return its metadata if promoted."""
    timestamp = format_file_timestamp(datetime.combine(day, time(), UTC))
    metadata = next(
        (run for run in registry.runs() if run["saved_at_utc"] == timestamp), None
    )
    if metadata is None:
        cutoff = F.add_months(F.max("transaction_date"), -TEST_MONTHS)
        is_before_run = F.col("transaction_date") < day.isoformat()
        daily_df = trades.contents.union(_fingerprint_by_date(outcomes)).where(
            is_before_run
        )
        hash_sum = F.sum("content").cast("string")
        stats_df = daily_df.agg(
            F.min("transaction_date") <= cutoff,
            cutoff.cast("string"),
            F.sum("n_rows"),
            hash_sum,
        )
        has_train_rows, iso_cutoff, n_rows, fingerprint = stats_df.first()
        if not has_train_rows:
            return None
        split = SplitTrades.at(
            trades.rows.union(outcomes).where(is_before_run), iso_cutoff, n_rows
        )
        run = Run.train(lambda: trades.fit_with(outcomes, iso_cutoff), split.test)
        details = {
            "saved_at_utc": timestamp,
            "n_train": run.model.n_train,
            "fingerprint": fingerprint,
        }
        # Reuse the production metrics when the data is unchanged, so rounding differences cannot trigger a promotion.
        if (production := registry.production()) and production.get(
            "fingerprint"
        ) == fingerprint:
            details["test_metrics"] = production["test_metrics"] | {
                "train_seconds": run.train_seconds
            }
        metadata = registry.record(run, **details)
    registry.promote_if_better(metadata)
    return metadata if registry.production() == metadata else None


def _score_requests(
    validated_df: DataFrame, promoted: dict[str, dict[str, Any]], folder: str
) -> DataFrame:
    spark = validated_df.sparkSession
    event_date = F.col("event_date")
    registry = ModelRegistry(spark, folder)
    start_dates = sorted(promoted)

    def score_period(start: str, end: str | None) -> DataFrame:
        model = ServedModel(registry.load(promoted[start]), promoted[start])
        return model.price(
            validated_df.where(
                (event_date >= start) & (event_date < end)
                if end
                else event_date >= start
            )
        )

    scored_dfs = run_together(
        spark,
        *(
            partial(score_period, *bounds)
            for bounds in zip(start_dates, [*start_dates[1:], None])
        ),
    )
    log_predictions(
        (
            reduce(DataFrame.union, scored_dfs)
            if scored_dfs
            else literal_table(spark, [], _LOGGED)
        ),
        validated_df,
        folder,
    )

    mae_rows = [
        (run["saved_at_utc"], run["test_metrics"]["mae"]) for run in promoted.values()
    ]
    models_df = literal_table(spark, mae_rows, "stamp string, model_mae double")
    models_df = models_df.select(
        parse_stamp(F.col("stamp")).alias("model_saved_at"), "model_mae"
    )
    log_df = skew_aware_join(
        spark.read.schema(_LOGGED).parquet(f"{folder}/{LOG_TABLE}"),
        models_df,
        ["model_saved_at"],
        "left",
    )
    result_df = (
        validated_df.where("is_valid")
        .select("request_id")
        .join(log_df, "request_id", "left")
    )
    return result_df.select(
        "request_id", "prediction_yen", "model_tag", "model_saved_at", "model_mae"
    )
