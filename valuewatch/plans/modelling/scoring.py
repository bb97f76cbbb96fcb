"""Validate and score valuation requests, and explain the predictions."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.homes import MODEL_FEATURES
from valuewatch.models.explanation import explain
from valuewatch.models.registry import ModelRegistry, PriceModel
from valuewatch.models.trees import BOOSTING_ROUNDS, BoostedTrees
from valuewatch.operators import requests
from valuewatch.operators.execution import (
    checkpoint,
    measure,
    run_together,
    repartition_for_compute,
)
from valuewatch.plans.modelling.training import fit_trees, ridge_run
from valuewatch.plans.trades.preparation import load_prepared_trades
from valuewatch.sources import sinks, storage
from valuewatch.sources.tables import read_table

LOG_TABLE = "prediction_log.parquet"
QUARANTINE_TABLE = "quarantined_requests.parquet"


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate(read_table(spark, data_dir, "price_requests"))


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each request against the schema for its API version, and list its invalid fields.

    Writes the requests to `valid_requests.parquet` and `invalid_requests.parquet`, overwriting existing output.
    """
    validated = checkpoint(_read_validated_requests(spark, data_dir).drop("event_date"))
    folder = storage.resolve_output_folder(spark, output_dir, "validate_requests")
    valid_requests = validated.where("is_valid").drop("is_valid", "broken_fields")
    invalid_requests = validated.where("NOT is_valid").drop("is_valid")
    run_together(
        spark,
        lambda: sinks.overwrite_table(
            valid_requests, f"{folder}/valid_requests.parquet"
        ),
        lambda: sinks.overwrite_table(
            invalid_requests, f"{folder}/invalid_requests.parquet"
        ),
    )
    return validated.select("request_id", "is_valid", "broken_fields")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ten model features for valid requests, using the serving defaults and the training definitions."""
    valid_requests = _read_validated_requests(spark, data_dir).where("is_valid")
    return requests.with_features(valid_requests).select(
        "request_id", *MODEL_FEATURES.names
    )


class ServedModel(NamedTuple):
    """A model and the run metadata that identifies it in each logged prediction."""

    model: PriceModel
    metadata: dict[str, Any]

    def price(self, validated: DataFrame) -> DataFrame:
        """Score the requests that passed validation and return prediction log rows."""
        predictions = self.model.predict(
            requests.with_features(validated.where("is_valid"))
        )
        return requests.to_log_rows(
            predictions, self.model.tag, self.metadata["saved_at_utc"]
        )


def production_model(
    spark: SparkSession, data_dir: str, folder: str, registry_dir: str | None
) -> ServedModel:
    """Load the production model from `registry_dir`. Raises `MissingInputError` if it has none.

    If no registry is given, the job's output folder is used and is seeded once with a ridge model fitted on the trades.
    """
    registry = ModelRegistry(spark, registry_dir or folder)
    if registry_dir is None and registry.production() is None:
        registry.promote_if_better(
            registry.record(ridge_run(load_prepared_trades(spark, data_dir)))
        )
    metadata = registry.require_production()
    return ServedModel(registry.load(metadata), metadata)


def log_predictions(
    log_rows: DataFrame, validated: DataFrame, folder: str
) -> DataFrame:
    """Append log rows to the prediction log and invalid requests to the quarantine table, both in `folder`.

    Requests already in the target table are skipped. Returns the log rows, which are computed only once.
    """
    predictions = measure(log_rows)
    rejected = (
        validated.where("NOT is_valid")
        .withColumn("month", F.trunc("event_date", "month"))
        .drop("is_valid")
    )

    def append(rows: DataFrame, n_rows: int, table: str, partition_column: str) -> None:
        sinks.append_unseen(
            rows,
            n_rows,
            f"{folder}/{table}",
            partition_column,
            "request_id",
            key="request_id",
        )

    run_together(
        validated.sparkSession,
        lambda: append(predictions.rows, predictions.n_rows, LOG_TABLE, "event_date"),
        lambda: append(rejected, rejected.count(), QUARANTINE_TABLE, "month"),
    )
    return predictions.rows


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score valid requests with the production model and log each prediction once.

    Predictions are appended to `prediction_log.parquet` for the monitoring jobs, partitioned by date and labelled with
    the model's tag and save time. Invalid requests go to `quarantined_requests.parquet` with a list of their invalid
    fields. See `production_model` for `registry_dir`.
    """
    folder = storage.resolve_output_folder(spark, output_dir, "score_requests")
    model, validated = run_together(
        spark,
        lambda: production_model(spark, data_dir, folder, registry_dir),
        lambda: checkpoint(_read_validated_requests(spark, data_dir)),
    )
    log_rows = log_predictions(model.price(validated), validated, folder)
    return log_rows.select("request_id", "external_id", "prediction_yen", "model_tag")


def explain_tree_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    request_id: int | None = None,
    registry_dir: str | None = None,
    n_rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Decompose each valid request's boosted-tree prediction into the Shapley values of its ten features.

    `base_yen` and the ten `<feature>_yen` columns sum to `prediction_yen`. Uses the current tree model in
    `registry_dir`, or fits one if no registry is given. `request_id` restricts the result to a single request.
    """
    selected_features = request_features(spark, data_dir)
    if request_id is not None:
        selected_features = selected_features.where(F.col("request_id") == request_id)

    def load_or_fit_trees() -> BoostedTrees:
        if registry_dir:
            return ModelRegistry(spark, registry_dir).load_current(BoostedTrees.tag)
        return fit_trees(load_prepared_trades(spark, data_dir), n_rounds)

    model, features = run_together(
        spark, load_or_fit_trees, lambda: checkpoint(selected_features)
    )
    explanations = explain(model, repartition_for_compute(features))
    contributions = (
        F.col(f"contributions.{name}").alias(f"{name}_yen")
        for name in model.inputs.features.names
    )
    return explanations.select(
        "request_id", "prediction_yen", "base_yen", *contributions
    )
