"""Run the full pipeline, from raw trades to the analysis report, in a single Spark application."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from valuewatch.errors import JobError
from valuewatch.functions.times import format_file_timestamp
from valuewatch.models.trees import BOOSTING_ROUNDS
from valuewatch.operators.drift import alert_counts
from valuewatch.operators.runs import passes_quality_gate
from valuewatch.operators.trades import TEST, TRAIN
from valuewatch.plans.modelling.training import train_and_promote
from valuewatch.plans.monitoring.drift import drift_report
from valuewatch.plans.monitoring.reports import analysis_report
from valuewatch.plans.trades.preparation import prepare_trades, read_data_dictionary
from valuewatch.sources import storage
from valuewatch.sources.tables import literal_table

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = """
    n_train bigint, n_test bigint, cutoff_date date, ridge_mae double, best_model string, best_mae double,
    best_mape double, gate_passed boolean, numeric_alerts bigint, categorical_alerts bigint, report_days bigint,
    success boolean"""


class _RunRecord:
    """Per-stage status and metrics for a pipeline run. Saved after every stage so a killed run still leaves a record."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._started_at = format_file_timestamp()
        self._clock = time.monotonic()
        self._path = f"{folder}/run_{storage.next_available_timestamp(spark, folder, ['run_{}.json'])}.json"
        self._stages: dict[str, dict[str, Any]] = {}
        self.figures: dict[str, Any] = {}

    def attempt(self, stage_name: str, stage_fn: Callable[[], dict[str, Any]]) -> bool:
        """Run a stage, record its metrics or error, and return whether it succeeded."""
        start_time = time.monotonic()
        try:
            metrics = stage_fn()
        except Exception as error:
            logger.exception("The stage %s failed.", stage_name)
            result = {"success": False, "error": str(error)}
        else:
            self.figures |= metrics
            result = {"success": True, **metrics}
        self._stages[stage_name] = {**result, "seconds": time.monotonic() - start_time}
        record = {
            "run_at_utc": self._started_at,
            "elapsed_seconds": time.monotonic() - self._clock,
            "success": self._stages.get("training", {}).get("success", False),
            "stages": self._stages,
        }
        storage.write_json(self._spark, self._path, record)
        return result["success"]


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_rounds: int = BOOSTING_ROUNDS,
) -> DataFrame:
    """Run preparation, training, the quality gate, drift monitoring and reporting, and return their key metrics.

    All stages share one output folder, and `runs/run_<timestamp>.json` records the status of each. Only a training
    failure aborts the run, raising `JobError`. If preparation fails, the previously saved train and test sets are used.
    Failures in the quality gate, drift check or report are recorded and the run continues.
    """
    folder = storage.resolve_output_folder(spark, output_dir, "end_to_end_run")
    run_record = _RunRecord(spark, f"{folder}/runs")

    def run_preparation() -> dict[str, Any]:
        prepare_trades(spark, data_dir, folder)
        metadata = read_data_dictionary(spark, folder)
        row_counts = {f"n_{split}": metadata["rows"][split] for split in (TRAIN, TEST)}
        cutoff = metadata["cutoff_date"]
        return {**row_counts, "cutoff_date": cutoff and date.fromisoformat(cutoff)}

    def run_training() -> dict[str, Any]:
        split_paths = {
            f"{split}_path": path
            for split, path in read_data_dictionary(spark, folder)["sets"].items()
        }
        runs = train_and_promote(
            spark, data_dir, folder, n_rounds=n_rounds, **split_paths
        ).collect()
        best_run = next(run for run in runs if run.is_best)
        mae_by_model = {f"{run.model_tag}_mae": run.mae for run in runs}
        return {
            **mae_by_model,
            "best_model": best_run.model_tag,
            "best_mae": best_run.mae,
            "best_mape": best_run.mape,
        }

    def run_quality_gate() -> dict[str, Any]:
        best_metrics = (run_record.figures["best_mae"], run_record.figures["best_mape"])
        metrics_df = literal_table(spark, [best_metrics], "mae double, mape double")
        return (
            metrics_df.select(
                passes_quality_gate(F.col("mae"), F.col("mape")).alias("gate_passed")
            )
            .first()
            .asDict()
        )

    def run_report() -> dict[str, Any]:
        report_df = analysis_report(spark, data_dir, folder, registry_dir=folder)
        return {"report_days": report_df.where("section = 'daily_volume'").count()}

    run_record.attempt("preparation", run_preparation)
    if not run_record.attempt("training", run_training):
        raise JobError(
            f"Training failed, so the run was aborted. Its record is in {folder}/runs."
        )
    run_record.attempt("quality_gate", run_quality_gate)
    run_record.attempt(
        "drift", lambda: alert_counts(drift_report(spark, data_dir, folder))
    )
    run_record.attempt("report", run_report)
    metrics = {**run_record.figures, "success": True}
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    return literal_table(spark, [[metrics.get(name) for name in schema.names]], schema)
