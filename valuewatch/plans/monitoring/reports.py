"""Run weekly monitoring and build the shareable analysis report."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable
from functools import partial, reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.errors import InvalidInputError, MissingInputError
from valuewatch.functions.times import format_file_timestamp
from valuewatch.models.baselines import load_baseline, save_baseline
from valuewatch.models.registry import ModelRegistry
from valuewatch.operators.accuracy import (
    error_metrics,
    materialize_sales,
    aggregate_pairs,
)
from valuewatch.operators.drift import alert_counts
from valuewatch.operators.execution import checkpoint, measure, run_together
from valuewatch.operators.histogram import histograms
from valuewatch.operators.quantiles import describe
from valuewatch.operators.runs import RUN_ORDER, usable_runs
from valuewatch.plans.monitoring.drift import window_baseline
from valuewatch.sources import report_files, storage
from valuewatch.sources.prediction_log import BASELINE_DAYS, RECENT_DAYS, read_log
from valuewatch.sources.schemas import TABLE_SCHEMAS
from valuewatch.sources.tables import literal_table, read_table

logger = logging.getLogger(__name__)

_MONITOR_SCHEMA = """
    latency_count bigint, p50_ms double, p95_ms double, max_ms double, numeric_alerts bigint,
    categorical_alerts bigint, n_matches bigint, mae double, mae_by_ward_rows bigint"""
_SECTION_SCHEMA = (
    "section string, item string, value double, lower_edge double, upper_edge double"
)
_BAD_INPUT = (MissingInputError, InvalidInputError)
# Spark error conditions for a file that is missing, corrupt or of the wrong type.
_BAD_FILE = re.compile(
    r"\[(PATH_NOT_FOUND|FAILED_READ_FILE\.(FILE_NOT_EXIST|CANNOT_READ_FILE_FOOTER|PARQUET_COLUMN_DATA_TYPE_MISMATCH))\]"
    r"|ParquetDecodingException|is not a Parquet file"
)


def monitor_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    create_baseline: bool = True,
    with_actuals: bool = True,
    baseline_days: int = BASELINE_DAYS,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Run weekly checks on recent predictions: drift against the stored baseline, latency, and error against sales.

    With `create_baseline` the output folder's baseline is rebuilt first; otherwise it must exist. Actuals that are
    missing or lack the id or price column are treated as empty. A timestamped drift file, summary and, if there are
    matches, per-ward error report are added to `report_files`. Returns the summary as one row.
    """
    log = read_log(spark, data_dir)
    if log.span is None:
        raise MissingInputError("The prediction log holds no dated row.")
    recent_df = log.last_days(recent_days)
    folder = storage.resolve_output_folder(spark, output_dir, "monitor_run")
    paths = report_files.ReportPaths.new(spark, folder)

    def check_drift() -> dict[str, int]:
        if create_baseline:
            save_baseline(window_baseline(log, baseline_days), folder)
        scores = load_baseline(spark, folder).compare(recent_df)
        return alert_counts(report_files.write_drift_file(scores, paths.drift))

    alerts, latency, accuracy = run_together(
        spark,
        check_drift,
        lambda: _summarize_latency(recent_df),
        lambda: _evaluate_accuracy(
            recent_df,
            _read_optional_actuals(spark, data_dir, with_actuals),
            paths.ward_errors,
        ),
    )
    summary = {
        "generated_at_utc": paths.stamp,
        "recent_window_days": recent_days,
        "latency": latency,
        "drift_summary": alerts,
        "drift_csv": paths.drift,
        "mae_overall": {"MAE": accuracy["mae"], "matches": accuracy["n_matches"]},
        "mae_by_ward_rows": accuracy["n_wards"],
        "mae_by_ward_csv": paths.ward_errors if accuracy["n_matches"] else None,
    }
    storage.write_json(spark, paths.summary, summary)
    row = (*latency.values(), *alerts.values(), *accuracy.values())
    return literal_table(spark, [row], _MONITOR_SCHEMA).select(
        log.latest_time.alias("window_end"), "*"
    )


def _summarize_latency(predictions: DataFrame) -> dict[str, Any]:
    latency = describe(predictions, [], "latency_ms", {"p50": 0.5, "p95": 0.95}).first()
    return {
        "count": latency.n or 0,
        "p50_ms": latency.p50,
        "p95_ms": latency.p95,
        "max_ms": latency.max,
    }


def _read_optional_actuals(
    spark: SparkSession, data_dir: str, wanted: bool
) -> DataFrame:
    if wanted:
        try:
            return read_table(spark, data_dir, "actuals")
        except _BAD_INPUT as error:
            logger.warning("Going on without actual sales: %s", error)
    return literal_table(spark, [], TABLE_SCHEMAS["actuals"])


def _evaluate_accuracy(
    predictions: DataFrame, actuals: DataFrame, ward_errors_path: str
) -> dict[str, Any]:
    """Write per-ward errors if any predictions match a sale. Return overall metrics, including null-ward matches."""
    pairs = aggregate_pairs(predictions, materialize_sales(actuals))
    ward_errors = measure(
        pairs.groupBy("city_ward").agg(*error_metrics("n_matches", "mae")),
        n_matches=F.zeroifnull(F.sum("n_matches")),
        mae=F.expr("sum(n_matches * mae) / sum(n_matches)"),
        n_wards=F.count("city_ward"),
    )
    if ward_errors.n_rows:
        report_files.write_ward_errors(
            ward_errors.rows.where("city_ward IS NOT NULL"), ward_errors_path
        )
    return ward_errors.metrics


def analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
) -> DataFrame:
    """Build the report's sections: model error per run, daily volume, latency and price histograms, latest drift.

    `analysis_report/headline.json` is overwritten last. It contains the production model, the latest summary and the
    path to the `sections` table, which also includes the bin edges. The production model comes from `registry_dir`,
    falling back to the best run in the run history. A missing or corrupt input leaves its section empty; any other
    error is raised, leaving the previous report intact.
    """

    def build_section(builder: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        empty_df = literal_table(spark, [], _SECTION_SCHEMA)
        section_df = _compute_if_readable(lambda: checkpoint(builder(spark, data_dir)))
        return (
            empty_df
            if section_df is None
            else empty_df.unionByName(section_df, allowMissingColumns=True)
        )

    model, summary, *sections = run_together(
        spark,
        lambda: _compute_if_readable(
            lambda: _get_production_model(spark, data_dir, registry_dir)
        ),
        lambda: _compute_if_readable(lambda: _load_latest_summary(spark, data_dir)),
        *(
            partial(build_section, builder)
            for builder in (
                _daily_volume,
                _build_histograms,
                _read_model_mae,
                _read_latest_drift,
            )
        ),
    )
    report = reduce(DataFrame.union, sections)
    folder = f"{storage.resolve_output_folder(spark, output_dir, 'analysis_report')}/analysis_report"
    timestamp = format_file_timestamp()
    table_path = f"sections/{timestamp}-{uuid.uuid4().hex}.parquet"
    report.write.parquet(f"{folder}/{table_path}")
    manifest = {
        "generated_at_utc": timestamp,
        "sections": table_path,
        "production_model": model,
        "latest_summary": summary,
    }
    storage.write_json(spark, f"{folder}/headline.json", manifest)
    return (
        spark.read.schema(_SECTION_SCHEMA)
        .parquet(f"{folder}/{table_path}")
        .select("section", "item", "value")
    )


def _compute_if_readable(compute: Callable[[], Any]) -> Any | None:
    try:
        return compute()
    except (*_BAD_INPUT, PySparkException, Py4JJavaError) as error:
        if not isinstance(error, _BAD_INPUT) and not _BAD_FILE.search(str(error)):
            raise
        logger.warning("A part of the report stays empty: %s", error)
        return None


def _daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    daily_counts = read_log(spark, data_dir).rows.groupBy("event_date").count()
    return daily_counts.selectExpr(
        "'daily_volume' AS section",
        "string(event_date) AS item",
        "double(count) AS value",
    )


def _build_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    bins = histograms(
        read_log(spark, data_dir).rows,
        ["latency_ms", "prediction_yen"],
        F.count("*").alias("n"),
    )
    return bins.selectExpr(
        "if(column_name = 'latency_ms', 'latency_histogram', 'price_histogram') AS section",
        "string(bin) AS item",
        "double(zeroifnull(n)) AS value",
        "lower_edge",
        "upper_edge",
    )


def _read_model_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = usable_runs(read_table(spark, data_dir, "model_runs"))
    return runs.selectExpr("'model_mae' AS section", "run_dir AS item", "mae AS value")


def _read_latest_summary_file(spark: SparkSession, data_dir: str) -> DataFrame:
    summaries = report_files.filter_summary_files(
        read_table(spark, data_dir, "report_files")
    )
    return report_files.parse_summaries(report_files.get_latest_file(summaries))


def _load_latest_summary(spark: SparkSession, data_dir: str) -> dict[str, Any] | None:
    latest = _read_latest_summary_file(spark, data_dir).first()
    return latest.summary.asDict(recursive=True) if latest and latest.summary else None


def _read_latest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    file_name = (
        _read_latest_summary_file(spark, data_dir)
        .select(F.substring_index("summary.drift_csv", "/", -1))
        .scalar()
    )
    records = report_files.drift_records(
        read_table(spark, data_dir, "report_files").where(
            F.col("file_name") == file_name
        )
    )
    features = records.groupBy("feature").agg(
        F.min_by("value", "record_no").alias("value")
    )
    return features.where("feature IS NOT NULL").selectExpr(
        "'drift' AS section", "feature AS item", "value"
    )


def _get_production_model(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> dict[str, Any] | None:
    fields = ("run_dir", "tag", "saved_at_utc")
    if registry_dir and (metadata := ModelRegistry(spark, registry_dir).production()):
        return {name: metadata.get(name) for name in fields}
    best_run = (
        usable_runs(read_table(spark, data_dir, "model_runs"))
        .orderBy("mae", *RUN_ORDER)
        .select(*fields)
        .first()
    )
    return best_run and best_run.asDict()
