"""Read the reports written by previous monitoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuewatch.functions.labels import ALERT, OK, WARN
from valuewatch.functions.times import parse_stamp
from valuewatch.operators.drift import CATEGORICAL, NUMERIC, SCORE_COLUMNS
from valuewatch.operators.execution import measure, filter_without_pushdown
from valuewatch.sources import report_files
from valuewatch.sources.tables import read_table


def _read_drift_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_files.drift_files(read_table(spark, data_dir, "report_files"))


def monitor_summary_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all monitoring summaries into a time series of drift alerts and latency. Unreadable files are skipped."""
    parsed = report_files.parse_summaries(
        report_files.filter_summary_files(read_table(spark, data_dir, "report_files"))
    )
    numeric, categorical = (
        F.zeroifnull(f"summary.drift_summary.{kind}_alerts")
        for kind in (NUMERIC, CATEGORICAL)
    )
    summaries = parsed.select(
        "file_name",
        parse_stamp(F.col("summary.generated_at_utc")).alias("report_ts"),
        numeric.alias("numeric_alerts"),
        categorical.alias("categorical_alerts"),
        (numeric + categorical).alias("total_alerts"),
        *(
            F.zeroifnull(f"summary.latency.{name}").alias(name)
            for name in ("p50_ms", "p95_ms")
        ),
    )
    valid_summaries = filter_without_pushdown(summaries, F.col("report_ts").isNotNull())
    series = measure(
        valid_summaries, latest=F.max(F.struct("report_ts", "file_name"))["file_name"]
    )
    return series.rows.withColumn(
        "is_latest", F.col("file_name") == series.metrics["latest"]
    )


def drift_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all stored drift reports, with timestamps parsed from file names and an alert flag per feature type."""
    alert_flags = (
        F.when((F.col("feature_type") == kind) & (F.col("status") == ALERT), 1)
        .otherwise(0)
        .alias(f"{kind}_alert")
        for kind in (NUMERIC, CATEGORICAL)
    )
    records = report_files.drift_records(_read_drift_files(spark, data_dir))
    return records.select("file_name", "report_ts", *SCORE_COLUMNS, *alert_flags)


def drift_report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean drift, maximum drift and counts by status for each stored drift report that has a timestamp."""
    records = report_files.drift_records(
        _read_drift_files(spark, data_dir).where("report_ts IS NOT NULL")
    )
    return records.groupBy("report_ts").agg(
        F.count("*").alias("n_features"),
        F.avg("value").alias("mean_drift"),
        F.max("value").alias("max_drift"),
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status.lower()}")
            for status in (OK, WARN, ALERT)
        ),
    )


def latest_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified drift report, with features ranked by ascending drift score."""
    records = report_files.drift_records(
        report_files.get_latest_file(_read_drift_files(spark, data_dir))
    )
    window = Window.partitionBy("file_name").orderBy(
        F.asc_nulls_last("value"), F.asc_nulls_last("feature"), "record_no"
    )
    rank = F.row_number().over(window).alias("place")
    return records.select(rank, "file_name", "feature", "metric", "value", "status")
