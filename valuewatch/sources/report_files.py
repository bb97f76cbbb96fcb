"""Write timestamped monitoring report files and parse them into DataFrames."""

from __future__ import annotations

import csv
import io
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.numbers import parse_number
from valuewatch.functions.times import parse_stamp
from valuewatch.sources import storage
from valuewatch.sources.csv_text import (
    header_position,
    read_records,
    split_header_and_records,
)
from valuewatch.sources.json_text import with_json_object
from valuewatch.sources.sinks import csv_writer
from valuewatch.sources.tables import literal_table

DRIFT_NAME = "drift_{}.csv"
SUMMARY_NAME = "summary_{}.json"
WARD_ERRORS_NAME = "mae_by_ward_{}.csv"

# Maps drift table columns to their CSV headers.
_DRIFT_HEADERS = {
    "feature": "feature",
    "feature_type": "type",
    "metric": "metric",
    "value": "value",
    "status": "status",
}
_SUMMARY_FIELDS = """
    generated_at_utc string, recent_window_days int, drift_csv string,
    latency struct<count bigint, p50_ms double, p95_ms double, max_ms double>,
    drift_summary struct<numeric_alerts bigint, categorical_alerts bigint>"""


class ReportPaths(NamedTuple):
    """The timestamp and output file paths of a report."""

    stamp: str
    drift: str
    summary: str
    ward_errors: str

    @classmethod
    def new(cls, spark: SparkSession, output_dir: str) -> ReportPaths:
        """Build paths under the output folder's `report_files` with a timestamp that no existing report uses."""
        folder = f"{output_dir}/report_files"
        templates = (DRIFT_NAME, SUMMARY_NAME, WARD_ERRORS_NAME)
        timestamp = storage.next_available_timestamp(spark, folder, templates)
        return cls(
            timestamp,
            *(f"{folder}/{template.format(timestamp)}" for template in templates),
        )


def write_drift_file(drift_df: DataFrame, path: str) -> DataFrame:
    """Write a drift table, which has one row per feature, as a single CSV file and return the written rows."""
    output_df = drift_df.select(*_DRIFT_HEADERS)
    rows = sorted(output_df.collect(), key=lambda row: row.feature)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([_DRIFT_HEADERS.values(), *rows])
    storage.write_text(drift_df.sparkSession, path, buffer.getvalue())
    return literal_table(drift_df.sparkSession, rows, output_df.schema)


def write_ward_errors(ward_errors_df: DataFrame, path: str) -> None:
    """Write each ward's mean absolute error as a CSV dataset, in ascending order."""
    csv_writer(
        ward_errors_df.select("city_ward", F.col("mae").alias("MAE")).orderBy(
            "MAE", "city_ward"
        )
    ).save(path)


def _matches_file_name(template: str) -> Column:
    prefix, suffix = template.split("{}")
    return F.col("file_name").startswith(prefix) & F.col("file_name").endswith(suffix)


def drift_files(files_df: DataFrame) -> DataFrame:
    """Filter to drift files and parse `report_ts` from the file name; it is null if the name has no timestamp."""
    timestamp = F.regexp_extract("file_name", r"^drift_(.*)\.csv\z", 1)
    return files_df.where(_matches_file_name(DRIFT_NAME)).withColumn(
        "report_ts", parse_stamp(timestamp)
    )


def filter_summary_files(files_df: DataFrame) -> DataFrame:
    """Return the files whose names match `SUMMARY_NAME`."""
    return files_df.where(_matches_file_name(SUMMARY_NAME))


def get_latest_file(files_df: DataFrame) -> DataFrame:
    """Return the most recently modified file, breaking ties by descending file name."""
    return files_df.orderBy(F.desc("modified_at"), F.desc("file_name")).limit(1)


def drift_records(files_df: DataFrame) -> DataFrame:
    """Parse the output of `drift_files` into one row per CSV record."""
    positions = {
        name: header_position([header]) for name, header in _DRIFT_HEADERS.items()
    }
    return read_records(split_header_and_records(files_df), positions).withColumn(
        "value", parse_number(F.col("value"))
    )


def parse_summaries(files_df: DataFrame) -> DataFrame:
    """Replace `file_text` in the output of `filter_summary_files` with a parsed `summary` struct, null if malformed."""
    return with_json_object(
        files_df, "summary", F.col("file_text"), _SUMMARY_FIELDS
    ).drop("file_text")
