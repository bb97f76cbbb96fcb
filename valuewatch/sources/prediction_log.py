"""Read, parse and flatten the prediction log, and filter it by event-time window."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.homes import REQUEST_FEATURES
from valuewatch.functions.numbers import finite, parse_number
from valuewatch.functions.times import DAY, parse_log_time, utc_date
from valuewatch.sources import storage
from valuewatch.sources.json_text import with_json_object
from valuewatch.sources.schemas import REQUEST_FIELDS
from valuewatch.sources.tables import find_input_path, read_stream, read_table

SUCCESS, ERROR = "success", "error"
BLANK = "blank"
MALFORMED = "malformed"
BAD_TIME = "bad_time"
BASELINE_DAYS = 30
RECENT_DAYS = 7

_EPOCH = date(1970, 1, 1)
_DATE_PARTITION_PATTERN = re.compile(r"event_date=([0-9]{4}-[0-9]{2}-[0-9]{2})")
_NUMERIC_REQUEST_FIELDS = [
    name for name, dtype in REQUEST_FIELDS.items() if dtype == "double"
]
# Declare every value as a string so that a string/number type mismatch does not invalidate the line.
_LINE_FIELDS = f"""
    ts_utc string, request struct<{", ".join(f"{name} string" for name in REQUEST_FIELDS)}>, prediction_yen string,
    model_tag string, latency_ms string, external_id string, status string"""


def flatten(log_df: DataFrame) -> DataFrame:
    """Flatten the timestamped rows of a batch or streaming log to the `flat_log` schema plus `event_date`."""
    event_date = (
        F.col("event_date")
        if "event_date" in log_df.columns
        else utc_date(F.col("ts_utc"))
    )
    if "request" not in log_df.columns:
        return log_df.withColumn("event_date", event_date)
    request = F.col("request")
    return log_df.where("ts_utc IS NOT NULL").select(
        "ts_utc",
        F.coalesce(request["external_id"], "external_id").alias("external_id"),
        *(f"request.{name}" for name in REQUEST_FEATURES.categorical),
        *(finite(request[name]).alias(name) for name in _NUMERIC_REQUEST_FIELDS),
        finite(F.col("prediction_yen")).alias("prediction_yen"),
        "model_tag",
        finite(F.col("latency_ms")).alias("latency_ms"),
        "status",
        request.isNotNull().alias("has_request"),
        event_date.alias("event_date"),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse raw lines, adding the flat log columns and a rejection `reason` that is null for valid lines."""
    text, record = F.col("line_text"), F.col("record")
    request = record["request"]
    parsed_df = with_json_object(lines_df, "record", text, _LINE_FIELDS).withColumn(
        "ts_utc", parse_log_time(record.ts_utc)
    )
    reason = (
        F.when(record.isNotNull(), BAD_TIME)
        .when(text.rlike(r"\S"), MALFORMED)
        .otherwise(BLANK)
    )
    return parsed_df.select(
        *lines_df.columns,
        F.when(F.col("ts_utc").isNull(), reason).alias("reason"),
        "ts_utc",
        F.coalesce(request["external_id"], record["external_id"]).alias("external_id"),
        *(request[name].alias(name) for name in REQUEST_FEATURES.categorical),
        *(parse_number(request[name]).alias(name) for name in _NUMERIC_REQUEST_FIELDS),
        parse_number(record["prediction_yen"]).alias("prediction_yen"),
        "record.model_tag",
        parse_number(record["latency_ms"]).alias("latency_ms"),
        F.coalesce(record["status"], F.lit(SUCCESS)).alias("status"),
        request.isNotNull().alias("has_request"),
        utc_date(F.col("ts_utc")).alias("event_date"),
    )


def _micros_to_date(micros: int) -> date:
    return _EPOCH + timedelta(days=micros // DAY)


def _micros_to_timestamp(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _get_time_range(df: DataFrame) -> tuple[int, int] | None:
    min_micros, max_micros = df.selectExpr(
        "unix_micros(min(ts_utc))", "unix_micros(max(ts_utc))"
    ).first()
    return None if min_micros is None else (min_micros, max_micros)


@dataclass(frozen=True)
class PredictionLog:
    """A flattened prediction log with windows based on event time rather than wall-clock time.

    The min and max timestamps are collected once and used as literals to enable predicate pushdown. For a log
    partitioned by date, `stored_dates` lists the partitions, so these bounds can be read from just the first and last.
    """

    rows: DataFrame
    stored_dates: Sequence[date] = ()

    @cached_property
    def span(self) -> tuple[int, int] | None:
        """The earliest and latest timestamps in epoch microseconds, or None for an empty log."""
        if self.stored_dates:
            boundary_dates = (min(self.stored_dates), max(self.stored_dates))
            time_range = _get_time_range(
                self.rows.where(F.col("event_date").isin(*boundary_dates))
            )
            if time_range and tuple(map(_micros_to_date, time_range)) == boundary_dates:
                return time_range
        return _get_time_range(self.rows)

    @property
    def latest_time(self) -> Column:
        """The latest timestamp as a literal column."""
        return _micros_to_timestamp(self.span and self.span[1])

    @property
    def dates(self) -> tuple[date | None, date | None]:
        """The earliest and latest UTC dates."""
        return (
            (None, None)
            if self.span is None
            else (_micros_to_date(self.span[0]), _micros_to_date(self.span[1]))
        )

    def last_days(self, days: int) -> DataFrame:
        """Return rows after the latest timestamp minus `days`."""
        return (
            self.between(self.span[1] - days * DAY + 1, self.span[1])
            if self.span
            else self.rows
        )

    def first_days(self, days: int) -> DataFrame:
        """Return rows before the earliest timestamp plus `days`."""
        return (
            self.between(self.span[0], self.span[0] + days * DAY - 1)
            if self.span
            else self.rows
        )

    def date_range(
        self, first_date: date | None = None, last_date: date | None = None
    ) -> DataFrame:
        """Return rows in an inclusive UTC date range, defaulting to the latest date and the preceding seven days."""
        last_date = last_date or self.dates[1]
        if last_date is None:
            return self.rows
        first_date = first_date or last_date - timedelta(days=RECENT_DAYS)
        return self.between(
            (first_date - _EPOCH).days * DAY, ((last_date - _EPOCH).days + 1) * DAY - 1
        )

    def between(self, start_micros: int, end_micros: int) -> DataFrame:
        """Return rows in an inclusive time range given in epoch microseconds."""
        date_filter = F.col("event_date").between(
            _micros_to_date(start_micros), _micros_to_date(end_micros)
        )
        return self.rows.where(
            F.col("ts_utc").between(
                _micros_to_timestamp(start_micros), _micros_to_timestamp(end_micros)
            )
            & date_filter
        )


def _resolve_log_table(spark: SparkSession, data_dir: str) -> str:
    path = find_input_path(
        spark, data_dir, "prediction_log.parquet", "flat_log.parquet"
    )
    return (
        "flat_log" if path and path.endswith("flat_log.parquet") else "prediction_log"
    )


def read_log(spark: SparkSession, data_dir: str) -> PredictionLog:
    """Read `prediction_log` from the data folder, falling back to the `flat_log` written by ingestion."""
    table_name = _resolve_log_table(spark, data_dir)
    log_df = read_table(spark, data_dir, table_name)
    if "event_date" not in log_df.columns:
        return PredictionLog(flatten(log_df))
    partition_dirs = storage.list_names(
        spark, find_input_path(spark, data_dir, f"{table_name}.parquet")
    )
    dates = [
        date.fromisoformat(match[1])
        for match in map(_DATE_PARTITION_PATTERN.fullmatch, partition_dirs)
        if match
    ]
    return PredictionLog(flatten(log_df), dates)


def read_log_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the same rows as `read_log` into a streaming DataFrame."""
    return flatten(
        read_stream(
            spark, data_dir, _resolve_log_table(spark, data_dir), files_per_batch
        )
    )
