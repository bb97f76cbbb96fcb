"""Read raw landing files into the same schemas as the Parquet tables in `schemas.TABLE_SCHEMAS`."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from valuewatch.errors import InvalidInputError, MissingInputError
from valuewatch.functions.numbers import parse_number
from valuewatch.functions.times import parse_date, parse_log_time, utc_date
from valuewatch.sources import storage

# Maps each test metric to the alias that run metadata may use for it.
_METRIC_ALIASES = {
    "mae": "MAE",
    "rmse": "RMSE",
    "mape": "MAPE",
    "train_seconds": "TrainSeconds",
}
_REQUIRED_DELIVERY_COLUMNS = ("external_id", "sale_price_yen")
_OPTIONAL_DELIVERY_COLUMNS = ("ts_utc", "city_ward", "delivered_on")


def _require_folder(spark: SparkSession, folder: str) -> None:
    if not storage.exists(spark, folder):
        raise MissingInputError(f"There is no folder {folder}.")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same schema, as string columns named by the header."""
    return spark.read.csv(path, header=True, multiLine=True, escape='"')


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read small UTF-8 files, one row each: `file_name` (relative path), `modified_at` and `file_text`."""
    _require_folder(spark, folder)
    prefix_length = len(storage.qualify_path(spark, folder).rstrip("/")) + 1
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        F.substr("path", F.lit(prefix_length + 1)).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
    )


def load_log_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Recursively load raw lines from JSON Lines files. `line_id` is null because no log collector assigned one."""
    return (
        reader.option("recursiveFileLookup", True)
        .text(folder)
        .select(
            F.lit(None).cast("bigint").alias("line_id"),
            F.col("_metadata.file_path").alias("log_file"),
            F.col("value").alias("line_text"),
        )
    )


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read log files in batch mode using `load_log_lines`."""
    _require_folder(spark, folder)
    return load_log_lines(spark.read, folder)


def read_run_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """One row per `metadata.json` below a model history folder. An unreadable file gives a row of nulls."""
    _require_folder(spark, folder)
    schema = "tag string, saved_at_utc string, test_metrics map<string, double>"
    runs_df = spark.read.json(
        folder,
        schema,
        multiLine=True,
        recursiveFileLookup=True,
        pathGlobFilter="metadata.json",
    )
    raw_metrics = F.col("test_metrics")
    metrics = (
        F.coalesce(raw_metrics[name], raw_metrics[alias]).alias(name)
        for name, alias in _METRIC_ALIASES.items()
    )
    run_dir = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return runs_df.select(
        run_dir.alias("run_dir"),
        "tag",
        "saved_at_utc",
        F.struct(*metrics).alias("test_metrics"),
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read closed sales from a folder in which each CSV file, or subfolder of CSV files, is one delivery.

    The delivery date comes from `delivered_on`, falling back to the date in the delivery name and then to the file
    modification date. Raises `InvalidInputError` if a delivery is missing the ID or price column.
    """
    names = storage.list_names(spark, folder)
    if not names:
        raise MissingInputError(f"There is no delivery in {folder}.")
    return reduce(
        DataFrame.unionByName, (_read_delivery(spark, folder, name) for name in names)
    )


def _read_delivery(spark: SparkSession, folder: str, name: str) -> DataFrame:
    raw_df = read_csv(spark, f"{folder}/{name}")
    headers = [header.strip("\ufeff ") for header in raw_df.columns]
    if missing := [
        column for column in _REQUIRED_DELIVERY_COLUMNS if column not in headers
    ]:
        raise InvalidInputError(
            f"The delivery {name} lacks the columns {', '.join(missing)}."
        )
    null_defaults = {
        column: F.lit(None).cast("string")
        for column in _OPTIONAL_DELIVERY_COLUMNS
        if column not in headers
    }
    delivery_df = (
        raw_df.select("*", "_metadata.file_modification_time")
        .toDF(*headers, "written_at")
        .withColumns(null_defaults)
    )
    date_match = re.search(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", name)
    return delivery_df.select(
        "external_id",
        parse_number(F.col("sale_price_yen")).alias("sale_price_yen"),
        parse_log_time(F.col("ts_utc")).alias("ts_utc"),
        "city_ward",
        F.coalesce(
            parse_date(F.col("delivered_on")),
            parse_date(F.lit(date_match.group() if date_match else "")),
            utc_date(F.col("written_at")),
        ).alias("delivered_on"),
    )
