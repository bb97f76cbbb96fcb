"""Readers for the input tables in a data directory.

A table called `name` is stored at `<data_dir>/name.parquet`, as a single file or a directory. Tables that arrive as
raw files may instead be stored in `<data_dir>/name`; `RAW_READERS` lists them, and `operators.csv_files` reads
landed trade files.

`data_dir` may be a comma-separated list of directories. Each table is read from the first one that contains it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from valuewatch.errors import MissingInputError
from valuewatch.sources import folders, storage
from valuewatch.sources.schemas import TABLE_SCHEMAS

RAW_READERS = {
    "report_files": folders.read_text_files,
    "log_lines": folders.read_log_files,
    "actuals": folders.read_deliveries,
    "model_runs": folders.read_run_metadata,
}


def find_input_path(spark: SparkSession, data_dir: str, *entries: str) -> str | None:
    """Search each data directory in order for `entries` and return the first existing path, or None."""
    paths = (
        f"{directory}/{entry}" for directory in data_dir.split(",") for entry in entries
    )
    return next((path for path in paths if storage.exists(spark, path)), None)


def _require_table_path(
    spark: SparkSession, data_dir: str, name: str, *, may_be_raw: bool
) -> str:
    path = find_input_path(
        spark, data_dir, f"{name}.parquet", *([name] if may_be_raw else [])
    )
    if path is None:
        raise MissingInputError(f"There is no table {name} in {data_dir}.")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises `MissingInputError` if it does not exist."""
    path = _require_table_path(spark, data_dir, name, may_be_raw=name in RAW_READERS)
    if path.endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return RAW_READERS[name](spark, path)


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source. Raises `MissingInputError` if it does not exist."""
    path = _require_table_path(spark, data_dir, name, may_be_raw=name == "log_lines")
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not path.endswith(".parquet"):
        return folders.load_log_lines(reader, path)
    # The streaming file source rejects a path to a single file, but accepts a glob that matches one.
    parent_dir, basename = path.rsplit("/", 1)
    return reader.schema(TABLE_SCHEMAS[name]).parquet(
        f"{parent_dir}/{{{basename}}}", recursiveFileLookup=True
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
