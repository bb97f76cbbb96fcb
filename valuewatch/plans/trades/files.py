"""Profile and validate the trade files in the landing folder before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.errors import MissingInputError
from valuewatch.operators import trade_files
from valuewatch.operators.csv_files import CsvFiles, read_csv_files
from valuewatch.operators.trade_files import HEADER_CHOICES
from valuewatch.sources import sinks, storage
from valuewatch.sources.csv_text import cell_at, header_position

MIN_ROWS = 100
MAX_NULL_SHARE = 0.2

_REQUIRED_COLUMNS = {
    "prefecture": ("prefecture", *HEADER_CHOICES["prefecture"]),
    "type": ("property_type", *HEADER_CHOICES["type_raw"]),
}


def _read_trade_files(spark: SparkSession, data_dir: str) -> CsvFiles:
    return trade_files.csv_files(read_csv_files(spark, data_dir, "trade_files"))


def normalize_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize CSV files with English, full-width and half-width Japanese headers to one typed schema."""
    return trade_files.normalize(_read_trade_files(spark, data_dir))


def route_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each file's price source: its own price column, normalized headers, an index proxy, or none."""
    return trade_files.summarize_routes(
        trade_files.priced_records(_read_trade_files(spark, data_dir))
    )


def _profile_columns(files: CsvFiles) -> DataFrame:
    """Return one row per file and column, with its `null_share` and an `is_<name>` flag for each required column."""
    required_positions = {
        name: header_position(aliases) for name, aliases in _REQUIRED_COLUMNS.items()
    }
    cells = files.cells(files.headers().withColumns(required_positions)).select(
        "*", F.posexplode_outer("header")
    )
    position = F.col("pos") + 1
    grouped = cells.groupBy(
        "file_name",
        position.alias("position"),
        F.col("col").alias("column_name"),
        *(
            position.eqNullSafe(F.col(name)).alias(f"is_{name}")
            for name in _REQUIRED_COLUMNS
        ),
    )
    n_rows = F.count("record_no")
    null_share = F.try_divide(
        n_rows - F.count(cell_at(F.col("cells"), position)), n_rows
    )
    return grouped.agg(n_rows.alias("n_rows"), null_share.alias("null_share"))


def trade_file_null_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of empty or missing values per column for each landed CSV file that has records."""
    profile = _profile_columns(_read_trade_files(spark, data_dir)).where(
        "null_share IS NOT NULL"
    )
    return profile.select(
        "file_name", "position", "column_name", "n_rows", "null_share"
    )


def validate_trade_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    null_limit: float = MAX_NULL_SHARE,
) -> DataFrame:
    """Check that each raw file has at least 100 records, and prefecture and type columns within the null threshold.

    `null_limit` is the maximum allowed fraction of nulls. The null fraction of every column in every file is written to
    `null_shares.parquet`. Raises `MissingInputError` if there are no raw files.
    """
    files = _read_trade_files(spark, data_dir)
    if files.names().isEmpty():
        raise MissingInputError("There is no raw trade file to validate.")
    folder = storage.resolve_output_folder(spark, output_dir, "validate_trade_files")
    profile = sinks.overwrite_table(
        _profile_columns(files), f"{folder}/null_shares.parquet"
    )
    file_checks = profile.groupBy("file_name", "n_rows").agg(
        *(F.bool_or(f"is_{name}").alias(f"has_{name}") for name in _REQUIRED_COLUMNS),
        (F.col("n_rows") >= MIN_ROWS).alias("enough_rows"),
        *(
            F.expr(f"max(null_share) FILTER (WHERE is_{name}) AS {name}_null_share")
            for name in _REQUIRED_COLUMNS
        ),
    )
    within_null_limit = (
        F.greatest("prefecture_null_share", "type_null_share") <= null_limit
    )
    passed = F.expr("has_prefecture AND has_type AND enough_rows") & within_null_limit
    return file_checks.withColumns({"null_limit": F.lit(null_limit), "passed": passed})
