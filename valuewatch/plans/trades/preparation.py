"""Prepare train and test sets from registry trades, landed CSV files or broker trades."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.homes import MODEL_FEATURES, RATIO_DEFAULTS, TARGET
from valuewatch.functions.times import format_file_timestamp
from valuewatch.operators import responses, trade_files, trades
from valuewatch.operators.csv_files import CsvFiles, CsvFolder, read_csv_files
from valuewatch.operators.execution import measure, run_together
from valuewatch.operators.trades import TEST, TEST_MONTHS, TRAIN, SplitTrades
from valuewatch.sources import sinks, storage
from valuewatch.sources.folders import read_csv
from valuewatch.sources.tables import find_input_path, read_table
from valuewatch.sources.versioned import read_merged_table

logger = logging.getLogger(__name__)

DICTIONARY_FILE = "data_dictionary.json"

_POST_SALE_COLUMNS = (TARGET, "price_per_sqm", "transaction_date")
PREPARED_COLUMNS = (*MODEL_FEATURES.names, *_POST_SALE_COLUMNS)
_TRAINING_COLUMNS = ("trade_id", *MODEL_FEATURES.names, TARGET)


class PreparationOptions(NamedTuple):
    """Options for building the train and test sets; see `prepare_trades`."""

    test_months: int = TEST_MONTHS
    keep_src: bool = False
    as_csv: bool = False


def read_raw_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `trades`, or convert `landed_trades` to the same schema if an earlier data folder contains it."""
    landed_df = read_merged_table(spark, data_dir, "landed_trades", "trades")
    return (
        read_table(spark, data_dir, "trades")
        if landed_df is None
        else responses.to_trades(landed_df)
    )


def load_prepared_trades(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = _TRAINING_COLUMNS
) -> SplitTrades:
    """Load `columns` and the transaction date from the prepared trades for use in another job.

    Reads from the first data folder with published train and test sets, regardless of the requested columns, so
    every job sees the same rows as training. Missing columns are filled with nulls. If no sets have been published,
    they are derived from `read_raw_trades`.
    """
    columns = list(dict.fromkeys([*columns, "transaction_date"]))
    path = find_input_path(spark, data_dir, DICTIONARY_FILE)
    if path is None:
        parsed_df = trades.parse_registry_trades(read_raw_trades(spark, data_dir))
        return trades.split_by_time(trades.clean(parsed_df).select(columns))
    dictionary = read_data_dictionary(spark, path.removesuffix(f"/{DICTIONARY_FILE}"))
    read = (
        partial(read_csv, spark)
        if dictionary["format"] == "csv"
        else spark.read.parquet
    )
    stored_df = read(dictionary["sets"][TRAIN]).unionByName(
        read(dictionary["sets"][TEST])
    )
    dtypes = dictionary["columns"]
    null_defaults = {
        name: F.lit(None).cast("long" if name == "trade_id" else "double")
        for name in columns
    }
    typed_df = stored_df.withColumns(
        null_defaults
        | {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
    )
    return SplitTrades.at(
        typed_df.select(columns), dictionary["cutoff_date"], dictionary["rows"]["kept"]
    )


def read_data_dictionary(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the data dictionary and resolve its `sets` to full paths. Raises `MissingInputError` if it is missing."""
    dictionary = storage.require_json(spark, f"{folder}/{DICTIONARY_FILE}")
    return dictionary | {
        "sets": {
            split_name: f"{folder}/{path}"
            for split_name, path in dictionary["sets"].items()
        }
    }


def prepare_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_months: int = TEST_MONTHS,
    keep_src: bool = False,
    as_csv: bool = False,
) -> DataFrame:
    """Clean raw registry trades, derive features and split by time into train and test sets.

    A trade is valid if it has a location, a parseable quarter and a price above 10,000 yen per square metre. The last
    `test_months` are held out. The sets are written as Parquet, or as CSV with `as_csv`, and `data_dictionary.json`
    records their paths and metadata. `keep_src` keeps SRC buildings as a separate category, consistent with requests,
    instead of mapping them to RC.
    """
    parsed_df = trades.parse_registry_trades(read_raw_trades(spark, data_dir))
    folder = storage.resolve_output_folder(spark, output_dir, "prepare_trades")
    return publish_train_test_sets(
        parsed_df,
        ["trade_id", *PREPARED_COLUMNS],
        folder,
        PreparationOptions(test_months, keep_src, as_csv),
    )


def prepare_trade_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str | None = None,
    test_months: int = TEST_MONTHS,
    keep_src: bool = False,
    as_csv: bool = False,
) -> DataFrame:
    """Prepare train and test sets directly from a landing folder of CSV files with different headers.

    Reads the files under `landing_dir`, defaulting to the data folder's `trade_files`. Prefers normalized files,
    then other trade files, then any CSV file; raises `MissingInputError` if there are none.
    Writes the same outputs as `prepare_trades`, plus an `unpriced_files` report of files that yield no prices.
    """
    records_df = trade_files.priced_records(
        trade_files.preferred_files(read_landed_files(spark, data_dir, landing_dir))
    )
    folder = storage.resolve_output_folder(spark, output_dir, "prepare_trade_folder")

    def publish() -> DataFrame:
        parsed_df = trade_files.parse_records(records_df)
        return publish_train_test_sets(
            parsed_df,
            ["file_name", *PREPARED_COLUMNS],
            folder,
            PreparationOptions(test_months, keep_src, as_csv),
        )

    prepared_df, _ = run_together(
        spark, publish, lambda: report_unpriced_files(records_df, folder)
    )
    return prepared_df


def read_landed_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> CsvFiles:
    """Read the files under `landing_dir`, defaulting to the data folder's `trade_files`."""
    return (
        CsvFolder(spark, landing_dir)
        if landing_dir
        else read_csv_files(spark, data_dir, "trade_files")
    )


def report_unpriced_files(records_df: DataFrame, folder: str) -> None:
    """Write an `unpriced_files` report listing the files with no prices in the output of `priced_records`."""
    unpriced = measure(
        trade_files.summarize_routes(records_df)
        .where("n_priced = 0")
        .select("file_name", "route")
    )
    if unpriced.n_rows:
        logger.warning(
            "%d files yield no price; they are listed in %s/unpriced_files.",
            unpriced.n_rows,
            folder,
        )
    sinks.csv_writer(unpriced.rows).save(f"{folder}/unpriced_files", mode="overwrite")


def prepare_index_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_months: int = TEST_MONTHS,
    keep_src: bool = False,
    as_csv: bool = False,
) -> DataFrame:
    """Prepare train and test sets from broker trades, which already use the target schema; see `prepare_trades`.

    A source file without any price gets proxy prices from the ward's price index; `is_proxy` flags those rows.
    """
    parsed_df = trades.parse_index_trades(read_table(spark, data_dir, "index_trades"))
    features = [name for name in MODEL_FEATURES.names if name not in RATIO_DEFAULTS]
    columns = [
        "record_id",
        *features,
        TARGET,
        "is_proxy",
        "price_per_sqm",
        "transaction_date",
    ]
    folder = storage.resolve_output_folder(spark, output_dir, "prepare_index_trades")
    return publish_train_test_sets(
        parsed_df, columns, folder, PreparationOptions(test_months, keep_src, as_csv)
    )


def publish_train_test_sets(
    parsed_df: DataFrame,
    columns: Sequence[str],
    folder: str,
    options: PreparationOptions,
) -> DataFrame:
    """Clean and split parsed trades, then publish the train and test sets to `folder`.

    Both sets are written to a new subfolder, and the data dictionary that points to them is replaced last, so a
    failed run leaves the previous version active.
    """
    spark = parsed_df.sparkSession
    input_metrics = Observation()
    valid_df = trades.clean(
        parsed_df.observe(input_metrics, F.count("*").alias("n_read")),
        keep_src=options.keep_src,
    ).select(columns)
    split = trades.split_by_time(valid_df, options.test_months)
    n_read = input_metrics.get["n_read"]
    logger.info(
        "Kept %d of %d trades; the test set starts after %s.",
        split.n_kept,
        n_read,
        split.cutoff,
    )

    file_format = "csv" if options.as_csv else "parquet"
    timestamp = format_file_timestamp()
    version_dir = f"sets/{timestamp}-{uuid.uuid4().hex}"
    paths = {
        split_name: f"{version_dir}/{split_name}.{file_format}"
        for split_name in (TRAIN, TEST)
    }

    def write_split(split_name: str, df: DataFrame) -> None:
        output_df = df.drop("split")
        writer = (
            sinks.csv_writer(output_df)
            if options.as_csv
            else output_df.write.format("parquet")
        )
        writer.save(f"{folder}/{paths[split_name]}")

    n_test, *_ = run_together(
        spark,
        split.test.count,
        lambda: write_split(TRAIN, split.train),
        lambda: write_split(TEST, split.test),
    )
    dictionary = {
        "generated_at_utc": timestamp,
        "format": file_format,
        "sets": paths,
        "cutoff_date": split.cutoff,
        "rows": {
            "read": n_read,
            "kept": split.n_kept,
            TRAIN: split.n_kept - n_test,
            TEST: n_test,
        },
        "columns": dict(valid_df.dtypes),
        "unavailable_at_scoring": _POST_SALE_COLUMNS,
    }
    storage.write_json(spark, f"{folder}/{DICTIONARY_FILE}", dictionary)
    return split.rows


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prepared column's data type, role and non-null counts in the train and test sets."""
    split = load_prepared_trades(spark, data_dir, PREPARED_COLUMNS)
    dtypes = dict(split.rows.dtypes)

    def describe_column(name: str) -> Column:
        role = (
            "target"
            if name == TARGET
            else "feature" if name in MODEL_FEATURES.names else "after_sale"
        )
        non_null_counts = (
            F.count(F.when(F.col("split") == split_name, F.col(name))).alias(
                f"n_{split_name}"
            )
            for split_name in (TRAIN, TEST)
        )
        metadata = {"column_name": name, "data_type": dtypes[name], "role": role}
        return F.struct(
            *(F.lit(value).alias(key) for key, value in metadata.items()),
            *non_null_counts,
        )

    entries_df = split.rows.agg(
        F.array(*map(describe_column, PREPARED_COLUMNS)).alias("entries")
    )
    return entries_df.select(
        F.inline("entries"), F.lit(split.cutoff).cast("date").alias("cutoff_date")
    )
