"""Ingest stored registry API responses as trade datasets."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.errors import InvalidInputError, MissingInputError
from valuewatch.functions.times import utc_date
from valuewatch.operators import responses
from valuewatch.operators.execution import (
    checkpoint,
    measure,
    run_together,
    repartition_for_compute,
    task_count,
    filter_without_pushdown,
)
from valuewatch.operators.joins import skew_aware_join
from valuewatch.operators.places import with_prefecture_code
from valuewatch.operators.quantiles import describe
from valuewatch.sources import sinks, storage
from valuewatch.sources.tables import literal_table, read_table
from valuewatch.sources.versioned import VersionedTable, partition_by_month

logger = logging.getLogger(__name__)

DATASET_KEYS = ("pref_code", "from_period", "to_period")
# Named so that `prepare_trade_folder` prefers the renamed copy of a landing folder to the raw one.
RAW_FOLDER = "trades_raw_datasets"
RENAMED_FOLDER = "trades_normalized_datasets"

_LISTED_COLUMNS = (
    "prefecture",
    "municipality",
    "trade_price",
    "area",
    "building_year",
    "period_raw",
    "type_raw",
)


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.parse_responses(
        repartition_for_compute(read_table(spark, data_dir, "trade_responses"))
    )


def land_city_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the trades from all usable responses to one CSV dataset, with their city code and name.

    Failed, malformed and empty responses are counted in the log and skipped. The dataset `city_trades` keeps
    every field of every record, and is not written if no response is usable. Returns the main fields as strings.
    """
    outcome_counts = {
        outcome: F.count_if(F.col("outcome") == outcome)
        for outcome in responses.OUTCOMES
    }
    responses_df = _read_parsed_responses(spark, data_dir)
    parsed = measure(
        responses_df.select("response_id", "city_code", "outcome", "records"),
        **outcome_counts,
    )
    logger.info("Responses by outcome: %s", parsed.metrics)
    cities = read_table(spark, data_dir, "municipalities").select(
        "city_code", "city_name"
    )
    records = responses.explode_records(
        skew_aware_join(parsed.rows, cities, ["city_code"], "left")
    )
    lineage_cols = ["response_id", "record_no", "city_code", "city_name"]
    if parsed.metrics[responses.USABLE]:
        flattened_df = responses.flatten_records(records, lineage_cols, english=True)
        folder = storage.resolve_output_folder(spark, output_dir, "land_city_trades")
        sinks.csv_writer(flattened_df).save(f"{folder}/city_trades", mode="overwrite")
    trade_cols = (
        responses.english_field(responses.TRADE_FIELDS[name]).alias(name)
        for name in _LISTED_COLUMNS
    )
    return records.select(*lineage_cols, *trade_cols)


def land_prefecture_trades(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    prefecture: str | None = None,
    from_period: int | None = None,
    to_period: int | None = None,
) -> DataFrame:
    """Write trades as one CSV dataset per prefecture and period range, and return each dataset's price statistics.

    See `write_datasets` for the layout of the output folder, which `prepare_trade_folder` takes as its landing folder.
    `prefecture` and the periods (year and quarter, e.g. 20221) filter the input, and only the matching datasets are
    overwritten. Raises `InvalidInputError` for an unknown prefecture and `MissingInputError` if no response is usable.
    """
    prefectures = read_table(spark, data_dir, "prefectures")
    cities = read_table(spark, data_dir, "municipalities").select(
        "city_code", "pref_code"
    )
    responses_df = read_table(spark, data_dir, "trade_responses")
    if prefecture is not None:
        cities = cities.where(
            F.col("pref_code") == _lookup_prefecture_code(prefecture, prefectures)
        )
    if from_period is not None:
        responses_df = responses_df.where(F.col("from_period") >= from_period)
    if to_period is not None:
        responses_df = responses_df.where(F.col("to_period") <= to_period)
    # Range partitioning co-locates a dataset's responses to write fewer files, but still splits very large datasets.
    joined_df = skew_aware_join(responses_df, cities, ["city_code"])
    partitioned_df = joined_df.repartitionByRange(
        task_count(responses_df), *DATASET_KEYS, "response_id"
    )
    exploded_df = responses.explode_records(responses.parse_responses(partitioned_df))
    price = responses.record_price().alias("price")
    records = measure(exploded_df.select(*DATASET_KEYS, "city_code", "record", price))
    if not records.n_rows:
        raise MissingInputError(
            "No response is usable for this prefecture and period range."
        )

    folder = storage.resolve_output_folder(spark, output_dir, "land_prefecture_trades")
    statistics, _ = run_together(
        spark,
        lambda: _compute_dataset_statistics(records.rows, prefectures),
        lambda: write_datasets(records.rows, folder),
    )
    return statistics


def dataset_name() -> Column:
    """Build a record's dataset name from its `DATASET_KEYS`."""
    return F.concat_ws("_", *DATASET_KEYS)


def dataset_name_from_file(file_name: Column) -> Column:
    """Extract the `dataset_name` from the path of a file written by `write_datasets`."""
    return F.url_decode(
        F.replace(
            F.regexp_extract(file_name, "/dataset=([^/]*)/", 1),
            F.lit("+"),
            F.lit("%2B"),
        )
    )


def write_datasets(records: DataFrame, folder: str) -> None:
    """Overwrite the records' dataset partitions in `RAW_FOLDER` (source field names) and `RENAMED_FOLDER` (English)."""

    def write(subfolder: str, *, english: bool) -> None:
        table = responses.flatten_records(
            records.withColumn("dataset", dataset_name()), ["dataset"], english=english
        )
        sinks.overwrite_partitions(
            sinks.csv_writer(table), f"{folder}/{subfolder}", "dataset"
        )

    run_together(
        records.sparkSession,
        lambda: write(RAW_FOLDER, english=False),
        lambda: write(RENAMED_FOLDER, english=True),
    )


def _compute_dataset_statistics(
    records: DataFrame, prefectures: DataFrame
) -> DataFrame:
    counts = checkpoint(records.groupBy(*DATASET_KEYS, "city_code", "price").count())
    price_stats = describe(
        counts, DATASET_KEYS, "price", {"median_price": 0.5}, weight="count"
    )
    dataset_sizes = counts.groupBy(*DATASET_KEYS).agg(
        F.count_distinct("city_code").alias("n_cities"), F.sum("count").alias("n_rows")
    )
    return (
        dataset_sizes.join(price_stats, list(DATASET_KEYS), "left")
        .join(prefectures, "pref_code", "left")
        .select(
            *DATASET_KEYS,
            "pref_name",
            "n_cities",
            "n_rows",
            F.zeroifnull("n").alias("n_priced"),
            F.col("min").alias("min_price"),
            "median_price",
            F.col("max").alias("max_price"),
        )
    )


def _lookup_prefecture_code(name: str, prefectures: DataFrame) -> str:
    name_df = literal_table(prefectures.sparkSession, [(name,)], "prefecture string")
    code = with_prefecture_code(name_df, prefectures).first().pref_code
    if code is None:
        raise InvalidInputError(f"Unknown prefecture: {name}")
    return code


def refresh_landed_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge responses into `landed_trades`, keeping only the latest usable response for each page.

    A newer response replaces all of the page's trades, removing any it no longer contains. Older, unusable and
    replayed responses have no effect, so an interrupted run can be retried safely. In a data folder, the table is used
    in place of `trades`. Returns the trade prices.
    """
    usable_df = filter_without_pushdown(
        _read_parsed_responses(spark, data_dir), F.col("outcome") == responses.USABLE
    )
    responses_df = checkpoint(usable_df.drop("http_status", "outcome"))
    folder = storage.resolve_output_folder(spark, output_dir, "refresh_landed_trades")
    table = VersionedTable(
        spark,
        f"{folder}/landed_trades",
        partition_by_month(utc_date(F.col("fetched_at"))),
    )
    table.merge(
        responses.explode_records(_filter_latest_responses(responses_df)),
        _merge_pages,
        keys=responses_df.select("page_id"),
    )
    price = responses.record_price().alias("sale_price_yen")
    return table.read().select(
        "page_id", "record_no", "response_id", "city_code", "fetched_at", price
    )


def _filter_latest_responses(df: DataFrame, *tiebreaker_cols: str) -> DataFrame:
    """Keep the rows of each page's latest response. Joining by response avoids skew from frequently fetched pages."""
    join_keys = ["fetched_at", "response_id", *tiebreaker_cols]
    latest_df = (
        df.groupBy("page_id")
        .agg(F.max(F.struct(*join_keys)).alias("newest"))
        .select("newest.*")
    )
    return skew_aware_join(df, latest_df, join_keys)


def _merge_pages(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    union_df = stored.withColumn("is_stored", F.lit(True)).unionByName(
        arrived.withColumn("is_stored", F.lit(False))
    )
    return _filter_latest_responses(union_df, "is_stored").drop("is_stored")


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's usable, failed, malformed and empty responses to identify cities that need refetching."""
    parsed = _read_parsed_responses(spark, data_dir)
    cities = read_table(spark, data_dir, "municipalities").select(
        "city_code", "city_name"
    )
    counts = parsed.groupBy("city_code").agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in responses.OUTCOMES
        ),
        F.zeroifnull(F.sum(F.array_size("records"))).alias("n_records"),
    )
    return counts.join(cities, "city_code", "left").select(
        "city_code", "city_name", *counts.columns[1:]
    )
