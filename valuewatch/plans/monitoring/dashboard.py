"""Build the dashboard tables.

They cover an inclusive range of UTC dates, by default the log's latest date and the seven days before it. Tiles are
computed for every combination of the ward and property type filters at once; `All` means no filter.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.labels import filter_choices
from valuewatch.operators.accuracy import (
    error_metrics,
    materialize_sales,
    aggregate_pairs,
    ward_errors,
)
from valuewatch.operators.error_median import median_errors
from valuewatch.operators.execution import run_together
from valuewatch.operators.histogram import histograms
from valuewatch.operators.quantiles import describe
from valuewatch.operators.ranking import top_n_per_group
from valuewatch.sources import sinks, storage
from valuewatch.sources.prediction_log import read_log
from valuewatch.sources.tables import read_table

FILTERS = ["city_ward", "property_type"]
TOP_WARDS = 10
EXTREME_WARDS = 3
# Pricing in dollars for serving one request on a serverless function with 0.5 GB of memory.
DOLLARS_PER_GB_SECOND = 0.0000166667
DOLLARS_PER_REQUEST = 0.0000002
MEMORY_GB = 0.5


def _expand_filter_combinations(
    rows: DataFrame, filter_columns: list[str]
) -> DataFrame:
    for name in filter_columns:
        rows = rows.withColumn(name, F.explode(filter_choices(F.col(name))))
    return rows


def _filter_options(predictions: DataFrame) -> DataFrame:
    choices = predictions.unpivot([], FILTERS, "filter_name", "choice").where(
        "choice IS NOT NULL"
    )
    counts = choices.groupBy("filter_name", "choice").agg(
        F.count("*").alias("n_predictions")
    )
    return counts.orderBy("filter_name", "choice")


def _summary_metrics(predictions: DataFrame) -> DataFrame:
    expanded = _expand_filter_combinations(
        predictions.select(*FILTERS, "latency_ms", "prediction_yen"), FILTERS
    )
    latency_stats = describe(
        expanded, FILTERS, "latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95}
    )
    price_stats = expanded.groupBy(*FILTERS).agg(
        F.count("*").alias("n_predictions"),
        F.avg("prediction_yen").alias("mean_price"),
        F.min("prediction_yen").alias("min_price"),
        F.max("prediction_yen").alias("max_price"),
    )
    cost_per_request = (
        DOLLARS_PER_GB_SECOND * MEMORY_GB * F.col("mean") / 1000 + DOLLARS_PER_REQUEST
    )
    return price_stats.join(latency_stats, FILTERS, "left").select(
        *FILTERS,
        "n_predictions",
        "p50_ms",
        "p95_ms",
        F.col("mean").alias("mean_ms"),
        "mean_price",
        "min_price",
        "max_price",
        F.round(cost_per_request * 1000, 4).alias("cost_per_1k"),
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Refresh the summary tiles: volume, exact latency percentiles, prices and cost per 1,000 predictions.

    Overwrites `tiles.parquet`, the sorted `filter_options.parquet` and `log_dates.json` (the log's date range).
    """
    log = read_log(spark, data_dir)
    predictions = log.date_range(first_date, last_date)
    folder = storage.resolve_output_folder(spark, output_dir, "dashboard_refresh")
    tiles, _ = run_together(
        spark,
        lambda: sinks.overwrite_table(
            _summary_metrics(predictions), f"{folder}/tiles.parquet"
        ),
        lambda: sinks.overwrite_table(
            _filter_options(predictions), f"{folder}/filter_options.parquet"
        ),
    )
    storage.write_json(
        spark,
        f"{folder}/log_dates.json",
        dict(zip(("first_date", "last_date"), log.dates)),
    )
    return tiles


def filter_options(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return the sorted ward and property type filter options, with the prediction count for each."""
    return _filter_options(read_log(spark, data_dir).date_range(first_date, last_date))


def dashboard_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
    city_ward: str | None = None,
    property_type: str | None = None,
) -> DataFrame:
    """Build the 30-bin latency and price histograms for the given filter values; unfiltered by default."""
    predictions = read_log(spark, data_dir).date_range(first_date, last_date)
    for name, choice in zip(FILTERS, (city_ward, property_type)):
        if choice is not None:
            predictions = predictions.where(
                F.array_contains(filter_choices(F.col(name)), choice)
            )
    return histograms(
        predictions, ["latency_ms", "prediction_yen"], F.count("*").alias("n")
    ).fillna(0, ["n"])


def top_wards(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return the ten wards with the most predictions for each value of the property type filter."""
    predictions = (
        read_log(spark, data_dir)
        .date_range(first_date, last_date)
        .where("city_ward IS NOT NULL")
    )
    expanded = _expand_filter_combinations(predictions, ["property_type"])
    counts = expanded.groupBy(*FILTERS).agg(F.count("*").alias("n_predictions"))
    ranked = top_n_per_group(
        counts, ["property_type"], [F.desc("n_predictions"), "city_ward"], TOP_WARDS
    )
    return ranked.select("property_type", "place", "city_ward", "n_predictions")


def live_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Compute the live accuracy tiles: MAE, RMSE, MAPE and the exact median absolute error against closed sales."""
    predictions = read_log(spark, data_dir).date_range(first_date, last_date)
    predictions = predictions.select("external_id", *FILTERS, "prediction_yen")
    sales = materialize_sales(read_table(spark, data_dir, "actuals"))
    medians = median_errors(
        _expand_filter_combinations(predictions, FILTERS), sales, FILTERS
    )
    pairs = _expand_filter_combinations(aggregate_pairs(predictions, sales), FILTERS)
    means = pairs.groupBy(*FILTERS).agg(
        *error_metrics("n_matches", "mae", "rmse", "mape")
    )
    return means.join(medians, FILTERS)


def best_worst_wards(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: date | None = None,
    last_date: date | None = None,
) -> DataFrame:
    """Return the three best and three worst wards by mean absolute error."""
    predictions = read_log(spark, data_dir).date_range(first_date, last_date)
    ward_metrics = ward_errors(
        aggregate_pairs(
            predictions, materialize_sales(read_table(spark, data_dir, "actuals"))
        )
    )
    candidates = ward_metrics.withColumn("side", F.explode(F.lit(["best", "worst"])))
    sort_key = F.when(F.col("side") == "best", F.col("mae")).otherwise(-F.col("mae"))
    ranked = top_n_per_group(
        candidates, ["side"], [sort_key, "city_ward"], EXTREME_WARDS
    )
    return ranked.select("side", "place", "city_ward", "n_matches", "mae")
