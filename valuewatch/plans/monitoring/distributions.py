"""Compute latency and predicted price distributions over the full prediction log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuewatch.functions.histograms import (
    LATENCY_BOUNDS_MS,
    PRICE_BOUNDS_YEN,
    bucket_number,
)
from valuewatch.functions.labels import Thresholds, filter_choices, null_as_unknown
from valuewatch.functions.times import HOUR, floor_step_index, step_to_timestamp
from valuewatch.operators.quantiles import describe
from valuewatch.sources.prediction_log import SUCCESS, read_log

LATENCY_P95_LIMITS_MS = Thresholds(warn=50, alert=100)
LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
QUARTILES = {"q1": 0.25, "median_price": 0.5, "q3": 0.75}
# The relative rank error of `percentile_approx` is at most 1 / SKETCH_ACCURACY within each group.
SKETCH_ACCURACY = 2000


def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily latency percentiles and flag days where p95 exceeds 100 ms."""
    daily_stats = describe(
        read_log(spark, data_dir).rows,
        ["event_date"],
        "latency_ms",
        LATENCY_PERCENTILES,
    )
    trend_df = daily_stats.selectExpr(
        "event_date", "n", "mean AS mean_ms", *LATENCY_PERCENTILES, "max AS max_ms"
    )
    return trend_df.withColumn(
        "is_alert", F.col("p95_ms") > LATENCY_P95_LIMITS_MS.alert
    )


def price_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of the predicted price for each property type."""
    predictions = read_log(spark, data_dir).rows.where("property_type IS NOT NULL")
    price_stats = describe(predictions, ["property_type"], "prediction_yen", QUARTILES)
    return price_stats.selectExpr(
        "property_type", "n", "min AS min_price", *QUARTILES, "max AS max_price"
    )


def price_ward_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by ward and price band (histogram bucket), with each band's share of the ward total."""
    predictions = read_log(spark, data_dir).rows.where(
        "city_ward IS NOT NULL AND prediction_yen IS NOT NULL"
    )
    grouped = predictions.groupBy(
        "city_ward",
        bucket_number(F.col("prediction_yen"), PRICE_BOUNDS_YEN).alias("band"),
    )
    share = F.col("n_predictions") / F.sum("n_predictions").over(
        Window.partitionBy("city_ward")
    )
    return grouped.agg(F.count("*").alias("n_predictions")).withColumn("share", share)


def metric_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly cumulative histograms of latency (in seconds) and price (in yen) for successful requests.

    The last bucket has no upper bound and counts all of the hour's observations.
    """

    def build_cumulative_histogram(
        column: str, bounds: Sequence[float], scale: float
    ) -> Column:
        bounded = (
            f"named_struct('bound', {bound / scale}D, 'n', count_if({column} <= {bound}D))"
            for bound in bounds
        )
        unbounded = f"named_struct('bound', double(NULL), 'n', count({column}))"
        return F.expr(
            f"CASE WHEN count({column}) > 0 THEN array({', '.join(bounded)}, {unbounded}) END"
        )

    success_df = read_log(spark, data_dir).rows.where(F.col("status") == SUCCESS)
    hourly_df = success_df.groupBy(
        step_to_timestamp(floor_step_index(F.col("ts_utc"), HOUR), HOUR).alias(
            "hour_start"
        )
    ).agg(
        build_cumulative_histogram("latency_ms", LATENCY_BOUNDS_MS, 1000).alias(
            "latency"
        ),
        build_cumulative_histogram("prediction_yen", PRICE_BOUNDS_YEN, 1).alias(
            "price"
        ),
    )
    return (
        hourly_df.unpivot("hour_start", None, "metric", "buckets")
        .select("metric", "hour_start", F.posexplode("buckets"))
        .selectExpr(
            "metric",
            "hour_start",
            "pos + 1 AS bucket",
            "col.bound AS upper_bound",
            "col.n AS n_cumulative",
        )
    )


def _approx_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = F.percentile_approx(column, list(quantiles.values()), SKETCH_ACCURACY)
    return [estimates[i].alias(name) for i, name in enumerate(quantiles)]


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles for each model, per day and overall (`All`), in one pass."""
    predictions = read_log(spark, data_dir).rows.where("latency_ms IS NOT NULL")
    exploded_df = predictions.withColumn(
        "period_label", F.explode(filter_choices(F.col("event_date").cast("string")))
    )
    return exploded_df.groupBy(
        "period_label", null_as_unknown("model_tag").alias("model_tag")
    ).agg(
        F.count("*").alias("n"),
        *_approx_quantiles("latency_ms", LATENCY_PERCENTILES),
        F.max("latency_ms").alias("max_ms"),
    )


def approx_ward_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate box-plot statistics of the predicted price by ward and property type, in one pass."""
    predictions = read_log(spark, data_dir).rows.dropna(
        subset=["city_ward", "property_type", "prediction_yen"]
    )
    return predictions.groupBy("city_ward", "property_type").agg(
        F.count("*").alias("n"),
        F.min("prediction_yen").alias("min_price"),
        *_approx_quantiles("prediction_yen", QUARTILES),
        F.max("prediction_yen").alias("max_price"),
    )
