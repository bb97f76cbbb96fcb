"""Evaluate served predictions against actual sales. See `operators.accuracy` for how the two are paired."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuewatch.functions.histograms import (
    PRICE_BOUNDS_YEN,
    bin_edges,
    bin_number,
    bucket_number,
    edges_literal,
)
from valuewatch.functions.labels import null_as_unknown
from valuewatch.functions.numbers import finite
from valuewatch.functions.times import add_utc_months, utc_date
from valuewatch.operators.accuracy import (
    PriceBands,
    error_metrics,
    materialize_sales,
    join_predictions_to_sales,
    count_pairs_by_deadline,
    matchable_predictions,
    matchable_sales,
    aggregate_pairs,
    ward_errors,
)
from valuewatch.operators.execution import checkpoint
from valuewatch.operators.histogram import CHART_BINS
from valuewatch.operators.joins import skew_aware_join
from valuewatch.operators.quantiles import describe
from valuewatch.operators.runs import (
    DEGRADATION_FACTOR,
    RUN_ORDER,
    usable_runs,
    with_promotions,
)
from valuewatch.sources import report_files, storage
from valuewatch.sources.prediction_log import read_log
from valuewatch.sources.tables import literal_table, read_table

ANALYSIS_DAYS = 30
FRESH_MONTHS = 6
HIGH_ERROR_SHARE = 0.2


def _load_aggregated_pairs(
    predictions: DataFrame, data_dir: str, bands: PriceBands | None = None
) -> DataFrame:
    return aggregate_pairs(
        predictions,
        materialize_sales(read_table(predictions.sparkSession, data_dir, "actuals")),
        bands,
    )


def _month_start() -> Column:
    return F.trunc("event_date", "month").alias("month_start")


def match_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to its listing's reported sales, and compute each pair's absolute and percentage error."""
    pairs = join_predictions_to_sales(
        read_log(spark, data_dir).rows,
        matchable_sales(read_table(spark, data_dir, "actuals")),
    )
    return pairs.select(
        "external_id",
        F.col("ts_utc").alias("predicted_at"),
        "sold_at",
        "city_ward",
        "city_ward_actual",
        "model_tag",
        "prediction_yen",
        "sale_price_yen",
        "abs_error",
        "pct_error",
    )


def unmatched_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported sales with no matching prediction, including those with a null `external_id`."""
    sales = read_table(spark, data_dir, "actuals").withColumn(
        "sale_price_yen", finite(F.col("sale_price_yen"))
    )
    listing_ids = (
        read_log(spark, data_dir).rows.select("external_id").dropna().distinct()
    )
    joined = skew_aware_join(
        sales, listing_ids.withColumn("is_known", F.lit(True)), ["external_id"], "left"
    )
    return joined.where("is_known IS NULL").drop("is_known")


def mae_by_ward(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = ANALYSIS_DAYS,
) -> DataFrame:
    """Compute each ward's mean absolute error over the last `window_days` days of predictions.

    The result is also written to `report_files/mae_by_ward_<stamp>.csv`, sorted by ascending MAE.
    """
    recent_predictions = read_log(spark, data_dir).last_days(window_days)
    ward_metrics = checkpoint(
        ward_errors(_load_aggregated_pairs(recent_predictions, data_dir))
    )
    report_paths = report_files.ReportPaths.new(
        spark, storage.resolve_output_folder(spark, output_dir, "mae_by_ward")
    )
    report_files.write_ward_errors(ward_metrics, report_paths.ward_errors)
    return ward_metrics


def mae_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track error by month, ward and property type. `bias` is positive where homes sold above the prediction."""
    pairs = _load_aggregated_pairs(read_log(spark, data_dir).rows, data_dir).dropna(
        subset=["city_ward", "property_type"]
    )
    return pairs.groupBy(_month_start(), "city_ward", "property_type").agg(
        *error_metrics("n_matches", "mae", "bias")
    )


def high_mae_wards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wards whose mean absolute error exceeds 20% of the exact median sale price of their pairs."""
    predictions = matchable_predictions(read_log(spark, data_dir).rows).where(
        "city_ward IS NOT NULL"
    )
    sales = materialize_sales(read_table(spark, data_dir, "actuals"))
    # For the median, weight each sale by its number of matching predictions, regardless of the predicted prices.
    weighted = skew_aware_join(
        checkpoint(predictions.groupBy("external_id", "city_ward").count()),
        sales.counted,
        ["external_id"],
    )
    weighted = weighted.withColumn("n_pairs", F.col("count") * F.col("copies"))
    medians = describe(
        weighted,
        ["city_ward"],
        "sale_price_yen",
        {"median_price": 0.5},
        weight="n_pairs",
    )
    ward_metrics = ward_errors(aggregate_pairs(predictions, sales))
    joined = ward_metrics.join(medians.select("city_ward", "median_price"), "city_ward")
    return joined.where(F.col("mae") > HIGH_ERROR_SHARE * F.col("median_price"))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 30-bin histogram of signed errors, with the mean actual and predicted price per bin."""
    predictions = read_log(spark, data_dir).rows
    sales = materialize_sales(read_table(spark, data_dir, "actuals"))
    min_max_prices = F.explode(
        F.array(F.min("sale_price_yen"), F.max("sale_price_yen"))
    ).alias("sale_price_yen")
    min_max_pairs = join_predictions_to_sales(
        predictions, sales.counted.rows.groupBy("external_id").agg(min_max_prices)
    )
    min_error, max_error = min_max_pairs.agg(F.min("error"), F.max("error")).first()
    edges = bin_edges(min_error, max_error, CHART_BINS)
    lower_bounds = F.transform(
        edges_literal(edges[1:-1]), lambda edge: F.col("prediction_yen") + edge
    )
    pairs = aggregate_pairs(
        predictions,
        sales,
        PriceBands(bin_number(F.col("error"), edges_literal(edges)), lower_bounds),
    )
    bin_stats = pairs.groupBy(F.col("band").alias("bin")).agg(
        F.sum("copies").alias("n"),
        F.expr("sum(copies * sale_price_yen) / sum(copies) AS mean_actual"),
        F.expr("sum(copies * prediction_yen) / sum(copies) AS mean_predicted"),
    )
    bin_rows = (
        zip(range(1, CHART_BINS + 1), edges, edges[1:]) if min_error is not None else ()
    )
    all_bins = literal_table(
        spark, bin_rows, "bin int, lower_edge double, upper_edge double"
    )
    return all_bins.join(bin_stats, "bin", "left").fillna(0, ["n"])


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs by predicted and actual price band, for a binned scatter plot that scales to any number of pairs."""
    lower_bounds = edges_literal(
        [math.nextafter(bound, math.inf) for bound in PRICE_BOUNDS_YEN]
    )
    actual_bands = PriceBands(
        bucket_number(F.col("sale_price_yen"), PRICE_BOUNDS_YEN), lower_bounds
    )
    pairs = _load_aggregated_pairs(
        read_log(spark, data_dir).rows, data_dir, actual_bands
    )
    predicted_band = bucket_number(F.col("prediction_yen"), PRICE_BOUNDS_YEN).alias(
        "predicted_band"
    )
    return pairs.groupBy(predicted_band, F.col("band").alias("actual_band")).agg(
        *error_metrics("n_matches", "mae", "bias")
    )


def fresh_match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE per property type on sales closed within six months of the prediction, and count the other pairs."""
    deadline = add_utc_months(F.col("ts_utc"), FRESH_MONTHS).alias("deadline")
    predictions = read_log(spark, data_dir).rows.select(
        "external_id", "property_type", "prediction_yen", deadline
    )
    pairs = count_pairs_by_deadline(
        predictions, read_table(spark, data_dir, "actuals")
    ).withColumnRenamed("is_timely", "is_fresh")
    return pairs.groupBy(null_as_unknown("property_type").alias("property_type")).agg(
        F.expr("sum(if(is_fresh, copies, 0)) AS n_fresh"),
        F.expr("sum(if(NOT is_fresh, copies, 0)) AS n_stale"),
        F.expr("sum(if(is_fresh IS NULL, copies, 0)) AS n_undated"),
        F.expr(
            "sum(copies * abs_error) FILTER (WHERE is_fresh) / sum(copies) FILTER (WHERE is_fresh) AS mae"
        ),
    )


def metrics_by_model_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare concurrently served models on monthly volume, latency and accuracy."""
    group_keys = [_month_start(), null_as_unknown("model_tag").alias("model_tag")]
    predictions = read_log(spark, data_dir).rows
    traffic = predictions.groupBy(*group_keys).agg(
        F.count("*").alias("n_predictions"), F.avg("latency_ms").alias("mean_ms")
    )
    accuracy = (
        _load_aggregated_pairs(predictions, data_dir)
        .groupBy(*group_keys)
        .agg(*error_metrics("n_matches", "mae", "rmse", "mape"))
    )
    return traffic.join(accuracy, ["month_start", "model_tag"], "left").fillna(
        0, ["n_matches"]
    )


def metrics_by_production_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each promoted run's test MAE with the live MAE of the predictions made while it was in production.

    A run is `degraded` if its live MAE exceeds 1.2 times its test MAE. Each production interval is exploded into one
    row per month it overlaps, which turns the range join between predictions and runs into an equi-join.
    """
    log = read_log(spark, data_dir)
    promoted = with_promotions(
        usable_runs(read_table(spark, data_dir, "model_runs"))
    ).where("promoted")
    replaced_at = F.lead("saved_at").over(Window.orderBy(*RUN_ORDER))
    intervals = promoted.select(
        "run_dir",
        "saved_at",
        F.col("mae").alias("test_mae"),
        replaced_at.alias("replaced_at"),
    )
    end_time = F.coalesce("replaced_at", F.greatest("saved_at", log.latest_time))
    first_month, last_month = (
        F.trunc(utc_date(time), "month") for time in (F.col("saved_at"), end_time)
    )
    months = F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH"))
    intervals_by_month = intervals.withColumn("month_start", F.explode(months))
    pairs = _load_aggregated_pairs(log.rows, data_dir).select("*", _month_start())
    live_metrics = (
        skew_aware_join(pairs, intervals_by_month, ["month_start"])
        .where("saved_at <= ts_utc AND (replaced_at IS NULL OR ts_utc < replaced_at)")
        .groupBy("run_dir")
        .agg(*error_metrics("n_matches", "mae"))
    )
    return intervals.join(live_metrics, "run_dir", "left").select(
        "run_dir",
        "saved_at",
        "test_mae",
        F.zeroifnull("n_matches").alias("n_matches"),
        F.col("mae").alias("live_mae"),
        F.coalesce(
            F.col("mae") > DEGRADATION_FACTOR * F.col("test_mae"), F.lit(False)
        ).alias("degraded"),
    )
