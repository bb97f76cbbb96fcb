"""Live dashboard metrics: event-time counters, rates and quantiles over the prediction stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.histograms import (
    LATENCY_BOUNDS_MS,
    PRICE_BOUNDS_YEN,
    bucket_quantile,
)
from valuewatch.functions.labels import UNKNOWN
from valuewatch.functions.times import utc_date
from valuewatch.sources import storage
from valuewatch.sources.prediction_log import ERROR, SUCCESS, read_log_stream
from valuewatch.sources.versioned import partition_by_day
from valuewatch.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    IncrementalAggregation,
    RunningAggregate,
    tally,
)

WINDOW_MINUTES = 5
WINDOW_SECONDS = WINDOW_MINUTES * 60
COUNTER_LABELS = ("status", "prefecture", "property_type")


def _table_dir(spark: SparkSession, output_dir: str | None, table_name: str) -> str:
    return f"{storage.resolve_output_folder(spark, output_dir, f'stream_{table_name}')}/{table_name}"


def _assign_windows(df: DataFrame, slide_minutes: int = WINDOW_MINUTES) -> DataFrame:
    window = F.window("ts_utc", f"{WINDOW_MINUTES} minutes", f"{slide_minutes} minutes")
    return df.withColumn("window_start", window["start"])


def _partition_by_window_day() -> Column:
    return partition_by_day(utc_date(F.col("window_start")))


def stream_request_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `request_counters` table: running request counts by status, prefecture and property type."""
    aggregation = IncrementalAggregation(
        COUNTER_LABELS,
        {"n_requests": tally(), "last_seen": RunningAggregate(F.max, "ts_utc")},
    )
    requests_df = read_log_stream(spark, data_dir, pace.files_per_batch).select(
        "ts_utc", *COUNTER_LABELS
    )
    stream_df = requests_df.fillna(UNKNOWN, COUNTER_LABELS)
    return aggregation.follow(
        stream_df, _table_dir(spark, output_dir, "request_counters"), pace
    )


def stream_daily_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `daily_rollup` dashboard table: volume, latency and price by day, ward and property type."""
    label_cols = ["city_ward", "property_type"]
    group_cols = ["event_date", *label_cols]
    aggregates = {
        "n_predictions": tally(),
        "n_timed": tally(F.col("latency_ms").isNotNull()),
        "total_ms": RunningAggregate(F.sum, "latency_ms"),
        "max_ms": RunningAggregate(F.max, "latency_ms"),
        "n_priced": tally(F.col("prediction_yen").isNotNull()),
        "total_price": RunningAggregate(F.sum, "prediction_yen"),
        "min_price": RunningAggregate(F.min, "prediction_yen"),
        "max_price": RunningAggregate(F.max, "prediction_yen"),
    }
    means = {
        "mean_ms": F.try_divide("total_ms", "n_timed"),
        "mean_price": F.try_divide("total_price", "n_priced"),
    }
    stream_df = read_log_stream(spark, data_dir, pace.files_per_batch).select(
        *group_cols, "latency_ms", "prediction_yen"
    )
    aggregation = IncrementalAggregation(group_cols, aggregates, means)
    table_dir = _table_dir(spark, output_dir, "daily_rollup")
    result_df = aggregation.follow(
        stream_df.fillna(UNKNOWN, label_cols),
        table_dir,
        pace,
        partition_by_day(F.col("event_date")),
    )
    return result_df.select(
        *group_cols,
        "n_predictions",
        "mean_ms",
        "max_ms",
        "mean_price",
        "min_price",
        "max_price",
    )


def stream_request_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `request_rates`: success and error rates and ratios over five-minute windows sliding every minute."""

    def count_status(status: str) -> RunningAggregate:
        return RunningAggregate(
            F.sum, F.when(F.col("status") == status, F.col("count")).otherwise(0)
        )

    def build_windowed_counts(batch_df: DataFrame) -> DataFrame:
        minute_counts_df = batch_df.groupBy(
            F.window("ts_utc", "1 minute")["start"].alias("ts_utc"), "status"
        ).count()
        return _assign_windows(minute_counts_df, slide_minutes=1)

    aggregates = {
        "n_requests": RunningAggregate(F.sum, "count"),
        "n_successes": count_status(SUCCESS),
        "n_errors": count_status(ERROR),
    }
    n_successes = F.col("n_successes")
    n_errors = F.col("n_errors")
    rates = {
        "success_per_second": n_successes / WINDOW_SECONDS,
        "error_per_second": n_errors / WINDOW_SECONDS,
        "predictions_per_minute": n_successes / WINDOW_MINUTES,
        "success_ratio": n_successes / F.col("n_requests"),
        "error_ratio": n_errors / F.col("n_requests"),
    }
    stream_df = read_log_stream(spark, data_dir, pace.files_per_batch).select(
        "ts_utc", "status"
    )
    result_df = IncrementalAggregation(["window_start"], aggregates, rates).follow(
        stream_df,
        _table_dir(spark, output_dir, "request_rates"),
        pace,
        _partition_by_window_day(),
        prepare=build_windowed_counts,
    )
    return result_df.select("window_start", "n_requests", *rates)


def _read_successful_predictions(
    spark: SparkSession, data_dir: str, pace: Pace, column: str
) -> DataFrame:
    successful_df = read_log_stream(spark, data_dir, pace.files_per_batch).where(
        F.col("status") == SUCCESS
    )
    return _assign_windows(successful_df).select("window_start", column)


def stream_prefecture_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `prefecture_rates` table: successful predictions per prefecture and five-minute window."""
    per_second = F.col("n_predictions") / WINDOW_SECONDS
    aggregation = IncrementalAggregation(
        ["window_start", "prefecture"],
        {"n_predictions": tally()},
        {"per_second": per_second},
    )
    stream_df = _read_successful_predictions(
        spark, data_dir, pace, "prefecture"
    ).fillna(UNKNOWN, ["prefecture"])
    return aggregation.follow(
        stream_df,
        _table_dir(spark, output_dir, "prefecture_rates"),
        pace,
        _partition_by_window_day(),
    )


def _build_histogram_aggregates(
    column: str, bounds: Sequence[float], quantiles: Mapping[str, float]
) -> tuple[dict[str, RunningAggregate], dict[str, Column]]:
    """Return a column's total and cumulative bucket count aggregates, and the quantile estimates derived from them."""
    bucket_counts = {
        f"n_to_bound_{i}": tally(F.col(column) <= bound)
        for i, bound in enumerate(bounds, start=1)
    }
    total_count = F.col("n")
    cumulative_counts = F.array(*bucket_counts)
    estimates = {
        name: bucket_quantile(q, total_count, cumulative_counts, bounds)
        for name, q in quantiles.items()
    }
    return {"n": tally(), **bucket_counts}, estimates


def stream_latency_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `latency_quantiles`: five-minute latency percentiles in seconds, estimated from fixed buckets."""
    quantiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    aggregates, estimates_ms = _build_histogram_aggregates(
        "latency_ms", LATENCY_BOUNDS_MS, quantiles
    )
    result_df = IncrementalAggregation(
        ["window_start"],
        aggregates,
        {name: value / 1000 for name, value in estimates_ms.items()},
    ).follow(
        _read_successful_predictions(spark, data_dir, pace, "latency_ms").where(
            "latency_ms IS NOT NULL"
        ),
        _table_dir(spark, output_dir, "latency_quantiles"),
        pace,
        _partition_by_window_day(),
    )
    return result_df.select("window_start", "n", *quantiles)


def stream_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `price_quantiles` table: five-minute mean price, and quartiles estimated from fixed buckets."""
    quantiles = {"p25_price": 0.25, "p50_price": 0.5, "p75_price": 0.75}
    aggregates, quartiles = _build_histogram_aggregates(
        "prediction_yen", PRICE_BOUNDS_YEN, quantiles
    )
    price_metrics = {"mean_price": F.col("total_price") / F.col("n"), **quartiles}
    result_df = IncrementalAggregation(
        ["window_start"],
        {**aggregates, "total_price": RunningAggregate(F.sum, "prediction_yen")},
        price_metrics,
    ).follow(
        _read_successful_predictions(spark, data_dir, pace, "prediction_yen").where(
            "prediction_yen IS NOT NULL"
        ),
        _table_dir(spark, output_dir, "price_quantiles"),
        pace,
        _partition_by_window_day(),
    )
    return result_df.select("window_start", "n", *price_metrics)
