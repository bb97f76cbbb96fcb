"""Export metrics for an append-only store that does not support updating data points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.labels import null_as_unknown
from valuewatch.functions.times import MINUTE, floor_step_index, step_to_timestamp
from valuewatch.operators.execution import cached
from valuewatch.sources import sinks, storage
from valuewatch.sources.prediction_log import read_log_stream
from valuewatch.sources.versioned import VersionedTable
from valuewatch.streaming.metrics import COUNTER_LABELS, WINDOW_MINUTES
from valuewatch.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    IncrementalAggregation,
    RunningAggregate,
    run_stream,
    tally,
)

ALLOWED_LATENESS_MINUTES = 10

_METRIC_POINT_SCHEMA = f"""
    window_start timestamp, {", ".join(f"{name} string" for name in COUNTER_LABELS)},
    n_requests bigint, mean_ms double, mean_price double"""


def stream_metric_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each closed five-minute window's request count, mean latency and mean price to `metric_feed.parquet`.

    Each window has one data point per status, prefecture and property type. A window closes when the maximum event
    time is `lateness_minutes` past its end; until then it is buffered in the `open_windows` table. Late rows for a
    closed window are aggregated the same way and appended to `late_points.parquet`. Regardless of file arrival order,
    the three tables together count every timestamped log row exactly once.
    """
    job_dir = storage.resolve_output_folder(spark, output_dir, "stream_metric_feed")
    feed_dir = f"{job_dir}/metric_feed.parquet"
    state_table = VersionedTable(spark, f"{job_dir}/open_windows")
    aggregation = _build_window_aggregation()

    def build_closed_condition(windows_df: DataFrame) -> Column:
        """Derive the watermark condition from `windows_df`; the latest event is always in an open window."""
        max_event_time = F.lit(windows_df.agg(F.max("latest")).first()[0]).cast("long")
        close_time = (
            F.unix_micros("window_start") + (WINDOW_MINUTES + lateness_minutes) * MINUTE
        )
        return F.coalesce(close_time <= max_event_time, F.lit(False))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        with cached(aggregation.of(batch_df)) as batch_agg_df:
            state_df = (
                state_table.read()
                if state_table.partitions()
                else batch_agg_df.limit(0)
            )
            is_late = build_closed_condition(state_df)
            sinks.write_batch(
                batch_agg_df.where(is_late), f"{job_dir}/late_points.parquet", batch_id
            )
            windows_df = aggregation.combine(state_df, batch_agg_df.where(~is_late))
            is_closed = build_closed_condition(windows_df)
            sinks.write_batch(windows_df.where(is_closed), feed_dir, batch_id)
            state_table.replace(
                windows_df.where(~is_closed), state_table.partitions(), batch_id
            )

    window_micros = WINDOW_MINUTES * MINUTE
    stream_df = read_log_stream(spark, data_dir, pace.files_per_batch).select(
        step_to_timestamp(
            floor_step_index(F.col("ts_utc"), window_micros), window_micros
        ).alias("window_start"),
        *(null_as_unknown(name).alias(name) for name in COUNTER_LABELS),
        "ts_utc",
        "latency_ms",
        "prediction_yen",
    )
    run_stream(stream_df, process_batch, feed_dir, pace)
    return spark.read.schema(_METRIC_POINT_SCHEMA).parquet(feed_dir).drop("batch_id")


def _build_window_aggregation() -> IncrementalAggregation:
    aggregates = {
        "n_requests": tally(),
        "n_timed": tally(F.col("latency_ms").isNotNull()),
        "total_ms": RunningAggregate(F.sum, "latency_ms"),
        "n_priced": tally(F.col("prediction_yen").isNotNull()),
        "total_price": RunningAggregate(F.sum, "prediction_yen"),
        "latest": RunningAggregate(F.max, F.unix_micros("ts_utc")),
    }
    means = {
        "mean_ms": F.try_divide("total_ms", "n_timed"),
        "mean_price": F.try_divide("total_price", "n_priced"),
    }
    return IncrementalAggregation(["window_start", *COUNTER_LABELS], aggregates, means)
