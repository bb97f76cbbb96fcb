"""Join the prediction stream with closed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.times import DAY
from valuewatch.operators.accuracy import (
    materialize_sales,
    matchable_predictions,
    matchable_sales,
    aggregate_pairs,
)
from valuewatch.operators.execution import measure_stored
from valuewatch.operators.joins import skew_aware_join
from valuewatch.sources import sinks, storage
from valuewatch.sources.prediction_log import read_log_stream
from valuewatch.sources.tables import read_stream, read_table
from valuewatch.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    IncrementalAggregation,
    RunningAggregate,
    run_stream,
)
from valuewatch.streaming.waiting import BUCKETS, EventBuffer

MATCH_WINDOW_DAYS = 180

_PREDICTION, _SALE = "prediction", "sale"
_TIME_AND_PRICE_COLUMNS = {
    _PREDICTION: ("predicted_at", "prediction_yen"),
    _SALE: ("sold_at", "sale_price_yen"),
}
_MATCH_SCHEMA = """
    external_id string, predicted_at timestamp, sold_at timestamp, prediction_yen double, sale_price_yen double,
    abs_error double"""


def stream_live_mae(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `live_mae` table: MAE and RMSE per ward against a snapshot of sales taken at startup."""
    sales_df = materialize_sales(read_table(spark, data_dir, "actuals"))
    aggregates = {
        "n_matches": RunningAggregate(F.sum, "copies"),
        "total_error": RunningAggregate(F.sum, F.expr("copies * abs_error")),
        "total_squared_error": RunningAggregate(
            F.sum, F.expr("copies * squared_error")
        ),
    }
    error_metrics = {
        "mae": F.expr("total_error / n_matches"),
        "rmse": F.expr("sqrt(total_squared_error / n_matches)"),
    }
    predictions_df = read_log_stream(spark, data_dir, pace.files_per_batch).where(
        "city_ward IS NOT NULL"
    )
    result_df = IncrementalAggregation(["city_ward"], aggregates, error_metrics).follow(
        predictions_df.select("external_id", "city_ward", "prediction_yen"),
        f"{storage.resolve_output_folder(spark, output_dir, 'stream_live_mae')}/live_mae",
        pace,
        prepare=lambda batch_df: aggregate_pairs(batch_df, sales_df),
    )
    return result_df.select("city_ward", "n_matches", *error_metrics)


def stream_match_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_buckets: int = BUCKETS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each listing's prediction-sale pairs within 180 days to `matches.parquet`, regardless of arrival order.

    Both streams are buffered in an `EventBuffer` in the `waiting` directory, and each micro-batch reads only the
    buckets for its own listings. A stream-stream join would need unbounded state and would skew on frequently priced
    listings, sending all rows for a hot key to one task.
    """
    job_dir = storage.resolve_output_folder(spark, output_dir, "stream_match_outcomes")
    event_buffer = EventBuffer(spark, f"{job_dir}/waiting", n_buckets)
    matches_dir = f"{job_dir}/matches.parquet"
    log_df = read_log_stream(spark, data_dir, pace.files_per_batch)
    predictions_df = matchable_predictions(log_df).withColumnRenamed(
        "ts_utc", "predicted_at"
    )
    sales_df = matchable_sales(
        read_stream(spark, data_dir, "actuals", pace.files_per_batch)
    ).where("sold_at IS NOT NULL")
    events_df = _as_events(predictions_df, _PREDICTION).union(
        _as_events(sales_df, _SALE)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if event_buffer.has_batch(batch_id):
            return
        with event_buffer.admitting(batch_df, batch_id) as (new_df, buffered_df):
            matches_df = _join_buffered_events(
                _select_join_side(buffered_df.union(new_df), _PREDICTION),
                _select_join_side(new_df, _SALE),
            )
            if batch_id > 0:
                matches_df = matches_df.union(
                    _join_buffered_events(
                        _select_join_side(buffered_df, _SALE),
                        _select_join_side(new_df, _PREDICTION),
                    )
                )
            sinks.write_batch(matches_df, matches_dir, batch_id)

    run_stream(events_df, process_batch, matches_dir, pace)
    return spark.read.schema(_MATCH_SCHEMA).parquet(matches_dir).drop("batch_id")


def _as_events(df: DataFrame, side: str) -> DataFrame:
    time_col, price_col = _TIME_AND_PRICE_COLUMNS[side]
    return df.selectExpr(
        "external_id", f"'{side}' AS side", f"{time_col} AS at", f"{price_col} AS price"
    )


def _select_join_side(events_df: DataFrame, side: str) -> DataFrame:
    time_col, price_col = _TIME_AND_PRICE_COLUMNS[side]
    return events_df.where(F.col("side") == side).selectExpr(
        "external_id", f"at AS {time_col}", f"price AS {price_col}"
    )


def _join_buffered_events(buffered_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Join one side's buffered events with the other's new events. Small batches do not shuffle the buffered side."""
    measured_batch = measure_stored(
        new_df, first=F.min("external_id"), last=F.max("external_id")
    )
    in_range_df = buffered_df.where(
        F.col("external_id").between(
            measured_batch.metrics["first"], measured_batch.metrics["last"]
        )
    )
    joined_df = skew_aware_join(
        in_range_df,
        measured_batch,
        ["external_id"],
        spread_by=("predicted_at", "sold_at"),
    )
    return joined_df.where(
        F.abs(F.unix_micros("sold_at") - F.unix_micros("predicted_at"))
        <= MATCH_WINDOW_DAYS * DAY
    ).selectExpr(
        "external_id",
        "predicted_at",
        "sold_at",
        "prediction_yen",
        "sale_price_yen",
        "abs(sale_price_yen - prediction_yen) AS abs_error",
    )
