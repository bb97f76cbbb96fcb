"""Score a stream of valuation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuewatch.operators import requests
from valuewatch.operators.execution import cached, task_count
from valuewatch.plans.modelling.scoring import (
    LOG_TABLE,
    log_predictions,
    production_model,
)
from valuewatch.sources import storage
from valuewatch.sources.schemas import TABLE_SCHEMAS
from valuewatch.sources.tables import read_stream
from valuewatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Run the streaming equivalent of `score_requests` and return the resulting prediction log.

    Requests are deduplicated against the log, so duplicates are dropped however late they arrive, and a batch
    replayed after a restart appends only the missing rows. The model is loaded once at startup.
    """
    resolved_output_dir = storage.resolve_output_folder(
        spark, output_dir, "stream_score_requests"
    )
    model = production_model(spark, data_dir, resolved_output_dir, registry_dir)

    def score_batch(batch_df: DataFrame, _: int) -> None:
        # Coalesce explicitly because Spark does not coalesce shuffle partitions for cached DataFrames.
        with cached(
            requests.validate(batch_df).coalesce(task_count(batch_df))
        ) as validated_df:
            log_predictions(
                model.price(validated_df), validated_df, resolved_output_dir
            )

    log_dir = f"{resolved_output_dir}/{LOG_TABLE}"
    run_stream(
        read_stream(spark, data_dir, "price_requests", pace.files_per_batch),
        score_batch,
        log_dir,
        pace,
    )
    log_df = spark.read.schema(
        f"request_id bigint, {TABLE_SCHEMAS['prediction_log']}"
    ).parquet(log_dir)
    return log_df.select(
        "request_id",
        "ts_utc",
        "request.external_id",
        "request.city_ward",
        "prediction_yen",
        "model_tag",
    )
