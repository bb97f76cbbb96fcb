"""Stream the servers' raw JSON Lines logs into the flat log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.operators.execution import cached, run_together
from valuewatch.plans.monitoring import ingestion
from valuewatch.sources import sinks, storage
from valuewatch.sources.prediction_log import ERROR, flatten
from valuewatch.sources.tables import read_stream, read_table
from valuewatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_ingest_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest new log files as `ingest_prediction_log` does, and return daily reconciliation totals for the flat log.

    Each micro-batch is committed once to its own subdirectory of a date partition, so the table can be a streaming
    source. The batch job does not use this layout, so the two jobs need separate output directories. Each file is read
    only once and must be complete when it appears, as rotated logs are.
    """
    job_dir = storage.resolve_output_folder(spark, output_dir, "stream_ingest_log")
    log_dir = f"{job_dir}/{ingestion.FLAT_LOG_TABLE}"
    quarantine_dir = f"{job_dir}/{ingestion.QUARANTINE_TABLE}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(ingestion.classify_log_lines(batch_df)) as classified_df:
            valid_df = ingestion.select_valid_lines(classified_df)
            partitioned_df = sinks.repartition_for_write(
                valid_df, valid_df.count(), "event_date", "ts_utc", "line_id"
            )
            run_together(
                spark,
                lambda: sinks.write_batch(
                    partitioned_df, log_dir, batch_id, "event_date"
                ),
                lambda: sinks.write_batch(
                    ingestion.select_quarantined_lines(classified_df),
                    quarantine_dir,
                    batch_id,
                ),
            )

    run_stream(
        read_stream(spark, data_dir, "log_lines", pace.files_per_batch),
        process_batch,
        log_dir,
        pace,
    )
    grouped_by_date = flatten(read_table(spark, job_dir, "flat_log")).groupBy(
        "event_date"
    )
    return grouped_by_date.agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("status") == ERROR).alias("n_errors"),
        F.count("external_id").alias("n_with_id"),
        F.sum("prediction_yen").alias("price_sum"),
        F.min("ts_utc").alias("first_ts"),
        F.max("ts_utc").alias("last_ts"),
    )
