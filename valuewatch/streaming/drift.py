"""Monitor the prediction stream for drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.homes import REQUEST_FEATURES
from valuewatch.models.baselines import has_baseline, load_baseline, save_baseline
from valuewatch.operators.drift import SCORE_COLUMNS, drift_scores
from valuewatch.operators.execution import measure_stored
from valuewatch.plans.monitoring.drift import stored_launch_baseline
from valuewatch.sources import storage
from valuewatch.sources.prediction_log import read_log_stream, read_log
from valuewatch.sources.versioned import VersionedTable, partition_by_day
from valuewatch.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    IncrementalAggregation,
    RunningAggregate,
    run_stream,
)


def stream_daily_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    baseline_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `daily_drift` table: daily drift scores against the stored launch baseline.

    Drift scores are not additive but bucket counts are, so the job stores daily counts and recomputes scores for days
    with new rows. The initial baseline is saved with the table so that all counts use the same bins.
    See `stored_launch_baseline` for `baseline_dir`.
    """
    job_dir = storage.resolve_output_folder(spark, output_dir, "stream_daily_drift")
    table_dir = f"{job_dir}/daily_drift"
    group_cols = ["event_date"]
    if not has_baseline(spark, table_dir):
        save_baseline(
            stored_launch_baseline(read_log(spark, data_dir), job_dir, baseline_dir),
            table_dir,
        )
    baseline = load_baseline(spark, table_dir)
    scores_table = VersionedTable(
        spark, table_dir, partition_by_day(F.col("event_date"))
    )
    counts_table = VersionedTable(
        spark, f"{table_dir}/bucket_counts", partition_by_day(F.col("event_date"))
    )
    aggregation = IncrementalAggregation(
        [*group_cols, "feature", "bucket"], {"n": RunningAggregate(F.sum, "n")}
    )
    baseline_counts = baseline.counts

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregation.add(counts_table, baseline.count(batch_df, group_cols), batch_id)
        days = counts_table.last_written()
        scores_df = drift_scores(
            baseline_counts,
            measure_stored(counts_table.read(days)),
            baseline.features,
            group_cols,
        )
        scores_table.replace(
            scores_df.select(*group_cols, *SCORE_COLUMNS), days, batch_id
        )

    stream_df = read_log_stream(spark, data_dir, pace.files_per_batch).select(
        *group_cols, *REQUEST_FEATURES.names
    )
    run_stream(stream_df, process_batch, table_dir, pace)
    return scores_table.read()
