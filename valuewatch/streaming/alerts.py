"""Raise and resolve the service's alerts from the prediction stream."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.functions.times import step_to_timestamp, utc_date
from valuewatch.operators import alerts
from valuewatch.operators.execution import cached
from valuewatch.sources import storage
from valuewatch.sources.prediction_log import read_log_stream
from valuewatch.sources.versioned import VersionedTable, partition_by_day
from valuewatch.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    IncrementalAggregation,
    RunningAggregate,
    run_stream,
)


def stream_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `alerts` table of fired alert episodes; `resolved_at` is null while an alert is still firing.

    Each micro-batch updates the counts per 30-second tick, re-evaluates the rules for the affected days, and pairs
    state transitions into episodes. As a result, pending durations survive restarts, ticks with no traffic are also
    evaluated, and late data corrects past episodes. Only the start-date partitions of changed episodes are rewritten.
    """
    table_dir = (
        f"{storage.resolve_output_folder(spark, output_dir, 'stream_alerts')}/alerts"
    )
    tick_day, start_day = (
        partition_by_day(utc_date(ts))
        for ts in (step_to_timestamp(F.col("tick"), alerts.TICK), F.col("started_at"))
    )
    alerts_table = VersionedTable(spark, table_dir, start_day)
    ticks_table = VersionedTable(spark, f"{table_dir}/tick_counts", tick_day)
    transitions_table = VersionedTable(spark, f"{table_dir}/rule_changes", tick_day)
    aggregation = IncrementalAggregation(
        ["tick"], {name: RunningAggregate(F.sum, name) for name in alerts.COUNTS}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregation.add(ticks_table, alerts.tick_counts(batch_df), batch_id)
        # The lookback windows of a day's first ticks include the last minutes of the previous day.
        affected_days = _with_adjacent_days(ticks_table.last_written(), +1)
        transitions_df = alerts.rule_changes(
            ticks_table.read(_with_adjacent_days(affected_days, -1))
        )
        transitions_table.replace(
            transitions_df.where(tick_day.isin(affected_days)), affected_days, batch_id
        )
        days = ticks_table.partitions()
        episodes_df = alerts.build_episodes(
            transitions_table.read(),
            *alerts.tick_span(ticks_table.read(days[:1] + days[-1:])),
        )
        with cached(
            episodes_df.where("fired_at IS NOT NULL").drop("ended_at")
        ) as fired_df:
            alerts_table.update_to(fired_df, batch_id)

    stream_df = read_log_stream(spark, data_dir, pace.files_per_batch).select(
        "ts_utc", "status", "latency_ms"
    )
    run_stream(stream_df, process_batch, table_dir, pace)
    return alerts_table.read()


def _with_adjacent_days(days: list[str], offset: int) -> list[str]:
    """Return `days` together with the next (+1) or previous (-1) day of each, deduplicated and sorted."""
    return sorted(
        {
            *days,
            *(
                (date.fromisoformat(day) + timedelta(offset)).isoformat()
                for day in days
            ),
        }
    )
