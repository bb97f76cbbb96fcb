"""Run weekly drift checks over the full log history, refreshing the baseline when it becomes stale."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.errors import InvalidInputError
from valuewatch.functions.homes import MODEL_FEATURES, REQUEST_FEATURES
from valuewatch.functions.labels import ALERT
from valuewatch.functions.times import DAY
from valuewatch.models.baselines import has_baseline, load_baseline, save_baseline
from valuewatch.operators.drift import EPSILON, SCORE_COLUMNS, Baseline
from valuewatch.sources import storage
from valuewatch.sources.prediction_log import (
    BASELINE_DAYS,
    RECENT_DAYS,
    PredictionLog,
    read_log,
)
from valuewatch.sources.tables import literal_table

ALERT_LIMIT = 3

# Number of weeks scored per pass. After a baseline refresh, the rest of the batch is rescored against the new baseline.
_WEEKS_PER_BATCH = 8
_REPORT_SCHEMA = """
    run_date date, baseline string, baseline_end bigint, renewed boolean,
    scores array<struct<feature: string, feature_type: string, metric: string, value: double, status: string>>"""


class _DriftCheck(NamedTuple):
    """A check's run date (a Sunday) and the timestamp of the last record before it, in epoch microseconds."""

    run_date: date
    latest: int


def monitor_and_rebaseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    baseline_days: int = BASELINE_DAYS,
    recent_days: int = RECENT_DAYS,
    alert_limit: int = ALERT_LIMIT,
    epsilon: float = EPSILON,
    with_derived: bool = True,
) -> DataFrame:
    """Run weekly drift checks and refresh the baseline whenever more than `alert_limit` features alert.

    The initial baseline covers the first `baseline_days` days of the log. After that, a check runs each Sunday at
    00:00 UTC if the preceding week has data, with windows ending at that week's last record. A refreshed baseline
    takes effect from the next check. `with_derived` adds `is_tokyo` and `age_bucket` to new baselines. See
    `drift_report` for `epsilon`.

    Every baseline is saved in `baseline_history`. Each check's report, including its baseline version, is saved in
    `drift_checks`. Reruns resume after the last report. Returns one row per stored check and feature.
    """
    if min(baseline_days, recent_days) < 1:
        raise InvalidInputError("Both windows must be at least one day long.")
    log = read_log(spark, data_dir)
    output_path = storage.resolve_output_folder(
        spark, output_dir, "monitor_and_rebaseline"
    )
    history_dir = f"{output_path}/baseline_history"
    reports_dir = f"{output_path}/drift_checks"

    def create_baseline_if_missing(df: DataFrame, end_micros: int) -> None:
        if not has_baseline(spark, history_dir, _baseline_version(end_micros)):
            baseline = Baseline.learn(
                df, MODEL_FEATURES if with_derived else REQUEST_FEATURES
            )
            save_baseline(baseline, history_dir, _baseline_version(end_micros))

    report_names = storage.list_names(spark, reports_dir)
    last_report = (
        storage.read_json(spark, f"{reports_dir}/{report_names[-1]}")
        if report_names
        else None
    )
    pending_checks = _get_due_checks(
        log, baseline_days, last_report and last_report["run_date"]
    )
    if last_report:
        baseline_end = last_report["next_baseline_end"]
    elif pending_checks:
        (baseline_end,) = (
            log.first_days(baseline_days).agg(F.unix_micros(F.max("ts_utc"))).first()
        )
        create_baseline_if_missing(log.first_days(baseline_days), baseline_end)
    while pending_checks:
        version = _baseline_version(baseline_end)
        batch = pending_checks[:_WEEKS_PER_BATCH]
        for check, scores in _compute_drift_scores(
            log, batch, load_baseline(spark, history_dir, version), recent_days, epsilon
        ).items():
            is_stale = sum(score["status"] == ALERT for score in scores) > alert_limit
            report = {
                "run_date": check.run_date,
                "baseline": version,
                "baseline_end": baseline_end,
                "renewed": is_stale,
            }
            if is_stale:
                baseline_end = check.latest
                create_baseline_if_missing(
                    log.between(baseline_end - baseline_days * DAY + 1, baseline_end),
                    baseline_end,
                )
            report_path = f"{reports_dir}/{check.run_date}.json"
            storage.write_json(
                spark,
                report_path,
                {**report, "next_baseline_end": baseline_end, "scores": scores},
            )
            pending_checks.remove(check)
            if is_stale:
                break
    return _read_stored_reports(spark, reports_dir)


def _baseline_version(end_micros: int) -> str:
    return f"until_{end_micros}"


def _get_due_checks(
    log: PredictionLog, baseline_days: int, last_run_date: str | None
) -> list[_DriftCheck]:
    """Return the pending checks in chronological order, at most one per week of the log."""
    if log.span is None:
        return []
    df = (
        log.rows.where(F.col("event_date") >= last_run_date)
        if last_run_date
        else log.rows
    )
    weekly_df = df.groupBy(F.next_day("event_date", "Sunday").alias("run_date")).agg(
        F.unix_micros(F.max("ts_utc"))
    )
    due_df = weekly_df.where(
        F.unix_date("run_date").cast("long") * DAY >= log.span[0] + baseline_days * DAY
    )
    return sorted(_DriftCheck(*row) for row in due_df.collect())


def _compute_drift_scores(
    log: PredictionLog,
    checks: list[_DriftCheck],
    baseline: Baseline,
    window_days: int,
    epsilon: float,
) -> dict[_DriftCheck, list[dict]]:
    """Compute per-feature drift scores for each check. Rows in overlapping windows count toward each of them."""
    ts_micros = F.unix_micros("ts_utc")
    lookback = window_days * DAY - 1
    check_ids = (
        F.when(ts_micros.between(check.latest - lookback, check.latest), i)
        for i, check in enumerate(checks)
    )
    df = log.between(checks[0].latest - lookback, checks[-1].latest).withColumn(
        "check", F.explode(F.array(*check_ids))
    )
    scores = baseline.compare(
        df.where(F.col("check").isNotNull()), ["check"], epsilon
    ).collect()
    return {
        check: [
            {name: score[name] for name in SCORE_COLUMNS}
            for score in sorted(scores)
            if score.check == i
        ]
        for i, check in enumerate(checks)
    }


def _read_stored_reports(spark: SparkSession, path: str) -> DataFrame:
    path_exists = storage.exists(spark, path)
    reports = (
        spark.read.json(path, _REPORT_SCHEMA, multiLine=True)
        if path_exists
        else literal_table(spark, [], _REPORT_SCHEMA)
    )
    baseline_end = F.timestamp_micros("baseline_end").alias("baseline_end")
    return reports.select("run_date", F.inline("scores"), baseline_end, "renewed")
