"""Derive alerts and retraining decisions from monitoring metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuewatch.functions.labels import ALERT, Thresholds, classify_severity
from valuewatch.functions.times import format_file_timestamp
from valuewatch.operators import alerts
from valuewatch.operators.accuracy import (
    error_metrics,
    materialize_sales,
    aggregate_pairs,
    ward_errors,
)
from valuewatch.operators.drift import JSD_LIMITS, PSI_LIMITS, Baseline
from valuewatch.operators.execution import checkpoint, measure, run_together
from valuewatch.operators.quantiles import describe
from valuewatch.operators.ranking import top_n_per_group
from valuewatch.operators.runs import DEGRADATION_FACTOR, first_run_mae
from valuewatch.plans.monitoring.distributions import LATENCY_P95_LIMITS_MS
from valuewatch.plans.monitoring.drift import launch_baseline
from valuewatch.plans.monitoring.traffic import SPIKE_DAYS, SPIKE_FACTOR
from valuewatch.sources import report_files, storage
from valuewatch.sources.prediction_log import (
    BASELINE_DAYS,
    ERROR,
    RECENT_DAYS,
    read_log,
)
from valuewatch.sources.tables import literal_table, read_table

logger = logging.getLogger(__name__)

DRIFT_TRIGGER = 0.1
GRID_LIMITS = {
    "latency_p95": LATENCY_P95_LIMITS_MS,
    "psi": PSI_LIMITS,
    "jsd": JSD_LIMITS,
    "error_rate": Thresholds(warn=0.01, alert=0.05),
    "mae_increase": Thresholds(warn=0.1, alert=0.2),
}
MAJOR_WARDS = 10
WARD_DEGRADATION_FACTOR = 1.15
TOLERATED_DRIFT_ALERTS = 3


def _live_mae(predictions: DataFrame, actuals: DataFrame) -> float | None:
    return (
        aggregate_pairs(predictions, materialize_sales(actuals))
        .agg(*error_metrics("mae"))
        .first()
        .mae
    )


def _count_drifted_features(files: DataFrame) -> tuple[int, int]:
    """Return the counts of PSI and JSD values above `DRIFT_TRIGGER` in the latest drift report."""
    latest_report = (
        report_files.drift_files(files)
        .where("report_ts IS NOT NULL")
        .orderBy(F.desc("report_ts"))
        .limit(1)
    )
    is_drifted = F.col("value") > DRIFT_TRIGGER
    count_exprs = (
        F.count_if(is_drifted & (F.col("metric") == metric))
        for metric in ("PSI", "JSD")
    )
    return tuple(report_files.drift_records(latest_report).agg(*count_exprs).first())


def _mean_daily_volumes(predictions: DataFrame) -> tuple[float | None, float | None]:
    """Return the mean daily row count for the last three days with traffic and for all days with traffic."""
    daily_counts = measure(
        predictions.groupBy("event_date").count(), mean=F.avg("count")
    )
    recent_counts = daily_counts.rows.orderBy(F.desc("event_date")).limit(SPIKE_DAYS)
    return recent_counts.agg(F.avg("count")).first()[0], daily_counts.metrics["mean"]


def retrain_triggers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the four retraining triggers: numeric drift, categorical drift, MAE degradation and volume spike.

    Drift is read from the latest stored report, and live MAE is compared with the first model's test MAE.
    Writes `retrain_recommendation.json`, which recommends retraining if any trigger fires.
    """
    predictions = read_log(spark, data_dir).rows
    (psi_count, jsd_count), live_mae, baseline_mae, (recent_volume, mean_volume) = (
        run_together(
            spark,
            lambda: _count_drifted_features(
                read_table(spark, data_dir, "report_files")
            ),
            lambda: _live_mae(predictions, read_table(spark, data_dir, "actuals")),
            lambda: first_run_mae(read_table(spark, data_dir, "model_runs")),
            lambda: _mean_daily_volumes(predictions),
        )
    )
    checks = {
        "psi_drift": (float(psi_count), 0.0),
        "jsd_drift": (float(jsd_count), 0.0),
        "mae_degraded": (
            live_mae,
            None if baseline_mae is None else DEGRADATION_FACTOR * baseline_mae,
        ),
        "volume_spike": (
            recent_volume,
            None if mean_volume is None else SPIKE_FACTOR * mean_volume,
        ),
    }
    fired = [
        name
        for name, (observed, limit) in checks.items()
        if None not in (observed, limit) and observed > limit
    ]
    logger.info(
        "Retraining is %s.",
        f"recommended: {', '.join(fired)}" if fired else "not needed",
    )
    recommendation = {
        "generated_at_utc": format_file_timestamp(),
        "retrain": bool(fired),
        "triggers": fired,
    }
    output_path = storage.resolve_output_folder(spark, output_dir, "retrain_triggers")
    storage.write_json(
        spark, f"{output_path}/retrain_recommendation.json", recommendation
    )
    rows = [(name, *check, name in fired) for name, check in checks.items()]
    return literal_table(
        spark,
        rows,
        "trigger_name string, observed double, threshold double, fired boolean",
    )


def alert_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify latency, drift, error rate and MAE increase over the last 7 days as OK, WARN or ALERT."""
    log = read_log(spark, data_dir)
    recent_df = log.last_days(RECENT_DAYS)
    max_exprs = (
        F.max(F.when(F.col("metric") == metric, F.col("value")))
        for metric in ("PSI", "JSD")
    )
    latency, (psi, jsd), (error_rate,), live_mae, baseline_mae = run_together(
        spark,
        lambda: describe(recent_df, [], "latency_ms", {"p95": 0.95}).first(),
        lambda: Baseline.learn(log.last_days(BASELINE_DAYS))
        .compare(recent_df)
        .agg(*max_exprs)
        .first(),
        lambda: recent_df.agg(
            F.avg(F.col("status").eqNullSafe(ERROR).cast("int"))
        ).first(),
        lambda: _live_mae(recent_df, read_table(spark, data_dir, "actuals")),
        lambda: first_run_mae(read_table(spark, data_dir, "model_runs")),
    )
    mae_increase = (
        live_mae / baseline_mae - 1 if live_mae is not None and baseline_mae else None
    )
    metrics = {
        "latency_p95": latency.p95,
        "psi": psi,
        "jsd": jsd,
        "error_rate": error_rate,
        "mae_increase": mae_increase,
    }
    rows = [(metric, value, *GRID_LIMITS[metric]) for metric, value in metrics.items()]
    status = classify_severity(
        F.col("value"), Thresholds(F.col("warn"), F.col("alert")), inclusive=False
    )
    grid_df = literal_table(
        spark, rows, "metric string, value double, warn double, alert double"
    )
    return grid_df.select("metric", "value", status.alias("status"))


def _count_degraded_wards(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Count, per month, the top wards by match count whose MAE degraded from the previous calendar month.

    A ward is degraded when its MAE exceeds `WARD_DEGRADATION_FACTOR` times the previous month's.
    """
    ward_metrics = ward_errors(
        aggregate_pairs(predictions, materialize_sales(actuals)), "month_start"
    )
    ward_window = Window.partitionBy("city_ward").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(ward_window), 1) == F.col(
        "month_start"
    )
    is_degraded = F.col("mae") > WARD_DEGRADATION_FACTOR * F.lag("mae").over(
        ward_window
    )
    flagged_df = ward_metrics.withColumn("is_worse", is_consecutive & is_degraded)
    top_wards = top_n_per_group(
        flagged_df, ["month_start"], [F.desc("n_matches"), "city_ward"], MAJOR_WARDS
    )
    return top_wards.groupBy("month_start").agg(
        F.count_if("is_worse").alias("worse_wards")
    )


def monthly_retrain_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the monthly retraining rule to every month of the log.

    A month is flagged for retraining if it has more than three drift alerts against the launch baseline, if MAE rose
    by more than 15% month over month in any of its top ten wards by match count, or if p95 latency exceeds 100 ms.
    """
    log = read_log(spark, data_dir)
    keys = ["month_start"]
    predictions = log.rows.withColumn("month_start", F.trunc("event_date", "month"))
    scores, ward_counts, latency = run_together(
        spark,
        lambda: launch_baseline(log).compare(predictions, keys),
        lambda: _count_degraded_wards(
            predictions, read_table(spark, data_dir, "actuals")
        ),
        lambda: describe(predictions, keys, "latency_ms", {"p95_ms": 0.95}).select(
            *keys, "p95_ms"
        ),
    )
    alert_counts = scores.groupBy(*keys).agg(
        F.count_if(F.col("status") == ALERT).alias("drift_alerts")
    )
    monthly_df = (
        alert_counts.join(ward_counts, keys, "left")
        .join(latency, keys, "left")
        .fillna(0, ["worse_wards"])
    )
    has_high_latency = F.coalesce(
        F.col("p95_ms") > LATENCY_P95_LIMITS_MS.alert, F.lit(False)
    )
    has_drifted = F.col("drift_alerts") > TOLERATED_DRIFT_ALERTS
    return monthly_df.withColumn(
        "retrain", has_drifted | (F.col("worse_wards") > 0) | has_high_latency
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the latency, error-rate and low-volume alert rules over the log and return one row per episode.

    An episode is a run of consecutive evaluation ticks in which a rule's condition is true. `fired_at` is null if
    the episode ended before the rule's pending period elapsed. The rules are defined in `operators.alerts`.
    """
    counts = checkpoint(alerts.tick_counts(read_log(spark, data_dir).rows))
    return alerts.build_episodes(
        checkpoint(alerts.rule_changes(counts)), *alerts.tick_span(counts)
    ).drop("resolved_at")
