"""Measure request feature drift against the rolling baseline, the launch baseline and the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.errors import MissingInputError
from valuewatch.functions.histograms import bin_edge_array
from valuewatch.functions.homes import (
    MODEL_FEATURES,
    REQUEST_FEATURES,
    FeatureColumns,
    serving_features,
)
from valuewatch.models.baselines import (
    LAUNCH,
    ROLLING,
    has_baseline,
    load_baseline,
    save_baseline,
)
from valuewatch.operators.drift import (
    BINS,
    EPSILON,
    SCORE_COLUMNS,
    Baseline,
    count_buckets,
    drift_scores,
    psi_term,
)
from valuewatch.operators.execution import Materialized, measure, run_together
from valuewatch.operators.joins import skew_aware_join
from valuewatch.plans.trades.preparation import load_prepared_trades
from valuewatch.sources import report_files, storage
from valuewatch.sources.prediction_log import (
    BASELINE_DAYS,
    RECENT_DAYS,
    PredictionLog,
    read_log,
)


def window_baseline(
    log: PredictionLog,
    days: int,
    features: FeatureColumns = REQUEST_FEATURES,
    *,
    from_launch: bool = False,
) -> Baseline:
    """Build a baseline from the last `days` days of the log, or the first if `from_launch` is set.

    Raises `MissingInputError` if the window is empty.
    """
    if log.span is None or days < 1:
        raise MissingInputError(
            f"A window of {days} days holds no row of the prediction log."
        )
    return Baseline.learn(
        log.first_days(days) if from_launch else log.last_days(days), features
    )


def launch_baseline(log: PredictionLog) -> Baseline:
    """Build a baseline from the service's first 30 days."""
    return Baseline.learn(log.first_days(BASELINE_DAYS))


def stored_launch_baseline(
    log: PredictionLog, output_path: str, baseline_dir: str | None
) -> Baseline:
    """Load the launch baseline stored in `baseline_dir`. Raises `MissingInputError` if there is none.

    If `baseline_dir` is not set, falls back to `output_path`, where the baseline is built and saved on the first run.
    """
    spark = log.rows.sparkSession
    if (
        baseline_dir is None
        and not has_baseline(spark, output_path, LAUNCH)
        and log.span is not None
    ):
        save_baseline(launch_baseline(log), output_path, LAUNCH)
    return load_baseline(spark, baseline_dir or output_path, LAUNCH)


def create_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_days: int = BASELINE_DAYS,
    from_launch: bool = False,
    with_derived: bool = False,
) -> DataFrame:
    """Profile request features over the last `window_days` days of the log and save them as the drift baseline.

    Numeric features use 20 equal-width bins, and categorical features get one row per distinct value. The previous
    baseline is overwritten. With `from_launch`, the first `window_days` days are profiled instead and saved as the
    launch baseline. `with_derived` adds `is_tokyo` and `age_bucket` to the baseline and to every comparison against it.
    """
    features = MODEL_FEATURES if with_derived else REQUEST_FEATURES
    baseline = window_baseline(
        read_log(spark, data_dir), window_days, features, from_launch=from_launch
    )
    output_path = storage.resolve_output_folder(spark, output_dir, "create_baseline")
    return save_baseline(baseline, output_path, LAUNCH if from_launch else ROLLING)


def drift_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    baseline_days: int = BASELINE_DAYS,
    recent_days: int = RECENT_DAYS,
    epsilon: float = EPSILON,
) -> DataFrame:
    """Score each request feature's drift between the recent and baseline windows, both ending at the latest record.

    `epsilon` is the smoothing value used as the share of an empty bin; a larger value stabilizes scores on small logs.
    The report is also written to `report_files/drift_<timestamp>.csv`, alongside earlier reports.
    """
    log = read_log(spark, data_dir)
    scores = Baseline.learn(log.last_days(baseline_days)).compare(
        log.last_days(recent_days), epsilon=epsilon
    )
    report_paths = report_files.ReportPaths.new(
        spark, storage.resolve_output_folder(spark, output_dir, "drift_report")
    )
    return report_files.write_drift_file(scores, report_paths.drift)


def drift_from_launch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    baseline_dir: str | None = None,
) -> DataFrame:
    """Compare the last 7 days with the stored launch baseline (the first 30 days), which is reused across runs.

    `n_outside` counts recent values that fall outside the baseline's bins or categories. See
    `stored_launch_baseline` for `baseline_dir`.
    """
    log = read_log(spark, data_dir)
    baseline = stored_launch_baseline(
        log,
        storage.resolve_output_folder(spark, output_dir, "drift_from_launch"),
        baseline_dir,
    )
    return baseline.compare(log.last_days(RECENT_DAYS)).select(
        *SCORE_COLUMNS, "n_outside"
    )


def drift_bin_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-bin PSI contributions of each numeric feature against the launch baseline."""
    log = read_log(spark, data_dir)
    baseline = Baseline.learn(
        log.first_days(BASELINE_DAYS), REQUEST_FEATURES.among(REQUEST_FEATURES.numeric)
    )
    bin_counts = baseline.side_by_side(log.last_days(RECENT_DAYS))
    bins = baseline.bins().join(bin_counts, ["feature", "bucket"], "left").fillna(0)
    return bins.select(
        "feature",
        F.col("bucket").cast("int").alias("bin"),
        "lower_edge",
        "upper_edge",
        "n_baseline",
        "n_recent",
        psi_term(F.col("baseline_share"), F.col("recent_share")).alias("psi_term"),
    )


def drift_category_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the launch and recent request shares of each prefecture, ward, property type and building structure."""
    log = read_log(spark, data_dir)
    baseline = Baseline.learn(
        log.first_days(BASELINE_DAYS),
        REQUEST_FEATURES.among(REQUEST_FEATURES.categorical),
    )
    presence = (
        F.when(F.col("n_baseline") == 0, "new")
        .when(F.col("n_recent") == 0, "gone")
        .otherwise("both")
    )
    categories = baseline.side_by_side(log.last_days(RECENT_DAYS)).withColumnRenamed(
        "bucket", "category"
    )
    return categories.withColumn("presence", presence)


def drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each feature's drift against the launch baseline for every week, in one pass over the log."""
    log = read_log(spark, data_dir)
    predictions = log.rows.withColumn("week_start", F.trunc("event_date", "week"))
    return (
        launch_baseline(log)
        .compare(predictions, ["week_start"])
        .select("week_start", *SCORE_COLUMNS)
    )


def drift_by_prefecture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each prefecture's last 7 days with its last 30 to detect regional drift the overall report masks."""
    log = read_log(spark, data_dir)
    keys = ["prefecture"]
    features = REQUEST_FEATURES.among(set(REQUEST_FEATURES.names) - set(keys))
    baseline_df, recent_df = (
        log.last_days(days).dropna(subset=keys) for days in (BASELINE_DAYS, RECENT_DAYS)
    )
    edge_exprs = (
        bin_edge_array(F.min(name), F.max(name), BINS).alias(f"{name}_edges")
        for name in features.numeric
    )
    prefecture_bins = measure(baseline_df.groupBy(*keys).agg(*edge_exprs))
    edge_cols = {name: F.col(f"{name}_edges") for name in features.numeric}

    def count_by_bucket(df: DataFrame) -> Materialized:
        return measure(
            count_buckets(
                skew_aware_join(df, prefecture_bins, keys), features, edge_cols, keys
            )
        )

    baseline, recent = run_together(
        spark, lambda: count_by_bucket(baseline_df), lambda: count_by_bucket(recent_df)
    )
    return drift_scores(baseline, recent, features, keys).drop("n_outside")


def train_serve_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for the ten model features over the last 7 days."""
    baseline = Baseline.learn(
        load_prepared_trades(spark, data_dir, MODEL_FEATURES.names).train,
        MODEL_FEATURES,
    )
    serving_df = (
        read_log(spark, data_dir)
        .last_days(RECENT_DAYS)
        .where("has_request")
        .withColumns(serving_features())
    )
    return baseline.compare(serving_df).select(*SCORE_COLUMNS)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categories that appear in requests but not in the training data, so their predictions may be unreliable."""
    feature_cols = list(REQUEST_FEATURES.categorical)
    keys = ["feature", "category"]
    train_categories = (
        load_prepared_trades(spark, data_dir, feature_cols)
        .train.unpivot([], feature_cols, *keys)
        .distinct()
    )
    serving_df = (
        read_log(spark, data_dir)
        .rows.unpivot("ts_utc", feature_cols, *keys)
        .where("category IS NOT NULL")
    )
    serving_categories = serving_df.groupBy(*keys).agg(
        F.count("*").alias("n_requests"),
        F.min("ts_utc").alias("first_seen"),
        F.max("ts_utc").alias("last_seen"),
    )
    return serving_categories.join(train_categories, keys, "left_anti")
