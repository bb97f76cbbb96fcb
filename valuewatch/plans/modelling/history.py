"""Read the history of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuewatch.functions.labels import null_as_unknown
from valuewatch.operators.runs import (
    RUN_ORDER,
    passes_quality_gate,
    usable_runs,
    with_promotions,
)
from valuewatch.sources.tables import read_table

RECENT_RUNS = 5


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training runs with their test metrics, flag the five most recent, and apply the quality gate to each."""
    recency_rank = F.row_number().over(Window.orderBy(*map(F.desc, RUN_ORDER)))
    return usable_runs(read_table(spark, data_dir, "model_runs")).select(
        "run_dir",
        "saved_at",
        null_as_unknown("tag").alias("tag"),
        "mae",
        F.zeroifnull("rmse").alias("rmse"),
        F.zeroifnull("mape").alias("mape"),
        recency_rank.alias("recency"),
        (recency_rank <= RECENT_RUNS).alias("is_recent"),
        passes_quality_gate(F.col("mae"), F.col("mape")).alias("gate_passed"),
    )


def promotion_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the promotion rule over the run history to show which model was in production after each run."""
    running_window = Window.orderBy(*RUN_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    production_cols = (
        F.last(F.when(F.col("promoted"), F.col(name)), ignorenulls=True)
        .over(running_window)
        .alias(f"production_{name}")
        for name in ("run_dir", "mae")
    )
    runs = with_promotions(usable_runs(read_table(spark, data_dir, "model_runs")))
    return runs.select("run_dir", "saved_at", "mae", "promoted", *production_cols)
