"""Training run history. It has one row per run regardless of data volume, so unpartitioned windows are safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuewatch.functions.numbers import finite
from valuewatch.functions.times import parse_stamp

RUN_ORDER = ("saved_at", "run_dir")
GATE_MAE_YEN = 20_000_000
GATE_MAPE = 50
DEGRADATION_FACTOR = 1.2


def usable_runs(model_runs: DataFrame) -> DataFrame:
    """Return runs with a valid timestamp and finite `mae`, flattening metrics and setting non-finite ones to null."""
    metrics = (
        finite(F.col(f"test_metrics.{name}")).alias(name)
        for name in ("mae", "rmse", "mape")
    )
    saved_at = parse_stamp(F.col("saved_at_utc")).alias("saved_at")
    runs = model_runs.select("run_dir", "tag", "saved_at_utc", saved_at, *metrics)
    return runs.where("saved_at IS NOT NULL AND mae IS NOT NULL")


def with_promotions(runs: DataFrame, order: Sequence[str] = RUN_ORDER) -> DataFrame:
    """Add `promoted`: true for the first run and any run whose `mae` is strictly lower than in all previous runs."""
    best_previous_mae = F.min("mae").over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    return runs.withColumn(
        "promoted", F.coalesce(F.col("mae") < best_previous_mae, F.lit(True))
    )


def passes_quality_gate(mae: Column, mape: Column) -> Column:
    """Check that MAE and MAPE are both below the release thresholds. A null metric fails the check."""
    return F.coalesce((mae < GATE_MAE_YEN) & (mape < GATE_MAPE), F.lit(False))


def first_run_mae(model_runs: DataFrame) -> float | None:
    """Return the test MAE of the earliest usable run, or None if there are no usable runs."""
    return usable_runs(model_runs).agg(F.min_by("mae", F.struct(*RUN_ORDER))).first()[0]
