"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module uses a histogram to
locate the value range containing each target rank, then restricts later scans to those ranges. A range is
subdivided while it contains more than `SORT_LIMIT` rows, so no task ever sorts more than that.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuewatch.operators.execution import Materialized, measure
from valuewatch.operators.joins import skew_aware_join

SORT_LIMIT = 1_000_000
SPLIT_PARTS = 16_384

# The initial histogram uses log-scale bins 1% wide. The shift exceeds the absolute log of every positive double.
_CELLS_PER_E_FOLD = 100
_LOG_SHIFT = 750
_SUMMARY = ("n", "mean", "min", "max")


def describe(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute `n`, `mean`, `min`, `max` and each of `quantiles` (column name to fraction) per group.

    Quantiles interpolate linearly between sorted values. `weight` optionally names a frequency weight column.
    Null values are skipped and all-null groups are omitted; keys must not be null, and values must be
    finite. `rows` is scanned two or three times, so materialize it first if it is expensive to compute.
    """
    value_col = F.col(value).cast("double")
    log_bin = F.floor((F.log(F.abs(value_col)) + _LOG_SHIFT) * _CELLS_PER_E_FOLD)
    binned_df = rows.where(value_col.isNotNull()).select(
        *keys,
        value_col.alias("value"),
        (F.col(weight) if weight else F.lit(1)).alias("weight"),
        F.when(value_col > 0, log_bin)
        .when(value_col < 0, -log_bin)
        .otherwise(0)
        .alias("cell"),
    )
    ranges = _initial_ranges(binned_df, keys, quantiles.values())
    while True:
        materialized = measure(
            ranges, fullest=F.max(F.when(_is_unresolved(), F.col("size")))
        )
        max_unresolved_size = materialized.metrics["fullest"]
        ranges = (
            materialized.rows
            if max_unresolved_size is None
            else _narrow_ranges(binned_df, materialized, keys)
        )
        if max_unresolved_size is None or max_unresolved_size <= SORT_LIMIT:
            break
    return ranges.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in _SUMMARY),
        *(_interpolate(fraction).alias(name) for name, fraction in quantiles.items()),
    )


def _is_unresolved() -> Column:
    return F.col("low") < F.col("high")


def _range_statistics() -> list[Column]:
    return [
        F.sum("weight").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _filter_ranges_containing_rank(ranges: DataFrame) -> DataFrame:
    return ranges.where("offset >= 0 AND offset < size")


def _initial_ranges(
    binned_df: DataFrame, keys: Sequence[str], fractions: Iterable[float]
) -> DataFrame:
    """Return one row per group and target `rank`, with its enclosing range (`low`, `high`) and `offset` within it."""
    group_window = Window.partitionBy(*keys)
    size = F.col("size")
    histogram_df = binned_df.groupBy(*keys, "cell").agg(
        *_range_statistics(), F.expr("sum(value * weight) AS total")
    )
    histogram_df = histogram_df.withColumns(
        {
            "n": F.sum(size).over(group_window),
            "mean": F.sum("total").over(group_window) / F.sum(size).over(group_window),
            "min": F.min("low").over(group_window),
            "max": F.max("high").over(group_window),
            "before": F.sum(size).over(group_window.orderBy("cell")) - size,
        }
    )
    positions = [(F.col("n") - 1) * fraction for fraction in fractions]
    ranks = F.array_distinct(F.array(*map(F.floor, positions), *map(F.ceil, positions)))
    ranked_df = histogram_df.withColumn("rank", F.explode(ranks)).withColumn(
        "offset", F.expr("rank - before")
    )
    return _filter_ranges_containing_rank(ranked_df).drop("total", "before")


def _narrow_ranges(
    binned_df: DataFrame, ranges: Materialized, keys: Sequence[str]
) -> DataFrame:
    """Split each unresolved range into buckets (one per value if small enough) and keep the one containing the rank."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    unresolved_ranges = ranges.narrowed(lambda rows: rows.where(_is_unresolved()))
    in_range_df = skew_aware_join(binned_df, unresolved_ranges, [*keys, "cell"]).where(
        value.between(low, high)
    )
    bucket = F.when(F.col("size") <= SORT_LIMIT, value).otherwise(
        F.floor((value - low) / (high - low) * SPLIT_PARTS)
    )
    buckets = in_range_df.groupBy(
        *keys, *_SUMMARY, "cell", "rank", "offset", bucket.alias("part")
    ).agg(*_range_statistics())
    n_before = F.sum("size").over(
        Window.partitionBy(*keys, "rank").orderBy("part")
    ) - F.col("size")
    narrowed_df = _filter_ranges_containing_rank(
        buckets.withColumn("offset", F.col("offset") - n_before)
    ).drop("part")
    return narrowed_df.unionByName(ranges.rows.where(~_is_unresolved()))


def _interpolate(fraction: float) -> Column:
    position = (F.col("n") - 1) * fraction
    lower, upper = (
        F.max(F.when(F.col("rank") == round_fn(position), F.col("low")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))
