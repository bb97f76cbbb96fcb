"""Utilities for half-open [start, end) spans of positions in a document."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuewatch.llm.common.arrays import run_start_mask

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(
    spans: DataFrame, keys: Sequence[str] = ("doc_id",), **aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans per key. The keys must include the document ID to bound the group size."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_id = F.count_if("follows_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        spans.withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("island", island_id)
        .groupBy(*keys, "island")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
            *extra_aggs,
        )
        .drop("island")
    )


def merge_span_arrays(
    start: np.ndarray, end: np.ndarray, **keys: np.ndarray
) -> dict[str, np.ndarray]:
    """NumPy equivalent of `merge_spans` for use within a task. Positions must be in [0, 2**32)."""
    order = np.lexsort((start, *reversed(keys.values())))
    start, end, keys = (
        start[order],
        end[order],
        {name: key[order] for name, key in keys.items()},
    )
    group_offsets = np.cumsum(run_start_mask(*keys.values())) << 32
    follows_gap = np.ones(len(order), bool)
    follows_gap[1:] = (group_offsets + start)[1:] > np.maximum.accumulate(
        group_offsets + end
    )[:-1]
    island_starts = np.flatnonzero(follows_gap)
    spans = {
        "start": start[island_starts],
        "end": np.maximum.reduceat(end, island_starts),
    }
    return {name: key[island_starts] for name, key in keys.items()} | spans


def collect_spans() -> Column:
    """Return an aggregate expression that collects a group's spans into a sorted array."""
    return F.sort_array(F.collect_list(F.struct("start", "end")))


def sum_span_lengths() -> Column:
    """Return an aggregate expression that sums a group's span lengths. The spans must not overlap."""
    return F.sum(F.col("end") - F.col("start"))


def remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Return the text with the given spans removed. The spans must be sorted and disjoint."""
    segments, prev_end = [], 0
    for start, end in spans:
        segments.append(text[prev_end:start])
        prev_end = end
    return b"".join([*segments, text[prev_end:]])
