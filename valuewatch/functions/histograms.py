"""Equal-width binning and the service's fixed histogram buckets for latency and price."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bounds of the service's histogram buckets. Each histogram also has an unbounded overflow bucket.
LATENCY_BOUNDS_MS = (
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
    25.0,
    50.0,
    75.0,
    100.0,
    250.0,
    500.0,
    1000.0,
)
PRICE_BOUNDS_YEN = (10e6, 25e6, 50e6, 75e6, 100e6, 150e6, 200e6, 500e6)

_ZERO_RANGE_PADDING = 0.5
# Relative and absolute limits on the range width that keep floating-point error well below the bin width.
_MIN_RELATIVE_WIDTH = 1e-9
_MAX_WIDTH = 1e300


def bin_edges(low: float | None, high: float | None, bins: int) -> list[float]:
    """Return the edges of equal-width bins from `low` to `high`.

    A zero-width range is padded by 0.5 on each side. If either bound is missing, the range defaults to [0, 1].
    """
    if low is None or high is None:
        low, high = 0.0, 1.0
    elif low == high:
        low, high = low - _ZERO_RANGE_PADDING, high + _ZERO_RANGE_PADDING
    return [*(low + (index * (high - low)) / bins for index in range(bins)), high]


def edges_literal(edges: Sequence[float]) -> Column:
    """Return the edges as one array literal. A Python list would create a literal per edge and slow query planning."""
    return F.lit(np.array(edges, dtype=float))


def bin_edge_array(low: Column, high: Column, bins: int) -> Column:
    """Compute `bin_edges` as a column expression, using per-row bounds."""
    padding = F.when(low == high, _ZERO_RANGE_PADDING).otherwise(0.0)
    low, high = F.coalesce(low - padding, F.lit(0.0)), F.coalesce(
        high + padding, F.lit(1.0)
    )
    lower_edges = F.transform(
        F.sequence(F.lit(0), F.lit(bins - 1)),
        lambda index: low + (index * (high - low)) / bins,
    )
    return F.array_append(lower_edges, high)


def bin_number(value: Column, edges: Column) -> Column:
    """Return the 1-based bin number, or null if out of range. Only the last bin includes its upper edge.

    Dividing by the bin width can put a value on an edge in the wrong bin, so division only finds the nearest edge
    and a comparison picks the side. If rounding could merge adjacent edges, fall back to counting the edges at or
    below the value. For constant edges, Catalyst prunes the unused branch.
    """
    bins = F.array_size(edges) - 1
    low, high = edges[0], edges[bins]
    nearest_index = ((value - low) / (high - low) * bins + 0.5).cast("int")
    by_division = nearest_index + (value >= edges[nearest_index]).cast("int")
    by_counting = F.array_size(F.filter(edges, lambda edge: edge <= value))
    edges_distinct = (high - low).between(
        F.abs(high) * _MIN_RELATIVE_WIDTH + 1 / _MAX_WIDTH, _MAX_WIDTH
    )
    return F.when(
        value.between(low, high),
        F.least(F.when(edges_distinct, by_division).otherwise(by_counting), bins),
    )


def bucket_number(value: Column, bounds: Sequence[float]) -> Column:
    """Return the 1-based index of the first bound >= `value`, or `len(bounds) + 1` for the overflow bucket."""
    return sum(((value > bound).cast("int") for bound in bounds), F.lit(1))


def bucket_quantile(
    quantile: float, total: Column, cumulative_counts: Column, bounds: Sequence[float]
) -> Column:
    """Estimate a quantile from an array of cumulative bucket counts, interpolating linearly within the bucket.

    The first bucket starts at 0. A quantile in the overflow bucket is clamped to the last bound.
    """
    rank = total * quantile
    bucket = F.array_size(F.filter(cumulative_counts, lambda count: count < rank))
    edges = edges_literal([0.0, *bounds])
    counts = F.array_prepend(cumulative_counts, 0)
    lower = F.get(edges, bucket)
    upper = F.get(edges, bucket + 1)
    lower_count = F.get(counts, bucket)
    upper_count = F.get(counts, bucket + 1)
    return F.coalesce(
        lower + (upper - lower) * (rank - lower_count) / (upper_count - lower_count),
        F.lit(bounds[-1]),
    )
