"""Compute MinHash signatures for all passages of a text at once using compact windows (Peng, Wang and Deng, 2023).

For a given hash function, each node of the Cartesian tree over a text's shingle hashes holds the MinHash of every
passage that contains the node and lies within its subtree. Those passages form the node's *compact window*. Only about
two in `width` nodes have a subtree wide enough for a passage of `width` shingles.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from valuewatch.llm.common.arrays import (
    counts_to_offsets,
    run_start_mask,
    mix64,
    concat_ranges,
    positions_to_row_indices,
)


class CompactWindows(NamedTuple):
    """Windows sorted by position. Every passage starting in [start, end) has its MinHash at `centre`."""

    start: np.ndarray
    end: np.ndarray
    centre: np.ndarray


def build_compact_windows(
    values: np.ndarray, low: np.ndarray, high: np.ndarray, width: int
) -> CompactWindows:
    """Build compact windows for passages of `width` values within the ranges [low, high). Ties go to the leftmost value.

    The Cartesian trees of all ranges are built together top-down, one level per iteration, until the subtrees are too
    narrow for a passage. Equal minima form a chain of right children and are processed in a single iteration.
    """
    levels = [np.empty((3, 0), np.int64)]
    nodes = _find_candidate_minima(values, width)
    values = values[nodes]
    while (is_wide := high - low >= width).any():
        low, high = low[is_wide], high[is_wide]
        first_node = np.searchsorted(nodes, low)
        counts = np.searchsorted(nodes, high) - first_node
        offsets = counts_to_offsets(counts)
        subtree_values = values[concat_ranges(first_node, counts)]
        minima = np.flatnonzero(
            subtree_values
            == np.repeat(np.minimum.reduceat(subtree_values, offsets[:-1]), counts)
        )
        tree_ids = positions_to_row_indices(offsets, minima)
        centre = nodes[first_node[tree_ids] + minima - offsets[tree_ids]]
        is_leftmost = run_start_mask(tree_ids)
        left = np.where(is_leftmost, low[tree_ids], np.append(0, centre[:-1]) + 1)
        levels.append(
            [
                np.maximum(left, centre - width + 1),
                np.minimum(centre, high[tree_ids] - width) + 1,
                centre,
            ]
        )
        low = np.append(left, centre[np.append(is_leftmost[1:], True)] + 1)
        high = np.append(centre, high)
    windows = np.concatenate(levels, axis=1)
    windows = windows[:, windows[0] < windows[1]]
    return CompactWindows(*windows[:, np.argsort(windows[0])])


def _find_candidate_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the positions that could hold a passage's minimum. All other nodes have subtrees that are too narrow.

    At least half of a passage lies on one side of its minimum, so a candidate must be the minimum of a half-width
    window that starts or ends at its position.
    """
    half_width = (width + 1) // 2
    window_size = 1
    rolling_min = values
    while step := min(window_size, half_width - window_size):
        window_size = window_size + step
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    is_candidate = np.zeros(len(values), bool)
    is_candidate[: len(rolling_min)] = values[: len(rolling_min)] == rolling_min
    is_candidate[half_width - 1 :] |= values[half_width - 1 :] == rolling_min
    return np.flatnonzero(is_candidate)


def compute_band_signatures(
    shingles: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    width: int,
    multipliers: np.ndarray,
) -> tuple[CompactWindows, np.ndarray]:
    """Compute LSH band signatures by intersecting the compact windows of several hash functions, one per multiplier.

    Returns the intervals whose passages share all MinHash values, using the first hash function's centre, and a
    combined hash of each interval's MinHash values.
    """
    windows_per_hash = [
        build_compact_windows(
            (shingles * multiplier >> np.uint64(32)).astype(np.uint32), low, high, width
        )
        for multiplier in multipliers
    ]
    start = np.sort(np.concatenate([windows.start for windows in windows_per_hash]))
    start = start[run_start_mask(start)]
    indices = [
        positions_to_row_indices(windows.start, start) for windows in windows_per_hash
    ]
    aligned = [
        CompactWindows(start, windows.end[idx], windows.centre[idx])
        for windows, idx in zip(windows_per_hash, indices)
    ]
    signature = np.full(len(start), multipliers[0])
    for windows in aligned:
        signature = mix64(signature + shingles[windows.centre])
    return (
        CompactWindows(
            start,
            np.minimum.reduce([windows.end for windows in aligned]),
            aligned[0].centre,
        ),
        signature,
    )
