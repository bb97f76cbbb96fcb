"""Suffix sorting by mergesort, using prefix hashes for logarithmic-time comparisons.

Every step is vectorised, so thousands of small groups of suffixes are sorted at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Base of the polynomial hash, modulo 2^64. It is odd so that its powers are invertible.
HASH_BASE = 0x2545F4914F6CDD1D

# Maps two arrays of suffix indices to the longest common prefix (LCP) length of each pair.
CommonExtensionFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def powers(base: int, count: int) -> np.ndarray:
    """Return base^0 through base^(count - 1), modulo 2^64."""
    result = np.full(count, base, np.uint64)
    result[:1] = 1
    return np.cumprod(result, out=result)


def prefix_hashes(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the sum of data[j] * weights[j] over j < i, for every i from 0 through len(data)."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, weights[: len(data)], out=prefix_sums[1:])
    return np.cumsum(prefix_sums, out=prefix_sums)


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of `data` that begin at `starts` and are compared for at most `lengths` bytes."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def sort(
        self, group_bounds: np.ndarray, base: int = HASH_BASE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and LCP array for each group of consecutive suffixes.

        The first suffix in each group has an LCP of -1. The hash-based order is verified by comparing the bytes of
        adjacent suffixes; if a hash collision made it incorrect, the sort falls back to bytewise comparison.
        """
        non_first = np.setdiff1d(
            np.arange(len(self.starts)), group_bounds, assume_unique=True
        )
        exact_lcp_fn = self._extension_by_bytes()
        for lcp_fn in (self._extension_by_hashes(base), exact_lcp_fn):
            order = self._mergesort(group_bounds, lcp_fn)
            adjacent_lcp = exact_lcp_fn(order[non_first - 1], order[non_first])
            if self._precedes(
                order[non_first - 1], order[non_first], adjacent_lcp
            ).all():
                break
        lcp = np.full(len(order), -1)
        lcp[non_first] = adjacent_lcp
        return order, lcp

    def _extension_by_hashes(self, base: int) -> CommonExtensionFn:
        weights = powers(base, len(self.data) + 1)
        prefix_sums = prefix_hashes(self.data, weights)
        scale = weights[self.starts]
        steps = [
            1 << bit for bit in reversed(range(int(self.lengths.max()).bit_length()))
        ]

        def compute_lcp(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            left = self.starts[first]
            right = self.starts[second]
            left_sum = prefix_sums[left]
            right_sum = prefix_sums[right]
            left_scale = scale[first]
            right_scale = scale[second]
            limit = np.minimum(self.lengths[first], self.lengths[second])
            length = np.zeros_like(limit)
            for step in steps:
                probe = np.minimum(length + step, limit)
                is_match = (prefix_sums[left + probe] - left_sum) * right_scale == (
                    prefix_sums[right + probe] - right_sum
                ) * left_scale
                length = np.where(is_match, probe, length)
            return length

        return compute_lcp

    def _extension_by_bytes(self) -> CommonExtensionFn:
        width = int(self.lengths.max()) + 1
        windows = sliding_window_view(
            np.concatenate([self.data, np.zeros(width, np.uint8)]), width
        )

        def compute_lcp(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            is_mismatch = windows[self.starts[first]] != windows[self.starts[second]]
            is_mismatch[
                np.arange(len(first)),
                np.minimum(self.lengths[first], self.lengths[second]),
            ] = True
            return is_mismatch.argmax(axis=1)

        return compute_lcp

    def _precedes(
        self, first: np.ndarray, second: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare pairs by the byte after their common prefix. Exhausted suffixes sort first; ties break by index."""

        def next_byte(suffix: np.ndarray) -> np.ndarray:
            byte = self.data.take(self.starts[suffix] + lcp, mode="clip").astype(
                np.int16
            )
            return np.where(lcp < self.lengths[suffix], byte, -1)

        left, right = next_byte(first), next_byte(second)
        return np.where(left == right, first < second, left < right)

    def _mergesort(
        self, group_bounds: np.ndarray, lcp_fn: CommonExtensionFn
    ) -> np.ndarray:
        """Run a bottom-up mergesort, finding each suffix's merged position by binary search in the other run."""
        sizes = np.diff(group_bounds)
        group_start = np.repeat(group_bounds[:-1], sizes)
        group_end = np.repeat(group_bounds[1:], sizes)
        order, width = np.arange(len(self.starts)), 1
        while len(positions := np.flatnonzero(group_end - group_start > width)):
            pair_offset = (positions - group_start[positions]) % (2 * width)
            pair_start = positions - pair_offset
            other_start = np.where(pair_offset < width, pair_start + width, pair_start)
            low = other_start.copy()
            high = np.minimum(other_start + width, group_end[positions])
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                other = order[middle]
                current = order[positions[active]]
                is_before = self._precedes(other, current, lcp_fn(other, current))
                low[active[is_before]] = middle[is_before] + 1
                high[active[~is_before]] = middle[~is_before]
            order[pair_start + pair_offset % width + low - other_start] = order[
                positions
            ]
            width *= 2
        return order
