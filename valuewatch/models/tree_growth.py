"""Level-wise growth of a regression tree on binned features, using per-node residual histograms."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

# Split cache for a batch of rows: maps (feature, cut) to a packed bitmask of the rows that go right.
Sides = dict[tuple[int, int], np.ndarray]


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Rows are subsampled per tree, and features per node."""

    n_rounds: int = 600
    max_depth: int = 6
    learning_rate: float = 0.05
    min_leaf_rows: int = 4
    row_sample: float = 0.9
    feature_sample: float = 0.8
    max_bins: int = 256
    seed: int = 42


class Split(NamedTuple):
    """A split that sends rows in bins above `cut` right. `gain` is the reduction in the sum of squared residuals."""

    feature: int
    cut: int
    gain: float


@dataclass(frozen=True)
class Tree:
    """A tree stored as splits by level and node. Node n has children 2n and 2n + 1; unsplit nodes send all rows left.

    `counts` and `sums` hold the count and sum of the sampled residuals in each leaf.
    """

    number: int
    settings: TreeSettings
    levels: tuple[dict[int, Split], ...] = ()
    counts: np.ndarray | None = None
    sums: np.ndarray | None = None

    @property
    def weight(self) -> float:
        """The learning rate, or 1 for the first tree, which provides the initial prediction."""
        return self.settings.learning_rate if self.number else 1.0

    @property
    def n_nodes(self) -> int:
        return 2 ** len(self.levels)

    def samples(self, draws: np.ndarray) -> np.ndarray:
        """Return this tree's row sampling mask, derived from each row's fixed 32-bit random draw."""
        multiplier, offset = self._random(0).integers(2**32, size=2, dtype=np.uint32)
        return draws * (multiplier | 1) + offset < math.ceil(
            self.settings.row_sample * 2**32
        )

    def nodes(self, bins: np.ndarray, sides: Sides | None = None) -> np.ndarray:
        """Return the leaf index of each row. `bins` has shape (n_features, n_rows).

        Consecutive trees repeat many splits, so `sides` caches the split masks already computed for these rows.
        """
        node_ids = np.zeros(bins.shape[1], np.min_scalar_type(self.n_nodes))
        sides = {} if sides is None else sides
        node_masks = {0: np.packbits(node_ids == 0)}
        for level in self.levels:
            goes_right = np.zeros_like(node_masks[0])
            child_masks = {2 * node: mask for node, mask in node_masks.items()}
            for node, (feature, cut, _) in level.items():
                if (feature, cut) not in sides:
                    sides[feature, cut] = np.packbits(bins[feature] > cut)
                child_masks[2 * node + 1] = right_mask = (
                    node_masks[node] & sides[feature, cut]
                )
                child_masks[2 * node] ^= right_mask
                goes_right |= right_mask
            node_ids += node_ids + np.unpackbits(goes_right, count=len(node_ids))
            node_masks = child_masks
        return node_ids

    def correction(self, bins: np.ndarray, sides: Sides | None = None) -> np.ndarray:
        """Return this tree's weighted contribution to each row's prediction."""
        return (self.weight * self.sums / np.maximum(self.counts, 1)).take(
            self.nodes(bins, sides)
        )

    def deepened(self, histograms: list[np.ndarray]) -> Tree:
        """Return the tree grown by one level, using the highest-gain split for each node.

        Each feature's histogram has a row per node and a column per bin, holding the sum of the sampled residuals as
        its real part and their count as its imaginary part.
        """
        settings = self.settings
        node_ids = np.arange(self.n_nodes)
        feature_by_bin = np.repeat(
            np.arange(len(histograms)), [histogram.shape[1] for histogram in histograms]
        )
        total = histograms[0].sum(axis=1)
        left = np.hstack([histogram.cumsum(axis=1) for histogram in histograms])
        right = total[:, None] - left

        feature_ranks = (
            self._random(len(self.levels) + 1)
            .random((len(node_ids), len(histograms)))
            .argsort(axis=1)
        )
        is_allowed = feature_ranks[:, feature_by_bin] < math.ceil(
            settings.feature_sample * len(histograms)
        )
        is_allowed &= (np.minimum(left.imag, right.imag) >= settings.min_leaf_rows) & (
            settings.max_depth > 0
        )
        mean_diff = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
            right.imag, 1
        )
        gains = np.where(
            is_allowed,
            left.imag
            * right.imag
            / np.maximum(total.imag, 1)[:, None]
            * mean_diff
            * mean_diff,
            0,
        )

        best_bin = gains.argmax(axis=1)
        best_feature = feature_by_bin[best_bin]
        best_gain = gains[node_ids, best_bin]
        splits = map(
            Split,
            best_feature.tolist(),
            (best_bin - np.searchsorted(feature_by_bin, best_feature)).tolist(),
            best_gain.tolist(),
        )
        level = {node: split for node, split in enumerate(splits) if split.gain > 0}
        left_stats = np.where(best_gain > 0, left[node_ids, best_bin], total)
        child_stats = np.column_stack([left_stats, total - left_stats]).ravel()
        return replace(
            self,
            levels=(*self.levels, level),
            counts=child_stats.imag,
            sums=child_stats.real,
        )

    def _random(self, step: int) -> np.random.Generator:
        return np.random.default_rng([self.settings.seed % 2**64, self.number, step])
