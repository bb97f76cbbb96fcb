"""Per-task histogram aggregation for a boosting pass: sums residuals by node and bin for all growing trees."""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from valuewatch.models.tree_growth import Sides, Tree

# Maximum number of cells in a task's shared histogram. Overflow rows are aggregated once per tree instead.
MAX_CELLS = 1024

_JOINT_BINS, _JOINT_NODES = 512, 2**15


class Block(NamedTuple):
    """A batch of rows: bin indices by feature, fixed random draws for row sampling, and current residuals."""

    bins: np.ndarray
    draws: np.ndarray
    residuals: np.ndarray


def corrected(trees: Sequence[Tree], block: Block, sides: Sides | None = None) -> Block:
    """Return the block with the weighted predictions of `trees` subtracted from its residuals."""
    residuals = block.residuals.copy()
    sides = {} if sides is None else sides
    for tree in trees:
        residuals -= tree.correction(block.bins, sides)
    return block._replace(residuals=residuals)


def histograms(
    latest: Sequence[Tree],
    growing: Sequence[Tree],
    sizes: Sequence[int],
    unit: float,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield a task's stacked histograms for `Tree.deepened`, with a row per tree node and a column per feature bin."""
    _freeze_gc()
    bundles = _bundle_columns(sizes, _JOINT_BINS)
    shapes = [[sizes[feature] for feature in bundle] for bundle in bundles]
    *starts, width = np.cumsum([0, *map(math.prod, shapes)]).tolist()
    tree_groups = _bundle_columns([tree.n_nodes for tree in growing], _JOINT_NODES)
    aggregators = [
        _SharedHistograms([growing[index] for index in group], starts, width)
        for group in tree_groups
    ]
    for block in blocks:
        sides: Sides = {}
        row_stats = np.full(len(block.draws), 1j)
        row_stats.real = (
            np.rint(corrected(latest, block, sides).residuals / unit) * unit
        )
        codes = [
            _joint_index(block.bins[bundle], shape)
            for bundle, shape in zip(bundles, shapes)
        ]
        for aggregator in aggregators:
            aggregator.add(block, sides, codes, row_stats)

    by_tree = {
        index: table
        for group, aggregator in zip(tree_groups, aggregators)
        for index, table in zip(group, aggregator.by_tree())
    }
    joint_histograms = np.vstack([by_tree[index] for index in range(len(growing))])
    by_feature = {}
    for bundle, shape, table in zip(
        bundles, shapes, np.hsplit(joint_histograms, starts[1:])
    ):
        cube = table.reshape(-1, *shape)
        for axis, feature in enumerate(bundle, 1):
            by_feature[feature] = np.einsum(cube, range(cube.ndim), [0, axis])
    yield np.hstack([by_feature[feature] for feature in range(len(sizes))])


class _SharedHistograms:
    """Histograms shared by several trees. A cell groups the rows that reach the same node in each tree.

    Each row is aggregated once, into its cell. A node's histogram is the sum of its cells minus the tree's few
    out-of-bag rows. The sums are exact, so this is equivalent to aggregating each tree's sampled rows separately.
    """

    def __init__(
        self, trees: Sequence[Tree], starts: Sequence[int], width: int
    ) -> None:
        self._trees = trees
        self._starts = starts
        self._shape = [tree.n_nodes for tree in trees]
        # Cell 0 is a sentinel for rows with no assigned cell. Its histogram is never read.
        self._cells = np.zeros(math.prod(self._shape), np.uint16)
        self._shared = np.zeros((1, width), complex)
        # Two adjustments per node: out-of-bag rows to subtract from its cells, and sampled overflow rows to add.
        self._apart = [np.zeros((2 * tree.n_nodes, width), complex) for tree in trees]

    def add(
        self,
        block: Block,
        sides: Sides,
        codes: Sequence[np.ndarray],
        row_stats: np.ndarray,
    ) -> None:
        nodes_by_tree = [tree.nodes(block.bins, sides) for tree in self._trees]
        cell_ids = self._cells_of(_joint_index(nodes_by_tree, self._shape))
        _add_rows(self._shared, cell_ids, self._starts, codes, row_stats)
        has_cell = cell_ids > 0
        for tree, node_ids, adjustments in zip(self._trees, nodes_by_tree, self._apart):
            is_sampled = tree.samples(block.draws)
            row_indices = np.flatnonzero(has_cell != is_sampled)
            slots = 2 * node_ids.take(row_indices) + is_sampled.take(row_indices)
            _add_rows(
                adjustments,
                slots,
                self._starts,
                [code.take(row_indices) for code in codes],
                row_stats.take(row_indices),
            )

    def by_tree(self) -> Iterator[np.ndarray]:
        keys = np.flatnonzero(self._cells)
        nodes_by_tree = np.unravel_index(keys[self._cells[keys].argsort()], self._shape)
        membership = np.vstack(
            [
                np.arange(n_nodes)[:, None] == node_ids
                for n_nodes, node_ids in zip(self._shape, nodes_by_tree)
            ]
        )
        node_sums = (
            membership.astype(float) @ self._shared[1 : len(keys) + 1].view(float)
        ).view(complex)
        for table, adjustments in zip(
            np.vsplit(node_sums, np.cumsum(self._shape)[:-1]), self._apart
        ):
            yield table - adjustments[::2] + adjustments[1::2]

    def _cells_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the cell ID of each node combination, assigning sequential IDs to new ones up to `MAX_CELLS`."""
        cell_ids = self._cells.take(keys)
        unassigned = np.flatnonzero(cell_ids == 0)
        n_cells = int(self._cells.max())
        new_keys = np.flatnonzero(np.bincount(keys[unassigned]))[: MAX_CELLS - n_cells]
        self._cells[new_keys] = n_cells + 1 + np.arange(len(new_keys))
        cell_ids[unassigned] = self._cells[keys[unassigned]]
        if n_cells + len(new_keys) >= len(self._shared):
            existing = self._shared[: n_cells + 1]
            self._shared = np.zeros(
                (min(2 * (n_cells + len(new_keys)), MAX_CELLS) + 1, existing.shape[1]),
                complex,
            )
            self._shared[: n_cells + 1] = existing
        return cell_ids


def _add_rows(
    table: np.ndarray,
    slots: np.ndarray,
    starts: Sequence[int],
    codes: Sequence[np.ndarray],
    values: np.ndarray,
) -> None:
    """Scatter-add each value into `table[slot, start + code]` in place, once per feature bundle."""
    offsets = slots.astype(np.min_scalar_type(table.size)) * table.shape[1]
    for start, code in zip(starts, codes):
        np.add.at(table.reshape(-1)[start:], (offsets + code).astype(np.intp), values)


def _joint_index(columns: Sequence[np.ndarray], sizes: Sequence[int]) -> np.ndarray:
    """Encode each row's values as one mixed-radix index. Values in `columns[i]` must be less than `sizes[i]`."""
    code = np.zeros(len(columns[0]), np.min_scalar_type(math.prod(sizes)))
    for column, size in zip(columns, sizes):
        code *= size
        code += column
    return code


def _bundle_columns(sizes: Sequence[int], limit: int) -> list[list[int]]:
    """Bundle columns whose combined cardinality is at most `limit`, so they can share one joint histogram."""
    bundles: list[list[int]] = []
    for column in sorted(range(len(sizes)), key=lambda column: -sizes[column]):
        candidates = (
            members
            for members in bundles
            if math.prod(sizes[index] for index in (*members, column)) <= limit
        )
        if (bundle := next(candidates, None)) is None:
            bundles.append(bundle := [])
        bundle.append(column)
    return bundles


@cache
def _freeze_gc() -> None:
    """Exempt loaded objects from GC. Workers run it after every task, and scanning modules takes as long as a pass."""
    gc.freeze()
