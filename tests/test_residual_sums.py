"""Test per-task residual histograms against a per-tree reference implementation."""

import numpy as np
import pytest

from valuewatch.models import residual_sums
from valuewatch.models.tree_growth import Tree, TreeSettings

SIZES = [256, 3, 40, 2, 7]


def make_random_block(n_rows=3000):
    rng = np.random.default_rng(1)
    bins = np.array([rng.integers(size, size=n_rows) for size in SIZES], np.uint8)
    return residual_sums.Block(
        bins,
        rng.integers(2**32, size=n_rows, dtype=np.uint32),
        rng.normal(0, 99, n_rows),
    )


def compute_reference_histograms(tree, block):
    sampled = tree.samples(block.draws)
    histograms = [np.zeros((tree.n_nodes, size), complex) for size in SIZES]
    for histogram, bins in zip(histograms, block.bins):
        np.add.at(
            histogram,
            (tree.nodes(block.bins)[sampled], bins[sampled]),
            np.rint(block.residuals[sampled]) + 1j,
        )
    return histograms


def make_partial_trees(block, n_trees):
    trees = []
    for tree_index in range(n_trees):
        trees = [
            *(
                tree.deepened(compute_reference_histograms(tree, block))
                for tree in trees
            ),
            Tree(tree_index, TreeSettings()),
        ]
    return trees


@pytest.mark.parametrize(
    ("n_trees", "max_cells"), [(1, 1024), (6, 1024), (6, 3), (10, 1024)]
)
def test_shared_histograms_match_per_tree_reference_for_any_cell_limit(
    monkeypatch, n_trees, max_cells
):
    monkeypatch.setattr(residual_sums, "MAX_CELLS", max_cells)
    block = make_random_block()
    trees = make_partial_trees(block, n_trees)
    blocks = map(
        residual_sums.Block,
        *(np.split(column, [1, 20, 900], axis=-1) for column in block)
    )
    [histograms] = residual_sums.histograms([], trees, SIZES, 1.0, blocks)
    assert np.array_equal(
        histograms,
        np.block([compute_reference_histograms(tree, block) for tree in trees]),
    )
    [empty_histograms] = residual_sums.histograms([], trees, SIZES, 1.0, [])
    assert np.array_equal(empty_histograms, 0 * histograms)


def test_six_trees_aggregate_rows_less_than_twice_on_average(monkeypatch):
    block = make_random_block()
    original_add_rows = residual_sums._add_rows
    row_counts = []

    def spy_add_rows(histogram, slots, *args):
        row_counts.append(len(slots))
        original_add_rows(histogram, slots, *args)

    monkeypatch.setattr(residual_sums, "_add_rows", spy_add_rows)
    next(
        residual_sums.histograms([], make_partial_trees(block, 6), SIZES, 1.0, [block])
    )
    assert len(block.draws) < sum(row_counts) < 2 * len(block.draws)
