"""Test the routing of binned rows to tree nodes."""

import numpy as np

from valuewatch.models.tree_growth import Split, Tree, TreeSettings


def test_split_results_are_cached_across_trees():
    bins = np.array([[0, 1, 2, 3], [1, 0, 1, 0]], np.uint8)
    split_cache = {}
    feature_0_split = Split(0, 1, 1.0)
    feature_1_split = Split(1, 0, 1.0)
    tree = Tree(
        0,
        TreeSettings(),
        ({0: feature_0_split}, {0: feature_1_split, 1: feature_1_split}),
    )
    reordered_tree = Tree(
        1, TreeSettings(), ({0: feature_1_split}, {1: feature_0_split})
    )
    assert tree.nodes(bins, split_cache).tolist() == [1, 0, 3, 2]
    cache_snapshot = dict(split_cache)
    assert (
        reordered_tree.nodes(bins, split_cache).tolist()
        == reordered_tree.nodes(bins).tolist()
        == [2, 0, 3, 0]
    )
    assert split_cache.keys() == {(0, 1), (1, 0)} and all(
        split_cache[key] is cache_snapshot[key] for key in split_cache
    )
