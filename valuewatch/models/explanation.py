"""Exact Shapley values for boosted-tree predictions (Lundberg, Erion and Lee 2018, "Consistent Individualized
Feature Attribution for Tree Ensembles").

A leaf contributes to a prediction only if every feature on its path lies in the path's interval. When a feature is
excluded, its condition is replaced by the fraction of training rows that satisfied it. A leaf's Shapley values thus
depend only on which of its few conditions a row satisfies, and are precomputed for every such bitmask. Neighbouring
leaves share most conditions, so their lookup tables are summed and each row needs one lookup per branch (subtree).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from valuewatch.models.trees import BoostedTrees
from valuewatch.sources import storage

# Maximum conditions per branch, as n conditions need 2 ** n table rows. Only a single-leaf branch may exceed it.
BRANCH_TESTS = 8


class _PathCondition(NamedTuple):
    """A path's condition on one feature: `low < value <= high`. `share` is the fraction of rows that satisfied it."""

    low: float = -math.inf
    high: float = math.inf
    share: float = 1.0


class _SplitNode(NamedTuple):
    """An internal node with `n_splits` splits in its subtree. Leaf children are stored as weighted predictions."""

    feature: int
    threshold: float
    went_left: float
    left: _SplitNode | float
    right: _SplitNode | float
    n_splits: int


class _ShapleyTables(NamedTuple):
    """A tree's (feature, low, high) conditions, with each branch's condition indices (`bits`) and lookup table."""

    tests: list[tuple[int, float, float]]
    bits: np.ndarray
    by_branch: list[np.ndarray]


def explain(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """Add `prediction_yen`, `base_yen` (the mean training prediction) and the `contributions` struct.

    The per-feature contributions are in yen and sum to the prediction minus the base value.
    """
    spark = rows.sparkSession
    feature_names = list(model.inputs.features.names)
    roots = _load_tree_roots(spark, model)
    base_value = sum(map(_expected_value, roots))
    # Broadcast size is bounded by 2 ** max_depth branches per tree. Plain tuples need no library on the executors.
    broadcast_tables = spark.sparkContext.broadcast(
        [
            tuple(_build_tree_tables(root, len(feature_names)))
            for root in roots
            if _n_splits(root)
        ]
    )

    @F.pandas_udf(", ".join(f"{name} double" for name in feature_names))
    def compute_contributions(inputs: pd.DataFrame) -> pd.DataFrame:
        values = np.ascontiguousarray(inputs.to_numpy().T)
        totals = np.zeros(inputs.shape)
        lookup_buffer = np.empty(inputs.shape)
        for conditions, condition_indices, branch_tables in broadcast_tables.value:
            masks = np.zeros((len(conditions) + 1, len(inputs)), bool)
            for mask, (feature, low, high) in zip(masks, conditions):
                np.logical_and(values[feature] > low, values[feature] <= high, out=mask)
            bitmasks = np.zeros(
                (len(branch_tables), len(inputs)),
                np.min_scalar_type(2 ** condition_indices.shape[1] - 1),
            )
            for indices in condition_indices.T[::-1]:
                bitmasks += bitmasks + masks.view(np.uint8)[indices]
            for bitmask, table in zip(bitmasks, branch_tables):
                totals += table.take(bitmask, axis=0, out=lookup_buffer, mode="clip")
        return pd.DataFrame(totals, columns=feature_names)

    scored_df = model.price_inputs(model.inputs.transform(rows)).withColumn(
        "inputs", vector_to_array(F.col("inputs"))
    )
    feature_struct = F.struct(
        *(
            F.col("inputs")[index].alias(name)
            for index, name in enumerate(feature_names)
        )
    )
    return scored_df.withColumns(
        {
            "base_yen": F.lit(base_value),
            "contributions": compute_contributions(feature_struct),
        }
    ).drop("inputs")


def _load_tree_roots(
    spark: SparkSession, model: BoostedTrees
) -> list[_SplitNode | float]:
    """Return the root of each tree. The model is saved first, as MLlib exposes nodes only in its persisted format."""
    folder = f"{storage.create_temp_folder(spark)}/ensemble"
    model.ensemble.save(folder)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{folder}/data").collect()
    }

    def build_subtree(tree_id: int, weight: float, node: Row) -> _SplitNode | float:
        if node.leftChild < 0:
            return weight * node.prediction
        feature = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        left = nodes[tree_id, node.leftChild]
        right = nodes[tree_id, node.rightChild]
        left_fraction = left.rawCount / (left.rawCount + right.rawCount)
        children = build_subtree(tree_id, weight, left), build_subtree(
            tree_id, weight, right
        )
        return _SplitNode(
            feature,
            threshold,
            left_fraction,
            *children,
            1 + sum(map(_n_splits, children)),
        )

    return [
        build_subtree(tree_id, weight, nodes[tree_id, 0])
        for tree_id, weight in enumerate(model.ensemble.treeWeights)
    ]


def _n_splits(node: _SplitNode | float) -> int:
    return node.n_splits if isinstance(node, _SplitNode) else 0


def _expected_value(node: _SplitNode | float) -> float:
    return (
        node.went_left * _expected_value(node.left)
        + (1 - node.went_left) * _expected_value(node.right)
        if _n_splits(node)
        else node
    )


def _iter_branches(
    node: _SplitNode | float, path: dict[int, _PathCondition]
) -> Iterator[tuple[_SplitNode | float, dict[int, _PathCondition]]]:
    """Yield the largest subtrees within `BRANCH_TESTS` conditions (or single leaves), with their path conditions."""
    if not _n_splits(node) or len(path) + node.n_splits <= BRANCH_TESTS:
        yield node, path
        return
    feature, threshold, left_fraction, left, right, _ = node
    low, high, fraction = path.get(feature, _PathCondition())
    yield from _iter_branches(
        left,
        path
        | {
            feature: _PathCondition(low, min(high, threshold), fraction * left_fraction)
        },
    )
    yield from _iter_branches(
        right,
        path
        | {
            feature: _PathCondition(
                max(low, threshold), high, fraction * (1 - left_fraction)
            )
        },
    )


def _build_tree_tables(root: _SplitNode, n_features: int) -> _ShapleyTables:
    """Build a tree's Shapley lookup tables. A branch's unused bits point to an always-false sentinel condition."""
    conditions_by_branch, branch_tables = zip(
        *(
            _build_branch_table(*branch, n_features)
            for branch in _iter_branches(root, {})
        )
    )
    index_by_condition = {
        cond: index
        for index, cond in enumerate(
            dict.fromkeys(
                cond for conditions in conditions_by_branch for cond in conditions
            )
        )
    }
    condition_indices = np.full(
        (len(branch_tables), max(map(len, conditions_by_branch))),
        len(index_by_condition),
    )
    for row, conditions in zip(condition_indices, conditions_by_branch):
        row[: len(conditions)] = [index_by_condition[cond] for cond in conditions]
    return _ShapleyTables(
        list(index_by_condition), condition_indices, list(branch_tables)
    )


def _build_branch_table(
    root: _SplitNode | float, path: dict[int, _PathCondition], n_features: int
) -> tuple[list[tuple[int, float, float]], np.ndarray]:
    """Return a branch's conditions and its summed leaf contributions by bitmask (rows) and feature (columns)."""
    conditions = [(feature, cond.low, cond.high) for feature, cond in path.items()]
    n_bits = len(path) + _n_splits(root)
    is_set = (np.arange(2**n_bits) >> np.arange(n_bits)[:, None]) & 1
    table = np.zeros((n_features, 2**n_bits))

    def add_leaf_contributions(
        node: _SplitNode | float,
        fractions: dict[int, float],
        masks: dict[int, np.ndarray],
    ) -> None:
        if not _n_splits(node):
            bitmask = sum(mask << bit for bit, mask in enumerate(masks.values()))
            table[list(fractions)] += _leaf_shapley_table(
                node, np.array(list(fractions.values()))
            )[:, bitmask]
            return
        feature = node.feature
        is_left = is_set[len(conditions)]
        conditions.append((feature, -math.inf, node.threshold))
        for child, fraction, child_mask in (
            (node.left, node.went_left, is_left),
            (node.right, 1 - node.went_left, 1 - is_left),
        ):
            add_leaf_contributions(
                child,
                fractions | {feature: fractions.get(feature, 1.0) * fraction},
                masks | {feature: masks.get(feature, 1) & child_mask},
            )

    add_leaf_contributions(
        root,
        {feature: cond.share for feature, cond in path.items()},
        dict(zip(path, is_set)),
    )
    return conditions, np.ascontiguousarray(table.T)


@cache
def _quadrature(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(n_points)


def _leaf_shapley_table(value: float, fractions: np.ndarray) -> np.ndarray:
    """Compute a leaf's Shapley values by condition (rows) and bitmask of satisfied conditions (columns).

    The mean over coalitions equals the integral of a low-degree polynomial over the probability that each other
    feature is included. Gauss-Legendre quadrature evaluates that integral exactly.
    """
    n_conditions = len(fractions)
    deltas = (
        (np.arange(2**n_conditions)[:, None] >> np.arange(n_conditions)) & 1
    ) - fractions
    points, weights = _quadrature(n_conditions // 2 + 1)
    factors = fractions + ((points + 1) / 2)[:, None, None] * deltas
    leave_one_out_products = factors.prod(axis=2, keepdims=True) / factors
    return (
        value * deltas.T * np.einsum("p,pct->tc", weights / 2, leave_one_out_products)
    )
