"""Connected components of a document graph, using per-partition contraction and distributed large-star steps."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuewatch.llm.common.batches import Batches, Columns, map_partitions
from valuewatch.operators.execution import Materialized, Workspace
from valuewatch.operators.joins import skew_aware_join

EDGES_PER_TASK = 1_000_000


def connected_components(edges: Materialized, workspace: Workspace) -> Materialized:
    """Return `doc_id` and `component_id` (the smallest id in the component) for every non-root node.

    `edges` has two id columns. The result is itself an edge list with the same components. The iteration count is
    roughly logarithmic in the longest path (Kiveris et al., 2014). After the first iteration, edges are partitioned by
    their larger endpoint, which has at most one edge from each task of the previous iteration. This avoids partition
    skew at the centre of a large star.
    """
    stars = edges.narrowed(lambda rows: rows.toDF("doc_id", "component_id"))
    partition_keys = ["doc_id", "component_id"]
    pending_df = stars.rows
    while True:
        n_tasks = max(math.ceil(stars.n_rows / EDGES_PER_TASK), 1)
        partitioned_df = (
            pending_df.repartition(n_tasks, *partition_keys)
            if n_tasks > 1
            else pending_df.coalesce(1)
        )
        stars = workspace.stage(
            map_partitions(
                partitioned_df, _contract_edges, "doc_id long, component_id long"
            )
        )
        if n_tasks == 1 or _has_converged(stars.rows):
            return stars
        pending_df = _large_star(stars, workspace)
        partition_keys = ["doc_id"]


def with_components(
    rows: DataFrame, components: Materialized, node_col: str, name: str
) -> DataFrame:
    """Add column `name` with the component id of `node_col`, defaulting to the node's own id."""
    renamed = components.narrowed(lambda df: df.toDF(node_col, name))
    return skew_aware_join(rows, renamed, [node_col], "left").withColumn(
        name, F.coalesce(name, node_col)
    )


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    batch_list = list(batches)
    if not batch_list:
        return
    edges = pa.Table.from_batches(batch_list)
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        src, dst = root[src], root[dst]
    is_child = root != np.arange(len(nodes))
    yield {"doc_id": nodes[is_child], "component_id": nodes[root[is_child]]}


def _has_converged(df: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one parent."""
    roles_df = df.select(
        F.stack(F.lit(2), "doc_id", F.lit(1), "component_id", F.lit(0)).alias(
            "node", "is_child"
        )
    )
    n_roles = F.sum("is_child") + 1 - F.min("is_child")
    return (
        not roles_df.groupBy("node")
        .agg(n_roles.alias("n_roles"))
        .where("n_roles > 1")
        .count()
    )


def _large_star(stars: Materialized, workspace: Workspace) -> DataFrame:
    """Run the large-star step: link each node to the smallest parent of its parent."""
    parents_df = stars.rows.groupBy("doc_id").agg(
        F.min("component_id").alias("component_id")
    )
    grandparents_df = with_components(
        stars.rows, workspace.stage(parents_df), "component_id", "grandparent"
    )
    return grandparents_df.select("doc_id", F.col("grandparent").alias("component_id"))
