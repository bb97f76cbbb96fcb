"""An LSH forest (Bawa et al., 2005) stored as sorted tables, with one ordering of the MinHash signatures per tree."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuewatch.llm.common.arrays import mix64, odd_multipliers
from valuewatch.operators.execution import Materialized, Workspace
from valuewatch.operators.joins import skew_aware_join

SLICE_ROWS = 1024

_BRANCH_LEVELS = 3
_LEVEL_BITS = 16


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and candidate pair generation.

    A document's path in a tree is a sequence of MinHash values. The first `root_depth` form its *root*, the bucket key
    that neighbours must share, and the next three form its *branch*. Two documents with similarity s share no root
    with probability (1 - s^root_depth)^n_trees, or 3 in a million at s = 0.8 with the defaults. A document's *region*
    is the subtree reached by descending its path until at most `region_size` documents remain.
    """

    n_trees: int = 32
    root_depth: int = 5
    region_size: int = 8

    def paths(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the root and branch of each shingle set (rows) in each tree (columns). Undefined for empty sets."""
        depth = self.root_depth + _BRANCH_LEVELS
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        values = shingles.astype(np.uint32) | np.uint32(1)
        minhashes = np.zeros((depth * self.n_trees, len(is_nonempty)), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(
            minhashes, odd_multipliers(len(minhashes)).astype(np.uint32)
        ):
            row[is_nonempty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )

        levels = minhashes.reshape(depth, self.n_trees, -1)
        roots = odd_multipliers(self.n_trees)[:, None]
        branches = np.zeros_like(levels[0])
        for level in levels[: self.root_depth]:
            roots = mix64(roots + level)
        for level in levels[self.root_depth :]:
            branches = (branches << np.uint64(_LEVEL_BITS)) | (
                mix64(level) >> np.uint64(64 - _LEVEL_BITS)
            )
        return roots.view(np.int64).T, branches.view(np.int64).T

    def plant(self, signatures: DataFrame, workspace: Workspace) -> Materialized:
        """Build the leaf table, excluding singleton buckets: `root`, `branch`, `doc_id` and `n_leaves` (bucket size)."""
        path = F.inline(F.arrays_zip("roots", "branches")).alias("root", "branch")
        leaves = signatures.select("doc_id", path)
        bucket_sizes = (
            leaves.groupBy("root")
            .agg(F.count(F.lit(1)).alias("n_leaves"))
            .where("n_leaves > 1")
        )
        return workspace.stage(
            skew_aware_join(leaves, workspace.stage(bucket_sizes), ["root"])
        )

    def crowded(self, leaves: DataFrame) -> DataFrame:
        """Return the IDs of documents in oversized buckets, for which `neighbours` generates only some of the pairs."""
        return (
            leaves.where(F.col("n_leaves") > self.region_size)
            .select("doc_id")
            .distinct()
        )

    def neighbours(self, leaves: DataFrame) -> DataFrame:
        """Return candidate pairs (`first_id` < `second_id`) with common prefix lengths summed over trees as `evidence`.

        In each tree's sort order, a leaf is paired with its predecessor, which has the longest common prefix on that
        side, and with any earlier leaves in its region. This yields fewer than `region_size` pairs per leaf, however
        many documents are similar. Buckets with more than `SLICE_ROWS` leaves are salted into separately sorted
        slices, which differ between trees.
        """
        salt = F.pmod(
            F.xxhash64("root", "doc_id"), F.ceil(F.col("n_leaves") / SLICE_ROWS)
        )
        levels = {
            f"level_{level}": _branch_prefix(F.col("branch"), level)
            for level in range(1, _BRANCH_LEVELS + 1)
        }
        window = Window.partitionBy("root", "slice").orderBy(
            *levels, F.xxhash64("root", "doc_id")
        )
        leaf = F.struct("doc_id", "branch")
        preceding_leaves = F.array(
            *(
                F.lag(leaf, distance).over(window)
                for distance in range(1, self.region_size)
            )
        )

        regions = (
            Window.partitionBy("root", "slice", *list(levels)[:level])
            for level in range(_BRANCH_LEVELS + 1)
        )
        depth = sum(
            (F.count(F.lit(1)).over(region) > self.region_size).cast("int")
            for region in regions
        )
        prefix_matches = (
            _branch_prefix(F.col("other.branch"), level) == F.col(name)
            for level, name in enumerate(levels, 1)
        )
        common_prefix_len = sum(is_match.cast("int") for is_match in prefix_matches)
        id_cols = ("doc_id", "other.doc_id")
        return (
            leaves.withColumns({"slice": salt, **levels})
            .withColumn("before", preceding_leaves)
            .withColumn("depth", depth)
            .select("*", F.posexplode("before").alias("n_between", "other"))
            .where(
                F.col("other").isNotNull()
                & ((F.col("n_between") == 0) | (common_prefix_len >= F.col("depth")))
            )
            .groupBy(
                F.least(*id_cols).alias("first_id"),
                F.greatest(*id_cols).alias("second_id"),
            )
            .agg(F.sum(common_prefix_len + self.root_depth).alias("evidence"))
        )


def _branch_prefix(branch: Column, n_levels: int) -> Column:
    return F.shiftright(branch, _LEVEL_BITS * (_BRANCH_LEVELS - n_levels))
