"""Histogram-based gradient boosting with squared-error loss. Spark tasks aggregate the histograms over all rows.

Training is pipelined: each pass over the data is one Spark job that grows several consecutive trees by one level each.
A tree's upper splits are therefore chosen on slightly stale residuals, before the last few trees are applied. Its
deepest splits and leaf values always fit the residuals of all earlier trees. This takes about one job per tree instead
of one per level.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from valuewatch.errors import InvalidInputError
from valuewatch.functions.numbers import finite
from valuewatch.models.residual_sums import Block, corrected, histograms
from valuewatch.models.tree_growth import Tree, TreeSettings
from valuewatch.operators.execution import Materialized, Workspace
from valuewatch.operators.workers import ship_library
from valuewatch.sources import storage

# Start a new tree only if the total weight of unfinished trees is at most this. At 0, trees are grown sequentially.
MAX_UNFINISHED_WEIGHT = 0.3
MIN_TASK_ROWS, MAX_TASK_ROWS = 50_000, 4_000_000
# Refresh the cached residuals after this many trees. Until then, tasks subtract the newer trees on every pass.
TREES_PER_CACHE = 10
# Checkpoint the residuals to shared storage after this many trees to bound recomputation after executor loss.
TREES_PER_STORE = 100

_BATCHES_PER_BLOCK = 12
_MIN_THRESHOLD_SAMPLE = 10_000
_MAX_FETCHED_HISTOGRAMS = 64


def fit_boosted_trees(
    examples: DataFrame, settings: TreeSettings
) -> tuple[list[Tree], list[np.ndarray]]:
    """Fit trees to predict `target` from an array of finite `inputs`. Return the trees and per-feature bin thresholds.

    Rows are sampled by content hash and sums are exact, so the trees do not depend on partitioning or the number of
    cores. Raises `InvalidInputError` if a target is null or non-finite, or a setting is out of range.
    """
    fractions = (settings.learning_rate, settings.row_sample, settings.feature_sample)
    counts = (
        settings.n_rounds,
        settings.max_depth + 1,
        settings.min_leaf_rows,
        settings.max_bins - 1,
    )
    if min(counts) < 1 or not all(0 < fraction <= 1 for fraction in fractions):
        raise InvalidInputError(f"A setting is out of range in {settings}.")
    spark = examples.sparkSession
    ship_library(spark)
    keyed = examples.withColumn(
        "key", F.xxhash64("inputs", "target", F.lit(settings.seed))
    )
    sample_hash = F.xxhash64(
        "key", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).alias("draw")
    with Workspace(spark) as workspace:
        metrics = {
            "magnitude": F.sum(F.abs("target")),
            "n_finite": F.count(finite(F.col("target"))),
        }
        staged = workspace.stage(
            keyed.select("inputs", "target", sample_hash), **metrics
        )
        if staged.metrics["n_finite"] < staged.n_rows:
            raise InvalidInputError("Every row to train on needs a finite price.")
        thresholds = _compute_bin_thresholds(staged, settings.max_bins)
        n_tasks = min(
            math.ceil(staged.n_rows / MIN_TASK_ROWS),
            spark.sparkContext.defaultParallelism,
        )
        n_tasks = max(n_tasks, math.ceil(staged.n_rows / MAX_TASK_ROWS))
        schema = "bins binary, draws binary, targets binary"
        binned = staged.rows.repartition(n_tasks, "draw").mapInArrow(
            partial(_bin_batches, thresholds), schema
        )
        # Integer multiples of this unit sum exactly in double precision, so summation order cannot affect a split.
        unit = math.ulp(4 * staged.metrics["magnitude"])
        n_bins = [len(edges) + 1 for edges in thresholds]
        return (
            _grow_trees(
                spark,
                binned.rdd.mapPartitions(_iter_blocks),
                n_bins,
                unit,
                settings,
                workspace.new_path(),
            ),
            thresholds,
        )


def _grow_trees(
    spark: SparkSession,
    blocks: RDD,
    sizes: list[int],
    unit: float,
    settings: TreeSettings,
    path: str,
) -> list[Tree]:
    """Run passes over the blocks until all trees are finished. Lost cached blocks are reloaded from `path`."""
    finished, growing, n_subtracted, n_checkpointed = [], [], 0, 0
    blocks, checkpoint = _stored(spark, blocks, path)
    cached = blocks
    try:
        while len(finished) < settings.n_rounds:
            update_residuals = partial(corrected, finished[n_subtracted:])
            if len(finished) - n_checkpointed >= TREES_PER_STORE:
                old_checkpoint = checkpoint
                blocks, checkpoint = _stored(spark, blocks.map(update_residuals), path)
                n_subtracted = n_checkpointed = len(finished)
                old_checkpoint.remove()
            elif len(finished) - n_subtracted >= TREES_PER_CACHE:
                blocks, n_subtracted = blocks.map(update_residuals).persist(
                    StorageLevel.MEMORY_AND_DISK_DESER
                ), len(finished)
            n_started = len(finished) + len(growing)
            if (
                n_started < settings.n_rounds
                and sum(tree.weight for tree in growing) <= MAX_UNFINISHED_WEIGHT
            ):
                growing.append(Tree(n_started, settings))

            partials = blocks.mapPartitions(
                partial(histograms, finished[n_subtracted:], growing, sizes, unit)
            )
            totals = (
                partials.reduce(add)
                if partials.getNumPartitions() <= _MAX_FETCHED_HISTOGRAMS
                else partials.treeReduce(add)
            )
            # Unpersist only after the pass above, which populates the new cache from the old one.
            if cached is not blocks:
                cached.unpersist()
                cached = blocks
            tree_hists = np.vsplit(
                totals, np.cumsum([tree.n_nodes for tree in growing])[:-1]
            )
            growing = [
                tree.deepened(np.hsplit(hist, np.cumsum(sizes)[:-1]))
                for tree, hist in zip(growing, tree_hists)
            ]
            if len(growing[0].levels) >= settings.max_depth:
                finished.append(growing.pop(0))
    finally:
        cached.unpersist()
        blocks.unpersist()
    return finished


def _stored(
    spark: SparkSession, blocks: RDD, path: str
) -> tuple[RDD, storage.ManagedFolder]:
    """Manually checkpoint the blocks to a folder that can be deleted as soon as the next checkpoint is written."""
    folder = storage.ManagedFolder(spark, path)
    blocks.saveAsPickleFile(f"{folder.path}/blocks", batchSize=1)
    reloaded = spark.sparkContext.pickleFile(
        f"{folder.path}/blocks", blocks.getNumPartitions()
    )
    return reloaded.persist(StorageLevel.MEMORY_AND_DISK_DESER), folder


def _compute_bin_thresholds(rows: Materialized, max_bins: int) -> list[np.ndarray]:
    """Compute quantile bin thresholds as midpoints between adjacent sampled values, using MLlib's sample size."""
    is_sampled = F.pmod(F.xxhash64("draw"), F.lit(rows.n_rows)) < max(
        max_bins**2, _MIN_THRESHOLD_SAMPLE
    )
    thresholds = []
    for column in _to_feature_major(
        rows.rows.where(is_sampled)
        .select("inputs")
        .toArrow()["inputs"]
        .combine_chunks()
    ):
        values, counts = np.unique(column, return_counts=True)
        lower_idx = np.arange(len(values) - 1)
        if len(values) > max_bins:
            ranks = np.arange(1, max_bins) * len(column) / max_bins
            lower_idx = np.unique(
                np.searchsorted(counts.cumsum(), ranks).clip(max=len(values) - 2)
            )
        thresholds.append(values[lower_idx] / 2 + values[lower_idx + 1] / 2)
    return thresholds


def _to_feature_major(inputs: pa.Array) -> np.ndarray:
    return inputs.flatten().to_numpy().reshape(len(inputs), -1).T


def _bin_batches(
    thresholds: list[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin the features of each non-empty batch and emit it as a single row of packed arrays."""
    for batch in filter(len, batches):
        bins = np.array(
            list(map(np.searchsorted, thresholds, _to_feature_major(batch["inputs"]))),
            np.uint32,
        )
        arrays = (
            bins,
            batch["draw"].to_numpy().astype(np.uint32),
            batch["target"].to_numpy(),
        )
        yield pa.record_batch(
            [[values.tobytes()] for values in arrays], ["bins", "draws", "targets"]
        )


def _iter_blocks(batches: Iterator[Row]) -> Iterator[Block]:
    while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
        targets = [np.frombuffer(batch.targets) for batch in chunk]
        sample_hashes = np.hstack(
            [np.frombuffer(batch.draws, np.uint32) for batch in chunk]
        )
        bins = np.hstack(
            [
                np.frombuffer(row.bins, np.uint32).reshape(-1, len(y))
                for row, y in zip(chunk, targets)
            ]
        )
        yield Block(
            bins.astype(np.min_scalar_type(bins.max())),
            sample_hashes,
            np.hstack(targets),
        )
