"""Exact substring deduplication of a corpus using sparse suffix arrays.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer (the shorter substring with the
smallest hash), so equal windows have equal anchors at equal offsets. Consecutive windows sharing an anchor form a *run*.
Only the suffixes at anchors are sorted, forwards and backwards; two runs share a window if and only if their longest
common extensions to the left and right of the anchor add up to at least the window length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuewatch.errors import InvalidInputError
from valuewatch.llm.common.arrays import (
    run_start_mask,
    from_binary,
    mix64,
    concat_ranges,
    counts_to_row_indices,
    positions_to_row_indices,
)
from valuewatch.llm.common.batches import (
    Batches,
    Columns,
    rebatch_by_size,
    map_partitions,
    map_texts,
    estimate_partition_count,
    rebatch_by_key,
)
from valuewatch.llm.common.documents import select_document_bytes
from valuewatch.llm.common.spans import (
    SPANS_TYPE,
    remove_spans,
    merge_spans,
    collect_spans,
)
from valuewatch.llm.common.words import hash_ranges
from valuewatch.llm.dedup.suffix_sort import HASH_BASE, Suffixes, powers, prefix_hashes
from valuewatch.operators.execution import (
    Materialized,
    Workspace,
    repartition_for_compute,
    stage,
)
from valuewatch.operators.joins import size_aware_join, skew_aware_join

SEGMENT_WINDOWS = 1 << 16
RUNS_PER_GROUP = 4096

_ANCHOR_SHARE = 4
_PARTS_PER_RUN = 18
_SCAN_BYTES = 1 << 17
# `start` is the position of a run's first window, and `lead` is the anchor's offset within that window.
_RUNS = "key long, doc_id long, start long, n_windows int, lead int"


def remove_repeated_substrings(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first, whether they are in different documents, in the same document or
    overlapping. Matches never cross document boundaries and are computed on the original input. The result is exact.

    Returns one row per document: `doc_id`, `n_bytes`, `spans` (the maximal removed byte ranges, in order) and `kept`
    (the remaining bytes, which may be cut mid-character). Nothing is removed from null, empty or short texts, and long
    texts are processed in overlapping segments. Empty input returns no rows; see `deduplicate_by_doc_id` for missing
    and duplicate ids.
    """
    if min_length < 1:
        raise InvalidInputError("The minimum length must be at least one byte.")
    texts = select_document_bytes(docs)
    with Workspace(docs.sparkSession) as workspace:
        spans = merge_spans(
            _find_repeated_spans(
                repartition_for_compute(texts),
                min_length,
                estimate_partition_count(docs),
                workspace,
            )
        )
        spans_by_doc = stage(
            spans.groupBy("doc_id").agg(collect_spans().alias("spans"))
        )
    schema = f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    return map_texts(
        size_aware_join(texts, spans_by_doc, ["doc_id"], "left"),
        _remove_byte_spans,
        schema,
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, n_partitions: int, workspace: Workspace
) -> DataFrame:
    """Return spans whose union covers exactly the repeated windows.

    Runs with a unique key are dropped before joining to the text. A hot key with more than `RUNS_PER_GROUP` runs is
    salted into groups. Each of these groups deduplicates its runs and passes them to the next iteration, split into
    shorter runs keyed by all the bytes their windows share. This reduces duplicates and separates different texts until
    every key fits in one group.
    """
    segments = _split_into_segments(texts, length)
    anchor_length = math.ceil(length / _ANCHOR_SHARE)
    runs = workspace.stage(
        map_texts(
            segments,
            partial(_extract_anchor_runs, length, anchor_length),
            _RUNS,
            _SCAN_BYTES,
        )
    ).rows
    match_dfs = []
    run_windows = length - anchor_length + 1
    while True:
        run_windows = math.ceil(run_windows / _PARTS_PER_RUN)
        grouped = _assign_groups(runs, len(match_dfs), workspace)
        workspace.release_shuffles()
        partitioned = _with_context(grouped.rows, segments, length).repartition(
            n_partitions, "group"
        )
        compare = partial(_compare_groups, length, run_windows)
        result = workspace.stage(
            map_partitions(partitioned.sortWithinPartitions("group"), compare, _RUNS),
            n_open=F.count("key"),
        )
        match_dfs.append(result.rows.where(F.col("key").isNull()))
        if not result.metrics["n_open"]:
            end = F.col("start") + F.col("n_windows") + length - 1
            return reduce(DataFrame.union, match_dfs).select(
                "doc_id", "start", end.alias("end")
            )
        runs = result.rows.where(F.col("key").isNotNull())


def _split_into_segments(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into overlapping segments so that each window is contained in exactly one."""
    segment_indices = F.sequence(
        F.lit(0), F.floor((F.length("text") - length) / SEGMENT_WINDOWS).cast("int")
    )
    segment = F.substring(
        "text",
        F.col("segment") * SEGMENT_WINDOWS + 1,
        F.lit(SEGMENT_WINDOWS + length - 1),
    )
    exploded = texts.where(F.length("text") >= length).withColumn(
        "segment", F.explode(segment_indices)
    )
    offset = F.col("segment").cast("long") * SEGMENT_WINDOWS
    return exploded.select("doc_id", offset.alias("offset"), segment.alias("text"))


@lru_cache(maxsize=1)
def _rolling_hash_weights(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the hash base and the inverse weights that make substring hashes position-independent."""
    return powers(HASH_BASE, count), powers(
        pow(HASH_BASE, -1, 1 << 64), count
    ) * np.uint64(HASH_BASE)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_anchor_runs(
    length: int, anchor_length: int, batch: pa.RecordBatch
) -> Columns:
    """Extract runs from a batch of segments, keyed by anchor hash. Ties resolve to the leftmost anchor."""
    data, bounds = from_binary(batch["text"])
    capacity = 1 << max(len(data), _SCAN_BYTES).bit_length()
    weights, inverse_weights = _rolling_hash_weights(capacity)
    prefix_sums = prefix_hashes(data, weights)
    hashes = (
        prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
    ) * inverse_weights[: len(prefix_sums) - anchor_length]
    position_mask = np.uint64(capacity - 1)
    minimizers = _sliding_minimum(
        (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64),
        length - anchor_length + 1,
    )

    window_ends = bounds[1:] - length + 1
    is_boundary = np.append(run_start_mask(minimizers), True)
    is_boundary[bounds[:-1]] = is_boundary[window_ends] = True
    run_bounds = np.flatnonzero(is_boundary)
    rows = positions_to_row_indices(bounds, run_bounds[:-1])
    in_segment = run_bounds[:-1] < window_ends[rows]
    run_starts = run_bounds[:-1][in_segment]
    rows = rows[in_segment]
    anchors = (minimizers[run_starts] & position_mask).astype(np.int64)
    return {
        "key": hashes[anchors].view(np.int64),
        "doc_id": batch["doc_id"].to_numpy()[rows],
        "start": batch["offset"].to_numpy()[rows] + run_starts - bounds[rows],
        "n_windows": np.diff(run_bounds)[in_segment],
        "lead": anchors - run_starts,
    }


def _assign_groups(runs: DataFrame, seed: int, workspace: Workspace) -> Materialized:
    """Assign a salted `group` to runs with a duplicate key. `is_split` flags keys spread over several groups."""
    n_groups = F.ceil(F.col("count") / RUNS_PER_GROUP).alias("n_groups")
    duplicate_keys = workspace.stage(
        runs.groupBy("key").count().where("count > 1").select("key", n_groups)
    )
    group = F.xxhash64(
        "key", F.pmod(F.xxhash64("doc_id", "start", F.lit(seed)), F.col("n_groups"))
    )
    grouped = skew_aware_join(runs, duplicate_keys, ["key"]).withColumns(
        {"group": group, "is_split": F.col("n_groups") > 1}
    )
    return workspace.stage(grouped.drop("key", "n_groups"))


def _with_context(runs: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """Add a `context` column with the bytes covered by each run's windows."""
    position = (F.col("start") % SEGMENT_WINDOWS).cast("int")
    joined = segments.join(
        runs.withColumn("offset", F.col("start") - position), ["doc_id", "offset"]
    )
    context = F.substring("text", position + 1, F.col("n_windows") + length - 1)
    return joined.select(*runs.columns, context.alias("context"))


def _compare_groups(
    length: int, run_windows: int, batches: Batches
) -> Iterator[Columns]:
    """Yield repeated windows as runs with a null key, and rekeyed runs from split groups for the next iteration."""
    for batch in rebatch_by_key(batches, "group"):
        group_ids = np.cumsum(run_start_mask(batch["group"].to_numpy()))
        dedup_keys = (
            group_ids * len(batch)
            + batch["context"].dictionary_encode().indices.to_numpy()
        )
        _, first_indices, inverse, counts = np.unique(
            dedup_keys, return_index=True, return_inverse=True, return_counts=True
        )
        duplicates = batch.select(["doc_id", "start", "n_windows"]).filter(
            counts[inverse] > 1
        )
        yield dict(zip(duplicates.column_names, duplicates.columns))

        distinct = batch.take(first_indices)
        group_ids = group_ids[first_indices]
        if len(candidates := distinct.filter(np.bincount(group_ids)[group_ids] > 1)):
            yield _find_shared_windows(candidates, length)
        for pending_runs in rebatch_by_size(
            [distinct.filter(distinct["is_split"])], "context", _SCAN_BYTES
        ):
            yield _split_runs(pending_runs, length, run_windows)


def _find_shared_windows(runs: pa.RecordBatch, length: int) -> Columns:
    """For each run, return the range from the first to the last window it shares with another run in its group.

    Every window in a run contains the anchor, so the windows between those two cover no additional bytes.
    """
    data, bounds = from_binary(runs["context"])
    lead = runs["lead"].to_numpy().astype(np.int64)
    n_runs = len(runs)
    anchors = bounds[:-1] + lead
    group_bounds = np.append(
        np.flatnonzero(run_start_mask(runs["group"].to_numpy())), n_runs
    )
    forward_order, forward_lcp = Suffixes(data, anchors, bounds[1:] - anchors).sort(
        group_bounds
    )
    backward_order, backward_lcp = Suffixes(
        data[::-1].copy(), len(data) - anchors, lead
    ).sort(group_bounds)

    backward_rank = np.argsort(backward_order)[forward_order]
    min_offset = np.full(n_runs, length)
    max_offset = np.full(n_runs, -1)
    for offset in range(int(lead.max()) + 1):
        # Runs share a window if they fall in the same LCP interval in both suffix arrays.
        forward_intervals = np.cumsum(forward_lcp < length - offset)
        backward_intervals = np.cumsum(backward_lcp < offset)
        window_ids = (
            forward_intervals * (n_runs + 1) + backward_intervals[backward_rank]
        )
        window_order = np.argsort(window_ids, kind="stable")
        is_duplicate = ~run_start_mask(window_ids[window_order])
        matched = forward_order[window_order[is_duplicate | np.roll(is_duplicate, -1)]]
        min_offset[matched], max_offset[matched] = (
            np.minimum(min_offset[matched], offset),
            offset,
        )
    has_match = max_offset >= 0
    return {
        "doc_id": runs["doc_id"].to_numpy()[has_match],
        "start": (runs["start"].to_numpy() + lead - max_offset)[has_match],
        "n_windows": (max_offset - min_offset + 1)[has_match],
    }


def _split_runs(runs: pa.RecordBatch, length: int, run_windows: int) -> Columns:
    """Split runs where the anchor offset crosses a multiple of `run_windows`, keying each part by its common bytes."""
    data, bounds = from_binary(runs["context"])
    lead = runs["lead"].to_numpy().astype(np.int64)
    last_offset = lead - runs["n_windows"].to_numpy() + 1
    n_parts = lead // run_windows - last_offset // run_windows + 1
    rows = counts_to_row_indices(n_parts)
    bucket_starts = concat_ranges(last_offset // run_windows, n_parts) * run_windows
    overlap_hashes = hash_ranges(
        data,
        bounds[rows] + lead[rows] - bucket_starts,
        np.full(len(rows), length - run_windows + 1),
    )
    part_lead = np.minimum(lead[rows], bucket_starts + run_windows - 1)
    return {
        "key": mix64(overlap_hashes + bucket_starts.astype(np.uint64)).view(np.int64),
        "doc_id": runs["doc_id"].to_numpy()[rows],
        "start": runs["start"].to_numpy()[rows] + lead[rows] - part_lead,
        "n_windows": part_lead - np.maximum(last_offset[rows], bucket_starts) + 1,
        "lead": part_lead,
    }


def _remove_byte_spans(batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    spans = [doc_spans or [] for doc_spans in batch["spans"].to_pylist()]
    cleaned_texts = [
        remove_spans(text, ((span["start"], span["end"]) for span in doc_spans))
        for text, doc_spans in zip(texts, spans)
    ]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": list(map(len, texts)),
        "spans": spans,
        "kept": cleaned_texts,
    }
