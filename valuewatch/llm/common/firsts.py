"""Find the first occurrence of each key in a corpus, with skew handling for hot keys.

Occurrence records are numerous and only a few bytes each, so they are packed for shuffling. Each block of complete
documents sends its records to hash buckets by key, and records with duplicate keys are shuffled back to their block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuewatch.llm.common.arrays import run_start_mask, mix64
from valuewatch.llm.common.batches import (
    Batches,
    Columns,
    rebatch_by_size,
    map_partitions,
)
from valuewatch.llm.common.packs import (
    iter_groups,
    from_records,
    pack,
    to_records,
    unpack,
)

HOT_KEY_ROWS = 100_000
# Approximate number of occurrence records per block and per bucket.
GROUP_RECORDS = 1 << 18

# Fields required in every occurrence record.
OCCURRENCE = [("key", "i8"), ("doc_id", "i8"), ("position", "i4")]

_TEXT_BYTES_AT_ONCE = 1 << 20
_HOT = [("is_hot", "?")]
_SOURCE = [("source_id", "i8"), ("source_position", "i4")]


def map_with_first_occurrence(
    texts_df: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], np.ndarray],
    kind: np.dtype,
    n_expected: float,
    func: Callable[[np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to all occurrences of duplicate keys, one block of complete documents at a time.

    `extract_occurrences` returns the key occurrences in a batch of `texts_df` as records of dtype `kind`. `func`
    receives records in arbitrary order, with the minimum (`doc_id`, `position`) for their key added as `source_id` and
    `source_position`.

    To limit skew, each key sends at most about `HOT_KEY_ROWS` records to its bucket. A block that exceeds its share
    sends only the first record there, salts the rest, and propagates the first record's result to them. `n_expected`
    estimates the total number of occurrences. It affects bucket size but never the result.
    """
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = n_partitions * max(
        math.ceil(n_expected / GROUP_RECORDS / n_partitions), 1
    )
    request_dtype = np.dtype(kind.descr + _HOT)
    response_dtype = np.dtype(kind.descr + _HOT + _SOURCE)
    hot_key_threshold = max(HOT_KEY_ROWS // n_buckets, 1)
    block_size = GROUP_RECORDS

    def assign_buckets(batches: Batches) -> Iterator[Columns]:
        chunks = map(
            extract_occurrences, rebatch_by_size(batches, limit=_TEXT_BYTES_AT_ONCE)
        )
        for block in _concat_into_blocks(
            (
                to_records(request_dtype, **from_records(chunk), is_hot=False)
                for chunk in chunks
            ),
            block_size,
        ):
            yield from _pack_by_bucket(block, n_buckets, hot_key_threshold)

    def process_blocks(batches: Batches) -> Iterator[Columns]:
        for block in iter_groups(batches):
            yield from func(_resolve_hot_keys(unpack(block, response_dtype)[0]))

    # Sort so that a retried task produces the same block boundaries.
    requests_df = map_partitions(
        texts_df.sortWithinPartitions("doc_id"),
        assign_buckets,
        "group long, block long, records binary",
    )
    buckets_df = requests_df.repartitionById(
        n_partitions, F.col("group").cast("int")
    ).sortWithinPartitions("group")
    responses_df = map_partitions(
        buckets_df,
        partial(_pack_by_block, request_dtype, response_dtype),
        "group long, records binary",
    )
    return map_partitions(
        responses_df.repartition("group").sortWithinPartitions("group"),
        process_blocks,
        schema,
    )


def _concat_into_blocks(
    chunks: Iterable[np.ndarray], size: int
) -> Iterator[np.ndarray]:
    """Concatenate whole chunks until a block has `size` records. NumPy copies byte views faster than record fields."""
    pending, count = [], 0
    for chunk in chunks:
        pending.append(chunk.view(np.uint8))
        count += len(chunk)
        if count >= size:
            block = np.concatenate(pending).view(chunk.dtype)
            pending = []
            count = 0
            yield block
    if count:
        yield np.concatenate(pending).view(chunk.dtype)


def _pack_by_bucket(block: np.ndarray, n_buckets: int, share: int) -> Iterator[Columns]:
    """Pack a block by hash bucket. For keys with over `share` records, salt all but the first to spread them evenly."""
    keys = block["key"].copy()
    hot_idx = _find_hot_key_positions(keys, share)
    hot_idx = hot_idx[
        np.lexsort(
            (block["position"][hot_idx], block["doc_id"][hot_idx], keys[hot_idx])
        )
    ]
    block["is_hot"][hot_idx] = True
    salted_idx = hot_idx[~run_start_mask(keys[hot_idx])]
    keys[salted_idx] += salted_idx
    buckets = (mix64(keys.view(np.uint64)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    for packed in pack(block, buckets):
        yield {**packed, "block": np.full(len(packed["group"]), block["doc_id"][0])}


def _find_hot_key_positions(keys: np.ndarray, threshold: int) -> np.ndarray:
    """Return the indices of keys that occur more than `threshold` times."""
    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[threshold:][sorted_keys[threshold:] == sorted_keys[:-threshold]]
    )
    if not len(hot_keys):
        return np.empty(0, np.int64)
    return np.flatnonzero(hot_keys[np.searchsorted(hot_keys[:-1], keys)] == keys)


def _pack_by_block(
    sent: np.dtype, returned: np.dtype, batches: Batches
) -> Iterator[Columns]:
    """Pack records with duplicate keys by originating block, adding each key's first occurrence within the bucket."""
    for bucket in iter_groups(batches):
        records, counts = unpack(bucket, sent)
        keys = records["key"].copy()
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        order = order[
            ~(is_run_start & np.roll(is_run_start, -1))
            | records["is_hot"].copy()[order]
        ]
        records = records.take(order)
        first_occurrences = _find_first_occurrences(
            records["key"], records["doc_id"], records["position"]
        )
        row_idx = np.repeat(
            np.arange(len(counts), dtype=np.min_scalar_type(len(counts))), counts
        )
        for packed in pack(
            to_records(returned, **from_records(records), **first_occurrences),
            row_idx[order],
        ):
            yield {**packed, "group": bucket["block"].take(packed["group"])}


def _resolve_hot_keys(records: np.ndarray) -> np.ndarray:
    """Assign each hot key's minimum (`source_id`, `source_position`) to all of its records in the block."""
    records, hot_idx = records.copy(), np.flatnonzero(records["is_hot"])
    hot_idx = hot_idx[np.argsort(records["key"][hot_idx])]
    for name, min_values in _find_first_occurrences(
        *(records[name][hot_idx] for name in ("key", "source_id", "source_position"))
    ).items():
        records[name][hot_idx] = min_values
    return records


def _find_first_occurrences(
    keys: np.ndarray, doc_id: np.ndarray, position: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the minimum (`doc_id`, `position`) for each record's key. `keys` must be sorted."""
    starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(starts, append=len(keys))
    source_id = np.repeat(np.minimum.reduceat(doc_id, starts), counts)
    candidates = np.where(doc_id == source_id, position, np.iinfo(position.dtype).max)
    return {
        "source_id": source_id,
        "source_position": np.repeat(np.minimum.reduceat(candidates, starts), counts),
    }
