"""Pack small records into binary values so that Spark shuffles and stores one row per group instead of per record."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from valuewatch.llm.common.arrays import (
    run_start_mask,
    from_binary,
    slice_by_size,
    to_binary,
)
from valuewatch.llm.common.batches import MAX_CHUNK_BYTES, Batches, Columns


def to_records(kind: np.dtype, **columns: np.ndarray) -> np.ndarray:
    """Build a structured array of dtype `kind` from the given columns."""
    records = np.empty(len(columns[kind.names[0]]), kind)
    for name in kind.names:
        records[name] = columns[name]
    return records


def from_records(records: np.ndarray) -> dict[str, np.ndarray]:
    """Split a structured array into columns keyed by field name. Inverse of `to_records`."""
    return {name: records[name] for name in records.dtype.names}


def pack(records: np.ndarray, groups: np.ndarray) -> Iterator[Columns]:
    """Serialize `records` into one row per `group`, preserving order within each group."""
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(run_start_mask(groups[order]))
    group_ids = groups[order[starts]].astype(np.int64)
    group_offsets = np.append(starts, len(order))
    for chunk in slice_by_size(
        np.diff(group_offsets) * records.itemsize, MAX_CHUNK_BYTES
    ):
        offsets = group_offsets[chunk.start : chunk.stop + 1]
        payload = records.take(order[offsets[0] : offsets[-1]]).view(np.uint8)
        yield {
            "group": group_ids[chunk],
            "records": to_binary(payload, (offsets - offsets[0]) * records.itemsize),
        }


def unpack(batch: pa.RecordBatch, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a batch into a flat array of records and the record count per row."""
    records, offsets = from_binary(batch["records"], kind)
    return records, np.diff(offsets)


def iter_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by `group`. Groups must be of bounded size."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(batch["group"].to_numpy())), len(batch)]
        )
    )
    for _, group_chunks in groupby(chunks, lambda chunk: chunk["group"][0].as_py()):
        yield pa.concat_batches(list(group_chunks))
