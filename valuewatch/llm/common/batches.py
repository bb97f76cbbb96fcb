"""Helpers for running NumPy code on a partition's Arrow batches in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from valuewatch.llm.common.arrays import run_start_mask, slice_by_size
from valuewatch.operators.execution import task_count
from valuewatch.operators.workers import ship_library

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

# Intermediate arrays use tens of bytes per byte of text and are fastest when they fit in the CPU cache.
MAX_CHUNK_BYTES = 1 << 19
# The executor and its Python worker hold several off-heap copies of each batch.
ARROW_BATCH_BYTES = 2 << 20

# Flush at this row count so that small or empty rows do not accumulate indefinitely.
_TARGET_BATCH_ROWS = 10_000
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not need to be installed on them.

    Also limits Arrow batches to `ARROW_BATCH_BYTES`, unless the session already sets a limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, ARROW_BATCH_BYTES)
    ship_library(spark)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from NumPy arrays, Arrow arrays or lists, filling missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )


@contextmanager
def task_memory() -> Iterator[None]:
    """Switch Arrow to the system allocator so it shares freed memory with NumPy, and release unused memory on exit.

    Python workers are reused across tasks and would otherwise retain each allocator's peak memory in all later stages.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        system_pool.release_unused()
        previous_pool.release_unused()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields name-to-column mappings in any format `to_batch` accepts."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def run_task(batches: Batches) -> Iterator[pa.RecordBatch]:
        with task_memory():
            yield from (to_batch(columns, output_schema) for columns in func(batches))

    return df.mapInArrow(run_task, schema)


def rebatch_by_size(
    batches: Batches, column: str = "text", limit: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches with at most `limit` bytes in a binary column. An oversized row gets its own batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = slice_by_size(
            pc.binary_length(combined[column]).fill_null(0).to_numpy(), limit
        )
        yield from (combined[row_slice] for row_slice in full_slices)
        pending = [combined[last_slice]]
        if len(pending[0]) >= _TARGET_BATCH_ROWS:
            yield pending.pop()
    yield from pending


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to a DataFrame with a binary `text` column, in batches of about `limit` bytes of text."""
    return map_partitions(
        df, lambda batches: map(func, rebatch_by_size(batches, "text", limit)), schema
    )


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that no group spans multiple batches. Groups must be of bounded size."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(
            np.flatnonzero(run_start_mask(combined[key].to_numpy()))[-1]
        )
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def estimate_partition_count(scan_df: DataFrame) -> int:
    """Estimate the partition count for a shuffle about the size of the scanned table."""
    return max(
        task_count(scan_df),
        int(scan_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
