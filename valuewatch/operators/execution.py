"""Utilities for materializing, caching and repartitioning DataFrames and controlling Spark execution."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from valuewatch.sources import storage

MAX_TASKS_PER_SPLIT = 8

_FIELD_BYTES = 8
_MAX_CONCURRENT_ACTIONS = 8


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame with its row count, estimated size and observed metrics."""

    rows: DataFrame
    n_rows: int
    n_bytes: float
    metrics: dict[str, Any] = field(default_factory=dict)

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Materialized:
        """Apply a filter, projection or aggregation, keeping the size statistics as upper bounds."""
        return replace(self, rows=transform(self.rows))

    def widened(self, rows: DataFrame) -> Materialized:
        """Wrap `rows`, which must be the same rows with extra fixed-width columns, and update the size estimate."""
        n_added_columns = len(rows.columns) - len(self.rows.columns)
        return replace(
            self,
            rows=rows,
            n_bytes=self.n_bytes + self.n_rows * n_added_columns * _FIELD_BYTES,
        )


def _variable_bytes(value: Column, data_type: DataType) -> Column | None:
    """Estimate a value's variable-length bytes. Return None for fixed-width types and infinity for unsupported ones."""
    match data_type:
        case NumericType() | BooleanType() | DateType() | TimestampType():
            return None
        case StringType() | BinaryType():
            return F.octet_length(value)
        case StructType():
            sizes = (
                _variable_bytes(value[subfield.name], subfield.dataType)
                for subfield in data_type
            )
            return sum(
                (F.zeroifnull(size) for size in sizes if size is not None),
                F.lit(len(data_type) * _FIELD_BYTES),
            )
        case ArrayType(elementType=element_type) if (
            _variable_bytes(value[0], element_type) is None
        ):
            return F.array_size(value).cast("long") * _FIELD_BYTES
        case ArrayType(elementType=element_type):
            return F.aggregate(
                value,
                F.lit(0.0),
                lambda acc, x: acc
                + _FIELD_BYTES
                + F.zeroifnull(_variable_bytes(x, element_type)),
            )
        case _:
            return F.lit(math.inf)


def _materialize(
    rows: DataFrame, metrics: dict[str, Column], store: Callable[[DataFrame], DataFrame]
) -> Materialized:
    sizes = (
        _variable_bytes(F.col(column.name), column.dataType) for column in rows.schema
    )
    sizes = [size for size in sizes if size is not None]
    n_rows = F.count(F.lit(1))
    n_bytes = sum(
        (F.zeroifnull(F.sum(size)) for size in sizes),
        n_rows * (_FIELD_BYTES * len(rows.columns)),
    )
    aggregates = [
        metric.alias(name)
        for name, metric in {"n_rows": n_rows, "n_bytes": n_bytes, **metrics}.items()
    ]
    observation = Observation()
    stored_df = store(rows.observe(observation, *aggregates))
    observed = observation.get
    return Materialized(
        stored_df,
        observed["n_rows"],
        observed["n_bytes"],
        {name: observed[name] for name in metrics},
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    storage.shared_folder(rows.sparkSession)
    return rows.checkpoint()


def measure(rows: DataFrame, **metrics: Column) -> Materialized:
    """Checkpoint `rows`, collecting size statistics and the `metrics` aggregates in the same pass."""
    return _materialize(rows, metrics, checkpoint)


def _stage_at(
    path: str,
    rows: DataFrame,
    metrics: dict[str, Column],
    compression: str | None = None,
) -> Materialized:
    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(path, compression=compression)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return _materialize(rows, metrics, write_and_reload)


def stage(rows: DataFrame, **metrics: Column) -> Materialized:
    """Like `measure`, but write Parquet, which suits wide rows that are read back a few columns at a time."""
    return _stage_at(
        f"{storage.create_temp_folder(rows.sparkSession)}/rows", rows, metrics
    )


class Workspace:
    """A temporary directory in shared storage for large intermediate tables, deleted when the `with` block exits.

    Results needed afterwards must be materialized inside the block with the module-level `stage` or `checkpoint`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = storage.ManagedFolder(
            spark, storage.shared_folder(spark), "work-"
        )
        self._numbers = itertools.count()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()
        self.release_shuffles()

    def new_path(self) -> str:
        """Return an unused path inside the workspace."""
        return f"{self._folder.path}/{next(self._numbers)}"

    def stage(self, rows: DataFrame, **metrics: Column) -> Materialized:
        """Like the module-level `stage`, but the files are deleted with the workspace."""
        return _stage_at(self.new_path(), rows, metrics, "zstd")

    def release_shuffles(self) -> None:
        """Trigger cleanup of unreferenced shuffle files to free executor disk space before the next large shuffle.

        Spark deletes shuffle files once their plan is garbage collected, but by default forces a GC only every 30 min.
        """
        self._spark.sparkContext._jvm.System.gc()


def measure_stored(rows: DataFrame, **metrics: Column) -> Materialized:
    """Like `measure`, but skip the checkpoint because `rows` is read directly from a stored table."""

    def scan(observed_df: DataFrame) -> DataFrame:
        observed_df.write.format("noop").mode("append").save()
        return rows

    return _materialize(rows, metrics, scan)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a block, such as a streaming micro-batch. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def task_count(source_df: DataFrame) -> int:
    """Return the task count for expensive work on a stored table: one per input split, or more to use idle cores."""
    n_splits = max(source_df.rdd.getNumPartitions(), 1)
    return max(
        n_splits,
        min(
            n_splits * MAX_TASKS_PER_SPLIT,
            source_df.sparkSession.sparkContext.defaultParallelism,
        ),
    )


def repartition_for_compute(df: DataFrame) -> DataFrame:
    """Repartition a small stored table into `task_count` partitions, for work that costs far more than a shuffle.

    Spark splits files by compressed size and never within a row group, so minutes of parsing can end up in one
    task. A scan with more input splits than cores is returned unchanged.
    """
    n_tasks = task_count(df)
    return (
        df.repartition(n_tasks)
        if n_tasks <= df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown to avoid re-evaluating columns that are expensive to parse.

    Catalyst pushes an ordinary filter below projections by inlining their expressions, once per column
    reference. It cannot push down a filter on a generator's output.
    """
    return (
        rows.withColumn("is_wanted", F.explode(F.array(condition)))
        .where("is_wanted")
        .drop("is_wanted")
    )


def split_generated_code(rows: DataFrame) -> DataFrame:
    """Force codegen to start a new method. The JVM interprets methods over 8,000 bytes instead of JIT-compiling."""
    return filter_without_pushdown(rows, F.lit(True))


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
