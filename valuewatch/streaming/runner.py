"""Running a stream into stored tables, exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from valuewatch.sources import storage
from valuewatch.sources.tables import literal_table
from valuewatch.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Pace:
    """How a stream runs: until it has caught up or, given an `interval` such as `30 seconds`, until it is stopped."""

    interval: str | None = None
    files_per_batch: int | None = None

    def start(self, writer: DataStreamWriter, progress_dir: str) -> StreamingQuery:
        """Start a stream, or resume it from the progress it kept."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", progress_dir).trigger(**trigger).start()
        )


AVAILABLE_NOW = Pace()


def run_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    table_dir: str,
    pace: Pace,
) -> None:
    """Feed the stream's batches to `handle_batch`. After a stop the last batch comes again, under the same id.

    The stream's progress is kept inside the folder of the table it feeds, so that neither outlives the other.
    A stream that never had any input gets one empty batch, which leaves its tables readable.
    """
    progress_dir = f"{table_dir}/_progress"
    pace.start(
        stream.writeStream.foreachBatch(handle_batch), progress_dir
    ).awaitTermination()
    if not storage.list_names(stream.sparkSession, f"{progress_dir}/offsets"):
        handle_batch(literal_table(stream.sparkSession, [], stream.schema), -1)


class RunningAggregate(NamedTuple):
    """A running sum, minimum or maximum of a column. Partial totals merge by the same aggregate."""

    aggregate: Callable[[Column | str], Column]
    of: Column | str


def tally(condition: Column | None = None) -> RunningAggregate:
    """The running count of all rows, or of those that meet a condition."""
    return RunningAggregate(
        F.sum, F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


@dataclass(frozen=True)
class IncrementalAggregation:
    """A stored aggregate: its `keys`, its `totals`, and the `figures` that are derived from them and kept alongside."""

    keys: Sequence[str]
    totals: Mapping[str, RunningAggregate]
    figures: Mapping[str, Column] = field(default_factory=dict)

    def add(self, table: VersionedTable, rows: DataFrame, batch_id: int) -> None:
        """Add one batch of rows to the table."""
        table.merge(self.of(rows), self.combine, batch_id)

    def of(self, rows: DataFrame) -> DataFrame:
        """The totals of some rows."""
        sums = (
            total.aggregate(total.of).alias(name) for name, total in self.totals.items()
        )
        return self._with_figures(rows.groupBy(*self.keys).agg(*sums))

    def combine(self, stored: DataFrame, arrived: DataFrame) -> DataFrame:
        """The totals of two tables of totals."""
        sums = (
            total.aggregate(name).alias(name) for name, total in self.totals.items()
        )
        return self._with_figures(
            stored.unionByName(arrived).groupBy(*self.keys).agg(*sums)
        )

    def _with_figures(self, totals: DataFrame) -> DataFrame:
        return totals.select(
            "*", *(figure.alias(name) for name, figure in self.figures.items())
        )

    def follow(
        self,
        stream: DataFrame,
        table_dir: str,
        pace: Pace,
        partition: Column | None = None,
        prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> DataFrame:
        """Keep the table current with every batch of the stream, as `prepare` shapes it, and return its content.

        Columns are not pruned across the boundary of a batch, so the stream should hold only those that are needed.
        """
        table = VersionedTable(stream.sparkSession, table_dir, partition)
        run_stream(
            stream,
            lambda batch, batch_id: self.add(table, prepare(batch), batch_id),
            table_dir,
            pace,
        )
        return table.read()
