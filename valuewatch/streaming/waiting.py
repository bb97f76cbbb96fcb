"""Buffer listing events in a table so they can be joined with matching events that arrive arbitrarily late."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.sources import storage
from valuewatch.sources.tables import literal_table

BUCKETS = 32
RUNS_PER_MERGE = 8

_EVENTS = "external_id string, side string, at timestamp, price double"


class EventBuffer:
    """A persistent event buffer stored as sorted runs with tiered compaction.

    Each micro-batch adds a *run*: a directory partitioned by hash bucket of `external_id`, with rows sorted by `side`
    and `external_id`.

    `RUNS_PER_MERGE` runs at one level are compacted into a single run at the next, so the run count and write
    amplification grow only logarithmically with the number of batches. The `runs.json` manifest lists the active runs
    and is replaced after all data is written. It also stores the bucket count that the table was created with.
    """

    def __init__(
        self, spark: SparkSession, path: str, n_buckets: int = BUCKETS
    ) -> None:
        self._spark, self._path = spark, path
        self._state = storage.read_json(spark, f"{path}/runs.json") or {
            "n_buckets": n_buckets,
            "runs": {},
        }
        self._own: dict[str, storage.ManagedFolder] = {}

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed to the table."""
        return "batch_id" in self._state and batch_id <= self._state["batch_id"]

    @contextmanager
    def admitting(
        self, events_df: DataFrame, batch_id: int
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Stage a micro-batch and yield its events along with the previously buffered events in the same buckets.

        The batch is committed only if the `with` block succeeds.
        """
        new_run, run_levels = self._write(events_df), dict(self._state["runs"])
        yield self._read([new_run]), self._read(
            run_levels, storage.list_names(self._spark, f"{self._path}/{new_run}")
        )

        run_levels[new_run], level = 0, 0
        while (
            len(
                runs_to_compact := [
                    name for name in run_levels if run_levels[name] == level
                ]
            )
            >= RUNS_PER_MERGE
        ):
            level += 1
            run_levels = {
                name: run_level
                for name, run_level in run_levels.items()
                if name not in runs_to_compact
            }
            run_levels[self._write(self._read(runs_to_compact))] = level
        manifest = self._state | {"runs": run_levels, "batch_id": batch_id}
        storage.write_json(self._spark, f"{self._path}/runs.json", manifest)
        self._state = manifest
        for obsolete_run in self._own.keys() - run_levels.keys():
            self._own.pop(obsolete_run).remove()

    def _write(self, events_df: DataFrame) -> str:
        run_folder = storage.ManagedFolder(self._spark, self._path, "run-")
        self._own[run_folder.name] = run_folder
        bucketed_df = events_df.withColumn(
            "bucket", F.pmod(F.xxhash64("external_id"), F.lit(self._state["n_buckets"]))
        )
        sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", "side", "external_id"
        )
        sorted_df.write.parquet(run_folder.path, mode="append", partitionBy="bucket")
        return run_folder.name

    def _read(
        self, runs: Iterable[str], buckets: Collection[str] | None = None
    ) -> DataFrame:
        bucket_dirs = [
            f"{self._path}/{run}/{bucket}"
            for run in runs
            for bucket in storage.list_names(self._spark, f"{self._path}/{run}")
            if buckets is None or bucket in buckets
        ]
        if not bucket_dirs:
            return literal_table(self._spark, [], _EVENTS)
        return self._spark.read.schema(_EVENTS).parquet(*bucket_dirs)
