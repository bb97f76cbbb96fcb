"""A versioned Parquet table that supports safe merges without a transactional table format."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from valuewatch.errors import MissingInputError
from valuewatch.sources import storage
from valuewatch.sources.tables import find_input_path, literal_table

# Number of its own superseded versions that a writer retains for in-flight readers.
KEPT_VERSIONS = 20


def partition_by_month(date_col: Column) -> Column:
    """Return a monthly partition expression for a date column."""
    return F.trunc(date_col, "month").cast("string")


def partition_by_day(date_col: Column) -> Column:
    """Return a daily partition expression for a date column."""
    return date_col.cast("string")


def read_merged_table(
    spark: SparkSession, data_dir: str, name: str, source: str
) -> DataFrame | None:
    """Read a merged table if it is found before its `source` table in the data directories; otherwise return None."""
    path = find_input_path(
        spark, data_dir, f"{source}.parquet", source, f"{name}/current.json"
    )
    is_merged = path is not None and path.endswith("/current.json")
    return (
        VersionedTable(spark, path.removesuffix("/current.json")).read()
        if is_merged
        else None
    )


@dataclass(frozen=True)
class _Manifest:
    schema: dict | None = None
    versions: dict[str, str] = field(default_factory=dict)
    last_written: list[str] = field(default_factory=list)
    batch_id: int | None = None


class VersionedTable:
    """A copy-on-write table that writes changed partitions to a new version directory, then commits a manifest.

    The manifest, `current.json`, maps each partition to its version and is replaced last, so a failed write leaves
    the table unchanged. Replayed micro-batches are detected by batch ID and skipped. Within a version directory,
    rows are sorted by partition on write and filtered on read, so small partitions do not create many small files.

    Concurrent writers are not supported. A long-running writer, such as a stream, deletes the old versions that it
    created. Versions from earlier runs are never deleted; see `superseded_folders`.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: Column | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._partition = F.lit("all") if partition is None else partition
        self._own_current: list[storage.ManagedFolder] = []
        self._own_superseded: list[storage.ManagedFolder] = []

    def _pointer(self) -> _Manifest:
        return _Manifest(
            **(storage.read_json(self._spark, f"{self._path}/current.json") or {})
        )

    def _folder(self, version: str) -> str:
        return f"{self._path}/versions/{version}"

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        return [row[0] for row in rows.select(self._partition).distinct().collect()]

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch has already been committed."""
        last_batch_id = self._pointer().batch_id
        return (
            batch_id is not None
            and last_batch_id is not None
            and batch_id <= last_batch_id
        )

    def partitions(self) -> list[str]:
        """Return the non-empty partitions in sorted order."""
        return sorted(self._pointer().versions)

    def last_written(self) -> list[str]:
        """Return the partitions that received rows in the latest write."""
        return self._pointer().last_written

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        manifest = self._pointer()
        if manifest.schema is None:
            raise MissingInputError(f"There is no table at {self._path}.")
        schema = StructType.fromJson(manifest.schema)
        versions = {
            name: version
            for name, version in manifest.versions.items()
            if partitions is None or name in partitions
        }
        if not versions:
            return literal_table(self._spark, [], schema)
        reader = self._spark.read.schema(schema.add("slot", "string"))
        df = reader.parquet(*map(self._folder, sorted(set(versions.values()))))
        return df.where(
            F.col("slot").isin(
                [f"{version}/{name}" for name, version in versions.items()]
            )
        ).drop("slot")

    def replace(
        self, rows: DataFrame, partitions: Collection[str], batch_id: int | None = None
    ) -> None:
        """Overwrite the partitions present in `rows`, and drop any others listed in `partitions`."""
        if self.has_batch(batch_id):
            return
        version = storage.ManagedFolder(self._spark, f"{self._path}/versions")
        tagged_df = rows.withColumn(
            "slot", F.concat(F.lit(f"{version.name}/"), self._partition)
        )
        observation = Observation()
        sorted_df = tagged_df.hint("rebalance", "slot").sortWithinPartitions("slot")
        sorted_df.observe(
            observation, F.collect_set("slot").alias("slots")
        ).write.parquet(version.path, mode="append")
        written_partitions = sorted(
            slot.removeprefix(f"{version.name}/") for slot in observation.get["slots"]
        )
        old_manifest = self._pointer()
        unchanged_versions = {
            name: folder
            for name, folder in old_manifest.versions.items()
            if name not in partitions
        }
        new_manifest = _Manifest(
            schema=rows.schema.jsonValue(),
            versions=unchanged_versions
            | dict.fromkeys(written_partitions, version.name),
            last_written=written_partitions,
            batch_id=old_manifest.batch_id if batch_id is None else batch_id,
        )
        storage.write_json(
            self._spark, f"{self._path}/current.json", asdict(new_manifest)
        )
        self._own_current.append(version)
        self._remove_own_old_versions(set(new_manifest.versions.values()))

    def _remove_own_old_versions(self, active_versions: Collection[str]) -> None:
        self._own_superseded += [
            version
            for version in self._own_current
            if version.name not in active_versions
        ]
        self._own_current = [
            version for version in self._own_current if version.name in active_versions
        ]
        while len(self._own_superseded) > KEPT_VERSIONS:
            self._own_superseded.pop(0).remove()

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Rewrite the partitions present in `updates_df` with `merge_fn(existing rows, updates_df)`.

        If an update can supersede a row in another partition, pass the changed keys as `keys` to also rewrite the
        partitions that contain them. If the table is empty, `updates_df` is written as is.
        """
        if self.has_batch(batch_id):
            return
        if not self.partitions():
            self.replace(updates_df, (), batch_id)
            return
        try:
            affected_partitions = self._partitions_of(updates_df.persist())
            if keys is not None:
                affected_partitions += self._partitions_of(
                    self.read().join(keys.distinct(), keys.columns, "left_semi")
                )
            self.replace(
                merge_fn(self.read(affected_partitions), updates_df),
                affected_partitions,
                batch_id,
            )
        finally:
            updates_df.unpersist()

    def update_to(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Sync the table to `rows`, rewriting only the partitions that differ. `rows` is evaluated multiple times."""
        if not self.partitions():
            self.replace(rows, (), batch_id)
            return
        existing_df = self.read()
        changed_partitions = self._partitions_of(
            rows.exceptAll(existing_df).union(existing_df.exceptAll(rows))
        )
        self.replace(
            rows.where(self._partition.isin(changed_partitions)),
            changed_partitions,
            batch_id,
        )

    def superseded_folders(self) -> list[str]:
        """Return the unreferenced version directories, which a retention job can delete while no writer is running."""
        active_versions = set(self._pointer().versions.values())
        versions = storage.list_names(self._spark, f"{self._path}/versions")
        return [
            self._folder(version)
            for version in versions
            if version not in active_versions
        ]
