"""File utilities built on the Hadoop FileSystem API, for HDFS, object stores and local disks."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession

from valuewatch.errors import JobError, MissingInputError
from valuewatch.functions.times import format_file_timestamp

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, f"org.apache.hadoop.fs.{class_name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it, so that readers never see a partial write."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = _get_hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename_option = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    context = _get_hadoop_class(spark, "FileContext").getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        file_system.makeQualified(temp_path),
        file_system.makeQualified(hadoop_path),
        options,
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON file. Dates are serialized in ISO format."""
    write_text(
        spark,
        path,
        json.dumps(document, ensure_ascii=False, indent=2, default=str) + "\n",
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file. Raises `MissingInputError` if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise MissingInputError(f"There is no {path}.")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a small JSON file, or return None if it does not exist. Raises `ValueError` on invalid JSON."""
    return json.loads(read_bytes(spark, path)) if exists(spark, path) else None


def require_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file. Raises `MissingInputError` if it does not exist."""
    document = read_json(spark, path)
    if document is None:
        raise MissingInputError(f"There is no {path}.")
    return document


def move_folders(spark: SparkSession, source: str, target: str, depth: int) -> None:
    """Rename each partition directory `depth` levels below `source` to the same relative path under `target`."""
    file_system, pattern = _get_filesystem_and_path(spark, source + "/*=*" * depth)
    for status in file_system.globStatus(pattern) or ():
        folder = status.getPath()
        destination = _get_hadoop_class(spark, "Path")(
            "/".join([target, *folder.toString().split("/")[-depth:]])
        )
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(
            folder, destination
        ):
            raise JobError(
                f"{folder.toString()} could not be published as {destination.toString()}."
            )


def next_available_timestamp(
    spark: SparkSession, folder: str, name_patterns: Iterable[str]
) -> str:
    """Return the first timestamp from now with no name collision in `folder`; `{}` is its placeholder in patterns."""
    candidate, patterns = datetime.now(UTC), list(name_patterns)
    while any(
        exists(spark, f"{folder}/{pattern.format(format_file_timestamp(candidate))}")
        for pattern in patterns
    ):
        candidate += timedelta(seconds=1)
    return format_file_timestamp(candidate)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, which must be accessible to all executors.

    On a cluster, it must be set in `spark.checkpoint.dir`. Only local mode falls back to a temporary directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise JobError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="valuewatch-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
    )


class ManagedFolder:
    """A uniquely named directory created by this application. Only managed directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "") -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary directory under the shared directory, to be deleted when the application exits."""
    temp_dir = ManagedFolder(spark, shared_folder(spark), "scratch-")
    temp_dir.remove_at_exit()
    return temp_dir.path
