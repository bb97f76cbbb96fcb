"""Distribute this library's code to the Python workers on the executors."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import SparkSession

from valuewatch.sources import storage

_PACKAGE = "valuewatch"
_shipped_to: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = Lock()


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and ship it to the executors once per application, so they don't need it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        path = f"{storage.create_temp_folder(spark)}/{_PACKAGE}-code.zip"
        storage.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)
