"""Readers for CSV files with per-file headers, stored either as rows of a table or in a folder.

Both share one interface: call `headers`, add any file-level columns, and pass the result to `records`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.errors import MissingInputError
from valuewatch.operators.execution import measure, repartition_for_compute, stage
from valuewatch.operators.joins import skew_aware_join
from valuewatch.sources import storage
from valuewatch.sources.csv_text import (
    cell_at,
    explode_records,
    split_cells,
    split_header_and_records,
    unquote,
)
from valuewatch.sources.tables import find_input_path, read_table

FIRST_WIDTH = 96
# A record with a value in any of this many trailing columns of the read schema may have been truncated.
_SPARE_COLUMNS = 32


class CsvFiles(ABC):
    """A collection of CSV files."""

    @abstractmethod
    def named(self, condition: Column) -> CsvFiles:
        """Filter the files by a condition on `file_name`."""

    @abstractmethod
    def names(self) -> DataFrame:
        """List the `file_name` of each file without reading its contents."""

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return one row per file with `file_name` and `header`, its trimmed column names."""

    @abstractmethod
    def with_any(
        self, headers: DataFrame, name: str, test: Callable[[Column], Column]
    ) -> DataFrame:
        """Add a boolean column `name` to `headers`: whether the cells of any record in the file satisfy `test`."""

    @abstractmethod
    def cells(self, headers: DataFrame) -> DataFrame:
        """Expand `headers` to one row per record, with its 1-based `record_no` and its `cells`.

        A file without records keeps one row in which both are null.
        """

    def records(self, headers: DataFrame, positions: Mapping[str, Column]) -> DataFrame:
        """Like `cells`, but with one string column per entry of `positions`, which maps names to a `header_position`.

        Positions are resolved once per file, so an empty cell never falls back to another column.
        """
        record_cells = self.cells(headers.withColumns(dict(positions)).drop("header"))
        return record_cells.withColumns(
            {name: cell_at(F.col("cells"), F.col(name)) for name in positions}
        ).drop("cells")


@dataclass(frozen=True)
class CsvTexts(CsvFiles):
    """CSV files stored as rows of `file_name` and `file_text`. Parsing is partition-local and needs no shuffle."""

    files: DataFrame

    def named(self, condition: Column) -> CsvTexts:
        return CsvTexts(self.files.where(condition))

    def names(self) -> DataFrame:
        return self.files.select("file_name")

    def headers(self) -> DataFrame:
        return split_header_and_records(repartition_for_compute(self.files))

    def with_any(
        self, headers: DataFrame, name: str, test: Callable[[Column], Column]
    ) -> DataFrame:
        return headers.withColumn(
            name, F.exists("records", lambda record: test(split_cells(record)))
        )

    def cells(self, headers: DataFrame) -> DataFrame:
        return explode_records(headers)


@dataclass(frozen=True)
class CsvFolder(CsvFiles):
    """CSV files under a folder, identified by relative path. They may be of any size and number.

    Spark's CSV reader scans them once into a staged table of cells, treating headers as data. Each file's header is
    then joined to its records, so no list of files or schemas is ever collected. The reader skips files without a
    header, and in files with CRLF line endings it also converts a CRLF inside a quoted cell to LF.
    """

    spark: SparkSession
    folder: str
    conditions: tuple[Column, ...] = ()

    def __post_init__(self) -> None:
        if not storage.exists(self.spark, self.folder):
            raise MissingInputError(f"There is no folder {self.folder}.")

    def named(self, condition: Column) -> CsvFolder:
        return replace(self, conditions=(*self.conditions, condition))

    def names(self) -> DataFrame:
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.folder)
        )
        return self._chosen(listing).select("file_name")

    def headers(self) -> DataFrame:
        return self._headers

    def with_any(
        self, headers: DataFrame, name: str, test: Callable[[Column], Column]
    ) -> DataFrame:
        matching_files = (
            self.cells(headers)
            .where(test(F.col("cells")))
            .select("file_name", F.lit(True).alias(name))
        )
        return headers.join(
            measure(matching_files.distinct()).rows, "file_name", "left"
        ).fillna(False, [name])

    def cells(self, headers: DataFrame) -> DataFrame:
        record_no = F.nullif(F.col("line") - F.col("first_line"), F.lit(0))
        lines = skew_aware_join(self._lines, headers, ["file_name"]).withColumn(
            "record_no", record_no
        )
        records = lines.where("record_no IS NOT NULL OR NOT has_records").drop(
            "line", "first_line", "has_records"
        )
        return records.withColumn(
            "cells", F.when(F.col("record_no").isNotNull(), F.col("cells"))
        )

    def _chosen(self, scan: DataFrame) -> DataFrame:
        def strip_scheme_and_authority(path: Column) -> Column:
            return F.regexp_replace(path, "^[^/]*(//[^/]*)?", "")

        path = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        folder = strip_scheme_and_authority(
            F.lit(storage.qualify_path(self.spark, self.folder).rstrip("/"))
        )
        filtered = scan.withColumn(
            "file_name",
            F.substr(strip_scheme_and_authority(path), F.length(folder) + 2),
        )
        for condition in self.conditions:
            filtered = filtered.where(condition)
        return filtered

    @cached_property
    def _lines(self) -> DataFrame:
        """Rows of `file_name`, `cells` and `line`. One task reads each file, so its line numbers are consecutive."""
        n_columns = FIRST_WIDTH
        while True:
            cell_columns = [f"cell_{number}" for number in range(1, n_columns + 1)]
            reader = self.spark.read.schema(
                ", ".join(f"{name} string" for name in [*cell_columns, "unread"])
            )
            scan = self._chosen(
                reader.csv(
                    self.folder, multiLine=True, escape='"', recursiveFileLookup=True
                )
            )
            last_non_null_cases = " ".join(
                f"WHEN cell_{number} IS NOT NULL THEN {number}"
                for number in range(n_columns, 1, -1)
            )
            cells = F.slice(
                F.array(*cell_columns),
                1,
                F.expr(f"CASE {last_non_null_cases} ELSE 1 END"),
            ).alias("cells")
            lines = scan.select(
                "file_name", F.monotonically_increasing_id().alias("line"), cells
            )
            staged = stage(lines, widest=F.zeroifnull(F.max(F.size("cells"))))
            if staged.metrics["widest"] <= n_columns - _SPARE_COLUMNS:
                return staged.rows
            n_columns *= 2

    @cached_property
    def _headers(self) -> DataFrame:
        by_file = self._lines.groupBy("file_name")
        file_stats = by_file.agg(
            F.min("line").alias("line"), (F.count("*") > 1).alias("has_records")
        )
        # A byte order mark prevents the reader from recognizing that the first column name is quoted.
        header = F.transform(
            "cells", lambda name: F.trim(_strip_bom(F.coalesce(name, F.lit(""))))
        )
        first_lines = skew_aware_join(self._lines, file_stats, ["file_name", "line"])
        headers = first_lines.select(
            "file_name",
            header.alias("header"),
            F.col("line").alias("first_line"),
            "has_records",
        )
        return measure(headers).rows


def _strip_bom(name: Column) -> Column:
    return F.when(name.startswith("﻿"), unquote(F.substr(name, F.lit(2)))).otherwise(
        name
    )


def read_csv_files(spark: SparkSession, data_dir: str, name: str) -> CsvFiles:
    """Read CSV files from the table `name` in `data_dir`, falling back to the folder of that name.

    Raises `MissingInputError` if neither exists.
    """
    path = find_input_path(spark, data_dir, f"{name}.parquet", name)
    if path is None or path.endswith(".parquet"):
        return CsvTexts(read_table(spark, data_dir, name))
    return CsvFolder(spark, path)
