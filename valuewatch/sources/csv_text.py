"""Parse CSV files with different headers from a DataFrame with one row per file.

Spark's CSV reader applies one header to every file in a scan. This module resolves headers per file, so a single
scan can read any mix of schemas without a shuffle or a separate schema discovery pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.functions.labels import empty_as_null

# The quantifiers are possessive so that a very long cell cannot overflow the regex engine's stack.
_QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_BODY_PATTERN}"?+)?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def unquote(cell: Column) -> Column:
    """Remove a cell's enclosing quotes and unescape doubled quotes."""
    body, suffix = (
        F.regexp_extract(cell, rf'^"({_QUOTED_BODY_PATTERN})"?([^,]*)', group)
        for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), suffix)
    ).otherwise(cell)


def split_cells(record: Column) -> Column:
    """Split a CSV record into an array of unquoted cells."""
    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_cells, unquote)).otherwise(
        F.split(record, ",")
    )


def cell_at(cells: Column, position: Column) -> Column:
    """Return the cell at a 1-based position, or null if it is empty or missing."""
    return empty_as_null(F.get(cells, position - 1))


def header_position(candidates: Sequence[str] | Column) -> Column:
    """Return the 1-based position of the first candidate present in the header, or null if none match.

    Duplicate column names resolve to the leftmost occurrence.
    """
    candidate_names = (
        candidates if isinstance(candidates, Column) else F.lit(list(candidates))
    )
    matched_name = F.get(F.array_intersect(candidate_names, "header"), 0)
    return F.array_position("header", matched_name).cast("int")


def split_header_and_records(files_df: DataFrame) -> DataFrame:
    """Replace `file_text` with `header` (trimmed column names) and `records` (non-empty data records)."""
    lines = F.regexp_extract_all(
        F.ltrim("file_text", F.lit("\ufeff")), F.lit(_RECORD_PATTERN), 0
    )
    header = split_cells(F.coalesce(F.get("lines", 0), F.lit("")))
    return (
        files_df.withColumn("lines", lines)
        .withColumn("header", F.transform(header, lambda name: F.trim(name)))
        .withColumn("records", F.slice("lines", 2, F.size("lines")))
        .drop("file_text", "lines")
    )


def explode_records(files_df: DataFrame) -> DataFrame:
    """Explode the output of `split_header_and_records` into one row per record.

    Adds a 1-based `record_no` and a `cells` array. A file with no records yields one row with both set to null.
    """
    # A non-outer explode would add a size filter that parses every file a second time.
    records_df = files_df.select(
        "*", F.posexplode_outer("records").alias("record_no", "cells")
    ).drop("records")
    return records_df.withColumns(
        {"record_no": F.col("record_no") + 1, "cells": split_cells(F.col("cells"))}
    )


def read_records(files_df: DataFrame, positions: Mapping[str, Column]) -> DataFrame:
    """Extract one row of string columns per record from the output of `split_header_and_records`.

    `positions` maps each output column name to its `header_position`.
    """
    records_df = explode_records(
        files_df.withColumns(dict(positions)).drop("header")
    ).where("record_no IS NOT NULL")
    return records_df.withColumns(
        {name: cell_at(F.col("cells"), F.col(name)) for name in positions}
    ).drop("cells")
