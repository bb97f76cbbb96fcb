"""Table writers shared across jobs."""

from __future__ import annotations

import math
import secrets

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from valuewatch.sources import storage

ROWS_PER_FILE = 1_000_000
MIN_WRITERS = 8
BROADCAST_KEYS = 1_000_000
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": ROWS_PER_FILE,
}


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a UTF-8 CSV writer that includes a header and preserves cell values, including whitespace."""
    return rows.write.format("csv").options(**_CSV_OPTIONS)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(writer: DataFrameWriter, path: str, *columns: str) -> None:
    """Write with dynamic partition overwrite, replacing only the partitions that receive rows."""
    writer.partitionBy(*columns).option("partitionOverwriteMode", "dynamic").save(
        path, mode="overwrite"
    )


def write_batch(
    rows: DataFrame, path: str, batch_id: int, *partition_cols: str
) -> None:
    """Idempotently append a micro-batch to a Parquet table as immutable files in its own `batch_id` partitions.

    The batch is staged, recorded in a commit marker, and only then moved into place. A replay moves the remaining
    staged files instead of writing new ones, which a downstream streaming reader would treat as new rows.
    """
    spark = rows.sparkSession
    marker_path = f"{path}/_batch.json"
    staging_root = f"{path}/_drafts"
    last_commit = storage.read_json(spark, marker_path)
    staging_dir = None
    if last_commit is None or last_commit["batch_id"] != batch_id:
        staging_dir = storage.ManagedFolder(spark, staging_root)
        batch_df = rows.withColumn("batch_id", F.lit(batch_id))
        batch_df.write.parquet(
            staging_dir.path, mode="append", partitionBy=[*partition_cols, "batch_id"]
        )
        last_commit = {"batch_id": batch_id, "draft": staging_dir.name}
        storage.write_json(spark, marker_path, last_commit)
    storage.move_folders(
        spark, f"{staging_root}/{last_commit['draft']}", path, len(partition_cols) + 1
    )
    if staging_dir:
        staging_dir.remove()


def repartition_for_write(
    rows: DataFrame, n_rows: int, partition_col: str, *secondary_cols: str
) -> DataFrame:
    """Repartition about `n_rows` rows to balance write tasks and produce few files per table partition.

    Range partitioning colocates each partition's rows, and `secondary_cols` let a skewed partition span many tasks.
    """
    return rows.repartitionByRange(
        max(MIN_WRITERS, math.ceil(n_rows / ROWS_PER_FILE)),
        partition_col,
        *secondary_cols,
    )


def append_unseen(
    rows: DataFrame,
    n_rows: int,
    path: str,
    partition_col: str,
    *secondary_cols: str,
    key: str,
) -> None:
    """Append only the rows missing from a partitioned table, so that replays are idempotent.

    Rows are matched on the integer `key`, the only stored column that is read. Rows sharing a key must be exact
    duplicates and are reconciled by count. Only the affected partitions are scanned, so `partition_col` must be a
    low-cardinality column, such as a date. The output is distributed with `repartition_for_write`.
    """
    spark = rows.sparkSession
    if storage.list_names(spark, path):
        affected_partitions = [
            row[0] for row in rows.select(partition_col).distinct().collect()
        ]
        existing_df = (
            spark.read.schema(rows.schema)
            .parquet(path)
            .where(F.col(partition_col).isin(affected_partitions))
        )
        rows = _exclude_existing_keys(rows, n_rows, existing_df, key)
    # Use a separate attempt folder per write so the commit does not publish orphaned files from a crashed write.
    writer = repartition_for_write(rows, n_rows, partition_col, *secondary_cols).write
    writer = writer.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )
    writer.parquet(path, mode="append", partitionBy=partition_col)


def _exclude_existing_keys(
    rows: DataFrame, n_rows: int, existing_df: DataFrame, key: str
) -> DataFrame:
    """Drop one incoming row for each existing row with the same key.

    For small batches, a broadcast semi join prefilters the existing keys to avoid shuffling unrelated ones.
    """
    existing_keys_df = existing_df.select(key)
    if n_rows <= BROADCAST_KEYS:
        existing_keys_df = existing_keys_df.join(
            F.broadcast(rows.select(key)), key, "left_semi"
        )
    incoming_counts_df = rows.groupBy(*rows.columns).agg(
        F.count("*").alias("n_arrived")
    )
    counts_df = incoming_counts_df.join(
        existing_keys_df.groupBy(key).agg(F.count("*").alias("n_stored")), key, "left"
    )
    n_new = F.col("n_arrived") - F.zeroifnull("n_stored")
    return (
        counts_df.where(n_new > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), n_new)))
        .select(rows.columns)
    )
