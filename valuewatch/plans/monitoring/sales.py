"""Maintain the closed sales used as ground truth for predictions, and derive training data from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.operators import outcomes
from valuewatch.operators.execution import checkpoint, run_together
from valuewatch.sources import sinks, storage
from valuewatch.sources.folders import read_deliveries
from valuewatch.sources.prediction_log import read_log
from valuewatch.sources.tables import read_table
from valuewatch.sources.versioned import (
    VersionedTable,
    partition_by_month,
    read_merged_table,
)


def upsert_actuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries_dir: str | None = None,
) -> DataFrame:
    """Upsert deliveries of closed sales, including corrections, into `current_sales`, keeping one row per listing.

    Reads the CSV files in `deliveries_dir` if given, otherwise the data folder's `actuals`. Rows without an id
    or a finite price are quarantined in `rejected_sales.parquet`. The merge is idempotent and independent of
    delivery order, so an interrupted run can be retried safely.
    """
    deliveries = (
        read_deliveries(spark, deliveries_dir)
        if deliveries_dir
        else read_table(spark, data_dir, "actuals")
    )
    return merge_deliveries(
        deliveries, storage.resolve_output_folder(spark, output_dir, "upsert_actuals")
    )


def merge_deliveries(deliveries: DataFrame, folder: str) -> DataFrame:
    """Merge rows of `actuals` into the folder's `current_sales` and return the updated table."""
    spark = deliveries.sparkSession
    table = VersionedTable(
        spark, f"{folder}/current_sales", partition_by_month(F.col("delivered_on"))
    )
    sales = outcomes.current_sales(deliveries)
    rejected_df = deliveries.withColumn("reason", outcomes.rejection_reason()).where(
        "reason IS NOT NULL"
    )
    quarantine_writer = rejected_df.hint("rebalance", "delivered_on").write.format(
        "parquet"
    )
    run_together(
        spark,
        lambda: table.merge(sales, _merge_sales, keys=sales.select("external_id")),
        lambda: sinks.overwrite_partitions(
            quarantine_writer, f"{folder}/rejected_sales.parquet", "delivered_on"
        ),
    )
    return table.read()


def _merge_sales(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return outcomes.deduplicate_sales(stored.unionByName(arrived))


def feed_back_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join closed sales to the features of their latest prior prediction and merge them into `outcome_training_rows`.

    A listing's stored rows are replaced whenever it appears in the actuals, even if its corrected sale yields no row.
    Other listings are unchanged; reruns are idempotent. `current_sales` in an earlier data folder overrides `actuals`.
    """
    folder = storage.resolve_output_folder(spark, output_dir, "feed_back_outcomes")
    return merge_outcomes(
        read_log(spark, data_dir).rows, _read_current_sales(spark, data_dir), folder
    )


def _read_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = read_merged_table(spark, data_dir, "current_sales", "actuals")
    return (
        outcomes.current_sales(read_table(spark, data_dir, "actuals"))
        if merged is None
        else merged
    )


def load_outcome_training_rows(spark: SparkSession, folders: str) -> DataFrame:
    """Load `outcome_training_rows` if it precedes `actuals` in the data folder search order; otherwise recompute it."""
    merged = read_merged_table(spark, folders, "outcome_training_rows", "actuals")
    if merged is not None:
        return merged
    return outcomes.labelled_outcomes(
        read_log(spark, folders).rows, _read_current_sales(spark, folders)
    )


def merge_outcomes(predictions: DataFrame, sales: DataFrame, folder: str) -> DataFrame:
    """Merge training rows for the given current sales into `outcome_training_rows` and return the updated table."""
    sales = checkpoint(sales)
    training_df = outcomes.labelled_outcomes(predictions, sales)
    table = VersionedTable(
        sales.sparkSession,
        f"{folder}/outcome_training_rows",
        partition_by_month(F.col("transaction_date")),
    )
    merge_keys = sales.select("external_id")
    table.merge(
        training_df,
        lambda stored, new: stored.join(merge_keys, "external_id", "anti").unionByName(
            new
        ),
        keys=merge_keys,
    )
    return table.read()
