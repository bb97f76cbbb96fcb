"""Ingest raw JSON Lines server logs into a typed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.errors import MissingInputError
from valuewatch.operators.execution import (
    measure,
    run_together,
    repartition_for_compute,
)
from valuewatch.sources import sinks, storage
from valuewatch.sources.prediction_log import BAD_TIME, BLANK, MALFORMED, parse_lines
from valuewatch.sources.tables import read_table

logger = logging.getLogger(__name__)

FLAT_LOG_TABLE = "flat_log.parquet"
QUARANTINE_TABLE = "quarantined_lines.parquet"


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines with `parse_lines`, keeping the raw text only for quarantined lines.

    `line_key` is the deduplication key: the collector's `line_id` if present, otherwise a hash of the file name and
    line text.
    """
    keyed_df = repartition_for_compute(lines).withColumn(
        "line_key", F.coalesce("line_id", F.xxhash64("log_file", "line_text"))
    )
    return parse_lines(keyed_df).withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def select_valid_lines(classified_df: DataFrame) -> DataFrame:
    """Select the valid rows of `classify_log_lines` output for the flat log table."""
    return classified_df.where("reason IS NULL").drop("log_file", "line_text", "reason")


def select_quarantined_lines(classified_df: DataFrame) -> DataFrame:
    """Select the rejected rows of `classify_log_lines` output for the quarantine table."""
    return classified_df.where("reason IS NOT NULL").select(
        "line_id", "line_key", "log_file", "line_text", "reason"
    )


def ingest_prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the raw log of both server versions into the table `flat_log.parquet`, stored by date.

    Blank, malformed and undated lines go to `quarantined_lines.parquet` with their reason. Both tables only
    receive the lines that they lack, so the job can be rerun on the same files, on grown ones or on new ones.
    Raises `MissingInputError` if the log is absent or holds no record.
    """
    lines = measure(
        classify_log_lines(read_table(spark, data_dir, "log_lines")),
        n_usable=F.count("ts_utc"),
        n_undated=F.count_if(F.col("reason") == BAD_TIME),
    )
    n_valid = lines.metrics["n_usable"]
    if not n_valid and not lines.metrics["n_undated"]:
        raise MissingInputError("The prediction log holds no record.")
    logger.info("Ingested %d of %d log lines.", n_valid, lines.n_rows)
    output_path = storage.resolve_output_folder(
        spark, output_dir, "ingest_prediction_log"
    )
    valid_df = select_valid_lines(lines.rows)
    quarantined_df = select_quarantined_lines(lines.rows)

    def append_new_rows(
        df: DataFrame, n_rows: int, table: str, *sort_cols: str
    ) -> None:
        sinks.append_unseen(
            df, n_rows, f"{output_path}/{table}", *sort_cols, "line_key", key="line_key"
        )

    run_together(
        spark,
        lambda: append_new_rows(
            valid_df, n_valid, FLAT_LOG_TABLE, "event_date", "ts_utc"
        ),
        lambda: append_new_rows(
            quarantined_df,
            lines.n_rows - n_valid,
            QUARANTINE_TABLE,
            "reason",
            "log_file",
        ),
    )
    return valid_df.drop("line_key", "has_request", "event_date")


def log_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw log lines per file by parse result: blank, malformed, invalid timestamp or valid."""
    is_valid = F.col("reason").isNull()
    return (
        parse_lines(repartition_for_compute(read_table(spark, data_dir, "log_lines")))
        .groupBy("log_file")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
                for reason in (BLANK, MALFORMED, BAD_TIME)
            ),
            F.count_if(is_valid).alias("n_usable"),
            F.count_if(is_valid & ~F.col("has_request")).alias("n_without_request"),
        )
    )
