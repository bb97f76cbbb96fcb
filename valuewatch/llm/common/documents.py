"""Helpers for reading corpus tables and deduplicating documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuewatch.errors import MissingInputError
from valuewatch.operators.execution import stage
from valuewatch.operators.joins import size_aware_join
from valuewatch.sources.tables import find_input_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `labels`, `benchmark` or `pages`. Raises `MissingInputError` if not found."""
    path = find_input_path(spark, data_dir, f"{name}.parquet")
    if path is None:
        raise MissingInputError(f"There is no table {name} in {data_dir}.")
    return spark.read.parquet(path)


def qualified_columns(df: DataFrame) -> list[Column]:
    """Return column references bound to `df`, avoiding ambiguity with other columns of the same name."""
    return [df["`" + name.replace("`", "``") + "`"] for name in df.columns]


def deduplicate_by_doc_id(docs_df: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, keeping all columns.

    Rows with a null `doc_id` are dropped because results could not reference them. For duplicate ids, the row with the
    longest text is kept, with ties going to the lexicographically greatest text. Ids are counted first, so the text is
    only shuffled if there are duplicates.
    """
    valid_df = docs_df.where(F.col("doc_id").isNotNull())
    if not valid_df.groupBy("doc_id").count().where("count > 1").count():
        return valid_df
    best_row = F.max_by(
        F.struct(*qualified_columns(valid_df)), F.struct(F.length("text"), "text")
    )
    return valid_df.groupBy("doc_id").agg(best_row.alias("row")).select("row.*")


def text_or_empty() -> Column:
    """Cast the `text` column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_document_texts(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text_or_empty`, then deduplicate with `deduplicate_by_doc_id`."""
    return deduplicate_by_doc_id(
        docs_df.select(
            F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
    )


def select_document_bytes(docs_df: DataFrame) -> DataFrame:
    """Return the result of `select_document_texts` with `text` encoded as UTF-8 bytes."""
    return select_document_texts(docs_df).withColumn(
        "text", F.col("text").cast("binary")
    )


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Deduplicate documents by `doc_id` and anti-join against `rejected_df`, preserving column order."""
    filtered_df = size_aware_join(
        deduplicate_by_doc_id(docs_df),
        stage(rejected_df.select("doc_id")),
        ["doc_id"],
        "left_anti",
    )
    columns_by_name = dict(zip(filtered_df.columns, qualified_columns(filtered_df)))
    return filtered_df.select(*(columns_by_name[name] for name in docs_df.columns))
