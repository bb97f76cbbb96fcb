"""Helpers for building small test corpora. All texts, addresses and labels here are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import functions as F

from valuewatch.sources.tables import literal_table

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "key",
    "start",
    "end",
    "count",
    "spans",
    "row",
    "n_tokens",
    "rate",
    "term",
    "a.b",
    "`q`",
)


def words(seed, count, vocabulary=50_000, stem="w"):
    rng = random.Random(seed)
    return [f"{stem}{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(seed, count, **kwargs):
    return " ".join(words(seed, count, **kwargs))


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words with tokens unique to the seed and position."""
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def make_dataframe(spark, rows, schema="doc_id long, text string", n_partitions=3):
    """Build a DataFrame from rows or an id-to-text mapping, with extra columns to expose column name collisions."""
    df = literal_table(
        spark, rows.items() if isinstance(rows, dict) else rows, schema
    ).repartition(n_partitions)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def with_duplicate_and_null_rows(texts):
    """Convert an id-to-text mapping to rows, adding duplicate-id and null-id rows that must not affect results."""
    longest_id, longest_text = max(texts.items(), key=lambda row: len(row[1] or ""))
    return [
        *texts.items(),
        (longest_id, longest_text),
        (longest_id, "short"),
        (longest_id, None),
        (None, longest_text),
    ]


def collect_by_id(df, *columns):
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    if not columns:
        return {row["doc_id"]: row for row in rows}
    return {
        row["doc_id"]: (
            row[columns[0]] if len(columns) == 1 else tuple(map(row.get, columns))
        )
        for row in rows
    }


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def load_texts(data_dir):
    return dict(
        zip(
            *run_sql(data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id")
            .to_pydict()
            .values()
        )
    )
