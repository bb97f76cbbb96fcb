"""Equi-joins that handle data skew by broadcasting small tables or salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuewatch.operators.execution import Materialized, measure

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
HOT_KEY_ROWS = 250_000
# A key is also hot if its join output exceeds this multiple of `HOT_KEY_ROWS`.
_PAIRS_PER_HOT_ROW = 40
# Caps the broadcast salt table. With more hot keys than this, hash partitioning alone distributes them evenly.
_MAX_HOT_KEYS = 100_000
# Target number of sampled rows for a key at the hot-key threshold.
_SAMPLED_ROWS = 1000
# Estimated size of a numeric key, including its broadcast hash table entry.
_KEY_BYTES = 32


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame | Materialized,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Inner- or left-join possibly skewed `rows` to `table`.

    The table is measured first and broadcast if small enough. Otherwise `salted_join` uses a shuffle hash join, which
    avoids sorting `rows`, if the table's size per shuffle partition fits the broadcast limit, or a sort-merge join.
    """
    materialized = table if isinstance(table, Materialized) else measure(table)
    if materialized.n_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(F.broadcast(materialized.rows), list(on), how)
    can_hash_join = materialized.n_bytes <= BROADCAST_LIMIT_BYTES * _shuffle_partitions(
        rows
    )
    return salted_join(
        rows,
        materialized.rows,
        on,
        how,
        spread_by,
        "shuffle_hash" if can_hash_join else "merge",
    )


def size_aware_join(
    rows: DataFrame, table: Materialized, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a materialized `table` on unskewed keys, such as IDs, broadcasting the table if it is small."""
    can_broadcast = table.n_bytes <= BROADCAST_LIMIT_BYTES
    return rows.join(
        F.broadcast(table.rows) if can_broadcast else table.rows, list(on), how
    )


def prefilter_by_keys(rows: DataFrame, table: Materialized, key: str) -> DataFrame:
    """Drop unmatched `rows` before an inner join's shuffle, if only the table's numeric keys fit in a broadcast."""
    if table.n_rows * _KEY_BYTES <= BROADCAST_LIMIT_BYTES < table.n_bytes:
        return rows.join(F.broadcast(table.rows.select(key)), key, "left_semi")
    return rows


def with_group_totals(
    rows: Materialized, keys: Sequence[str], **aggregates: Column
) -> Materialized:
    """Add group-level aggregates to every row. The keys must not be null.

    A window needs only one shuffle but processes each group in a single task, so it is used only when the row count
    is too low for any key to be hot. Otherwise the aggregates are computed separately and joined back.
    """
    if rows.n_rows <= HOT_KEY_ROWS:
        window = Window.partitionBy(*keys)
        return rows.widened(
            rows.rows.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        )
    totals_df = rows.rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return rows.widened(skew_aware_join(rows.rows, totals_df, keys))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    join_hint: str = "merge",
) -> DataFrame:
    """Inner- or left-join `rows` to `table`, salting hot keys to distribute them across tasks.

    Hot keys are detected from each side's sampled row counts and their product. Salts are derived from the source
    partition ID and any `spread_by` columns present on that side. Only rows that match a salted key are
    replicated. Sampling affects load balancing but never the result.
    """
    salt_counts = measure(
        _salts_per_hot_key(rows, table, F.xxhash64(*on), can_split_table=how == "inner")
    )
    if not salt_counts.n_rows:
        return rows.join(table.hint(join_hint), list(on), how)

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        # Unlike a random salt, this is stable across task retries, and the partition ID still spreads duplicate rows.
        row_hash = F.hash(F.lit(0), *(name for name in spread_by if name in df.columns))
        salt_seed = row_hash.cast("long") + F.spark_partition_id()
        salted_df = df.withColumn("key_hash", F.xxhash64(*on)).join(
            F.broadcast(salt_counts.rows), "key_hash", "left"
        )
        n_salts, n_other_salts = (
            F.coalesce(f"n_{name}_salts", F.lit(1)) for name in (side, other_side)
        )
        all_salts = F.explode(F.sequence(F.lit(0), n_other_salts - 1))
        salted_df = salted_df.select(
            *df.columns,
            F.pmod(salt_seed, n_salts).alias(f"{side}_salt"),
            f"n_{other_side}_salts",
        )
        return salted_df.withColumn(f"{other_side}_salt", all_salts).drop(
            f"n_{other_side}_salts"
        )

    join_keys = [*on, "left_salt", "right_salt"]
    joined_df = add_salts(rows, "left", "right").join(
        add_salts(table, "right", "left").hint(join_hint), join_keys, how
    )
    return joined_df.drop("left_salt", "right_salt")


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salts_per_hot_key(
    rows: DataFrame, table: DataFrame, key: Column, *, can_split_table: bool
) -> DataFrame:
    """Estimate the number of salt buckets per hot key and join side needed to limit each task's input and output rows.

    When both sides have enough rows they use equal bucket sizes, which minimizes replication.
    """
    fraction = min(_SAMPLED_ROWS / HOT_KEY_ROWS, 1.0)
    max_pairs = HOT_KEY_ROWS * _PAIRS_PER_HOT_ROW
    left_sample_df, right_sample_df = (
        df.sample(fraction, seed).select(
            key.alias("key_hash"), F.lit(seed == 0).alias("is_left")
        )
        for seed, df in enumerate((rows, table))
    )
    n_left = F.count_if("is_left") / fraction
    n_right = F.count_if(~F.col("is_left")) / fraction

    def count_salts(n_rows: Column, n_other: Column) -> Column:
        min_size = math.sqrt(max_pairs) if can_split_table else 1.0
        bucket_size = F.least(
            F.lit(HOT_KEY_ROWS),
            F.greatest(F.lit(min_size), max_pairs / F.greatest(n_other, F.lit(1))),
        )
        return F.least(
            F.greatest(F.ceil(n_rows / bucket_size), F.lit(1)),
            F.lit(4 * _shuffle_partitions(rows)),
        )

    n_right_salts = (
        count_salts(n_right, n_left) if can_split_table else F.lit(1).cast("long")
    )
    by_key = left_sample_df.union(right_sample_df).groupBy("key_hash")
    salts_df = by_key.agg(
        count_salts(n_left, n_right).alias("n_left_salts"),
        n_right_salts.alias("n_right_salts"),
    )
    n_tasks = F.col("n_left_salts") * F.col("n_right_salts")
    return (
        salts_df.where(n_tasks > 1)
        .orderBy(n_tasks.desc(), "key_hash")
        .limit(_MAX_HOT_KEYS)
    )
