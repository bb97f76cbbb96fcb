"""Ranks, row numbers and running sums that avoid sorting an entire table or large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuewatch.operators.execution import checkpoint
from valuewatch.operators.joins import skew_aware_join


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Spark also applies the rank limit before the shuffle, so a group's task receives at most
    `n` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= n)


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """Add each expression's exclusive running sum (`<name>_before`) and total (`<name>_total`) within its group.

    Rows are range-partitioned and summed per partition. Only the partition subtotals are combined in a single task.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*keys, *order).withColumn(
            "range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "range"]
    group_window = Window.partitionBy(*keys)
    preceding_ranges = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_sums, row_sums = [], {}
    for name, expr in exprs.items():
        range_sums.append(
            F.sum(F.sum(expr)).over(preceding_ranges).alias(f"{name}_before")
        )
        range_sums.append(F.sum(F.sum(expr)).over(group_window).alias(f"{name}_total"))
        row_sums[f"{name}_before"] = F.zeroifnull(f"{name}_before") + F.zeroifnull(
            F.sum(expr).over(preceding_rows)
        )
    return (
        skew_aware_join(
            partitioned_df,
            partitioned_df.groupBy(*range_keys).agg(*range_sums),
            range_keys,
        )
        .withColumns(row_sums)
        .drop("range")
    )


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a global 0-based row number as column `name`, following the total ordering `order`."""
    return with_running_sums(rows, [], order, count=F.lit(1)).select(
        *rows.columns, F.col("count_before").alias(name)
    )
