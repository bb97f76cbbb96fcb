"""Equal-width histograms over each column's value range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.functions.histograms import bin_edges, bin_number, edges_literal
from valuewatch.sources.tables import literal_table

CHART_BINS = 30


def column_ranges(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, list[float | None]]:
    """Return the minimum and maximum of each column in a single scan."""
    range_exprs = [
        f"array(double(min({name})), double(max({name}))) AS {name}" for name in columns
    ]
    return rows.selectExpr(*range_exprs).first().asDict() if range_exprs else {}


def histograms(
    rows: DataFrame, columns: Sequence[str], *metrics: Column, n_bins: int = CHART_BINS
) -> DataFrame:
    """Return one row per column and bin with `column_name`, a 1-based `bin`, its edges and the `metrics` aggregates.

    Empty bins are included with null metrics. A column with no non-null values has no bins. `rows` is scanned twice.
    """
    ranges = column_ranges(rows, columns)
    edges = {name: bin_edges(low, high, n_bins) for name, (low, high) in ranges.items()}
    all_bins = [
        (name, bin_index, *edges[name][bin_index - 1 : bin_index + 1])
        for name, (low, _) in ranges.items()
        if low is not None
        for bin_index in range(1, n_bins + 1)
    ]

    def assign_bin(name: str) -> Column:
        bin_index = bin_number(F.col(name), edges_literal(edges[name]))
        return F.struct(F.lit(name).alias("column_name"), bin_index.alias("bin"))

    agg_df = (
        rows.select("*", F.inline(F.array(*map(assign_bin, columns))))
        .groupBy("column_name", "bin")
        .agg(*metrics)
    )
    schema = "column_name string, bin int, lower_edge double, upper_edge double"
    return literal_table(rows.sparkSession, all_bins, schema).join(
        agg_df, ["column_name", "bin"], "left"
    )
