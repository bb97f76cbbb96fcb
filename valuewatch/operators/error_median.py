"""Exact median absolute error, without enumerating the pairs of skewed listings (see `operators.accuracy`).

The sales within a given distance of a prediction form a contiguous range of its listing's sorted prices, so they can
be counted with running sums. Each middle rank of a group has a *bracket*, an interval containing the error at that
rank. These counts iteratively narrow the bracket until it holds few enough pairs to enumerate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuewatch.operators.accuracy import (
    MaterializedSales,
    weighted_pairs,
    matchable_predictions,
    with_errors,
)
from valuewatch.operators.execution import Materialized, checkpoint, stage
from valuewatch.operators.joins import skew_aware_join
from valuewatch.operators.quantiles import describe
from valuewatch.operators.ranking import with_running_sums

LISTED_PER_PREDICTION = 100
BRACKET_PARTS = 16

# Minimum bracket width relative to its upper bound. Floating-point rounding prevents splitting a narrower one.
_NARROWEST_SHARE = 1e-12
_LARGEST_ERROR = 1.7e308


def median_errors(
    predictions: DataFrame, sales: MaterializedSales, keys: Sequence[str]
) -> DataFrame:
    """Compute `median_error` for each group of predictions with a pair, averaging the middle two for an even count.

    The keys must not be null.
    """
    if not sales.crowded.n_rows:
        pairs = weighted_pairs(predictions, sales.counted)
        return describe(
            pairs, keys, "abs_error", {"median_error": 0.5}, weight="copies"
        ).select(*keys, "median_error")
    search = _MedianSearch.of(predictions, sales, keys)
    brackets = search.narrowed(search.first_brackets())
    while brackets.metrics["n_open"]:
        brackets = search.narrowed(brackets)
    return (
        search.errors_at_ranks(brackets)
        .groupBy(*keys)
        .agg(F.avg("abs_error").alias("median_error"))
    )


@dataclass(frozen=True)
class _MedianSearch:
    """Median search over the pairs of unskewed listings and the prediction counts and indexed prices of skewed ones."""

    keys: list[str]
    ordinary: DataFrame
    predictions: DataFrame
    prices: Materialized

    @classmethod
    def of(
        cls, predictions: DataFrame, sales: MaterializedSales, keys: Sequence[str]
    ) -> _MedianSearch:
        flagged_sales = skew_aware_join(
            sales.counted.rows, sales.crowded, ["external_id"], "left"
        )
        unskewed_sales = sales.counted.narrowed(
            lambda _: flagged_sales.where("is_crowded IS NULL").drop("is_crowded")
        )
        skewed_predictions = skew_aware_join(
            matchable_predictions(predictions), sales.crowded, ["external_id"]
        )
        indexed_prices = with_running_sums(
            flagged_sales.where("is_crowded"),
            ["external_id"],
            ["sale_price_yen"],
            place=F.lit(1),
        )
        return cls(
            list(keys),
            weighted_pairs(predictions, unskewed_sales).select(
                *keys, "abs_error", "copies"
            ),
            checkpoint(
                skewed_predictions.groupBy(
                    *keys, "external_id", "prediction_yen"
                ).count()
            ),
            stage(
                indexed_prices.selectExpr(
                    "external_id", "sale_price_yen", "copies", "place_before AS place"
                )
            ),
        )

    def first_brackets(self) -> Materialized:
        """Return one row per group and middle `rank`, with an initial bracket [`low`, `high`) covering all its errors."""
        listing_aggs = F.sum("copies").alias("copies"), F.max(
            F.abs("sale_price_yen")
        ).alias("dearest")
        listings = skew_aware_join(
            self.predictions,
            self.prices.rows.groupBy("external_id").agg(*listing_aggs),
            ["external_id"],
        )
        error_bounds = listings.select(
            *self.keys,
            F.expr("abs(prediction_yen) + dearest"),
            F.expr("count * copies"),
        )
        high = F.least(2 * F.max("abs_error") + 1, F.lit(_LARGEST_ERROR)).alias("high")
        groups = (
            self.ordinary.union(error_bounds)
            .groupBy(*self.keys)
            .agg(F.sum("copies").alias("n"), high)
        )
        rank = F.expr("explode(array_distinct(array((n - 1) div 2, n div 2))) AS rank")
        return stage(groups.select(*self.keys, rank, F.lit(0.0).alias("low"), "high"))

    def narrowed(self, brackets: Materialized) -> Materialized:
        """Narrow each bracket to the subinterval that contains its rank, and add the rank's `offset` within it."""
        low, high = F.col("low"), F.col("high")
        lower_bounds = (
            F.least(low + (high - low) * (i / BRACKET_PARTS), high)
            for i in range(BRACKET_PARTS)
        )
        split_points = stage(
            brackets.rows.withColumn(
                "cut", F.explode(F.array_distinct(F.array(*lower_bounds, high)))
            )
        )
        split_keys = [*self.keys, "rank", "cut"]
        skewed_counts = self._run_ends(split_points).select(
            *split_keys,
            F.expr("side * copies_before * count AS n_below"),
            F.expr("side * place_before AS n_listed"),
            F.expr("int(side > 0) AS n_asked"),
        )
        unskewed_counts = skew_aware_join(self.ordinary, split_points, self.keys)
        unskewed_counts = unskewed_counts.select(
            *split_keys, F.expr("if(abs_error < cut, copies, 0)"), F.lit(0), F.lit(0)
        )
        sums = (F.sum(name).alias(name) for name in ("n_below", "n_listed", "n_asked"))
        split_counts = (
            skewed_counts.union(unskewed_counts).groupBy(*split_keys).agg(*sums)
        )
        subintervals = split_counts.groupBy(*self.keys, "rank").agg(
            F.expr("max(cut) FILTER (WHERE n_below <= rank) AS low"),
            F.expr("min(cut) FILTER (WHERE n_below > rank) AS high"),
            F.expr("rank - max(n_below) FILTER (WHERE n_below <= rank) AS offset"),
            F.expr(
                "min(if(n_below > rank, n_listed, NULL)) - max(if(n_below <= rank, n_listed, NULL)) AS n_inside"
            ),
            F.max("n_asked").alias("n_asked"),
        )
        exceeds_pair_limit = F.col("n_inside") > LISTED_PER_PREDICTION * F.col(
            "n_asked"
        )
        needs_narrowing = exceeds_pair_limit & (
            high - low > _NARROWEST_SHARE * F.greatest(high, F.lit(1.0))
        )
        next_brackets = subintervals.select(
            *self.keys,
            "rank",
            "low",
            "high",
            "offset",
            needs_narrowing.alias("is_open"),
        )
        return stage(next_brackets, n_open=F.count_if("is_open"))

    def errors_at_ranks(self, brackets: Materialized) -> DataFrame:
        """Enumerate the pairs within each bracket and return the error at its rank."""
        bracket_keys = [*self.keys, "rank", "offset"]
        boundaries = self._run_ends(
            stage(brackets.rows.withColumn("cut", F.explode(F.array("low", "high"))))
        )
        index_ranges = boundaries.groupBy(
            *bracket_keys, "external_id", "prediction_yen", "count", "side"
        ).agg(
            F.min("place_before").alias("first_place"),
            (F.max("place_before") - 1).alias("last_place"),
        )
        index_ranges = index_ranges.where("first_place <= last_place")
        price_indices = index_ranges.withColumn(
            "place", F.explode(F.sequence("first_place", "last_place"))
        )
        skewed_pairs = with_errors(
            skew_aware_join(price_indices, self.prices, ["external_id", "place"])
        )
        skewed_pairs = skewed_pairs.select(
            *bracket_keys, "abs_error", F.expr("copies * count AS copies")
        )
        unskewed_pairs = skew_aware_join(self.ordinary, brackets, self.keys).where(
            "abs_error >= low AND abs_error < high"
        )
        pairs_by_error = skewed_pairs.union(
            unskewed_pairs.select(skewed_pairs.columns)
        ).groupBy(*bracket_keys, "abs_error")
        ranked = with_running_sums(
            pairs_by_error.agg(F.sum("copies").alias("n")),
            bracket_keys,
            ["abs_error"],
            n=F.col("n"),
        )
        return ranked.where("n_before <= offset AND offset < n_before + n")

    def _run_ends(self, split_points: Materialized) -> DataFrame:
        """Count the prices (`place_before`) and sales (`copies_before`) below each prediction plus or minus `cut`."""
        boundaries = skew_aware_join(
            self.predictions, split_points, self.keys
        ).withColumn("side", F.explode(F.lit([-1, 1])))
        boundaries = boundaries.withColumn(
            "sale_price_yen", F.expr("prediction_yen + side * cut")
        ).drop("low", "high")
        combined = self.prices.rows.unionByName(boundaries, allowMissingColumns=True)
        terms = {
            "place": F.col("place").isNotNull().cast("long"),
            "copies": F.col("copies"),
        }
        # Boundary rows have null `copies`, so they sort before sales at the same price.
        return with_running_sums(
            combined, ["external_id"], ["sale_price_yen", "copies"], **terms
        ).where("copies IS NULL")
