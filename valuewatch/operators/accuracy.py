"""Prediction accuracy metrics against closed sales.

A *pair* is a prediction joined to a reported sale of the same listing, both with a finite price. The join is
many-to-many: a listing priced or reported several times yields every combination. `join_predictions_to_sales`
returns the individual pairs. `aggregate_pairs` yields the same `error_metrics` without enumerating the pairs of a
*skewed* listing (`is_crowded`), one with many distinct prices, such as a placeholder id shared by many clients and
reporters. `count_pairs_by_deadline` does the same for sales up to a deadline.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuewatch.functions.numbers import is_finite
from valuewatch.operators.execution import Materialized, checkpoint, measure
from valuewatch.operators.joins import skew_aware_join
from valuewatch.operators.ranking import with_running_sums

CROWDED_PRICES = 100

# Weighted aggregates over pairs. The weight `copies` is the number of sale reports that a row represents.
_ERROR_METRICS = {
    "n_matches": "coalesce(sum(copies), 0)",
    "mae": "sum(copies * abs_error) / sum(copies)",
    "rmse": "sqrt(sum(copies * squared_error) / sum(copies))",
    "bias": "sum(copies * error) / sum(copies)",
    "mape": "sum(copies * pct_error) / sum(CASE WHEN pct_error IS NOT NULL THEN copies END)",
}


def matchable_sales(actuals: DataFrame) -> DataFrame:
    """Return the reported sales that have a join key and a finite price, with their timestamp as `sold_at`."""
    is_matchable = F.col("external_id").isNotNull() & is_finite(F.col("sale_price_yen"))
    return actuals.where(is_matchable).withColumnsRenamed(
        {"ts_utc": "sold_at", "city_ward": "city_ward_actual"}
    )


def matchable_predictions(predictions: DataFrame) -> DataFrame:
    """Return the flattened log rows that have a join key and a predicted price."""
    return predictions.where("external_id IS NOT NULL AND prediction_yen IS NOT NULL")


def aggregate_sales(actuals: DataFrame, *columns: str) -> DataFrame:
    """Count `matchable_sales` by id, price and `columns`, so that duplicate reports do not fan out the join."""
    return (
        matchable_sales(actuals)
        .groupBy("external_id", "sale_price_yen", *columns)
        .agg(F.count("*").alias("copies"))
    )


def with_errors(pairs: DataFrame) -> DataFrame:
    """Add `error` (sale minus prediction), `abs_error`, `squared_error` and `pct_error` (null for a zero sale price)."""
    error = F.col("sale_price_yen") - F.col("prediction_yen")
    pct_error = F.try_divide(F.abs(error) * 100, "sale_price_yen")
    errors = {
        "error": error,
        "abs_error": F.abs(error),
        "squared_error": error * error,
        "pct_error": pct_error,
    }
    return pairs.withColumns(errors)


def join_predictions_to_sales(
    predictions: DataFrame, sales: DataFrame | Materialized
) -> DataFrame:
    """Join flattened log rows to the output of `matchable_sales` or `aggregate_sales` and add the error columns."""
    price_columns = ("prediction_yen", "sale_price_yen")
    return with_errors(
        skew_aware_join(
            matchable_predictions(predictions),
            sales,
            ["external_id"],
            spread_by=price_columns,
        )
    )


def weighted_pairs(
    predictions: DataFrame, sales: DataFrame | Materialized
) -> DataFrame:
    """Deduplicate predictions and join them to `aggregate_sales` output, multiplying `copies` by their count."""
    prediction_counts = measure(
        matchable_predictions(predictions).groupBy(*predictions.columns).count()
    )
    return (
        join_predictions_to_sales(prediction_counts.rows, sales)
        .withColumn("copies", F.col("copies") * F.col("count"))
        .drop("count")
    )


@dataclass(frozen=True)
class MaterializedSales:
    """Materialized `aggregate_sales` output and the ids of its skewed listings (over `CROWDED_PRICES` rows)."""

    counted: Materialized
    crowded: Materialized


def materialize_sales(actuals: DataFrame) -> MaterializedSales:
    """Aggregate and materialize the reported sales for `aggregate_pairs`."""
    return _with_skewed_listings(measure(aggregate_sales(actuals)))


def _with_skewed_listings(sale_counts: Materialized) -> MaterializedSales:
    listings = sale_counts.rows.groupBy("external_id").agg(
        (F.count("*") > CROWDED_PRICES).alias("is_crowded")
    )
    return MaterializedSales(sale_counts, measure(listings.where("is_crowded")))


class PriceBands(NamedTuple):
    """Sale price ranges, which may depend on the prediction.

    `number` is the 1-based band of a single pair. `starts` is an array of the lower bounds of all bands but the first.
    """

    number: Column
    starts: Column


def aggregate_pairs(
    predictions: DataFrame, sales: MaterializedSales, bands: PriceBands | None = None
) -> DataFrame:
    """Return flattened log rows with the `copies`, mean `sale_price_yen`, mean errors and `band` of their pairs.

    For a skewed listing, each prediction gets, per band, one row for the sales below it and one for the rest.
    """
    bands = bands or PriceBands(F.lit(1), F.array().cast("array<double>"))
    if not sales.crowded.n_rows:
        return join_predictions_to_sales(predictions, sales.counted).withColumn(
            "band", bands.number
        )
    flagged_sales = skew_aware_join(
        sales.counted.rows, sales.crowded, ["external_id"], "left"
    )
    should_aggregate = F.col("is_crowded").isNotNull() & (F.col("sale_price_yen") != 0)
    direct_join_sales = sales.counted.narrowed(
        lambda _: flagged_sales.where(~should_aggregate).drop("is_crowded")
    )
    skewed_predictions = skew_aware_join(
        matchable_predictions(predictions), sales.crowded, ["external_id"]
    ).drop("is_crowded")
    join_keys = ["external_id", "prediction_yen"]
    skewed_pairs = skew_aware_join(
        skewed_predictions,
        _errors_by_range(
            skewed_predictions.select(join_keys).distinct(),
            flagged_sales.where(should_aggregate),
            bands.starts,
        ),
        join_keys,
    )
    return (
        join_predictions_to_sales(predictions, direct_join_sales)
        .withColumn("band", bands.number)
        .unionByName(skewed_pairs)
    )


def _errors_by_range(
    predictions: DataFrame, sales: DataFrame, band_starts: Column
) -> DataFrame:
    """Compute the mean errors per listing, predicted price and sale price range.

    The range boundaries are the band starts and the prediction. All errors in a range have the same sign, so their
    means can be derived from running sums over the sales ordered by price.
    """
    copies, price = F.col("copies"), F.col("price")
    terms = {
        "copies": copies,
        "yen": copies * price,
        "squares": copies * price * price,
        "inverses": copies / price,
    }
    sale_terms = sales.selectExpr(
        "external_id", "sale_price_yen AS price", "copies"
    ).withColumns(terms)
    boundaries = predictions.withColumn(
        "price",
        F.explode(F.concat(band_starts, F.array("prediction_yen", F.lit(math.inf)))),
    )
    combined = sale_terms.unionByName(boundaries, allowMissingColumns=True)
    # Boundary rows have null `copies`, so they sort before sales at the same price.
    running_sums = with_running_sums(
        combined,
        ["external_id"],
        ["price", "copies"],
        **{name: F.col(name) for name in terms},
    )
    boundary_window = Window.partitionBy(*predictions.columns).orderBy("price")
    range_sums = {
        name: F.col(f"{name}_before")
        - F.lag(f"{name}_before", 1, 0).over(boundary_window)
        for name in terms
    }
    ranges = (
        running_sums.where("prediction_yen IS NOT NULL")
        .withColumns(range_sums)
        .where(copies > 0)
    )
    band = F.size(F.filter(band_starts, lambda start: start < price)) + 1
    ranges = ranges.select(*predictions.columns, *terms, band.alias("band"))
    means = with_errors(ranges.withColumn("sale_price_yen", F.expr("yen / copies")))
    nonlinear_errors = {
        "squared_error": F.expr(
            "squared_error + greatest(squares / copies - sale_price_yen * sale_price_yen, 0)"
        ),
        "pct_error": F.expr(
            "100 * sign(error) * (1 - prediction_yen * inverses / copies)"
        ),
    }
    return means.withColumns(nonlinear_errors).drop("yen", "squares", "inverses")


def count_pairs_by_deadline(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Count pairs as `copies` by `is_timely` for flattened log rows with a `deadline`, dropping `external_id`.

    `is_timely` is true for a sale at or before the deadline, and null for an undated sale. Timely rows also have the
    mean `abs_error` of their pairs. For a skewed listing, the number of rows per prediction grows logarithmically
    with the number of sales.
    """
    sales = _with_skewed_listings(measure(aggregate_sales(actuals, "sold_at")))
    output_columns = [
        *predictions.drop("external_id").columns,
        "is_timely",
        "copies",
        "abs_error",
    ]

    def join_sales(sale_counts: Materialized) -> DataFrame:
        return (
            join_predictions_to_sales(predictions, sale_counts)
            .withColumn("is_timely", F.expr("sold_at <= deadline"))
            .select(output_columns)
        )

    if not sales.crowded.n_rows:
        return join_sales(sales.counted)
    flagged_sales = skew_aware_join(
        sales.counted.rows, sales.crowded, ["external_id"], "left"
    )
    unskewed_sales = sales.counted.narrowed(
        lambda _: flagged_sales.where("is_crowded IS NULL").drop("is_crowded")
    )
    skewed_predictions = (
        skew_aware_join(
            matchable_predictions(predictions), sales.crowded, ["external_id"]
        )
        .groupBy(predictions.columns)
        .count()
    )
    ranked = _rank_by_time(skewed_predictions, flagged_sales.where("is_crowded"))
    late_or_undated_pairs = ranked.where("copies IS NULL").selectExpr(
        *skewed_predictions.columns,
        "stack(2, false, dated_total - dated_before, boolean(NULL), copies_total - dated_total) AS (is_timely, copies)",
    )
    timely_pairs = _aggregate_timely_pairs(
        ranked, skewed_predictions.columns
    ).withColumn("is_timely", F.lit(True))
    skewed_pairs = timely_pairs.unionByName(
        late_or_undated_pairs.where("copies > 0"), allowMissingColumns=True
    )
    return join_sales(unskewed_sales).union(
        skewed_pairs.withColumn("copies", F.expr("copies * count")).select(
            output_columns
        )
    )


def _rank_by_time(predictions: DataFrame, sales: DataFrame) -> DataFrame:
    """Union predictions and sales, adding the number of the listing's earlier dated sales as `rank_before`.

    Prediction rows have null `copies` and are ordered by their deadline, after sales with the same timestamp.
    """
    is_dated = F.col("sold_at").isNotNull().cast("long")
    copies = F.col("copies")
    sort_keys = [
        F.coalesce("sold_at", "deadline"),
        copies.isNull(),
        F.coalesce("sale_price_yen", "prediction_yen"),
    ]
    combined = sales.unionByName(predictions, allowMissingColumns=True)
    terms = {"rank": is_dated, "dated": is_dated * copies, "copies": copies}
    return checkpoint(with_running_sums(combined, ["external_id"], sort_keys, **terms))


def _aggregate_timely_pairs(
    ranked: DataFrame, prediction_columns: list[str]
) -> DataFrame:
    """Apply `aggregate_pairs` to each prediction and the dated sales ranked before it.

    The lower of two ranks has a 0 at the highest bit in which they differ. Each such pair therefore belongs to exactly
    one *block*, keyed by that bit position and the higher bits, and each block can be treated as a separate listing.
    """
    bits = ranked.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.length(F.bin("rank_total")) - 1))
    )
    block_key = F.expr(
        "concat_ws(':', string(bit), string(shiftright(rank_before, bit + 1)), external_id)"
    )
    blocks = bits.withColumn("external_id", block_key)
    is_bit_set = F.getbit("rank_before", "bit") == 1
    earlier_sales = blocks.where(F.col("sold_at").isNotNull() & ~is_bit_set).groupBy(
        "external_id", "sale_price_yen"
    )
    later_predictions = blocks.where(F.col("copies").isNull() & is_bit_set).select(
        prediction_columns
    )
    return aggregate_pairs(
        later_predictions,
        _with_skewed_listings(
            measure(earlier_sales.agg(F.sum("copies").alias("copies")))
        ),
    )


def error_metrics(*names: str) -> list[Column]:
    """Return aggregate expressions for any of n_matches, mae, rmse, bias and mape.

    They apply to the output of `aggregate_pairs` or to pairs built from `aggregate_sales`.
    """
    return [F.expr(f"{_ERROR_METRICS[name]} AS {name}") for name in names]


def ward_errors(pairs: DataFrame, *keys: str) -> DataFrame:
    """Compute `n_matches` and `mae` by `keys`, if any, and requested ward. Pairs without a ward are excluded."""
    return (
        pairs.where("city_ward IS NOT NULL")
        .groupBy(*keys, "city_ward")
        .agg(*error_metrics("n_matches", "mae"))
    )
