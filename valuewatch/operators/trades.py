"""Parse raw trades, derive model features, filter invalid rows and split into train and test sets by date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.functions import homes
from valuewatch.functions.labels import empty_as_null
from valuewatch.functions.numbers import finite, parse_number
from valuewatch.functions.times import parse_date
from valuewatch.operators.execution import stage, filter_without_pushdown
from valuewatch.operators.joins import skew_aware_join

TRAIN, TEST = "train", "test"
KEPT = "kept"
TEST_MONTHS = 6


def classify(trades: DataFrame) -> DataFrame:
    """Add `transaction_date`, `rule_no`, `property_type` and `effective_area_m2` to normalized trades."""
    land_area = F.col("area_m2")
    floor_area = F.col("total_floor_area_m2")
    return (
        trades.withColumn("transaction_date", homes.period_date(F.col("period_raw")))
        .withColumn(
            "rule_no",
            homes.property_type_rule(F.col("type_raw"), land_area, floor_area),
        )
        .withColumn("property_type", homes.rule_property_type(F.col("rule_no")))
        .withColumn(
            "effective_area_m2",
            homes.effective_area(F.col("property_type"), land_area, floor_area),
        )
    )


def parse_registry_trades(trades: DataFrame) -> DataFrame:
    """Parse the string columns of the `trades` table and `classify` each row. No rows are dropped."""
    numeric_source_cols = {
        "sale_price_yen": "trade_price",
        "area_m2": "area",
        "total_floor_area_m2": "total_floor_area",
        "building_year": "building_year",
        "coverage_ratio": "coverage_ratio",
        "floor_area_ratio": "floor_area_ratio",
    }
    normalized_df = trades.select(
        "trade_id",
        empty_as_null("prefecture").alias("prefecture"),
        empty_as_null("municipality").alias("city_ward"),
        F.col("structure_raw").alias("building_structure"),
        *(
            parse_number(F.col(source)).alias(name)
            for name, source in numeric_source_cols.items()
        ),
        "period_raw",
        "type_raw",
    )
    return classify(normalized_df)


def parse_index_trades(trades: DataFrame) -> DataFrame:
    """Parse `index_trades`. Rows from source files with no prices get a proxy price and are flagged `is_proxy`."""
    price = finite(F.col("sale_price_yen"))
    area = finite(F.col("exclusive_area_m2"))
    proxy_flags_df = trades.groupBy("source_file").agg(
        (F.count(price) == 0).alias("is_proxy")
    )
    proxy_price = homes.proxy_price(finite(F.col("ward_price_index_t")), area)
    return skew_aware_join(trades, proxy_flags_df, ["source_file"]).select(
        "record_id",
        *(
            empty_as_null(name).alias(name)
            for name in homes.REQUEST_FEATURES.categorical
        ),
        parse_date(F.col("transaction_date")).alias("transaction_date"),
        finite(F.col("build_year")).alias("building_year"),
        homes.clamp_to_min_area(area).alias("effective_area_m2"),
        F.when(F.col("is_proxy"), proxy_price).otherwise(price).alias("sale_price_yen"),
        "is_proxy",
    )


def derive_features(trades: DataFrame, *, keep_src: bool = False) -> DataFrame:
    """Add the features common to all sources, plus `outcome`: `kept` or the first cleaning rule the trade fails.

    `building_age_years`, `age_bucket` and `is_tokyo` are derived only if the column is missing. `keep_src` keeps SRC
    and RC structures as separate categories.
    """
    fallback_exprs = {
        "building_age_years": homes.building_age(
            F.col("transaction_date"), F.col("building_year")
        ),
        "age_bucket": homes.age_bucket(F.col("building_age_years")),
        "is_tokyo": homes.is_tokyo(F.col("prefecture")),
    }
    for name, expr in fallback_exprs.items():
        trades = trades if name in trades.columns else trades.withColumn(name, expr)
    feature_exprs = {
        "building_structure": homes.unified_structure(
            F.col("building_structure"), strict=keep_src
        ),
        "price_per_sqm": F.col("sale_price_yen") / F.col("effective_area_m2"),
    }
    return trades.withColumns(feature_exprs).withColumn("outcome", _outcome())


def _outcome() -> Column:
    return F.expr(f"""
        CASE WHEN sale_price_yen IS NULL OR sale_price_yen <= 0 THEN 'bad_price'
             WHEN prefecture IS NULL OR city_ward IS NULL THEN 'no_place'
             WHEN effective_area_m2 IS NULL THEN 'no_area'
             WHEN price_per_sqm <= {homes.MIN_PRICE_PER_SQM} THEN 'low_unit_price'
             WHEN transaction_date IS NULL THEN 'no_date'
             ELSE '{KEPT}' END""")


@dataclass(frozen=True)
class SplitTrades:
    """Cleaned trades with a `split` column: `train` on or before the cutoff date and `test` after it."""

    rows: DataFrame
    cutoff: date | None
    n_kept: int

    @classmethod
    def at(cls, rows: DataFrame, iso_cutoff: str | None, n_kept: int) -> SplitTrades:
        """Split rows at an ISO-format cutoff date. The cutoff is None only for an empty table."""
        cutoff = date.fromisoformat(iso_cutoff) if iso_cutoff else None
        split = F.when(F.col("transaction_date") > cutoff, TEST).otherwise(TRAIN)
        return cls(rows.withColumn("split", split), cutoff, n_kept)

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("transaction_date") <= self.cutoff)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("transaction_date") > self.cutoff)


def clean(trades: DataFrame, *, keep_src: bool = False) -> DataFrame:
    """Derive features for parsed trades and return the rows that pass every cleaning rule."""
    return filter_without_pushdown(
        derive_features(trades, keep_src=keep_src), F.col("outcome") == KEPT
    )


def split_by_time(trades: DataFrame, test_months: int = TEST_MONTHS) -> SplitTrades:
    """Hold out the last `test_months` calendar months as the test set.

    Computing the cutoff requires a full scan, so the rows are materialized in the same pass to avoid recomputation.
    """
    staged = stage(
        trades,
        cutoff=F.add_months(F.max("transaction_date"), -test_months).cast("string"),
    )
    return SplitTrades.at(staged.rows, staged.metrics["cutoff"], staged.n_rows)
