"""Validate and deduplicate closed sales, and use them as ground-truth labels for training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuewatch.functions.homes import (
    MODEL_FEATURES,
    REQUEST_FEATURES,
    TARGET,
    serving_features,
)
from valuewatch.functions.labels import empty_as_null
from valuewatch.functions.numbers import finite
from valuewatch.functions.times import utc_date
from valuewatch.operators.joins import skew_aware_join


def rejection_reason() -> Column:
    """Return the reason a reported sale is rejected, or null if it is valid."""
    return F.when(empty_as_null("external_id").isNull(), "no_id").when(
        finite(F.col(TARGET)).isNull(), "no_price"
    )


def deduplicate_sales(sales: DataFrame) -> DataFrame:
    """Keep the most recently delivered record per listing, breaking ties by greatest timestamp, price, then ward.

    The result can be deduplicated again with additional records; the outcome does not depend on their order.
    """
    latest_df = sales.groupBy("external_id").agg(
        F.max(F.struct("delivered_on", "ts_utc", TARGET, "city_ward")).alias("winner"),
        F.min("first_delivered_on").alias("first_delivered_on"),
    )
    fields = (
        f"winner.{name}" for name in (TARGET, "ts_utc", "city_ward", "delivered_on")
    )
    return latest_df.select("external_id", *fields, "first_delivered_on")


def current_sales(actuals: DataFrame) -> DataFrame:
    """Return the latest valid sale for each listing in `actuals`."""
    valid_df = actuals.where(rejection_reason().isNull())
    return deduplicate_sales(
        valid_df.withColumn("first_delivered_on", F.col("delivered_on"))
    )


def labelled_outcomes(predictions: DataFrame, sales: DataFrame) -> DataFrame:
    """Build training rows by joining `current_sales` to the features of the latest usable request as of each sale.

    Requests tied for latest yield one row per distinct feature set. Requests with identical features are partially
    aggregated before the first shuffle, and Spark keeps only each task's top-ranked rows before the second, so
    a frequently priced listing does not cause skew.
    """
    labels_df = sales.where(f"ts_utc IS NOT NULL AND {TARGET} > 0").selectExpr(
        "external_id", "ts_utc AS sold_at", TARGET
    )
    requests = predictions.where(
        "prefecture != '' AND city_ward != '' AND effective_area_m2 > 0"
    ).select(
        "external_id",
        "ts_utc",
        *(empty_as_null(name).alias(name) for name in REQUEST_FEATURES.categorical),
        *REQUEST_FEATURES.numeric,
    )
    pre_sale_df = skew_aware_join(requests, labels_df, ["external_id"]).where(
        "ts_utc <= sold_at"
    )
    by_features = pre_sale_df.withColumns(serving_features()).groupBy(
        *labels_df.columns, *REQUEST_FEATURES.names
    )
    candidates = by_features.agg(F.max("ts_utc").alias("ts_utc"))
    recency_rank = F.rank().over(
        Window.partitionBy("external_id").orderBy(F.desc("ts_utc"))
    )
    latest_df = (
        candidates.withColumn("recency", recency_rank)
        .where("recency = 1")
        .withColumns(serving_features())
    )
    transaction_date = utc_date(F.col("sold_at")).alias("transaction_date")
    return latest_df.select(
        "external_id", *MODEL_FEATURES.names, TARGET, transaction_date
    )
