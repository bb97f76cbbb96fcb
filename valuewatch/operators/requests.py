"""Validate valuation requests, derive model features and format prediction log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.functions import homes
from valuewatch.functions.numbers import is_finite
from valuewatch.functions.times import parse_stamp, utc_date
from valuewatch.sources.prediction_log import SUCCESS
from valuewatch.sources.schemas import REQUEST_FIELDS

# Categorical values accepted by each version of the valuation API.
PROPERTY_TYPES = (homes.CONDO, homes.HOUSE, homes.LAND)
FIRST_API_STRUCTURES = ("RC", "SRC", "木造", "鉄骨")
LATER_API_STRUCTURES = ("RC", "SRC", "木造", "鉄骨造", "その他")


def _validation_rules() -> dict[str, Column]:
    structure = F.col("building_structure")
    age = F.col("building_age_years")
    area = F.col("effective_area_m2")
    is_api_v1 = F.col("api_version") == 1

    def is_null_or_in_range(name: str, max_value: float) -> Column:
        return F.col(name).isNull() | F.col(name).between(0, max_value)

    return {
        "prefecture": F.col("prefecture").isNotNull(),
        "city_ward": F.col("city_ward").isNotNull(),
        "property_type": F.col("property_type").isin(*PROPERTY_TYPES),
        "building_structure": F.when(
            is_api_v1, structure.isin(*FIRST_API_STRUCTURES)
        ).otherwise(structure.isin(*LATER_API_STRUCTURES)),
        "building_age_years": is_finite(age) & (age >= 0),
        "effective_area_m2": is_finite(area) & (area > 0),
        "coverage_ratio": is_null_or_in_range("coverage_ratio", 100),
        "floor_area_ratio": is_null_or_in_range("floor_area_ratio", 1000),
    }


def validate(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add `event_date`, `is_valid` and `broken_fields` (comma-separated invalid columns).

    Repeated requests are exact duplicates, so they are deduplicated within each task before the shuffle.
    """
    invalid_fields = F.concat_ws(
        ",",
        *(
            F.when(rule, None).otherwise(name)
            for name, rule in _validation_rules().items()
        ),
    )
    validated_df = requests.distinct().withColumns(
        {"broken_fields": invalid_fields, "event_date": utc_date(F.col("received_at"))}
    )
    return validated_df.withColumn("is_valid", F.col("broken_fields") == "")


def with_features(valid_df: DataFrame) -> DataFrame:
    """Add model features to valid requests, preserving the original client input in the `request` struct."""
    return valid_df.withColumn("request", F.struct(*REQUEST_FIELDS)).withColumns(
        homes.serving_features()
    )


def to_log_rows(scored_df: DataFrame, model_tag: str, saved_at_utc: str) -> DataFrame:
    """Convert scored requests to the prediction log schema, plus `request_id`, `model_saved_at` and `event_date`."""
    return scored_df.select(
        "request_id",
        F.col("received_at").alias("ts_utc"),
        "request",
        "prediction_yen",
        F.lit(model_tag).alias("model_tag"),
        parse_stamp(F.lit(saved_at_utc)).alias("model_saved_at"),
        "external_id",
        F.lit(SUCCESS).alias("status"),
        "event_date",
    )
