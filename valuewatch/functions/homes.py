"""Feature engineering for property transactions and valuation requests.

Training and serving share these definitions to prevent training-serving skew.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuewatch.functions.labels import contains_any, empty_as_null
from valuewatch.functions.numbers import finite


@dataclass(frozen=True)
class FeatureColumns:
    """Categorical and numeric feature column names."""

    categorical: tuple[str, ...]
    numeric: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def among(self, columns: Collection[str]) -> FeatureColumns:
        """Return the features present in `columns`, preserving feature order."""
        return FeatureColumns(
            tuple(name for name in self.categorical if name in columns),
            tuple(name for name in self.numeric if name in columns),
        )


TARGET = "sale_price_yen"
REQUEST_FEATURES = FeatureColumns(
    categorical=("prefecture", "city_ward", "property_type", "building_structure"),
    numeric=(
        "effective_area_m2",
        "building_age_years",
        "coverage_ratio",
        "floor_area_ratio",
    ),
)
MODEL_FEATURES = FeatureColumns(
    (*REQUEST_FEATURES.categorical, "age_bucket"),
    (*REQUEST_FEATURES.numeric, "is_tokyo"),
)

LAND = "土地"
CONDO = "マンション"
HOUSE = "戸建て"
# Property type assigned by each rule in `property_type_rule`, starting at rule 1.
RULE_TYPES = (LAND, CONDO, HOUSE, CONDO, LAND, HOUSE)
# Case-insensitive keywords that identify each property type in a raw label.
PROPERTY_TYPE_KEYWORDS = {
    LAND: ("土地", "land"),
    CONDO: ("マンション", "condo", "共同住宅"),
    HOUSE: ("戸建", "detached"),
}
# Normalized structure labels and the raw-label substrings that map to them. The first match takes precedence.
STRUCTURE_KEYWORDS = {
    "RC": ("RC", "鉄筋コンクリート"),
    "木造": ("木", "W"),
    "鉄骨": ("鉄骨", "S"),
}
STRICT_STRUCTURE_KEYWORDS = {
    "SRC": ("SRC", "鉄骨鉄筋コンクリート"),
    **STRUCTURE_KEYWORDS,
}
# Age buckets with their inclusive upper bounds in years.
AGE_BUCKETS = {"0-5": 5, "5-10": 10, "10-20": 20, "20+": 999}
# Default zoning ratios, in percent, for requests that omit them.
RATIO_DEFAULTS = {"coverage_ratio": 60.0, "floor_area_ratio": 200.0}

MIN_AREA_M2 = 10.0
DEFAULT_AREA_M2 = 50.0
MIN_PRICE_PER_SQM = 10_000
PROXY_YEN_PER_SQM = 10_000_000
PROXY_YEN_PER_HOME = 50_000_000

_PERIOD_PATTERN = r"(20[0-9]{2})[^1-4]*([1-4])"


def period_date(period: Column) -> Column:
    """Parse a period such as `2022年第1四半期`, `20221` or `2022 Q1` into its mid-quarter date."""
    year, quarter = (
        empty_as_null(F.regexp_extract(period, _PERIOD_PATTERN, group)).cast("int")
        for group in (1, 2)
    )
    return F.make_date(year, quarter * 3 - 1, F.lit(15))


def building_age(traded_on: Column, building_year: Column) -> Column:
    """Return the building's age in the transaction year, or null if it was built later."""
    age = F.year(traded_on) - building_year
    return F.when(age >= 0, age)


def age_bucket(age: Column) -> Column:
    """Return the `AGE_BUCKETS` label for `age`, or null if out of range."""
    return F.when(
        age > -1,
        F.coalesce(
            *(F.when(age <= bound, label) for label, bound in AGE_BUCKETS.items())
        ),
    )


def is_tokyo(prefecture: Column) -> Column:
    """Return 1 if `prefecture` contains the Japanese name for Tokyo, otherwise 0."""
    return F.when(prefecture.contains("東京"), 1).otherwise(0)


def property_type_rule(label: Column, land_area: Column, floor_area: Column) -> Column:
    """Return the number of the first classification rule that matches a transaction's label or areas."""
    matches = {
        name: label.rlike(f"(?i){'|'.join(keywords)}")
        for name, keywords in PROPERTY_TYPE_KEYWORDS.items()
    }
    has_floor_area = floor_area > 0
    has_no_land = land_area.isNull() | (land_area < MIN_AREA_M2)
    return (
        F.when(matches[LAND], 1)
        .when(matches[CONDO] | (has_floor_area & has_no_land), 2)
        .when(matches[HOUSE], 3)
        .when(has_floor_area, 4)
        .when((land_area > 0) & floor_area.isNull(), 5)
        .otherwise(6)
    )


def rule_property_type(rule: Column) -> Column:
    """Map a rule number from `property_type_rule` to its property type."""
    return F.element_at(F.lit(list(RULE_TYPES)), rule)


def unified_structure(label: Column, *, strict: bool = False) -> Column:
    """Normalize a free-form building structure label. Unmatched non-empty labels pass through unchanged.

    `SRC` contains `RC`, so it maps to `RC` unless `strict` is set, which checks for `SRC` first.
    """
    rules = STRICT_STRUCTURE_KEYWORDS if strict else STRUCTURE_KEYWORDS
    matches = (
        F.when(contains_any(label, keywords), normalized)
        for normalized, keywords in rules.items()
    )
    return F.coalesce(*matches, empty_as_null(label))


def clamp_to_min_area(area: Column) -> Column:
    """Clamp the area to at least `MIN_AREA_M2`, preserving nulls."""
    return F.when(area < MIN_AREA_M2, MIN_AREA_M2).otherwise(area)


def effective_area(
    property_type: Column, land_area: Column, floor_area: Column
) -> Column:
    """Return the area used for pricing: floor area for condominiums, land area otherwise."""
    return clamp_to_min_area(
        F.when(property_type == CONDO, floor_area).otherwise(land_area)
    )


def proxy_price(price_index: Column, area: Column | None) -> Column:
    """Compute a proxy price from the ward's price index, scaled by area if the source has an area column."""
    filled_index = F.coalesce(price_index, F.lit(1.0))
    if area is None:
        return finite(filled_index * PROXY_YEN_PER_HOME)
    return finite(
        filled_index * F.coalesce(area, F.lit(DEFAULT_AREA_M2)) * PROXY_YEN_PER_SQM
    )


def derived_features() -> dict[str, Column]:
    """Return the two derived model features for monitoring, propagating nulls from the request fields."""
    prefecture = F.col("prefecture")
    return {
        "age_bucket": age_bucket(F.col("building_age_years")),
        "is_tokyo": F.when(prefecture.isNotNull(), is_tokyo(prefecture)),
    }


def serving_features() -> dict[str, Column]:
    """Return the imputed and derived columns needed to build `MODEL_FEATURES` from a request."""
    return {
        **{
            name: F.coalesce(name, F.lit(default))
            for name, default in RATIO_DEFAULTS.items()
        },
        "age_bucket": age_bucket(F.col("building_age_years")),
        "is_tokyo": is_tokyo(F.col("prefecture")),
    }
