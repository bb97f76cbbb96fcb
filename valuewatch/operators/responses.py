"""Parse stored registry API responses into trade records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.functions.numbers import parse_number
from valuewatch.sources.json_text import with_json_object

# Maps the API's Japanese field names to their English equivalents.
ENGLISH_NAMES = {
    "都道府県名": "Prefecture",
    "市区町村名": "Municipality",
    "地区名": "DistrictName",
    "最寄駅：名称": "NearestStation",
    "最寄駅：距離（分）": "StationDistanceMin",
    "取引価格（総額）": "TradePrice",
    "坪単価": "PricePerTsubo",
    "間取り": "Layout",
    "面積（㎡）": "Area",
    "土地の形状": "LandShape",
    "間口": "Frontage",
    "延床面積（㎡）": "TotalFloorArea",
    "建築年": "BuildingYear",
    "建物の構造": "Structure",
    "用途": "Usage",
    "今後の利用目的": "FutureUsage",
    "前面道路：方位": "RoadDirection",
    "前面道路：種類": "RoadType",
    "前面道路：幅員（m）": "RoadWidth",
    "都市計画": "CityPlanning",
    "建ぺい率（％）": "CoverageRatio",
    "容積率（％）": "FloorAreaRatio",
    "取引時期": "Period",
    "改装": "Renovation",
    "取引の事情等": "Type",
}
_SOURCE_NAMES = {english: japanese for japanese, english in ENGLISH_NAMES.items()}

USABLE = "usable"
FAILED = "failed"
MALFORMED = "malformed"
EMPTY = "empty"
OUTCOMES = (USABLE, FAILED, MALFORMED, EMPTY)
# Fields that always get their own column, whether or not they appear in a given run.
FIELDS = (*ENGLISH_NAMES.values(), "Remarks", *ENGLISH_NAMES, "種類")
OTHER_FIELDS = "other_fields"
# Maps each string column of the `trades` table to its source field.
TRADE_FIELDS = {
    "prefecture": "Prefecture",
    "municipality": "Municipality",
    "district_name": "DistrictName",
    "trade_price": "TradePrice",
    "area": "Area",
    "total_floor_area": "TotalFloorArea",
    "building_year": "BuildingYear",
    "structure_raw": "Structure",
    "coverage_ratio": "CoverageRatio",
    "floor_area_ratio": "FloorAreaRatio",
    "city_planning": "CityPlanning",
    "period_raw": "Period",
    "type_raw": "Type",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace `body_text` with parsed `records`, an array of field maps, and add each response's `outcome`."""
    succeeded = F.col("http_status") == 200
    body_text = F.when(succeeded, F.col("body_text"))
    parsed_df = with_json_object(
        responses, "body", body_text, "data array<map<string, string>>"
    )
    outcome = (
        F.when(~succeeded, FAILED)
        .when(F.col("body").isNull(), MALFORMED)
        .when(F.array_size("body.data") > 0, USABLE)
        .otherwise(EMPTY)
    )
    return parsed_df.withColumns(
        {"outcome": outcome, "records": F.col("body.data")}
    ).drop("body_text", "body")


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per `record`, with a 1-based `record_no`. Drop unusable responses."""
    # An inner explode would add a size filter that parses every response a second time.
    records = responses.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    ).drop("records")
    return records.where("record_no IS NOT NULL").withColumn(
        "record_no", F.col("record_no") + 1
    )


def english_field(name: str) -> Column:
    """Look up a field of `record` by its English name, falling back to the Japanese name if the key is absent."""
    record = F.col("record")
    return F.when(F.map_contains_key(record, name), record[name]).otherwise(
        record[_SOURCE_NAMES[name]]
    )


def record_price() -> Column:
    """Return the total price of `record` in yen, or null if it cannot be parsed."""
    return parse_number(english_field("TradePrice"))


def to_trades(records: DataFrame) -> DataFrame:
    """Convert landed records to the `trades` schema, hashing `page_id` and `record_no` to derive `trade_id`."""
    columns = (english_field(field).alias(name) for name, field in TRADE_FIELDS.items())
    return records.select(
        F.xxhash64("page_id", "record_no").alias("trade_id"), *columns
    )


def flatten_records(
    records: DataFrame, passthrough_columns: Sequence[str], *, english: bool
) -> DataFrame:
    """Select `passthrough_columns` and a string column for each of `FIELDS`, using English names if `english` is set.

    No values are dropped. Unmapped values, from fields that are undeclared or present in both languages,
    are preserved as a JSON object in the last column, `other_fields`.
    """
    source_fields: dict[str, list[str]] = {}
    for field in FIELDS:
        source_fields.setdefault(
            ENGLISH_NAMES.get(field, field) if english else field, []
        ).append(field)
    record = F.col("record")
    column_exprs = {
        column: F.coalesce(*(record[field] for field in names))
        for column, names in source_fields.items()
    }

    def is_mapped(field: Column) -> Column:
        fallbacks = [
            (field == alias) & record[primary].isNull()
            for primary, *aliases in source_fields.values()
            for alias in aliases
        ]
        return reduce(
            or_, fallbacks, field.isin([names[0] for names in source_fields.values()])
        )

    unmapped_json = F.to_json(
        F.map_filter(record, lambda field, value: value.isNotNull() & ~is_mapped(field))
    )
    n_mapped = sum(
        (expr.isNotNull().cast("int") for expr in column_exprs.values()), F.lit(0)
    )
    return records.select(
        *passthrough_columns,
        *(expr.alias(column) for column, expr in column_exprs.items()),
        F.when(F.size(record) > n_mapped, F.nullif(unmapped_json, F.lit("{}"))).alias(
            OTHER_FIELDS
        ),
    )
