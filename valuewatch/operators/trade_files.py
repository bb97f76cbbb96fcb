"""Parse and normalize landed trade CSV files, whose headers vary in language, character width and layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuewatch.errors import MissingInputError
from valuewatch.functions import homes
from valuewatch.functions.numbers import parse_number
from valuewatch.functions.times import parse_date
from valuewatch.operators.csv_files import CsvFiles
from valuewatch.operators.execution import split_generated_code, filter_without_pushdown
from valuewatch.sources.csv_text import cell_at, header_position

# Maps each normalized column to its candidate source headers, in priority order.
HEADER_CHOICES = {
    "prefecture": ("Prefecture", "都道府県名", "都道府県"),
    "city_ward": ("Municipality", "市区町村名", "市区町村"),
    "district_name": ("DistrictName", "地区名", "町名"),
    "sale_price_yen": ("TradePrice", "取引価格（総額）", "取引価格(総額)", "取引価格"),
    "area_m2": ("Area", "面積（㎡）", "面積(㎡)", "土地面積(㎡)", "面積"),
    "total_floor_area_m2": (
        "TotalFloorArea",
        "延床面積（㎡）",
        "延床面積(㎡)",
        "建物延床面積(㎡)",
    ),
    "building_year": ("BuildingYear", "建築年", "建築年（西暦）"),
    "building_structure": ("Structure", "建物の構造", "構造"),
    "coverage_ratio": ("CoverageRatio", "建ぺい率（％）", "建ぺい率(%)", "建ぺい率"),
    "floor_area_ratio": ("FloorAreaRatio", "容積率（％）", "容積率(%)", "容積率"),
    "city_planning": ("CityPlanning", "都市計画"),
    "period_raw": ("Period", "取引時期", "時期"),
    "type_raw": ("Type", "取引の事情等", "種類"),
}
_NUMERIC_COLUMNS = (
    "sale_price_yen",
    "area_m2",
    "total_floor_area_m2",
    "building_year",
    "coverage_ratio",
    "floor_area_ratio",
)
# Optional columns in files that already use the target column names. Missing ones are derived from other columns.
_DERIVABLE_COLUMNS = (
    "transaction_date",
    "property_type",
    "effective_area_m2",
    "building_age_years",
    "age_bucket",
    "is_tokyo",
)
_BROKER_NUMERIC_COLUMNS = ("ward_price_index_t", "exclusive_area_m2")
# Fallback area columns, in priority order, for files missing either the land area or the floor area column.
_SINGLE_AREA_COLUMNS = ("exclusive_area_m2", "area_m2", "total_floor_area_m2")
_PRICE_INPUT_COLUMNS = ("sale_price_yen", "ward_price_index_t", "exclusive_area_m2")
# File name prefixes of the CSV files to prepare, in priority order.
PREFERRED_PREFIXES = ("trades_normalized_", "trades_", "")

DIRECT = "direct"
NORMALIZE = "normalize"
PROXY_AREA = "proxy_area"
PROXY_INDEX = "proxy_index"
FAIL = "fail"


def csv_files(files: CsvFiles) -> CsvFiles:
    """Return the files with a `.csv` extension."""
    return files.named(F.col("file_name").endswith(".csv"))


def preferred_files(files: CsvFiles) -> CsvFiles:
    """Return the CSV files with the first matching `PREFERRED_PREFIXES` entry, or raise `MissingInputError`."""
    candidates = csv_files(files)
    prefix_filters = [
        F.col("file_name").startswith(prefix) for prefix in PREFERRED_PREFIXES
    ]
    for prefix_filter, has_match in zip(
        prefix_filters, candidates.names().agg(*map(F.bool_or, prefix_filters)).first()
    ):
        if has_match:
            return candidates.named(prefix_filter)
    raise MissingInputError("The landing folder holds no CSV file.")


def _parse_numeric_columns(
    records: DataFrame, columns: Sequence[str] = _NUMERIC_COLUMNS
) -> DataFrame:
    return records.withColumns({name: parse_number(F.col(name)) for name in columns})


def normalize(files: CsvFiles) -> DataFrame:
    """Return all records with `file_name` and the typed columns defined in `HEADER_CHOICES`."""
    positions = {
        name: header_position(choices) for name, choices in HEADER_CHOICES.items()
    }
    records = files.records(files.headers(), positions).where("record_no IS NOT NULL")
    return _parse_numeric_columns(records).select("file_name", *HEADER_CHOICES)


def _has_header(header: str) -> Column:
    return F.array_contains("header", header)


def _routed_headers(files: CsvFiles) -> DataFrame:
    """Return `files.headers()` with each file's `route` and the flags that control how its records are parsed."""
    position = F.col("price_position")
    headers_df = files.headers().withColumn(
        "price_position", header_position(HEADER_CHOICES["sale_price_yen"])
    )
    flagged_df = files.with_any(
        headers_df,
        "is_priced",
        lambda cells: position.isNotNull()
        & parse_number(cell_at(cells, position)).isNotNull(),
    )
    route = (
        F.when(
            _has_header("prefecture")
            & _has_header("city_ward")
            & _has_header("sale_price_yen"),
            DIRECT,
        )
        .when(F.col("is_priced"), NORMALIZE)
        .when(
            _has_header("ward_price_index_t") & _has_header("exclusive_area_m2"),
            PROXY_AREA,
        )
        .when(_has_header("ward_price_index_t"), PROXY_INDEX)
        .otherwise(FAIL)
    )
    needs_mapping = F.col("route") == NORMALIZE
    flags = {
        f"states_{name}": ~needs_mapping & _has_header(name)
        for name in _DERIVABLE_COLUMNS
    }
    flags["has_both_areas"] = needs_mapping | (
        _has_header("area_m2") & _has_header("total_floor_area_m2")
    )
    flags["has_any_area"] = header_position(_SINGLE_AREA_COLUMNS).isNotNull()
    return (
        flagged_df.withColumn("route", route)
        .withColumns(flags)
        .drop("price_position", "is_priced")
    )


def _routed_position(name: str, *fallbacks: str) -> Column:
    """Look up a column's position by `HEADER_CHOICES` on the `NORMALIZE` route, otherwise by `name` or `fallbacks`."""
    source_headers = F.lit(list(HEADER_CHOICES.get(name, ())))
    return header_position(
        F.when(F.col("route") == NORMALIZE, source_headers).otherwise(
            F.lit([name, *fallbacks])
        )
    )


def priced_records(files: CsvFiles) -> DataFrame:
    """Return each record's fields, its file's `route`, and the actual or proxy `sale_price_yen` for that route.

    A file with no records produces one row with a null `record_no`.
    """
    positions = {
        name: _routed_position(name)
        for name in (*HEADER_CHOICES, *_DERIVABLE_COLUMNS, *_BROKER_NUMERIC_COLUMNS)
    }
    positions["building_year"] = _routed_position("building_year", "build_year")
    positions["effective_area_m2"] = _routed_position(
        "effective_area_m2", *_SINGLE_AREA_COLUMNS
    )
    records = _parse_numeric_columns(
        files.records(_routed_headers(files), positions), _PRICE_INPUT_COLUMNS
    )
    route = F.col("route")
    price_index = F.col("ward_price_index_t")
    price = (
        F.when(F.col("record_no").isNull() | (route == FAIL), None)
        .when(
            route == PROXY_AREA,
            homes.proxy_price(price_index, F.col("exclusive_area_m2")),
        )
        .when(route == PROXY_INDEX, homes.proxy_price(price_index, None))
        .otherwise(F.col("sale_price_yen"))
    )
    return records.withColumn("sale_price_yen", price)


def summarize_routes(records: DataFrame) -> DataFrame:
    """Aggregate `priced_records` by file and route into a record count and the count and sum of positive prices."""
    valid_price = F.when(F.col("sale_price_yen") > 0, F.col("sale_price_yen"))
    return records.groupBy("file_name", "route").agg(
        F.count("record_no").alias("n_rows"),
        F.count(valid_price).alias("n_priced"),
        F.sum(valid_price).alias("price_sum"),
    )


def _provided_or_derived(
    name: str, derived: Column, provided: Column | None = None
) -> Column:
    return F.when(
        F.col(f"states_{name}"), F.col(name) if provided is None else provided
    ).otherwise(derived)


def parse_records(records: DataFrame) -> DataFrame:
    """Convert `priced_records` to the schema that cleaning expects, deriving only the columns missing from each file."""
    data_df = filter_without_pushdown(records, F.col("record_no").isNotNull())
    numeric_cols = (
        *_NUMERIC_COLUMNS,
        "effective_area_m2",
        "building_age_years",
        "is_tokyo",
    )
    typed_df = split_generated_code(
        _parse_numeric_columns(
            data_df, [name for name in numeric_cols if name not in _PRICE_INPUT_COLUMNS]
        )
    )
    land_area = F.col("area_m2")
    floor_area = F.col("total_floor_area_m2")
    effective_area = F.col("effective_area_m2")
    trade_date = F.col("transaction_date")
    tokyo_flag = F.col("is_tokyo")
    derived_area = (
        F.when(
            F.col("has_both_areas"),
            homes.effective_area(F.col("property_type"), land_area, floor_area),
        )
        .when(F.col("has_any_area"), effective_area)
        .otherwise(homes.DEFAULT_AREA_M2)
    )
    rule = homes.property_type_rule(F.col("type_raw"), land_area, floor_area)
    tokyo_flag_int = F.when(tokyo_flag % 1 == 0, tokyo_flag.try_cast("int"))
    mid_quarter = homes.period_date(F.col("period_raw"))
    ordered_exprs = {
        "transaction_date": _provided_or_derived(
            "transaction_date", mid_quarter, parse_date(trade_date)
        ),
        "property_type": _provided_or_derived(
            "property_type", homes.rule_property_type(rule)
        ),
        "effective_area_m2": homes.clamp_to_min_area(
            _provided_or_derived("effective_area_m2", derived_area)
        ),
        "building_age_years": _provided_or_derived(
            "building_age_years", homes.building_age(trade_date, F.col("building_year"))
        ),
        "age_bucket": _provided_or_derived(
            "age_bucket", homes.age_bucket(F.col("building_age_years"))
        ),
        "is_tokyo": _provided_or_derived(
            "is_tokyo", homes.is_tokyo(F.col("prefecture")), tokyo_flag_int
        ),
    }
    for name, expr in ordered_exprs.items():
        typed_df = typed_df.withColumn(name, expr)
    return typed_df
