"""DuckDB SQL equivalents of the jobs in `preparation`."""

from valuewatch.plans.common_sql import (
    AGE_BUCKET,
    IS_TOKYO,
    cell,
    csv_files,
    finite,
    number,
)
from valuewatch.plans.trades.files_sql import ROUTED_RECORDS_CTE

STRUCTURE_EXPR = """CASE WHEN regexp_matches(structure_raw, 'RC|鉄筋コンクリート') THEN 'RC'
    WHEN regexp_matches(structure_raw, '木|W') THEN '木造' WHEN regexp_matches(structure_raw, '鉄骨|S') THEN '鉄骨'
    ELSE nullif(structure_raw, '') END"""

_CLASSIFIED_CTE = """
classified AS (
    SELECT *, regexp_extract(period_raw, '(?s)(20[0-9][0-9]).*?([1-4])', ['year', 'quarter']) AS period,
           make_date(try_cast(period['year'] AS INT), 3 * try_cast(period['quarter'] AS INT) - 1, 15)
               AS transaction_date,
           CASE WHEN regexp_matches(lower(type_raw), '土地|land') THEN 1
                WHEN regexp_matches(lower(type_raw), 'マンション|condo|共同住宅')
                    OR (total_floor_area_m2 > 0 AND coalesce(area_m2, 0) < 10) THEN 2
                WHEN regexp_matches(lower(type_raw), '戸建|detached') THEN 3
                WHEN total_floor_area_m2 > 0 THEN 4
                WHEN area_m2 > 0 AND total_floor_area_m2 IS NULL THEN 5 ELSE 6 END AS rule_no,
           CASE WHEN rule_no IN (1, 5) THEN '土地' WHEN rule_no IN (2, 4) THEN 'マンション' ELSE '戸建て' END
               AS property_type,
           CASE WHEN rule_no IN (2, 4) THEN total_floor_area_m2 ELSE area_m2 END AS chosen_area
    FROM typed)"""

_PREPARED_CTE = f"""
derived AS (
    SELECT *, {STRUCTURE_EXPR} AS building_structure, {IS_TOKYO} AS is_tokyo,
           CASE WHEN chosen_area < 10 THEN 10 ELSE chosen_area END AS effective_area_m2,
           CASE WHEN year(transaction_date) >= building_year THEN year(transaction_date) - building_year END
               AS building_age_years,
           {AGE_BUCKET} AS age_bucket, sale_price_yen / effective_area_m2 AS price_per_sqm
    FROM parsed),
kept AS (
    SELECT * FROM derived
    WHERE prefecture IS NOT NULL AND city_ward IS NOT NULL AND transaction_date IS NOT NULL AND price_per_sqm > 10000),
prepared AS (
    SELECT *, (max(transaction_date) OVER () - INTERVAL 6 MONTH)::DATE AS cutoff_date,
           CASE WHEN transaction_date > cutoff_date THEN 'test' ELSE 'train' END AS split
    FROM kept)"""

TRADES_CTE = f"""
typed AS (
    SELECT trade_id, nullif(prefecture, '') AS prefecture, nullif(municipality, '') AS city_ward, structure_raw,
           {number("trade_price")} AS sale_price_yen, {number("area")} AS area_m2,
           {number("total_floor_area")} AS total_floor_area_m2, {number("building_year")} AS building_year,
           {number("coverage_ratio")} AS coverage_ratio, {number("floor_area_ratio")} AS floor_area_ratio,
           period_raw, type_raw
    FROM trades),
{_CLASSIFIED_CTE}, parsed AS (FROM classified), {_PREPARED_CTE}"""

_PROPERTY_COLUMNS = "prefecture, city_ward, property_type, building_structure, age_bucket, effective_area_m2, building_age_years"
_PREPARED_COLUMNS = f"{_PROPERTY_COLUMNS}, coverage_ratio, floor_area_ratio, is_tokyo, sale_price_yen, price_per_sqm, transaction_date"


def _parse_date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({expr} AS DATE) END"


PREPARE_TRADES = (
    f"WITH {TRADES_CTE} SELECT trade_id, {_PREPARED_COLUMNS}, split FROM prepared"
)

PREPARE_INDEX_TRADES = f"""
WITH sourced AS (
    SELECT *, count({finite("sale_price_yen")}) OVER (PARTITION BY source_file) = 0 AS is_proxy,
           {finite("exclusive_area_m2")} AS chosen_area
    FROM index_trades),
parsed AS (
    SELECT record_id, nullif(prefecture, '') AS prefecture, nullif(city_ward, '') AS city_ward, is_proxy, chosen_area,
           nullif(property_type, '') AS property_type, building_structure AS structure_raw,
           {_parse_date("transaction_date")} AS transaction_date, {finite("build_year")} AS building_year,
           CASE WHEN is_proxy THEN coalesce({finite("ward_price_index_t")}, 1) * coalesce(chosen_area, 50) * 10000000
                ELSE {finite("sale_price_yen")} END AS sale_price_yen
    FROM sourced),
{_PREPARED_CTE}
SELECT record_id, {_PROPERTY_COLUMNS}, is_tokyo, sale_price_yen, is_proxy, price_per_sqm, transaction_date, split FROM prepared"""

_PREFERRED_FILES = """
    SELECT * FROM trade_files WHERE file_name GLOB '*.csv'
    QUALIFY rank() OVER (
        ORDER BY file_name GLOB 'trades_normalized_*.csv' DESC, file_name GLOB 'trades_*.csv' DESC) = 1"""

PREPARE_TRADE_FOLDER = f"""
WITH {csv_files(_PREFERRED_FILES)}, {ROUTED_RECORDS_CTE},
typed AS (SELECT * RENAME (building_structure AS structure_raw) FROM routed WHERE route = 'normalize'),
{_CLASSIFIED_CTE},
parsed AS (
    FROM classified
    UNION ALL BY NAME
    SELECT file_name, {cell("prefecture")} AS prefecture, {cell("city_ward")} AS city_ward, price AS sale_price_yen,
           {cell("property_type")} AS property_type, {cell("building_structure")} AS structure_raw,
           {_parse_date(cell("transaction_date"))} AS transaction_date, {number(cell("build_year"))} AS building_year,
           CASE WHEN list_contains(header, 'exclusive_area_m2') THEN exclusive_area ELSE 50 END AS chosen_area
    FROM routed WHERE route NOT IN ('normalize', 'fail')),
{_PREPARED_CTE}
SELECT file_name, {_PREPARED_COLUMNS}, split FROM prepared"""

DATA_DICTIONARY = f"""
WITH {TRADES_CTE},
filled AS (
    FROM (SELECT split, cutoff_date, COLUMNS('^({_PREPARED_COLUMNS.replace(", ", "|")})$') IS NOT NULL FROM prepared)
    UNPIVOT (has_value FOR column_name IN (COLUMNS(* EXCLUDE (split, cutoff_date)))))
SELECT column_name,
       CASE WHEN column_name IN ('prefecture', 'city_ward', 'property_type', 'building_structure', 'age_bucket')
                THEN 'string'
            WHEN column_name = 'is_tokyo' THEN 'int' WHEN column_name = 'transaction_date' THEN 'date'
            ELSE 'double' END AS data_type,
       CASE WHEN column_name = 'sale_price_yen' THEN 'target'
            WHEN column_name IN ('price_per_sqm', 'transaction_date') THEN 'after_sale' ELSE 'feature' END AS role,
       count(*) FILTER (has_value AND split = 'train') AS n_train,
       count(*) FILTER (has_value AND split = 'test') AS n_test, cutoff_date
FROM filled GROUP BY ALL"""
