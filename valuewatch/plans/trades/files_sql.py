"""DuckDB SQL equivalents of the `files` jobs."""

from valuewatch.operators.trade_files import HEADER_CHOICES
from valuewatch.plans.common_sql import cell, csv_files, header_position, number
from valuewatch.plans.trades.files import MAX_NULL_SHARE

_CSV_FILES_CTE = csv_files(
    "SELECT * FROM trade_files WHERE ends_with(file_name, '.csv')"
)
_CELLS = {name: cell(*aliases) for name, aliases in HEADER_CHOICES.items()}

ROUTED_RECORDS_CTE = f"""
normalized AS (
    SELECT file_name, header, cells, {_CELLS["prefecture"]} AS prefecture, {_CELLS["city_ward"]} AS city_ward,
           {_CELLS["district_name"]} AS district_name, {number(_CELLS["sale_price_yen"])} AS sale_price_yen,
           {number(_CELLS["area_m2"])} AS area_m2, {number(_CELLS["total_floor_area_m2"])} AS total_floor_area_m2,
           {number(_CELLS["building_year"])} AS building_year, {_CELLS["building_structure"]} AS building_structure,
           {number(_CELLS["coverage_ratio"])} AS coverage_ratio,
           {number(_CELLS["floor_area_ratio"])} AS floor_area_ratio, {_CELLS["city_planning"]} AS city_planning,
           {_CELLS["period_raw"]} AS period_raw, {_CELLS["type_raw"]} AS type_raw
    FROM csv_records),
routes AS (
    SELECT file_name, CASE
        WHEN list_has_all(header, ['prefecture', 'city_ward', 'sale_price_yen']) THEN 'direct'
        WHEN file_name IN (SELECT file_name FROM normalized WHERE sale_price_yen IS NOT NULL) THEN 'normalize'
        WHEN list_has_all(header, ['ward_price_index_t', 'exclusive_area_m2']) THEN 'proxy_area'
        WHEN list_contains(header, 'ward_price_index_t') THEN 'proxy_index'
        ELSE 'fail' END AS route
    FROM csv_files),
routed AS (
    SELECT *, coalesce({number(cell("ward_price_index_t"))}, 1) AS price_index,
           {number(cell("exclusive_area_m2"))} AS exclusive_area,
           CASE route WHEN 'direct' THEN {number(cell("sale_price_yen"))} WHEN 'normalize' THEN sale_price_yen
               WHEN 'proxy_area' THEN price_index * coalesce(exclusive_area, 50) * 10000000
               WHEN 'proxy_index' THEN price_index * 50000000 END AS price
    FROM normalized JOIN routes USING (file_name))"""

NORMALIZE_TRADE_FILES = f"WITH {_CSV_FILES_CTE}, {ROUTED_RECORDS_CTE} SELECT * EXCLUDE (header, cells) FROM normalized"

ROUTE_TRADE_FILES = f"""
WITH {_CSV_FILES_CTE}, {ROUTED_RECORDS_CTE}
SELECT file_name, route, count(cells) AS n_rows, count(*) FILTER (price > 0) AS n_priced,
       sum(price) FILTER (price > 0) AS price_sum
FROM routes LEFT JOIN routed USING (file_name, route) GROUP BY ALL"""

TRADE_FILE_NULL_SHARES = f"""
WITH {_CSV_FILES_CTE}
SELECT file_name, position::INT AS position, header[position] AS column_name, count(*) AS n_rows,
       avg((coalesce(cells[position], '') = '')::INT) AS null_share
FROM (SELECT *, generate_subscripts(header, 1) AS position FROM csv_records) GROUP BY ALL"""

VALIDATE_TRADE_FILES = f"""
WITH {_CSV_FILES_CTE},
located AS (
    SELECT file_name, lines[2:] AS records,
           {header_position("prefecture", *HEADER_CHOICES["prefecture"])} AS prefecture_at,
           {header_position("property_type", *HEADER_CHOICES["type_raw"])} AS type_at
    FROM csv_files)
SELECT file_name, len(records) AS n_rows, prefecture_at IS NOT NULL AS has_prefecture,
       type_at IS NOT NULL AS has_type, n_rows >= 100 AS enough_rows,
       CASE WHEN has_prefecture THEN list_avg([(coalesce(r[prefecture_at], '') = '')::INT FOR r IN records]) END
           AS prefecture_null_share,
       CASE WHEN has_type THEN list_avg([(coalesce(r[type_at], '') = '')::INT FOR r IN records]) END AS type_null_share,
       {MAX_NULL_SHARE}::DOUBLE AS null_limit,
       coalesce(enough_rows AND prefecture_null_share <= null_limit AND type_null_share <= null_limit, false) AS passed
FROM located"""
