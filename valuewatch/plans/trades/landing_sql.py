"""DuckDB SQL equivalents of the `landing` jobs."""

from valuewatch.plans.common_sql import number

_RECORDS_CTE = f"""
answers AS (
    SELECT *, CASE WHEN json_valid(body_text) THEN body_text END::JSON AS body,
           CASE WHEN http_status != 200 THEN 'failed' WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN json_array_length(body, '$.data') > 0 THEN 'usable' ELSE 'empty' END AS outcome,
           CASE WHEN outcome = 'usable' THEN json_extract(body, '$.data[*]') END AS listed
    FROM trade_responses),
records AS (
    SELECT *, coalesce(record ->> 'TradePrice', record ->> '取引価格（総額）') AS trade_price,
           {number("trade_price")} AS price
    FROM (SELECT * EXCLUDE (body_text, body, listed), generate_subscripts(listed, 1)::INT AS record_no,
                 unnest(listed) AS record
          FROM answers))"""

LAND_CITY_TRADES = f"""
WITH {_RECORDS_CTE}
SELECT response_id, record_no, city_code, city_name,
       coalesce(record ->> 'Prefecture', record ->> '都道府県名') AS prefecture,
       coalesce(record ->> 'Municipality', record ->> '市区町村名') AS municipality, trade_price,
       coalesce(record ->> 'Area', record ->> '面積（㎡）') AS area,
       coalesce(record ->> 'BuildingYear', record ->> '建築年') AS building_year,
       coalesce(record ->> 'Period', record ->> '取引時期') AS period_raw,
       coalesce(record ->> 'Type', record ->> '取引の事情等') AS type_raw
FROM records LEFT JOIN municipalities USING (city_code)"""

LAND_PREFECTURE_TRADES = f"""
WITH {_RECORDS_CTE}
SELECT pref_code, from_period, to_period, pref_name, count(DISTINCT city_code) AS n_cities, count(*) AS n_rows,
       count(price) AS n_priced, min(price) AS min_price, median(price) AS median_price, max(price) AS max_price
FROM records JOIN municipalities USING (city_code) LEFT JOIN prefectures USING (pref_code) GROUP BY ALL"""

REFRESH_LANDED_TRADES = f"""
WITH {_RECORDS_CTE}
SELECT page_id, record_no, response_id, city_code, fetched_at::TIMESTAMP AS fetched_at, price AS sale_price_yen
FROM records QUALIFY rank() OVER (PARTITION BY page_id ORDER BY records.fetched_at DESC, response_id DESC) = 1"""

FETCH_OUTCOMES = f"""
WITH {_RECORDS_CTE}
SELECT city_code, city_name, count(*) FILTER (outcome = 'usable') AS n_usable,
       count(*) FILTER (outcome = 'failed') AS n_failed, count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'empty') AS n_empty, coalesce(sum(len(listed)), 0)::BIGINT AS n_records
FROM answers LEFT JOIN municipalities USING (city_code) GROUP BY ALL"""
