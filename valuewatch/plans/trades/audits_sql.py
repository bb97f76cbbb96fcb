"""DuckDB SQL equivalents of the `audits` jobs."""

from valuewatch.plans.common_sql import number
from valuewatch.plans.trades.preparation_sql import STRUCTURE_EXPR, TRADES_CTE

PREFECTURE_CODES = """
SELECT prefecture,
       coalesce((SELECT min(pref_code) FROM prefectures WHERE pref_name = prefecture),
                (SELECT min(pref_code) FROM prefectures
                 WHERE prefecture IN (pref_name || '都', pref_name || '府', pref_name || '県'))) AS pref_code,
       n_trades
FROM (SELECT prefecture, count(*) AS n_trades FROM trades WHERE prefecture IS NOT NULL GROUP BY ALL)"""

TRADE_PERIOD_COVERAGE = f"""
WITH {TRADES_CTE}
SELECT coalesce(prefecture, 'unknown') AS prefecture,
       coalesce(nullif(period['year'] || period['quarter'], ''), 'unknown') AS period_code,
       coalesce(age_bucket, 'unknown') AS age_bucket, transaction_date, count(*) AS n_trades,
       avg(building_age_years) AS mean_age
FROM derived GROUP BY ALL"""

TRADE_TYPE_AUDIT = f"""
WITH {TRADES_CTE}
SELECT coalesce(type_raw, '') AS type_raw, rule_no, property_type, count(*) AS n_trades,
       count(*) - count(effective_area_m2) AS n_without_area, avg(effective_area_m2) AS mean_area
FROM derived GROUP BY ALL"""

TRADE_STRUCTURE_AUDIT = f"""
SELECT structure_raw, {STRUCTURE_EXPR} AS building_structure,
       CASE WHEN regexp_matches(structure_raw, 'SRC|鉄骨鉄筋コンクリート') THEN 'SRC' ELSE {STRUCTURE_EXPR} END
           AS strict_structure,
       count(*) AS n_trades
FROM trades WHERE structure_raw IS NOT NULL GROUP BY ALL"""

TRADE_CLEANING_FUNNEL = f"""
WITH {TRADES_CTE},
outcomes AS (
    SELECT coalesce(prefecture, 'unknown') AS place,
           CASE WHEN coalesce(sale_price_yen, 0) <= 0 THEN 'bad_price'
                WHEN prefecture IS NULL OR city_ward IS NULL THEN 'no_place'
                WHEN effective_area_m2 IS NULL THEN 'no_area' WHEN price_per_sqm <= 10000 THEN 'low_unit_price'
                WHEN transaction_date IS NULL THEN 'no_date' ELSE 'kept' END AS outcome,
           count(*) AS n_trades
    FROM derived GROUP BY ALL)
SELECT place AS prefecture, outcome, n_trades, n_trades / sum(n_trades) OVER (PARTITION BY place) AS share
FROM outcomes"""

TRAIN_NUMERIC_PROFILE = f"""
WITH {TRADES_CTE}
SELECT column_name, count(value) AS n, min(value) AS min_value, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.95) AS p95, max(value) AS max_value
FROM (FROM prepared WHERE split = 'train')
UNPIVOT INCLUDE NULLS (value FOR column_name IN (sale_price_yen, effective_area_m2, building_age_years, price_per_sqm))
GROUP BY ALL"""

TRADE_QUALITY_PROFILE = f"""
WITH cells AS (
    SELECT column_name, coalesce(text, '') = '' AS is_missing, {number("text")} AS value
    FROM trades UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (trade_price, area, total_floor_area, building_year,
                                 coverage_ratio, floor_area_ratio))),
quartiles AS (
    SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM cells GROUP BY ALL)
SELECT column_name, count(*) FILTER (is_missing) AS n_missing,
       count(*) FILTER (NOT is_missing AND value IS NULL) AS n_unreadable, count(value) AS n_numeric, q1, q3,
       count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS n_low, count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS n_high
FROM cells JOIN quartiles USING (column_name) GROUP BY ALL"""
