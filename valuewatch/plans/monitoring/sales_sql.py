"""DuckDB SQL equivalents of the `sales` jobs."""

from valuewatch.plans.common_sql import AGE_BUCKET, IS_TOKYO, LOG

UPSERT_ACTUALS = """
SELECT external_id, sale_price_yen, ts_utc::TIMESTAMP AS ts_utc, city_ward, delivered_on,
       min(delivered_on) OVER (PARTITION BY external_id) AS first_delivered_on
FROM actuals WHERE external_id != '' AND isfinite(sale_price_yen)
QUALIFY row_number() OVER (
    PARTITION BY external_id
    ORDER BY delivered_on DESC, actuals.ts_utc DESC NULLS LAST, sale_price_yen DESC, city_ward DESC NULLS LAST) = 1"""

FEED_BACK_OUTCOMES = f"""
WITH {LOG}, sales AS ({UPSERT_ACTUALS}),
latest AS (
    SELECT log.*, sale_price_yen, sales.ts_utc::DATE AS transaction_date
    FROM sales JOIN log ON log.id = sales.external_id AND log.ts <= sales.ts_utc
    WHERE sale_price_yen > 0 AND prefecture != '' AND log.city_ward != '' AND effective_area_m2 > 0
    QUALIFY ts = max(ts) OVER (PARTITION BY id))
SELECT DISTINCT id AS external_id, prefecture, city_ward, nullif(property_type, '') AS property_type,
       nullif(building_structure, '') AS building_structure, {AGE_BUCKET} AS age_bucket, effective_area_m2,
       building_age_years, coalesce(coverage_ratio, 60) AS coverage_ratio,
       coalesce(floor_area_ratio, 200) AS floor_area_ratio, {IS_TOKYO} AS is_tokyo, sale_price_yen, transaction_date
FROM latest"""
