"""DuckDB SQL equivalents of the `accuracy` jobs."""

from valuewatch.plans.common_sql import LOG, PAIRS, RUNS, finite
from valuewatch.plans.monitoring.distributions_sql import price_band


def histogram(table: str, column: str) -> str:
    """Build SQL that splits a column's range into 30 equal-width bins and left-joins each bin to its rows."""
    return f"""(
    SELECT bin::INT AS bin, lo + ((bin - 1) * (hi - lo)) / 30 AS lower_edge,
           if(bin = 30, hi, lo + (bin * (hi - lo)) / 30) AS upper_edge
    FROM (SELECT *, unnest(range(1, 31)) AS bin
          FROM (SELECT if(min({column}) = max({column}), 0.5, 0)::DOUBLE AS margin, min({column}) - margin AS lo,
                       max({column}) + margin AS hi
                FROM {table} HAVING count({column}) > 0))
) LEFT JOIN {table} ON {column} >= lower_edge AND ({column} < upper_edge OR bin = 30)"""


MATCH_ACTUALS = f"""
WITH {PAIRS}
SELECT id AS external_id, ts AS predicted_at, sold_at, city_ward, city_ward_actual, model_tag, prediction_yen,
       sale_price_yen, abs_error, pct_error
FROM pairs"""

UNMATCHED_ACTUALS = f"""
WITH {LOG}
SELECT external_id, {finite("sale_price_yen")} AS sale_price_yen, ts_utc::TIMESTAMP AS ts_utc, city_ward, delivered_on
FROM actuals WHERE NOT EXISTS (SELECT 1 FROM log WHERE id = external_id)"""

MAE_BY_WARD = f"""
WITH {PAIRS}
SELECT city_ward, count(*) AS n_matches, avg(abs_error) AS mae
FROM pairs WHERE city_ward IS NOT NULL AND ts >= (SELECT min(ts) FROM last_30_days) GROUP BY ALL"""

MAE_BY_SEGMENT = f"""
WITH {PAIRS}
SELECT month_start, city_ward, property_type, count(*) AS n_matches, avg(abs_error) AS mae, avg(miss) AS bias
FROM pairs WHERE city_ward IS NOT NULL AND property_type IS NOT NULL GROUP BY ALL"""

HIGH_MAE_WARDS = f"""
WITH {PAIRS}
SELECT city_ward, count(*) AS n_matches, avg(abs_error) AS mae, median(sale_price_yen) AS median_price
FROM pairs WHERE city_ward IS NOT NULL GROUP BY ALL HAVING mae > 0.2 * median_price"""

RESIDUAL_HISTOGRAM = f"""
WITH {PAIRS}
SELECT bin, lower_edge, upper_edge, count(miss) AS n, avg(sale_price_yen) AS mean_actual,
       avg(prediction_yen) AS mean_predicted
FROM {histogram("pairs", "miss")} GROUP BY ALL"""

ACTUAL_VS_PREDICTED = f"""
WITH {PAIRS}
SELECT {price_band("prediction_yen")} AS predicted_band, {price_band("sale_price_yen")} AS actual_band,
       count(*) AS n_matches, avg(abs_error) AS mae, avg(miss) AS bias
FROM pairs GROUP BY ALL"""

FRESH_MATCH_ACCURACY = f"""
WITH {PAIRS}
SELECT coalesce(property_type, 'unknown') AS property_type,
       count(*) FILTER (sold_at <= ts + INTERVAL 6 MONTH) AS n_fresh,
       count(*) FILTER (sold_at > ts + INTERVAL 6 MONTH) AS n_stale, count(*) FILTER (sold_at IS NULL) AS n_undated,
       avg(abs_error) FILTER (sold_at <= ts + INTERVAL 6 MONTH) AS mae
FROM pairs GROUP BY ALL"""

METRICS_BY_MODEL_TAG = f"""
WITH {PAIRS},
traffic AS (
    SELECT month_start, coalesce(model_tag, 'unknown') AS model_tag,
           count(*) AS n_predictions, avg(latency_ms) AS mean_ms
    FROM log GROUP BY ALL),
errors AS (
    SELECT month_start, coalesce(model_tag, 'unknown') AS model_tag, count(*) AS n, avg(abs_error) AS mae,
           sqrt(avg(miss * miss)) AS rmse, avg(pct_error) AS mape
    FROM pairs GROUP BY ALL)
SELECT traffic.*, coalesce(n, 0) AS n_matches, mae, rmse, mape
FROM traffic LEFT JOIN errors USING (month_start, model_tag)"""

METRICS_BY_PRODUCTION_RUN = f"""
WITH {PAIRS}, {RUNS},
takeovers AS (SELECT saved_at, max(run_dir) AS run_dir FROM judged_runs WHERE promoted GROUP BY ALL),
served AS (SELECT run_dir, abs_error FROM pairs ASOF JOIN takeovers ON ts >= saved_at)
SELECT run_dir, saved_at, mae AS test_mae, count(abs_error) AS n_matches, avg(abs_error) AS live_mae,
       coalesce(live_mae > 1.2 * mae, false) AS degraded
FROM judged_runs LEFT JOIN served USING (run_dir) WHERE promoted GROUP BY run_dir, saved_at, mae"""
