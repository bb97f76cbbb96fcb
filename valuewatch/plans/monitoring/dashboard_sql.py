"""DuckDB SQL equivalents of the `dashboard` jobs, for the default date range."""

from valuewatch.plans.common_sql import LOG, PAIRS
from valuewatch.plans.monitoring.accuracy_sql import histogram


def _dashboard_filter_ctes(table: str) -> str:
    return f"""
shown AS (FROM {table} WHERE event_date >= (SELECT max(event_date) FROM log) - 7),
by_type AS (FROM shown WHERE property_type != 'All' UNION ALL SELECT * REPLACE ('All' AS property_type) FROM shown),
filtered AS (FROM by_type WHERE city_ward != 'All' UNION ALL SELECT * REPLACE ('All' AS city_ward) FROM by_type)"""


DASHBOARD_REFRESH = f"""
WITH {LOG}, {_dashboard_filter_ctes("log")}
SELECT city_ward, property_type, count(*) AS n_predictions, quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, avg(latency_ms) AS mean_ms, avg(prediction_yen) AS mean_price,
       min(prediction_yen) AS min_price, max(prediction_yen) AS max_price,
       round((mean_ms * 0.0000166667 * 0.5 / 1000 + 0.0000002) * 1000, 4) AS cost_per_1k
FROM filtered GROUP BY city_ward, property_type"""

FILTER_OPTIONS = f"""
WITH {LOG}, {_dashboard_filter_ctes("log")}
SELECT filter_name, choice, count(*) AS n_predictions
FROM shown UNPIVOT (choice FOR filter_name IN (city_ward, property_type)) GROUP BY ALL"""

DASHBOARD_HISTOGRAMS = f"""
WITH {LOG}, {_dashboard_filter_ctes("log")}
SELECT 'latency_ms' AS column_name, bin, lower_edge, upper_edge, count(latency_ms) AS n
FROM {histogram("shown", "latency_ms")} GROUP BY ALL
UNION ALL
SELECT 'prediction_yen', bin, lower_edge, upper_edge, count(prediction_yen)
FROM {histogram("shown", "prediction_yen")} GROUP BY ALL"""

TOP_WARDS = f"""
WITH {LOG}, {_dashboard_filter_ctes("log")}
SELECT property_type, (row_number() OVER (PARTITION BY property_type ORDER BY n DESC, city_ward))::INT AS place,
       city_ward, n AS n_predictions
FROM (SELECT property_type, city_ward, count(*) AS n FROM by_type WHERE city_ward IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

LIVE_METRICS = f"""
WITH {PAIRS}, {_dashboard_filter_ctes("pairs")}
SELECT city_ward, property_type, count(*) AS n_matches, avg(abs_error) AS mae, sqrt(avg(miss * miss)) AS rmse,
       avg(pct_error) AS mape, median(abs_error) AS median_error
FROM filtered GROUP BY ALL"""

BEST_WORST_WARDS = f"""
WITH {PAIRS}, {_dashboard_filter_ctes("pairs")},
wards AS (SELECT city_ward, count(*) AS n_matches, avg(abs_error) AS mae
          FROM shown WHERE city_ward IS NOT NULL GROUP BY ALL)
SELECT 'best' AS side, (row_number() OVER (ORDER BY mae, city_ward))::INT AS place, * FROM wards QUALIFY place <= 3
UNION ALL
SELECT 'worst', (row_number() OVER (ORDER BY mae DESC, city_ward))::INT AS place, * FROM wards QUALIFY place <= 3"""
