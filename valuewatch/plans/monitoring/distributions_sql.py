"""DuckDB SQL equivalents of the exact (non-approximate) `distributions` jobs."""

from valuewatch.plans.common_sql import LOG

LATENCY_BOUNDS = "[1, 2.5, 5, 7.5, 10, 25, 50, 75, 100, 250, 500, 1000]::DOUBLE[]"
PRICE_BOUNDS = "[10e6, 25e6, 50e6, 75e6, 100e6, 150e6, 200e6, 500e6]::DOUBLE[]"


def price_band(price_expr: str) -> str:
    """Return the SQL expression for a price's 1-based bucket index. Upper bounds are inclusive."""
    return (
        f"(1 + len([bound FOR bound IN {PRICE_BOUNDS} IF bound < {price_expr}]))::INT"
    )


LATENCY_TREND = f"""
WITH {LOG}
SELECT event_date, count(*) AS n, avg(latency_ms) AS mean_ms, quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, quantile_cont(latency_ms, 0.99) AS p99_ms, max(latency_ms) AS max_ms,
       p95_ms > 100 AS is_alert
FROM log WHERE latency_ms IS NOT NULL GROUP BY event_date"""

PRICE_BOX = f"""
WITH {LOG}
SELECT property_type, count(*) AS n, min(prediction_yen) AS min_price, quantile_cont(prediction_yen, 0.25) AS q1,
       median(prediction_yen) AS median_price, quantile_cont(prediction_yen, 0.75) AS q3,
       max(prediction_yen) AS max_price
FROM log WHERE property_type IS NOT NULL AND prediction_yen IS NOT NULL GROUP BY ALL"""

PRICE_WARD_HEATMAP = f"""
WITH {LOG}
SELECT *, n_predictions / sum(n_predictions) OVER (PARTITION BY city_ward) AS share
FROM (SELECT city_ward, {price_band("prediction_yen")} AS band, count(*) AS n_predictions
      FROM log WHERE city_ward IS NOT NULL AND prediction_yen IS NOT NULL GROUP BY ALL)"""

METRIC_BUCKETS = f"""
WITH {LOG},
observed AS (
    SELECT 'latency' AS metric, ts, status, latency_ms AS x, {LATENCY_BOUNDS} AS bounds, 1000 AS unit FROM log
    UNION ALL SELECT 'price', ts, status, prediction_yen, {PRICE_BOUNDS}, 1 FROM log)
SELECT metric, date_trunc('hour', ts) AS hour_start, bucket::INT AS bucket, bounds[bucket] / unit AS upper_bound,
       count(*) FILTER (x <= coalesce(bounds[bucket], x)) AS n_cumulative
FROM (SELECT *, unnest(range(1, len(bounds) + 2)) AS bucket FROM observed WHERE status = 'success' AND x IS NOT NULL)
GROUP BY ALL"""
