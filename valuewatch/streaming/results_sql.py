"""DuckDB reference queries for the expected output of each streaming job after all input has been processed."""

from valuewatch.plans.common_sql import LOG, PAIRS
from valuewatch.plans.monitoring.decisions_sql import EPISODES
from valuewatch.plans.monitoring.distributions_sql import LATENCY_BOUNDS, PRICE_BOUNDS
from valuewatch.plans.monitoring.drift_sql import SCORE, launch_drift_ctes
from valuewatch.plans.monitoring.ingestion_sql import INGEST_PREDICTION_LOG

STREAM_INGEST_LOG = f"""
SELECT ts_utc::DATE AS event_date, count(*) AS n_rows, count(*) FILTER (status = 'error') AS n_errors,
       count(external_id) AS n_with_id, sum(prediction_yen) AS price_sum,
       min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
FROM ({INGEST_PREDICTION_LOG}) GROUP BY ALL"""

STREAM_REQUEST_COUNTERS = f"""
WITH {LOG}
SELECT coalesce(status, 'unknown') AS status, coalesce(prefecture, 'unknown') AS prefecture,
       coalesce(property_type, 'unknown') AS property_type, count(*) AS n_requests, max(ts) AS last_seen
FROM log GROUP BY ALL"""

STREAM_DAILY_ROLLUP = f"""
WITH {LOG}
SELECT event_date, coalesce(city_ward, 'unknown') AS city_ward, coalesce(property_type, 'unknown') AS property_type,
       count(*) AS n_predictions, avg(latency_ms) AS mean_ms, max(latency_ms) AS max_ms,
       avg(prediction_yen) AS mean_price, min(prediction_yen) AS min_price, max(prediction_yen) AS max_price
FROM log GROUP BY ALL"""

STREAM_REQUEST_RATES = f"""
WITH {LOG},
windows AS (
    SELECT date_trunc('minute', ts) - to_minutes(back) AS window_start, count(*) AS n_requests,
           count(*) FILTER (status = 'success') AS served, count(*) FILTER (status = 'error') AS failed
    FROM (SELECT *, unnest(range(5)) AS back FROM log) GROUP BY ALL)
SELECT window_start, n_requests, served / 300 AS success_per_second, failed / 300 AS error_per_second,
       served / 5 AS predictions_per_minute, served / n_requests AS success_ratio, failed / n_requests AS error_ratio
FROM windows"""

STREAM_PREFECTURE_RATES = f"""
WITH {LOG}
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, coalesce(prefecture, 'unknown') AS prefecture,
       count(*) AS n_predictions, count(*) / 300 AS per_second
FROM log WHERE status = 'success' GROUP BY ALL"""


def _histogram_cte(column: str, bounds: str) -> str:
    return f"""{LOG},
windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS n, avg({column}) AS mean,
           list({column}) AS observed, {bounds} AS bounds
    FROM log WHERE status = 'success' AND {column} IS NOT NULL GROUP BY window_start),
buckets AS (
    SELECT *, if(bucket = 1, 0, bounds[bucket - 1]) AS lo, bounds[bucket] AS hi,
           len([x FOR x IN observed IF bucket > 1 AND x <= bounds[bucket - 1]]) AS below,
           len([x FOR x IN observed IF x <= bounds[bucket]]) AS upto
    FROM (SELECT *, generate_subscripts(bounds, 1) AS bucket FROM windows))"""


def _estimate_quantile(quantile: float) -> str:
    interpolation_sql = f"lo + (hi - lo) * ({quantile} * n - below) / (upto - below)"
    return f"coalesce(arg_min({interpolation_sql}, bucket) FILTER (upto >= {quantile} * n), max(hi))"


STREAM_LATENCY_QUANTILES = f"""
WITH {_histogram_cte("latency_ms", LATENCY_BOUNDS)}
SELECT window_start, n, {_estimate_quantile(0.5)} / 1000 AS p50_seconds, {_estimate_quantile(0.95)} / 1000 AS p95_seconds,
       {_estimate_quantile(0.99)} / 1000 AS p99_seconds
FROM buckets GROUP BY window_start, n"""

STREAM_PRICE_QUANTILES = f"""
WITH {_histogram_cte("prediction_yen", PRICE_BOUNDS)}
SELECT window_start, n, mean AS mean_price, {_estimate_quantile(0.25)} AS p25_price, {_estimate_quantile(0.5)} AS p50_price,
       {_estimate_quantile(0.75)} AS p75_price
FROM buckets GROUP BY window_start, n, mean"""

STREAM_METRIC_FEED = f"""
WITH {LOG}
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, coalesce(status, 'unknown') AS status,
       coalesce(prefecture, 'unknown') AS prefecture, coalesce(property_type, 'unknown') AS property_type,
       count(*) AS n_requests, avg(latency_ms) AS mean_ms, avg(prediction_yen) AS mean_price
FROM log WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(ts) FROM log) - INTERVAL 10 MINUTE GROUP BY ALL"""

STREAM_ALERTS = f"""
WITH {EPISODES}
SELECT alert_name, started_at, due_at AS fired_at,
       CASE WHEN is_over THEN ended_at + INTERVAL 30 SECOND END AS resolved_at
FROM episodes WHERE due_at <= ended_at"""

STREAM_LIVE_MAE = f"""
WITH {PAIRS}
SELECT city_ward, count(*) AS n_matches, avg(abs_error) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM pairs WHERE city_ward IS NOT NULL GROUP BY ALL"""

STREAM_MATCH_OUTCOMES = f"""
WITH {PAIRS}
SELECT id AS external_id, ts AS predicted_at, sold_at, prediction_yen, sale_price_yen, abs_error
FROM pairs WHERE sold_at BETWEEN ts - INTERVAL 180 DAY AND ts + INTERVAL 180 DAY"""

STREAM_DAILY_DRIFT = f"WITH {LOG}, {launch_drift_ctes('event_date')} SELECT period AS event_date, {SCORE} FROM scores"
