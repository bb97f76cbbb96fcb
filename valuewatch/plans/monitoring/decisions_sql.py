"""DuckDB SQL equivalents of the `decisions` jobs."""

from valuewatch.plans.common_sql import LOG, PAIRS, RUNS
from valuewatch.plans.monitoring.drift_sql import TRAILING, launch_drift_ctes
from valuewatch.plans.monitoring.report_history_sql import REPORT_RECORDS_CTE

RETRAIN_TRIGGERS = f"""
WITH {PAIRS}, {RUNS}, {REPORT_RECORDS_CTE},
drifted AS (FROM drift_records WHERE value > 0.1 AND report_ts = (SELECT max(report_ts) FROM drift_files)),
daily AS (SELECT event_date, count(*) AS n FROM log GROUP BY ALL),
readings AS (
    SELECT 'psi_drift' AS trigger_name, count(*)::DOUBLE AS observed, 0::DOUBLE AS threshold
    FROM drifted WHERE metric = 'PSI'
    UNION ALL SELECT 'jsd_drift', count(*), 0 FROM drifted WHERE metric = 'JSD'
    UNION ALL SELECT 'mae_degraded', avg(abs_error), (SELECT 1.2 * mae FROM first_run) FROM pairs
    UNION ALL SELECT 'volume_spike', avg(n), (SELECT 2 * avg(n) FROM daily)
    FROM (FROM daily ORDER BY event_date DESC LIMIT 3))
SELECT *, coalesce(observed > threshold, false) AS fired FROM readings"""

ALERT_GRID = f"""
WITH {PAIRS}, {RUNS}, {TRAILING},
readings AS (
    SELECT 'latency_p95' AS metric, quantile_cont(latency_ms, 0.95) AS value, 50 AS warn, 100 AS alert FROM last_7_days
    UNION ALL SELECT 'psi', max(value), 0.1, 0.25 FROM scores WHERE metric = 'PSI'
    UNION ALL SELECT 'jsd', max(value), 0.15, 0.3 FROM scores WHERE metric = 'JSD'
    UNION ALL SELECT 'error_rate', avg(if(status = 'error', 1, 0)), 0.01, 0.05 FROM last_7_days
    UNION ALL SELECT 'mae_increase', avg(abs_error) / (SELECT nullif(mae, 0) FROM first_run) - 1, 0.1, 0.2
    FROM pairs WHERE ts >= (SELECT min(ts) FROM last_7_days))
SELECT metric, value, CASE WHEN value > alert THEN 'ALERT' WHEN value > warn THEN 'WARN' ELSE 'OK' END AS status
FROM readings"""

MONTHLY_RETRAIN_RULE = f"""
WITH {PAIRS}, {launch_drift_ctes("month_start")},
wards AS (
    SELECT month_start, city_ward, count(*) AS n, avg(abs_error) AS mae
    FROM pairs WHERE city_ward IS NOT NULL GROUP BY ALL),
major AS (FROM wards QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY n DESC, city_ward) <= 10),
worse AS (
    SELECT major.month_start FROM major JOIN wards earlier USING (city_ward)
    WHERE earlier.month_start + INTERVAL 1 MONTH = major.month_start AND major.mae > 1.15 * earlier.mae),
monthly AS (
    SELECT month_start, (SELECT count(*) FROM scores WHERE period = month_start AND status = 'ALERT') AS drift_alerts,
           (SELECT count(*) FROM worse WHERE worse.month_start = timed.month_start) AS worse_wards, p95_ms
    FROM (SELECT month_start, quantile_cont(latency_ms, 0.95) AS p95_ms FROM log GROUP BY ALL) timed)
SELECT *, drift_alerts > 3 OR worse_wards > 0 OR coalesce(p95_ms, 0) > 100 AS retrain FROM monthly"""

EPISODES = f"""{LOG},
slots AS (
    SELECT ceil(epoch_us(ts) / 30e6)::BIGINT AS tick, count(*) AS n, count(*) FILTER (status = 'error') AS failed,
           count(latency_ms) FILTER (status = 'success') AS timed,
           count(*) FILTER (status = 'success' AND latency_ms <= 50) AS fast
    FROM log GROUP BY ALL),
verdicts AS (
    SELECT tick, sum(fast) OVER seen < 0.95 * sum(timed) OVER seen AS high_latency,
           sum(failed) OVER seen > 0.01 * sum(n) OVER seen AS high_error_rate,
           coalesce(sum(n) OVER seen, 0) < 30 AS low_volume
    FROM (SELECT unnest(range(min(tick), max(tick) + 1)) AS tick FROM slots) LEFT JOIN slots USING (tick)
    WINDOW seen AS (ORDER BY tick ROWS 9 PRECEDING)),
holding AS (
    SELECT alert_name, tick, tick - row_number() OVER (PARTITION BY alert_name ORDER BY tick) AS run
    FROM verdicts UNPIVOT (holds FOR alert_name IN (high_latency, high_error_rate, low_volume)) WHERE holds),
episodes AS (
    SELECT alert_name, make_timestamp(min(tick) * 30000000) AS started_at,
           make_timestamp(max(tick) * 30000000) AS ended_at, max(tick) < (SELECT max(tick) FROM slots) AS is_over,
           started_at + to_minutes(if(alert_name = 'low_volume', 10, 5)) AS due_at
    FROM holding GROUP BY alert_name, run)"""

ALERT_EPISODES = f"""
WITH {EPISODES}
SELECT alert_name, started_at, ended_at, CASE WHEN due_at <= ended_at THEN due_at END AS fired_at FROM episodes"""
