"""DuckDB SQL equivalents of the `reports` jobs."""

from valuewatch.plans.common_sql import LOG, PAIRS, RUNS
from valuewatch.plans.monitoring.accuracy_sql import histogram
from valuewatch.plans.monitoring.drift_sql import TRAILING
from valuewatch.plans.monitoring.report_history_sql import (
    REPORT_RECORDS_CTE,
    SUMMARIES_CTE,
)

MONITOR_RUN = f"""
WITH {PAIRS}, {TRAILING}, recent_pairs AS (FROM pairs WHERE ts >= (SELECT min(ts) FROM last_7_days))
SELECT max(ts) AS window_end, count(latency_ms) AS latency_count, quantile_cont(latency_ms, 0.5) AS p50_ms,
       quantile_cont(latency_ms, 0.95) AS p95_ms, max(latency_ms) AS max_ms,
       (SELECT count(*) FROM scores WHERE scores.status = 'ALERT' AND metric = 'PSI') AS numeric_alerts,
       (SELECT count(*) FROM scores WHERE scores.status = 'ALERT' AND metric = 'JSD') AS categorical_alerts,
       (SELECT count(*) FROM recent_pairs) AS n_matches, (SELECT avg(abs_error) FROM recent_pairs) AS mae,
       (SELECT count(DISTINCT recent_pairs.city_ward) FROM recent_pairs) AS mae_by_ward_rows
FROM last_7_days"""

ANALYSIS_REPORT = f"""
WITH {LOG}, {RUNS}, {REPORT_RECORDS_CTE}, {SUMMARIES_CTE}
SELECT 'daily_volume' AS section, event_date::VARCHAR AS item, count(*)::DOUBLE AS value FROM log GROUP BY ALL
UNION ALL
SELECT 'latency_histogram', bin::VARCHAR, count(latency_ms) FROM {histogram("log", "latency_ms")} GROUP BY ALL
UNION ALL
SELECT 'price_histogram', bin::VARCHAR, count(prediction_yen) FROM {histogram("log", "prediction_yen")} GROUP BY ALL
UNION ALL
SELECT 'model_mae', run_dir, mae FROM runs
UNION ALL
SELECT 'drift', feature, first(value ORDER BY record_no) FROM report_records
WHERE feature IS NOT NULL AND file_name = (
    SELECT string_split(summary ->> 'drift_csv', '/')[-1] FROM summaries
    ORDER BY modified_at DESC, summaries.file_name DESC LIMIT 1)
GROUP BY feature"""
