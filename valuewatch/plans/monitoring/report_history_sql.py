"""DuckDB SQL equivalents of the `report_history` jobs."""

from valuewatch.plans.common_sql import cell, csv_files, number, stamp

REPORT_RECORDS_CTE = f"""{csv_files("FROM report_files")},
report_records AS (
    SELECT file_name, record_no, {stamp("file_name[7:-5]")} AS report_ts, {cell("feature")} AS feature,
           {cell("type")} AS feature_type, {cell("metric")} AS metric, {number(cell("value"))} AS value,
           {cell("status")} AS status
    FROM csv_records),
drift_files AS (SELECT *, {stamp("file_name[7:-5]")} AS report_ts FROM report_files WHERE file_name GLOB 'drift_*.csv'),
drift_records AS (FROM report_records SEMI JOIN drift_files USING (file_name))"""

SUMMARIES_CTE = """
summaries AS (
    SELECT *, CASE WHEN json_valid(file_text) THEN file_text END::JSON AS summary
    FROM report_files WHERE file_name GLOB 'summary_*.json')"""

MONITOR_SUMMARY_SERIES = f"""
WITH {SUMMARIES_CTE}
SELECT file_name, {stamp("(summary ->> 'generated_at_utc')")} AS report_ts,
       coalesce((summary ->> '$.drift_summary.numeric_alerts')::BIGINT, 0) AS numeric_alerts,
       coalesce((summary ->> '$.drift_summary.categorical_alerts')::BIGINT, 0) AS categorical_alerts,
       numeric_alerts + categorical_alerts AS total_alerts,
       coalesce((summary ->> '$.latency.p50_ms')::DOUBLE, 0) AS p50_ms,
       coalesce((summary ->> '$.latency.p95_ms')::DOUBLE, 0) AS p95_ms,
       row_number() OVER (ORDER BY report_ts DESC, file_name DESC) = 1 AS is_latest
FROM summaries WHERE report_ts IS NOT NULL"""

DRIFT_REPORT_HISTORY = f"""
WITH {REPORT_RECORDS_CTE}
SELECT * EXCLUDE (record_no), if(feature_type = 'numeric' AND status = 'ALERT', 1, 0) AS numeric_alert,
       if(feature_type = 'categorical' AND status = 'ALERT', 1, 0) AS categorical_alert
FROM drift_records"""

DRIFT_REPORT_ROLLUP = f"""
WITH {REPORT_RECORDS_CTE}
SELECT report_ts, count(*) AS n_features, avg(value) AS mean_drift, max(value) AS max_drift,
       count(*) FILTER (status = 'OK') AS n_ok, count(*) FILTER (status = 'WARN') AS n_warn,
       count(*) FILTER (status = 'ALERT') AS n_alert
FROM drift_records WHERE report_ts IS NOT NULL GROUP BY ALL"""

LATEST_DRIFT_REPORT = f"""
WITH {REPORT_RECORDS_CTE}
SELECT (row_number() OVER (ORDER BY value NULLS LAST, feature NULLS LAST, record_no))::INT AS place,
       file_name, feature, metric, value, status
FROM drift_records
WHERE file_name = (SELECT file_name FROM drift_files ORDER BY modified_at DESC, file_name DESC LIMIT 1)"""
