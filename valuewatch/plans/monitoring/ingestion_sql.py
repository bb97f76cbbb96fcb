"""DuckDB SQL equivalents of the `ingestion` jobs."""

from valuewatch.plans.common_sql import number

PARSED_LINES_CTE = """
objects AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^[[:space:]]*[{]')
                   THEN line_text END::JSON AS record
    FROM log_lines),
lines AS (
    SELECT *, record ->> 'ts_utc' AS time_text,
           CASE WHEN regexp_full_match(time_text,
                    '[0-9]{4}(-[0-9]{2}){2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]+)?Z?')
                THEN try_cast(rtrim(time_text, 'Z') AS TIMESTAMP) END AS ts_utc
    FROM objects)"""


def _json_number(json_path: str) -> str:
    return number(f"(record ->> '$.{json_path}')")


INGEST_PREDICTION_LOG = f"""
WITH {PARSED_LINES_CTE}
SELECT line_id, ts_utc, coalesce(record ->> '$.request.external_id', record ->> 'external_id') AS external_id,
       record ->> '$.request.prefecture' AS prefecture, record ->> '$.request.city_ward' AS city_ward,
       record ->> '$.request.property_type' AS property_type,
       record ->> '$.request.building_structure' AS building_structure,
       {_json_number("request.building_age_years")} AS building_age_years,
       {_json_number("request.effective_area_m2")} AS effective_area_m2,
       {_json_number("request.coverage_ratio")} AS coverage_ratio, {_json_number("request.floor_area_ratio")} AS floor_area_ratio,
       {_json_number("prediction_yen")} AS prediction_yen, record ->> 'model_tag' AS model_tag,
       {_json_number("latency_ms")} AS latency_ms, coalesce(record ->> 'status', 'success') AS status
FROM lines WHERE ts_utc IS NOT NULL"""

LOG_LINE_QUALITY = f"""
WITH {PARSED_LINES_CTE}
SELECT log_file, count(*) AS n_lines, count(*) FILTER (regexp_full_match(line_text, '[[:space:]]*')) AS n_blank,
       n_lines - n_blank - count(record) AS n_malformed, count(record) - count(ts_utc) AS n_bad_time,
       count(ts_utc) AS n_usable,
       count(ts_utc) FILTER (json_type(record, '$.request') IS DISTINCT FROM 'OBJECT') AS n_without_request
FROM lines GROUP BY log_file"""
