"""Scalar expressions and common table expressions (CTEs) shared by the DuckDB reference queries.

The queries expect each input table to be registered as a view of the same name, and the time zone to be UTC.
"""


def number(text: str) -> str:
    """Return SQL that parses a numeric string, yielding null for invalid input."""
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(trim({text}) AS DOUBLE)) THEN try_cast(trim({text}) AS DOUBLE) END"""


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def stamp(text: str) -> str:
    """Return SQL that parses a file timestamp, yielding null for invalid input."""
    matches_format = f"regexp_full_match({text}, '[0-9]{{8}}T[0-9]{{6}}Z')"
    return f"CASE WHEN {matches_format} THEN try_strptime({text}, '%Y%m%dT%H%M%SZ') END"


AGE_BUCKET = """CASE WHEN building_age_years <= -1 THEN NULL WHEN building_age_years <= 5 THEN '0-5'
    WHEN building_age_years <= 10 THEN '5-10' WHEN building_age_years <= 20 THEN '10-20'
    WHEN building_age_years <= 999 THEN '20+' END"""

IS_TOKYO = "CASE WHEN prefecture LIKE '%東京%' THEN 1 ELSE 0 END"

LOG = f"""
log AS (
    SELECT ts_utc::TIMESTAMP AS ts, ts_utc::DATE AS event_date, date_trunc('month', ts_utc)::DATE AS month_start,
           coalesce(request.external_id, external_id) AS id, request IS NOT NULL AS has_request,
           request.prefecture, request.city_ward, request.property_type, request.building_structure,
           {finite("request.effective_area_m2")} AS effective_area_m2,
           {finite("request.building_age_years")} AS building_age_years,
           {finite("request.coverage_ratio")} AS coverage_ratio,
           {finite("request.floor_area_ratio")} AS floor_area_ratio,
           {finite("prediction_yen")} AS prediction_yen, {finite("latency_ms")} AS latency_ms, model_tag, status
    FROM prediction_log WHERE ts_utc IS NOT NULL),
last_7_days AS (SELECT * FROM log WHERE ts > (SELECT max(ts) FROM log) - INTERVAL 7 DAY),
last_30_days AS (SELECT * FROM log WHERE ts > (SELECT max(ts) FROM log) - INTERVAL 30 DAY),
first_30_days AS (SELECT * FROM log WHERE ts < (SELECT min(ts) FROM log) + INTERVAL 30 DAY)"""

PAIRS = f"""{LOG},
pairs AS (
    SELECT log.*, a.sale_price_yen, a.ts_utc::TIMESTAMP AS sold_at, a.city_ward AS city_ward_actual,
           a.sale_price_yen - prediction_yen AS miss, abs(miss) AS abs_error,
           100 * abs_error / nullif(a.sale_price_yen, 0) AS pct_error
    FROM log JOIN actuals a ON log.id = a.external_id
    WHERE prediction_yen IS NOT NULL AND isfinite(a.sale_price_yen))"""

RUNS = f"""
runs AS (
    SELECT run_dir, tag, {stamp("saved_at_utc")} AS saved_at, test_metrics.mae,
           {finite("test_metrics.rmse")} AS rmse, {finite("test_metrics.mape")} AS mape
    FROM model_runs WHERE saved_at IS NOT NULL AND isfinite(test_metrics.mae)),
judged_runs AS (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM runs earlier
        WHERE (earlier.saved_at, earlier.run_dir) < (runs.saved_at, runs.run_dir) AND earlier.mae <= runs.mae
    ) AS promoted
    FROM runs),
first_run AS (SELECT * FROM runs ORDER BY saved_at, run_dir LIMIT 1)"""


def csv_files(files_query: str) -> str:
    """Return CTEs that parse files into `csv_files` (with `header`) and `csv_records` (adds `record_no` and `cells`)."""
    return rf"""
csv_rows AS (
    SELECT * EXCLUDE (file_text), [
        [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)]
        FOR line IN regexp_extract_all(ltrim(file_text, chr(65279)), '(?:"[^"]*"|[^\r\n])+')] AS lines
    FROM ({files_query})),
csv_files AS (SELECT *, coalesce([trim(name, ' ') FOR name IN lines[1]], []) AS header FROM csv_rows),
csv_records AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines[2:], 1) AS record_no, unnest(lines[2:]) AS cells
    FROM csv_files)"""


def header_position(*choices: str) -> str:
    """Return SQL for the position of the first of `choices` found in a file's header."""
    return (
        "coalesce("
        + ", ".join(f"list_position(header, '{choice}')" for choice in choices)
        + ")"
    )


def cell(*choices: str) -> str:
    """Return SQL that extracts a record's value for the first of `choices` found in its file's header."""
    return f"nullif(cells[{header_position(*choices)}], '')"
