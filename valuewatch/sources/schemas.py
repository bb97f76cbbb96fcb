"""Explicit schemas for the input tables. Schemas are never inferred, so missing columns are read as null."""

REQUEST_FIELDS = {
    "external_id": "string",
    "prefecture": "string",
    "city_ward": "string",
    "property_type": "string",
    "building_structure": "string",
    "building_age_years": "double",
    "effective_area_m2": "double",
    "coverage_ratio": "double",
    "floor_area_ratio": "double",
}
_REQUEST_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in REQUEST_FIELDS.items())

TABLE_SCHEMAS = {
    "prediction_log": f"""
        ts_utc timestamp, request struct<{_REQUEST_SCHEMA}>, prediction_yen double, model_tag string,
        latency_ms double, external_id string, status string""",
    "flat_log": f"""
        line_id bigint, ts_utc timestamp, {_REQUEST_SCHEMA}, prediction_yen double, model_tag string,
        latency_ms double, status string, has_request boolean""",
    "log_lines": "line_id bigint, log_file string, line_text string",
    "price_requests": f"request_id bigint, received_at timestamp, api_version int, {_REQUEST_SCHEMA}",
    "actuals": "external_id string, sale_price_yen double, ts_utc timestamp, city_ward string, delivered_on date",
    "trades": """
        trade_id bigint, prefecture string, municipality string, district_name string, trade_price string,
        area string, total_floor_area string, building_year string, structure_raw string, coverage_ratio string,
        floor_area_ratio string, city_planning string, period_raw string, type_raw string, remarks string""",
    "trade_files": "file_name string, file_text string",
    "trade_responses": """
        response_id bigint, page_id bigint, city_code string, from_period int, to_period int,
        fetched_at timestamp, http_status int, body_text string""",
    "index_trades": """
        record_id bigint, source_file string, prefecture string, city_ward string, property_type string,
        building_structure string, transaction_date string, build_year double, exclusive_area_m2 double,
        ward_price_index_t double, sale_price_yen double""",
    "prefectures": "pref_code string, pref_name string",
    "municipalities": "city_code string, city_name string, pref_code string",
    "model_runs": """
        run_dir string, tag string, saved_at_utc string,
        test_metrics struct<mae double, rmse double, mape double, train_seconds double>""",
    "report_files": "file_name string, modified_at timestamp, file_text string",
}
