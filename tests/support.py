"""Test data builders and result comparison helpers. All names, places and prices are synthetic."""

import json
import math
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from valuewatch.catalog import iter_job_modules, jobs
from valuewatch.sources.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)
DEFAULT_PROPERTY = {
    "external_id": "a",
    "prefecture": "東京都",
    "city_ward": "柊沢区",
    "property_type": "マンション",
    "building_structure": "RC",
    "building_age_years": 10.0,
    "effective_area_m2": 60.0,
    "coverage_ratio": 60.0,
    "floor_area_ratio": 200.0,
}


def at(**offset):
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def prediction(ts_utc=START, **fields):
    request = {
        name: fields.pop(name, default) for name, default in DEFAULT_PROPERTY.items()
    }
    defaults = {
        "prediction_yen": 50e6,
        "model_tag": "ridge",
        "latency_ms": 3.0,
        "status": "success",
    }
    return {"ts_utc": ts_utc, "request": request, **defaults, **fields}


def sale(external_id="a", sale_price_yen=60e6, **fields):
    defaults = {
        "ts_utc": at(days=10),
        "city_ward": "柊沢区",
        "delivered_on": date(2025, 3, 17),
    }
    return {
        "external_id": external_id,
        "sale_price_yen": sale_price_yen,
        **defaults,
        **fields,
    }


def make_price_request(request_id, **fields):
    return {
        "request_id": request_id,
        "received_at": at(hours=request_id),
        "api_version": 1,
        **DEFAULT_PROPERTY,
        **fields,
    }


def make_trade(trade_id, **fields):
    return {
        "trade_id": trade_id,
        "prefecture": "東京都",
        "municipality": "柊沢区",
        "trade_price": "50000000",
        "area": "100",
        "total_floor_area": "80",
        "building_year": "2010",
        "structure_raw": "木造",
        "coverage_ratio": "60",
        "floor_area_ratio": "200",
        "period_raw": "2022年第1四半期",
        "type_raw": "中古戸建",
        **fields,
    }


def make_response(response_id, records, **fields):
    return {
        "response_id": response_id,
        "page_id": response_id,
        "city_code": "13701",
        "from_period": 20221,
        "to_period": 20222,
        "fetched_at": at(hours=response_id),
        "http_status": 200,
        "body_text": json.dumps({"status": "OK", "data": records}, ensure_ascii=False),
        **fields,
    }


def make_model_run(saved_at_utc, mae, run_dir=None, tag="ridge", **metrics):
    test_metrics = {
        "mae": mae,
        "rmse": 9e6,
        "mape": 15.0,
        "train_seconds": 1.0,
        **metrics,
    }
    run_dir = run_dir or f"{saved_at_utc}_{tag}"
    return {
        "run_dir": run_dir,
        "tag": tag,
        "saved_at_utc": saved_at_utc,
        "test_metrics": test_metrics,
    }


def append_rows(data_dir, **tables):
    """Append one Parquet file to each named table in `data_dir` and return the directory path as a string."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def read_json(path):
    return json.loads(Path(path).read_text(encoding="utf-8"))


def get_reference_queries():
    """Return the DuckDB reference queries by job name, from the `_sql` module constants named after a job."""
    job_names = jobs()
    return {
        name.lower(): query
        for module in iter_job_modules()
        if module.__name__.endswith("_sql")
        for name, query in vars(module).items()
        if name.isupper() and name.lower() in job_names
    }


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '**/*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def _as_arrow(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    timestamp_type = pa.timestamp("us", "UTC")
    column_types = [
        timestamp_type if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, column_types)))


def records(result):
    """Return the rows of a DataFrame or Arrow table as dictionaries, with timestamps in UTC."""
    return _as_arrow(result).to_pylist()


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def to_sorted_tuples(result, *columns):
    """Return the rows as a sorted list of tuples, optionally selecting only `columns`."""
    return sorted(
        (tuple(row[name] for name in columns or row) for row in records(result)),
        key=_sort_key,
    )


def _is_close(first, second):
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-10)
    return first == second


def _get_type_name(field):
    return (
        f"list<{field.type.value_type}>"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def assert_same_rows(actual, expected):
    """Assert that both results have the same columns, types and rows, ignoring row order and floating-point error."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert [(f.name, _get_type_name(f)) for f in actual.schema] == [
        (f.name, _get_type_name(f)) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
