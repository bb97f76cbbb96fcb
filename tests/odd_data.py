"""Small edge-case datasets for every table: nulls, duplicates, ties, boundary values and malformed text.

All data, including the corrupted text, is synthetic and generated for the tests.
"""

import csv
import io
import json
import math
import random
from datetime import date, timedelta

from tests.support import (
    DEFAULT_PROPERTY,
    append_rows,
    at,
    make_model_run,
    make_response,
)
from valuewatch.operators.trade_files import HEADER_CHOICES

NAN, INF = math.nan, math.inf
IDS = [None, "", " a", "A", *"aaaaaaaabcdefghijkl"]
PREFECTURES = [
    None,
    "",
    "東京都",
    "東京都",
    "東京",
    "朧都府",
    "朧都",
    "府川県",
    " 楠汐県",
    "unknown",
]
WARDS = [
    None,
    "",
    "All",
    "unknown",
    "outside",
    "a=b",
    'say "hi", twice',
    "𠮷区",
    "ｱ区",
    *(f"{n}区" for n in "甲甲甲乙丙丁戊"),
]
TYPES = [None, "", "All", "ﾏﾝｼｮﾝ", *["マンション", "戸建て", "土地"] * 4]
STRUCTURES = [
    None,
    "",
    "rc",
    "鉄骨",
    "鉄骨造",
    "その他",
    "鉄骨鉄筋コンクリート",
    "ブロック造",
    *["RC", "SRC", "木造"] * 3,
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "1,200",
    "35d",
    "2F",
    "60%",
    "１２",
    "NaN",
    "inf",
    "1e999",
    "0x10",
    "7\n",
    "-",
]
PERIODS = [None, "平成30年", "2023", "2023年第３四半期", "1999 Q1", "2021\nQ2"] + [
    template.format(year, quarter)
    for template in ("{}年第{}四半期", "{}{}.0")
    for year in (2020, 2021, 2023)
    for quarter in (1, 2, 3, 4)
]
TYPE_LABELS = [
    None,
    "",
    "宅地(土地と建物)",
    "Island home",
    "中古マンション等",
    "CONDO",
    "共同住宅",
    "Detached",
    "戸建",
    "その他",
]
REAL_DATES = ["2023-05-01", "2024-02-29", "2024-03-01", "2024-08-31"]
DATES = [None, "", "2023-02-30", "2023-1-5", " 2023-01-05", *REAL_DATES * 3]


def _generate_numeric_string(pick, *valid_values):
    return pick(INVALID_NUMBERS) if pick(range(8)) == 0 else pick(valid_values)


def _generate_request(pick):
    return {
        "external_id": pick(IDS),
        "prefecture": pick(PREFECTURES),
        "city_ward": pick(WARDS),
        "property_type": pick(TYPES),
        "building_structure": pick(STRUCTURES),
        "building_age_years": pick(
            [
                None,
                NAN,
                -1.0,
                -0.5,
                0.0,
                5.0,
                5.1,
                10.0,
                12.0,
                20.0,
                33.0,
                999.0,
                1000.0,
            ]
        ),
        "effective_area_m2": pick([None, INF, 0.0, 3.0, 10.0, 15.0, 55.0, 70.5, 100.0]),
        "coverage_ratio": pick([None, NAN, 0.0, 60.0, 60.0, 80.0, 100.0, 100.5]),
        "floor_area_ratio": pick([None, None, -INF, 200.0, 200.0, 1000.0]),
    }


def _generate_prediction_log(pick):
    def make_row(ts_utc, **overrides):
        return {
            "ts_utc": ts_utc,
            "request": (
                None
                if pick(range(25)) == 0
                else {**_generate_request(pick), **overrides}
            ),
            "prediction_yen": pick(
                [None, NAN, -2e6, 0.0, 10e6, 25e6, 31e6, 47.5e6, 75e6, 500e6, 900e6]
            ),
            "model_tag": pick([None, "unknown", "ridge", "xgb"]),
            "latency_ms": pick(
                [
                    None,
                    INF,
                    -1.0,
                    0.0,
                    1.0,
                    2.5,
                    3.0,
                    3.0,
                    7.0,
                    50.0,
                    50.5,
                    130.0,
                    1000.0,
                    4000.0,
                ]
            ),
            "external_id": pick(IDS),
            "status": pick([None, "Error", "error", *["success"] * 7]),
        }

    # The launch period has two null features and a constant one; on day 40, a categorical and a numeric are all null.
    launch_overrides = {
        "floor_area_ratio": None,
        "building_structure": None,
        "coverage_ratio": 60.0,
    }
    rows = [
        make_row(at(days=pick(range(30)), minutes=pick(range(3))), **launch_overrides)
        for _ in range(150)
    ]
    rows += [
        make_row(at(), **launch_overrides),
        make_row(at(days=30, microseconds=-1), **launch_overrides),
        make_row(at(days=30)),
        make_row(None),
        make_row(None),
    ]
    rows += [
        make_row(
            at(days=40, seconds=second), property_type=None, effective_area_m2=None
        )
        for second in range(5)
    ]
    rows += [make_row(at(days=50, seconds=pick(range(-600, 600)))) for _ in range(300)]
    rows += [
        make_row(at(days=pick(range(95, 131)), seconds=-pick([0, 30, 4000])))
        for _ in range(300)
    ]
    rows += [
        make_row(at(days=days, microseconds=offset))
        for days in (100, 123)
        for offset in (0, 1)
    ]
    rows += [
        make_row(
            at(days=130),
            floor_area_ratio=0.5,
            effective_area_m2=5000.0,
            city_ward="新区",
        )
    ]
    return rows + [rows[-20]] * 40


def _generate_actuals(pick):
    timestamps = [
        None,
        at(days=-200),
        at(days=20),
        at(days=125),
        at(days=180),
        at(days=184),
        at(days=184, minutes=1),
    ]
    rows = [
        {
            "external_id": pick([*IDS, *"xyz"]),
            "sale_price_yen": pick(
                [None, NAN, INF, 0.0, -5e6, 20e6, 30e6, 30e6, 48e6, 800e6]
            ),
            "ts_utc": pick(timestamps),
            "city_ward": pick(WARDS),
            "delivered_on": date(2025, 3, 3) + timedelta(weeks=pick(range(3))),
        }
        for _ in range(70)
    ]
    return rows + rows[:10]


def _generate_price_requests(pick):
    rows = [
        {
            "request_id": request_id,
            "received_at": at(hours=pick(range(100))),
            "api_version": pick([1, 2, 3]),
            **_generate_request(pick),
        }
        for request_id in range(400)
    ]
    return rows + rows[:60]


def _generate_log_lines(pick):
    def make_line():
        valid_timestamp = pick(
            [
                "2025-03-01T23:59:59",
                "2025-03-02T00:00:00.5",
                "2025-03-02T15:00:00.123456Z",
                "2025-04-30T01:02:03Z",
            ]
        )
        invalid_timestamp = pick(
            [
                None,
                "",
                20250301,
                "2025-02-30T00:00:00",
                "2025-03-01T24:00:00",
                "2025-03-01 10:00:00",
                "2025-03-01",
            ]
        )
        record = {
            "ts_utc": pick([valid_timestamp] * 5 + [invalid_timestamp]),
            "request": pick(
                [_generate_request(pick)] * 8
                + [
                    None,
                    {},
                    "",
                    "text",
                    json.dumps(DEFAULT_PROPERTY),
                    [DEFAULT_PROPERTY],
                    7,
                ]
            ),
            "prediction_yen": pick(
                [None, NAN, -INF, 31e6, 47500000, " 2.5e7 ", True, [1]]
            ),
            "model_tag": pick([None, "", "ridge"]),
            "latency_ms": pick([3, 3.25, "7.5", "n/a", "7d", {"ms": 1}]),
            "external_id": pick(IDS),
            "status": pick([None, "", "error", "success"]),
            "client": {"ts_utc": "never", "note": "}{"},
        }
        text = json.dumps(
            {name: value for name, value in record.items() if pick(range(12))},
            ensure_ascii=pick([0, 1]),
        )
        malformed_lines = [
            text[:-1],
            text[:40],
            text * 2,
            f"{text},{text}",
            f"{text}}}",
            f"{text} x",
            f"[{text}]",
        ]
        malformed_lines += ["null", "7", "", " \t"]
        return pick(
            [text] * 6
            + [f"  {text} ", pick([*malformed_lines, text.replace('"', "'")])]
        )

    return [
        {
            "line_id": line_id,
            "log_file": pick(["a.jsonl", "b.jsonl"]),
            "line_text": make_line(),
        }
        for line_id in range(500)
    ]


def _generate_trade_fields(pick):
    return {
        "prefecture": pick(PREFECTURES),
        "city_ward": pick(WARDS),
        "district_name": pick([None, "灯台", "two\r\nlines"]),
        "sale_price_yen": _generate_numeric_string(
            pick,
            "0",
            "-5",
            "100000",
            "12000000",
            " 3.5e7 ",
            "+48000000.",
            "91000000",
            "64000000",
        ),
        "area_m2": _generate_numeric_string(
            pick, "0", "-1", "9.9", "10", "80", "120", ".5"
        ),
        "total_floor_area_m2": _generate_numeric_string(
            pick, "0", "3", "45", "70", "110"
        ),
        "building_year": _generate_numeric_string(
            pick, "0", "1985", "2003", "2011", "2015.5", "2020", "2030"
        ),
        "building_structure": pick(STRUCTURES),
        "coverage_ratio": _generate_numeric_string(pick, "40", "60", "80"),
        "floor_area_ratio": _generate_numeric_string(pick, "200"),
        "city_planning": pick([None, " 商店街 "]),
        "period_raw": pick(PERIODS),
        "type_raw": pick(TYPE_LABELS),
    }


def _generate_trades(pick):
    column_mapping = {
        "city_ward": "municipality",
        "sale_price_yen": "trade_price",
        "area_m2": "area",
        "total_floor_area_m2": "total_floor_area",
        "building_structure": "structure_raw",
    }
    rows = [_generate_trade_fields(pick) for _ in range(600)]
    return [
        {
            "trade_id": trade_id,
            **{column_mapping.get(name, name): value for name, value in row.items()},
        }
        for trade_id, row in enumerate(rows + rows[:50])
    ]


def _generate_csv_text(pick, header, rows):
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=pick(["\n", "\r\n"]),
        quoting=pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow([pick([name, f" {name} "]) for name in header])
    writer.writerows(pick([row] * 8 + [row[:3], [*row, "surplus"], []]) for row in rows)
    return pick(["", "\ufeff"]) + pick(
        [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
    )


def _generate_trade_files(pick):
    def make_registry_csv(n_rows):
        columns = [name for name in HEADER_CHOICES if pick(range(12))] + [
            pick(list(HEADER_CHOICES)),
            "sale_price_yen",
        ]
        rows = [
            [_generate_trade_fields(pick)[name] for name in columns]
            for _ in range(n_rows)
        ]
        return _generate_csv_text(
            pick, [pick(HEADER_CHOICES[name]) for name in columns], rows
        )

    def make_broker_csv(*price_columns):
        values_by_column = {
            "prefecture": PREFECTURES,
            "city_ward": WARDS,
            "property_type": TYPES,
            "building_structure": STRUCTURES,
            "transaction_date": DATES,
            "build_year": ["平成29年", "2001", "2030"],
            "exclusive_area_m2": ["", "2F", "0", "55.5", "80"],
            "ward_price_index_t": ["", "NaN", "0", "0.9", "1.2"],
            "sale_price_yen": ["", "0", "35000000"],
            "TradePrice": ["", "n/a"],
        }
        columns = [*list(values_by_column)[:6], *price_columns]
        return _generate_csv_text(
            pick,
            columns,
            [[pick(values_by_column[name]) for name in columns] for _ in range(25)],
        )

    texts = [make_registry_csv(n_rows) for n_rows in (0, 1, 1, 5, 20, 20, 40, 130)] + [
        "",
        "\n\n",
        "\ufeff",
    ]
    texts += [
        "Prefecture,Type\n" + "東京都,戸建\n" * 100,
        "Prefecture,Type\n" + "東京都,\n" * 100,
    ]
    texts += [
        make_broker_csv("sale_price_yen"),
        make_broker_csv("exclusive_area_m2", "sale_price_yen", "ward_price_index_t"),
        make_broker_csv("exclusive_area_m2", "ward_price_index_t", "TradePrice"),
        make_broker_csv("ward_price_index_t"),
        make_broker_csv("TradePrice"),
        "ward_price_index_t\n",
    ]
    files = [
        {"file_name": f"trades_normalized_{i}.csv", "file_text": text}
        for i, text in enumerate(texts)
    ]
    other_file_names = [
        "trades_1.csv",
        "export.csv",
        "Trades_normalized_1.csv",
        "trades_normalized_1.csv.bak",
        "trades_2.CSV",
    ]
    return files + [
        {"file_name": name, "file_text": make_registry_csv(10)}
        for name in other_file_names
    ]


def _generate_trade_responses(pick):
    def make_record():
        fields = {
            pick(["Prefecture", "都道府県名"]): pick(PREFECTURES),
            pick(["Municipality", "市区町村名"]): pick(WARDS),
            "TradePrice": pick(
                [None, None, "", "1,200", "0", "-5", "12000000", "48000000"]
            ),
            "取引価格（総額）": pick([None, "31000000"]),
            pick(["Type", "取引の事情等", "種類", "type"]): pick(TYPE_LABELS),
            "Remarks": pick([None, ' "as is",\nsold ']),
        }
        return {name: value for name, value in fields.items() if value is not None}

    def make_response_row(response_id):
        valid_response = make_response(
            response_id, [make_record() for _ in range(pick(range(4)))]
        )
        body = valid_response["body_text"]
        malformed_bodies = [
            None,
            "",
            "<html>busy</html>",
            body[:-1],
            body * 2,
            f"[{body}]",
            '{"data": null}',
            '{"data": "none"}',
        ]
        return valid_response | {
            "page_id": pick(range(12)),
            "city_code": pick(["13701", "13702", "26701", "48001", "99999"]),
            "to_period": pick([20222, 20224]),
            "fetched_at": at(hours=pick(range(3))),
            "http_status": pick([200] * 7 + [503]),
            "body_text": pick([body] * 3 + [pick(malformed_bodies)]),
        }

    return [make_response_row(response_id) for response_id in range(120)]


def _generate_index_trades(pick):
    def make_row(record_id):
        source_file = pick(["priced.csv", "index_only.csv", "all_nan.csv"])
        mixed_prices = [None, NAN, 0.0, 500.0, 42e6, 42e6]
        prices_by_file = {
            "priced.csv": mixed_prices,
            "index_only.csv": [None],
            "all_nan.csv": [NAN, INF],
        }
        return {
            "record_id": record_id,
            "source_file": source_file,
            **{
                name: value
                for name, value in _generate_request(pick).items()
                if isinstance(DEFAULT_PROPERTY[name], str)
            },
            "transaction_date": pick(DATES),
            "build_year": pick([None, NAN, 1000.0, 2003.0, 2019.0, 2030.0]),
            "exclusive_area_m2": pick([None, NAN, 0.0, 4.0, 55.5, 80.0]),
            "ward_price_index_t": pick([None, NAN, 0.0, 0.9, 1.2]),
            "sale_price_yen": pick(prices_by_file[source_file]),
        }

    return [make_row(record_id) for record_id in range(300)]


def _generate_model_runs():
    return [
        make_model_run("20250305T000000Z", 30e6, mape=NAN),
        make_model_run("20250305T000000Z", 25e6, tag="xgb", rmse=None),
        make_model_run("20250420T000000Z", 20e6, tag=None),
        make_model_run("20250421T000000Z", 20e6),
        make_model_run("20250620T120000Z", 19e6, mape=50.0),
        make_model_run("20260101T000000Z", 5e6),
        make_model_run("20260102T000000Z", 90e6),
        make_model_run("20250101T000000Z", NAN),
        make_model_run("20250230T000000Z", 1e6),
        make_model_run("2025-01-01T00:00:00Z", 1e6),
        make_model_run(None, 1e6),
        {"run_dir": "empty", "saved_at_utc": "20250102T000000Z"},
    ]


def _generate_report_files(pick):
    def make_drift_csv():
        values = ["", "nan", "0.1", "0.1", "0.10001", "3e-1"]
        statuses = ["OK", "WARN", "ALERT", "ok"]
        column_choices = (
            ["a", "a", "b", ""],
            ["numeric", "categorical", "Numeric"],
            ["PSI", "JSD"],
            values,
            statuses,
        )
        header = ["feature", "type", "metric", "value", "status"]
        return _generate_csv_text(
            pick, header, [list(map(pick, column_choices)) for _ in range(14)]
        )

    def make_summary_json(timestamp, **fields):
        return json.dumps({"generated_at_utc": timestamp, **fields}, indent=2)

    alerts = {"numeric_alerts": 2, "categorical_alerts": None}
    texts = {
        "drift_20250102T000000Z.csv": make_drift_csv(),
        "drift_20250101T000000Z.csv": "feature,type,metric,value,status\n",
        "drift_20250230T000000Z.csv": make_drift_csv(),
        "drift_20250103T000000Z copy.csv": make_drift_csv(),
        "drift_20241231T235959Z.csv": make_drift_csv(),
        "Drift_20250104T000000Z.csv": make_drift_csv(),
        "drift_notes.txt": "Not a report.",
        "summary_1.json": make_summary_json(
            "20250102T000000Z",
            latency={"p50_ms": 3, "p95_ms": 8.5},
            drift_summary=alerts,
        ),
        "summary_2.json": make_summary_json(
            "20250102T000000Z", latency={}, drift_summary=None
        ),
        "summary_3.json": make_summary_json("20250109T000000Z")[:-1],
        "summary_4.json": make_summary_json("20250109T000000Z") * 2,
        "summary_5.json": make_summary_json(
            "yesterday", drift_csv="reports/drift_20250103T000000Z copy.csv"
        ),
    }
    return [
        {"file_name": name, "modified_at": at(days=i // 2), "file_text": text}
        for i, (name, text) in enumerate(texts.items())
    ]


def generate_edge_case_tables(seed=7):
    """Return edge-case rows for every table, keyed by table name."""
    pick = random.Random(seed).choice
    pref_code_by_city = {"13701": "13", "13702": "13", "26701": "26", "48001": "48"}
    return {
        "prediction_log": _generate_prediction_log(pick),
        "actuals": _generate_actuals(pick),
        "price_requests": _generate_price_requests(pick),
        "log_lines": _generate_log_lines(pick),
        "trades": _generate_trades(pick),
        "trade_files": _generate_trade_files(pick),
        "trade_responses": _generate_trade_responses(pick),
        "index_trades": _generate_index_trades(pick),
        "prefectures": [
            {"pref_code": code, "pref_name": name}
            for code, name in (("13", "東京"), ("26", "朧都"), ("30", "府川"))
        ],
        "municipalities": [
            {"city_code": city_code, "city_name": "柊沢区", "pref_code": pref_code}
            for city_code, pref_code in pref_code_by_city.items()
        ],
        "model_runs": _generate_model_runs(),
        "report_files": _generate_report_files(pick),
    }


def write_edge_case_tables(data_dir, seed=7):
    """Write each edge-case table to `data_dir` as multiple files and return the directory path as a string."""
    for table_name, rows in generate_edge_case_tables(seed).items():
        for part in range(3):
            append_rows(data_dir, **{table_name: rows[part::3]})
    return str(data_dir)
