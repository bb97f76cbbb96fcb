"""Test the outputs, input validation and overwrite behavior of the landing and preparation jobs."""

import json
import logging
from datetime import date

import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    read_json,
    records,
    make_response,
    make_trade,
    to_sorted_tuples,
)
from valuewatch.catalog import jobs
from valuewatch.errors import InvalidInputError, MissingInputError
from valuewatch.operators import csv_files
from valuewatch.plans.trades import landing
from valuewatch.plans.trades.files import normalize_trade_files, validate_trade_files
from valuewatch.plans.trades.landing import (
    land_city_trades,
    land_prefecture_trades,
    refresh_landed_trades,
)
from valuewatch.plans.trades.preparation import (
    prepare_trade_folder,
    prepare_trades,
    load_prepared_trades,
)
from valuewatch.sources import storage

LOCATION_TABLES = {
    "prefectures": [
        {"pref_code": "13", "pref_name": "東京"},
        {"pref_code": "26", "pref_name": "朧都"},
    ],
    "municipalities": [
        {"city_code": "13701", "city_name": "柊沢区", "pref_code": "13"},
        {"city_code": "26701", "city_name": "蛍森区", "pref_code": "26"},
    ],
}
JAPANESE_RECORD = {
    "都道府県名": "東京都",
    "市区町村名": "柊沢区",
    "取引価格（総額）": "30000000",
    "面積（㎡）": "90",
    "取引時期": "20221",
}


def read_csv(spark, path):
    return spark.read.csv(str(path), header=True, multiLine=True, escape='"')


def test_land_city_trades_preserves_all_fields(spark, data, out, caplog):
    remark = ' "as is",\nsold '
    base_records = [
        {"TradePrice": "1", "tradeprice": "2", "Remarks": remark},
        {"取引価格（総額）": "3", "city_code": "x"},
    ]
    responses = [
        make_response(1, base_records),
        make_response(2, [*base_records, {"Rare": "4"}]),
    ]
    responses += [make_response(3, []), make_response(4, base_records, http_status=503)]
    with caplog.at_level(logging.INFO, "valuewatch"):
        land_city_trades(
            spark,
            append_rows(data, trade_responses=responses, **LOCATION_TABLES),
            str(out),
        )
    assert "{'usable': 2, 'failed': 1, 'malformed': 0, 'empty': 1}" in caplog.text
    written_df = read_csv(spark, out / "city_trades").where("response_id = 2")
    assert to_sorted_tuples(
        written_df,
        "record_no",
        "city_code",
        "city_name",
        "TradePrice",
        "Remarks",
        "other_fields",
    ) == [
        ("1", "13701", "柊沢区", "1", remark, '{"tradeprice":"2"}'),
        ("2", "13701", "柊沢区", "3", None, '{"city_code":"x"}'),
        ("3", "13701", "柊沢区", None, None, '{"Rare":"4"}'),
    ]


def test_field_in_english_and_japanese_keeps_both_values(spark, data, out):
    responses = [make_response(1, [{"TradePrice": "1", "取引価格（総額）": "2"}])]
    land_city_trades(
        spark, append_rows(data, trade_responses=responses, **LOCATION_TABLES), str(out)
    )
    [row] = records(read_csv(spark, out / "city_trades"))
    assert (row["TradePrice"], json.loads(row["other_fields"])) == (
        "1",
        {"取引価格（総額）": "2"},
    )


def test_landing_writes_nothing_without_usable_response(spark, data, out):
    data_dir = append_rows(
        data,
        trade_responses=[make_response(1, []), make_response(2, [], body_text=None)],
        **LOCATION_TABLES,
    )
    assert land_city_trades(spark, data_dir, str(out)).count() == 0
    with pytest.raises(MissingInputError):
        land_prefecture_trades(spark, data_dir, str(out))
    assert not out.exists()


def test_rerun_overwrites_only_selected_prefecture_datasets(spark, data, out):
    def make_all_responses(first_id):
        dataset_overrides = [
            {},
            {"from_period": 20231, "to_period": 20232},
            {"city_code": "26701"},
        ]
        return [
            make_response(first_id + offset, [JAPANESE_RECORD], **overrides)
            for offset, overrides in enumerate(dataset_overrides)
        ]

    data_dir = append_rows(
        data, trade_responses=make_all_responses(1), **LOCATION_TABLES
    )
    land_prefecture_trades(spark, data_dir, str(out))
    append_rows(data, trade_responses=make_all_responses(4))
    report_df = land_prefecture_trades(
        spark,
        data_dir,
        str(out),
        prefecture="東京都",
        from_period=20221,
        to_period=20224,
    )
    assert to_sorted_tuples(report_df, "pref_code", "from_period", "n_rows") == [
        ("13", 20221, 2)
    ]
    for dir_name, price_column in (
        (landing.RAW_FOLDER, "取引価格（総額）"),
        (landing.RENAMED_FOLDER, "TradePrice"),
    ):
        counts_df = (
            read_csv(spark, out / dir_name).groupBy("dataset", price_column).count()
        )
        expected = [("13_20221_20222", 2), ("13_20231_20232", 1), ("26_20221_20222", 1)]
        assert to_sorted_tuples(counts_df, "dataset", "count") == expected
    assert prepare_trade_folder(spark, data_dir, landing_dir=str(out)).count() == 4
    with pytest.raises(InvalidInputError, match="朧"):
        land_prefecture_trades(spark, data_dir, prefecture="朧")


def test_newer_responses_replace_whole_pages_regardless_of_arrival_order(
    spark, data, out, stop_once
):
    def make_page(response_id, *prices, **overrides):
        return make_response(
            response_id,
            [{"TradePrice": price} for price in prices],
            **{"page_id": 1, **overrides},
        )

    initial_dir = append_rows(
        data / "first",
        trade_responses=[make_page(2, "1", "2", "3"), make_page(3, "7", page_id=2)],
    )
    updates_dir = append_rows(
        data / "later",
        trade_responses=[
            make_page(4, "9", "9"),
            make_page(5),
            make_page(6, "8", fetched_at=at()),
        ],
    )
    refresh_landed_trades(spark, initial_dir, str(out))
    with stop_once(storage, "write_json"):
        refresh_landed_trades(spark, updates_dir, str(out))
    for data_dir in (updates_dir, updates_dir, initial_dir):
        landed_df = refresh_landed_trades(spark, data_dir, str(out))
        assert to_sorted_tuples(
            landed_df, "page_id", "record_no", "sale_price_yen"
        ) == [(1, 1, 9), (1, 2, 9), (2, 1, 7)]


def test_preparation_overwrites_splits_and_writes_data_dictionary(spark, data, out):
    periods = ["20221", "20222", "20223", "20224", "unreadable"]
    data_dir = append_rows(
        data,
        trades=[
            make_trade(trade_id, period_raw=period)
            for trade_id, period in enumerate(periods)
        ],
    )
    prepare_trades(spark, data_dir, str(out), test_months=9)
    prepared_df = prepare_trades(spark, data_dir, str(out))
    data_dictionary = read_json(out / "data_dictionary.json")
    for split, path in data_dictionary["sets"].items():
        assert_same_rows(
            spark.read.parquet(f"{out}/{path}"),
            prepared_df.where(f"split = '{split}'").drop("split"),
        )
    assert data_dictionary["cutoff_date"] == "2022-05-15"
    assert data_dictionary["rows"] == {"read": 5, "kept": 4, "train": 2, "test": 2}
    assert data_dictionary["columns"]["transaction_date"] == "date"


@pytest.mark.parametrize(("keep_src", "label"), [(False, "RC"), (True, "SRC")])
def test_src_buildings_map_to_rc_unless_keep_src_is_set(spark, data, keep_src, label):
    data_dir = append_rows(
        data, trades=[make_trade(1, structure_raw="鉄骨鉄筋コンクリート造")]
    )
    assert to_sorted_tuples(
        prepare_trades(spark, data_dir, keep_src=keep_src), "building_structure"
    ) == [(label,)]


def test_published_splits_match_splits_derived_from_raw_trades(spark, odd_dir, out):
    prepare_trades(spark, odd_dir, str(out))
    published = load_prepared_trades(spark, str(out))
    derived = load_prepared_trades(spark, odd_dir)
    assert_same_rows(published.rows, derived.rows)
    assert (published.cutoff, published.n_kept) == (derived.cutoff, derived.n_kept)


def test_splits_round_trip_through_csv(spark, odd_dir, out):
    test_df = (
        prepare_trades(spark, odd_dir, str(out), as_csv=True)
        .where("split = 'test'")
        .drop("split")
    )
    written_df = read_csv(
        spark, out / read_json(out / "data_dictionary.json")["sets"]["test"]
    )
    assert_same_rows(
        load_prepared_trades(spark, str(out)).rows,
        load_prepared_trades(spark, odd_dir).rows,
    )
    assert_same_rows(
        written_df.select(
            [written_df[name].cast(dtype) for name, dtype in test_df.dtypes]
        ),
        test_df,
    )


def test_preparation_reads_only_preferred_files_from_landing_dir(spark, data, out):
    landing_dir = data / "landing"
    landing_dir.mkdir()
    text = "Prefecture,Municipality,TradePrice,Area,Period\n東京都,柊沢区,30000000,90,20221\n"
    (landing_dir / "trades_normalized_1.csv.bak").write_text(text, encoding="utf-8")
    with pytest.raises(MissingInputError):
        prepare_trade_folder(spark, str(data), landing_dir=str(landing_dir))
    for name in ("trades_1.csv", "export.csv"):
        (landing_dir / name).write_text(text, encoding="utf-8-sig")
    (landing_dir / "trades_2.csv").write_text("Prefecture\n東京都\n", encoding="utf-8")
    prepared_df = prepare_trade_folder(
        spark, str(data), str(out), landing_dir=str(landing_dir)
    )
    expected = [("trades_1.csv", "土地", date(2022, 2, 15))]
    assert (
        to_sorted_tuples(prepared_df, "file_name", "property_type", "transaction_date")
        == expected
    )
    assert to_sorted_tuples(read_csv(spark, out / "unpriced_files")) == [
        ("trades_2.csv", "fail")
    ]
    assert read_json(out / "data_dictionary.json")["rows"] == {
        "read": 2,
        "kept": 1,
        "train": 0,
        "test": 1,
    }


def test_normalized_and_original_files_yield_same_prepared_trades(spark, data):
    header = "Prefecture,Municipality,TradePrice,Area,TotalFloorArea,BuildingYear,CoverageRatio,Period,Type"
    text = f"{header}\n東京都,柊沢区,30000000,90,70,2001,60,20221,condo\n東京都,柊沢区,40000000,95,,,,20231,\n"
    original_dir = append_rows(
        data / "original", trade_files=[{"file_name": "a.csv", "file_text": text}]
    )
    normalized_csv = (
        normalize_trade_files(spark, original_dir)
        .drop("file_name")
        .toPandas()
        .to_csv(index=False)
    )
    normalized_dir = append_rows(
        data / "again",
        trade_files=[{"file_name": "a.csv", "file_text": normalized_csv}],
    )
    prepared_df = prepare_trade_folder(spark, normalized_dir)
    assert prepared_df.count() == 2
    assert_same_rows(prepared_df, prepare_trade_folder(spark, original_dir))


def test_provided_area_and_age_are_not_recomputed(spark, data):
    header = "prefecture,city_ward,transaction_date,ward_price_index_t,exclusive_area_m2,build_year"
    record = "東京都,柊沢区,2024-03-01,2,40,2000"
    texts = {
        "a.csv": f"{header}\n{record}",
        "b.csv": f"{header},effective_area_m2,building_age_years\n{record},80,3.5",
    }
    files = [{"file_name": name, "file_text": text} for name, text in texts.items()]
    prepared_df = prepare_trade_folder(spark, append_rows(data, trade_files=files))
    assert to_sorted_tuples(
        prepared_df,
        "file_name",
        "sale_price_yen",
        "effective_area_m2",
        "building_age_years",
        "age_bucket",
    ) == [
        ("a.csv", 800e6, 40, 24, "20+"),
        ("b.csv", 800e6, 80, 3.5, "0-5"),
    ]


def test_only_columns_missing_from_file_are_derived(spark, data):
    extra_columns_by_file = {
        "both_areas": (
            "period_raw,property_type,area_m2,total_floor_area_m2,exclusive_area_m2",
            "20221,マンション,90,70,5",
        ),
        "one_area": (
            "period_raw,type_raw,total_floor_area_m2,build_year",
            "20221,land,7,2020",
        ),
        "no_area": (
            "period_raw,building_year,build_year,coverage_ratio",
            "20221,,2020,80",
        ),
        "stated": (
            "transaction_date,period_raw,age_bucket,is_tokyo,building_age_years",
            "2022-02-15,20191,old,0,3",
        ),
        "stated_empty": ("transaction_date,period_raw", ",20221"),
    }
    files = [
        {
            "file_name": f"{name}.csv",
            "file_text": f"prefecture,city_ward,sale_price_yen,{header}\n東京都,柊沢区,3e7,{cells}",
        }
        for name, (header, cells) in extra_columns_by_file.items()
    ]
    prepared_df = prepare_trade_folder(spark, append_rows(data, trade_files=files))
    assert set(to_sorted_tuples(prepared_df, "transaction_date")) == {
        (date(2022, 2, 15),)
    }
    columns = (
        "file_name",
        "property_type",
        "effective_area_m2",
        "age_bucket",
        "is_tokyo",
        "coverage_ratio",
    )
    assert to_sorted_tuples(prepared_df, *columns) == [
        ("both_areas.csv", "マンション", 70, None, 1, None),
        ("no_area.csv", "戸建て", 50, None, 1, 80),
        ("one_area.csv", "土地", 10, "0-5", 1, None),
        ("stated.csv", "戸建て", 50, "old", 0, None),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "normalize_trade_files",
        "route_trade_files",
        "trade_file_null_shares",
        "prepare_trade_folder",
    ],
)
def test_files_on_disk_and_file_text_table_yield_same_rows(
    spark, data, monkeypatch, name
):
    monkeypatch.setattr(csv_files, "FIRST_WIDTH", 36)
    files = [
        dict(file)
        for file in generate_edge_case_tables()["trade_files"]
        if file["file_text"].strip("\ufeff\n")
    ]
    files.append(
        {
            "file_name": "trades_normalized_ 1+1%.csv",
            "file_text": '\ufeff"TradePrice",Type\n5,"a\r\nb"\n',
        }
    )
    (data / "着地 folder" / "trade_files").mkdir(parents=True)
    for file in files:
        (data / "着地 folder" / "trade_files" / file["file_name"]).write_bytes(
            file["file_text"].encode()
        )
        if file["file_text"].partition("\n")[0].endswith("\r"):
            file["file_text"] = file["file_text"].replace("\r\n", "\n")
    table_dir = append_rows(data / "table", trade_files=files)
    assert_same_rows(
        jobs()[name](spark, str(data / "着地 folder")), jobs()[name](spark, table_dir)
    )


def test_file_validation_requires_input_file_and_reports_every_column(spark, data, out):
    data_dir = append_rows(
        data, trade_files=[{"file_name": "old.bak", "file_text": ""}]
    )
    with pytest.raises(MissingInputError):
        validate_trade_files(spark, data_dir)
    text = "Prefecture,Type,Note\n" + "x,y\n" * 75 + "x,,z\n" * 25
    append_rows(data, trade_files=[{"file_name": "a.csv", "file_text": text}])
    assert not validate_trade_files(spark, data_dir).first().passed
    assert (
        validate_trade_files(spark, data_dir, str(out), null_limit=0.25).first().passed
    )
    null_shares_df = spark.read.parquet(f"{out}/null_shares.parquet")
    assert to_sorted_tuples(null_shares_df, "column_name", "null_share") == [
        ("Note", 0.75),
        ("Prefecture", 0),
        ("Type", 0.25),
    ]
