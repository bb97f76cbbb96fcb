"""Test CSV and JSON parsing against the standard library, and the consistency of table writes."""

import csv
import io
import json
import random
import shutil
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import append_rows, records, sale, make_trade, to_sorted_tuples
from valuewatch.errors import JobError, MissingInputError
from valuewatch.sources import folders, sinks, storage, versioned
from valuewatch.sources.csv_text import (
    header_position,
    read_records,
    split_header_and_records,
)
from valuewatch.sources.json_text import with_json_object
from valuewatch.sources.tables import literal_table, read_table
from valuewatch.sources.versioned import VersionedTable, partition_by_month

JANUARY = date(2025, 1, 5)
FEBRUARY = date(2025, 2, 5)


def test_csv_parsing_matches_csv_module(spark):
    # Synthetic, mostly malformed CSV: stray and unclosed quotes, blank lines, short and long records.
    rng = random.Random(5)
    tokens = ["a", "東", " ", ",", ",", '"', '""', "\n", "\r\n", "\\"]
    texts = {
        f"{number}.csv": "x,y,z\n" + "".join(rng.choices(tokens, k=14))
        for number in range(1500)
    }
    expected = {
        (name, number): [cell or None for cell in [*row, "", ""][:3]]
        for name, text in texts.items()
        for number, row in enumerate(
            list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:], start=1
        )
    }
    files_df = literal_table(spark, texts.items(), "file_name string, file_text string")
    rows = records(
        read_records(
            split_header_and_records(files_df),
            {name: header_position([name]) for name in "xyz"},
        )
    )
    assert {
        (row["file_name"], row["record_no"]): [row["x"], row["y"], row["z"]]
        for row in rows
    } == expected


def test_headers_are_resolved_per_file_and_long_cells_are_not_truncated(spark):
    remark = 'a "long", long\nremark' * 20_000
    quoted = '"' + remark.replace('"', '""') + '"'
    text_with_bom = "\N{ZERO WIDTH NO-BREAK SPACE}second, first ,first\nb,,c\n"
    texts = [("1", text_with_bom), ("2", f"second\n{quoted}"), ("3", "other\nx")]
    files_df = literal_table(spark, texts, "file_name string, file_text string")
    cells_df = read_records(
        split_header_and_records(files_df),
        {"cell": header_position(["first", "second"])},
    )
    assert to_sorted_tuples(cells_df, "file_name", "cell") == [
        ("1", None),
        ("2", remark),
        ("3", None),
    ]


def test_json_object_validation_matches_json_module(spark):
    # Synthetic corruption: a valid line with a few characters removed, replaced or inserted.
    rng = random.Random(11)
    valid_json = '{"a": "x", "inner": {"b": NaN, "c": [1, {"d": "}"}]}, "e": null}'

    def mutate_json():
        text = valid_json
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",: 1\\'])
                + text[pos + rng.choice([0, 1, 1, 9]) :]
            )
        return text

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    texts = {mutate_json() for _ in range(6000)} | {
        "{}",
        '{"inner": 3}',
        '{},"length":2}',
        "[]",
        "null",
        "",
    }
    lines_df = literal_table(spark, zip(texts), "text string")
    parsed_df = with_json_object(
        lines_df, "value", F.col("text"), "a string, inner struct<b string>"
    )
    assert {
        row["text"] for row in records(parsed_df) if row["value"] is not None
    } == set(filter(is_json_object, texts))


def test_text_files_are_named_by_relative_path(spark, data):
    landing_dir = data / "着地 folder"
    (landing_dir / "sub").mkdir(parents=True)
    (landing_dir / "a copy+1%.csv").write_text("東京", encoding="utf-8")
    (landing_dir / "sub" / "b.csv").write_bytes(b"\xff")
    files_df = folders.read_text_files(spark, str(landing_dir))
    expected = [("a copy+1%.csv", "東京"), ("sub/b.csv", "\N{REPLACEMENT CHARACTER}")]
    assert to_sorted_tuples(files_df, "file_name", "file_text") == expected


def test_missing_table_raises(spark, data):
    with pytest.raises(MissingInputError, match="trades"):
        read_table(spark, str(data), "trades")


def test_table_is_read_from_first_data_dir_containing_it(spark, data):
    first_dir = append_rows(data / "first", actuals=[sale("a")])
    second_dir = append_rows(
        data / "second", actuals=[sale("b")], trades=[make_trade(7)]
    )
    assert to_sorted_tuples(
        read_table(spark, f"{first_dir},{second_dir}", "actuals"), "external_id"
    ) == [("a",)]
    assert to_sorted_tuples(
        read_table(spark, f"{first_dir},{second_dir}", "trades"), "trade_id"
    ) == [(7,)]


def test_write_json_overwrites_existing_file(spark, out):
    path = f"{out}/deep/document.json"
    assert storage.read_json(spark, path) is None
    for number in (1, 2):
        storage.write_json(spark, path, {"区": number, "on": JANUARY})
    assert storage.read_json(spark, path) == {"区": 2, "on": "2025-01-05"}
    assert storage.list_names(spark, f"{out}/deep") == ["document.json"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert storage.resolve_output_folder(session, None, "job").startswith(
        "hdfs:///shared/job-"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]


def make_daily_counts_df(spark, *rows):
    return literal_table(spark, rows, "day date, n long")


def add_up(stored, arrived):
    return stored.union(arrived).groupBy("day").agg(F.sum("n").alias("n"))


def test_merge_rewrites_only_affected_partitions_and_skips_replayed_batch(spark, out):
    table = VersionedTable(spark, str(out), partition_by_month(F.col("day")))
    table.merge(
        make_daily_counts_df(spark, (JANUARY, 1), (FEBRUARY, 1)), add_up, batch_id=0
    )
    january_files = table.read(["2025-01-01"]).inputFiles()
    for _ in range(2):
        table.merge(make_daily_counts_df(spark, (FEBRUARY, 5)), add_up, batch_id=1)
    assert to_sorted_tuples(table.read()) == [(JANUARY, 1), (FEBRUARY, 6)]
    assert table.read(["2025-01-01"]).inputFiles() == january_files
    assert table.superseded_folders() == []
    table.merge(make_daily_counts_df(spark, (JANUARY, 5)), add_up, batch_id=2)
    [superseded_dir] = table.superseded_folders()
    assert all(superseded_dir in file for file in january_files)


def test_merge_by_key_also_rewrites_old_partition_of_moved_row(spark, out):
    march, april = date(2025, 3, 5), date(2025, 4, 5)
    table = VersionedTable(spark, str(out), partition_by_month(F.col("day")))
    table.replace(
        make_daily_counts_df(
            spark, (JANUARY, 1), (FEBRUARY, 2), (march, 3), (march, 4)
        ),
        (),
    )
    january_files = table.read(["2025-01-01"]).inputFiles()

    def keep_latest(stored, arrived):
        return (
            stored.union(arrived)
            .groupBy("n")
            .agg(F.max("day").alias("day"))
            .select("day", "n")
        )

    updates_df = make_daily_counts_df(spark, (april, 2), (april, 3))
    table.merge(updates_df, keep_latest, keys=updates_df.select("n"))
    assert to_sorted_tuples(table.read()) == [
        (JANUARY, 1),
        (march, 4),
        (april, 2),
        (april, 3),
    ]
    assert table.read(["2025-01-01"]).inputFiles() == january_files


def test_interrupted_merge_leaves_table_unchanged(spark, out, stop_once):
    table = VersionedTable(spark, str(out), partition_by_month(F.col("day")))
    table.merge(make_daily_counts_df(spark, (JANUARY, 1)), add_up, batch_id=0)
    with stop_once(storage, "write_json"):
        table.merge(make_daily_counts_df(spark, (JANUARY, 5)), add_up, batch_id=1)
    assert to_sorted_tuples(table.read()) == [(JANUARY, 1)]
    table.merge(make_daily_counts_df(spark, (JANUARY, 5)), add_up, batch_id=1)
    assert to_sorted_tuples(table.read()) == [(JANUARY, 6)]


def test_writer_deletes_only_its_own_expired_versions(spark, out, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    VersionedTable(spark, str(out), partition_by_month(F.col("day"))).merge(
        make_daily_counts_df(spark, (FEBRUARY, 1)), add_up
    )
    [previous_run_dir] = (out / "versions").iterdir()
    table = VersionedTable(spark, str(out), partition_by_month(F.col("day")))
    table.merge(make_daily_counts_df(spark, (JANUARY, 1), (FEBRUARY, 1)), add_up)
    for _ in range(3):
        previous_df = table.read()
        table.merge(make_daily_counts_df(spark, (FEBRUARY, 1)), add_up)
    assert to_sorted_tuples(table.read()) == [(JANUARY, 1), (FEBRUARY, 5)]
    assert to_sorted_tuples(previous_df) == [(JANUARY, 1), (FEBRUARY, 4)]
    assert previous_run_dir.exists() and len(list((out / "versions").iterdir())) == 4


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_append_skips_existing_keys_and_ignores_uncommitted_files(
    spark, out, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(sinks, "BROADCAST_KEYS", broadcast_keys)
    sinks.append_unseen(
        make_daily_counts_df(spark, (JANUARY, 1)), 1, str(out), "day", key="n"
    )
    shutil.copytree(
        out / "day=2025-01-05",
        out / "_temporary/0/task_202501050000_0001_m_000000/day=2025-01-06",
    )
    sinks.append_unseen(
        make_daily_counts_df(spark, (JANUARY, 1), (JANUARY, 2)),
        2,
        str(out),
        "day",
        key="n",
    )
    assert to_sorted_tuples(spark.read.parquet(str(out)), "day", "n") == [
        (JANUARY, 1),
        (JANUARY, 2),
    ]
