"""Test the command-line interface."""

from pathlib import Path

from tests.support import append_rows, at, prediction, to_sorted_tuples
from valuewatch.catalog import jobs
from valuewatch.cli import build_parser, main


def test_every_job_is_a_command():
    usage = build_parser().format_help()
    assert all(name in usage for name in jobs())


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in jobs() if f"| `{name}` |" not in job_docs] == []


def test_options_are_passed_to_job(spark, data, out):
    data_dir = append_rows(
        data, prediction_log=[prediction(city_ward="旧区"), prediction(at(days=20))]
    )
    assert (
        main(["top_wards", data_dir, "--last-date", "2025-03-02", "--save", str(out)])
        == 0
    )
    assert (
        to_sorted_tuples(spark.read.parquet(str(out)), "city_ward") == [("旧区",)] * 2
    )


def test_streaming_job_processes_available_data_and_exits(spark, data, out, capsys):
    data_dir = append_rows(data, prediction_log=[prediction()])
    assert (
        main(
            [
                "stream_request_counters",
                data_dir,
                "--output-dir",
                str(out),
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert "東京都" in capsys.readouterr().out


def test_job_error_prints_message_and_returns_nonzero_exit_code(spark, data, capsys):
    assert (
        main(
            [
                "monitor_run",
                append_rows(data, prediction_log=[prediction()]),
                "--no-create-baseline",
            ]
        )
        == 1
    )
    assert "baseline.json" in capsys.readouterr().err
