"""Test that streaming results match a full batch computation regardless of batching, arrival order and restarts."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.odd_data import generate_edge_case_tables
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    prediction,
    read_json,
    get_reference_queries,
    run_sql,
    to_sorted_tuples,
)
from valuewatch.catalog import jobs
from valuewatch.errors import MissingInputError
from valuewatch.plans.modelling.scoring import score_requests
from valuewatch.plans.monitoring.drift import create_baseline, drift_from_launch
from valuewatch.sources import sinks, storage
from valuewatch.sources.tables import literal_table
from valuewatch.sources.versioned import VersionedTable
from valuewatch.streaming import ingestion, waiting
from valuewatch.streaming.alerts import stream_alerts
from valuewatch.streaming.drift import stream_daily_drift
from valuewatch.streaming.export import stream_metric_feed
from valuewatch.streaming.ingestion import stream_ingest_log
from valuewatch.streaming.metrics import (
    stream_daily_rollup,
    stream_request_counters,
    stream_request_rates,
)
from valuewatch.streaming.runner import Pace
from valuewatch.streaming.scoring import stream_score_requests
from valuewatch.streaming.waiting import EventBuffer

REFERENCE_QUERIES = {
    name: statement
    for name, statement in get_reference_queries().items()
    if name.startswith("stream_")
}
# The metric feed is excluded because its output depends on how late rows arrive, by design.
ORDER_INDEPENDENT_JOBS = sorted(REFERENCE_QUERIES.keys() - {"stream_metric_feed"})
STREAMING_TABLES = ("prediction_log", "log_lines", "actuals", "price_requests")
# For jobs that write twice per batch, inject the failure between the two writes.
FAILURE_POINTS = {
    "stream_alerts": (storage, "write_json", 1),
    "stream_daily_drift": (storage, "write_json", 1),
    "stream_ingest_log": (storage, "move_folders", 1),
    "stream_match_outcomes": (storage, "write_json", 1),
}


def make_shuffled_batches(*table_names):
    tables = {
        name: random.Random(1).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
        if name in table_names
    }
    return [
        {name: rows[batch_index::3] for name, rows in tables.items()}
        for batch_index in range(3)
    ]


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_stream_matches_reference_after_shuffled_batches_and_restart(
    spark, odd_dir, data, out, stop_once, name
):
    job = jobs()[name]
    streaming_tables = set(STREAMING_TABLES)
    if name == "stream_live_mae":
        streaming_tables.remove("actuals")
        append_rows(data, actuals=generate_edge_case_tables()["actuals"])
    if name == "stream_daily_drift":
        drift_from_launch(spark, odd_dir, str(out))
    first_batch, second_batch, third_batch = make_shuffled_batches(*streaming_tables)
    job(spark, append_rows(data, **first_batch), str(out))
    with stop_once(*FAILURE_POINTS.get(name, (storage, "write_json"))):
        job(spark, append_rows(data, **second_batch), str(out))
    job(spark, append_rows(data, **third_batch), str(out), pace=Pace(files_per_batch=1))
    assert_same_rows(
        job(spark, str(data), str(out)), run_sql(odd_dir, REFERENCE_QUERIES[name])
    )


def test_requests_are_scored_exactly_once_despite_restart_and_late_duplicates(
    spark, odd_dir, data, out, stop_once
):
    first_batch, second_batch, third_batch = make_shuffled_batches("price_requests")
    stream_score_requests(
        spark,
        append_rows(data, trades=generate_edge_case_tables()["trades"], **first_batch),
        str(out),
    )
    with stop_once(sinks, "append_unseen", 1):
        stream_score_requests(spark, append_rows(data, **second_batch), str(out))
    append_rows(data, **first_batch)
    logged_df = stream_score_requests(
        spark, append_rows(data, **third_batch), str(out), pace=Pace(files_per_batch=1)
    )
    expected_df = score_requests(spark, odd_dir)
    assert_same_rows(logged_df.select(expected_df.columns), expected_df)
    assert (
        logged_df.count()
        + spark.read.parquet(f"{out}/quarantined_requests.parquet").count()
        == 400
    )


def test_late_rows_split_and_retract_alert_episodes(spark, data, out):
    def append_and_get_alerts(*minutes):
        burst_rows = [
            prediction(at(minutes=minute)) for minute in minutes for _ in range(30)
        ]
        return to_sorted_tuples(
            stream_alerts(spark, append_rows(data, prediction_log=burst_rows), str(out))
        )

    assert append_and_get_alerts(0) == []
    assert append_and_get_alerts(40) == [
        ("low_volume", at(minutes=5), at(minutes=15), at(minutes=40))
    ]
    assert append_and_get_alerts(20) == [
        ("low_volume", at(minutes=5), at(minutes=15), at(minutes=20)),
        ("low_volume", at(minutes=25), at(minutes=35), at(minutes=40)),
    ]
    assert append_and_get_alerts(10, 30) == []


def test_alert_pending_period_spans_batches_and_months(spark, data, out):
    def append_and_get_alerts(**offset):
        return to_sorted_tuples(
            stream_alerts(
                spark,
                append_rows(data, prediction_log=[prediction(at(**offset))]),
                str(out),
            )
        )

    assert append_and_get_alerts(minutes=-4) == []
    assert append_and_get_alerts(minutes=5, seconds=30) == []
    assert append_and_get_alerts(minutes=6) == [
        ("low_volume", at(minutes=-4), at(minutes=6), None)
    ]
    assert append_and_get_alerts(days=100) == [
        ("low_volume", at(minutes=-4), at(minutes=6), None)
    ]
    assert append_and_get_alerts(days=-100) == [
        ("low_volume", at(days=-100), at(days=-100, minutes=10), None)
    ]


def test_late_rows_at_month_end_affect_next_month_alerts(spark, data, out):
    stream_alerts(
        spark,
        append_rows(
            data, prediction_log=[prediction(at(days=-40)), prediction(at(days=40))]
        ),
        str(out),
    )
    burst_rows = [prediction(at(minutes=-2))] * 30
    assert to_sorted_tuples(
        stream_alerts(spark, append_rows(data, prediction_log=burst_rows), str(out)),
        "started_at",
        "resolved_at",
    ) == [
        (at(days=-40), at(minutes=-2)),
        (at(minutes=3), None),
    ]
    alerts_df = stream_alerts(
        spark, append_rows(data, prediction_log=[prediction(at(days=1))]), str(out)
    )
    assert to_sorted_tuples(alerts_df, "started_at") == [
        (at(days=-40),),
        (at(minutes=3),),
    ]


def test_metric_feed_appends_each_window_after_it_closes(spark, data, out):
    def append_and_get_feed(*minutes):
        log = [prediction(at(minutes=minute)) for minute in minutes]
        feed_df = stream_metric_feed(
            spark, append_rows(data, prediction_log=log), str(out)
        )
        return to_sorted_tuples(feed_df, "window_start", "n_requests")

    assert append_and_get_feed(1, 14) == []
    assert append_and_get_feed(2, 15) == [(at(), 2)]
    assert append_and_get_feed(3, 11, 25) == [(at(), 2), (at(minutes=10), 2)]


def test_metric_feed_accounts_for_all_rows_regardless_of_file_order(
    spark, data, out, stop_once
):
    first_batch, second_batch, third_batch = make_shuffled_batches("prediction_log")
    stream_metric_feed(spark, append_rows(data, **first_batch), str(out))
    with stop_once(storage, "move_folders", 1):
        stream_metric_feed(spark, append_rows(data, **second_batch), str(out))
    feed_df = stream_metric_feed(
        spark, append_rows(data, **third_batch), str(out), pace=Pace(files_per_batch=1)
    )
    late_df = spark.read.parquet(f"{out}/late_points.parquet")
    open_windows_df = VersionedTable(spark, f"{out}/open_windows").read()
    counts = [
        sum(count for (count,) in to_sorted_tuples(df, "n_requests"))
        for df in (feed_df, late_df, open_windows_df)
    ]
    assert all(counts) and sum(counts) == sum(
        row["ts_utc"] is not None
        for row in generate_edge_case_tables()["prediction_log"]
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_daily_rollup, "daily_rollup"),
        (stream_request_rates, "request_rates"),
        (stream_alerts, "alerts/tick_counts"),
    ],
)
def test_late_row_rewrites_only_its_daily_partition(spark, data, out, job, table):
    job(
        spark,
        append_rows(
            data, prediction_log=[prediction(at(days=day, hours=9)) for day in range(5)]
        ),
        str(out),
    )
    job(
        spark,
        append_rows(data, prediction_log=[prediction(at(days=2, hours=12))]),
        str(out),
    )
    assert VersionedTable(spark, f"{out}/{table}").last_written() == ["2025-03-03"]


def test_single_event_batch_reads_one_bucket_and_runs_are_compacted(
    spark, out, monkeypatch
):
    monkeypatch.setattr(waiting, "RUNS_PER_MERGE", 2)
    event_buffer = EventBuffer(spark, str(out), n_buckets=8)
    for batch_id, listing_ids in enumerate([range(100), [7], [7], [7]]):
        rows = [(str(listing_id), "sale", at(), 1.0) for listing_id in listing_ids]
        events_df = literal_table(
            spark, rows, "external_id string, side string, at timestamp, price double"
        )
        with event_buffer.admitting(events_df, batch_id) as (_, buffered_df):
            assert len(
                {file.split("/")[-2] for file in buffered_df.inputFiles()}
            ) == min(batch_id, 1)
            assert buffered_df.where("external_id = '7'").count() == batch_id
    assert [run_dir.name for run_dir in out.glob("run-*")] == list(
        read_json(out / "runs.json")["runs"]
    )
    assert spark.read.parquet(*map(str, out.glob("run-*"))).count() == 103


def test_resumed_drift_stream_keeps_original_baseline(spark, data, out):
    data_dir = append_rows(
        data, prediction_log=[prediction(), prediction(at(days=60), city_ward="新区")]
    )
    stream_daily_drift(spark, data_dir, str(out))
    create_baseline(spark, data_dir, str(out))
    create_baseline(spark, data_dir, str(out), window_days=90, from_launch=True)
    scores_df = stream_daily_drift(
        spark, append_rows(data, prediction_log=[prediction(at(days=61))]), str(out)
    )
    ward_statuses = to_sorted_tuples(
        scores_df.where("feature = 'city_ward'"), "event_date", "status"
    )
    assert [status for _, status in ward_statuses] == ["OK", "ALERT", "OK"]


def test_replayed_ingestion_batch_is_not_double_counted_downstream(
    spark, data, out, stop_once, monkeypatch
):
    monkeypatch.setattr(
        ingestion, "run_together", lambda _, *writes: [write() for write in writes]
    )
    (data / "log_lines").mkdir()
    # A synthetic log line, followed by a malformed one.
    (data / "log_lines" / "1.jsonl").write_text(
        json.dumps({"ts_utc": "2025-03-01T20:00:00"}) + "\n{\n"
    )
    with stop_once(sinks, "write_batch", 1):
        stream_ingest_log(spark, str(data), str(out))
    assert to_sorted_tuples(
        stream_request_counters(spark, str(out), str(out)), "n_requests"
    ) == [(1,)]
    assert to_sorted_tuples(
        stream_ingest_log(spark, str(data), str(out)), "n_rows"
    ) == [(1,)]
    assert to_sorted_tuples(
        stream_request_counters(spark, str(out), str(out)), "n_requests"
    ) == [(1,)]


def test_drift_stream_requires_baseline(spark, odd_dir, data):
    with pytest.raises(MissingInputError, match="baseline"):
        stream_daily_drift(spark, odd_dir, baseline_dir=str(data))


def test_ingested_log_files_update_request_counters(spark, data, out):
    (data / "log_lines").mkdir()
    assert stream_ingest_log(spark, str(data), str(out)).count() == 0
    assert stream_request_counters(spark, str(out), str(out)).count() == 0
    for number in (1, 2):
        # A synthetic log line, followed by a malformed one.
        (data / "log_lines" / f"{number}.jsonl").write_text(
            json.dumps({"ts_utc": "2025-03-01T20:00:00"}) + "\n{\n"
        )
        daily_counts_df = stream_ingest_log(spark, str(data), str(out))
        assert to_sorted_tuples(daily_counts_df, "event_date", "n_rows") == [
            (date(2025, 3, 1), number)
        ]
        counters_df = stream_request_counters(spark, str(out), str(out))
        assert to_sorted_tuples(counters_df, "status", "n_requests") == [
            ("success", number)
        ]
    quarantined_df = spark.read.parquet(f"{out}/quarantined_lines.parquet")
    assert (
        to_sorted_tuples(quarantined_df, "line_text", "reason")
        == [("{", "malformed")] * 2
    )


def test_running_stream_updates_table_after_each_batch(spark, data, out):
    table = VersionedTable(spark, f"{out}/request_counters")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 60
        while not table.has_batch(batch_id) and time.monotonic() < deadline:
            time.sleep(0.1)
        return to_sorted_tuples(table.read(), "n_requests")

    data_dir = append_rows(data, prediction_log=[prediction()])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_request_counters,
            spark,
            data_dir,
            str(out),
            pace=Pace("200 milliseconds"),
        )
        try:
            assert wait_for_batch(0) == [(1,)]
            logged_df = spark.read.parquet(f"{data}/prediction_log.parquet")
            logged_df.write.parquet(f"{data}/prediction_log.parquet", mode="append")
            assert wait_for_batch(1) == [(2,)]
        finally:
            for query in spark.streams.active:
                query.stop()
        assert to_sorted_tuples(stream_future.result(), "n_requests") == [(2,)]
