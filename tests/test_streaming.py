"""Tests that streaming jobs match batch results regardless of arrival order and restarts."""

import json
import os
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from loadwright.jobs import streams
from loadwright.jobs.hub import TABLE_SCHEMAS, open_hub
from loadwright.operators.intake import request_states
from loadwright.plans.run_log import RunLog
from loadwright.session import temporary_settings
from loadwright.sources.live_tables import MergeOnReadTable
from loadwright.streaming import monitors
from loadwright.streaming.sources import read_parquet_stream, read_upload_stream
from tests.support import (
    parse_timestamp,
    bag,
    fail_next_append,
    make_df,
    write_hub_tables,
    write_table,
)
from tests.workbook_files import HEADERS, build_workbook


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that reopens the same hub to simulate a process restart."""
    orders = [{"order_no": "A", "internal_note": "by hand"}]
    requests = [{"request_id": 1, "service_id": 9}]
    data_dir = write_hub_tables(
        tmp_path / "data", purchase_orders=orders, web_requests=requests
    )
    return lambda: open_hub(spark, data_dir, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(spark, inbox, reopen):
    def write_batches_and_run(job, table: str, *batches: list[dict]):
        for rows in batches:
            write_table(inbox / f"{len(list(inbox.iterdir()))}.parquet", table, rows)
        return job(
            read_parquet_stream(
                spark, str(inbox), TABLE_SCHEMAS[table], files_per_batch=1
            ),
            reopen(),
        )

    return write_batches_and_run


def fail_once_after_write(monkeypatch, table_name: str) -> None:
    fail_next_append(monkeypatch, table_name, after_writing=True)


def message(request_id: int, day: int, **amounts) -> dict:
    body = json.dumps(
        [{"Number": order_no, "Amount": amount} for order_no, amount in amounts.items()]
    )
    return {
        "request_id": request_id,
        "created_on": parse_timestamp(f"2024-01-0{day}"),
        "content_type": "application/json",
        "http_body": body,
    }


def event(
    event_id: int, time: str, status: int, request_id: int = 1, **columns
) -> dict:
    timestamps = {
        "event_time": parse_timestamp(f"2024-01-01 {time}"),
        "arrived_on": parse_timestamp("2024-01-01 11:05"),
    }
    return {
        "event_id": event_id,
        "request_id": request_id,
        "status": status,
        **timestamps,
        **columns,
    }


def test_message_import_recovers_from_crash_and_ignores_stale_updates(
    deliver, reopen, monkeypatch
):
    fail_once_after_write(monkeypatch, "purchase_orders_changes")
    with pytest.raises(StreamingQueryException):
        deliver(
            streams.import_arrived_messages,
            "web_requests",
            [message(2, 5, A=2, B="bad")],
        )
    deliver(streams.import_arrived_messages, "web_requests")
    orders_df = deliver(
        streams.import_arrived_messages, "web_requests", [message(3, 1, A=1, B=1)]
    )
    assert bag(orders_df, "order_no", "amount", "internal_note", "request_id") == [
        ("A", 2, "by hand", 2),
        ("B", 1, None, 3),
    ]
    assert bag(reopen().read("purchase_orders"), "amount") == [(None,)]
    deliver(
        partial(streams.import_arrived_messages, compact=True),
        "web_requests",
        [{**message(4, 1), "http_body": "[1"}],
    )
    assert bag(reopen().read("purchase_orders"), "amount") == [
        (Decimal(1),),
        (Decimal(2),),
    ]
    assert bag(reopen().read("purchase_orders_quarantine"), "request_id", "reason") == [
        (2, "bad_amount"),
        (4, "not_json"),
    ]


def test_workbooks_are_loaded_exactly_once(spark, inbox, reopen, monkeypatch):
    def run_import():
        return streams.import_arrived_workbooks(
            read_upload_stream(spark, str(inbox), files_per_batch=1), reopen()
        )

    (inbox / "1.xlsx").write_bytes(build_workbook({"Activities": [HEADERS, ["A"]]}))
    fail_once_after_write(monkeypatch, "arrived_activities")
    with pytest.raises(StreamingQueryException):
        run_import()
    (inbox / "2 copy.xlsx").write_bytes((inbox / "1.xlsx").read_bytes())
    (inbox / "3.xlsx").write_bytes(b"no workbook")
    assert bag(run_import(), "upload_id", "row_no", "activity_id") == [
        (1, 2, "A"),
        (2, 2, "A"),
    ]
    assert bag(
        reopen().read("arrived_activities_refusals"), "file_name", "verdict"
    ) == [("3.xlsx", "unreadable")]


def test_empty_file_is_rejected_once(spark, inbox, reopen):
    (inbox / "4.xlsx").touch()
    inventory_df = make_df(
        "upload_id bigint, file_name string, size_bytes bigint", (4, "4.xlsx", 0)
    )
    for _ in range(2):
        streams.import_arrived_workbooks(
            read_upload_stream(spark, str(inbox)), reopen(), inventory_df
        )
    assert bag(
        reopen().read("arrived_activities_refusals"), "upload_id", "verdict"
    ) == [(4, "unreadable")]


def test_status_follows_event_time_across_restart_with_rocksdb_state_store(
    deliver, tmp_path
):
    done = event(3, "11:00", 99, response_code=200)
    failed = event(2, "10:30", 70, error_message="broken")
    deliver(streams.track_request_status, "request_events", [done, done])
    status_df = deliver(
        streams.track_request_status,
        "request_events",
        [failed, done],
        [event(1, "10:00", 10)],
    )
    assert bag(status_df) == [
        (
            1,
            99,
            200,
            None,
            parse_timestamp("2024-01-01 11:00"),
            parse_timestamp("2024-01-01 10:00"),
            3,
            0,
        )
    ]
    assert any(tmp_path.rglob("*.changelog")) and not any(tmp_path.rglob("*.delta"))


def test_status_monitor_bounds_state_keeps_late_events_and_logs_each_batch_once(
    spark, inbox, reopen, monkeypatch
):
    def make_event(day: int, index: int) -> dict:
        event_time = parse_timestamp("2024-03-08 02:30") + timedelta(
            days=day, minutes=index
        )
        return {
            **event(100 * day + index, "00:00", (10, 20, 99)[index % 3], index % 4),
            "event_time": event_time,
        }

    def run_to_completion():
        job = monitors.monitor_request_status(
            read_parquet_stream(spark, str(inbox), TABLE_SCHEMAS["request_events"], 1),
            reopen(),
            "1 hour",
        )
        with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            query = job.start(availableNow=True)
        query.awaitTermination()
        return job, query

    for day in range(7):
        late_events = (
            [make_event(0, 0), make_event(-40, day), make_event(-40, day - 1)]
            if day > 2
            else []
        )
        write_table(
            inbox / f"{day}.parquet",
            "request_events",
            [make_event(day, n) for n in (0, *range(20))] + late_events,
        )
        os.utime(inbox / f"{day}.parquet", (day + 1, day + 1))
    fail_once_after_write(monkeypatch, "request_status_events")
    with pytest.raises(StreamingQueryException):
        run_to_completion()
    job, query = run_to_completion()
    assert (
        max(
            progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
        )
        == 40
    )
    assert bag(job.target.read()) == bag(
        request_states(spark.read.parquet(str(inbox)).distinct())
    )
    log = RunLog(reopen())
    assert bag(log.step_runs(), "success_flag", "result_count") == [(1, 20)] * 3 + [
        (1, 21)
    ] * 3 + [(1, 22)]
    counters = bag(
        log.notes().where("message_type = 'SUCCESS'"),
        "count_reads",
        "count_writes",
        "count_warnings",
    )
    assert counters == [(21, 20, 0)] * 3 + [(24, 21, 1)] * 3 + [(24, 22, 2)]


def test_traffic_deduplicates_and_counts_late_events_by_event_hour(deliver):
    first_event = event(1, "10:55", 10)
    unmatched_event = event(9, "11:00", 70, request_id=5)
    deliver(
        streams.count_request_traffic, "request_events", [first_event, unmatched_event]
    )
    traffic_df = deliver(
        streams.count_request_traffic,
        "request_events",
        [first_event, event(2, "10:54", 99), {**unmatched_event, "event_id": 8}],
    )
    assert bag(traffic_df) == [
        (None, parse_timestamp("2024-01-01 11:00"), 2, 0, 2, 0, 0),
        (9, parse_timestamp("2024-01-01 10:00"), 2, 1, 0, 1, 1),
    ]


def test_run_summary_aggregates_steps_across_batches(deliver, monkeypatch):
    flags = {
        f"{name}_flag": 0
        for name in ("success", "error", "disabled", "skipped", "invalidated")
    }
    started = {
        "flow_run_id": 1,
        "flow_id": 2,
        "start_time": parse_timestamp("2024-01-02"),
        "result_count": 5,
        **flags,
    }
    fail_once_after_write(monkeypatch, "flow_run_monitor_changes")
    with pytest.raises(StreamingQueryException):
        deliver(streams.monitor_flow_runs, "step_runs", [started])
    finished = {
        **started,
        "success_flag": 1,
        "start_time": parse_timestamp("2024-01-01"),
        "end_time": parse_timestamp("2024-01-03"),
    }
    summary_df = deliver(streams.monitor_flow_runs, "step_runs", [finished])
    assert bag(summary_df) == [
        (
            1,
            2,
            2,
            0,
            1,
            10,
            parse_timestamp("2024-01-01"),
            parse_timestamp("2024-01-03"),
            False,
        )
    ]


def test_merge_on_read_table_compacts_only_at_max_pending(warehouse):
    base_table = warehouse.table(
        "t", initial=make_df("id int, value string", (1, "initial"), (2, "idle"))
    )
    live_table = MergeOnReadTable(base_table, ["id"], ["version"], max_pending=2)
    for version, expected_base, expected_merged in (
        (5, "initial", "v5"),
        (3, "v5", "v5"),
        (7, "v5", "v7"),
    ):
        live_table.upsert(
            make_df("id int, value string, version int", (1, f"v{version}", version)),
            f"batch{version}",
        )
        assert bag(base_table.read(), "id", "value") == [
            (1, expected_base),
            (2, "idle"),
        ]
        assert bag(live_table.read(), "id", "value") == [
            (1, expected_merged),
            (2, "idle"),
        ]
