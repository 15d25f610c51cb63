"""Tests for routing incoming messages to their configured imports. All messages and configurations are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from loadwright.jobs.hub import TABLE_SCHEMAS, open_hub
from loadwright.jobs.streams import dispatch_arrived_requests
from loadwright.plans.run_log import RunLog
from loadwright.streaming.sources import read_parquet_stream
from tests.support import bag, fail_next_append, write_hub_tables, write_table

PROPERTIES = {"order_no": "Number", "partner_no": "Partner", "amount": "Amount"}
LOOKUP = {
    "from": "partner_no",
    "table": "partners",
    "match": "partner_no",
    "take": "partner_id",
    "to": "partner_id",
}
TOTAL_EXPRESSIONS = {
    "status": "'min [#~parameter:min_amount#] EUR, carried over (2023)'",
    "amount": "100 / sum(amount)",
}
CONFIGS = {
    1: {
        "properties": PROPERTIES,
        "lookups": [LOOKUP],
        "where": "amount >= [#~parameter:min_amount#]",
    },
    2: {"properties": PROPERTIES, "group_by": [], "columns": TOTAL_EXPRESSIONS},
    3: {"properties": PROPERTIES, "where": "colour = 'red'"},
}
ORDERS = [
    {"Number": "A", "Partner": "P", "Amount": 100.005},
    {"Number": "B", "Amount": 299.99},
    {"Amount": 0},
]


def request(
    request_id: int,
    service_id: int | None,
    path: str,
    records: list,
    method: str = "POST",
) -> dict:
    http_fields = {
        "http_method": method,
        "content_type": "application/json",
        "http_body": json.dumps(records),
    }
    return {
        "request_id": request_id,
        "service_id": service_id,
        "url_path": path,
        **http_fields,
    }


def test_requests_are_loaded_and_logged_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    routes = [(1, 1, "/Orders", 1), (1, 2, "totals", 1), (1, 9, "orders", 1)]
    routes += [(2, 3, None, 1), (3, 1, "", 0), (4, 9, "", 1)]
    columns = ("endpoint_id", "service_id", "flow_id", "route", "enabled_flag")
    steps = [
        {
            "step_id": 10 * flow_id + index,
            "flow_id": flow_id,
            "step_kind": "json_import",
            "to_object": f"t{flow_id}",
        }
        | {"disabled_flag": int(index == 0), "step_config": json.dumps(config)}
        for flow_id, config in CONFIGS.items()
        for index in range(3)
    ]
    data_dir = write_hub_tables(
        tmp_path / "data",
        endpoints=[
            dict(zip(columns, (endpoint_id, *route), strict=True))
            for endpoint_id, route in enumerate(routes)
        ],
        flow_steps=steps,
        partners=[{"partner_id": 5, "partner_no": "P"}],
    )
    (inbox := tmp_path / "inbox").mkdir()

    def write_and_dispatch(filename: str, *requests: dict):
        write_table(inbox / filename, "web_requests", list(requests))
        hub = open_hub(spark, data_dir, str(tmp_path / "warehouse"))
        return hub, dispatch_arrived_requests(
            read_parquet_stream(spark, str(inbox), TABLE_SCHEMAS["web_requests"]), hub
        )

    fail_next_append(monkeypatch, "step_notes_batches")
    with pytest.raises(StreamingQueryException):
        write_and_dispatch(
            "a",
            request(1, 1, "//ORDERS", ORDERS),
            request(2, 1, "orders", ORDERS[2:]),
            request(3, 2, "x", ORDERS),
        )
    unprocessable = [
        request(6, 3, "x", ORDERS),
        request(7, 4, "", ORDERS),
        request(8, None, "", []),
        request(9, 2, "", []),
    ]
    totals = [
        request(4, 1, "totals", ORDERS, "PUT"),
        request(5, 1, "totals", ORDERS[2:]),
    ]
    hub, log_df = write_and_dispatch(
        "b", *totals, *unprocessable, request(10, 1, "orders", ORDERS, "GET")
    )

    assert bag(log_df) == [
        (1, 11, "done", 3, 2, 1, 400),
        (2, 11, "failed", 1, 0, 0, 0),
        (3, 31, "failed", 3, 0, 0, 0),
        (4, 21, "done", 3, 1, 0, Decimal("0.25")),
        (5, 21, "failed", 1, 0, 0, 0),
        (6, 11, "inactive", 0, 0, 0, 0),
        (7, None, "unroutable", 0, 0, 0, 0),
        (8, None, "unroutable", 0, 0, 0, 0),
        (9, 31, "no_records", 0, 0, 0, 0),
    ]
    assert [dtype for _, dtype in log_df.dtypes[3:]] == ["bigint"] * 3 + [
        "decimal(28,2)"
    ]
    runs_df = RunLog(hub).step_runs().where("step_name IS NULL")
    expected_runs = [(11, 0, 2), (11, 1, 0), (21, 0, 1), (21, 1, 0), (31, 1, 0)]
    assert bag(runs_df, "step_id", "error_flag", "result_count") == expected_runs
    loaded_df = hub.read("object_rows").join(runs_df, "flow_run_id", "left")
    assert bag(
        loaded_df,
        "object_alias",
        "request_id",
        "step_id",
        "order_no",
        "partner_id",
        "status",
    ) == [
        ("t1", 1, 11, "A", 5, None),
        ("t1", 1, 11, "B", None, None),
        ("t2", 4, 21, None, None, "min 100 EUR, carried over (2023)"),
    ]
    failures = bag(
        RunLog(hub)
        .notes()
        .join(runs_df, "step_run_id")
        .where("message_type = 'ERROR'"),
        "message",
    )
    assert all(
        expected in message
        for expected, (message,) in zip(
            ["no result", "colour", "DIVIDE_BY_ZERO"], failures, strict=True
        )
    )
