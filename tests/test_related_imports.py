"""Tests for multi-table imports with retries, resent records and streaming. All messages are synthetic."""

import json
import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from loadwright.jobs.hub import TABLE_SCHEMAS
from loadwright.plans.flow import run_step
from loadwright.plans.import_steps import JsonImport, SheetImport
from loadwright.plans.run_log import RunLog
from loadwright.schema import MessageSchema, RecordSchema
from loadwright.sources.tables import Warehouse
from loadwright.streaming.imports import build_import_job
from loadwright.streaming.sources import read_parquet_stream, read_upload_stream
from tests.support import parse_timestamp, bag, fail_next_append, make_df, write_table
from tests.workbook_files import build_workbook

UNIT_LOOKUP = {
    "lookup_object_alias": "units",
    "lookup_column": "unit_id",
    "matches": [{"from": "Unit", "lookup": "name"}],
}
PART_SCHEMA = {
    "x-object-alias": "parts",
    "properties": {"Size": {"type": "integer", "x-attribute-alias": "size"}},
}
LINE_PROPERTIES = {
    "Note": {"x-attribute-alias": "note"},
    "Parts": {"type": "array", "items": PART_SCHEMA},
}
ORDER_PROPERTIES = {
    "Id": {"x-attribute-alias": "id", "x-excel-column": "Id"},
    "Unit": {
        "x-attribute-alias": "unit_id",
        "x-lookup": UNIT_LOOKUP,
        "x-excel-column": "Unit",
    },
}
STOCK_SCHEMA = {
    "type": "integer",
    "x-excel-column": "{name}",
    "x-properties-from-data": {"object_alias": "units", "column": "name"},
    "x-rows-in": {"object_alias": "stock", "key": "unit_id", "column": "level"},
}


def json_import(line_props: dict, extra_props: dict, **options) -> JsonImport:
    lines_schema = {
        "type": "array",
        "items": {"x-object-alias": "lines", "properties": line_props},
    }
    schema = MessageSchema(
        {
            "items": {
                "x-object-alias": "orders",
                "properties": {
                    **ORDER_PROPERTIES,
                    "Lines": lines_schema,
                    **extra_props,
                },
            }
        }
    )
    return JsonImport(
        name="i", source="inbox", schema=schema, skip_invalid_rows=True, **options
    )


def message(request_id: int, *records: dict) -> dict:
    metadata = {
        "created_on": parse_timestamp("2024-01-01") + timedelta(request_id),
        "content_type": "application/json",
    }
    return {"request_id": request_id, **metadata, "http_body": json.dumps(records)}


def run_step_on_messages(step: JsonImport, warehouse: Warehouse, *messages: dict):
    schema = "request_id bigint, created_on timestamp_ntz, content_type string, http_body string"
    return run_step(
        replace(
            step, source=lambda _: make_df(schema, *(row.values() for row in messages))
        ),
        warehouse,
    )


@pytest.fixture
def open_warehouse(spark, tmp_path):
    lookup_tables = {
        "units": make_df("unit_id int, name string", (7, "Kg"), (8, "Box"))
    }
    return lambda name: Warehouse(spark, str(tmp_path / name), lookup_tables.get)


@pytest.mark.parametrize("once", [False, True])
def test_retry_with_changed_batch_or_lookup_data_adds_no_duplicates(
    open_warehouse, monkeypatch, once
):
    warehouse = open_warehouse("w")
    step = json_import({"Note": LINE_PROPERTIES["Note"]}, {}, once=once)
    a, b, c, d = (
        {"Id": order_id, "Lines": [{"Note": order_id}]} for order_id in "abcd"
    )
    first = message(1, a, {**b, "Unit": "Ton"}, {"Unit": "?"})
    second = message(2, c)
    third = message(3, d)
    fail_next_append(monkeypatch, "lines")
    with pytest.raises(OSError):
        run_step_on_messages(step, warehouse, first, second)
    warehouse.table("units").append(make_df("unit_id int, name string", (9, "Ton")))
    assert run_step_on_messages(step, warehouse, first, third).rows == 2
    assert run_step_on_messages(step, warehouse, second, third).rows == (not once)
    expected = list(zip("abcd" if once else "abcdd"))
    assert (
        bag(warehouse.read("orders"), "id")
        == bag(warehouse.read("lines"), "note")
        == expected
    )
    assert bag(warehouse.read("orders_quarantine"), "request_id", "row_no") == [
        (1, 1),
        (1, 2),
    ]


def test_resent_order_replaces_its_lines_and_parts(open_warehouse):
    warehouse = open_warehouse("w")
    step = json_import(LINE_PROPERTIES, {}, match_columns=["id"])
    lines = [
        {"Note": "x", "Parts": [{"Size": 1}]},
        {"Note": "y", "Parts": [0, {"Size": 2}]},
    ]
    run_step_on_messages(
        step,
        warehouse,
        message(1, *({"Id": order_id, "Lines": lines} for order_id in "abcd")),
    )
    invalid_order = {"Id": "c", "Lines": [{"Parts": [{"Size": "x"}]}]}
    resent = message(3, {"Id": "a", "Lines": lines[1:]}, {"Id": "b"}, invalid_order)
    run_step_on_messages(
        step,
        warehouse,
        message(2, {"Id": "a", "Lines": lines * 2}),
        resent,
        message(4, {"Id": "d", "Unit": "Kg"}),
    )
    assert bag(
        warehouse.read("lines").where("id <> 'd'"),
        "id",
        "line_no",
        "note",
        "request_id",
    ) == [
        ("a", 0, "y", 3),
        ("c", 0, "x", 1),
        ("c", 1, "y", 1),
    ]
    unchanged_parts = [
        (order_id, index, index, index + 1) for order_id in "cd" for index in (0, 1)
    ]
    assert bag(warehouse.read("parts"), "id", "lines_no", "line_no", "size") == [
        ("a", 0, 1, 2),
        *unchanged_parts,
    ]
    assert bag(warehouse.read("orders_quarantine"), "reason") == [
        ("lines_parts_bad_size",)
    ]


def test_schema_validation_quarantines_records_with_violation_paths(open_warehouse):
    warehouse = open_warehouse("w")
    step = json_import(
        {"Note": {**LINE_PROPERTIES["Note"], "maxLength": 1}}, {}, validate=True
    )
    run_step_on_messages(
        step,
        warehouse,
        message(1, {"Id": "a"}, {"Id": "b", "Lines": [{}, {"Note": "long"}]}),
    )
    assert bag(warehouse.read("orders"), "id") == [("a",)]
    rejected = bag(warehouse.read("orders_quarantine"), "reason", "violations")
    assert rejected == [("schema_violation", [("/Lines/1/Note", "maxLength")])]


def test_out_of_order_stream_matches_batch_after_crash_recovery(
    spark, open_warehouse, tmp_path, monkeypatch
):
    rng = random.Random(6)
    step = json_import(LINE_PROPERTIES, {"Stock": STOCK_SCHEMA}, match_columns=["id"])

    def generate_order() -> dict:
        lines = [
            {"Note": rng.random(), "Parts": [{"Size": 1}] * rng.randrange(3)}
            for _ in range(rng.randrange(3))
        ]
        field_choices = {
            "Unit": ["Kg", "Box", "?"],
            "Lines": [lines, lines, None],
            "Kg": [1, 2, None],
            "Box": [3, None, "x"],
        }
        fields = {
            name: rng.choice(choices)
            for name, choices in field_choices.items()
            if rng.random() < 0.4
        }
        return {"Id": rng.randrange(25), **fields}

    def run_streaming_import():
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "inbox"), TABLE_SCHEMAS["web_requests"]
        )
        build_import_job(
            stream_df, open_warehouse("stream"), step, max_pending=1
        ).catch_up()

    messages, batch_warehouse, stream_warehouse = [
        message(n, generate_order(), generate_order()) for n in range(60)
    ], *map(open_warehouse, ("b", "stream"))
    run_step_on_messages(step, batch_warehouse, *messages)
    (tmp_path / "inbox").mkdir()
    write_table(tmp_path / "inbox" / "new.parquet", "web_requests", messages[35:])
    fail_next_append(monkeypatch, "lines_changes")
    with pytest.raises(StreamingQueryException):
        run_streaming_import()
    assert (
        stream_warehouse.table("orders").exists()
        and not stream_warehouse.table("parts").exists()
    )
    write_table(tmp_path / "inbox" / "old.parquet", "web_requests", messages[:35])
    run_streaming_import()

    for table_name in ("orders", "lines", "parts", "stock", "orders_quarantine"):
        expected_df = batch_warehouse.read(table_name).drop(
            "flow_run_id", "step_run_id"
        )
        assert (
            bag(stream_warehouse.read(table_name), *expected_df.columns)
            == bag(expected_df)
            != []
        )
    metric_columns = ["context_data", "count_reads", "count_writes", "count_errors"]
    stream_metrics, batch_metrics = (
        bag(RunLog(warehouse).notes().dropna(subset=metric_columns), *metric_columns)
        for warehouse in (stream_warehouse, batch_warehouse)
    )
    assert stream_metrics == batch_metrics and len(batch_metrics) == len(messages)
    success_flags, result_counts = zip(
        *bag(RunLog(stream_warehouse).step_runs(), "success_flag", "result_count"),
        strict=True,
    )
    assert success_flags == (1, 1) and sum(result_counts) == sum(
        row[2] for row in batch_metrics
    )


def test_streaming_workbook_import_applies_lookups_and_templates(
    spark, open_warehouse, tmp_path
):
    definition = {
        "x-object-alias": "orders",
        "x-excel-sheet": "Orders",
        "properties": {**ORDER_PROPERTIES, "Stock": STOCK_SCHEMA},
    }
    schema = RecordSchema(definition)
    step = SheetImport(
        name="i",
        source="inbox",
        schema=schema,
        match_columns=["id"],
        skip_invalid_rows=True,
    )
    sheets = [
        [
            ["Id", "Unit", "Kg", "Box"],
            ["a", "Box", 1, 2],
            ["b", "Kg", 3, 4],
            ["c", "?"],
        ],
        [["Id", "Kg"], ["a"]],
    ]
    (tmp_path / "inbox").mkdir()
    for upload_id, rows in enumerate(sheets):
        (tmp_path / "inbox" / f"{upload_id}.xlsx").write_bytes(
            build_workbook({"Orders": rows})
        )
    warehouse = open_warehouse("w")
    orders_df = build_import_job(
        read_upload_stream(spark, str(tmp_path / "inbox")), warehouse, step
    ).catch_up(compact=True)
    assert bag(orders_df, "id", "unit_id") == [("a", None), ("b", 7)]
    assert bag(warehouse.read("stock"), "id", "unit_id", "level") == [
        ("a", 8, 2),
        ("b", 7, 3),
        ("b", 8, 4),
    ]
    assert bag(
        warehouse.read("orders_quarantine"), "upload_id", "row_no", "reason"
    ) == [(0, 4, "bad_unit")]
