"""Tests for the tables and logs that JSON imports write in addition to their job results, using synthetic messages."""

import json
from datetime import date
from decimal import Decimal

import pytest

from loadwright.errors import NothingImported
from loadwright.jobs import messages
from loadwright.jobs.exports import export_rejected_rows_csv
from loadwright.jobs.hub import open_hub
from loadwright.operators.checks import Check
from loadwright.operators.imports import ImportRules
from loadwright.plans.flow import run_step
from loadwright.plans.import_steps import JsonImport
from loadwright.plans.run_log import RunLog
from loadwright.schema import MessageSchema
from loadwright.sources.messages import read_records
from loadwright.sources.tables import Table
from tests.support import parse_timestamp, bag, make_df, read_rows, write_hub_tables

BODIES = [
    '{"Orders": [{"Number": "OLD", "Amount": 12345678.905, "Date": "01.03.2024"}, {"Number": "NEW", "Amount": 1}]}',
    '[{"Number": "x", "Number": "NEW", "Amount": "2.50", "Lines": [null, {"Article": 1.50}]},'
    ' {"Number": "E", "Amount": 1e2}]',
    '[{"Number": 7}, {"Number": "7"}]',
    '{"Number": "CUT"} and more',
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    metadata = {
        "created_on": parse_timestamp("2024-01-01"),
        "content_type": "application/json",
    }
    return write_hub_tables(
        tmp_path_factory.mktemp("messages"),
        web_requests=[
            {"request_id": n, "flow_run_id": 50 + n, "http_body": body, **metadata}
            for n, body in enumerate(BODIES)
        ],
        purchase_orders=[
            {"order_no": "OLD", "tags": "t", "internal_note": "by hand"},
            {"order_no": "IDLE"},
        ],
        request_events=[
            {
                "event_id": 1,
                "request_id": 1,
                "event_time": parse_timestamp("2024-01-01"),
                "status": 70,
            }
        ],
    )


def test_import_writes_target_quarantine_and_notes(spark, data_dir, tmp_path):
    messages.import_json_orders(spark, data_dir, str(tmp_path))
    hub = open_hub(spark, data_dir, str(tmp_path))
    ((run_id,),) = bag(RunLog(hub).step_runs(), "flow_run_id")
    orders_df = hub.read("purchase_orders")
    assert bag(
        orders_df,
        "order_no",
        "order_date",
        "amount",
        "tags",
        "internal_note",
        "flow_run_id",
    ) == [
        ("IDLE", None, None, None, None, None),
        ("NEW", None, Decimal("2.50"), None, None, run_id),
        ("OLD", date(2024, 3, 1), Decimal("12345678.91"), None, "by hand", run_id),
    ]
    assert bag(
        hub.read("purchase_orders_quarantine"),
        "request_id",
        "row_no",
        "reason",
        "raw_record",
    ) == [
        (1, 1, "bad_amount", '{"Number":"E","Amount":1e2}'),
        (2, 0, "duplicate_in_request", '{"Number":7}'),
        (2, 1, "duplicate_in_request", '{"Number":"7"}'),
        (3, None, "not_json", None),
    ]
    notes_df = RunLog(hub).notes().where("context_data IS NOT NULL")
    counters = ["count_reads", "count_creates", "count_updates", "count_errors"]
    assert bag(notes_df, "context_data", "message_type", *counters) == [
        ('{"request_id":0}', "SUCCESS", 2, 1, 1, 0),
        ('{"request_id":1,"affected_rows":{"row_numbers":[1]}}', "WARNING", 2, 0, 1, 1),
        ('{"request_id":2,"affected_rows":{"row_numbers":[0,1]}}', "ERROR", 2, 0, 0, 2),
        ('{"request_id":3}', "ERROR", 0, 0, 0, 0),
    ]
    assert bag(
        export_rejected_rows_csv(spark, data_dir, str(tmp_path)), "row_numbers"
    ) == [("0,1",), ("1",)]


def test_invalid_record_rejects_entire_message(spark, data_dir, tmp_path):
    verdicts_df = messages.import_json_all_or_nothing(spark, data_dir, str(tmp_path))
    expected = [
        (0, "loaded"),
        (1, "row_errors"),
        (2, "duplicate_keys"),
        (3, "no_content"),
    ]
    assert bag(verdicts_df, "request_id", "verdict") == expected
    hub = open_hub(spark, data_dir, str(tmp_path))
    assert bag(hub.read("imported_orders"), "request_id", "order_no") == [
        (0, "NEW"),
        (0, "OLD"),
    ]
    error_notes = bag(
        RunLog(hub).notes().where("message_type = 'ERROR'"), "context_data"
    )
    assert [json.loads(context)["request_id"] for (context,) in error_notes] == [
        1,
        2,
        3,
    ]


def test_loads_parents_without_child_rows(spark, data_dir, tmp_path):
    lines_df = messages.import_json_order_lines(spark, data_dir, str(tmp_path))
    assert bag(lines_df) == [(1, 0, 1, "NEW", "1.50", None, None)]
    assert open_hub(spark, data_dir, str(tmp_path)).read("order_heads").count() == 6


def test_each_replay_gets_unique_run_id(spark, data_dir, tmp_path):
    first, second = (
        bag(
            messages.replay_failed_requests(spark, data_dir, str(tmp_path)),
            "action",
            "new_run_id",
        )
        for _ in "12"
    )
    assert (first, second) == ([("created", 54)], [("updated", 55)])
    replayed_df = open_hub(spark, data_dir, str(tmp_path)).read("replayed_requests")
    assert bag(replayed_df, "request_id", "old_run_id", "flow_run_id") == [(1, 51, 55)]


def test_rules_apply_in_order_before_and_after_mapping(warehouse):
    properties = {
        "Id": {"type": "integer", "x-attribute-alias": "id"},
        "Unit": {"x-attribute-alias": "unit"},
        "Twice": {
            "type": "integer",
            "x-attribute-alias": "twice",
            "x-calculation": "id * 2",
        },
    }
    records_schema = {
        "type": "array",
        "x-object-alias": "things",
        "items": {"properties": properties, "x-object-uid": ["Id", "Unit"]},
    }
    bodies = [
        [{"Id": 0}, {"Id": 1}, {"Id": 2}, {"Id": "x"}],
        [{"Id": 4, "Unit": "m"}, {"Id": 4}],
        [{"Id": 5}, {"Id": 100}],
    ]
    requests = [
        (
            n,
            parse_timestamp("2024-01-01"),
            "application/json",
            json.dumps({"a": {"b": body}}),
        )
        for n, body in enumerate(bodies)
    ]
    warehouse.table(
        "inbox",
        initial=make_df(
            "request_id int, created_on timestamp_ntz, content_type string, http_body string",
            *requests,
        ),
    )
    rules = ImportRules(
        input_checks=[Check("zero", "raw.Id = '0'", removes=True)],
        defaults={"unit": "'kg'"},
        mappers=[{"share": ":whole div twice"}],
        output_checks=[
            Check("quarter", "share = 50", removes=True),
            Check("tiny", "share = 1", stops=True),
        ],
    )
    schema = MessageSchema({"properties": {"a": {"properties": {"b": records_schema}}}})
    step = JsonImport(
        name="i",
        source="inbox",
        schema=schema,
        rules=rules,
        skip_invalid_rows=True,
        carry=["share"],
    )
    run_step(step, warehouse, params={"whole": 200})
    assert bag(warehouse.read("things"), "id", "unit", "share") == [
        (1, "kg", 100),
        (4, None, 25),
        (4, "m", 25),
    ]
    assert bag(
        warehouse.read("things_quarantine"), "request_id", "row_no", "reason"
    ) == [
        (0, 0, "zero"),
        (0, 2, "quarter"),
        (0, 3, "bad_id"),
        (2, 0, "request_stopped"),
        (2, 1, "request_stopped"),
    ]


@pytest.fixture
def import_readings(warehouse):
    properties = {
        name: {"x-attribute-alias": name.lower()} for name in ("Id", "Low", "High")
    }
    keys = {"x-object-uid": "Id", "x-update-if-matching-attributes": ["id"]}
    schema = MessageSchema(
        {
            "type": "array",
            "x-object-alias": "readings",
            "items": {"properties": properties, **keys},
        }
    )

    def run_import(body: str, **options) -> None:
        inbox_schema = "request_id int, created_on timestamp_ntz, content_type string, http_body string"
        warehouse.table(
            "inbox",
            initial=make_df(
                inbox_schema,
                (1, parse_timestamp("2024-01-01"), "application/json", body),
            ),
        )
        run_step(
            JsonImport(name="i", source="inbox", schema=schema, **options), warehouse
        )

    return run_import


def test_warn_mode_allows_duplicate_keys(warehouse, import_readings):
    import_readings(
        '[{"Id": "a", "Low": 1}, {"Id": "a", "Low": 2}]',
        rules=ImportRules(duplicates="warn"),
    )
    assert bag(warehouse.read("readings"), "id", "low") == [("a", "2")]
    warnings_df = RunLog(warehouse).notes().where("message_type = 'WARNING'")
    assert bag(warnings_df, "message") == [
        ("Message 1: 2 of 2 records loaded; keys repeat",)
    ]


def test_mapper_unpivots_columns_into_child_rows(warehouse, import_readings):
    bounds_mapper = {
        "bounds": "array(named_struct('bound', low), named_struct('bound', high))"
    }
    mappers = [bounds_mapper, lambda df: df.drop("low", "high")]
    import_readings(
        '{"Id": "a", "Low": 1, "High": 9}',
        before_load=mappers,
        child_tables={"bounds": "bounds"},
    )
    assert warehouse.read("readings").columns == ["id", "flow_run_id", "step_run_id"]
    assert bag(warehouse.read("bounds"), "id", "line_no", "bound") == [
        ("a", 0, "1"),
        ("a", 1, "9"),
    ]


def landed(*bodies: str):
    schema = "request_id int, created_on timestamp_ntz, content_type string, http_body string"
    return make_df(
        schema,
        *(
            (n, parse_timestamp("2024-01-01"), "application/json", body)
            for n, body in enumerate(bodies)
        ),
    )


def run_json_import(warehouse, properties: dict, *bodies: str, **options) -> None:
    schema = MessageSchema(
        {
            "type": "array",
            "x-object-alias": "heads",
            "items": {"properties": properties},
        }
    )
    run_step(
        JsonImport(
            name="i", source=lambda _: landed(*bodies), schema=schema, **options
        ),
        warehouse,
    )


PROPERTIES_WITH_LINES = {
    "Id": {"x-attribute-alias": "id"},
    "Lines": {
        "type": "array",
        "items": {
            "x-object-alias": "lines",
            "properties": {
                "Count": {"type": "integer", "x-attribute-alias": "count"},
                "Note": {"x-attribute-alias": "note"},
            },
        },
    },
}


@pytest.mark.parametrize("failing", ["heads", "lines"])
def test_failed_write_leaves_no_orphans_and_retry_adds_no_duplicates(
    warehouse, monkeypatch, failing
):
    original_append = Table.append

    def fail_append_once(table, *args, **kwargs):
        if table.name == failing:
            monkeypatch.undo()
            raise OSError("the disk is full")
        return original_append(table, *args, **kwargs)

    monkeypatch.setattr(Table, "append", fail_append_once)
    body = '{"Id": "a", "Lines": [{"Count": 1}]}'
    with pytest.raises(OSError):
        run_json_import(warehouse, PROPERTIES_WITH_LINES, body)
    assert not warehouse.table("lines").exists()
    for run_count in (1, 2):
        run_json_import(warehouse, PROPERTIES_WITH_LINES, body)
        assert (warehouse.read("heads").count(), warehouse.read("lines").count()) == (
            run_count,
            run_count,
        )


def test_invalid_child_row_rejects_message(warehouse):
    valid_body = '{"Id": "c", "Lines": [7, {"Count": 2, "Note": [ 1 ]}]}'
    run_json_import(
        warehouse,
        PROPERTIES_WITH_LINES,
        '[{"Id": "a"}, {"Id": "b", "Lines": [{"Count": "many"}]}]',
        valid_body,
    )
    assert bag(warehouse.read("heads_verdicts"), "verdict", "errors") == [
        ("loaded", 0),
        ("row_errors", 1),
    ]
    assert bag(warehouse.read("heads_quarantine"), "reason") == [
        ("lines_bad_count",),
        ("request_row_errors",),
    ]
    assert bag(warehouse.read("lines"), "line_no", "count", "note") == [(1, 2, "[ 1 ]")]


def test_fully_rejected_import_writes_quarantine_before_failing(warehouse):
    with pytest.raises(NothingImported):
        run_json_import(
            warehouse,
            {"Id": {"type": "integer", "x-attribute-alias": "id"}},
            '{"Id": "x"}',
            skip_invalid_rows=True,
        )
    assert bag(RunLog(warehouse).step_runs(), "success_flag", "error_flag") == [(0, 1)]
    assert bag(warehouse.read("heads_quarantine"), "reason") == [("bad_id",)]


def test_retry_loads_rejected_records_after_master_data_fix(warehouse):
    lookup = {
        "lookup_object_alias": "units",
        "lookup_column": "id",
        "matches": [{"from": "Unit", "lookup": "name"}],
    }
    properties = {"Unit": {"x-attribute-alias": "unit_id", "x-lookup": lookup}}
    warehouse.table("units").append(make_df("id int, name string"))
    with pytest.raises(NothingImported):
        run_json_import(warehouse, properties, '{"Unit": "Kg"}')
    warehouse.table("units").append(make_df("id int, name string", (7, "Kg")))
    run_json_import(warehouse, properties, '{"Unit": "Kg"}')
    assert bag(warehouse.read("heads"), "unit_id") == [(7,)]


def test_supports_property_templates_unmapped_lookups_and_utc_offsets(warehouse):
    warehouse.table(
        "units", initial=make_df("unit_id int, name string", (7, "Kg"), (8, "Box"))
    )
    lookup = {
        "lookup_object_alias": "units",
        "lookup_column": "unit_id",
        "matches": [{"from": "Unit", "lookup": "name"}],
    }
    properties = {
        "Unit": {"x-lookup": {**lookup, "to": "unit_id"}},
        "At": {"format": "date-time", "x-attribute-alias": "at"},
        "Stock": {
            "type": "integer",
            "x-properties-from-data": {"object_alias": "units", "column": "name"},
        },
    }
    records = [
        {"Unit": "Kg", "At": "2024-01-01T10:00:00Z", "Box": 3},
        {"At": "2024-01-01T01:00:00+02:30", "Kg": 4},
    ]
    run_json_import(warehouse, properties, json.dumps(records))
    expected = [
        (None, parse_timestamp("2023-12-31 22:30"), None, 4),
        (7, parse_timestamp("2024-01-01 10:00"), 3, None),
    ]
    assert bag(warehouse.read("heads"), "unit_id", "at", "box", "kg") == expected


@pytest.mark.parametrize(
    ("body", "fragments"),
    [
        (
            '{"Orders": [5, {"Number": 0, "Number": [1, 2], "Tags": ["a", {"\\u00e9": 1 }]}]}',
            False,
        ),
        (
            ' [5, [{"Number": 0}, {"Tags": ["a", {"\\u00e9": 1 }], "Number": [1, 2]}]]',
            True,
        ),
        (
            '[5, {"Number": [], "0": {"Number": [1, 2]}, "Tags": ["a", {"\\u00e9": 1 }]}]',
            True,
        ),
    ],
)
def test_unexpected_arrays_and_objects_preserve_raw_json(body, fragments):
    records_df = read_records(
        landed(body),
        messages.build_order_message_schema("FlatOrder"),
        [],
        fragments=fragments,
    )
    assert bag(records_df, "row_no", "raw.Number", "raw.Tags") == [
        (0, None, None),
        (1, "[1, 2]", 'a,{"\\u00e9": 1 }'),
    ]


def test_object_valued_tags_preserve_raw_json(spark, hostile_hub):
    bodies = {
        row["request_id"]: row["http_body"]
        for row in read_rows(hostile_hub, "web_requests")
    }
    rows = (
        messages.flatten_json_records(spark, hostile_hub)
        .where("tags LIKE '{%}'")
        .collect()
    )
    assert any("\n" in row.tags for row in rows)
    assert all(f'"Tags": {row.tags}' in bodies[row.request_id] for row in rows)


def test_reads_record_with_large_attachment():
    body = json.dumps({"Orders": [{"Number": "A", "Attachment": "x" * 25_000_000}]})
    assert bag(
        read_records(
            landed(body), messages.build_order_message_schema("FlatOrder"), []
        ),
        "raw.Number",
    ) == [("A",)]


def test_flatten_skips_and_logs_messages_exceeding_parser_limits(
    spark, tmp_path, caplog
):
    deep_body = '{"Number": "A", "x": ' + "[" * 1100 + "]" * 1100 + "}"
    long_key_body = json.dumps({"Number": "B", "n" * 60_000: 1})
    bodies = [
        deep_body,
        long_key_body,
        json.dumps({"Number": "C", "Note": "n" * 60_000}),
        deep_body[:-5],
    ]
    requests = [row.asDict() for row in landed(*bodies).collect()]
    hub_dirs = write_hub_tables(tmp_path / "data", web_requests=requests), str(
        tmp_path / "warehouse"
    )
    assert bag(messages.flatten_json_records(spark, *hub_dirs), "order_no") == [("C",)]
    notes = bag(RunLog(open_hub(spark, *hub_dirs)).notes(), "message")
    assert notes == [
        ("Message 0 was not read: too_deep",),
        ("Message 1 was not read: name_too_long",),
    ]
    assert "2 messages exceed" in caplog.text
