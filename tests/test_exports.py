import json
import random

from loadwright.operators import exports
from loadwright.operators.imports import map_by_schema
from loadwright.plans.export_steps import JsonExport
from loadwright.plans.flow import run_step
from loadwright.schema import MessageSchema, RecordSchema
from loadwright.sources.messages import read_records
from tests.hostile_hub import AMOUNTS, DATES, TEXTS
from tests.support import bag, make_df


def envelope(properties: dict, **scalars) -> MessageSchema:
    rows_schema = {
        "type": "array",
        "x-object-alias": "things",
        "items": {"properties": properties},
    }
    return MessageSchema(
        {"properties": {"data": {"properties": {"rows": rows_schema}}, **scalars}}
    )


def test_export_import_round_trip_preserves_rows():
    schema = envelope(
        {
            "Id": {"type": "integer", "x-attribute-alias": "id"},
            "Text": {"x-attribute-alias": "text"},
            "Day": {
                "type": "date",
                "x-date-pattern": "dd.MM.yyyy",
                "x-attribute-alias": "day",
            },
            "Amount": {
                "type": "number",
                "x-column-type": "decimal(18,2)",
                "x-attribute-alias": "amount",
            },
            "Seal": {"format": "byte", "x-attribute-alias": "seal"},
        }
    )
    rows = [
        (n, text, DATES[n % len(DATES)], AMOUNTS[n % len(AMOUNTS)], bytes(9 * n))
        for n, text in enumerate(TEXTS)
    ]
    source_df = make_df(
        "id bigint, text string, day date, amount decimal(18,2), seal binary", *rows
    )
    pages_df = exports.export_pages(
        exports.with_record(source_df, schema.record), schema, ["-id"], 4
    )
    messages_df = pages_df.selectExpr(
        "'application/json' AS content_type", "document AS http_body"
    )
    assert (
        bag(
            map_by_schema(read_records(messages_df, schema, []), schema.record),
            *source_df.columns
        )
        == rows
    )


def test_envelope_placeholders_are_filled_from_parameters():
    schema = envelope(
        {"Label": {"x-attribute-alias": "=concat('#', id)"}},
        size={"type": "integer", "x-placeholder": "[#~parameter:limit#]"},
        draft={"type": "boolean", "x-placeholder": "draft"},
        sender={"x-placeholder": "sender"},
        unbound={"type": "string"},
    )
    records_df = exports.with_record(make_df("id int", (1,)), schema.record)
    (page,) = exports.export_pages(
        records_df, schema, ["id"], 5, {"draft": "1", "sender": ""}
    ).collect()
    assert json.loads(page.document) == {
        "data": {"rows": [{"Label": "#1"}]},
        "size": 5,
        "draft": True,
        "sender": None,
    }


def test_select_pages_matches_list_slices_across_block_boundaries(monkeypatch):
    monkeypatch.setattr(exports, "BLOCK_ROWS", 4)
    rng = random.Random(4)
    rows = [(rng.choice("aab"), rng.choice([None, "x", "y"]), n) for n in range(60)]
    page_requests = [
        (owner, state, limit, offset)
        for owner in "abz"
        for state in (None, "x")
        for limit in (None, 1, 4, 9)
        for offset in (None, 3, 4, 100)
    ]
    requests_df = make_df(
        "owner string, state string, page_limit int, page_offset int", *page_requests
    )
    records_df = make_df("owner string, state string, id int", *rows).selectExpr(
        "*", "id AS record"
    )
    actual = {
        tuple(row[:4]): row.records
        for row in exports.select_pages(
            requests_df, records_df, ["owner"], ["state"], ["id"]
        ).collect()
    }
    assert actual == {
        (owner, state, limit, offset): [
            n for o, s, n in rows if o == owner and state in (None, s)
        ][offset:][:limit]
        for owner, state, limit, offset in page_requests
    }


def test_render_batches_supports_multiple_row_templates():
    df = make_df("id int, name string", (1, "{ids}"), (2, ""), (3, "c"))
    templates = {"cases": "WHEN {id} THEN {name}", "ids": "{id}"}
    batches_df = exports.render_batches(
        df, "{cases} / {ids}", templates, [], ["id"], 2, " ", "as_is"
    )
    assert bag(batches_df) == [
        (0, 2, "WHEN 1 THEN '{ids}' WHEN 2 THEN '' / 1 2"),
        (1, 1, "WHEN 3 THEN 'c' / 3"),
    ]


def test_json_export_includes_pagination_metadata_and_sorts_by_key(
    spark, warehouse, tmp_path
):
    schema = envelope(
        {"Id": {"x-attribute-alias": "id"}},
        limit={"x-placeholder": "limit"},
        offset={"x-placeholder": "offset"},
    )
    keyed_schema = RecordSchema({**schema.record.definition, "x-object-uid": "Id"})
    warehouse.table("things", initial=make_df("id string", *zip("fedcba")))

    def run_export(export_schema, folder, **params):
        run_step(
            JsonExport(
                name="e", source="things", schema=export_schema, folder=str(folder)
            ),
            warehouse,
            params=params,
        )
        return [
            json.loads(line)
            for path in sorted(folder.glob("part-*"))
            for line in path.read_text().splitlines()
        ]

    expected_page = {
        "data": {"rows": [{"Id": "d"}, {"Id": "e"}]},
        "limit": "2",
        "offset": "3",
    }
    assert run_export(
        schema.with_record(keyed_schema), tmp_path / "page", limit=2, offset=3
    ) == [expected_page]
    assert run_export(keyed_schema, tmp_path / "records") == [
        {"Id": key} for key in "abcdef"
    ]
