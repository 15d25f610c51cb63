"""Tests that compare workbook jobs with a reference parser. The corrupt files are synthetic test data."""

from collections import Counter
from datetime import date

import pytest

from loadwright.errors import ConfigurationError
from loadwright.jobs import uploads
from loadwright.jobs.hub import open_hub
from loadwright.plans.run_log import RunLog
from loadwright.schema import RecordSchema
from loadwright.sources.workbooks import (
    get_invalid_rows,
    validate_workbooks,
    read_workbooks,
    get_rejection_reasons,
    select_sheet_rows,
)
from loadwright.sources.xlsx import ROWS_PER_BATCH, read_sheet
from tests.support import assert_same_multiset, bag, make_df, read_rows
from tests.workbook_files import (
    HEADERS,
    RawCell,
    parse_activities,
    is_acceptable,
    build_workbook,
)


@pytest.fixture(scope="session")
def files(any_hub) -> list[dict]:
    uploaded_files = sorted(
        read_rows(any_hub, "file_uploads"),
        key=lambda file: (file["created_on"], file["upload_id"]),
    )
    for file in uploaded_files:
        file["problem"], file["rows"] = parse_activities(file["file_content"])
        file["is_acceptable"] = is_acceptable(file["file_content"])
    return uploaded_files


def make_activity_files_df(*sheets: list[list]):
    contents = [build_workbook({"Activities": rows}) for rows in sheets]
    return make_df("upload_id int, file_content binary", *enumerate(contents))


def test_workbook_rows_match_reference_parser(spark, any_hub, files):
    expected = [(file["upload_id"], *row) for file in files for row in file["rows"]]
    assert_same_multiset(uploads.read_workbook_rows(spark, any_hub).collect(), expected)


def test_import_upserts_activities_in_upload_order(spark, any_hub, files, tmp_path):
    latest, load_counts = {}, Counter()
    for file in files:
        for row_no, activity_id, *values, _ in (
            file["rows"] if file["is_acceptable"] else ()
        ):
            load_counts[activity_id] += 1
            latest[activity_id] = (
                activity_id,
                *values,
                file["upload_id"],
                row_no,
                load_counts[activity_id],
            )
    assert_same_multiset(
        uploads.import_workbooks(spark, any_hub, str(tmp_path)).collect(),
        latest.values(),
    )
    rejected_df = open_hub(spark, any_hub, str(tmp_path)).read("activities_refusals")
    assert_same_multiset(
        bag(rejected_df, "upload_id"),
        [(file["upload_id"],) for file in files if not file["is_acceptable"]],
    )
    expected_invalid = []
    for file in files:
        first_row_by_id = {}
        for row_no, activity_id, *_, invalid_columns in file["rows"]:
            duplicate_of = (
                first_row_by_id[activity_id]
                if activity_id
                and first_row_by_id.setdefault(activity_id, row_no) < row_no
                else None
            )
            expected_invalid += (
                [(file["upload_id"], row_no, invalid_columns, duplicate_of)]
                if invalid_columns or duplicate_of
                else []
            )
    invalid_df = open_hub(spark, any_hub, str(tmp_path)).read("activities_faults")
    assert_same_multiset(
        invalid_df.select("upload_id", "sheet_row", "faults", "repeats_row").collect(),
        expected_invalid,
    )


def test_strict_import_reports_on_every_file(spark, any_hub, files, tmp_path):
    def build_expected_report(file: dict) -> tuple:
        invalid_row_numbers = [row[0] for row in file["rows"] if row[-1]]
        if file["problem"]:
            return file["problem"], None, None, None, 0
        row_count = len(file["rows"])
        return (
            (
                "invalid_cells",
                row_count,
                len(invalid_row_numbers),
                min(invalid_row_numbers),
                0,
            )
            if invalid_row_numbers
            else ("loaded", row_count, 0, None, row_count)
        )

    expected = [(file["upload_id"], *build_expected_report(file)) for file in files]
    assert_same_multiset(
        uploads.import_workbooks_strict(spark, any_hub, str(tmp_path)).collect(),
        expected,
    )
    assert open_hub(spark, any_hub, str(tmp_path)).read("activity_log").count() == sum(
        row[-1] for row in expected
    )


def test_hours_are_attributed_to_partners_of_known_orders(spark, any_hub, files):
    partner_by_order = {
        None: None,
        **{
            order["order_no"]: order["partner_id"]
            for order in read_rows(any_hub, "purchase_orders")
        },
    }
    expected = [
        (file["upload_id"], row_no, order_no, partner_by_order[order_no], hours)
        for file in files
        if not any("Hours" in row[-1] for row in file["rows"])
        for row_no, _, order_no, _, hours, status, _ in file["rows"]
        if status == "done" and order_no in partner_by_order
    ]
    assert_same_multiset(
        uploads.import_partner_hours(spark, any_hub).collect(), expected
    )


def test_failed_uploads_are_replayed_and_logged_with_new_run_ids(
    spark, any_hub, files, tmp_path
):
    step_runs = read_rows(any_hub, "step_runs")
    failed_run_ids = {run["flow_run_id"] for run in step_runs if run["error_flag"]}
    expected = [
        (
            file["upload_id"],
            file["flow_run_id"],
            *(
                ("loaded", len(file["rows"]))
                if file["is_acceptable"]
                else ("failed", 0)
            ),
        )
        for file in files
        if file["flow_run_id"] in failed_run_ids
    ]
    replays = uploads.replay_failed_uploads(spark, any_hub, str(tmp_path)).collect()
    assert_same_multiset([row[:-1] for row in replays], expected)
    new_run_ids = {row.new_run_id for row in replays} - {
        row["flow_run_id"] for row in files + step_runs
    }
    logged_run_ids = [
        run_id
        for (run_id,) in bag(
            RunLog(open_hub(spark, any_hub, str(tmp_path))).step_runs(), "flow_run_id"
        )
    ]
    assert len(new_run_ids) == len(replays) and new_run_ids <= set(logged_run_ids)
    assert len(logged_run_ids) == len(step_runs) + len(replays) + 1


def test_parses_cell_storage_formats():
    rich_text = '<c r="{at}" t="inlineStr"><is><r><t>a</t></r><r><rPr/><t>_x000D_b</t></r><rPh><t>hint</t></rPh></is></c>'
    formula = '<c r="{at}"><f>1+1</f><v>2</v></c>'
    row = [
        RawCell(rich_text),
        RawCell("<c><v>1.10</v></c>"),
        RawCell('<c r="{at}" s="1"/>'),
        RawCell(formula),
        "done",
        "ignored",
    ]
    files_df = make_activity_files_df(
        [
            [*HEADERS, "Hours"],
            [],
            row,
            [None] * 5 + ["other"],
            ["A", None, 45351.9, "1e1", "Done"],
        ]
    )
    assert bag(
        select_sheet_rows(
            read_workbooks(files_df, uploads.ACTIVITY_SCHEMA, []), []
        ).drop("raw")
    ) == [
        (3, "a\rb", "1.10", None, 2.0, "done", []),
        (5, "A", None, date(2024, 2, 29), None, "Done", ["Hours", "Status"]),
    ]
    assert bag(
        select_sheet_rows(
            read_workbooks(files_df, uploads.ACTIVITY_SCHEMA, [], first_row=4), []
        ),
        "row_no",
    ) == [(5,)]


def test_corrupt_files_do_not_raise():
    content = build_workbook({"Activities": [HEADERS, ["A"]]})
    corrupt_files = [
        content[:offset] + bytes([content[offset] ^ mask]) + content[offset + 1 :]
        for offset in range(len(content))
        for mask in (1, 4, 6, 255)
    ]
    file_errors = {
        batch[-1]["problem"].as_py()
        for file in corrupt_files
        for batch in read_sheet(file, "Activities", HEADERS)
    }
    assert file_errors == {None, "unreadable"}


def test_rejection_identifies_invalid_rows():
    files_df = make_activity_files_df(
        [HEADERS, ["A"], ["B"], ["A"], ["A"]],
        [["Activity_Id", "Start"], ["A"], ["B", "soon"]],
    )
    workbooks_df = read_workbooks(files_df, uploads.ACTIVITY_SCHEMA, ["upload_id"])
    validation_df = validate_workbooks(
        workbooks_df, uploads.ACTIVITY_SCHEMA, ["upload_id"]
    )
    reasons = bag(
        get_rejection_reasons(validation_df, []), "verdict", "repeated_keys", "bad_rows"
    )
    assert reasons == [("duplicate_keys", 2, 0), ("invalid_cells", 0, 1)]
    invalid_df = get_invalid_rows(
        workbooks_df, validation_df, uploads.ACTIVITY_SCHEMA, ["upload_id"]
    )
    assert bag(invalid_df, "sheet_row", "faults", "repeats_row") == [
        (3, ["Start"], None),
        (4, [], 2),
        (5, [], 2),
    ]


def test_strict_validation_rejects_property_without_header():
    definition = uploads.ACTIVITY_SCHEMA.definition
    schema = RecordSchema(
        {
            **definition,
            "properties": {
                **definition["properties"],
                "Note": {"x-attribute-alias": "note"},
            },
        }
    )
    workbooks_df = read_workbooks(
        make_activity_files_df([HEADERS]), schema, ["upload_id"]
    )
    assert bag(validate_workbooks(workbooks_df, schema, ["upload_id"]), "verdict") == [
        ("loaded",)
    ]
    with pytest.raises(ConfigurationError, match="Note"):
        validate_workbooks(workbooks_df, schema, ["upload_id"], strict=True)


def test_large_sheet_validation_detects_duplicate_keys_across_batches():
    row_count = 2 * ROWS_PER_BATCH + 5
    workbooks_df = read_workbooks(
        make_activity_files_df(
            [HEADERS, *([f"A{n}"] for n in range(row_count)), ["A0"]]
        ),
        uploads.ACTIVITY_SCHEMA,
        ["upload_id"],
    )
    validation_df = validate_workbooks(
        workbooks_df, uploads.ACTIVITY_SCHEMA, ["upload_id"]
    )
    assert bag(validation_df, "verdict", "rows_read", "repeated_keys") == [
        ("duplicate_keys", row_count + 1, 1)
    ]
    assert bag(
        get_invalid_rows(
            workbooks_df, validation_df, uploads.ACTIVITY_SCHEMA, ["upload_id"]
        ),
        "sheet_row",
    ) == [(row_count + 2,)]


def test_large_sheet_is_read_in_batches_with_no_partial_output_if_corrupt(monkeypatch):
    monkeypatch.setattr("loadwright.sources.xlsx.ROWS_PER_BATCH", 4)
    rows = [HEADERS, *([f"A{n}"] for n in range(9))]
    files = [
        build_workbook({"Activities": rows + malformed_rows})
        for malformed_rows in ([], [[RawCell("<c><v></c>")]])
    ]
    assert [
        list(map(len, read_sheet(file, "Activities", HEADERS))) for file in files
    ] == [[4, 4, 2], [1]]


def test_file_is_rejected_on_range_pattern_or_length_violation():
    constraints = {
        "Id": {"pattern": "^[#A][0-9]+$"},
        "Order": {"anyOf": [{"maxLength": 3}, {"pattern": "^PO-"}]},
        "Start": {"not": {"pattern": "2023$"}},
        "Hours": {"exclusiveMinimum": 0, "maximum": 24},
    }
    properties = {
        prop.name: {**prop.definition, **constraints.get(prop.name, {})}
        for prop in uploads.ACTIVITY_SCHEMA.properties
    }
    schema = RecordSchema(
        {**uploads.ACTIVITY_SCHEMA.definition, "properties": properties}
    )
    valid_rows, invalid_rows = [["#1", "PO-1234", 45351, 24], ["A2", "123"]], [
        ["B1", "1234", 45000, 24.5],
        ["A3", None, None, "0"],
    ]
    workbooks_df = read_workbooks(
        make_activity_files_df([HEADERS, *valid_rows], [HEADERS, *invalid_rows]),
        schema,
        ["upload_id"],
    )
    validation_df = validate_workbooks(workbooks_df, schema, ["upload_id"])
    assert bag(validation_df, "verdict") == [("invalid_cells",), ("loaded",)]
    assert bag(
        get_invalid_rows(workbooks_df, validation_df, schema, ["upload_id"]),
        "sheet_row",
        "faults",
    ) == [
        (2, ["Activity_Id", "Order_No", "Start", "Hours"]),
        (3, ["Hours"]),
    ]
