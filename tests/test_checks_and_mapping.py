from datetime import date

import pytest
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.operators import notes
from loadwright.operators.checks import (
    Check,
    apply_checks,
    evaluate_batches,
    get_remaining_rows,
    get_removed_rows,
)
from loadwright.operators.mapping import (
    add_template_columns,
    apply_mappers,
    fill_default_columns,
    filter_rows,
)
from loadwright.operators.retention import purge_expired
from tests.support import parse_timestamp, bag, make_df


def test_later_checks_see_flags_but_not_removed_rows():
    df = make_df(
        "qty int, is_valid boolean",
        (-1, True),
        (5, True),
        (50, True),
        (60, False),
        (None, True),
    )
    checks = [
        Check("negative", "qty < 0", removes=True),
        Check("small", "qty < 10"),
        Check("flagged", "NOT is_valid"),
    ]
    checked_df = apply_checks(df, checks)
    assert bag(get_remaining_rows(checked_df)) == [
        (None, True, []),
        (5, False, ["small", "flagged"]),
        (50, True, []),
        (60, False, ["flagged"]),
    ]
    assert bag(get_removed_rows(checked_df), "qty", "removed_by", "failed_checks") == [
        (-1, "negative", ["negative"])
    ]


def test_removed_rows_do_not_cause_errors_in_later_checks():
    checks = [
        Check("zero", "qty = 0", removes=True),
        Check("dear", "10 / qty > 1", stops=True),
    ]
    checked_df = apply_checks(
        make_df("batch int, qty int", (1, 0), (2, 0), (2, 50), (3, 5)), checks
    )
    assert bag(
        evaluate_batches(checked_df, checks, ["batch"]),
        "batch",
        "verdict",
        "rows_written",
    ) == [
        (1, "no_rows_left", 0),
        (2, "passed", 1),
        (3, "stopped", 0),
    ]


def test_check_supports_custom_flag_column():
    checks = [Check("small", "qty < 5", flag="is_large"), Check("huge", "qty > 8")]
    checked_df = apply_checks(make_df("qty int", (1,), (9,)), checks)
    assert bag(checked_df, "qty", "is_large", "is_valid") == [
        (1, False, True),
        (9, True, False),
    ]


def test_flag_supports_custom_values():
    checked_df = apply_checks(
        make_df("qty int", (1,), (9,)),
        [Check("small", "qty < 5")],
        "state",
        "bad",
        "good",
    )
    assert bag(checked_df, "qty", "state") == [(1, "bad"), (9, "good")]


def test_errors_are_grouped_above_the_threshold():
    errors_df = make_df(
        "batch int, row int, message string",
        *((size, row, "same") for size in (5, 6) for row in range(size)),
    )
    assert bag(
        notes.group_errors(errors_df, ["batch"], "row"), "batch", "row_count"
    ) == [(5, 1)] * 5 + [(6, 6)]


def test_note_lists_all_row_numbers_across_spans():
    row_numbers = [3, 70_000, 70_001, 200_000, 10**10]
    failures_df = make_df(
        "note int, row_no bigint, label string",
        *((1, n, None if n == 3 else str(n)) for n in reversed(row_numbers)),
    )
    assert bag(notes.affected_rows(failures_df, ["note"], ["label"], 2)) == [
        (1, 5, row_numbers, [(None,), ("70000",)])
    ]


def test_limited_purge_deletes_oldest_rows():
    df = make_df(
        "id int, created timestamp_ntz",
        *((day, parse_timestamp(f"2024-01-0{day}")) for day in range(1, 10)),
    )
    remaining_df, deleted_df = purge_expired(
        df, "id", "created", date(2024, 1, 9), 1, batch_size=2, max_purges=2
    )
    assert bag(deleted_df, "id", "purge_no") == [(1, 1), (2, 1), (3, 2), (4, 2)]
    assert remaining_df.count() == 5


def test_parameter_binding_prevents_sql_injection():
    df = make_df("name string", ("{a}",), ("x' OR 1=1 --",))
    assert bag(filter_rows(df, "name = :name", {"name": "x' OR 1=1 --"})) == [
        ("x' OR 1=1 --",)
    ]
    assert bag(
        filter_rows(df, "name = '{a}' OR name = ':name'", {"name": "unused"})
    ) == [("{a}",)]


def test_mappers_are_chained_in_order():
    mappers = [
        {"a": "a + :step", "b": F.col("a")},
        {"c": "a * 10"},
        lambda df: df.drop("a"),
    ]
    assert bag(apply_mappers(make_df("a int", (1,)), mappers, {"step": 2})) == [(1, 30)]
    with pytest.raises(ConfigurationError, match="at least one column"):
        apply_mappers(make_df("a int", (1,)), [{}])


def test_column_shadows_parameter_in_templates():
    labelled_df = add_template_columns(
        make_df("a string", ("row",)), {"label": "{a}/{b}"}, {"a": "given", "b": 0}
    )
    assert bag(labelled_df, "label") == [("row/0",)]


def test_fill_defaults_treats_unbatched_table_as_single_batch():
    df = make_df("a string, b int", ("", None), (None, 1))
    assert bag(fill_default_columns(df, {"a": "'x'", "b": "7", "c": "8"})) == [
        ("x", None, 8),
        ("x", 1, 8),
    ]
