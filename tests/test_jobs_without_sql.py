"""Test jobs that have no SQL equivalent against plain Python references and expected invariants."""

import json
import re
import sqlite3
import string
from collections import defaultdict
from contextlib import suppress
from datetime import datetime, timedelta
from statistics import mean

import pytest

from loadwright.errors import FlowFailed
from loadwright.jobs import definitions, exports, flows, history, quality, requests
from loadwright.jobs.hub import open_hub
from tests.support import (
    assert_same_multiset,
    parse_timestamp,
    bag,
    read_rows,
    write_hub_tables,
)


def read_runs_with_durations(data_dir: str) -> list[dict]:
    step_kinds = {
        step["step_id"]: step["step_kind"] for step in read_rows(data_dir, "flow_steps")
    }
    return [
        {
            **run,
            "kind": step_kinds[run["step_id"]],
            "seconds": int((run["end_time"] - run["start_time"]).total_seconds()),
        }
        for run in read_rows(data_dir, "step_runs")
        if run["success_flag"] and run["end_time"] and run["step_id"] in step_kinds
    ]


def test_approx_percentiles_are_within_rank_tolerance(spark, any_hub):
    groups = defaultdict(list)
    for run in read_runs_with_durations(any_hub):
        groups[run["kind"], run["start_time"].date().replace(day=1)].append(
            run["seconds"]
        )
    for kind, month, count, max_duration, *estimates in history.approx_step_durations(
        spark, any_hub
    ).collect():
        durations = sorted(groups.pop((kind, month)))
        assert (count, max_duration, estimates) == (
            len(durations),
            durations[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in [
                value
                for rank, value in enumerate(durations, 1)
                if abs(rank - quantile * count) <= count / 100 + 1
            ]
    assert not groups


def test_duration_model_outperforms_mean_baseline_on_holdout_runs(spark, sample_hub):
    runs = [
        run for run in read_runs_with_durations(sample_hub) if run["kind"] != "group"
    ]
    baseline = mean(
        run["seconds"] for run in runs if run["start_time"] < datetime(2024, 6, 1)
    )
    predictions = history.fit_step_duration_model(spark, sample_hub).collect()
    model_mae = mean(
        abs(row.actual_seconds - row.expected_seconds) for row in predictions
    )
    assert model_mae <= 0.75 * mean(
        abs(row.actual_seconds - baseline) for row in predictions
    )


def test_every_holdout_run_has_finite_non_negative_prediction(spark, any_hub):
    holdout_runs = [
        run
        for run in read_runs_with_durations(any_hub)
        if run["kind"] != "group" and run["start_time"] >= datetime(2024, 6, 1)
    ]
    predictions = history.fit_step_duration_model(spark, any_hub).collect()
    assert_same_multiset(
        [row[:4] for row in predictions],
        [
            (r["step_run_id"], r["kind"], r["result_count"], r["seconds"])
            for r in holdout_runs
        ],
    )
    assert all(0 <= row.expected_seconds < float("inf") for row in predictions)


def test_duration_model_ignores_outlier_and_handles_unseen_step_kinds(spark, tmp_path):
    def make_run(step_id: int, month: int, row_count: int, seconds: int) -> dict:
        start = datetime(2024, month, 1)
        end = start + timedelta(seconds=seconds)
        return {
            "step_id": step_id,
            "success_flag": 1,
            "result_count": row_count,
            "start_time": start,
            "end_time": end,
        }

    training_runs = [
        make_run(1, 1, row_count, 3 + 2 * row_count)
        for row_count in (0, 10, 100)
        for _ in range(3)
    ] + [make_run(1, 1, 10, 50_000)]
    steps = [{"step_id": 1, "step_kind": "sql"}, {"step_id": 2, "step_kind": "new"}]
    data_dir = write_hub_tables(
        tmp_path,
        flow_steps=steps,
        step_runs=[*training_runs, make_run(1, 6, 1000, 1), make_run(2, 6, 50, 1)],
    )
    predictions = dict(
        bag(
            history.fit_step_duration_model(spark, data_dir),
            "step_kind",
            "expected_seconds",
        )
    )
    assert predictions == pytest.approx({"sql": 2003, "new": 103})


def test_profile_counts_are_exact_and_distinct_estimates_are_within_tolerance(
    spark, any_hub
):
    groups = defaultdict(list)
    for order in read_rows(any_hub, "staged_orders"):
        for column in (
            "order_no",
            "external_ref",
            "partner_no",
            "country",
            "status",
            "author",
        ):
            groups[order["loaded_on"].date().replace(day=1), column].append(
                order[column]
            )
    for month, column, *counts, approx_distinct in quality.approx_staging_profile(
        spark, any_hub
    ).collect():
        values = groups.pop((month, column))
        assert counts == [len(values), values.count(None), values.count("")]
        assert approx_distinct == pytest.approx(
            len(set(values) - {None}), rel=0.05, abs=2
        )
    assert not groups


def test_view_validation_fails_only_on_row_evaluation_errors(spark, any_hub):
    orders = read_rows(any_hub, "staged_orders")
    recent_orders = [
        order for order in orders if order["loaded_on"] >= datetime(2024, 6, 1)
    ]
    expected = {
        "lead_times": len(orders),
        "unit_prices": (
            None
            if any(o["quantity"] == 0 and o["amount"] is not None for o in orders)
            else len(orders)
        ),
        "positive_unit_prices": sum((order["quantity"] or 0) > 0 for order in orders),
        "recent_small_amounts": (
            None
            if any(abs(order["amount"] or 0) >= 10**7 for order in recent_orders)
            else len(recent_orders)
        ),
    }
    actual = [
        (name, passed, count, bool(error))
        for name, passed, count, error in quality.validate_view(
            spark, any_hub
        ).collect()
    ]
    assert_same_multiset(
        actual,
        [
            (name, count is not None, count, count is None)
            for name, count in expected.items()
        ],
    )


def test_responses_are_merged_one_level_deep(spark, any_hub):
    def merge_values(existing, update):
        if isinstance(existing, list) and isinstance(update, list):
            return existing + update
        return (
            existing | update
            if isinstance(existing, dict) and isinstance(update, dict)
            else update
        )

    def get_raw_text(value):
        if not isinstance(value, list | dict):
            return (
                value if value is None or isinstance(value, str) else json.dumps(value)
            )
        body = request["response_body"]
        for start in range(len(body)):
            with suppress(ValueError):
                decoded, end = json.JSONDecoder().raw_decode(body, start)
                if decoded == value:
                    return body[start:end]

    actual = {
        row.request_id: row
        for row in exports.merge_response_documents(spark, any_hub).collect()
    }
    for request in read_rows(any_hub, "web_requests"):
        merged = updates = {
            "status": "done",
            "messages": ["exported"],
            "paging": {"limit": 50},
        }
        with suppress(ValueError, TypeError, AttributeError):
            response = json.loads(request["response_body"])
            merged = {
                key: (
                    merge_values(existing, updates[key]) if key in updates else existing
                )
                for key, existing in response.items()
            }
        expected = {
            "status": "ok",
            "messages": [],
            "paging": {"limit": 100, "offset": 0},
        } | merged
        paging = [
            get_raw_text(expected["paging"].get(name)) for name in ("limit", "offset")
        ]
        _, *extracted_fields, document = actual.pop(request["request_id"])
        assert extracted_fields == [
            expected["status"],
            list(map(get_raw_text, expected["messages"])),
            *paging,
            get_raw_text(expected.get("ticket")),
        ]
        assert json.loads(document) == expected
    assert not actual


def test_masking_preserves_format_and_changes_values(spark, any_hub):
    def matches_char_class(original_char: str, masked_char: str) -> bool:
        for alphabet in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
            if original_char in alphabet:
                return masked_char in alphabet
        return (
            masked_char in string.ascii_letters
            if original_char.isalpha()
            else masked_char == original_char
        )

    masked_rows = {
        row.partner_id: row
        for row in exports.mask_sample_values(spark, any_hub).collect()
    }
    masked_values = {}
    for partner in read_rows(any_hub, "partners"):
        row = masked_rows.pop(partner["partner_id"])
        assert (row.is_active, row.categories is None) == (
            partner["is_active"],
            partner["categories"] is None,
        )
        pairs = [
            (column, partner[column], row[column])
            for column in ("partner_name", "email", "phone", "credit_limit")
        ]
        pairs += [
            ("categories", *pair)
            for pair in zip(
                partner["categories"] or (), row.categories or (), strict=True
            )
        ]
        for column, original, masked in pairs:
            assert masked_values.setdefault((column, original), masked) == masked
            assert (
                masked is None
                if original is None
                else all(map(matches_char_class, str(original), str(masked)))
            )
            assert len(str(masked)) == len(str(original))
    long_value_changed = [
        masked != value
        for (_, value), masked in masked_values.items()
        if len(re.findall(r"[^\W_]", str(value))) >= 6
    ]
    assert not masked_rows and sum(long_value_changed) >= 0.99 * len(long_value_changed)


def test_masking_is_deterministic_per_salt(spark, sample_hub):
    baseline, same_salt, different_salt = (
        bag(exports.mask_sample_values(spark, sample_hub, salt=salt), "email")
        for salt in "aab"
    )
    assert baseline == same_salt != different_salt


def test_deleted_and_remaining_rows_reconcile_with_input(spark, hostile_hub, tmp_path):
    deleted = bag(
        definitions.delete_flows_cascade(spark, hostile_hub, str(tmp_path)),
        "table_name",
        "row_id",
    )
    purged = bag(
        requests.purge_expired_requests(spark, hostile_hub, str(tmp_path)), "request_id"
    )
    deleted += [("web_requests", request_id) for (request_id,) in purged]
    for table in ("flows", "flow_steps", "endpoints", "web_requests"):
        input_rows = [tuple(row.values()) for row in read_rows(hostile_hub, table)]
        remaining = open_hub(spark, hostile_hub, str(tmp_path)).read(table).collect()
        assert_same_multiset(
            remaining, [row for row in input_rows if (table, row[0]) not in deleted]
        )


def test_valid_orders_are_published(spark, tmp_path):
    data_dir = write_hub_tables(
        tmp_path / "data",
        staged_orders=[
            {"stage_id": 1, "order_no": "A", "loaded_on": parse_timestamp("2024-01-01")}
        ],
    )
    log_df = flows.run_named_flow(
        spark, data_dir, str(tmp_path / "out"), raise_on_failure=True
    )
    assert [count for _, count in bag(log_df, "flow_run_pos", "result_count")] == [
        1,
        0,
        0,
        0,
        1,
        1,
        0,
        1,
    ]
    published = "".join(
        file.read_text() for file in tmp_path.glob("out/published_orders/*/*.json")
    )
    assert json.loads(published) == {
        "Number": "A",
        "Date": None,
        "Amount": None,
        "Status": None,
    }


def test_flow_failure_propagates_to_caller(spark, hostile_hub):
    with pytest.raises(FlowFailed, match="unknown_partner"):
        flows.run_named_flow(spark, hostile_hub, raise_on_failure=True)
