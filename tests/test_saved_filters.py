"""Tests for saved filters on a small orders dataset. The invalid filters are synthetic."""

import json
from datetime import date
from decimal import Decimal

from loadwright.jobs.exports import measure_saved_filters
from tests.support import parse_timestamp, bag, write_hub_tables


def make_condition_group(operator: str, *conditions: tuple, nested: list = ()) -> dict:
    condition_dicts = [
        dict(zip(("expression", "comparator", "value"), condition, strict=True))
        for condition in conditions
    ]
    return {
        "operator": operator,
        "conditions": condition_dicts,
        "nested_groups": list(nested),
    }


def test_each_filter_reports_totals_or_error(spark, tmp_path):
    status_condition = ("status", "[", "[#~parameter:status#]")
    cases = [
        (
            make_condition_group(
                "AND",
                status_condition,
                nested=[
                    make_condition_group(
                        "OR", ("tags", "][", ",rush"), ("amount", ">", "2.5")
                    )
                ],
            ),
            {"status": "open,x"},
            1,
        ),
        (
            make_condition_group("OR", status_condition, ("amount", "==", "NULL")),
            {"status": ""},
            1,
        ),
        (make_condition_group("AND", status_condition), None, 3),
        (
            make_condition_group("AND", status_condition),
            {"status": "open' OR 'a'='a"},
            0,
        ),
        (
            make_condition_group(
                "AND", ("order_date", ">=", "-1"), ("modified_on", "[", "2024-06-01")
            ),
            None,
            1,
        ),
        (make_condition_group("AND", ("colour", "==", "red")), None, None),
        (make_condition_group("AND", ("order_date", "<", "2024-02-30")), None, None),
        ("cut off", None, None),
    ]
    data_dir = write_hub_tables(
        tmp_path,
        purchase_orders=[
            {"order_no": "A", "status": "open", "amount": Decimal(1), "tags": "a,rush"},
            {"order_no": "B", "status": "open", "amount": Decimal(2), "tags": "a,"},
            {
                "order_no": "C",
                "order_date": date(2024, 6, 30),
                "modified_on": parse_timestamp("2024-06-01"),
            },
        ],
        saved_filters=[
            {
                "filter_id": filter_id,
                "condition_group": json.dumps(group),
                "parameters": params and json.dumps(params),
            }
            for filter_id, (group, params, _) in enumerate(cases)
        ],
    )
    actual = bag(
        measure_saved_filters(spark, data_dir).selectExpr(
            "filter_id", "orders", "problem IS NOT NULL"
        )
    )
    assert actual == [
        (filter_id, count, count is None) for filter_id, (*_, count) in enumerate(cases)
    ]
