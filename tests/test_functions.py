from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType

from loadwright.errors import ConfigurationError
from loadwright.functions.conditions import condition_group
from loadwright.functions.convert import (
    convert,
    is_negative_number,
    is_invalid_value,
    serial_to_date,
    serial_to_time,
)
from loadwright.functions.dates import hour_start, seconds_between
from loadwright.functions.expressions import literal
from loadwright.functions.identity import row_uid
from loadwright.functions.masking import mask
from loadwright.functions.text import fill_template, sql_literal, url_parameter
from loadwright.schema import Property
from tests.support import parse_timestamp, bag, evaluate, make_df


@pytest.mark.parametrize(
    ("definition", "good", "bad"),
    [
        (
            {"type": "number", "x-column-type": "decimal(18,2)"},
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0." + "4" * 60: Decimal("0.44"),
                "007": 7,
            },
            ["1e3", " 1", "1\n", "+1", "1.", ".5", "1,5", "١", "1" * 13, ""],
        ),
        (
            {"type": "integer"},
            {"-12": -12, str(2**63 - 1): 2**63 - 1},
            ["1.0", str(2**63)],
        ),
        ({"type": "boolean"}, {"true": True, "0": False}, ["TRUE", "yes", "1.0"]),
        (
            {"type": "string", "format": "date", "x-date-pattern": "dd.MM.yyyy"},
            {"29.02.2024": date(2024, 2, 29), "10.10.1582": date(1582, 10, 10)},
            [
                "29.02.2023",
                "1.3.2024",
                "01.03.24",
                "01.03.2024\n",
                "01-03-2024",
                "01.01.0000",
                "2024-03-01",
            ],
        ),
        (
            {"type": "string", "format": "date-time"},
            {"2024-03-10T02:30:00.5": parse_timestamp("2024-03-10 02:30:00.5")},
            ["2024", "now"],
        ),
        (
            {"type": "string", "format": "byte"},
            {"AAE=": b"\x00\x01"},
            ["AAE", "AA E=", "A===", "AA-_"],
        ),
    ],
)
def test_conversion_is_strict(definition, good, bad):
    converted = evaluate(
        lambda col: convert(col, Property("value", definition)), [*good, *bad]
    )
    assert converted == [*good.values(), *[None] * len(bad)]


def test_values_outside_enum_are_invalid():
    prop = Property("value", {"type": "string", "enum": ["a", None]})
    assert evaluate(
        lambda col: is_invalid_value(convert(col, prop), prop), ["a", "A", ""]
    ) == [False, True, True]


def test_is_negative_number_checks_sign_before_rounding():
    raw_values = ["-0.001", "-0." + "0" * 400 + "1", "-0.00", "1", "-1e3"]
    assert evaluate(is_negative_number, raw_values) == [True, True, False, False, False]


def test_converts_spreadsheet_serials_to_dates_and_timestamps():
    assert evaluate(serial_to_date, ["45351.99", "0", "1e9", "x"]) == [
        date(2024, 2, 29),
        date(1899, 12, 30),
        None,
        None,
    ]
    assert evaluate(serial_to_time, ["45351.75"]) == [
        parse_timestamp("2024-02-29 18:00")
    ]


def test_time_arithmetic_ignores_daylight_saving():
    timestamps = [
        parse_timestamp("2024-03-10 02:30"),
        parse_timestamp("2024-03-10 03:00:00.9"),
        parse_timestamp("2024-03-10 00:59:58.5"),
    ]
    start = literal(parse_timestamp("2024-03-10 01:00"))
    assert evaluate(
        lambda col: seconds_between(start, col), timestamps, "timestamp_ntz"
    ) == [5400, 7200, -1]
    assert evaluate(hour_start, timestamps[:1], "timestamp_ntz") == [
        parse_timestamp("2024-03-10 02:00")
    ]


def test_template_substitution_is_not_recursive():
    df = make_df("a string, b int", ("{b}", 1), (None, None))
    assert bag(df.select(fill_template("{{{a}}}-{b}"))) == [("{{b}}-1",), ("{}-",)]


def test_sql_literals():
    def render_literals(values, data_type, blank_policy="as_null"):
        return evaluate(
            lambda col: sql_literal(col, data_type, blank_policy),
            values,
            data_type.simpleString(),
        )

    assert render_literals(["it's \\", "", "NULL"], StringType()) == [
        "'it''s \\'",
        "NULL",
        "NULL",
    ]
    assert render_literals([None, "NULL"], StringType(), "as_string") == ["''", "''"]
    assert render_literals([b"\xff"], BinaryType()) == ["X'FF'"]


def test_url_parameters():
    urls = [
        "/x?a=1&a=2",
        "/x?a=&a=2",
        "/x&a=1?b=2",
        "/x?ba=1&a=%20?=",
        "/x?b=?a=1",
        "/x",
    ]
    assert evaluate(lambda url: url_parameter(url, "a"), urls) == [
        "1",
        None,
        None,
        "%20?=",
        None,
        None,
    ]


def test_row_uid_distinguishes_composite_keys():
    df = make_df(
        "a string, b string",
        ("a,b", "c"),
        ("a", "b,c"),
        (None, "a"),
        ("a", None),
        ("null", "a"),
    )
    assert len(set(bag(df.select(row_uid("a", "b"))))) == 5


def test_masked_integers_stay_in_range_and_keep_their_length():
    numbers = [2**31 - 1, -(2**31), 2_000_000_001, 0, 7]
    masked = evaluate(lambda col: mask(col, IntegerType(), "salt"), numbers, "int")
    assert [len(str(number)) for number in masked] == [
        len(str(number)) for number in numbers
    ]


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        ({"expression": "n", "value": 2}, [2]),
        ({"expression": "tags", "value": None}, [3]),
        ({"expression": "tags", "comparator": "!==", "value": None}, [1, 2]),
        ({"expression": "n", "comparator": "[", "value": "1,3"}, [1, 3]),
        ({"expression": "n", "comparator": "![", "value": [1, 3]}, [2]),
        ({"expression": "n", "comparator": "..", "value": [2, 9]}, [2, 3]),
        ({"expression": "tags", "comparator": "][", "value": "b,c"}, [1]),
        ({"expression": "tags", "comparator": "contains", "value": "b"}, [1, 2]),
        (
            {
                "expression": "day",
                "comparator": ">=",
                "value": {"parameter": "today", "days": -1},
            },
            [2],
        ),
    ],
)
def test_comparators(condition, expected):
    df = make_df(
        "n int, tags string, day date",
        (1, "a,b", date(2024, 1, 1)),
        (2, "ab", date(2024, 1, 9)),
        (3, None, None),
    )
    filtered_df = df.where(
        condition_group({"conditions": [condition]}, {"today": date(2024, 1, 10)})
    )
    assert [n for (n,) in bag(filtered_df, "n")] == expected


def test_condition_is_skipped_for_empty_parameter_but_not_for_zero():
    df = make_df("n int", (0,), (1,))
    nested_group = {
        "operator": "OR",
        "conditions": [{"expression": "n", "value": {"parameter": "n"}}],
    }
    group = {"ignore_empty_values": True, "nested_groups": [nested_group]}
    counts = [
        F.count_if(condition_group(group, params))
        for params in ({}, {"n": ""}, {"n": 0})
    ]
    assert bag(df.agg(*counts)) == [(2, 2, 1)]


def test_unknown_comparator_raises_configuration_error():
    with pytest.raises(ConfigurationError, match="comparator"):
        condition_group(
            {"conditions": [{"expression": "n", "comparator": "~", "value": 1}]}
        )
