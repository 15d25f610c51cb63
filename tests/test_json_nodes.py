"""Tests comparing JSON nodes with Python's strict parser. The malformed documents are synthetic."""

import json
import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadwright.functions import json_nodes as J
from loadwright.functions import json_spelling
from loadwright.functions import json_spelling
from loadwright.functions.expressions import let
from loadwright.functions.json_merge import merge_documents, merge_fragments
from tests.support import JsonNumberLiteral, evaluate, load_json

EDGE_CASE_TEXT = st.text(
    st.sampled_from('a1-#{}[]"\\,: \nu📦é\x00'), max_size=6
) | st.sampled_from(["null", "#true", "\\uD83D"])
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | EDGE_CASE_TEXT,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(EDGE_CASE_TEXT | st.just("a"), inner, max_size=3),
    max_leaves=6,
)


@st.composite
def documents(draw) -> str:
    """Generate JSON strings, mutating about half with a random insertion, replacement or deletion."""
    text = json.dumps(
        draw(JSON_VALUES),
        ensure_ascii=draw(st.booleans()),
        indent=draw(st.sampled_from([None, 1])),
    )
    if "\\ud" in text or draw(st.booleans()):
        return text
    position = draw(st.integers(0, len(text)))
    token = draw(st.sampled_from(["", *'0-.e,:"\\{}[] n', ",0]"]))
    return text[:position] + token + text[position + draw(st.integers(0, 1)) :]


def tag_with_types(value):
    """Recursively tag scalars with their type so the number 1 and the string "1" compare unequal."""
    if isinstance(value, dict):
        return {key: tag_with_types(child) for key, child in value.items()}
    return (
        [tag_with_types(child) for child in value]
        if isinstance(value, list)
        else (type(value).__name__, value)
    )


def evaluate_on_node(function, texts: list) -> list:
    return evaluate(lambda text: let(J.parse(text), function), texts)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(documents(), min_size=60, max_size=60))
def test_round_trips_valid_json_and_rejects_invalid_json(texts):
    def round_trip(text):
        return F.struct(
            let(J.parse(text), J.to_json),
            let(J.parse_members(text, ["a"])["a"], J.to_json),
        )

    for text, (document_json, member_json) in zip(
        texts, evaluate(round_trip, texts), strict=True
    ):
        try:
            expected = load_json(text)
        except ValueError:
            assert (document_json, member_json) == (None, None), text
            continue
        assert tag_with_types(load_json(document_json)) == tag_with_types(expected)
        if isinstance(expected, dict) and "a" in expected:
            assert tag_with_types(load_json(member_json)) == tag_with_types(
                expected["a"]
            )
        else:
            assert member_json is None


def test_rejects_malformed_json_accepted_by_lenient_parsers():
    invalid = [
        "",
        " ",
        '{"a":1} x',
        '{"a":1}{"a":2}',
        "1,0",
        '{"a":1},{"a":0}',
        '{"a":1},{"a":0}]',
        "[1],0]",
        "{'a':1}",
    ]
    invalid += [
        '{"a":NaN}',
        '{"a":-Infinity}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":+1}',
        "{1:2}",
        "{null:2}",
        '{"a":1,}',
    ]
    invalid += [
        '{"a":"\n"}',
        '{"a":"\\x"}',
        '﻿{"a":1}',
        '{"a":1}/**/',
        '{"a":1,"b":"\\x"}',
        '{"a":1,"b":[1,]}',
        None,
    ]
    invalid += ['{"a":[1,,]}', '{"a":"\\x,"b":1}', '{"a":1}],"[":[{"a":2}']
    assert set(evaluate(J.parse, invalid)) == {None}
    assert set(evaluate(lambda text: J.parse_members(text, ["a"]), invalid)) == {None}


def test_preserves_number_literals():
    numbers = ["1.50", "12345678.90", "1e3", "1E+03", "-0", "-0.0", "0.00001", "1" * 60]
    assert (
        evaluate_on_node(
            lambda node: J.text_at(node, "a", "b"),
            [f'{{"a": {{"b": {n}}}}}' for n in numbers],
        )
        == numbers
    )


def test_strings_are_not_coerced_to_other_types():
    values = ["1", "true", "null", "[1]", '{"a":1}', "#", "#1", "#null", "##", ""]
    texts = [json.dumps(value) for value in values] + ['"\\u005b1]"', '"\\u0031"']
    assert evaluate_on_node(J.text, texts) == [*values, "[1]", "1"]
    assert all(evaluate_on_node(lambda node: J.has_type(node, "string"), texts))


@pytest.mark.parametrize(
    ("json_type", "expected"),
    [
        ("integer", ["-1"]),
        ("number", ["-1", "1.0", "1e2"]),
        ("boolean", ["false"]),
        ("null", ["null"]),
        ("array", ["[]"]),
    ],
)
def test_has_type_matches_json_types(json_type, expected):
    texts = ["-1", "1.0", "1e2", '"1"', "false", "null", "[]", "{}"]
    matches = evaluate_on_node(lambda node: J.has_type(node, json_type), texts)
    assert [
        text for text, is_match in zip(texts, matches, strict=True) if is_match
    ] == expected


def test_keys_match_exactly_and_last_duplicate_wins():
    texts = [
        '{"a":1,"a":2}',
        '{"a":1,"a":null}',
        '{"A":1}',
        '{"\\u0061":3}',
        '[{"a":1}]',
    ]
    assert evaluate_on_node(lambda node: J.member(node, "a"), texts) == [
        "#2",
        J.NULL,
        None,
        "#3",
        None,
    ]
    assert evaluate_on_node(J.fields, texts[:2]) == [{"a": "#2"}, {"a": J.NULL}]
    assert evaluate_on_node(
        lambda node: J.text_at(node, "#a.b`"), ['{"#a.b`": "x"}']
    ) == ["x"]


def test_list_text():
    texts = ['["a", null, 1.10, [true, "b"]]', "[]", '"a,b"', "null"]
    assert evaluate_on_node(J.list_text, texts) == [
        'a,,1.10,[true,"b"]',
        "",
        "a,b",
        None,
    ]


def test_fragments_merge_in_document_order():
    texts = [
        '[{"a":1,"b":1},7,{"a":null}]',
        '{"a":1,"1":{"a":2,"b":2},"0":{"b":3},"x":{"a":9},"2":5}',
        '{"0":{"a":1},"a":2}',
    ]
    assert [
        json.loads(text)
        for text in evaluate_on_node(
            lambda node: let(merge_fragments(node), J.to_json), texts
        )
    ] == [
        {"a": None, "b": 1},
        {"a": 2, "b": 3, "x": {"a": 9}, "2": 5},
        {"a": 2},
    ]


def test_documents_merge_one_level_deep():
    def merge_update(node):
        update = J.constant_fields({"rows": [2], "meta": {"deep": {"b": 2}}, "new": 0})
        return J.to_json(
            J.object_node(F.map_entries(merge_documents(J.fields(node), update)))
        )

    (text,) = evaluate_on_node(
        merge_update, ['{"rows": [1.0], "meta": {"deep": {"a": 1}, "own": true}}']
    )
    assert load_json(text) == {
        "rows": ["1.0", "2"],
        "meta": {"deep": {"b": "2"}, "own": True},
        "new": JsonNumberLiteral("0"),
    }


def test_extracts_raw_elements_and_members():
    texts = ['[ [1, 2] ,"a\\",]" , { "\\u00e9" : [ ] }]', "[ ]", "7"]
    assert evaluate(json_spelling.elements, texts) == [
        ["[1, 2]", '"a\\",]"', '{ "\\u00e9" : [ ] }'],
        [],
        [],
    ]
    raw_values = evaluate(
        lambda text: json_spelling.get_raw_value(json_spelling.members(text), "a"),
        ['{"a": 1, "\\u0061": [ 2 ]}', "{}"],
    )
    assert raw_values == ["[ 2 ]", None]


def test_extracts_raw_elements_from_deeply_nested_and_large_arrays():
    nested = "[ " * 30 + '1, {"a": "]"}' + "]" * 30
    actual = evaluate(
        json_spelling.elements,
        [f"[true,{nested} , -1]", json.dumps([[n, n] for n in range(100_000)])],
    )
    assert actual == [["true", nested, "-1"], [f"[{n}, {n}]" for n in range(100_000)]]


def test_deduplicates_keys_in_large_object_within_time_limit():
    text = "{" + ",".join(f'"k{n}":{n}' for n in [*range(32_000), 0]) + "}"
    start_time = time.monotonic()
    assert evaluate_on_node(
        lambda node: F.slice(J.entries(node), -2, 2)["key"], [text]
    ) == [["k31999", "k0"]]
    assert time.monotonic() - start_time < 15


def test_parser_limits_have_distinct_failure_reasons():
    texts = [
        "[" * 1500 + "]" * 1500,
        "[" * 1500,
        json.dumps({"n" * 60_000: 1}),
        json.dumps(["v" * 60_000])[:-1],
        None,
    ]
    reasons = evaluate(
        lambda text: F.when(J.parse(text).isNull(), J.parse_failure_reason(text)), texts
    )
    assert reasons == ["too_deep", "not_json", "name_too_long", "not_json", "not_json"]


def test_array_and_object_text_preserves_raw_json():
    document = ' {"a": 0, "a": [1, 2], "b": [[ 3 ], null, {"\\u00e9": 1.50}, "x"]} '

    def extract_texts(text):
        elements = J.element_texts(
            J.member(J.parse(text), "b"), json_spelling.at(text, "b")
        )
        return F.array_prepend(elements, J.get_property_text(text, "a"))

    assert evaluate(extract_texts, [document]) == [
        ["[1, 2]", "[ 3 ]", None, '{"\\u00e9": 1.50}', "x"]
    ]
