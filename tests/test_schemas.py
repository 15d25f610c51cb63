"""Tests for schema parsing, template expansion and document validation."""

import json

import pytest

from loadwright.errors import ConfigurationError
from loadwright.operators.reshape import expand_templates
from loadwright.operators.validation import validate_documents
from loadwright.schema import ApiDocument, RecordSchema
from tests.support import bag, make_df


def make_api_document(**schemas) -> ApiDocument:
    return ApiDocument({"components": {"schemas": schemas}})


def test_resolves_nested_envelope_path():
    array_schema = {
        "type": "array",
        "x-object-alias": "things",
        "items": {"$ref": "#/components/schemas/Thing"},
    }
    page_schema = {"properties": {"a": {}, "b": {"properties": {"c": array_schema}}}}
    message = make_api_document(
        Thing={"properties": {"Id": {}}}, Page=page_schema
    ).message("Page")
    assert (message.path, message.record.table) == (("b", "c"), "things")


def test_resolves_schema_by_name_or_table():
    document = make_api_document(
        Thing={"x-object-alias": "things", "properties": {"Id": {}}}
    )
    assert document.record("things") == document.record("Thing")


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        (
            {"properties": {"self": {"$ref": "#/components/schemas/Thing"}}},
            "contains itself",
        ),
        ({"$ref": "#/components/schemas/Other"}, "no schema 'Other'"),
        ({"properties": {"id": {}, "Id": {}}}, "more than case"),
        ({"properties": {"Id": {}}, "x-object-uid": "No"}, "undeclared"),
        ({}, "at least one property"),
    ],
)
def test_rejects_invalid_schemas(schema, complaint):
    with pytest.raises(ConfigurationError, match=complaint):
        make_api_document(Thing=schema).record("Thing")


def test_templates_expand_to_one_property_per_lookup_value_and_group_member():
    group_membership = {"x-attribute-groups": ["custom"]}
    attributes = RecordSchema(
        {
            "required": ["Size"],
            "properties": {
                "Size": {"type": "integer", **group_membership},
                "Rank": {"readOnly": True, **group_membership},
            },
        }
    )
    templates = {
        "Events": {
            "x-excel-column": "{name} on",
            "x-properties-from-data": {"object_alias": "events", "column": "name"},
        },
        "Custom": {"x-attribute-group-alias": "custom"},
    }
    tables = {
        "events": make_df("name string", ("Sent",), ("Paid",), ("Paid",), (None,))
    }
    expanded = expand_templates(
        RecordSchema({"properties": templates}), tables.get, attributes
    )
    assert [
        (prop.column, prop.header, prop.spark_type, prop.required)
        for prop in expanded.properties
    ] == [
        ("paid", "Paid on", "string", False),
        ("sent", "Sent on", "string", False),
        ("size", None, "bigint", True),
    ]


@pytest.mark.parametrize(
    ("definition", "cases"),
    [
        (
            {"type": "integer", "minimum": 1},
            {
                "1": [],
                "0": ["minimum"],
                "0.5": ["type"],
                '"1"': ["type"],
                "null": ["type"],
            },
        ),
        (
            {"type": "number", "maximum": 1},
            {"1.0": [], "1.00000000000000001": ["maximum"], "1e999": ["maximum"]},
        ),
        (
            {"type": ["string", "null"], "minLength": 2},
            {"null": [], '"📦"': ["min_length"], '"#1"': []},
        ),
        ({"pattern": "^a+$"}, {'"aa"': [], '"aa\\n"': ["pattern"], "5": []}),
        (
            {"enum": [1, "true"], "nullable": True},
            {"1.0": [], '"1"': ["enum"], "true": ["enum"], "null": []},
        ),
        (
            {"type": "string", "format": "date"},
            {'"2024-02-29"': [], '"2023-02-29"': ["format"]},
        ),
        (
            {"minItems": 1, "items": {"type": "boolean"}},
            {"[]": ["min_items"], "[true,0]": ["items"], "[false]": []},
        ),
        (
            {"properties": {"b": {"type": "string"}}, "additionalProperties": False},
            {'{"b":"x"}': [], '{"b":1}': ["properties"], '{"c":1}': ["properties"]},
        ),
        (
            {"additionalProperties": {"type": "number"}},
            {'{"x":1}': [], '{"x":"1"}': ["properties"]},
        ),
    ],
)
def test_validation_keywords(definition, cases):
    documents_df = make_df(
        "value string, body string", *((value, f'{{"a": {value}}}') for value in cases)
    )
    result_df = validate_documents(
        documents_df, "body", {"properties": {"a": definition}}, ["value"]
    )
    assert dict(bag(result_df, "value", "errors")) == cases


def test_lists_all_document_errors_once_in_order():
    schema = {
        "required": ["x", "y"],
        "properties": {"a": {"type": "string"}},
        "additionalProperties": False,
    }
    result_df = validate_documents(
        make_df("body string", (json.dumps({"a": 1, "b": 2}),)), "body", schema, []
    )
    assert bag(result_df) == [
        (False, "required", ["required", "type", "additional_properties"])
    ]


def test_rejects_unsupported_keyword():
    with pytest.raises(ConfigurationError, match="oneOf"):
        validate_documents(
            make_df("body string"), "body", {"properties": {"a": {"oneOf": []}}}, []
        )
