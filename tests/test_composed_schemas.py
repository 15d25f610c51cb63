"""Tests for composed JSON schemas against a pure-Python reference validator."""

import json
import random

from loadwright.functions import json_nodes as J
from loadwright.functions.expressions import let
from loadwright.functions.json_schema import violations
from loadwright.jobs import messages
from loadwright.operators.validation import (
    find_parameter_violations,
    validate_documents,
)
from loadwright.schema import ApiDocument
from tests.support import bag, evaluate, make_df, physical_plan

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "integer number",
    float: "number",
}
PROPERTY_NAMES = ["a", "A", "x/y~", "#"]
LEAF_SCHEMA = {
    "oneOf": [
        {"type": "integer", "multipleOf": 2},
        {"type": "number", "exclusiveMinimum": 2},
        {"const": "#"},
    ]
}
SCHEMA = {
    "type": ["object", "array"],
    "anyOf": [
        {"required": ["a"], "minItems": 2},
        {"required": ["A"], "not": {"maxProperties": 1}},
    ],
    "allOf": [
        {"properties": {"a": LEAF_SCHEMA}},
        {"dependentRequired": {"#": ["x/y~"]}, "properties": {"a": LEAF_SCHEMA}},
    ],
    "if": {"properties": {"a": {"type": "string"}}},
    "then": {
        "properties": {
            "A": {"items": {"not": {"anyOf": [LEAF_SCHEMA, {"enum": [[], None]}]}}}
        }
    },
    "else": {
        "properties": {"A": False, "#": True},
        "additionalProperties": {"type": "array", "contains": LEAF_SCHEMA},
    },
    "items": {
        "properties": {"a": {"uniqueItems": True}},
        "additionalProperties": False,
        "maxLength": 1,
    },
}


def find_violations(value, schema, path=""):
    schema = (
        {True: {}, False: {"not": {}}}[schema] if isinstance(schema, bool) else schema
    )
    types = JSON_TYPES.get(type(value), "null").split()
    to_json = json.dumps
    if "type" in schema and not any(json_type in schema["type"] for json_type in types):
        return {(path, "type")}

    def count_matches(branches):
        return sum(not find_violations(value, branch) for branch in branches)

    validators = {
        "anyOf": count_matches,
        "oneOf": lambda branches: count_matches(branches) == 1,
        "not": lambda branch: not count_matches([branch]),
        "const": lambda expected: to_json(value) == to_json(expected),
        "enum": lambda choices: to_json(value) in map(to_json, choices),
        "multipleOf": lambda divisor: "number" not in types or value % divisor == 0,
        "exclusiveMinimum": lambda bound: "number" not in types or value > bound,
        "maxLength": lambda bound: "string" not in types or len(value) <= bound,
        "minItems": lambda bound: "array" not in types or len(value) >= bound,
        "uniqueItems": lambda _: "array" not in types
        or len(set(map(to_json, value))) == len(value),
        "contains": lambda subschema: "array" not in types
        or any(not find_violations(item, subschema) for item in value),
        "maxProperties": lambda bound: "object" not in types or len(value) <= bound,
    }
    errors = {
        (path, rule)
        for rule in validators.keys() & schema
        if not validators[rule](schema[rule])
    }
    conditional_branches = (
        [schema["then" if count_matches([schema["if"]]) else "else"]]
        if "if" in schema
        else []
    )
    nested_checks = [
        (value, branch, path)
        for branch in schema.get("allOf", []) + conditional_branches
    ]
    if "array" in types:
        nested_checks += [
            (item, schema.get("items", {}), f"{path}/{index}")
            for index, item in enumerate(value)
        ]
    for name in PROPERTY_NAMES if "object" in types else ():
        property_path = f"{path}/{name.replace('~', '~0').replace('/', '~1')}"
        dependencies = [
            dependency
            for key in value
            for dependency in schema.get("dependentRequired", {}).get(key, ())
        ]
        property_schema = schema.get("properties", {}).get(
            name, schema.get("additionalProperties", True) or None
        )
        if name not in value:
            errors |= (
                {(property_path, "required")}
                if name in schema.get("required", []) + dependencies
                else set()
            )
        elif property_schema is None:
            errors.add((property_path, "additionalProperties"))
        else:
            nested_checks.append((value[name], property_schema, property_path))
    return errors.union(*(find_violations(*check) for check in nested_checks))


def random_json_value(rng, depth):
    if not depth or rng.random() < 0.6 / depth:
        return rng.choice([None, True, 1, 2, 3, 4, 2.5, "#", "[1]", ""])
    members = {
        name: random_json_value(rng, depth - 1)
        for name in rng.sample(PROPERTY_NAMES, rng.randrange(5))
    }
    return rng.choice([members, list(members.values())])


def test_violations_match_reference_on_random_documents():
    rng = random.Random(5)
    values = [random_json_value(rng, 3) for _ in range(3000)]
    actual = evaluate(
        lambda text: let(J.parse(text), lambda node: violations(node, SCHEMA)),
        [*map(json.dumps, values)],
    )
    assert [sorted(map(tuple, errors)) for errors in actual] == [
        sorted(find_violations(value, SCHEMA)) for value in values
    ]
    assert len({rule for errors in actual for _, rule in errors}) == 9


def test_document_validation_reports_composed_rules():
    schema = {
        "oneOf": [{"required": ["a"]}, {"required": ["b"]}],
        "properties": {"a": {"not": {"type": "null"}}},
    }
    cases = {
        '{"a": 1}': [],
        '{"b": 1}': [],
        '{"a": null, "b": 1}': ["one_of", "not"],
        "{}": ["one_of"],
    }
    result_df = validate_documents(
        make_df("body string", *zip(cases)), "body", schema, ["body"]
    )
    assert dict(bag(result_df, "body", "errors")) == cases


def test_parameters_are_typed_by_their_schemas():
    size = {
        "name": "size",
        "in": "query",
        "schema": {"oneOf": [{"$ref": "Small"}, {"const": "all"}]},
    }
    ids = {
        "name": "ids",
        "in": "query",
        "schema": {"type": "array", "items": {"$ref": "Small"}},
    }
    tenant = {
        "name": "X-Tenant",
        "in": "header",
        "required": True,
        "schema": {"minLength": 2},
    }
    paths = {
        "/x": {
            "parameters": [tenant, {**size, "required": True}],
            "get": {"parameters": [size, ids]},
        }
    }
    api = ApiDocument(
        {
            "paths": paths,
            "components": {"schemas": {"Small": {"type": "integer", "maximum": 9}}},
        }
    )
    requests_df = make_df(
        "id int, url string, http_headers string",
        (1, "/x?size=007&ids=1,2&size=x", '{"x-tenant": "ab"}'),
        (2, "/x?size=all&ids=", '{"X-TENANT": "#"}'),
        (3, "/x?size=10&ids=1,{,10", "no json"),
        (4, None, '{"X-Tenant": ""}'),
    )
    assert bag(
        find_parameter_violations(requests_df, api.parameters("/x", "get"), ["id"])
    ) == [
        (2, "X-Tenant", "minLength"),
        (3, "X-Tenant", "required"),
        (3, "ids/1", "type"),
        (3, "ids/2", "maximum"),
        (3, "size", "oneOf"),
        (4, "X-Tenant", "required"),
    ]


def test_job_plan_has_no_python_udfs_or_hash_shuffles(spark, sample_hub):
    plan = physical_plan(messages.validate_composed_schemas(spark, sample_hub))
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "hashpartitioning")
    )
