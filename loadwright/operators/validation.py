"""Validation of JSON records and whole documents. A JSON Schema is applied as column predicates, one per keyword."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import validate_choice
from loadwright.functions import json_nodes as J
from loadwright.functions.expressions import any_of, matching_labels, let
from loadwright.functions.json_schema import (
    Schema,
    matches_schema_type,
    value_violation_conditions,
    iter_in_place_schemas,
    violations,
)
from loadwright.functions.text import ascii_lower, is_full_match, url_parameter
from loadwright.schema import MessageSchema, Property, RecordSchema
from loadwright.sources.messages import parse_messages

# Maps each supported JSON Schema keyword to its rule name. A document's errors are reported in this order.
RULE_NAMES = {
    "required": "required",
    "enum": "enum",
    "type": "type",
    "format": "format",
    "pattern": "pattern",
    "minLength": "min_length",
    "maxLength": "max_length",
    "minimum": "minimum",
    "maximum": "maximum",
    "minItems": "min_items",
    "maxItems": "max_items",
    "items": "items",
    "properties": "properties",
    "additionalProperties": "additional_properties",
    "const": "const",
    "exclusiveMinimum": "exclusive_minimum",
    "exclusiveMaximum": "exclusive_maximum",
    "multipleOf": "multiple_of",
    "uniqueItems": "unique_items",
    "contains": "contains",
    "minProperties": "min_properties",
    "maxProperties": "max_properties",
    "dependentRequired": "dependent_required",
    "allOf": "all_of",
    "anyOf": "any_of",
    "oneOf": "one_of",
    "not": "not",
    "if": "if",
}

_OBJECT_KEYWORDS = ("properties", "required", "additionalProperties")
_COMPOSITION_KEYWORDS = (
    "allOf",
    "anyOf",
    "oneOf",
    "not",
    "if",
    "contains",
    "dependentRequired",
)
_TYPE_PATTERNS = {
    "integer": "-?[0-9]+",
    "number": r"-?[0-9]+(?:\.[0-9]+)?",
    "boolean": "true|false",
}


class Rule(NamedTuple):
    property: str
    name: str
    is_broken: Column


def find_record_violations(
    records: DataFrame, schema: RecordSchema, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per record, ``property`` and violated ``rule``. Non-object records have no properties.

    A value of the wrong type violates only ``type``. Violations inside an array or a nested object are
    reported as ``items`` or ``properties``, respectively.
    """
    rules = _build_object_rules(F.col("record"), F.col("nodes"), schema.definition)
    violation_structs = [
        F.when(rule.is_broken, F.struct(F.lit(rule.property), F.lit(rule.name)))
        for rule in rules
    ]
    violation_array = F.array(*violation_structs).cast(
        "array<struct<property: string, rule: string>>"
    )
    return records.select(*keep_columns, F.inline(violation_array)).where(
        "rule IS NOT NULL"
    )


def find_violations_with_paths(
    messages: DataFrame, schema: MessageSchema, keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per message, ``row_no``, ``path`` within the record and violated ``rule``; see ``violations``."""
    # With a non-outer explode, Spark would parse each body again just to filter out those without records.
    exploded_records = F.posexplode_outer("records").alias("row_no", "record")
    records = parse_messages(messages, schema.path).select(
        *keep_columns, exploded_records
    )
    return records.select(
        *keep_columns,
        "row_no",
        F.inline(violations(F.col("record"), schema.record.definition)),
    )


def find_parameter_violations(
    requests: DataFrame,
    parameters: Sequence[Mapping[str, Any]],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Validate OpenAPI parameters, returning one row per request, ``path`` and violated ``rule``.

    Each path starts with the parameter name. A ``query`` parameter uses its first value in ``url``, without URL
    decoding. A ``header`` parameter is looked up case-insensitively in ``http_headers``. Empty values are treated as
    missing, and array items are comma-separated.
    """
    violation_arrays = [violations(F.lit(None).cast("string"), {})]
    for parameter in parameters:
        name = parameter["name"]
        schema = parameter.get("schema", {})
        validate_choice(
            "place of a parameter", parameter.get("in"), ("query", "header")
        )
        text = (
            url_parameter(F.col("url"), name)
            if parameter["in"] == "query"
            else _get_header(name)
        )
        missing = F.struct(F.lit(name).alias("path"), F.lit("required").alias("rule"))
        violation_arrays.append(
            F.array_compact(
                F.array(
                    F.when(text.isNull() & parameter.get("required", False), missing)
                )
            )
        )
        node = let(text, partial(_parse_parameter, schema=schema))
        violation_arrays.append(
            let(node, partial(violations, schema=schema, path=name))
        )
    return requests.select(*keep_columns, F.inline(F.concat(*violation_arrays)))


def validate_requests(
    messages: DataFrame, schema: MessageSchema, keep_columns: Sequence[str]
) -> DataFrame:
    """Validate each inbound message, returning ``errors``, ``first_error`` and ``is_valid``.

    The errors are either a single message-level error (``content_type``, ``not_json`` or ``no_records``) or the rules
    violated by any of its records. A body that exceeds the parser's limits gets ``too_deep`` or ``name_too_long``.
    """
    record_errors = F.flatten(
        F.transform(
            "records",
            lambda record: _get_violated_rules(record, schema.record.definition),
        )
    )
    errors = (
        F.when(F.isnotnull("problem"), F.array("problem"))
        .when(F.size("records") == 0, F.lit(["no_records"]))
        .otherwise(_sort_errors(record_errors))
    )
    return _build_validation_results(
        parse_messages(messages, schema.path), errors, keep_columns
    )


def validate_documents(
    df: DataFrame, column: str, schema: Schema, keep_columns: Sequence[str]
) -> DataFrame:
    """Validate JSON strings that should each hold one object, such as responses. Output is as in ``validate_requests``."""
    node = F.col("_document")
    errors = F.when(
        node.isNull(), F.array(J.parse_failure_reason(F.col(column)))
    ).otherwise(_sort_errors(_get_violated_rules(node, schema)))
    return _build_validation_results(
        df.withColumn("_document", J.parse(F.col(column))), errors, keep_columns
    )


def _get_header(name: str) -> Column:
    headers = let(J.parse(F.col("http_headers")), J.entries)
    matches = F.filter(headers, lambda entry: ascii_lower(entry["key"]) == name.lower())
    return F.nullif(let(F.get(matches, 0)["value"], J.list_text), F.lit(""))


def _build_validation_results(
    df: DataFrame, errors: Column, keep_columns: Sequence[str]
) -> DataFrame:
    return df.select(*keep_columns, errors.alias("errors")).select(
        *keep_columns,
        (F.size("errors") == 0).alias("is_valid"),
        F.get("errors", 0).alias("first_error"),
        "errors",
    )


def _sort_errors(errors: Column) -> Column:
    return F.array_intersect(F.lit(["not_object", *RULE_NAMES.values()]), errors)


def _get_violated_rules(node: Column, schema: Schema) -> Column:
    """Return the names of the rules that an object violates, including duplicates."""
    property_names = list(
        dict.fromkeys([*schema.get("properties", ()), *schema.get("required", ())])
    )

    def get_rule_names(nodes: Column) -> Column:
        return matching_labels(
            (rule.name, rule.is_broken)
            for rule in _build_object_rules(node, nodes, schema)
        )

    return F.when(
        J.is_object(node), let(J.members(node, property_names), get_rule_names)
    ).otherwise(F.lit(["not_object"]))


def _build_object_rules(node: Column, nodes: Column, schema: Schema) -> Iterator[Rule]:
    for keyword, is_violated in (
        *value_violation_conditions(node, schema),
        *_build_composition_rules(node, schema),
    ):
        yield Rule("", RULE_NAMES[keyword], is_violated)
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield Rule(
            name,
            "required",
            (nodes[name] if name in properties else J.member(node, name)).isNull(),
        )
    for name, definition in properties.items():
        for keyword, is_violated in _build_value_rules(nodes[name], definition):
            yield Rule(name, RULE_NAMES[keyword], is_violated)
    additional_schema = schema.get("additionalProperties", True)
    if additional_schema is not True:
        additional_values = F.filter(
            J.entries(node), lambda entry: ~J.text(entry["key"]).isin(list(properties))
        )["value"]
        is_violated = (
            F.size(additional_values) > 0
            if additional_schema is False
            else F.exists(
                additional_values, lambda value: _is_invalid(value, additional_schema)
            )
        )
        yield Rule("", RULE_NAMES["additionalProperties"], is_violated)


def _build_value_rules(node: Column, schema: Schema) -> list[tuple[str, Column]]:
    """Return a predicate per keyword that is true when the value is present and violates that keyword."""
    rules = [
        *value_violation_conditions(node, schema),
        *_build_composition_rules(node, schema),
    ]
    if "items" in schema:
        rules.append(
            (
                "items",
                F.exists(
                    J.elements(node), lambda item: _is_invalid(item, schema["items"])
                ),
            )
        )
    if object_schema := {
        name: schema[name] for name in _OBJECT_KEYWORDS if name in schema
    }:
        rules.append(
            (
                "properties",
                J.is_object(node)
                & (F.size(_get_violated_rules(node, object_schema)) > 0),
            )
        )
    if "type" not in schema:
        return rules
    type_matches = matches_schema_type(node, schema)
    return [
        ("type", ~type_matches),
        *((keyword, type_matches & is_violated) for keyword, is_violated in rules),
    ]


def _build_composition_rules(
    node: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    for keyword in _COMPOSITION_KEYWORDS:
        if keyword in schema:
            keyword_schema = {
                name: schema[name]
                for name in (keyword, "then", "else")
                if name in schema
            }
            yield keyword, F.size(violations(node, keyword_schema)) > 0


def _is_invalid(node: Column, schema: Schema) -> Column:
    return any_of(is_violated for _, is_violated in _build_value_rules(node, schema))


def _parse_parameter(text: Column, schema: Schema) -> Column:
    """Parse text into a JSON node, coercing numeric or boolean literals if any schema branch expects that type."""
    node = J.string_node(text)
    for branch in iter_in_place_schemas(schema):
        json_type = Property("", branch).json_type
        if json_type in _TYPE_PATTERNS:
            normalized = F.regexp_replace(text, r"\A(-?)0+(?=[0-9])", "$1")
            matches_pattern = is_full_match(
                text, branch.get("x-text-pattern", _TYPE_PATTERNS[json_type])
            )
            node = F.when(matches_pattern, F.concat(F.lit("#"), normalized)).otherwise(
                node
            )
        elif json_type == "array":
            item_schema = branch.get("items", {})
            return J.array_node(
                F.transform(
                    F.split(text, ","), lambda item: _parse_parameter(item, item_schema)
                )
            )
    return node
