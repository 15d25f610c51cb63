"""JSON Schema validation as column expressions over JSON nodes; see ``json_nodes``.

A schema is compiled to expressions once, when the plan is built, so validation needs no Python workers or shuffle.
Each object or array is parsed only once, regardless of how many subschemas reference it.
"""

from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.functions import json_nodes as J
from loadwright.functions.convert import convert
from loadwright.functions.expressions import all_of, any_of, is_true, let
from loadwright.schema import FORMAT_TYPES, Property

Schema = Mapping[str, Any]

# Supported keywords: constraints on the value, constraints on its children, and in-place applicators.
VALUE_KEYWORDS = (
    *(
        "type",
        "enum",
        "const",
        "format",
        "pattern",
        "minLength",
        "maxLength",
        "minimum",
        "maximum",
        "exclusiveMinimum",
    ),
    *(
        "exclusiveMaximum",
        "multipleOf",
        "minItems",
        "maxItems",
        "uniqueItems",
        "minProperties",
        "maxProperties",
    ),
)
NESTED_KEYWORDS = (
    "required",
    "dependentRequired",
    "properties",
    "additionalProperties",
    "items",
    "contains",
)
LISTS_OF_SCHEMAS = ("allOf", "anyOf", "oneOf")
SINGLE_SCHEMAS = ("not", "if", "then", "else")
ANNOTATIONS = (
    *(
        "title",
        "description",
        "example",
        "examples",
        "default",
        "deprecated",
        "nullable",
        "readOnly",
        "writeOnly",
    ),
    *("discriminator", "externalDocs", "$schema", "$id", "$comment"),
)

_KNOWN_KEYWORDS = {
    *VALUE_KEYWORDS,
    *NESTED_KEYWORDS,
    *LISTS_OF_SCHEMAS,
    *SINGLE_SCHEMAS,
    *ANNOTATIONS,
}


def violations(node: Column, schema: Schema, path: Column | str = "") -> Column:
    """Return an array of violations, each with a ``path`` and ``rule`` (the failed keyword); empty for an absent value.

    Paths are JSON pointers prefixed with ``path``; a missing property is reported at its expected path. A type mismatch
    reports only ``type`` for that schema. ``allOf``, ``then`` and ``else`` propagate their subschemas' violations.
    ``anyOf``, ``oneOf`` and ``not`` count matching subschemas and are reported under their own keyword.
    """
    return F.array_distinct(_validate_node(node, schema, F.lit(path)))


def value_violation_conditions(
    node: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    """Yield each value keyword except ``type`` with a condition that is true when a present value violates it."""
    validate_keywords(schema)
    for keyword, json_type, is_violated in _type_specific_conditions(node, schema):
        yield keyword, J.has_type(node, json_type) & is_violated
    if "enum" in schema:
        allowed = [*schema["enum"], *([None] if schema.get("nullable") else [])]
        yield "enum", node.isNotNull() & ~any_of(
            _equals(node, value) for value in allowed
        )
    if "const" in schema:
        yield "const", node.isNotNull() & ~_equals(node, schema["const"])


def matches_schema_type(node: Column, schema: Schema) -> Column:
    """Check that the value is present and matches one of the schema's types, if any are declared."""
    if "type" not in schema:
        return node.isNotNull()
    types = (
        [schema["type"]] if isinstance(schema["type"], str) else list(schema["type"])
    )
    return J.has_type(node, *types, *(["null"] if schema.get("nullable") else []))


def validate_keywords(schema: Schema) -> None:
    if unknown := [
        keyword
        for keyword in schema
        if keyword not in _KNOWN_KEYWORDS and not keyword.startswith("x-")
    ]:
        raise ConfigurationError(f"Validation does not support the keywords {unknown}")
    for keyword in schema.keys() & LISTS_OF_SCHEMAS:
        if not (schema[keyword] and isinstance(schema[keyword], list)):
            raise ConfigurationError(
                f"The keyword {keyword} needs a list of at least one schema"
            )


def iter_in_place_schemas(schema: Schema | bool) -> Iterator[Schema]:
    """Yield the schema and, recursively, every subschema that applies to the same value."""
    schema = _expand_boolean_schema(schema)
    validate_keywords(schema)
    yield schema
    subschemas = [
        branch for keyword in LISTS_OF_SCHEMAS for branch in schema.get(keyword, ())
    ]
    for branch in [
        *subschemas,
        *(schema[keyword] for keyword in SINGLE_SCHEMAS if keyword in schema),
    ]:
        yield from iter_in_place_schemas(branch)


class _NodeContext(NamedTuple):
    """A node with its JSON pointer, the parsed members referenced by any subschema, and its array elements."""

    node: Column
    path: Column
    members: Mapping[str, Column]
    elements: Column | None

    def below(self, name: str) -> Column:
        return F.concat(
            self.path, F.lit("/" + name.replace("~", "~0").replace("/", "~1"))
        )


def _validate_node(node: Column, schema: Schema | bool, path: Column) -> Column:
    branches = list(iter_in_place_schemas(schema))
    names = list(
        dict.fromkeys(
            name for branch in branches for name in _referenced_properties(branch)
        )
    )
    parts = {}
    if names:
        fields_ddl = ", ".join(f"m{index}: string" for index in range(len(names)))
        parts["members"] = J.members(node, names).cast(f"struct<{fields_ddl}>")
    if any({"items", "contains"} & branch.keys() for branch in branches):
        parts["elements"] = J.elements(node)

    def validate(parsed: Column | None) -> Column:
        members = {
            name: parsed["members"][f"m{index}"] for index, name in enumerate(names)
        }
        return _apply(
            _NodeContext(
                node, path, members, parsed["elements"] if "elements" in parts else None
            ),
            schema,
        )

    return (
        let(F.struct(*(part.alias(name) for name, part in parts.items())), validate)
        if parts
        else validate(None)
    )


def _apply(ctx: _NodeContext, schema: Schema | bool) -> Column:
    schema = _expand_boolean_schema(schema)
    checks = [
        (ctx.path, *rule)
        for rule in (
            *value_violation_conditions(ctx.node, schema),
            *_match_count_conditions(ctx, schema),
        )
    ]
    required = [(name, J.is_object(ctx.node)) for name in schema.get("required", ())]
    for trigger, names in schema.get("dependentRequired", {}).items():
        required += [(name, ctx.members[trigger].isNotNull()) for name in names]
    checks += [
        (ctx.below(name), "required", applies & ctx.members[name].isNull())
        for name, applies in required
    ]
    all_violations = F.concat(
        _build_violation_array(checks), *_nested_violations(ctx, schema)
    )
    type_violations = _build_violation_array([(ctx.path, "type", ctx.node.isNotNull())])
    return F.when(matches_schema_type(ctx.node, schema), all_violations).otherwise(
        type_violations
    )


def _match_count_conditions(
    ctx: _NodeContext, schema: Schema
) -> Iterator[tuple[str, Column]]:
    def count_matches(branches: list[Schema]) -> Column:
        return sum(
            (F.size(_apply(ctx, branch)) == 0).cast("int") for branch in branches
        )

    if "anyOf" in schema:
        yield "anyOf", count_matches(schema["anyOf"]) == 0
    if "oneOf" in schema:
        yield "oneOf", count_matches(schema["oneOf"]) != 1
    if "not" in schema:
        yield "not", count_matches([schema["not"]]) == 1
    if "contains" in schema:
        subschema = schema["contains"]
        yield "contains", F.forall(
            ctx.elements,
            lambda item: F.size(_validate_node(item, subschema, ctx.path)) > 0,
        )


def _nested_violations(ctx: _NodeContext, schema: Schema) -> Iterator[Column]:
    def validate_each(items: Column, validator) -> Column:
        return F.coalesce(
            F.flatten(F.transform(items, validator)), _build_violation_array([])
        )

    def validate_element(item: Column, index: Column) -> Column:
        return _validate_node(item, schema["items"], F.concat_ws("/", ctx.path, index))

    def validate_additional_property(entry: Column) -> Column:
        name = F.regexp_replace(
            F.regexp_replace(J.scalar_text(entry["key"]), "~", "~0"), "/", "~1"
        )
        path = F.concat_ws("/", ctx.path, name)
        subschema = schema["additionalProperties"]
        if subschema is False:
            return _build_violation_array([(path, "additionalProperties", F.lit(True))])
        return _validate_node(entry["value"], subschema, path)

    properties = schema.get("properties", {})
    yield from (
        _validate_node(ctx.members[name], subschema, ctx.below(name))
        for name, subschema in properties.items()
    )
    if schema.get("additionalProperties", True) not in (True, {}):
        names = [J.scalar_node(name) for name in properties]
        yield validate_each(
            F.filter(J.entries(ctx.node), lambda entry: ~entry["key"].isin(names)),
            validate_additional_property,
        )
    if "items" in schema:
        yield validate_each(ctx.elements, validate_element)
    yield from (_apply(ctx, branch) for branch in schema.get("allOf", ()))
    if "if" in schema:
        then_violations, else_violations = (
            _apply(ctx, schema.get(keyword, True)) for keyword in ("then", "else")
        )
        yield F.when(F.size(_apply(ctx, schema["if"])) == 0, then_violations).otherwise(
            else_violations
        )


def _build_violation_array(checks: list[tuple[Column, str, Column]]) -> Column:
    structs = [
        F.when(failed, F.struct(path.alias("path"), F.lit(rule).alias("rule")))
        for path, rule, failed in checks
    ]
    return (
        F.array_compact(F.array(*structs))
        if structs
        else F.array().cast("array<struct<path: string, rule: string>>")
    )


def _referenced_properties(schema: Schema) -> list[str]:
    dependent = [
        name
        for trigger, names in schema.get("dependentRequired", {}).items()
        for name in (trigger, *names)
    ]
    return [*schema.get("properties", ()), *schema.get("required", ()), *dependent]


def _expand_boolean_schema(schema: Schema | bool) -> Schema:
    return schema if not isinstance(schema, bool) else {} if schema else {"not": {}}


def _type_specific_conditions(
    node: Column, schema: Schema
) -> Iterator[tuple[str, str, Column]]:
    """Yield ``(keyword, JSON type, violation condition)`` for keywords that apply to a single type.

    Older schema drafts mark a bound as exclusive with a boolean flag.
    """
    for keyword, constraint in schema.items():
        match keyword:
            case "pattern":
                yield keyword, "string", ~J.scalar_text(node).rlike(
                    _translate_end_anchor(constraint)
                )
            case "format" if (
                constraint in FORMAT_TYPES and schema.get("type", "string") != "integer"
            ):
                yield keyword, "string", convert(
                    J.scalar_text(node), Property("", schema)
                ).isNull()
            case "minLength":
                yield keyword, "string", F.length(J.scalar_text(node)) < constraint
            case "maxLength":
                yield keyword, "string", F.length(J.scalar_text(node)) > constraint
            case "minimum":
                yield keyword, "number", _difference_from_bound(node, constraint) < 0
            case "maximum":
                yield keyword, "number", _difference_from_bound(node, constraint) > 0
            case "exclusiveMinimum" if constraint is not False:
                yield keyword, "number", _difference_from_bound(
                    node, schema["minimum"] if constraint is True else constraint
                ) <= 0
            case "exclusiveMaximum" if constraint is not False:
                yield keyword, "number", _difference_from_bound(
                    node, schema["maximum"] if constraint is True else constraint
                ) >= 0
            case "multipleOf":
                exact, approx = (
                    J.literal_text(node).try_cast(data_type)
                    for data_type in ("decimal(37,18)", "double")
                )
                yield keyword, "number", F.coalesce(
                    F.try_mod(exact, _decimal_literal(constraint)), approx % constraint
                ) != 0
            case "minItems":
                yield keyword, "array", F.size(J.elements(node)) < constraint
            case "maxItems":
                yield keyword, "array", F.size(J.elements(node)) > constraint
            case "uniqueItems" if constraint:
                items = F.transform(J.elements(node), _normalize_node)
                yield keyword, "array", let(
                    items,
                    lambda values: F.size(F.array_distinct(values)) < F.size(values),
                )
            case "minProperties":
                yield keyword, "object", F.size(J.entries(node)) < constraint
            case "maxProperties":
                yield keyword, "object", F.size(J.entries(node)) > constraint


def _equals(node: Column, value: Any) -> Column:
    if isinstance(value, Mapping):
        matches = (
            _equals(J.member(node, name), child) for name, child in value.items()
        )
        return is_true((F.size(J.entries(node)) == len(value)) & all_of(matches))
    if isinstance(value, list):
        matches = (
            _equals(F.get(J.elements(node), index), child)
            for index, child in enumerate(value)
        )
        return is_true((F.size(J.elements(node)) == len(value)) & all_of(matches))
    if isinstance(value, int | float) and not isinstance(value, bool):
        return J.has_type(node, "number") & (_difference_from_bound(node, value) == 0)
    return node == J.scalar_node(value)


def _normalize_node(node: Column) -> Column:
    """Normalize numbers to compare by value. Arrays and objects are equal only if identical apart from whitespace."""
    number = F.when(
        J.has_type(node, "number"), J.literal_text(node).try_cast("decimal(37,18)")
    )
    return F.coalesce(F.concat(F.lit("#"), number.cast("string")), node)


def _difference_from_bound(node: Column, bound: float) -> Column:
    """Return the number minus ``bound``, using decimal arithmetic when the two are equal as doubles."""
    number = J.literal_text(node)
    approx = number.try_cast("double") - bound
    exact = F.try_subtract(number.try_cast("decimal(37,18)"), _decimal_literal(bound))
    return F.coalesce(F.when(approx == 0, exact.cast("double")), approx)


def _decimal_literal(number: float) -> Column:
    return F.lit(str(number)).try_cast("decimal(37,18)")


def _translate_end_anchor(pattern: str) -> str:
    """Make a trailing ``$`` match only at end of input, as in JSON Schema; Java also matches before a final newline."""
    return (
        pattern[:-1] + r"\z"
        if pattern.endswith("$") and not pattern.endswith(r"\$")
        else pattern
    )
