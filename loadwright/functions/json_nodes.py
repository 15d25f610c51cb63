"""Lossless parsing of untrusted JSON, entirely in the JVM.

``from_json`` alone cannot validate incoming data: it reformats numbers (``12345678.90`` becomes ``1.23456789E7``),
does not distinguish ``"1"`` from ``1`` or ``null`` from a missing key, and ignores trailing content after the first
value. ``parse`` therefore first quotes every bare literal and prefixes it with a ``#`` marker. The other functions
operate on the resulting *nodes*. A node is a string column encoded as follows:

=========================  ==========================================================
SQL null                   a missing value
``{...}``, ``[...]``       an object or array whose contents use the same encoding
``#1.50``, ``#true``       a number, boolean or ``#null``, in its original formatting
anything else              a string; ``#`` escapes a leading ``{``, ``[`` or ``#``
=========================  ==========================================================

Strings and numbers can be any length. Spark's parser has two limits that cannot be disabled, on nesting depth and
property name length; see ``parse_failure_reason``.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions import json_spelling as spelling
from loadwright.functions.expressions import let, quoted

NULL = "#null"

_CORRUPT_RECORD_COLUMN = "[damage]"
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_SAFE_DEPTH, _MAX_NAME_LENGTH = 990, 50_000
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# All repetition is possessive or atomic, so matching runs in linear time and cannot overflow the stack on long input.
_STRING_BODY = r'(?>[^"\\]*)(?:\\.[^"\\]*)*+'
_PUNCTUATION = r"[,:{}\[\] \t\n\r]*"
_LITERAL = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)"
_RESERVED_START = r"[{\[#]|\\u00(?:7[bB]|5[bB]|23)"
_SKIPPED_TOKENS = (
    rf'(?>{_PUNCTUATION})(?:"(?!{_RESERVED_START}){_STRING_BODY}"{_PUNCTUATION})*+'
)
# Each match skips to the next token that needs a marker; the \G anchor prevents matches from starting inside a string.
_UNMARKED_SCALAR = rf'\G({_SKIPPED_TOKENS})(?:({_LITERAL})(?!\s*:)|"({_STRING_BODY})")'
# The inverse: skip to the next marked token and capture it without its marker.
_MARKED_SCALAR = (
    rf'\G((?:[^"]++|"(?!#){_STRING_BODY}")*+)(?:"#({_LITERAL})"|(")#({_STRING_BODY}"))'
)
# When Spark copies a nested value, it escapes characters outside the Basic Multilingual Plane as surrogate pairs.
_UNESCAPE_SURROGATE_PAIRS = r"""
    written -> IF(NOT contains(written, r'\uD'), written, array_join(transform(
        regexp_extract_all(written, r'\\uD[89AB]..\\uD[C-F]..|\\.|[^\\]++', 0),
        piece -> IF(startswith(piece, r'\uD'), from_json('["' || piece || '"]', 'array<string>')[0], piece)), ''))
"""
_TYPE_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "number": "#[-0-9]",
    "integer": r"#-?[0-9]+\z",
    "boolean": "#[tf]",
    "null": "#n",
    "string": r"(?![{\[]|#[-0-9tfn])",
}


def parse(document: Column) -> Column:
    """Parse a JSON document into a node. Return null unless the document is exactly one valid JSON value."""
    return _parse_with_sentinel(document, "string", "0", lambda sentinel: sentinel)


def parse_members(document: Column, names: Sequence[str]) -> Column:
    """Compute ``members(parse(document), names)`` in a single pass.

    Return null unless the document is exactly one valid JSON object.
    """
    keys = [scalar_node(name) for name in names]
    parsed = _parse_with_sentinel(
        document,
        _string_struct_schema(keys),
        json.dumps({keys[0]: 0}),
        lambda sentinel: sentinel[keys[0]],
    )
    return F.when(document.rlike(r"\A\s*\{"), parsed.cast(_string_struct_schema(names)))


def parse_failure_reason(document: Column) -> Column:
    """Return the reason ``parse`` returned null for a document.

    The reason is ``too_deep`` for valid JSON nested about 1,000 levels or more, ``name_too_long`` if a property name
    exceeds 50,000 characters, and ``not_json`` otherwise.
    """
    syntax_check = parse_members(
        F.concat(F.lit('{"skipped":'), document, F.lit("}")), ["kept"]
    )
    is_too_deep = (
        F.regexp_count(document, F.lit(r"[{\[]")) > _SAFE_DEPTH
    ) & syntax_check.isNotNull()
    names = F.regexp_extract_all(
        document, F.lit(rf'"({_STRING_BODY})"\s*:|"{_STRING_BODY}"?')
    )
    longest_name_length = F.when(
        F.length(document) > _MAX_NAME_LENGTH, F.array_max(F.transform(names, F.length))
    )
    return (
        F.when(is_too_deep, "too_deep")
        .when(longest_name_length > _MAX_NAME_LENGTH, "name_too_long")
        .otherwise("not_json")
    )


def may_exceed_limits(document: Column) -> Column:
    """Check, without parsing, whether a document may exceed the parser's limits.

    The check has no false negatives and few false positives.
    """
    nested_count = F.regexp_count(
        F.regexp_replace(document, spelling.SHALLOW_VALUE_PATTERN, ""), F.lit(r"[{\[]")
    )
    has_long_string = F.regexp_replace(document, r"\\.", "-").rlike(
        f'"[^"]{{{_MAX_NAME_LENGTH}}}'
    )
    num_bytes = F.octet_length(document)
    return ((num_bytes > 2 * _SAFE_DEPTH) & (nested_count > _SAFE_DEPTH // 2)) | (
        (num_bytes > _MAX_NAME_LENGTH) & has_long_string
    )


def scalar_node(value: str | float | bool | None) -> str:
    """Encode a Python string, number, boolean or ``None`` as a node."""
    if isinstance(value, str):
        return "#" + value if value.startswith(("{", "[", "#")) else value
    return "#" + json.dumps(value)


def string_node(content: Column) -> Column:
    """Encode a string column as a node."""
    return F.regexp_replace(content, r"\A(?=[{\[#])", "#")


def is_object(node: Column) -> Column:
    return node.startswith("{")


def is_array(node: Column) -> Column:
    return node.startswith("[")


def is_container(node: Column) -> Column:
    return is_object(node) | is_array(node)


def has_type(node: Column, *json_types: str) -> Column:
    """Check whether a node has one of the given JSON Schema types. Integers must have no fraction or exponent."""
    return node.rlike(rf"\A(?:{'|'.join(_TYPE_PATTERNS[name] for name in json_types)})")


def members(node: Column, names: Sequence[str]) -> Column:
    """Extract the named properties into a struct of nodes in a single pass. Duplicate keys use the last value."""
    keys = [scalar_node(name) for name in names]
    parsed = _from_json(F.when(is_object(node), node), _string_struct_schema(keys))
    return parsed if keys == list(names) else parsed.cast(_string_struct_schema(names))


def member(node: Column, *path: str) -> Column:
    """Return the node at the given path of property names."""
    for name in path:
        node = let(node, lambda parent, name=name: members(parent, [name])[name])
    return node


def elements(node: Column) -> Column:
    """Return an array's element nodes, or null if the node is not an array."""
    return _from_json(F.when(is_array(node), node), "array<string>")


def entries(node: Column) -> Column:
    """Return an object's ``key`` and ``value`` nodes in source order, keeping only the last occurrence of each key."""

    def get_last_positions(sorted_keys: Column) -> Column:
        last_occurrences = F.filter(
            sorted_keys,
            lambda item, i: ~item["key"].eqNullSafe(F.get(sorted_keys, i + 1)["key"]),
        )
        return F.sort_array(last_occurrences["at"])

    def deduplicate_entries(parsed: Column) -> Column:
        keys = F.map_keys(parsed)
        pairs = F.map_entries(parsed)
        sorted_keys = F.sort_array(
            F.transform(
                keys, lambda key, pos: F.struct(key.alias("key"), pos.alias("at"))
            )
        )
        deduplicated = let(
            pairs,
            lambda bound_pairs: F.transform(
                let(sorted_keys, get_last_positions), lambda pos: bound_pairs[pos]
            ),
        )
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), pairs).otherwise(
            deduplicated
        )

    return let(
        _from_json(F.when(is_object(node), node), "map<string,string>"),
        deduplicate_entries,
    )


def fields(node: Column) -> Column:
    """Return an object as a map of key nodes to value nodes, or null if the node is not an object."""
    return F.map_from_entries(entries(node))


def constant_fields(value: Mapping[str, Any]) -> Column:
    """Convert a Python mapping to a constant field map in the format returned by ``fields``."""

    def add_markers(item: Any) -> Any:
        if isinstance(item, Mapping):
            return {scalar_node(key): add_markers(child) for key, child in item.items()}
        return (
            [add_markers(child) for child in item]
            if isinstance(item, list)
            else scalar_node(item)
        )

    return _from_json(F.lit(json.dumps(add_markers(value))), "map<string,string>")


def array_node(nodes: Column) -> Column:
    """Build an array node from an array of element nodes."""
    return _join_and_wrap("[", F.transform(nodes, _serialize_node), "]")


def object_node(pairs: Column) -> Column:
    """Build an object node from an array of ``key`` and ``value`` node pairs."""
    serialized_pairs = F.transform(
        pairs,
        lambda pair: F.concat(
            _json_string(pair["key"]), F.lit(":"), _serialize_node(pair["value"])
        ),
    )
    return _join_and_wrap("{", serialized_pairs, "}")


def text(node: Column) -> Column:
    """Return a node's text: a string's content, a literal in its original formatting, or compact JSON for a container.

    Missing values and JSON null return null.
    """
    return F.when(is_container(node), _strip_markers(node)).otherwise(scalar_text(node))


def text_as_written(node: Column, written: Column) -> Column:
    """Like ``text``, but return the source text ``written`` for arrays and objects. It is only evaluated for those."""
    return F.when(is_container(node), written).otherwise(scalar_text(node))


def element_texts(node: Column, written: Column) -> Column:
    """Apply ``text_as_written`` to each element of an array.

    The array's leading elements must match those of the source text ``written``.
    """

    def to_texts(items: Column) -> Column:
        source_texts = F.when(
            F.exists(items, is_container), spelling.elements(written)
        ).otherwise(F.array())
        return F.zip_with(items, source_texts, text_as_written)

    return let(elements(node), to_texts)


def scalar_text(node: Column) -> Column:
    """Return the text of a scalar node. The node must not be an array or object."""
    return F.when(
        node.startswith("#"), F.when(node != NULL, literal_text(node))
    ).otherwise(node)


def text_at(node: Column, *path: str) -> Column:
    """Return the text of the value at the given path of property names."""
    return let(member(node, *path), text)


def get_property_text(document: Column, name: str) -> Column:
    """Return the text of a top-level property, or null unless the document is exactly one valid JSON object."""
    return let(
        parse_members(document, [name])[name],
        lambda node: text_as_written(node, spelling.at(document, name)),
    )


def literal_text(node: Column) -> Column:
    """Return the text of a literal node. The node must be a number or a boolean."""
    return F.substr(node, F.lit(2))


def list_text(node: Column, delimiter: str = ",") -> Column:
    """Join an array's element texts with ``delimiter``, using ``''`` for nulls. For other nodes, return their text."""
    joined = F.array_join(F.transform(elements(node), text), delimiter, "")
    return F.when(is_array(node), joined).otherwise(text(node))


def to_json(node: Column) -> Column:
    """Serialize a node as compact JSON with minimal escaping, preserving the original number formatting."""
    return _strip_markers(_serialize_node(node))


def _parse_with_sentinel(
    document: Column,
    value_type: str,
    sentinel: str,
    get_sentinel_value: Callable[[Column], Column],
) -> Column:
    """Add markers to the document and parse it as the first element of ``{"[": [<document>, <sentinel>]}``.

    Neither the ``[`` key nor a bare 0 can appear in marked text. So if Spark reports no corrupt record and the second
    element holds the sentinel's 0, the document was exactly one value.
    """
    marked = F.regexp_replace(document, _UNMARKED_SCALAR, '$1"#$2$3"')
    wrapped = F.concat(F.lit('{"[":['), marked, F.lit(f",{sentinel}]}}"))
    parsed = _from_json(
        wrapped,
        f"`[` array<{value_type}>, `{_CORRUPT_RECORD_COLUMN}` string",
        _STRICT_PARSER_OPTIONS,
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        return F.when(
            wrapper[_CORRUPT_RECORD_COLUMN].isNull()
            & (get_sentinel_value(F.get(wrapper["["], 1)) == "0"),
            F.get(wrapper["["], 0),
        )

    return let(parsed, unwrap_if_valid)


def _from_json(
    json_text: Column, schema: str, options: Mapping[str, str] | None = None
) -> Column:
    return F.from_json(
        json_text, schema, {**_UNLIMITED_PARSER_OPTIONS, **(options or {})}
    )


def _string_struct_schema(names: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{quoted(name)}: string' for name in names)}>"


def _strip_markers(marked: Column) -> Column:
    return F.call_function(
        "transform",
        F.array(F.regexp_replace(marked, _MARKED_SCALAR, "$1$2$3$4")),
        F.expr(_UNESCAPE_SURROGATE_PAIRS),
    )[0]


def _serialize_node(node: Column) -> Column:
    return F.when(is_container(node), node).when(node.isNotNull(), _json_string(node))


def _json_string(content: Column) -> Column:
    return F.btrim(F.to_json(F.array(content)), F.lit("[]"))


def _join_and_wrap(prefix: str, items: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), F.array_join(items, ","), F.lit(suffix))
