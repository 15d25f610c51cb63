"""Extract raw text from valid JSON, preserving whitespace and escape sequences.

Spark's parser re-serializes the arrays and objects it returns. These functions slice the original text instead. They
require extra passes over it, so use them only for the rare values that need it.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Matches a string, or an array or object nested up to eight levels deep.
SHALLOW_VALUE_PATTERN = reduce(
    lambda inner, _: rf'{_STRING}|[{{\[](?:[^"{{}}\[\]]++|{inner})*+[}}\]]',
    range(8),
    _STRING,
)

# The regex alone tokenizes shallow values. If bracket tokens remain, track the nesting depth and split the text at
# top-level commas and colons.
_SPLIT_PARTS_SQL = rf"""
    content -> transform(
        array(regexp_extract_all(content, r'{SHALLOW_VALUE_PATTERN}|[{{}}\[\],:]|\s++|[^"{{}}\[\],:\s]++', 0)),
        tokens -> IF(
            NOT arrays_overlap(tokens, array('{{', '[')),
            filter(tokens, token -> ascii(token) > 32 AND token NOT IN (',', ':')),
            aggregate(
                tokens,
                named_struct('place', 1, 'depth', 0, 'cuts', array(0)),
                (state, token) -> named_struct(
                    'place', state.place + 1,
                    'depth', state.depth + int(token IN ('{{', '[')) - int(token IN ('}}', ']')),
                    'cuts', IF(state.depth = 0 AND token IN (',', ':'), state.cuts || array(state.place), state.cuts)),
                state -> zip_with(
                    state.cuts,
                    slice(state.cuts, 2, size(state.cuts)) || array(state.place),
                    (first, last) -> btrim(array_join(slice(tokens, first + 1, last - first - 1), ''), ' \t\n\r')))))[0]
"""
_PAIR_MEMBERS_SQL = r"""
    parts -> reverse(zip_with(
        filter(parts, (part, place) -> place % 2 = 0),
        filter(parts, (part, place) -> place % 2 = 1),
        (name, value) -> named_struct('name', from_json('[' || name || ']', 'array<string>')[0], 'value', value)))
"""


def elements(written: Column) -> Column:
    """Return the raw text of each array element, or of an object's alternating keys and values."""
    return _apply(_SPLIT_PARTS_SQL, F.regexp_extract(written, r"(?s)\A[{\[](.*).\z", 1))


def members(written: Column) -> Column:
    """Return an object's members as structs of ``name`` and raw ``value``, in reverse order."""
    return _apply(_PAIR_MEMBERS_SQL, elements(written))


def get_raw_value(raw_members: Column, name: str) -> Column:
    """Look up a key's raw value in the output of ``members``. For duplicate keys, use the last in the document."""
    return F.get(F.filter(raw_members, lambda member: member["name"] == name), 0)[
        "value"
    ]


def at(document: Column, *path: str) -> Column:
    """Return the raw value at a path of property names in a JSON document."""
    return reduce(
        lambda value, name: get_raw_value(members(value), name),
        path,
        F.btrim(document, F.lit(" \t\n\r")),
    )


def _apply(lambda_sql: str, value: Column) -> Column:
    return F.call_function("transform", F.array(value), F.expr(lambda_sql))[0]
