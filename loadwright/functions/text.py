"""String helpers for blank values, ASCII case conversion, templates, SQL literals and URL parameters."""

import re
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DataType, NumericType

from loadwright.errors import validate_choice
from loadwright.functions.expressions import expression

# Sentinel string that upstream systems send for a missing value.
NULL_MARKER = "NULL"
BLANK_MODES = ("as_null", "as_string", "as_is")


def is_empty(value: Column) -> Column:
    """Return true for null and ``''``, false otherwise. Whitespace is not considered empty."""
    return F.coalesce(value.cast("string") == "", F.lit(True))


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def normalize_blank(text: Column, mode: str = "as_null") -> Column:
    """Normalize null, ``''`` and the null marker according to ``mode``.

    ``as_null`` converts all three to null, ``as_string`` converts all three to ``''``, and ``as_is`` only converts
    the marker to null.
    """
    validate_choice("blank mode", mode, BLANK_MODES)
    cleaned = F.when(text != NULL_MARKER, text)
    if mode == "as_null":
        return empty_as_null(cleaned)
    return F.coalesce(cleaned, F.lit("")) if mode == "as_string" else cleaned


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def slugify(text: Column) -> Column:
    """Keep only ASCII letters, digits and underscores, and lowercase the result."""
    return ascii_lower(F.regexp_replace(text, "[^A-Za-z0-9_]", ""))


def fill_template(
    template: str, resolve: Callable[[str], Column] = expression
) -> Column:
    """Substitute a template's ``{name}`` placeholders, by default from the row's columns. Nulls render as ``''``.

    Substitution is not recursive, so a value that looks like a placeholder is left unchanged.
    """
    parts = []
    for literal_text, field, _, _ in string.Formatter().parse(template):
        if literal_text:
            parts.append(F.lit(literal_text))
        if field:
            parts.append(resolve(field).cast("string"))
    return F.concat_ws("", *parts)


def sql_literal(
    value: Column, data_type: DataType, blank_mode: str = "as_null"
) -> Column:
    """Format ``value`` as a standard SQL literal: an unquoted number, a quoted and escaped string, or ``NULL``."""
    if isinstance(data_type, NumericType | BooleanType):
        literal = value.cast("string")
    elif isinstance(data_type, BinaryType):
        literal = F.concat(F.lit("X'"), F.hex(value), F.lit("'"))
    else:
        text = normalize_blank(value.cast("string"), blank_mode)
        literal = F.concat(
            F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'")
        )
    return F.coalesce(literal, F.lit("NULL"))


def url_parameter(url: Column, name: str) -> Column:
    """Extract the first value of a query parameter without URL-decoding it; null if it is absent or empty."""
    pattern = rf"\A[^?]*+\?(?s:.*?&)??{re.escape(name)}=([^&]*)"
    return empty_as_null(F.regexp_extract(url, pattern, 1))
