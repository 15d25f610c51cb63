"""Strict conversion of input strings to declared types. Invalid input returns null instead of raising an error.

Spark's built-in casts are too lenient for this: they trim whitespace, parse ``1e3`` as a number and ``yes`` as true.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.text import is_full_match
from loadwright.schema import Property

NUMBER_PATTERN = r"-?[0-9]{1,12}(?:\.[0-9]+)?"
INTEGER_PATTERN = r"-?[0-9]{1,19}"
BASE64_PATTERN = r"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
)
UTC_OFFSET_PATTERN = r"(?:[Zz]|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))\z"
ISO_DATE = "yyyy-MM-dd"

# Spreadsheet serial dates count days from this epoch; the range covers 0001-01-01 to 9999-12-31.
SERIAL_EPOCH = "1899-12-30"
SERIAL_RANGE = (-693593, 2958465)


def to_number(
    text: Column, spark_type: str = "double", pattern: str = NUMBER_PATTERN
) -> Column:
    """Parse a number in plain decimal notation. Decimal types are rounded half away from zero."""
    return F.when(is_full_match(text, pattern), text.try_cast(spark_type))


def is_negative_number(text: Column) -> Column:
    """Check whether ``text`` is a negative number, even one small enough to round to zero."""
    return is_full_match(text, rf"(?=-.*[1-9]){NUMBER_PATTERN}")


def to_date(text: Column, pattern: str = ISO_DATE) -> Column:
    """Parse a valid date that exactly matches ``pattern``, which consists of ``yyyy``, ``MM``, ``dd`` and separators."""
    date_regex = re.sub("MM|dd", "[0-9]{2}", re.escape(pattern)).replace(
        "yyyy", "(?!0000)[0-9]{4}"
    )
    return F.when(is_full_match(text, date_regex), F.try_to_date(text, pattern))


def to_time(text: Column) -> Column:
    """Parse an RFC 3339 timestamp and normalize it to UTC. Timestamps without an offset are not shifted."""
    local_time = F.upper(F.regexp_replace(text, UTC_OFFSET_PATTERN, "")).try_cast(
        "timestamp_ntz"
    )
    sign, hours, minutes = (
        F.regexp_extract(text, UTC_OFFSET_PATTERN, group) for group in (1, 2, 3)
    )
    offset_minutes = F.when(sign == "-", -1).otherwise(1) * (
        60 * hours.try_cast("int") + minutes.try_cast("int")
    )
    utc_time = local_time - F.make_dt_interval(
        mins=F.coalesce(offset_minutes, F.lit(0))
    )
    return F.when(
        is_full_match(text, f"{TIMESTAMP_PATTERN}(?:{UTC_OFFSET_PATTERN})?"), utc_time
    )


def serial_to_date(text: Column) -> Column:
    """Convert a spreadsheet serial number to a date, discarding the fractional part (the time of day)."""
    days = text.try_cast("double").try_cast("int")
    return F.when(
        days.between(*SERIAL_RANGE), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days)
    )


def serial_to_time(text: Column) -> Column:
    """Convert a spreadsheet serial number to a timestamp, rounded to the nearest second."""
    seconds = F.round(F.abs(text.try_cast("double") % 1) * 86400)
    return serial_to_date(text).cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def to_boolean(text: Column) -> Column:
    return F.when(text.isin("true", "1"), True).when(text.isin("false", "0"), False)


def is_invalid_value(value: Column, prop: Property) -> Column:
    """Check whether a converted value is null or not in the property's ``enum``."""
    allowed_values = [choice for choice in prop.get("enum", ()) if choice is not None]
    return (
        value.isNull() | ~value.isin(allowed_values)
        if allowed_values
        else value.isNull()
    )


def convert(text: Column, prop: Property) -> Column:
    """Convert ``text`` to the property's declared type."""
    if prop.json_type in ("integer", "number"):
        default_pattern = (
            INTEGER_PATTERN if prop.json_type == "integer" else NUMBER_PATTERN
        )
        return to_number(
            text, prop.spark_type, prop.get("x-text-pattern", default_pattern)
        )
    if prop.json_type == "boolean":
        return to_boolean(text)
    if prop.spark_type == "date":
        return to_date(text, prop.get("x-date-pattern", ISO_DATE))
    if prop.spark_type == "timestamp_ntz":
        return to_time(text)
    if prop.get("format") == "byte":
        return F.when(is_full_match(text, BASE64_PATTERN), F.unbase64(text))
    return text if prop.spark_type == "string" else text.try_cast(prop.spark_type)
