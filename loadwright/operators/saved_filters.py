"""User-defined filters saved as JSON. Values are stored as strings and parsed according to the column's data type."""

import json
import re
from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, StructType

from loadwright.errors import ConfigurationError, validate_choice
from loadwright.functions.conditions import condition_group
from loadwright.functions.convert import NUMBER_PATTERN
from loadwright.functions.expressions import matching_labels
from loadwright.functions.text import NULL_MARKER

_COMPARATORS = ("==", "!==", "<", "<=", ">", ">=", "[", "][")
_PARAMETER_PATTERN = re.compile(r"\[#~parameter:(.*)#\]")


def compile_saved_filter(
    group_json: str, params_json: str | None, schema: StructType, today: date
) -> Column:
    """Compile a saved filter into a predicate. Raises ``ConfigurationError`` if the filter is invalid.

    A ``[#~parameter:name#]`` placeholder is resolved from the JSON object ``params_json``; its condition is dropped if
    the parameter is missing or empty. For date and timestamp columns, an integer is an offset in days from ``today``.
    """

    def resolve_group(group: Mapping[str, Any]) -> dict[str, Any]:
        conditions = (
            _resolve_condition_value(condition, params, schema, today)
            for condition in group.get("conditions", [])
        )
        nested_groups = list(map(resolve_group, group.get("nested_groups", [])))
        return {
            "operator": group["operator"],
            "conditions": list(filter(None, conditions)),
            "nested_groups": nested_groups,
        }

    try:
        params = json.loads(params_json or "{}")
        return condition_group(resolve_group(json.loads(group_json)))
    except (ValueError, LookupError, TypeError, AttributeError) as error:
        raise ConfigurationError(f"The filter is broken: {error}") from error


def aggregate_by_filter(
    df: DataFrame, filters: DataFrame, today: date, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Return each filter with ``aggregates`` over its matching rows, or an error message in ``problem`` if invalid.

    Filters are configuration, so they are collected and compiled into a single query plan that scans ``df`` once.
    """
    predicates, errors = {}, {}
    filter_id_col = F.col("filter_id").cast("string")
    for filter_id, group_json, params_json in filters.select(
        filter_id_col, "condition_group", "parameters"
    ).collect():
        try:
            predicates[filter_id] = compile_saved_filter(
                group_json, params_json, df.schema, today
            )
        except ConfigurationError as error:
            errors[filter_id] = str(error)
    matched = df.withColumn("_filter", F.explode(matching_labels(predicates.items())))
    aggregated = matched.groupBy("_filter").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    error_message = F.from_json(F.lit(json.dumps(errors)), "map<string,string>")[
        filter_id_col
    ]
    return (
        filters.join(aggregated, filter_id_col == F.col("_filter"), "left")
        .drop("_filter")
        .withColumn("problem", error_message)
    )


def _resolve_condition_value(
    condition: Mapping[str, str],
    params: Mapping[str, str],
    schema: StructType,
    today: date,
) -> dict | None:
    column, comparator, raw_value = (
        condition["expression"],
        condition["comparator"],
        condition["value"],
    )
    if (param_match := _PARAMETER_PATTERN.fullmatch(raw_value)) and not (
        raw_value := params.get(param_match[1])
    ):
        return None
    validate_choice("column", column, schema.names)
    data_type = schema[column].dataType
    validate_choice(
        "comparator",
        comparator,
        _COMPARATORS if isinstance(data_type, StringType) else _COMPARATORS[:-1],
    )
    if comparator == "][":
        value = list(filter(None, raw_value.split(",")))
    elif comparator == "[":
        value = [_read(entry, data_type, today) for entry in raw_value.split(",")]
    else:
        value = (
            None
            if raw_value == NULL_MARKER and comparator in ("==", "!==")
            else _read(raw_value, data_type, today)
        )
    return {**condition, "value": value}


def _read(raw_value: str, data_type: DataType, today: date) -> Any:
    if isinstance(data_type, StringType):
        return raw_value
    if isinstance(data_type, NumericType):
        if not re.fullmatch(NUMBER_PATTERN, raw_value):
            raise ValueError(f"'{raw_value}' is no number")
        return Decimal(raw_value)
    if not re.fullmatch(r"-?[0-9]{1,5}|[0-9]{4}-[0-9]{2}-[0-9]{2}", raw_value):
        raise ValueError(f"'{raw_value}' is no day")
    parsed_date = (
        today + timedelta(int(raw_value))
        if len(raw_value) <= 6
        else date.fromisoformat(raw_value)
    )
    return (
        parsed_date
        if isinstance(data_type, DateType)
        else datetime.combine(parsed_date, time())
    )
