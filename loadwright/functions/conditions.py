"""Declarative filters: nested AND/OR groups of comparisons whose values can be caller-supplied parameters."""

import operator
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.errors import validate_choice
from loadwright.functions.expressions import all_of, any_of, expression, literal


def intersect_delimited(
    delimited: Column, values: Sequence[str], delimiter: str = ","
) -> Column:
    """Return the sorted, distinct items of a delimited string that also appear in ``values``."""
    items = F.split(delimited, f"\\Q{delimiter}\\E")
    return F.array_sort(
        F.array_intersect(items, F.lit(list(values)).cast("array<string>"))
    )


def _as_list(value: Any) -> list:
    return value.split(",") if isinstance(value, str) else list(value or ())


def _literal_comparator(compare):
    return lambda column, value: compare(column, literal(value))


def _equal(column: Column, value: Any) -> Column:
    return column.isNull() if value is None else column == literal(value)


COMPARATORS = {
    "==": _equal,
    "=": _equal,
    "!==": lambda column, value: ~_equal(column, value),
    "!=": lambda column, value: ~_equal(column, value),
    "<": _literal_comparator(operator.lt),
    "<=": _literal_comparator(operator.le),
    ">": _literal_comparator(operator.gt),
    ">=": _literal_comparator(operator.ge),
    "[": lambda column, value: column.isin(list(map(literal, _as_list(value)))),
    "![": lambda column, value: ~column.isin(list(map(literal, _as_list(value)))),
    "][": lambda column, value: F.size(intersect_delimited(column, _as_list(value)))
    > 0,
    "..": lambda column, value: column.between(literal(value[0]), literal(value[1])),
    "contains": _literal_comparator(F.contains),
}
OPERATORS = {"AND": all_of, "OR": any_of}


def condition_group(
    group: Mapping[str, Any], params: Mapping[str, Any] | None = None
) -> Column:
    """Build a filter predicate from a condition group.

    A group has an ``operator`` (default AND), ``conditions`` and ``nested_groups``. A condition has an
    ``expression``, a ``comparator`` (default ``==``) and a ``value``; comparing with ``None`` is a null check.
    A value of the form ``{"parameter": name}`` is looked up in ``params`` and offset by ``"days"`` if present. With
    ``ignore_empty_values``, conditions with an empty value are skipped, which makes the parameter optional.
    """
    condition = _build_group_condition(group, params or {}, False)
    return F.lit(True) if condition is None else condition


def _build_group_condition(
    group: Mapping[str, Any], params: Mapping[str, Any], ignore_empty: bool
) -> Column | None:
    ignore_empty = group.get("ignore_empty_values", ignore_empty)
    operator_name = group.get("operator", "AND")
    validate_choice("operator", operator_name, OPERATORS)
    predicates = [
        _build_comparison(condition, params, ignore_empty)
        for condition in group.get("conditions", ())
    ]
    predicates += [
        _build_group_condition(nested, params, ignore_empty)
        for nested in group.get("nested_groups", ())
    ]
    predicates = [predicate for predicate in predicates if predicate is not None]
    return OPERATORS[operator_name](predicates) if predicates else None


def _build_comparison(
    condition: Mapping[str, Any], params: Mapping[str, Any], ignore_empty: bool
) -> Column | None:
    comparator = condition.get("comparator", "==")
    validate_choice("comparator", comparator, COMPARATORS)
    value, days = condition.get("value"), None
    if isinstance(value, Mapping):
        value, days = params.get(value["parameter"]), value.get("days")
    if ignore_empty and value in (None, ""):
        return None
    if days is not None:
        value = F.date_add(literal(value).cast("date"), days)
    return COMPARATORS[comparator](expression(condition["expression"]), value)
