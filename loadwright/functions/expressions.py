"""Helpers for building columns from configuration and avoiding repeated evaluation of expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = str | Column


def expression(value: Expression) -> Column:
    """Convert a Spark SQL expression string to a column. Columns are returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote and escape a column name for safe use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> Column:
    """Create a literal column. A naive ``datetime`` becomes ``TIMESTAMP_NTZ``, regardless of the session time zone."""
    if isinstance(value, datetime) and value.tzinfo is None:
        return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
    return F.lit(value)


def sql_arguments(params: Mapping[str, Any] | None) -> dict[str, Column]:
    """Convert ``params`` to literals for the ``:name`` parameter markers in ``spark.sql``."""
    return {name: literal(value) for name, value in (params or {}).items()}


def is_true(condition: Expression) -> Column:
    """Check whether a condition is true, treating null as false."""
    return expression(condition).eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else F.lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def matching_labels(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [F.when(condition, label) for label, condition in conditions]
    return (
        F.array_compact(F.array(*labels)) if labels else F.array().cast("array<string>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not apply common subexpression elimination inside lambda functions.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so predicate pushdown cannot inline it into each downstream filter."""
    return F.explode(F.array(value))
