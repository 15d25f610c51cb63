"""Aggregate functions that exports and summaries reference by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.errors import validate_choice


def sorted_list(
    value: Column, *, distinct: bool = False, delimiter: str = ","
) -> Column:
    """Return a group's non-null values as a sorted, delimited string, or null if there are none.

    All values are collected into a single cell, so use this only when each group has few values.
    """
    values = F.sort_array(F.collect_set(value) if distinct else F.collect_list(value))
    return F.when(
        F.size(values) > 0, F.array_join(values.cast("array<string>"), delimiter)
    )


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def latest_non_null(value: Column, order_by: Column) -> Column:
    """Return the non-null value with the greatest ``order_by`` value."""
    return F.max_by(value, F.when(value.isNotNull(), order_by))


AGGREGATORS = {
    "SUM": F.sum,
    "COUNT": F.count,
    "COUNT_DISTINCT": F.count_distinct,
    "COUNT_IF": F.count_if,
    "AVG": F.avg,
    "MIN": F.min,
    "MAX": F.max,
    "LIST": sorted_list,
    "LIST_DISTINCT": lambda value: sorted_list(value, distinct=True),
}


def aggregate(aggregator: str, value: Column) -> Column:
    validate_choice("aggregator", aggregator, AGGREGATORS)
    return AGGREGATORS[aggregator](value)
