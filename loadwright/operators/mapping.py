"""Column mappers, parameterized filters, column defaults and attribute groups."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.functions import json_nodes as J
from loadwright.functions.conditions import condition_group
from loadwright.functions.convert import convert, is_invalid_value
from loadwright.functions.expressions import (
    Expression,
    expression,
    matching_labels,
    literal,
    quoted,
    sql_arguments,
)
from loadwright.functions.text import (
    empty_as_null,
    fill_template,
    is_empty,
    normalize_blank,
)
from loadwright.operators.joins import with_group_aggregates
from loadwright.schema import Property

Params = Mapping[str, Any] | None
Filter = Expression | Mapping[str, Any]
Mapper = Mapping[str, Expression] | Callable[[DataFrame], DataFrame]


def filter_rows(
    df: DataFrame, condition: Filter | None, params: Params = None
) -> DataFrame:
    """Filter rows by a boolean Column, a condition group, or a SQL predicate with ``:name`` parameters."""
    if condition is None:
        return df
    if isinstance(condition, str):
        return _select_with_params(df, "*", params, condition)
    return df.where(
        condition
        if isinstance(condition, Column)
        else condition_group(condition, params)
    )


def map_columns(
    df: DataFrame,
    mapping: Mapping[str, Expression],
    params: Params = None,
    inherit: Sequence[str] = (),
) -> DataFrame:
    """Compute each target column from a column, literal or expression, and pass the ``inherit`` columns through.

    In SQL strings, ``:name`` is a named parameter. Spark binds it as a value, which prevents SQL injection.
    """
    if not mapping:
        raise ConfigurationError("A mapper needs at least one column")
    select_exprs = {name: quoted(name) for name in inherit}
    temp_cols = {}
    for index, (name, value) in enumerate(mapping.items()):
        if not isinstance(value, str):
            temp_cols[f"_mapped_{index}"], value = value, f"_mapped_{index}"
        select_exprs[name] = f"({value}) AS {quoted(name)}"
    return _select_with_params(
        df.withColumns(temp_cols) if temp_cols else df,
        ", ".join(select_exprs.values()),
        params,
    )


def apply_mappers(
    df: DataFrame, mappers: Sequence[Mapper], params: Params = None
) -> DataFrame:
    """Apply mappers in order. Each receives the previous mapper's output and preserves the columns it does not set."""
    for mapper in mappers:
        df = (
            df.transform(mapper)
            if callable(mapper)
            else map_columns(df, mapper, params, inherit=df.columns)
        )
    return df


def add_template_columns(
    df: DataFrame, templates: Mapping[str, str], params: Params = None
) -> DataFrame:
    """Render templates into string columns. Each ``{field}`` resolves to a column, falling back to a parameter."""

    def resolve(field: str) -> Column:
        return (
            literal(params[field])
            if field in (params or {}) and field not in df.columns
            else expression(field)
        )

    return df.withColumns(
        {name: fill_template(template, resolve) for name, template in templates.items()}
    )


def fill_default_columns(
    df: DataFrame, defaults: Mapping[str, Expression], batch_keys: Sequence[str] = ()
) -> DataFrame:
    """Fill a column with its default if it is missing, or empty for an entire batch.

    This is not a per-row fallback: a single non-empty value leaves the column unchanged for the whole batch.
    """
    existing_cols = [name for name in defaults if name in df.columns]
    values = {name: expression(default) for name, default in defaults.items()}
    empty_flags = {
        f"_empty_{name}": F.every(is_empty(F.col(name))) for name in existing_cols
    }
    for name in existing_cols:
        values[name] = F.when(F.col(f"_empty_{name}"), values[name]).otherwise(
            F.col(name)
        )
    flagged = (
        with_group_aggregates(df, batch_keys, empty_flags) if existing_cols else df
    )
    return flagged.withColumns(values).drop(*empty_flags)


def normalize_blanks(df: DataFrame, mode: str = "as_null") -> DataFrame:
    """Apply ``normalize_blank`` to every string column."""
    return df.withColumns(
        {
            name: normalize_blank(F.col(name), mode)
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def map_attributes(
    df: DataFrame, json_col: str, attributes: Sequence[Property]
) -> DataFrame:
    """Extract one typed column per attribute from the JSON object in ``json_col``.

    The ``faults`` column lists the attributes that fail conversion or are required but empty. If ``json_col`` does not
    hold a JSON object, ``faults`` contains only that column's name.
    """
    names = [attribute.name for attribute in attributes]
    raw_values = F.struct(
        *(empty_as_null(J.text(F.col("_nodes")[name])).alias(name) for name in names)
    )
    values, error_checks = {}, []
    for attribute in attributes:
        raw_value = F.col("_texts")[attribute.name]
        column = attribute.column or attribute.name
        values[column] = convert(raw_value, attribute)
        should_validate = raw_value.isNotNull() | attribute.required
        error_checks.append(
            (
                attribute.name,
                should_validate & is_invalid_value(F.col(column), attribute),
            )
        )
    return (
        df.withColumn("_nodes", J.parse_members(F.col(json_col), names))
        .withColumn("_texts", raw_values)
        .withColumns(values)
        .withColumn(
            "faults",
            F.when(F.col("_nodes").isNull(), F.array(F.lit(json_col))).otherwise(
                matching_labels(error_checks)
            ),
        )
        .drop("_nodes", "_texts")
    )


def _select_with_params(
    df: DataFrame, columns: str, params: Params, condition: str = "true"
) -> DataFrame:
    used_params = {
        name: value
        for name, value in (params or {}).items()
        if f":{name}" in columns + condition
    }
    columns, condition = (
        clause.replace("{", "{{").replace("}", "}}") for clause in (columns, condition)
    )
    return df.sparkSession.sql(
        f"SELECT {columns} FROM {{rows}} WHERE {condition}",
        sql_arguments(used_params),
        rows=df,
    )
