"""Define the child tables that an import loads alongside its target, and derive their rows from accepted records."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.expressions import quoted
from loadwright.operators.child_sets import IS_MEMBER
from loadwright.operators.imports import (
    TableResolver,
    can_fail,
    explode_child_rows,
    explode_struct_array,
)
from loadwright.operators.joins import join_lookup
from loadwright.operators.reshape import unpivot_columns
from loadwright.schema import Property, RecordSchema

# The path of nested array properties from a record to its descendants at one level.
PropertyPath = tuple[Property, ...]


@dataclass(frozen=True)
class ChildTable:
    """A table with one set of rows per parent and ``set_key``. The ``positions`` columns identify rows within a set.

    ``changes(parents, inherited)`` returns the sets sent by ``parents``, including their ``inherited`` columns.
    """

    name: str
    set_key: Sequence[str]
    positions: Sequence[str]
    changes: Callable[[DataFrame, Sequence[str]], DataFrame]


def get_declared_tables(
    schema: RecordSchema, expanded: RecordSchema, tables: TableResolver
) -> list[ChildTable]:
    """Return the child tables for nested records at any depth and for templates with ``x-rows-in``.

    ``expanded`` holds the properties generated from the templates. A record counts as sending a set if any record in
    its message has the property, even with a null value.
    """
    nested_tables = [
        ChildTable(
            trail[-1].child_schema.table,
            (),
            _position_columns(trail),
            partial(_nested_changes, trail, tables),
        )
        for trail in _iter_child_paths(schema)
    ]
    templates = {
        prop.get("x-rows-in")["object_alias"]: prop
        for prop in schema.properties
        if prop.get("x-rows-in")
    }
    return nested_tables + [
        ChildTable(
            name,
            [prop.get("x-rows-in")["key"]],
            (),
            partial(_transposed_changes, prop, expanded, tables),
        )
        for name, prop in templates.items()
    ]


def get_mapped_tables(table_names: Mapping[str, str]) -> list[ChildTable]:
    """Return the child tables for array-of-struct columns built by a mapper. Every record replaces these sets."""

    def build_changes(
        column: str, parents: DataFrame, inherited: Sequence[str]
    ) -> DataFrame:
        return _union_set_markers(
            explode_struct_array(parents, column, inherited), parents.select(*inherited)
        )

    return [
        ChildTable(name, (), ["line_no"], partial(build_changes, column))
        for column, name in table_names.items()
    ]


def has_fallible_children(schema: RecordSchema) -> bool:
    return any(can_fail(trail[-1].child_schema) for trail in _iter_child_paths(schema))


def propagate_child_errors(
    validated_df: DataFrame,
    schema: RecordSchema,
    keys: Sequence[str],
    tables: TableResolver,
) -> DataFrame:
    """Reject each otherwise valid record with the first error among its descendants, e.g. ``lines_bad_quantity``."""
    error_dfs = []
    for index, trail in enumerate(_iter_child_paths(schema)):
        invalid_df = _explode_descendants(
            trail, tables, validated_df.where("rejection IS NULL"), keys
        ).where("fault IS NOT NULL")
        error = F.concat_ws(
            "_", *(F.lit(prop.fault_name) for prop in trail), "fault"
        ).alias("fault")
        error_dfs.append(
            invalid_df.select(
                *keys,
                F.array(F.lit(index), *_position_columns(trail)).alias("place"),
                error,
            )
        )
    first_errors = (
        reduce(DataFrame.union, error_dfs)
        .groupBy(*keys)
        .agg(F.min_by("fault", "place").alias("_fault"))
    )
    error_columns = {
        name: F.coalesce(name, "_fault") for name in ("fault", "rejection")
    }
    return (
        join_lookup(validated_df, first_errors, keys)
        .withColumns(error_columns)
        .drop("_fault")
    )


def _iter_child_paths(
    schema: RecordSchema, prefix: PropertyPath = ()
) -> Iterator[PropertyPath]:
    for prop in schema.properties:
        if prop.child_schema:
            yield (*prefix, prop)
            yield from _iter_child_paths(prop.child_schema, (*prefix, prop))


def _position_columns(trail: PropertyPath) -> list[str]:
    """Return a position column per ancestor, named after its array (e.g. ``lines_no``), then the row's ``line_no``."""
    return [*(f"{prop.fault_name}_no" for prop in trail[:-1]), "line_no"]


def _explode_descendants(
    trail: PropertyPath, tables: TableResolver, df: DataFrame, inherited: Sequence[str]
) -> DataFrame:
    for prop, position in zip(trail, _position_columns(trail), strict=True):
        inherited = list(dict.fromkeys([*inherited, *prop.get("x-parent-columns", ())]))
        df = explode_child_rows(df, prop, inherited, tables).withColumnRenamed(
            "line_no", position
        )
        inherited.append(position)
    return df.drop("nodes", "written")


def _nested_changes(
    trail: PropertyPath,
    tables: TableResolver,
    parents: DataFrame,
    inherited: Sequence[str],
) -> DataFrame:
    affected_parents = parents.where(F.array_contains("sent", trail[0].name))
    return _union_set_markers(
        _explode_descendants(trail, tables, affected_parents, inherited).drop("fault"),
        affected_parents.select(*inherited),
    )


def _transposed_changes(
    template: Property,
    expanded: RecordSchema,
    tables: TableResolver,
    parents: DataFrame,
    inherited: Sequence[str],
) -> DataFrame:
    """Unpivot a template's properties into one set each. A set is empty if the record has no value for it."""
    source = template.get("x-properties-from-data")
    rows_in = template.get("x-rows-in")
    values = {
        prop.name: F.col(quoted(prop.column))
        for prop in expanded.properties
        if prop.get("x-rows-in") == rows_in
    }
    unpivoted_df = unpivot_columns(
        parents, values, "_member", "_value", template.spark_type
    )
    lookup_df = tables(source["object_alias"]).where(source.get("where", "true"))
    member_keys = lookup_df.select(
        F.col(source["column"]).alias("_member"), F.col(rows_in["key"]).alias("_key")
    ).distinct()
    return (
        unpivoted_df.where(F.array_contains("sent", F.col("_member")))
        .join(member_keys, "_member")
        .select(
            *inherited,
            F.col("_key").alias(rows_in["key"]),
            F.col("_value").alias(rows_in["column"]),
            F.isnotnull("_value").alias(IS_MEMBER),
        )
    )


def _union_set_markers(members: DataFrame, sets: DataFrame) -> DataFrame:
    markers = sets.withColumn(IS_MEMBER, F.lit(False))
    return members.withColumn(IS_MEMBER, F.lit(True)).unionByName(
        markers, allowMissingColumns=True
    )
