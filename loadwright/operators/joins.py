"""Joins that add columns without row fan-out.

None of these joins uses a broadcast hint. Spark broadcasts a side that is below its size threshold; otherwise it
shuffles, and adaptive query execution splits skewed partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.functions.aggregates import aggregate
from loadwright.functions.expressions import Expression, all_of, expression

JoinKeys = Sequence[str] | Mapping[str, Expression]


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``lookup_df``, which must have at most one row per key, to ``rows`` and add its non-key columns.

    ``on`` lists join keys common to both sides, or maps key columns of ``lookup_df`` to expressions over ``rows``.
    """
    keys = dict(on) if isinstance(on, Mapping) else {name: F.col(name) for name in on}
    if not keys:
        lookup_df, keys = lookup_df.withColumn("_all", F.lit(0)), {"_all": F.lit(0)}
    key_aliases = {name: f"_key_{index}" for index, name in enumerate(keys)}
    if not nulls_match:
        lookup_df = lookup_df.where(all_of(F.col(name).isNotNull() for name in keys))
    # Spark cannot split a skewed partition if the other side reuses the shuffle from its own aggregation. A null-safe
    # comparison hashes differently, which forces a separate shuffle for that side and adds no cost to a broadcast join.
    condition = all_of(
        expression(value).eqNullSafe(F.col(key_aliases[name]))
        for name, value in keys.items()
    )
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def keep_listed(
    rows: DataFrame, other: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other`` (left semi join)."""
    return join_lookup(
        rows, other.select(*on).distinct(), on, "left_semi", nulls_match=nulls_match
    )


def drop_listed(
    rows: DataFrame, other: DataFrame, on: JoinKeys, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (left anti join)."""
    return join_lookup(
        rows, other.select(*on).distinct(), on, "left_anti", nulls_match=nulls_match
    )


def flag_key_exists(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    flag_col: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``other``."""
    existing_keys = other.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return join_lookup(rows, existing_keys, on, nulls_match=nulls_match).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this never sends a whole group to one task."""
    aggregated = rows.groupBy(*group_cols).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return join_lookup(rows, aggregated, group_cols, nulls_match=True)


def filter_group_extreme(
    rows: DataFrame, group_cols: Sequence[str], column: str, agg_func=F.max
) -> DataFrame:
    """Return all rows whose ``column`` equals the result of ``agg_func`` (the maximum by default) for their group."""
    with_extreme = with_group_aggregates(
        rows, group_cols, {"_extreme": agg_func(column)}
    )
    return with_extreme.where(F.col(column) == F.col("_extreme")).drop("_extreme")


@dataclass(frozen=True)
class Relation:
    """A join from a parent's ``local`` column to the ``remote`` column of ``rows``, with any nested ``relations``."""

    rows: DataFrame
    local: str
    remote: str
    relations: Mapping[str, "Relation"] = field(default_factory=dict)


def join_relations(
    rows: DataFrame, relations: Mapping[str, Relation], paths: Mapping[str, str]
) -> DataFrame:
    """Add a column for each path, sharing joins between paths that use the same relation.

    ``country__region__name`` follows to-one relations and returns null where a related row is missing.
    ``orders__amount:SUM`` aggregates over its first relation, which is to-many; counts are 0 if no rows are related.
    """
    paths_by_relation: dict[tuple[str, bool], dict[str, tuple[str, str]]] = {}
    output_cols = {}
    for name, path in paths.items():
        field_path, _, aggregator = path.partition(":")
        relation_name, _, subpath = field_path.partition("__")
        if subpath and relation_name in relations:
            paths_by_relation.setdefault((relation_name, bool(aggregator)), {})[
                name
            ] = (subpath, aggregator)
        elif path in rows.columns:
            output_cols[name] = F.col(path)
        else:
            raise ConfigurationError(
                f"'{path}' is neither a column nor a path over a known relation"
            )

    input_cols = rows.columns
    for (relation_name, is_aggregated), specs in paths_by_relation.items():
        relation = relations[relation_name]
        aliases = {name: f"_{relation_name}_{name}" for name in specs}
        subpaths = {aliases[name]: subpath for name, (subpath, _) in specs.items()}
        related = join_relations(relation.rows, relation.relations, subpaths).select(
            relation.remote, *subpaths
        )
        if is_aggregated:
            agg_exprs = [
                aggregate(agg, F.col(aliases[name])).alias(aliases[name])
                for name, (_, agg) in specs.items()
            ]
            related = related.groupBy(relation.remote).agg(*agg_exprs)
        rows = join_lookup(rows, related, {relation.remote: F.col(relation.local)})
        for name, (_, agg) in specs.items():
            output_cols[name] = (
                F.coalesce(aliases[name], F.lit(0))
                if agg.startswith("COUNT")
                else F.col(aliases[name])
            )
    return rows.withColumns(output_cols).select(*dict.fromkeys([*input_cols, *paths]))
