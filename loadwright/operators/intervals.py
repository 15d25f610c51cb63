"""Range joins and merges on per-row intervals, with optional additional join conditions.

Spark runs an inequality join as a nested loop join. This module rewrites it as an equi-join on *cells* (range bins).
Cell boundaries follow the quantiles of the points, so cells hold similar numbers of points regardless of skew, and
points that share a hot value are salted across several cells. Cell sizes grow by a factor of 8 per level. Each interval
uses the finest level at which it covers only a few cells, which limits replication for long intervals and false
positives for short ones. Cells only generate candidate pairs; the actual bounds determine the matches.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import all_of, is_true, let
from loadwright.operators.conditional_merge import CONFLICT, MATCH_COUNT
from loadwright.operators.joins import join_lookup, drop_listed
from loadwright.operators.loads import (
    ACTION,
    INSERTED,
    KEPT,
    UPDATED,
    conform_to_schema,
)

TARGET_ID, SOURCE_ID = "_target_id", "_source_id"

POINTS_PER_CELL = 16
MAX_CELLS_PER_SPAN = 16
_CELL_GROWTH_FACTOR = 8
_SEARCH_STEPS = 9
_NUM_QUANTILES = 2**_SEARCH_STEPS - 1

Bounds = str | Sequence[str]


@dataclass(frozen=True)
class OverlapCondition:
    """Join condition that matches rows whose bounds overlap and that satisfy at least one of ``conditions``, if given.

    Each side's bounds are SQL expressions over its row: one for a point, or two for a closed interval. They must be
    numbers, dates or timestamps. A null or reversed interval matches nothing. Conditions are SQL predicates over both
    rows, such as ``target.run_id = source.run_id``. List alternatives separately instead of combining them with OR, so
    that Spark can also use their equality predicates as join keys.
    """

    target: Bounds
    source: Bounds
    conditions: Sequence[str] = ()

    def __post_init__(self):
        if isinstance(self.conditions, str) or any(
            len(_normalize_bounds(bounds)) != 2 for bounds in (self.target, self.source)
        ):
            raise ConfigurationError(
                "An overlap takes a point or two bounds for each side, and a list of conditions"
            )


def find_overlapping_pairs(
    target: DataFrame, source: DataFrame, overlap: OverlapCondition
) -> DataFrame:
    """Return the ``_target_id`` and ``_source_id`` of each matching pair of rows, exactly once per pair.

    Two intervals overlap if the target's starts within the source's, or the source's starts within the target's.
    """
    sides = {
        "target": (target, _normalize_bounds(overlap.target)),
        "source": (source, _normalize_bounds(overlap.source)),
    }
    bound_dfs = [
        df.alias(side).selectExpr(bound)
        for side, (df, bounds) in sides.items()
        for bound in bounds
    ]
    bound_type = reduce(DataFrame.union, bound_dfs).schema[0].dataType

    def with_bounds(side: str) -> DataFrame:
        df, bounds = sides[side]
        start, end = (F.expr(bound).cast(bound_type) for bound in bounds)
        return (
            df.alias(side)
            .where(start <= end)
            .withColumns({f"_{side}_start": start, f"_{side}_end": end})
        )

    target, source = map(with_bounds, sides)
    joins = []
    target_starts_first = F.col("_target_start") < F.col("_source_start")
    if not isinstance(overlap.source, str):
        joins.append(
            (*_assign_cells(target, "target", source, "source"), ~target_starts_first)
        )
    if not joins or not isinstance(overlap.target, str):
        joins.append(
            (
                *_assign_cells(source, "source", target, "target"),
                target_starts_first if joins else F.lit(True),
            )
        )

    overlaps = F.expr(
        "_target_cell = _source_cell AND _target_start <= _source_end AND _source_start <= _target_end"
    )
    conditions = [F.expr(condition) for condition in overlap.conditions or ["true"]]
    disjoint_conds = [
        cond & all_of(~is_true(prev) for prev in conditions[:i])
        for i, cond in enumerate(conditions)
    ]
    pair_dfs = [
        points.join(spans, overlaps & start_order & cond)
        for points, spans, start_order in joins
        for cond in disjoint_conds
    ]
    return reduce(DataFrame.union, (df.select(TARGET_ID, SOURCE_ID) for df in pair_dfs))


def merge_pairs(
    target: DataFrame, source: DataFrame, pairs: DataFrame, update_cols: Sequence[str]
) -> DataFrame:
    """Return the merged target with ``_action`` and ``_matches``, the number of source rows matching each row.

    A target row with one match takes ``update_cols`` from it; one source row may update many target rows. A target row
    with multiple matches is left unchanged and marked ``conflict``. Unmatched source rows are inserted, dropping any
    columns that are not in the target.
    """
    schema = target.drop(TARGET_ID).schema
    match_counts = pairs.groupBy(TARGET_ID).agg(
        F.count("*").alias(MATCH_COUNT), F.min(SOURCE_ID).alias(SOURCE_ID)
    )
    changes = join_lookup(
        match_counts,
        source.select(SOURCE_ID, F.struct(SOURCE_ID, *update_cols).alias("_change")),
        [SOURCE_ID],
    )
    num_matches = F.coalesce(MATCH_COUNT, F.lit(0))
    values = {
        name: F.col("_change")[name].cast(schema[name].dataType) for name in update_cols
    }
    action = (
        F.when(num_matches == 1, UPDATED)
        .when(num_matches > 1, CONFLICT)
        .otherwise(KEPT)
    )
    assignments = {
        name: F.when(num_matches == 1, value).otherwise(F.col(name))
        for name, value in values.items()
    }
    existing = join_lookup(target, changes, [TARGET_ID]).withColumns(
        {**assignments, MATCH_COUNT: num_matches, ACTION: action}
    )
    unmatched = drop_listed(source, pairs, [SOURCE_ID]).drop(
        *set(source.columns) - set(schema.names)
    )
    inserts = conform_to_schema(unmatched, schema).withColumns(
        {MATCH_COUNT: F.lit(0), ACTION: F.lit(INSERTED)}
    )
    return existing.select(*inserts.columns).union(inserts)


def find_conflicting_pairs(source: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``_target_id``, ``_matches`` and the source columns for each pair whose target has multiple matches."""
    conflicts = (
        pairs.groupBy(TARGET_ID)
        .agg(F.count("*").alias(MATCH_COUNT))
        .where(F.col(MATCH_COUNT) > 1)
    )
    return join_lookup(
        join_lookup(pairs, conflicts, [TARGET_ID], "inner"), source, [SOURCE_ID]
    ).drop(SOURCE_ID)


def _normalize_bounds(bounds: Bounds) -> Sequence[str]:
    return (bounds, bounds) if isinstance(bounds, str) else bounds


def _assign_cells(
    points: DataFrame, point_side: str, spans: DataFrame, span_side: str
) -> tuple[DataFrame, DataFrame]:
    """Explode ``points`` into the cell of their start at each level in use, and ``spans`` into all cells they cover."""
    bound_type = points.schema[f"_{point_side}_start"].dataType
    bound_cols = (f"_{point_side}_start", f"_{span_side}_start", f"_{span_side}_end")
    point, start, end = (
        _to_monotonic_number(F.col(name), bound_type) for name in bound_cols
    )
    probabilities = F.lit(np.linspace(0, 1, _NUM_QUANTILES))
    num_points, quantiles = points.agg(
        F.count("*"), F.percentile_approx(point, probabilities)
    ).first()
    splits = F.lit(np.array(quantiles or [0.0] * _NUM_QUANTILES))
    scale = num_points / _NUM_QUANTILES / POINTS_PER_CELL

    # Cap the cell size at the average number of points per shuffle partition.
    num_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_level = int(
        math.log(
            max(num_points / num_partitions / POINTS_PER_CELL, 1), _CELL_GROWTH_FACTOR
        )
    )
    first, last = F.col("_first"), F.col("_last")
    required_level = F.ceil(
        F.log(
            float(_CELL_GROWTH_FACTOR),
            F.greatest((last - first) / MAX_CELLS_PER_SPAN, F.lit(1.0)),
        )
    )
    spans = spans.withColumns(
        {
            "_first": scale * _interpolate_rank(start, splits, 0),
            "_last": scale * _interpolate_rank(end, splits, 1),
        }
    )
    spans = spans.withColumn("_size", F.least(required_level, F.lit(max_level)))
    levels = (
        [level for (level,) in spans.select("_size").distinct().collect()]
        if max_level
        else [0]
    )

    def to_cell_index(position: Column) -> Column:
        return F.floor(position / F.pow(F.lit(_CELL_GROWTH_FACTOR), "_size"))

    def with_cell_key(df: DataFrame, side: str) -> DataFrame:
        return df.withColumn(
            f"_{side}_cell", F.col("_cell") * (max_level + 1) + F.col("_size")
        ).alias(side)

    salt = F.pmod(F.xxhash64(f"_{point_side}_id"), F.lit(2**30)) / 2**30
    points = points.withColumn("_first", scale * _interpolate_rank(point, splits, salt))
    points = points.withColumn("_size", F.explode(F.lit(levels or [0]))).withColumn(
        "_cell", to_cell_index(first)
    )
    spans = spans.withColumn(
        "_cell", F.explode(F.sequence(to_cell_index(first), to_cell_index(last)))
    )
    return with_cell_key(points, point_side), with_cell_key(spans, span_side)


def _to_monotonic_number(value: Column, data_type: DataType) -> Column:
    """Convert ``value`` to a finite double using a monotonically non-decreasing mapping."""
    if isinstance(data_type, DateType | TimestampNTZType):
        value = (
            value.cast("timestamp_ntz") - F.expr("TIMESTAMP_NTZ '1970-01-01'")
        ).cast("decimal(19,6)")
    elif not isinstance(data_type, NumericType | TimestampType):
        raise ConfigurationError(
            f"Bounds must be numbers, dates or times, not {data_type.simpleString()}"
        )
    return F.greatest(F.least(value.cast("double"), F.lit(1e300)), F.lit(-1e300))


def _interpolate_rank(
    value: Column, splits: Column, tie_fraction: Column | float
) -> Column:
    """Return the rank of ``value`` among the sorted ``splits``, interpolating linearly between them.

    A value that ties with splits has a range of ranks; ``tie_fraction`` (0 to 1) selects a position in that range.
    """

    def binary_search(number: Column, compare) -> Column:
        steps = F.lit([2**power for power in reversed(range(_SEARCH_STEPS))])
        return F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: acc
            + step * compare(splits[acc + step - 1], number).cast("int"),
        )

    def interpolate(number: Column, num_below: Column) -> Column:
        lower = F.get(splits, num_below - 1)
        upper = F.get(splits, num_below)
        num_ties = binary_search(number, lambda split, x: split <= x) - num_below
        fraction = F.when(
            upper.isNotNull(), F.coalesce((number - lower) / (upper - lower), F.lit(0))
        ).otherwise(1)
        return num_below + F.when(
            upper == number, 1 + (num_ties - 1) * tie_fraction
        ).otherwise(fraction)

    return let(
        value,
        lambda number: let(
            binary_search(number, lambda split, x: split < x),
            lambda index: interpolate(number, index),
        ),
    )
