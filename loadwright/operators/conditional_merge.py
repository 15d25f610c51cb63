"""Merge on OR-combined match conditions with date ranges.

Spark executes a join on ``a OR b`` as a nested loop join, and even a single condition would produce every row pair
for a hot key. This module avoids building pairs: one side is aggregated per key and day, the other looks up the
aggregates in its range through an equi-join, and matches are counted across conditions by inclusion-exclusion.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import all_of
from loadwright.operators.joins import join_lookup
from loadwright.operators.loads import (
    ACTION,
    INSERTED,
    KEPT,
    UPDATED,
    conform_to_schema,
)

CONFLICT = "conflict"
MATCH_COUNT = "_matches"


@dataclass(frozen=True)
class Match:
    """Matches rows with the same ``equal`` values and ``within_days`` dates within tolerance. Nulls never match."""

    equal: Sequence[str]
    within_days: Mapping[str, int] = field(default_factory=dict)

    def __and__(self, other: "Match") -> "Match":
        equal = list(dict.fromkeys([*self.equal, *other.equal]))
        widest_first = sorted(
            [*self.within_days.items(), *other.within_days.items()],
            key=lambda item: -item[1],
        )
        return Match(
            equal, {name: days for name, days in widest_first if name not in equal}
        )


def merge_on_condition(
    target: DataFrame,
    source: DataFrame,
    conditions: Sequence[Match],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return the merged target with ``_action`` and ``_matches``, the number of source rows matching on any condition.

    A target row with one match takes ``update_columns`` from it. A row with several is left unchanged and marked
    ``conflict``. Unmatched source rows are inserted.
    """
    if not conditions:
        raise ConfigurationError("A merge needs at least one way to match")
    matched_df = target
    unmatched_df = source
    match_count = F.lit(0)
    changes = []
    for index, match in enumerate(conditions):
        matched_df = _with_matches(
            matched_df, source, match, f"_found_{index}", update_columns
        )
        match_count += _count_matched_rows(f"_found_{index}")
        changes.append(F.get(f"_found_{index}", 0)["_values"])
        unmatched_df = (
            _with_matches(unmatched_df, target, match, "_found")
            .where(F.size("_found") == 0)
            .drop("_found")
        )
    overlaps = [
        subset
        for size in range(2, len(conditions) + 1)
        for subset in combinations(conditions, size)
    ]
    for index, subset in enumerate(overlaps):
        matched_df = _with_matches(
            matched_df, source, reduce(Match.__and__, subset), f"_overlap_{index}"
        )
        match_count += _count_matched_rows(f"_overlap_{index}") * (
            1 if len(subset) % 2 else -1
        )

    resolved_df = matched_df.select(
        *target.columns,
        match_count.alias(MATCH_COUNT),
        F.coalesce(*changes).alias("_change"),
    )
    has_one_match = F.col(MATCH_COUNT) == 1
    values = {
        name: F.col("_change")[name].cast(target.schema[name].dataType)
        for name in update_columns
    }
    action = (
        F.when(has_one_match, UPDATED)
        .when(F.col(MATCH_COUNT) > 1, CONFLICT)
        .otherwise(KEPT)
    )
    existing_df = resolved_df.withColumns(
        {
            **{
                name: F.when(has_one_match, value).otherwise(F.col(name))
                for name, value in values.items()
            },
            ACTION: action,
        }
    )
    inserts = conform_to_schema(unmatched_df, target.schema).withColumns(
        {MATCH_COUNT: F.lit(0), ACTION: F.lit(INSERTED)}
    )
    return existing_df.drop("_change").unionByName(inserts)


def describe_conflicts(
    merged_df: DataFrame, source: DataFrame, conditions: Sequence[Match]
) -> DataFrame:
    """Return the conflicting target rows and their matching source rows as ``claim``, ``side`` and ``row`` (JSON).

    ``claim`` holds the match key values of the target rows. Every source row matches every target row with the same
    ``claim``, so all pairs are represented without being enumerated.
    """
    conflicts = merged_df.where(F.col(ACTION) == CONFLICT).drop(ACTION, MATCH_COUNT)

    def build_report(
        df: DataFrame,
        match_key: Sequence[Column | str],
        side: str,
        columns: Sequence[str],
    ) -> DataFrame:
        report_df = df.select(
            F.to_json(F.struct(*match_key)), F.lit(side), F.to_json(F.struct(*columns))
        )
        return report_df.toDF("claim", "side", "row")

    reports = []
    for match in conditions:
        match_columns = [*match.equal, *match.within_days]
        reports.append(
            build_report(
                conflicts.dropna(subset=match_columns),
                match_columns,
                "target",
                conflicts.columns,
            )
        )
        source_matches = _with_matches(source, conflicts, match, "_found").withColumn(
            "_day", F.explode("_found")
        )
        target_key = [*match.equal, *(f"_day.{name}" for name in match.within_days)]
        reports.append(
            build_report(source_matches, target_key, "source", source.columns)
        )
    return reduce(DataFrame.unionByName, reports)


def _with_matches(
    df: DataFrame,
    other_df: DataFrame,
    match: Match,
    output_column: str,
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Add an array of matches in ``other_df``, one entry per day: its dates, ``_rows`` and one row's ``_values``."""
    date_columns = list(match.within_days)
    aggregations = [F.count("*").alias("_rows")]
    if value_columns:
        aggregations.append(
            F.struct(
                *(F.first(column).alias(column) for column in value_columns)
            ).alias("_values")
        )
    daily_df = (
        other_df.dropna(subset=[*match.equal, *date_columns])
        .groupBy(*match.equal, *date_columns)
        .agg(*aggregations)
    )
    entry = F.struct(*daily_df.columns[len(match.equal) :])
    join_keys = {column: F.col(column) for column in match.equal}
    for column, tolerance in match.within_days.items():
        buckets = F.array_distinct(
            F.array(
                _period_bucket(column, tolerance, -tolerance),
                _period_bucket(column, tolerance, tolerance),
            )
        )
        daily_df = daily_df.withColumn(f"_period_{column}", F.explode(buckets))
        join_keys[f"_period_{column}"] = _period_bucket(column, tolerance, 0)
    if date_columns:
        lookup_df = daily_df.groupBy(*join_keys).agg(
            F.collect_list(entry).alias(output_column)
        )
    else:
        lookup_df = daily_df.select(*join_keys, F.array(entry).alias(output_column))

    def is_within_tolerance(day: Column) -> Column:
        return all_of(
            F.abs(F.date_diff(day[column], column)) <= tolerance
            for column, tolerance in match.within_days.items()
        )

    return join_lookup(df, lookup_df, join_keys).withColumn(
        output_column,
        F.filter(F.coalesce(output_column, F.array()), is_within_tolerance),
    )


def _period_bucket(column: str, tolerance: int, offset: int) -> Column:
    """Return the range join bucket of a date shifted by ``offset`` days.

    Buckets are as wide as the date range, so a range overlaps at most two buckets and few days map to each bucket.
    """
    return F.floor((F.unix_date(column) + offset) / (2 * tolerance + 1))


def _count_matched_rows(matches_column: str) -> Column:
    return F.aggregate(
        matches_column, F.lit(0).cast("bigint"), lambda acc, day: acc + day["_rows"]
    )
