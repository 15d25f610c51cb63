"""Lookups that resolve business keys against master data."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError, validate_choice
from loadwright.functions.expressions import all_of, expression
from loadwright.operators.joins import join_lookup

LOOKUP_ERROR_COLUMN = "lookup_fault"


@dataclass(frozen=True)
class Lookup:
    """A lookup that copies ``value`` from the single matching ``master`` row into the column ``to``.

    ``matches`` maps input columns to master columns. A null input returns null and is not an error. A missing match is
    an error unless ``if_not_found`` is ``leave_empty``, and multiple matches are an error unless ``if_ambiguous`` is
    ``leave_empty``. ``replaces`` names an input column to drop afterwards. An ``optional`` lookup is skipped if any of
    its input columns is missing.
    """

    name: str
    master: DataFrame
    matches: Mapping[str, str]
    value: str
    to: str
    if_not_found: str = "error"
    replaces: str | None = None
    optional: bool = False
    if_ambiguous: str = "error"

    def __post_init__(self):
        validate_choice("if_not_found", self.if_not_found, ("error", "leave_empty"))
        validate_choice("if_ambiguous", self.if_ambiguous, ("error", "leave_empty"))
        if not self.matches:
            raise ConfigurationError(f"Lookup '{self.name}' has nothing to match on")

    def candidates(self) -> DataFrame:
        """Return one row per master key, with its row count in ``_master_rows`` and its minimum value in ``_value``."""
        keys = [
            F.col(column).alias(f"_match_{index}")
            for index, column in enumerate(self.matches.values())
        ]
        return self.master.groupBy(*keys).agg(
            F.count("*").alias("_master_rows"), F.min(self.value).alias("_value")
        )

    def inputs(self) -> dict[str, Column]:
        return {
            f"_match_{index}": expression(column)
            for index, column in enumerate(self.matches)
        }


def look_up(
    rows: DataFrame, lookup: Lookup, fault_column: str = LOOKUP_ERROR_COLUMN
) -> DataFrame:
    """Apply a lookup without row fan-out.

    On failure, ``fault_column`` is set to ``unknown_<name>`` or ``ambiguous_<name>`` unless it already holds an error.
    """
    if fault_column not in rows.columns:
        rows = rows.withColumn(fault_column, F.lit(None).cast("string"))
    missing_cols = [
        column
        for column in lookup.matches
        if column.partition(".")[0] not in rows.columns
    ]
    if missing_cols and lookup.optional:
        return rows
    if missing_cols:
        raise ConfigurationError(
            f"Lookup '{lookup.name}' needs the columns {missing_cols}"
        )

    num_matches = F.col("_master_rows")
    error = F.when(
        (num_matches > 1) & (lookup.if_ambiguous == "error"), f"ambiguous_{lookup.name}"
    )
    if lookup.if_not_found == "error":
        has_inputs = all_of(value.isNotNull() for value in lookup.inputs().values())
        error = error.when(num_matches.isNull() & has_inputs, f"unknown_{lookup.name}")
    resolved = join_lookup(rows, lookup.candidates(), lookup.inputs()).withColumns(
        {
            lookup.to: F.when(num_matches == 1, F.col("_value")),
            fault_column: F.coalesce(fault_column, error),
        }
    )
    replaced_cols = (
        [lookup.replaces] if lookup.replaces not in (None, lookup.to) else []
    )
    return resolved.drop("_master_rows", "_value", *replaced_cols)


def find_lookup_failures(
    rows: DataFrame, lookup: Lookup, measures: Mapping[str, Column]
) -> DataFrame:
    """Return ``master_rows`` and ``measures`` for each input key that does not match exactly one master row."""
    keys = list(lookup.matches)
    aggregated = (
        rows.dropna(subset=keys)
        .groupBy(*keys)
        .agg(*(value.alias(name) for name, value in measures.items()))
    )
    joined = join_lookup(aggregated, lookup.candidates(), lookup.inputs())
    num_matches = F.coalesce("_master_rows", F.lit(0)).alias("master_rows")
    return joined.select(*keys, num_matches, *measures).where("master_rows <> 1")


def lookup_scalar(
    master: DataFrame, value_col: str, first_by: str | None = None
) -> Column:
    """Return a scalar subquery for ``value_col`` from the table's only row, or the row with the lowest ``first_by``."""
    return (
        master.select(F.min_by(value_col, first_by))
        if first_by
        else master.select(value_col)
    ).scalar()
