"""Row-level checks, batch-level validation and duplicate key detection."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import (
    Expression,
    all_of,
    any_of,
    is_true,
    matching_labels,
)
from loadwright.functions.text import fill_template, is_empty
from loadwright.operators.joins import join_lookup, keep_listed

PASSED = "passed"
STOPPED = "stopped"
NO_ROWS_LEFT = "no_rows_left"
DUPLICATE_POLICIES = ("error", "warn")


@dataclass(frozen=True)
class Check:
    """A row-level check that fails when ``fails_when`` is true; a null condition passes.

    A failing row is flagged, or removed if ``removes`` is set. With ``stops`` it also fails its whole batch.
    ``message`` is a template filled from the row's columns. ``flag`` names a dedicated flag column for this check.
    """

    name: str
    fails_when: Expression
    removes: bool = False
    stops: bool = False
    message: str | None = None
    severity: str = "warning"
    flag: str | None = None

    @property
    def was_failed(self) -> Column:
        """Whether the row failed this check. Only available on the output of ``apply_checks``."""
        return F.col(f"`_failed_{self.name}`")


def apply_checks(
    df: DataFrame,
    checks: Sequence[Check],
    flag: str = "is_valid",
    invalid_value: Any = False,
    valid_value: Any = True,
) -> DataFrame:
    """Apply checks in order in a single pass, keeping all rows and recording the results in three columns.

    ``failed_checks`` lists the checks a row failed. ``removed_by`` names the check that removed it; later checks skip
    that row. ``flag`` is set to ``invalid_value`` when a flag-only check fails and otherwise keeps its value.
    """
    if len({check.name for check in checks}) < len(checks):
        raise ConfigurationError("Every check needs a name of its own")
    flags = dict.fromkeys(
        [flag, *(check.flag or flag for check in checks)], F.lit(valid_value)
    )
    defaults = {**flags, "removed_by": F.lit(None).cast("string")}
    df = df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )
    for check in checks:
        failed = F.col("removed_by").isNull() & is_true(check.fails_when)
        column, value = (
            ("removed_by", check.name)
            if check.removes
            else (check.flag or flag, invalid_value)
        )
        df = df.withColumns(
            {
                f"_failed_{check.name}": failed,
                column: F.when(failed, value).otherwise(F.col(column)),
            }
        )
    return df.withColumn(
        "failed_checks",
        matching_labels((check.name, check.was_failed) for check in checks),
    )


def get_remaining_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that no check removed."""
    return drop_check_markers(checked_df.where("removed_by IS NULL")).drop("removed_by")


def get_removed_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows that a check removed, with the check's name in ``removed_by``."""
    return drop_check_markers(checked_df.where("removed_by IS NOT NULL"))


def evaluate_batches(
    checked_df: DataFrame, checks: Sequence[Check], batch_keys: Sequence[str]
) -> DataFrame:
    """Return one row per batch with ``rows_in``, ``<check>_hits``, ``rows_left``, ``verdict`` and ``rows_written``.

    A batch passes unless all its rows were removed or a check with ``stops`` failed.
    """
    failure_counts = [
        F.count_if(check.was_failed).alias(f"{check.name}_hits") for check in checks
    ]
    remaining_count = F.count_if(F.col("removed_by").isNull()).alias("rows_left")
    is_stopped = any_of(
        F.col(f"`{check.name}_hits`") > 0 for check in checks if check.stops
    )
    return (
        checked_df.groupBy(*batch_keys)
        .agg(F.count("*").alias("rows_in"), *failure_counts, remaining_count)
        .withColumn(
            "verdict",
            F.when(F.col("rows_left") == 0, NO_ROWS_LEFT)
            .when(is_stopped, STOPPED)
            .otherwise(PASSED),
        )
        .withColumn(
            "rows_written",
            F.when(F.col("verdict") == PASSED, F.col("rows_left")).otherwise(0),
        )
    )


def get_passed_rows(
    checked_df: DataFrame, batch_results: DataFrame, batch_keys: Sequence[str]
) -> DataFrame:
    """Return the remaining rows of the batches that passed validation."""
    return keep_listed(
        get_remaining_rows(checked_df),
        batch_results.where(F.col("verdict") == PASSED),
        batch_keys,
        nulls_match=True,
    )


def build_failure_messages(
    checked_df: DataFrame, checks: Sequence[Check], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per failing row and check, with ``keep_columns``, ``check_name``, ``severity`` and ``message``."""

    def build_failure_struct(check: Check) -> Column:
        suffix = "(REMOVED)" if check.removes else "(Marked as INVALID)"
        message = fill_template(
            f"{check.message or f'Check {check.name} failed'} {suffix}"
        )
        metadata = [
            F.lit(check.name).alias("check_name"),
            F.lit(check.severity).alias("severity"),
        ]
        return F.when(check.was_failed, F.struct(*metadata, message.alias("message")))

    failed_df = checked_df.where(any_of(check.was_failed for check in checks))
    return failed_df.select(
        *keep_columns, F.inline(F.array(*map(build_failure_struct, checks)))
    ).where("check_name IS NOT NULL")


def duplicate_keys(
    df: DataFrame,
    batch_keys: Sequence[str],
    keys: Sequence[str],
    position: str = "row_no",
) -> DataFrame:
    """Return rows whose non-empty key is duplicated within their batch, with ``copies`` and ``first_<position>``."""
    keyed_df = df.where(all_of(~is_empty(F.col(name)) for name in keys))
    key_counts = keyed_df.groupBy(*batch_keys, *keys).agg(
        F.count("*").alias("copies"), F.min(position).alias(f"first_{position}")
    )
    return join_lookup(
        keyed_df,
        key_counts.where("copies > 1"),
        [*batch_keys, *keys],
        "inner",
        nulls_match=True,
    )


def drop_check_markers(checked_df: DataFrame) -> DataFrame:
    """Drop the internal marker columns used by ``Check.was_failed``."""
    return checked_df.drop(
        *(name for name in checked_df.columns if name.startswith("_failed_"))
    )
