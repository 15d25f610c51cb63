"""Data retention: age-based purges and cascading deletes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import Expression, is_true, literal
from loadwright.operators.graphs import fold_ancestors, topmost
from loadwright.operators.joins import flag_key_exists
from loadwright.operators.ordering import assign_batch_numbers


def purge_expired(
    df: DataFrame,
    key: str,
    created_col: str,
    today: date,
    retention_days: int = 90,
    batch_size: int = 100,
    max_purges: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Purge rows created more than ``retention_days`` before ``today``; return the retained rows and deleted keys.

    Each purge deletes the ``batch_size`` oldest expired rows and is identified by a 1-based ``purge_no``. Purging
    continues until no expired rows remain or ``max_purges`` is reached.
    """
    is_expired = F.col(created_col) < literal(
        datetime.combine(today, time()) - timedelta(days=retention_days)
    )
    batches = assign_batch_numbers(
        df.where(is_expired).select(key, created_col),
        [],
        [created_col, key],
        batch_size,
    )
    deleted = batches.select(
        key, created_col, (F.col("batch_no") + 1).alias("purge_no")
    )
    if max_purges is None:
        return df.where(F.col(created_col).isNull() | ~is_expired), deleted
    deleted = deleted.where(F.col("purge_no") <= max_purges)
    return df.join(deleted, key, "left_anti"), deleted


@dataclass(frozen=True)
class CascadeDependency:
    """A foreign key from ``column`` to table ``parent`` that cascades deletes to rows matching ``where``."""

    column: str
    parent: str
    where: Expression = "true"


@dataclass(frozen=True)
class DeletionSpec:
    """The rows to delete from one table: those matching ``where`` and those that depend on deleted rows."""

    rows: DataFrame
    key: str
    where: Expression = "false"
    dependencies: Sequence[CascadeDependency] = ()


def cascade_delete(specs: Mapping[str, DeletionSpec]) -> dict[str, DataFrame]:
    """Return each table with a deletion ``cause`` column: ``selected``, ``cascade``, or null for retained rows.

    Tables must be listed after their parent tables. Each may have one self-reference, which cascades to any depth.
    """
    marked_tables: dict[str, DataFrame] = {}
    for name, spec in specs.items():
        self_references = [
            dependency for dependency in spec.dependencies if dependency.parent == name
        ]
        foreign_references = [
            dependency for dependency in spec.dependencies if dependency.parent != name
        ]
        if len(self_references) > 1 or any(
            dependency.parent not in marked_tables for dependency in foreign_references
        ):
            raise ConfigurationError(
                f"'{name}' may depend only on tables listed before it, and once on itself"
            )
        df = spec.rows.withColumn("cause", F.when(is_true(spec.where), "selected"))
        for dependency in foreign_references:
            parent_key = F.when(is_true(dependency.where), F.col(dependency.column))
            deleted_parents = marked_tables[dependency.parent].where(
                "cause IS NOT NULL"
            )
            df = _mark_cascade_deletes(
                df, deleted_parents, {specs[dependency.parent].key: parent_key}
            )
        for dependency in self_references:
            df = _mark_cascade_deletes(
                df, _find_deleted_descendants(df, spec.key, dependency), [spec.key]
            )
        marked_tables[name] = df
    return marked_tables


def _find_deleted_descendants(
    df: DataFrame, key: str, dependency: CascadeDependency
) -> DataFrame:
    """Find the deleted rows and their descendants in a self-referencing table.

    Deleted rows are treated as roots, so a row is deleted if and only if its root is. This also holds within cycles.
    """
    is_deleted = F.col("cause").isNotNull()
    parent_key = F.when(
        ~is_deleted & is_true(dependency.where), F.col(dependency.column)
    )
    edges = df.select(key, parent_key.alias("_parent"), is_deleted.alias("_is_deleted"))
    return fold_ancestors(edges, key, "_parent", {"_is_deleted": topmost}).where(
        "_is_deleted"
    )


def _mark_cascade_deletes(df: DataFrame, deleted: DataFrame, on) -> DataFrame:
    flagged = flag_key_exists(df, deleted, on, "_follows")
    return flagged.withColumn(
        "cause", F.coalesce("cause", F.when(F.col("_follows"), "cascade"))
    ).drop("_follows")
