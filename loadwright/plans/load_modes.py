"""Load modes for writing a step's output to its target table. Every mode updates the table in one atomic write.

``order_by`` sets the precedence of rows with duplicate keys and can name any source column, mapped or not. Without it,
rows are ordered by their own values, which is arbitrary but deterministic. ``partition_by`` writes one directory per
value, such as per run or day, which enables partition pruning on later reads.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import Expression
from loadwright.operators import loads
from loadwright.operators.child_sets import IS_MEMBER, replace_child_sets
from loadwright.operators.conditional_merge import (
    MATCH_COUNT,
    Match,
    describe_conflicts,
    merge_on_condition,
)
from loadwright.operators.intervals import (
    SOURCE_ID,
    TARGET_ID,
    OverlapCondition,
    find_conflicting_pairs,
    find_overlapping_pairs,
    merge_pairs,
)
from loadwright.operators.joins import drop_listed, keep_listed
from loadwright.session import run_concurrently
from loadwright.sources.tables import Table, WriteResult, is_broadcastable

ARRIVAL_ORDER_COLUMN = "_arrival"


@dataclass(frozen=True, kw_only=True)
class LoadMode:
    order_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def arrival(self) -> dict[str, Column]:
        """Return the ordering column, if any, that must be carried through mapping to preserve source row order."""
        return {ARRIVAL_ORDER_COLUMN: F.struct(*self.order_by)} if self.order_by else {}

    def write(self, table: Table, source_df: DataFrame) -> WriteResult:
        """Load mapped rows, creating the table from their schema if it does not exist."""
        return table.replace(
            self.next_state(
                table.read(like=source_df.drop(ARRIVAL_ORDER_COLUMN)), source_df
            ),
            partition_by=self.partition_by,
        )

    def next_state(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        """Return the target's contents after the load, with an ``_action`` for each row."""
        raise ConfigurationError(
            f"{type(self).__name__} cannot be combined with other changes"
        )

    def split(
        self, target_df: DataFrame, source_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split the target into the rows that ``next_state`` needs and the rows guaranteed to be unaffected."""
        return target_df, target_df.limit(0)


@dataclass(frozen=True, kw_only=True)
class KeyedMode(LoadMode):
    """Base class for modes that only affect target rows matching a source row on ``keys``."""

    keys: Sequence[str]

    @property
    def nulls_match(self) -> bool:
        return False

    def split(
        self, target_df: DataFrame, source_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        keys_df = loads.cast_keys_to_target(source_df, target_df, self.keys)
        return tuple(
            filter_fn(target_df, keys_df, self.keys, nulls_match=self.nulls_match)
            for filter_fn in (keep_listed, drop_listed)
        )


@dataclass(frozen=True, kw_only=True)
class Append(LoadMode):
    """Append all rows. Repeating an append with the same idempotency ``token`` is a no-op."""

    token: str | None = None

    def write(self, table: Table, source_df: DataFrame) -> WriteResult:
        return table.append(
            source_df.drop(ARRIVAL_ORDER_COLUMN),
            self.token,
            partition_by=self.partition_by,
        )

    def next_state(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return loads.append(target_df, source_df.drop(ARRIVAL_ORDER_COLUMN))

    def split(
        self, target_df: DataFrame, source_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return target_df.limit(0), target_df


@dataclass(frozen=True, kw_only=True)
class Overwrite(LoadMode):
    """Overwrite the entire table with the source rows."""

    def write(self, table: Table, source_df: DataFrame) -> WriteResult:
        return table.replace(
            source_df.drop(ARRIVAL_ORDER_COLUMN), partition_by=self.partition_by
        )


@dataclass(frozen=True, kw_only=True)
class Upsert(KeyedMode):
    """Update the rows that match on ``keys`` and insert the rest; see ``operators.loads.upsert``.

    Set ``unique_source`` if source keys are guaranteed to be unique, to avoid finding the latest row per key.
    """

    nulls_match: bool = True
    insert_only: Sequence[str] = ()
    unique_source: bool = False

    def next_state(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        updates_df, order_by = (
            (source_df.drop(ARRIVAL_ORDER_COLUMN), self.keys)
            if self.unique_source
            else (_ensure_arrival_order(source_df), [ARRIVAL_ORDER_COLUMN])
        )
        return loads.upsert(
            target_df,
            updates_df,
            self.keys,
            order_by,
            nulls_match=self.nulls_match,
            insert_only=self.insert_only,
            small_source=_should_broadcast_source(target_df, source_df),
        )


@dataclass(frozen=True, kw_only=True)
class Merge(KeyedMode):
    """Merge on ``keys``. Multiple matches for one target row are an error unless ``order_by`` selects the latest.

    Set ``hot_keys`` if the source may be heavily skewed toward a key that is not in the target.
    """

    hot_keys: bool = False

    def next_state(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        if self.order_by:
            return loads.upsert(target_df, source_df, self.keys, [ARRIVAL_ORDER_COLUMN])
        return loads.merge(
            target_df,
            source_df,
            self.keys,
            two_joins=self.hot_keys or _should_broadcast_source(target_df, source_df),
        )


@dataclass(frozen=True, kw_only=True)
class Update(KeyedMode):
    """Update the rows that match on ``keys``, ignoring unmatched source rows."""

    def next_state(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return loads.update_from(
            target_df, source_df.drop(ARRIVAL_ORDER_COLUMN), self.keys
        )


@dataclass(frozen=True, kw_only=True)
class Delete(KeyedMode):
    """Delete the rows that match on ``keys``."""

    def write(self, table: Table, source_df: DataFrame) -> WriteResult:
        return _write_and_count_deletes(
            table, lambda: LoadMode.write(self, table, source_df)
        )

    def next_state(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return loads.delete(target_df, source_df, self.keys)


@dataclass(frozen=True, kw_only=True)
class Replace(LoadMode):
    """Insert each row after deleting the rows that conflict with it on any of the ``unique_keys``."""

    unique_keys: Sequence[Sequence[str]]
    defaults: Mapping[str, Expression] = field(default_factory=dict)

    def write(self, table: Table, source_df: DataFrame) -> WriteResult:
        return _write_and_count_deletes(
            table, lambda: LoadMode.write(self, table, source_df)
        )

    def next_state(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        def materialize_all(dfs: list[DataFrame]) -> list[DataFrame]:
            return run_concurrently(
                source_df.sparkSession,
                *(partial(storage.materialize, df) for df in dfs),
            )

        return loads.replace(
            target_df,
            _ensure_arrival_order(source_df),
            self.unique_keys,
            [ARRIVAL_ORDER_COLUMN],
            self.defaults,
            materialize_all,
        )


@dataclass(frozen=True, kw_only=True)
class ReplaceSets(KeyedMode):
    """Replace all target rows that match on ``keys`` with the source rows for those keys; see ``replace_child_sets``.

    Here ``order_by`` orders versions of a set rather than individual rows: all rows of the latest version are loaded.
    """

    @property
    def nulls_match(self) -> bool:
        return True

    def write(self, table: Table, source_df: DataFrame) -> WriteResult:
        return _write_and_count_deletes(
            table, lambda: LoadMode.write(self, table, source_df)
        )

    def next_state(self, target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return replace_child_sets(
            target_df.drop(IS_MEMBER), source_df, self.keys, list(self.arrival())
        )


@dataclass(frozen=True, kw_only=True)
class InsertIgnore(LoadMode):
    """Append the first row for each key that is not already in the table. Existing files are not rewritten."""

    keys: Sequence[str]

    def write(self, table: Table, source_df: DataFrame) -> WriteResult:
        target_df = table.read(like=source_df.drop(ARRIVAL_ORDER_COLUMN))
        return table.append(
            loads.find_rows_to_insert(
                target_df,
                _ensure_arrival_order(source_df),
                self.keys,
                [ARRIVAL_ORDER_COLUMN],
            ),
            partition_by=self.partition_by,
        )


@dataclass(frozen=True, kw_only=True)
class MergeOnCondition(LoadMode):
    """Merge rows that satisfy any of the ``alternatives``, updating all mapped columns not used in those conditions.

    Target rows that match multiple source rows are left unchanged and reported in ``<target>_conflicts``.
    """

    alternatives: Sequence[Match]

    def write(self, table: Table, source_df: DataFrame) -> WriteResult:
        staged_df = storage.materialize(source_df.drop(ARRIVAL_ORDER_COLUMN))
        match_cols = {
            name
            for match in self.alternatives
            for name in (*match.equal, *match.within_days)
        }
        update_cols = [name for name in staged_df.columns if name not in match_cols]
        write_result = table.replace(
            merge_on_condition(
                table.read(like=staged_df), staged_df, self.alternatives, update_cols
            ),
            partition_by=self.partition_by,
        )
        table.companion("conflicts").replace(
            describe_conflicts(table.last_load(), staged_df, self.alternatives)
        )
        return write_result


@dataclass(frozen=True, kw_only=True)
class MergeOnOverlap(LoadMode):
    """Merge rows that satisfy the ``overlap`` condition, setting the ``update`` columns; see ``operators.intervals``.

    Target rows that match multiple source rows are left unchanged. ``<target>_conflicts`` pairs each one, serialized as
    JSON in ``target_row``, with every matching source row. ``identity`` lists columns that identify distinct target
    rows, which avoids reading and shuffling the remaining columns to find matches.
    """

    overlap: OverlapCondition
    update: Sequence[str]
    identity: Sequence[str] = ()

    def write(self, table: Table, source_df: DataFrame) -> WriteResult:
        target_df = table.read(like=source_df.drop(ARRIVAL_ORDER_COLUMN))
        target_df = target_df.withColumn(
            TARGET_ID,
            F.to_json(F.struct(*self.identity or "*"), loads.LOSSLESS_JSON_OPTIONS),
        )
        with storage.scratch_space(table.spark) as materialize:
            staged_df = materialize(
                source_df.drop(ARRIVAL_ORDER_COLUMN).withColumn(
                    SOURCE_ID, F.monotonically_increasing_id()
                )
            )
            pairs_df = materialize(
                find_overlapping_pairs(target_df, staged_df, self.overlap).distinct()
            )
            write_result = table.replace(
                merge_pairs(target_df, staged_df, pairs_df, self.update),
                partition_by=self.partition_by,
            )
            column_renames = {TARGET_ID: "target_row", MATCH_COUNT: "target_matches"}
            table.companion("conflicts").replace(
                find_conflicting_pairs(staged_df, pairs_df).withColumnsRenamed(
                    column_renames
                )
            )
        return write_result


def _write_and_count_deletes(
    table: Table, write_fn: Callable[[], WriteResult]
) -> WriteResult:
    """Run a write and add the deleted row count to its result.

    Existing rows are counted concurrently, using file footers.
    """
    write_result, count_before = run_concurrently(
        table.spark, write_fn, table.read().count if table.exists() else int
    )
    return replace(
        write_result, deleted=count_before + write_result.inserted - write_result.rows
    )


def _should_broadcast_source(target_df: DataFrame, source_df: DataFrame) -> bool:
    """Return whether broadcasting the source would avoid shuffling a larger target."""
    return not is_broadcastable(target_df) and is_broadcastable(source_df)


def _ensure_arrival_order(df: DataFrame) -> DataFrame:
    return (
        df
        if ARRIVAL_ORDER_COLUMN in df.columns
        else df.distinct().withColumn(ARRIVAL_ORDER_COLUMN, F.struct("*"))
    )
