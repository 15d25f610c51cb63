"""Merge-on-read tables that support frequent, small updates without a full rewrite per batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loadwright.operators import loads
from loadwright.operators.child_sets import (
    IS_MEMBER,
    get_emptied_sets,
    replace_child_sets,
)
from loadwright.operators.ordering import last_per_key
from loadwright.sources.tables import Table, is_broadcastable

MAX_PENDING = 50


class MergeOnReadTable:
    """A keyed table optimized for frequent, small upserts.

    Rewriting a large table for every small batch is expensive, so an upsert only appends to ``<table>_changes``.
    ``read`` merges the pending changes, and they are compacted into the base table after ``max_pending`` batches.
    The row with the highest ``version`` is kept, so duplicate and out-of-order changes are safe.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        version: Sequence[str],
        max_pending: int = MAX_PENDING,
    ):
        self._table = table
        self._keys = keys
        self._version = version
        self._max_pending = max_pending
        self._changes = table.companion("changes")

    def exists(self) -> bool:
        """Return whether the table has received at least one upsert."""
        return self._changes.exists()

    def upsert(self, rows: DataFrame, token: str) -> None:
        self._changes.append(rows, token, widen=True)
        if self._changes.appends_since_replace() >= self._max_pending:
            self.compact()

    def read(self) -> DataFrame:
        if not self._changes.appends_since_replace():
            return self._table.read()
        changes_df = self._changes.read()
        if not self._table.exists():
            return last_per_key(changes_df, self._keys, self._version)
        base_df = self._table.read().unionByName(
            changes_df.limit(0), allowMissingColumns=True
        )
        options = {
            "nulls_match": True,
            "only_newer": True,
            "small_source": is_broadcastable(changes_df)
            and not is_broadcastable(base_df),
        }
        return loads.upsert(
            base_df, changes_df, self._keys, self._version, **options
        ).drop(loads.ACTION)

    def compact(self) -> None:
        """Merge pending changes into the base table so that direct readers also see them."""
        if self._changes.appends_since_replace():
            self._table.replace(self.read())
            self._changes.replace(self._still_needed(self._changes.read()))

    def _still_needed(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.limit(0)


class MergeOnReadSetTable(MergeOnReadTable):
    """A merge-on-read child table where each change replaces all rows with its ``keys``; see ``replace_child_sets``.

    ``positions`` identify the rows within a set. An emptied set is retained in the change log as a tombstone, so an
    older change cannot restore its rows.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        version: Sequence[str],
        positions: Sequence[str],
        max_pending: int,
    ):
        super().__init__(table, keys, version, max_pending)
        self._row = [*keys, *version, *positions]

    def read(self) -> DataFrame:
        if not self._changes.appends_since_replace():
            return self._table.read()
        changes_df = self._changes.read().dropDuplicates(self._row)
        empty_df = changes_df.drop(IS_MEMBER).limit(0)
        base_df = self._table.read(like=empty_df).unionByName(
            empty_df, allowMissingColumns=True
        )
        return replace_child_sets(
            base_df, changes_df, self._keys, self._version, only_newer=True
        ).drop(loads.ACTION)

    def _still_needed(self, changes_df: DataFrame) -> DataFrame:
        return get_emptied_sets(changes_df, self._keys, self._version)


class RunningTotals:
    """Per-key totals. Each batch appends partial aggregates, which ``read`` and compaction merge with ``combine``."""

    def __init__(
        self,
        table: Table,
        combine: Callable[[DataFrame], DataFrame],
        max_pending: int = MAX_PENDING,
    ):
        self._table = table
        self._combine = combine
        self._max_pending = max_pending

    def exists(self) -> bool:
        return self._table.exists()

    def add(self, aggregates_df: DataFrame, token: str) -> None:
        self._table.append(aggregates_df, token)
        if self._table.appends_since_replace() >= self._max_pending:
            self.compact()

    def read(self) -> DataFrame:
        return self._combine(self._table.read())

    def compact(self) -> None:
        """Rewrite the table with one row per key so that direct readers also see the totals."""
        if self._table.appends_since_replace():
            self._table.replace(self.read())
