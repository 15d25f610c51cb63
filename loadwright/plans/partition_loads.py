"""Keyed loads that rewrite only the affected partitions.

The target has one directory per partition and is bucketed by key. A load scans only the key columns of all partitions
to find matching rows, applies its load mode to those rows, and rewrites each partition with an insert, update or
delete. Only the incoming batch is shuffled, regardless of its size.

New partitions are written alongside the old ones and swapped in atomically. A row that moves between partitions is
therefore never duplicated or lost, even after a crash, and no file is ever modified or deleted.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadwright import storage
from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import any_of, literal
from loadwright.operators import loads
from loadwright.operators.joins import join_lookup, keep_listed
from loadwright.operators.loads import ACTION, INSERTED, KEPT, UPDATED
from loadwright.plans.flow import RunContext
from loadwright.plans.load_modes import ARRIVAL_ORDER_COLUMN, KeyedMode
from loadwright.plans.run_log import utc_now
from loadwright.session import temporary_settings
from loadwright.sources.buckets import BucketLayout
from loadwright.sources.tables import (
    BYTES_PER_CORE,
    FULL,
    SWAPPED,
    Table,
    WriteResult,
    estimate_size_bytes,
    validate_partition_columns,
)

BYTES_PER_BUCKET = 4 * 2**30
MAX_DEFAULT_BUCKETS = 2**15

# Force a bucketed scan so each task reads a whole bucket and repeated rewrites don't accumulate small files.
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}
_FOUND = "found"
_ACTIONS = (_FOUND, INSERTED, UPDATED, KEPT)


@dataclass(frozen=True)
class Partitioning:
    """Partitioning and bucketing configuration for a keyed load.

    ``columns`` maps each partition column to a SQL expression on the target, such as ``trunc(order_date, 'month')``.

    ``buckets`` limits how many tasks can process the target. By default it is derived from the table size and increased
    once the table needs four times as many. Applying a layout requires a full rewrite: on the first load, after such
    growth, and after a layout change or a different kind of write.

    ``skip_unchanged`` is intended for sources that deliver full snapshots. A key whose rows would differ only in the
    run's audit columns keeps its existing audit values, is not counted as updated, and triggers no rewrite.
    """

    columns: Mapping[str, str]
    buckets: int | None = None
    skip_unchanged: bool = False

    def __post_init__(self):
        if not self.columns or (self.buckets is not None and self.buckets < 1):
            raise ConfigurationError(
                "A partitioning needs at least one column and one bucket"
            )

    def write(
        self, run: RunContext, table: Table, rows: DataFrame, mode: KeyedMode
    ) -> WriteResult:
        """Call ``load`` and record the rewritten partitions in ``<table>_partitions`` with this run's IDs."""
        write_result, partition_stats = self.load(table, rows, mode, list(run.stamps()))
        audit_values = {**run.stamps(), "loaded_on": literal(utc_now())}
        table.companion("partitions").append(
            partition_stats.coalesce(1).withColumns(audit_values), widen=True
        )
        return write_result

    def load(
        self,
        table: Table,
        rows: DataFrame,
        mode: KeyedMode,
        audit_columns: Sequence[str] = (),
    ) -> tuple[WriteResult, DataFrame]:
        """Load mapped rows, matching their keys across all partitions. ``audit_columns`` identify the run.

        Return the write result and the ``found``, ``inserted`` and ``updated`` row counts per rewritten partition.
        """
        spark = table.spark
        current_df = self._placed(table.read(like=rows.drop(ARRIVAL_ORDER_COLUMN)))
        stored_schema = StructType(
            [*current_df.schema, StructField(ACTION, StringType())]
        )
        with storage.scratch_space(spark) as materialize:
            null_key_metric = F.some(any_of(map(F.isnull, mode.keys)))
            rows, has_null_key = storage.store_with_metric(
                materialize,
                loads.cast_keys_to_target(rows, current_df, mode.keys),
                null_key_metric,
            )
            layout = self._lay_out(
                table,
                current_df,
                mode,
                estimate_size_bytes(current_df) + estimate_size_bytes(rows),
            )
            with table.new_part(
                stored_schema, SWAPPED, self._token(layout), layout.partitions
            ) as path:
                partition_paths = table.partition_paths()
                with layout.opened(
                    spark, current_df.schema, table.path, partition_paths
                ) as target:
                    retained_df, matched_df, changed_df = self._apply(
                        target,
                        rows,
                        has_null_key,
                        mode,
                        audit_columns,
                        layout,
                        materialize,
                    )
                    with temporary_settings(spark, _BUCKETED_SCAN_SETTINGS):
                        layout.write(
                            retained_df.withColumn(ACTION, F.lit(KEPT)).unionByName(
                                layout.deal(changed_df)
                            ),
                            path,
                        )
                partition_stats = _count_per_partition(matched_df, changed_df, layout)
                counts = partition_stats.toArrow()
                # A partition with no remaining rows is replaced by an empty directory.
                affected_partitions = set(counts["folder"].to_pylist())
                for name in filter(
                    lambda name: unquote(name) in affected_partitions, partition_paths
                ):
                    storage.make_folder(spark, f"{path}/{name}")
        matched, inserted, updated, unchanged = (
            sum(counts[action].to_pylist()) for action in _ACTIONS
        )
        write_result = WriteResult(
            inserted + updated, inserted, updated, deleted=matched - updated - unchanged
        )
        return write_result, spark.createDataFrame(counts, partition_stats.schema).drop(
            "folder", KEPT
        )

    def _apply(
        self,
        target: DataFrame,
        rows: DataFrame,
        has_null_key: bool,
        mode: KeyedMode,
        audit_columns: Sequence[str],
        layout: BucketLayout,
        materialize: storage.Materializer,
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the retained rows of the affected partitions, the matched target rows, and their replacements."""
        # Partition the keys to match the target's buckets; otherwise Spark might shuffle the target for the join.
        keys = layout.deal(rows.select(*mode.keys).distinct())
        nulls_match = mode.nulls_match and has_null_key

        def build_partition_filter(df: DataFrame) -> Column:
            partition_dir = layout.folder_name()
            return partition_dir.isin(
                [name for (name,) in df.select(partition_dir).distinct().collect()]
            )

        in_matched_partition = build_partition_filter(
            _bucketed_join(target, keys, "left_semi", nulls_match)
        )
        matched_df = materialize(
            _bucketed_join(
                target.where(in_matched_partition), keys, "left_semi", nulls_match
            )
        )
        changed_df = materialize(self._placed(mode.next_state(matched_df, rows)))
        if self.skip_unchanged:
            changed_keys = materialize(
                loads.find_changed_keys(
                    matched_df, changed_df, mode.keys, audit_columns
                )
            )
            matched_df, changed_df = (
                keep_listed(df, changed_keys, mode.keys, nulls_match=True)
                for df in (matched_df, changed_df)
            )
            matched_df, changed_df, keys = (
                materialize(matched_df.select(*layout.partitions)),
                materialize(changed_df),
                layout.deal(changed_keys),
            )
            in_matched_partition = build_partition_filter(matched_df)
        affected_df = target.where(
            in_matched_partition | build_partition_filter(changed_df)
        )
        return (
            _bucketed_join(affected_df, keys, "left_anti", nulls_match),
            matched_df,
            changed_df,
        )

    def _lay_out(
        self, table: Table, current_df: DataFrame, mode: KeyedMode, size: int
    ) -> BucketLayout:
        """Return the table's bucket layout, first rewriting the table if it has no suitable layout."""
        token = table.layout_token()
        parallelism = table.spark.sparkContext.defaultParallelism
        required_buckets = min(
            max(min(parallelism, size // BYTES_PER_CORE + 1), size // BYTES_PER_BUCKET),
            MAX_DEFAULT_BUCKETS,
        )
        layout = BucketLayout(
            list(self.columns), mode.keys, self.buckets or _parse_bucket_count(token)
        )
        if token == self._token(layout) and (
            self.buckets or required_buckets < 4 * layout.buckets
        ):
            return layout
        layout = layout._replace(buckets=self.buckets or required_buckets)
        validate_partition_columns(current_df, layout.partitions)
        with table.new_part(
            current_df.schema, FULL, self._token(layout), layout.partitions
        ) as path:
            layout.write(layout.deal(self._placed(table.read(like=current_df))), path)
        return layout

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: F.expr(expr) for name, expr in self.columns.items()}
        )

    def _token(self, layout: BucketLayout) -> str:
        digest = hashlib.sha256(
            repr((list(self.columns.items()), list(layout.keys))).encode()
        ).hexdigest()[:12]
        return f"buckets.{digest}.{layout.buckets}"


def _count_per_partition(
    matched_df: DataFrame, changed_df: DataFrame, layout: BucketLayout
) -> DataFrame:
    actions_df = changed_df.select(*layout.partitions, ACTION).union(
        matched_df.select(*layout.partitions, F.lit(_FOUND))
    )
    count_exprs = [
        F.count_if(F.col(ACTION) == action).alias(action) for action in _ACTIONS
    ]
    return (
        actions_df.groupBy(*layout.partitions)
        .agg(*count_exprs)
        .withColumn("folder", layout.folder_name())
    )


def _parse_bucket_count(token: str | None) -> int:
    return (
        int(token.rpartition(".")[2]) if token and token.startswith("buckets.") else 0
    )


def _bucketed_join(
    target: DataFrame, keys: DataFrame, how: str, nulls_match: bool
) -> DataFrame:
    """Join ``target`` to ``keys``. Null-safe joins can't use buckets, so the few null keys are joined separately."""
    if not nulls_match:
        return target.join(keys, keys.columns, how).select(*target.columns)
    has_null_key = any_of(map(F.isnull, keys.columns))
    null_key_df = join_lookup(
        target.where(has_null_key),
        keys.where(has_null_key),
        keys.columns,
        how,
        nulls_match=True,
    )
    return _bucketed_join(target.where(~has_null_key), keys, how, False).unionByName(
        null_key_df
    )
