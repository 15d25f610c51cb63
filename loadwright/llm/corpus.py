"""DataFrame helpers shared by the text operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.errors import ConfigurationError
from loadwright.operators.joins import join_lookup
from loadwright.operators.ordering import number_rows
from loadwright.session import temporary_settings

MAX_BROADCAST_BYTES = 32 * 2**20
SPAN_BYTES = 32
_ROW_OVERHEAD_BYTES = 64

_SCRATCH_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def validate_range(
    name: str, value: float, least: float, most: float = float("inf")
) -> None:
    """Raise ``ConfigurationError`` if ``value`` is outside the inclusive range."""
    if not least <= value <= most:
        raise ConfigurationError(
            f"{name} must be between {least} and {most}, not {value}"
        )


@contextmanager
def workspace(
    spark: SparkSession, batch_bytes: int = 8 * 2**20
) -> Iterator[storage.Materializer]:
    """Yield a function that materializes intermediate tables in shared storage until the ``with`` block exits.

    Inside the block, shuffle files are deleted as soon as their result is materialized, so an operator needs disk space
    for its largest step rather than all steps combined. Arrow batches for Python tasks are capped at ``batch_bytes``.
    """
    settings = {
        **_SCRATCH_SETTINGS,
        "spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes),
    }
    with temporary_settings(spark, settings), storage.scratch_space(
        spark
    ) as materialize:
        yield materialize


def add_doc_key(docs: DataFrame) -> DataFrame:
    """Add ``doc``, a unique, non-null ``bigint`` key that preserves the order of ``doc_id``.

    Columns other than ``doc_id`` and ``text`` get internal names to avoid collisions with operator columns;
    ``select_with_results`` restores them. The table is only sorted and materialized if it has null or duplicate ids.
    """
    corpus = docs.toDF(*_internal_column_names(docs))
    if (
        corpus.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").count()
        == 0
    ):
        return corpus.withColumn("doc", F.col("doc_id").cast("bigint"))
    ordered = corpus.withColumn("doc", F.monotonically_increasing_id()).orderBy(
        F.asc_nulls_last("doc_id"), F.md5("text"), "doc"
    )
    return storage.materialize(
        ordered.withColumn("doc", F.monotonically_increasing_id())
    )


def select_with_results(
    corpus: DataFrame, docs: DataFrame, *names: str, **computed: Column
) -> DataFrame:
    """From an ``add_doc_key`` corpus, select the columns of ``docs`` under their original names, then the results."""
    results = {name: F.col(name) for name in names} | computed
    columns = [
        (
            results.get(name, F.col(internal_name))
            if name == "text"
            else F.col(internal_name)
        ).alias(name)
        for internal_name, name in zip(
            _internal_column_names(docs), docs.columns, strict=True
        )
        if name == "text" or name.lower() not in results
    ]
    return corpus.select(
        *columns,
        *(value.alias(name) for name, value in results.items() if name != "text"),
    )


def fits_broadcast(rows: DataFrame, row_bytes: Column) -> bool:
    """Measure whether ``rows``, with ``row_bytes`` of payload per row, is small enough to broadcast."""
    return (
        rows.agg(F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def join_with_size_check(
    corpus: DataFrame, findings: DataFrame, how: str, row_bytes: Column | int = 0
) -> DataFrame:
    """Join materialized ``findings`` on ``doc``, broadcasting them if small enough to avoid shuffling the texts."""
    return corpus.join(
        (
            F.broadcast(findings)
            if fits_broadcast(findings, F.lit(row_bytes))
            else findings
        ),
        "doc",
        how,
    )


def join_lookup_with_size_check(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a materialized lookup table with unique keys. Broadcast it if small enough, to avoid shuffling hot keys."""
    can_broadcast = fits_broadcast(lookup, F.octet_length(F.to_json(F.struct("*"))))
    return join_lookup(
        rows, F.broadcast(lookup) if can_broadcast else lookup, keys, how
    )


def merge_spans(spans: DataFrame, *group_columns: str) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) spans, grouped by ``doc`` and ``group_columns``."""
    keys = ["doc", *group_columns]
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        previous_max_end.isNull() | (previous_max_end < F.col("start")), F.col("start")
    )
    flagged = spans.repartition("doc").withColumn("opening", merged_start)
    with_merged_start = flagged.withColumn(
        "start", F.max("opening").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return with_merged_start.groupBy(*keys, "start").agg(F.max("end").alias("end"))


def collect_spans_per_document(spans: DataFrame) -> DataFrame:
    """Collect a sorted ``spans`` array for each ``doc``. The array's size is bounded by the document's length."""
    return spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def allocate_by_rank(
    rows: DataFrame, group_column: str, order_by: Sequence[str], allocations: pa.Table
) -> DataFrame:
    """Rank rows within each group and join each row to the allocation whose range contains its rank.

    ``allocations`` has the group column, ``first_rank``, ``count`` and any other columns. ``place`` is the row's offset
    within its allocation. Large groups are ranked across multiple tasks.
    """
    ranked = number_rows(rows, [group_column], order_by, "rank", max_window_rows=0)
    allocations_df = rows.sparkSession.createDataFrame(allocations)
    joined = ranked.join(
        (
            F.broadcast(allocations_df)
            if allocations.nbytes <= MAX_BROADCAST_BYTES
            else allocations_df
        ),
        group_column,
    )
    return joined.withColumn("place", F.col("rank") - F.col("first_rank")).where(
        "place >= 0 AND place < count"
    )


def _internal_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"extra_{index}"
        for index, name in enumerate(docs.columns)
    ]
