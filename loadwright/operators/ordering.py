"""Order-dependent operations that stay parallel on skewed data."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from loadwright import storage
from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import is_true, literal
from loadwright.operators.joins import join_lookup

# Sort column names; a "-" prefix means descending. Nulls sort last in both directions.
Order = Sequence[str]

# Maximum group size to sort in a single task.
MAX_WINDOW_ROWS = 100_000
# Highest rank for which Spark applies its window group limit in each task before the shuffle.
MAX_GROUP_LIMIT_RANK = 1000
# Number of sort keys sampled to estimate a page's lower and upper bounds.
PAGE_SAMPLE_ROWS = 10_000


def get_sort_column_names(order_by: Order) -> list[str]:
    return [name.removeprefix("-") for name in order_by]


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return ``columns`` (default: all) from the row with the greatest ``order_by`` per key; nulls sort lowest.

    Uses an aggregation, so each task partially aggregates its rows before the shuffle.
    """
    return _select_row_per_key(rows, keys, order_by, columns or rows.columns, F.max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` per key; nulls sort lowest."""
    return _select_row_per_key(rows, keys, order_by, rows.columns, F.min_by)


def number_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    name: str = "row_no",
    start: int = 0,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a ``bigint`` row number within each group, or across all rows if ``group_by`` is empty.

    Uses a window function if no group exceeds ``max_window_rows``. Otherwise, or without groups, the rows are
    range-partitioned and sorted, and each partition is offset by the row count of the preceding ones. This checkpoints
    every column, so select only the required columns first. ``order_by`` should not produce ties.
    """
    sort_orders = build_sort_orders(order_by)
    if (
        group_by
        and rows.groupBy(*group_by)
        .agg(F.count("*").alias("_rows"))
        .where(f"_rows > {max_window_rows}")
        .isEmpty()
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*group_by).orderBy(*sort_orders)
        )
        return rows.withColumn(name, row_number.cast("bigint") + (start - 1))

    # Range boundaries are sampled, so checkpoint before counting to keep the partitions stable.
    partitioned = storage.checkpoint(
        rows.repartitionByRange(*group_by, *sort_orders)
        .sortWithinPartitions(*group_by, *sort_orders)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_sequence": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy(*group_by, "_slice").agg(
        F.count("*").alias("_rows"), F.min("_sequence").alias("_first")
    )
    with_offsets = (
        _apply_group_offsets(partitioned, partition_stats, group_by)
        if group_by
        else _apply_partition_offsets(partitioned, partition_stats)
    )
    return with_offsets.withColumn(
        name, F.col("_sequence") + F.col("_shift") + start
    ).drop("_slice", "_sequence", "_shift")


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    count: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows of each group with a 1-based ``int`` rank."""
    if count <= MAX_GROUP_LIMIT_RANK:
        ranked = rows.withColumn(
            name,
            F.row_number().over(
                Window.partitionBy(*group_by).orderBy(*build_sort_orders(order_by))
            ),
        )
    else:
        ranked = number_rows(rows, group_by, order_by, name, start=1)
    return ranked.where(F.col(name) <= count).withColumn(name, F.col(name).cast("int"))


def assign_batch_numbers(
    rows: DataFrame, group_by: Sequence[str], order_by: Order, batch_size: int
) -> DataFrame:
    """Split each group into consecutive batches, adding 0-based ``row_no`` and ``batch_no`` columns."""
    if batch_size < 1:
        raise ConfigurationError(f"The batch size must be positive, not {batch_size}")
    return number_rows(rows, group_by, order_by).withColumn(
        "batch_no", F.expr(f"row_no div {int(batch_size)}")
    )


def collect_ordered(value: Column | str, position: Column | str) -> Column:
    """Aggregate values, including nulls, into an array sorted by a unique ``position``. Group size must be bounded."""
    pairs = F.collect_list(
        F.named_struct(F.lit("position"), position, F.lit("value"), value)
    )
    return F.sort_array(pairs)["value"]


def paginate(
    rows: DataFrame,
    order_by: Order,
    limit: int | None = None,
    offset: int | None = None,
    *,
    ordered: bool = True,
) -> DataFrame:
    """Return up to ``limit`` sorted rows starting at ``offset``; a limit of ``None`` or 0 means no limit.

    Spark's built-in offset moves all skipped rows into one task, so it is used only for early pages. For deep pages,
    the rows are first filtered by sort key to roughly the requested range, and only that subset is sorted. The result
    is sorted again only if ``ordered`` is true.
    """
    offset, position = offset or 0, F.col("_position")
    if limit and offset + limit <= MAX_WINDOW_ROWS:
        return rows.orderBy(*build_sort_orders(order_by)).offset(offset).limit(limit)
    if not limit and not offset:
        return rows.orderBy(*build_sort_orders(order_by)) if ordered else rows
    candidates, num_skipped = _narrow_to_rank_range(
        rows, order_by, offset, offset + limit if limit else math.inf
    )
    in_page = (
        position.between(offset, offset + limit - 1) if limit else position >= offset
    )
    page = number_rows(candidates, [], order_by, "_position", start=num_skipped).where(
        in_page
    )
    return (page.orderBy(position) if ordered else page).drop("_position")


def resequence(
    rows: DataFrame,
    group_by: Sequence[str],
    position: str,
    tiebreaker: str,
    start: int = 0,
) -> DataFrame:
    """Renumber the ``position`` column without gaps or ties, placing rows with a null position last."""
    numbered = number_rows(rows, group_by, [position, tiebreaker], "_position", start)
    return numbered.withColumn(
        position, F.col("_position").cast(rows.schema[position].dataType)
    ).drop("_position")


def build_sort_orders(order_by: Order) -> list[Column]:
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in order_by
    ]


def _narrow_to_rank_range(
    rows: DataFrame, order_by: Order, start: int, stop: float
) -> tuple[DataFrame, int]:
    """Return a small superset of the rows ranked in ``[start, stop)`` and the number of rows preceding it.

    The key bounds are only estimated from a sample, so an exact count verifies them before each narrowing step.
    """
    sort_keys, num_rows, num_skipped = get_sort_column_names(order_by), rows.count(), 0
    if not all(
        isinstance(field.dataType, AtomicType)
        for field in rows.select(*sort_keys).schema
    ):
        return rows, num_skipped
    stop = min(stop, num_rows)
    while start < stop and num_rows - (stop - start) > MAX_WINDOW_ROWS:
        sample_df = rows.select(*sort_keys).sample(
            min(PAGE_SAMPLE_ROWS / num_rows, 1.0), seed=num_rows
        )
        sample = (
            sample_df.orderBy(*build_sort_orders(order_by))
            .limit(2 * PAGE_SAMPLE_ROWS)
            .toArrow()
            .to_pylist()
        )
        margin = 2 * math.isqrt(len(sample))
        start_index, stop_index = (
            (rank - num_skipped) * len(sample) // num_rows for rank in (start, stop)
        )
        is_before = (
            _is_beyond_bound(order_by, sample[start_index - margin], -1)
            if start_index > margin
            else F.lit(False)
        )
        is_after = (
            _is_beyond_bound(order_by, sample[stop_index + margin], 1)
            if stop_index + margin < len(sample)
            else F.lit(False)
        )
        num_before, num_after = rows.agg(
            F.count_if(is_before), F.count_if(is_after)
        ).first()
        if (
            num_skipped + num_before > start
            or num_skipped + num_rows - num_after < stop
        ):
            break
        rows, num_skipped, num_rows = (
            rows.where(~is_before & ~is_after),
            num_skipped + num_before,
            num_rows - num_before - num_after,
        )
        if num_before + num_after < num_rows:
            break
    return (rows if start < stop else rows.limit(0)), num_skipped


def _is_beyond_bound(order_by: Order, bound: dict, direction: int) -> Column:
    """Build a predicate for rows that sort before (``direction`` -1) or after (1) the key values in ``bound``."""
    predicate = F.lit(False)
    for sort_spec, name in reversed(
        list(zip(order_by, get_sort_column_names(order_by), strict=True))
    ):
        left, right = (F.col(name), literal(bound[name]))[::direction]
        sorts_after = is_true(
            left < right if sort_spec.startswith("-") else left > right
        )
        predicate = (
            sorts_after
            | (left.isNull() & right.isNotNull())
            | (left.eqNullSafe(right) & predicate)
        )
    return predicate


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    agg_func,
) -> DataFrame:
    value_cols = [name for name in columns if name not in keys]
    if not value_cols:
        return rows.select(*keys).distinct()
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in columns)
    )


def _apply_group_offsets(
    partitioned: DataFrame, partition_stats: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Add the row number offset for each group and partition as ``_shift``.

    Each group has at most one stats row per partition, and no join key spans multiple partitions, which limits skew.
    """
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)) - F.col(
        "_first"
    )
    return join_lookup(
        partitioned,
        partition_stats.select(*group_by, "_slice", offset.alias("_shift")),
        [*group_by, "_slice"],
        nulls_match=True,
    )


def _apply_partition_offsets(
    partitioned: DataFrame, partition_stats: DataFrame
) -> DataFrame:
    """Add the row number offset for each partition as ``_shift``.

    Without groups there is only one offset per partition, few enough to inline in the query plan as a literal.
    """
    sorted_stats = sorted(partition_stats.collect())
    preceding_counts = accumulate((stats["_rows"] for stats in sorted_stats), initial=0)
    offsets = {
        stats["_slice"]: count - stats["_first"]
        for stats, count in zip(sorted_stats, preceding_counts, strict=False)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(index, 0)}L" for index in range(max(offsets, default=0) + 1)
    )
    return partitioned.withColumn("_shift", F.expr(f"array({offsets_sql})[_slice]"))
