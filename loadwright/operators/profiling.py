"""Data profiling: example rows, composite rows, masked samples and column statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.aggregates import latest_non_null
from loadwright.functions.expressions import quoted
from loadwright.functions.masking import mask
from loadwright.operators.joins import join_lookup
from loadwright.operators.ordering import last_per_key, top_n_per_group

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def select_most_complete_rows(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    recency_cols: Sequence[str],
    keep_cols: Sequence[str],
    max_recent_rows: int | None = 40,
) -> DataFrame:
    """Return the row with the most non-null ``columns`` among each group's latest ``max_recent_rows`` (``None``: all).

    The result contains the grouping columns, ``keep_cols`` and the non-null count as ``filled_count``. Ties go to the
    more recent row. Groups with only null values are omitted.
    """
    scored = df.withColumn(
        "filled_count", sum(F.col(name).isNotNull().cast("int") for name in columns)
    )
    if max_recent_rows is not None:
        scored = top_n_per_group(
            scored,
            group_by,
            [f"-{name}" for name in recency_cols],
            max_recent_rows,
            "_age",
        ).drop("_age")
    most_complete = last_per_key(
        scored,
        group_by,
        ["filled_count", *recency_cols],
        [*group_by, *keep_cols, "filled_count"],
    )
    return most_complete.where("filled_count > 0")


def merge_latest_non_null(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    recency_cols: Sequence[str],
) -> DataFrame:
    """Return one row per group with the latest non-null value of each column."""
    if not columns:
        return df.select(*group_by).distinct()
    latest_values = [
        latest_non_null(F.col(quoted(name)), F.struct(*recency_cols)).alias(name)
        for name in columns
    ]
    return df.groupBy(*group_by).agg(*latest_values)


def replace_key_with_label(
    df: DataFrame,
    column: str,
    lookup_df: DataFrame,
    lookup_key: str,
    label_col: str,
    first_by: str,
) -> DataFrame:
    """Replace each key with the label of its first matching lookup row, keeping the key if there is no label."""
    labels = lookup_df.groupBy(lookup_key).agg(
        F.min_by(label_col, first_by).alias("_label")
    )
    return (
        join_lookup(df, labels, {lookup_key: F.col(column)})
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def mask_columns(df: DataFrame, columns: Sequence[str], salt: str) -> DataFrame:
    """Apply format-preserving masking to ``columns``, using a different salt for each column."""
    return df.withColumns(
        {
            name: mask(F.col(name), df.schema[name].dataType, f"{salt}/{name}")
            for name in columns
        }
    )


def profile_columns(
    df: DataFrame, group_by: Mapping[str, Column], columns: Sequence[str]
) -> DataFrame:
    """Compute exact row, null and empty string counts and a ``distinct_estimate`` per group and ``column_name``.

    All columns are profiled in a single pass, and only fixed-size sketches are shuffled.
    """

    def build_profile(name: str) -> Column:
        value = F.col(name)
        # Hash the values first because the HLL sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_PRECISION
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value.cast("string") == "").alias("empty_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    grouped = df.groupBy(*(expr.alias(name) for name, expr in group_by.items()))
    return grouped.agg(F.array(*map(build_profile, columns)).alias("_profiles")).select(
        *group_by, F.inline("_profiles")
    )
