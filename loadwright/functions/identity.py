"""Helpers for composite keys, duplicate detection and deterministic row ids."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions.expressions import all_of, let


def composite_key(key_columns: Sequence[Column]) -> Column:
    """Combine one or more string columns into a single string key. Return null if any of them is null or empty."""
    key = key_columns[0] if len(key_columns) == 1 else F.to_json(F.array(*key_columns))
    return F.when(all_of(column != "" for column in key_columns), key)


def has_duplicates(keys: Column) -> Column:
    """Check whether an array contains duplicate non-null keys."""
    return let(
        F.array_compact(keys),
        lambda non_null_keys: F.size(F.array_distinct(non_null_keys))
        < F.size(non_null_keys),
    )


def row_uid(*key_columns: Column | str) -> Column:
    """Hash a row's key columns into an id. Unlike ``uuid()``, it is stable across task retries and reruns."""
    values = [
        (F.col(column) if isinstance(column, str) else column).cast("string")
        for column in key_columns
    ]
    return F.substring(F.sha2(F.to_json(F.array(*values)), 256), 1, 32)
