"""Shared test helpers."""

import json
import math
from collections import Counter
from datetime import datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.jobs.hub import TABLE_SCHEMAS
from loadwright.sources.tables import Table

# Columns that can hold raw JSON arrays and objects. DuckDB strips their whitespace, so comparisons against it cannot
# verify that whitespace is preserved; test_json_imports and test_json_nodes cover that.
JSON_TEXT_COLUMNS = ("tags", "site_json", "increment_value")


def make_df(schema_ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return SparkSession.active().createDataFrame(table, schema)


def bag(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples sorted in ascending order, nulls first."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def evaluate(column_fn, values: list, column_type: str = "string") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(f"position int, value {column_type}", *enumerate(values))
    return [
        result
        for _, result in sorted(df.select("position", column_fn(df["value"])).collect())
    ]


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
        ),
        path,
    )


def write_hub_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every hub table with the given rows. Omitted tables are empty and omitted columns are null.

    Rows of ``flow_steps`` may include a ``step_config``, which populates ``step_configs`` by default.
    """
    folder.mkdir(parents=True, exist_ok=True)
    tables.setdefault(
        "step_configs",
        [step for step in tables.get("flow_steps", []) if "step_config" in step],
    )
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each hub table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def assert_same_rows(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame and the DuckDB query have the same columns and rows, ignoring row order."""
    expected = connection.sql(sql)
    assert (
        actual.columns == expected.columns
    ), f"columns {actual.columns}, expected {expected.columns}"
    actual_rows = zip(
        *(column.to_pylist() for column in actual.toArrow().columns), strict=True
    )
    strip_whitespace = partial(
        _strip_json_whitespace, [name in JSON_TEXT_COLUMNS for name in actual.columns]
    )
    assert_same_multiset(
        map(strip_whitespace, actual_rows), map(strip_whitespace, expected.fetchall())
    )


def assert_same_multiset(actual, expected) -> None:
    actual = Counter(map(_normalize_value, actual))
    expected = Counter(map(_normalize_value, expected))
    surplus = sorted(actual - expected, key=repr)
    missing = sorted(expected - actual, key=repr)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}\n{len(missing)} missing: {missing[:3]}"


def fail_next_append(
    monkeypatch, table_name: str, *, after_writing: bool = False
) -> None:
    """Make the next append to the given table raise ``OSError``."""
    original_append = Table.append

    def failing_append(table, *args, **kwargs):
        if table.name != table_name:
            return original_append(table, *args, **kwargs)
        monkeypatch.setattr(Table, "append", original_append)
        if after_writing:
            original_append(table, *args, **kwargs)
        raise OSError("the disk is full")

    monkeypatch.setattr(Table, "append", failing_append)


def physical_plan(rows: DataFrame) -> str:
    """Return the current physical plan. After an action on ``rows``, this is the plan that was executed."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


class JsonNumberLiteral(str):
    """A JSON number stored as its original text."""


def load_json(text: str):
    """Parse strict JSON, preserving number literals. Raise ``ValueError`` on invalid input."""

    def reject_constant(name: str):
        raise ValueError(name)

    return json.loads(
        text,
        parse_int=JsonNumberLiteral,
        parse_float=JsonNumberLiteral,
        parse_constant=reject_constant,
    )


def _strip_json_whitespace(applies: list[bool], row: tuple) -> list:
    return [
        (
            "".join(value.split())
            if is_json_column and isinstance(value, str) and set(value) & set("[{")
            else value
        )
        for is_json_column, value in zip(applies, row, strict=True)
    ]


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float) and math.isfinite(value):
        return float(f"{value:.13g}")
    return value
