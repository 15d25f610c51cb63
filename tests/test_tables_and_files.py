from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.errors import ConfigurationError, LoadwrightError
from loadwright.session import run_concurrently
from loadwright.sources import tables
from loadwright.sources.files import read_files, write_files
from loadwright.sources.tables import Warehouse, repartition_if_small
from loadwright.sources.uploads import store_files
from tests.hostile_hub import TEXTS
from tests.support import parse_timestamp, bag, make_df


def test_table_is_seeded_from_input_and_persists_across_reopens(spark, tmp_path):
    def open_table():
        return Warehouse(
            spark, str(tmp_path), {"t": make_df("a bigint, b string", (1, "x"))}.get
        ).table("t")

    assert open_table().append(make_df("a int", (2,))).rows == 1
    assert bag(open_table().last_load()) == [(1, "x", "kept"), (2, None, "inserted")]
    open_table().replace(open_table().read().withColumn("a", F.col("a") * 10))
    open_table().append(make_df("a int, c int", (3, 4)), widen=True)
    assert bag(open_table().read()) == [(3, None, 4), (10, "x", None), (20, None, None)]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_partial_write_failure_leaves_table_unchanged(spark, warehouse, write):
    table = warehouse.table("t")
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        getattr(table, write)(
            spark.range(0, 8, 1, 8).selectExpr(
                "IF(id = 7, raise_error('last task'), id) AS id"
            )
        )
    assert bag(table.read()) == [(0,)]


def test_append_with_token_is_idempotent_after_replace(spark, warehouse):
    table = warehouse.table("t")
    table.append(spark.range(1), "batch-1")
    table.replace(table.read())
    assert table.append(spark.range(1), "batch-1").rows == 0
    assert table.read().count() == 1


def test_overwrite_fails_on_concurrent_write_conflict(spark, warehouse):
    table = warehouse.table("t")
    with pytest.raises(LoadwrightError, match="Another writer"), table.new_part(
        spark.range(1).schema, tables.FULL
    ):
        table.append(spark.range(2))
    assert table.read().count() == 2


def test_concurrent_appends_succeed(spark, warehouse):
    table = warehouse.table("t")
    run_concurrently(spark, *[lambda: table.append(spark.range(2))] * 4)
    assert table.read().count() == 8


@pytest.mark.parametrize("name", ["", "..", "../t", "a/b", "_t", "t*"])
def test_unsafe_table_names_are_rejected(warehouse, name):
    with pytest.raises(ConfigurationError):
        warehouse.table(name)


def test_default_warehouse_and_materialized_data_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or storage.get_checkpoint_dir(spark)
    assert checkpoint_dir in Warehouse(spark).root
    assert (
        checkpoint_dir.removeprefix("file:")
        in storage.materialize(spark.range(1)).inputFiles()[0]
    )


def test_only_small_scans_are_repartitioned(spark, tmp_path, monkeypatch):
    spark.range(0, 10_000, 1, 1).write.parquet(str(tmp_path / "a b%"))
    df = spark.read.parquet(str(tmp_path / "a b%"))
    assert (
        repartition_if_small(df).select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(tables, "BYTES_PER_CORE", 1)
    assert repartition_if_small(df) is df


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_values_round_trip_except_empty_strings_in_csv(spark, tmp_path, file_format):
    texts = [*TEXTS, '"', '""', '\\"', "\n", "\r", 'a\0"b', "﻿a", "a b", "x" * 100_000]
    schema = "text string, time timestamp_ntz, amount decimal(18,2), last string"
    df = make_df(
        schema,
        *(
            (
                text,
                parse_timestamp("2024-03-10 02:30:00.000001"),
                Decimal("9999999999999999.99"),
                text,
            )
            for text in texts
        ),
    )
    expected_df = df.replace("", None) if file_format == "csv" else df
    write_files(df, str(tmp_path / "out"), file_format)
    assert bag(read_files(spark, str(tmp_path / "out"), file_format, schema)) == bag(
        expected_df
    )


@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        ("csv", "a,b\n1,x\n"),
        ("csv", "b,a\n1,2\n"),
        ("json", '{"a":1,"b":"x"}'),
        ("json", '{"a":'),
    ],
)
def test_read_fails_on_schema_mismatch_or_malformed_file(
    spark, tmp_path, file_format, content
):
    (tmp_path / "delivery").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_files(spark, str(tmp_path), file_format, "a int, b int").collect()


def test_store_files_preserves_safe_paths_and_prevents_path_traversal(tmp_path):
    paths = ["in/1/Ä b%20.gz", "../2/x", "3/../../y", "/4", "5/" + "n" * 300]
    output_dir = tmp_path / "a b"
    files_df = make_df(
        "name string, data binary", *((path, path.encode()) for path in paths)
    )
    stored_paths = dict(
        bag(
            store_files(files_df, str(output_dir), F.col("name"), "data", ["name"]),
            "name",
            "stored_as",
        )
    )
    assert stored_paths[paths[0]] == paths[0]
    contents_by_path = {
        path.relative_to(output_dir): path.read_text()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert contents_by_path == {Path(stored_paths[path]): path for path in paths}
