"""Partitioned, bucketed Parquet folders, read and written through Spark's catalog.

Spark can join a table on its bucket columns without a shuffle, but gets bucketing metadata only from a catalog. Each
read or write therefore registers an external table for its duration. Dropping that table leaves the files intact, and
no metastore is needed.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright import storage
from loadwright.functions.expressions import quoted

# Spark's placeholder for a null value in a partition folder name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BucketLayout(NamedTuple):
    """A layout with one folder per value of the ``partitions`` columns, each with one file per hash bucket of ``keys``."""

    partitions: Sequence[str]
    keys: Sequence[str]
    buckets: int

    def folder_name(self) -> Column:
        """Return a column with each row's unescaped partition folder name."""
        values = [
            F.coalesce(F.col(quoted(name)).cast("string"), F.lit(NULL_PARTITION))
            for name in self.partitions
        ]
        return F.format_string(
            "/".join(f"{name.replace('%', '%%')}=%s" for name in self.partitions),
            *values,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys so each bucket goes to one task, which writes one file per table partition."""
        return df.repartition(self.buckets, *self.keys)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder as partitioned, bucketed Parquet."""
        writer = (
            df.write.partitionBy(*self.partitions)
            .bucketBy(self.buckets, *self.keys)
            .sortBy(*self.keys)
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=storage.qualify_path(df.sparkSession, path)
            )

    @contextmanager
    def opened(
        self,
        spark: SparkSession,
        schema: StructType,
        root: str,
        paths: Mapping[str, str],
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame over the partitions in ``paths``, which maps folder names to locations under ``root``."""
        partition_columns, keys = (
            ", ".join(map(quoted, names)) for names in (self.partitions, self.keys)
        )
        qualified_root = storage.qualify_path(spark, root)
        paths = {
            folder: qualified_root + path.removeprefix(root)
            for folder, path in paths.items()
        }
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet PARTITIONED BY ({partition_columns})
                CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets:d} BUCKETS LOCATION {_quote_string_literal(qualified_root)}"""
            )
            if paths:
                partition_clauses = (
                    f"PARTITION ({_format_partition_spec(folder)}) LOCATION {_quote_string_literal(path)}"
                    for folder, path in paths.items()
                )
                spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}")
            yield spark.table(table_name).select(*map(quoted, schema.names))


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"loadwright_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _format_partition_spec(folder: str) -> str:
    pairs = (map(unquote, segment.split("=", 1)) for segment in folder.split("/"))
    return ", ".join(
        f"{quoted(name)} = {'NULL' if value == NULL_PARTITION else _quote_string_literal(value)}"
        for name, value in pairs
    )


def _quote_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
