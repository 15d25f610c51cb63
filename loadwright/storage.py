"""Helpers for the shared checkpoint directory, and file operations that DataFrame readers and writers lack.

All operations use the Hadoop FileSystem API, so any location that Spark can write to is supported.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from loadwright.errors import ConfigurationError


class Materializer(Protocol):
    """Writes a DataFrame once and reads it back. Filters on the ``partition_by`` columns get partition pruning."""

    def __call__(self, rows: DataFrame, *partition_by: str) -> DataFrame: ...


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loadwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/loadwright/{label}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, preserving partitioning and row order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` to temporary Parquet files that are deleted when the application exits.

    Unlike a cache, the files survive executor loss. Reads benefit from column pruning, and Spark chooses join
    strategies based on the actual file sizes.
    """
    spark = rows.sparkSession
    temp_path = new_temp_path(spark, "scratch")
    materialized_df = _write_and_read(spark, rows, temp_path, *partition_by)
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose files are deleted when the ``with`` block exits."""
    temp_dir = new_temp_path(spark, "scratch")
    try:
        yield lambda rows, *partition_by: _write_and_read(
            spark, rows, f"{temp_dir}/{uuid.uuid4().hex}", *partition_by
        )
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        file_system.delete(hadoop_path, True)


def store_with_metric(
    materializer: Materializer, rows: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materializer(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    return store_with_metric(materialize, rows, metric)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority of its file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file listed by ``DataFrame.inputFiles``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return file_system.getFileStatus(hadoop_path).getLen()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically by writing a hidden temporary file and renaming it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _write_and_read(
    spark: SparkSession, rows: DataFrame, path: str, *partition_by: str
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
