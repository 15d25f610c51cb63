"""Parquet tables with atomic writes, and a warehouse that resolves them by name.

Spark cannot overwrite a Parquet folder while reading it, and a failed append leaves orphaned files. Each write
therefore goes to a new *part* folder and is committed by a marker file containing its schema. A table consists of its
latest full part plus the parts appended since. Nothing is deleted. Appends may run concurrently, but an overwrite
requires exclusive write access.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright import storage
from loadwright.errors import ConfigurationError, LoadwrightError
from loadwright.functions.expressions import quoted
from loadwright.operators.loads import (
    ACTION,
    INSERTED,
    KEPT,
    UPDATED,
    conform_to_schema,
)

# A swapped part overwrites only the partitions it has a folder for, like a dynamic partition overwrite.
FULL = "full"
APPENDED = "appended"
SWAPPED = "swapped"
TABLE_NAME_PATTERN = re.compile(r"[^\W_][\w.-]*")
# Below this threshold, the data per core may be smaller than one Parquet row group, which is not splittable.
BYTES_PER_CORE = 32 * 2**20

InputResolver = Callable[[str], DataFrame | None]


@dataclass(frozen=True)
class WriteResult:
    """Row counts for a write: total written, inserted, updated and deleted."""

    rows: int
    inserted: int
    updated: int = 0
    deleted: int = 0


class TablePart(NamedTuple):
    number: str
    kind: str
    folder: str
    token: str

    @property
    def marker(self) -> str:
        return "-".join(self)

    @property
    def partitions(self) -> list[str]:
        return self.folder.split(".")[1:]


class Table:
    """A Parquet table. Until the first full write, ``initial`` provides its read-only base data.

    Columns prefixed with an underscore hold metadata about the last load. ``last_load`` includes them and ``read``
    drops them.
    """

    def __init__(
        self, warehouse: "Warehouse", name: str, initial: DataFrame | None = None
    ):
        self.spark = warehouse.spark
        self.name = name
        self.path = warehouse.folder(name)
        self._markers = f"{self.path}/_committed"
        self._warehouse = warehouse
        self._initial = initial
        self._schemas: dict[TablePart, StructType] = {}

    def exists(self) -> bool:
        return self._initial is not None or bool(self._parts())

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame with the schema of ``like`` if the table does not exist."""
        current_df = self._assemble(self._parts())
        if current_df is not None:
            return current_df
        if like is None:
            raise ConfigurationError(f"There is no table '{self.name}'")
        return like.limit(0)

    def last_load(self) -> DataFrame:
        """Return the current rows with an ``_action`` column showing how the latest write affected each one."""
        parts = self._parts()
        if not parts:
            return self.read().withColumn(ACTION, F.lit(KEPT))
        if parts[-1].kind == SWAPPED:
            is_latest = F.input_file_name().contains(parts[-1].folder.partition(".")[0])
            return self._scan(_current(parts)[0]).withColumn(
                ACTION, F.when(is_latest, F.col(ACTION)).otherwise(KEPT)
            )
        latest_df = self._scan(parts[-1:])
        if ACTION not in latest_df.columns:
            latest_df = latest_df.withColumn(ACTION, F.lit(INSERTED))
        previous_df = self._assemble(parts[:-1]) if parts[-1].kind == APPENDED else None
        if previous_df is None:
            return latest_df
        return previous_df.withColumn(ACTION, F.lit(KEPT)).unionByName(
            latest_df, allowMissingColumns=True
        )

    def replace(
        self, rows: DataFrame, *, partition_by: Sequence[str] = ()
    ) -> WriteResult:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        ``partition_by`` defaults to the partition columns of the previous write.
        """
        inherited_cols = [
            name
            for part in self._parts()[-1:]
            for name in part.partitions
            if name in rows.columns
        ]
        return self._write(rows, FULL, "load", partition_by or inherited_cols)

    def append(
        self,
        rows: DataFrame,
        token: str | None = None,
        *,
        widen: bool = False,
        partition_by: Sequence[str] = (),
    ) -> WriteResult:
        """Append rows, filling missing columns with null. New columns raise an error unless ``widen`` is set.

        ``token`` is an idempotency key: a second append with the same token is a no-op. ``partition_by`` enables
        partition pruning for readers that filter on those columns.
        """
        if token and self.has_applied(token):
            return WriteResult(0, 0)
        current_df = self._assemble(self._parts())
        if current_df is not None:
            new_fields = [
                field
                for field in rows.schema
                if widen and field.name not in current_df.columns
            ]
            rows = conform_to_schema(
                rows, StructType([*current_df.schema, *new_fields])
            )
        return self._write(rows, APPENDED, token or "load", partition_by)

    @contextmanager
    def new_part(
        self,
        schema: StructType,
        kind: str = APPENDED,
        token: str = "load",
        partition_by: Sequence[str] = (),
    ) -> Iterator[str]:
        """Yield a path to write Parquet files to, and commit them if the block exits without an error."""
        prior_parts = self._parts()
        folder = ".".join([uuid.uuid4().hex[:16], *partition_by]).replace("-", "_")
        yield f"{self.path}/{folder}"
        parts = self._parts()
        if kind == FULL and parts != prior_parts:
            raise LoadwrightError(
                f"Another writer changed table '{self.name}'; this write was not applied"
            )
        part = TablePart(
            f"{int(parts[-1].number) + 1 if parts else 1:08d}", kind, folder, token
        )
        storage.create_file(self.spark, f"{self._markers}/{part.marker}", schema.json())
        self._schemas[part] = schema

    def companion(self, suffix: str) -> "Table":
        """Return the table ``<name>_<suffix>`` in the same warehouse, such as a rejects or conflicts table."""
        return self._warehouse.table(f"{self.name}_{suffix}")

    def superseded_paths(self) -> list[str]:
        """Return the folders superseded by later writes. They are safe to delete once active readers finish."""
        parts = self._parts()
        base_parts, _ = _current(parts)
        superseded = (
            [
                f"{self.path}/{part.folder}"
                for part in parts[: parts.index(base_parts[0])]
            ]
            if base_parts
            else []
        )
        folders = list(self._folders(base_parts)) if base_parts[1:] else []
        return superseded + sorted(
            {path for _, path in folders} - set(dict(folders).values())
        )

    def partition_paths(self) -> dict[str, str]:
        """Map each partition's folder name to its current path, excluding parts appended since the last overwrite."""
        return dict(self._folders(_current(self._parts())[0]))

    def layout_token(self) -> str | None:
        """Return the token of the latest write, or None if that write was an append."""
        return next(
            (part.token for part in self._parts()[-1:] if part.kind != APPENDED), None
        )

    def tokens(self) -> list[str]:
        """Return the tokens of all committed writes, oldest first."""
        return [part.token for part in self._parts()]

    def has_applied(self, token: str) -> bool:
        return token in self.tokens()

    def appends_since_replace(self) -> int:
        return len(_current(self._parts())[1])

    def _write(
        self, rows: DataFrame, kind: str, token: str, partition_by: Sequence[str]
    ) -> WriteResult:
        validate_partition_columns(rows, partition_by)
        action_expr = ACTION if ACTION in rows.columns else f"'{INSERTED}'"
        metrics = [
            F.expr(f"count_if({action_expr} = '{name}') AS {name}")
            for name in (INSERTED, UPDATED)
        ]
        counts = Observation()
        with self.new_part(rows.schema, kind, token, partition_by) as path:
            rows.observe(
                counts, F.expr("count(*) AS rows"), *metrics
            ).write.partitionBy(*partition_by).parquet(path)
        return WriteResult(**counts.get)

    def _parts(self) -> list[TablePart]:
        marker_names = storage.list_names(self.spark, self._markers)
        return [
            TablePart(*name.split("-", 3))
            for name in marker_names
            if not name.startswith(".")
        ]

    def _assemble(self, parts: list[TablePart]) -> DataFrame | None:
        base_parts, appended_parts = _current(parts)
        base_df = (
            _drop_load_metadata(self._scan(base_parts)) if base_parts else self._initial
        )
        if not appended_parts:
            return base_df
        appended_df = _drop_load_metadata(self._scan(appended_parts))
        return (
            appended_df
            if base_df is None
            else base_df.unionByName(appended_df, allowMissingColumns=True)
        )

    def _scan(self, parts: list[TablePart]) -> DataFrame:
        latest_part = parts[-1]
        if latest_part not in self._schemas:
            schema_json = storage.read_file(
                self.spark, f"{self._markers}/{latest_part.marker}"
            )
            self._schemas[latest_part] = StructType.fromJson(json.loads(schema_json))
        schema = self._schemas[latest_part]
        columns = list(map(quoted, schema.names))
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        if latest_part.kind == SWAPPED:
            current_paths = dict(self._folders(parts)).values() or [
                f"{self.path}/{latest_part.folder}"
            ]
            return (
                reader.option("basePath", self.path)
                .parquet(*current_paths)
                .select(*columns)
            )
        paths_by_layout = defaultdict(list)
        for part in parts:
            paths_by_layout[part.folder.partition(".")[2]].append(
                f"{self.path}/{part.folder}"
            )
        # Partition discovery requires all paths in a scan to share a layout, and places partition columns last.
        scans = [reader.parquet(*paths) for paths in paths_by_layout.values()]
        return (
            scans[0]
            if not any(paths_by_layout)
            else reduce(DataFrame.unionByName, scans).select(*columns)
        )

    def _folders(self, parts: list[TablePart]) -> Iterator[tuple[str, str]]:
        """Yield the name and path of every partition in ``parts``, oldest first."""
        for part in parts:
            root = f"{self.path}/{part.folder}"
            paths = [root]
            for _ in part.partitions:
                paths = [
                    f"{path}/{name}"
                    for path in paths
                    for name in storage.list_names(self.spark, path)
                ]
                paths = [path for path in paths if "=" in path.rpartition("/")[2]]
            yield from ((path.removeprefix(f"{root}/"), path) for path in paths)


class Warehouse:
    """A catalog of tables stored under ``root``, which defaults to a new folder in the cluster's shared storage.

    ``inputs`` resolves a table's initial rows, if any. This gives jobs copy-on-write access to their input: the
    original is never modified and nothing is copied up front.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        inputs: InputResolver | None = None,
    ):
        self.spark = spark
        self.root = root or storage.new_temp_path(spark, "warehouse")
        self._inputs = inputs or {}.get
        self._tables: dict[str, Table] = {}

    def table(self, name: str, initial: DataFrame | None = None) -> Table:
        """Return the named table, which need not exist yet. ``initial`` overrides its configured input."""
        if name not in self._tables or initial is not None:
            self._tables[name] = Table(
                self, name, self._inputs(name) if initial is None else initial
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def superseded_paths(self) -> list[str]:
        """Return the superseded folders of all stored tables."""
        names = [
            name
            for name in storage.list_names(self.spark, self.root)
            if TABLE_NAME_PATTERN.fullmatch(name)
        ]
        return [path for name in names for path in self.table(name).superseded_paths()]

    def folder(self, name: str) -> str:
        """Return the path for a table or file set. The name is validated because it may come from a stored flow."""
        if not TABLE_NAME_PATTERN.fullmatch(name):
            raise ConfigurationError(f"'{name}' is not a valid table name")
        return f"{self.root.rstrip('/')}/{name}"

    def new_folder(self, name: str) -> str:
        """Return a unique path under ``name`` for one batch of files. The paths sort chronologically."""
        return f"{self.folder(name)}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def parquet_inputs(
    spark: SparkSession, folder: str, schemas: Mapping[str, str] | None = None
) -> InputResolver:
    """Return a warehouse input resolver that reads ``<folder>/<name>.parquet`` with its declared schema, if any."""

    def read_input(name: str) -> DataFrame | None:
        path = f"{folder}/{name}.parquet"
        if name in (schemas or {}):
            return spark.read.schema(schemas[name]).parquet(path)
        return spark.read.parquet(path) if storage.exists(spark, path) else None

    return read_input


def validate_partition_columns(rows: DataFrame, partition_by: Sequence[str]) -> None:
    if any(dict(rows.dtypes).get(name) == "string" for name in partition_by):
        raise ConfigurationError(
            "Folder names cannot tell empty text from null; partition by ids or dates"
        )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_small_scan(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are too few and too small to use every core in the cluster."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    return (
        0 < len(files) < cores
        and sum(storage.get_file_size(spark, uri) for uri in files)
        < cores * BYTES_PER_CORE
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores for expensive per-row processing. Large scans are never shuffled.

    Spark sizes tasks by bytes on disk, which is a poor measure of the work in compressed messages and files.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small_scan(df)
        else df
    )


def _current(parts: list[TablePart]) -> tuple[list[TablePart], list[TablePart]]:
    """Return the base parts (the latest full part, if any, and later swapped parts) and the parts appended since."""
    start = max(
        (index for index, part in enumerate(parts) if part.kind == FULL), default=0
    )
    appended_parts = [part for part in parts[start:] if part.kind == APPENDED]
    return parts[start : len(parts) - len(appended_parts)], appended_parts


def _drop_load_metadata(rows: DataFrame) -> DataFrame:
    meta_cols = [name for name in rows.columns if name.startswith("_")]
    return rows.drop(*meta_cols) if meta_cols else rows
