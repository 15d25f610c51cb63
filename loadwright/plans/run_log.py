"""The run log of a warehouse: one row per step run, plus the notes that steps emit.

The log extends the warehouse's ``step_runs`` and ``step_notes`` tables, if they exist. A step logs one row at a time,
so these rows are written as small JSON files, which needs no Spark job. Step runs are stored in one folder per flow, so
an incremental step lists only its own flow's files. Rows that Spark computes or updates in bulk are appended to Parquet
tables.
"""

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright import storage
from loadwright.functions.expressions import literal
from loadwright.operators import run_history
from loadwright.operators.joins import flag_key_exists
from loadwright.operators.loads import ACTION, UPDATED, conform_to_schema
from loadwright.operators.ordering import last_per_key
from loadwright.sources.files import read_files
from loadwright.sources.tables import Warehouse

STEP_RUN_COLUMNS = """
    step_run_id bigint, flow_run_id bigint, flow_id bigint, step_id bigint, step_name string, flow_run_pos int,
    start_time timestamp_ntz, end_time timestamp_ntz, timeout_seconds int, result_count bigint, result_json string,
    after_step_run_id bigint, incremental_flag int, success_flag int, error_flag int, disabled_flag int,
    skipped_flag int, invalidated_flag int, error_message string, error_log_id string
"""
NOTE_COLUMNS = """
    note_id bigint, created_on timestamp_ntz, flow_run_id bigint, step_run_id bigint, message string,
    message_type string, count_reads bigint, count_writes bigint, count_creates bigint, count_updates bigint,
    count_deletes bigint, count_errors bigint, count_warnings bigint, context_data string, visible_for_roles string
"""
STEP_RUN_DEFAULTS = {
    "flow_run_pos": 1,
    "timeout_seconds": 300,
    "result_count": 0,
    "incremental_flag": 0,
    "success_flag": 0,
    "error_flag": 0,
    "disabled_flag": 0,
    "skipped_flag": 0,
    "invalidated_flag": 0,
}
NOTE_DEFAULTS = {"message_type": "SUCCESS", "visible_for_roles": "AUTHENTICATED"}

_STEP_RUN_KEY = ["flow_id", "step_id", "flow_run_id", "step_run_id"]


class LastRun(NamedTuple):
    """The step run that an incremental step resumes from, and the watermark it recorded."""

    step_run_id: int | None = None
    mark: str | None = None


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def random_id() -> int:
    return uuid.uuid4().int >> 66


class RunLog:
    def __init__(self, warehouse: Warehouse):
        self._runs = _LogStore(warehouse, "step_runs", STEP_RUN_COLUMNS)
        self._notes = _LogStore(warehouse, "step_notes", NOTE_COLUMNS)
        self._invalidations = warehouse.table("step_runs_invalidated")

    def record(self, entry: Mapping[str, Any]) -> None:
        """Log the state of a step run. A later entry for the same run supersedes an earlier one."""
        self._runs.add({**STEP_RUN_DEFAULTS, **entry}, entry["flow_id"])

    def record_all(self, entries_df: DataFrame, token: str | None = None) -> None:
        """Log a DataFrame of finished step runs. The write is idempotent for a given ``token``.

        If there is no ``step_run_id`` column, rows must be unique on ``flow_run_id`` and ``step_id``.
        """
        now = utc_now()
        if "step_run_id" not in entries_df.columns:
            entries_df = entries_df.withColumn(
                "step_run_id", F.xxhash64(F.lit(random_id()), "flow_run_id", "step_id")
            )
        self._runs.add_all(
            entries_df, {**STEP_RUN_DEFAULTS, "start_time": now, "end_time": now}, token
        )

    def note(self, note: Mapping[str, Any]) -> None:
        """Log a note, skipping it if its ``note_id`` has already been logged."""
        note = {
            **NOTE_DEFAULTS,
            "note_id": random_id(),
            "created_on": utc_now(),
            **note,
        }
        self._notes.add(note, name=str(note["note_id"]))

    def note_all(self, notes_df: DataFrame, token: str | None = None) -> None:
        """Log a DataFrame of notes, once per ``token``. IDs are hashed from row content, so rows must be distinct."""
        with_ids_df = notes_df.withColumn(
            "note_id", F.xxhash64(F.lit(random_id()), F.to_json(F.struct("*")))
        )
        self._notes.add_all(
            with_ids_df, {**NOTE_DEFAULTS, "created_on": utc_now()}, token
        )

    def step_runs(self) -> DataFrame:
        """Return the current state of every step run."""
        table_df = self._runs.tabled()
        if table_df is not None and not self._runs.has_entries():
            return self._with_invalidations(table_df)
        return self._with_invalidations(
            _union_optional(_get_latest_states(self._runs.entries()), table_df)
        )

    def runs_of(self, flow_id: int) -> DataFrame:
        """Return the step runs that ``run_flow`` has logged for one flow."""
        return self._with_invalidations(
            _get_latest_states(self._runs.entries(flow_id)), flow_id
        )

    def notes(self) -> DataFrame:
        table_df = self._notes.tabled()
        return (
            table_df
            if table_df is not None and not self._notes.has_entries()
            else _union_optional(self._notes.entries(), table_df)
        )

    def last_run(self, flow_id: int, step_id: int) -> LastRun:
        """Return the latest successful run of a flow's step that has not been invalidated."""
        table_df = self._runs.tabled()
        if table_df is None and not self._runs.has_entries(flow_id):
            return LastRun()
        step_runs_df = _union_optional(self._runs.entries(flow_id), table_df).where(
            F.col("step_id") == step_id
        )
        valid_df = self._with_invalidations(step_runs_df, flow_id).where(
            "success_flag = 1 AND invalidated_flag = 0"
        )
        sorted_df = valid_df.orderBy(F.desc("start_time"), F.desc("step_run_id"))
        return LastRun(
            *(
                sorted_df.select("step_run_id", run_history.extract_watermark()).first()
                or ()
            )
        )

    def count_successes(self, flow_id: int, step_id: int) -> int:
        """Count the successful runs of a step logged by ``run_flow``, including those invalidated since."""
        return (
            self._runs.entries(flow_id)
            .where((F.col("step_id") == step_id) & (F.col("success_flag") == 1))
            .count()
        )

    def invalidate(
        self, scope: str, *, flow_id: int | None = None, flow_run_id: int | None = None
    ) -> DataFrame:
        """Invalidate one ``run``, the ``latest`` or ``all`` runs, so that incremental steps reprocess their rows.

        Returns the affected step runs with a ``was_invalidated`` column. No loaded rows or log rows are deleted.
        """
        changes_df = run_history.invalidate(
            self.step_runs(), scope, flow_id=flow_id, flow_run_id=flow_run_id
        )
        updated_df = storage.materialize(
            changes_df.where(F.col(ACTION) == UPDATED).drop(ACTION)
        )
        self._invalidations.append(updated_df.select(*_STEP_RUN_KEY, "start_time"))
        return updated_df.withColumnRenamed("_was_invalidated", "was_invalidated")

    def _with_invalidations(
        self, step_runs_df: DataFrame, flow_id: int | None = None
    ) -> DataFrame:
        if not self._invalidations.exists():
            return step_runs_df
        invalidated_df = self._invalidations.read().where(
            "true" if flow_id is None else F.col("flow_id") == flow_id
        )
        flagged_df = flag_key_exists(
            step_runs_df,
            invalidated_df,
            invalidated_df.columns,
            "_listed",
            nulls_match=True,
        )
        return flagged_df.withColumn(
            "invalidated_flag", F.expr("if(_listed, 1, invalidated_flag)")
        ).drop("_listed")


class _LogStore:
    """Storage for either step runs or notes: a pre-existing history table, appended batches and single-row entries."""

    def __init__(self, warehouse: Warehouse, name: str, columns: str):
        self._warehouse = warehouse
        self._name = name
        self._columns = columns
        self._spark = warehouse.spark
        self._batches = warehouse.table(f"{name}_batches")
        self._entries = warehouse.folder(f"{name}_entries")

    def add(
        self,
        entry: Mapping[str, Any],
        flow_id: int | None = None,
        name: str | None = None,
    ) -> None:
        path = f"{self._folder(flow_id)}/{name or uuid.uuid4().hex}.json"
        if not (name and storage.exists(self._spark, path)):
            storage.create_file(
                self._spark, path, json.dumps(entry, default=datetime.isoformat) + "\n"
            )

    def add_all(
        self, df: DataFrame, defaults: Mapping[str, Any], token: str | None
    ) -> None:
        default_columns = {
            name: literal(value)
            for name, value in defaults.items()
            if name not in df.columns
        }
        self._batches.append(
            conform_to_schema(df, StructType.fromDDL(self._columns), default_columns),
            token,
        )

    def has_entries(self, flow_id: int | None = None) -> bool:
        return storage.exists(self._spark, self._folder(flow_id))

    def entries(self, flow_id: int | None = None) -> DataFrame:
        """Read the single-row JSON entries of one flow, or all entries if ``flow_id`` is ``None``."""
        if not self.has_entries(flow_id):
            return self._spark.createDataFrame([], self._columns).limit(0)
        return read_files(
            self._spark,
            self._folder(flow_id),
            "json",
            self._columns,
            recursiveFileLookup=True,
        )

    def tabled(self) -> DataFrame | None:
        batches_df = self._batches.read() if self._batches.exists() else None
        return (
            batches_df
            if self._history is None
            else _union_optional(self._history, batches_df)
        )

    def _folder(self, flow_id: int | None) -> str:
        return self._entries if flow_id is None else f"{self._entries}/flow_{flow_id}"

    @cached_property
    def _history(self) -> DataFrame | None:
        table = self._warehouse.table(self._name)
        return table.read() if table.exists() else None


def _get_latest_states(entries_df: DataFrame) -> DataFrame:
    """Return the latest entry per step run. Runs only go from started to ended, so no sequence number is needed."""
    return last_per_key(entries_df, _STEP_RUN_KEY, ["start_time", "end_time"])


def _union_optional(df: DataFrame, other_df: DataFrame | None) -> DataFrame:
    return (
        df if other_df is None else df.unionByName(other_df, allowMissingColumns=True)
    )
