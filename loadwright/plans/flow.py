"""Run flows: ordered steps executed against a warehouse, with the start and end of each step logged.

Each step commits its own writes, so a later failure does not roll them back. The watermark is logged after the writes;
if the process crashes in between, the next run reprocesses the same rows, which is safe with an upsert.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError, FlowFailed, summarize_error
from loadwright.plans.run_log import LastRun, RunLog, random_id, utc_now
from loadwright.sources.tables import Table, Warehouse

logger = logging.getLogger(__name__)

Source = str | Callable[["RunContext"], DataFrame]


@dataclass(frozen=True)
class StepResult:
    """A step's row count, counters to log (such as ``reads``), and new watermark."""

    rows: int = 0
    counters: Mapping[str, int] = field(default_factory=dict)
    mark: str | None = None


@dataclass(frozen=True)
class RunContext:
    """Execution context passed to a step. ``clock`` is the logical timestamp of the run.

    ``delivery`` identifies input that is replayed unchanged after a failure, such as a streaming micro-batch. All
    runs for the same delivery share their run IDs, and their notes are logged only once.
    """

    warehouse: Warehouse
    log: RunLog
    flow_id: int
    flow_run_id: int
    clock: datetime
    params: Mapping[str, Any]
    step_id: int | None = None
    step_run_id: int | None = None
    last_run: LastRun = LastRun()
    stamp_columns: Mapping[str, str] = field(default_factory=dict)
    delivery: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def run_ids(self) -> dict[str, int]:
        return {"flow_run_id": self.flow_run_id, "step_run_id": self.step_run_id}

    @property
    def bindings(self) -> dict[str, Any]:
        """Values for the ``:name`` parameter markers in a step's SQL: the caller's parameters plus run metadata."""
        last_run_params = {
            "last_step_run_id": self.last_run.step_run_id,
            "last_mark": self.last_run.mark,
        }
        return {**self.params, **self.run_ids, **last_run_params, "clock": self.clock}

    @property
    def page(self) -> tuple[int, int]:
        """The ``limit`` and ``offset`` pagination parameters, each defaulting to 0 if missing or empty."""
        limit, offset = (
            int(self.params.get(name) or 0) for name in ("limit", "offset")
        )
        return limit, offset

    def read(self, source: Source) -> DataFrame:
        return self.warehouse.read(source) if isinstance(source, str) else source(self)

    def stamps(self, target: Table | None = None) -> dict[str, Column]:
        """Return the run IDs as audit columns, omitting any that are not in an existing target's schema."""
        audit_values = {
            self.stamp_columns.get(name, name): value
            for name, value in self.run_ids.items()
        }
        columns = target.read().columns if target and target.exists() else audit_values
        return {
            name: F.lit(value).cast("bigint")
            for name, value in audit_values.items()
            if name in columns
        }

    def note(self, message: str, message_type: str = "SUCCESS", **fields: Any) -> None:
        dedup_key = (
            {"note_id": _stable_id(self.delivery, message)} if self.delivery else {}
        )
        self.log.note(
            {
                **self.run_ids,
                "message": message,
                "message_type": message_type,
                **dedup_key,
                **fields,
            }
        )

    def note_all(self, notes_df: DataFrame) -> None:
        """Log one note per row, filling in missing run ID columns from the current run.

        If ``delivery`` is set, only the first call for that delivery writes to the log.
        """
        id_columns = {
            name: F.lit(value)
            for name, value in self.run_ids.items()
            if name not in notes_df.columns
        }
        self.log.note_all(notes_df.withColumns(id_columns), self.delivery)

    def record_batches(self, batches_df: DataFrame) -> None:
        """Log this step's outcome for each upstream run whose rows it processed, identified by ``flow_run_id``."""
        step_columns = {"flow_id": F.lit(self.flow_id), "step_id": F.lit(self.step_id)}
        self.log.record_all(batches_df.withColumns(step_columns), self.delivery)

    @contextmanager
    def views(self, tables: Mapping[str, DataFrame]) -> Iterator[dict[str, Any]]:
        """Yield ``bindings`` plus a temporary view for each table, referenced in SQL as ``IDENTIFIER(:name)``."""
        view_names = {name: f"loadwright_{uuid.uuid4().hex}" for name in tables}
        try:
            for name, df in tables.items():
                df.createTempView(view_names[name])
            yield {**self.bindings, **view_names}
        finally:
            for view_name in view_names.values():
                self.spark.catalog.dropTempView(view_name)


@dataclass(frozen=True, kw_only=True)
class Step:
    """Base class for steps. A failure aborts the enclosing group or flow unless ``stop_on_error`` is false.

    Previous runs are looked up by ``step_id``, which defaults to a hash of the flow and step names.
    ``timeout_seconds`` is logged so that reports can distinguish a running step from a hung one.
    ``stamp_columns`` renames the ``flow_run_id`` and ``step_run_id`` audit columns in the step's output.
    ``success_note`` or ``failure_note`` is logged when the step finishes.
    """

    name: str
    disabled: bool = False
    stop_on_error: bool = True
    step_id: int | None = None
    timeout_seconds: int = 300
    stamp_columns: Mapping[str, str] = field(default_factory=dict)
    success_note: str | None = None
    failure_note: str | None = None

    @property
    def is_incremental(self) -> bool:
        return False

    def run(self, ctx: RunContext) -> StepResult:
        raise NotImplementedError


@dataclass(frozen=True, kw_only=True)
class StepGroup(Step):
    """A sequence of steps that is disabled, or fails, as a unit."""

    steps: Sequence[Step]


@dataclass(frozen=True)
class Flow:
    name: str
    steps: Sequence[Step]
    flow_id: int | None = None

    def __post_init__(self):
        step_ids = [self.id_of(step) for step in _walk_steps(self.steps)]
        if len(set(step_ids)) < len(step_ids):
            raise ConfigurationError(
                f"The steps of flow '{self.name}' need distinct names or ids"
            )

    @property
    def id(self) -> int:
        return _stable_id(self.name) if self.flow_id is None else self.flow_id

    def id_of(self, step: Step) -> int:
        return (
            _stable_id(self.name, step.name) if step.step_id is None else step.step_id
        )


def run_flow(
    flow: Flow,
    warehouse: Warehouse,
    *,
    flow_run_id: int | None = None,
    params: Mapping[str, Any] | None = None,
    clock: datetime | None = None,
) -> int:
    """Run a flow and return its run ID. If a step aborts the flow, log the failure and raise ``FlowFailed``."""
    ctx = _create_run_context(flow, warehouse, flow_run_id, params, clock)
    try:
        _run_steps(flow, flow.steps, ctx, 1)
    except Exception as error:
        raise FlowFailed(flow.name, ctx.flow_run_id, summarize_error(error)) from error
    return ctx.flow_run_id


def run_flows(
    flows: Mapping[int, Flow],
    warehouse: Warehouse,
    params: Mapping[str, Any] | None = None,
) -> dict[int, FlowFailed]:
    """Run flows sequentially with the given run IDs, continuing on failure. Return the failures by run ID."""
    failures = {}
    for flow_run_id, flow in flows.items():
        try:
            run_flow(flow, warehouse, flow_run_id=flow_run_id, params=params)
        except FlowFailed as failure:
            logger.error("%s", failure)
            failures[flow_run_id] = failure
    return failures


def run_step(
    step: Step,
    warehouse: Warehouse,
    *,
    flow_run_id: int | None = None,
    step_run_id: int | None = None,
    params: Mapping[str, Any] | None = None,
    clock: datetime | None = None,
    delivery: str | None = None,
) -> StepResult:
    """Run and log a step as a single-step flow. Exceptions propagate to the caller unwrapped."""
    flow = Flow(step.name, [step])
    if delivery:
        flow_run_id = _stable_id(delivery)
        step_run_id = _stable_id(delivery, step.name)
    ctx = replace(
        _create_run_context(flow, warehouse, flow_run_id, params, clock),
        delivery=delivery,
    )
    return _run_with_logging(flow, step, ctx, 1, step_run_id)


def _create_run_context(
    flow: Flow,
    warehouse: Warehouse,
    flow_run_id: int | None,
    params,
    clock: datetime | None,
) -> RunContext:
    run_id = random_id() if flow_run_id is None else flow_run_id
    return RunContext(
        warehouse, RunLog(warehouse), flow.id, run_id, clock or utc_now(), params or {}
    )


def _run_steps(
    flow: Flow, steps: Sequence[Step], ctx: RunContext, position: int
) -> StepResult:
    for step in steps:
        try:
            _run_with_logging(flow, step, ctx, position)
        except Exception as error:
            if step.stop_on_error:
                raise
            logger.warning(
                "Step '%s' failed and flow '%s' goes on: %s",
                step.name,
                flow.name,
                summarize_error(error),
            )
        position += len(list(_walk_steps([step])))
    return StepResult()


def _run_with_logging(
    flow: Flow,
    step: Step,
    ctx: RunContext,
    position: int,
    step_run_id: int | None = None,
) -> StepResult:
    step_id = flow.id_of(step)
    last_run = (
        ctx.log.last_run(flow.id, step_id)
        if step.is_incremental and not step.disabled
        else LastRun()
    )
    step_run_id = random_id() if step_run_id is None else step_run_id
    ctx = replace(
        ctx,
        step_id=step_id,
        step_run_id=step_run_id,
        last_run=last_run,
        stamp_columns=step.stamp_columns,
    )
    log_entry = {
        **ctx.run_ids,
        "flow_id": flow.id,
        "step_id": step_id,
        "step_name": step.name,
        "flow_run_pos": position,
        "start_time": utc_now(),
        "timeout_seconds": step.timeout_seconds,
        "incremental_flag": int(last_run.mark is not None),
        "after_step_run_id": last_run.step_run_id,
    }
    if step.disabled:
        ctx.log.record(
            {**log_entry, "end_time": log_entry["start_time"], "disabled_flag": 1}
        )
        return StepResult()

    ctx.log.record(log_entry)
    try:
        result = (
            _run_steps(flow, step.steps, ctx, position + 1)
            if isinstance(step, StepGroup)
            else step.run(ctx)
        )
    except Exception as error:
        ctx.log.record(
            {
                **log_entry,
                "end_time": utc_now(),
                "error_flag": 1,
                "error_message": summarize_error(error),
            }
        )
        ctx.note(
            f"Step '{step.name}' failed: {summarize_error(error)}",
            "ERROR",
            count_errors=1,
        )
        if step.failure_note:
            ctx.note(step.failure_note, "ERROR")
        raise
    if result.counters or step.success_note:
        counters = {f"count_{name}": count for name, count in result.counters.items()}
        ctx.note(step.success_note or f"Step '{step.name}' succeeded", **counters)
    result_json = json.dumps(
        {} if result.mark is None else {"increment_value": result.mark}
    )
    ctx.log.record(
        {
            **log_entry,
            "end_time": utc_now(),
            "success_flag": 1,
            "result_count": result.rows,
            "result_json": result_json,
        }
    )
    return result


def _walk_steps(steps: Sequence[Step]) -> Iterator[Step]:
    for step in steps:
        yield step
        if isinstance(step, StepGroup):
            yield from _walk_steps(step.steps)


def _stable_id(*parts: str) -> int:
    return int(hashlib.sha256(json.dumps(parts).encode()).hexdigest()[:15], 16)
