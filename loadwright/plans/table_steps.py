"""Steps that move rows between tables and databases."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import (
    Expression,
    expression,
    is_true,
    literal,
    quoted,
)
from loadwright.operators import loads
from loadwright.operators.group_functions import apply_per_group
from loadwright.operators.lookups import LOOKUP_ERROR_COLUMN, Lookup, look_up
from loadwright.operators.mapping import (
    Filter,
    filter_rows,
    map_columns,
    normalize_blanks,
)
from loadwright.operators.ordering import Order, paginate
from loadwright.plans.flow import RunContext, Source, Step, StepResult
from loadwright.plans.increments import BetweenWatermarks, IncrementalStrategy
from loadwright.plans.load_modes import (
    Append,
    InsertIgnore,
    KeyedMode,
    LoadMode,
    Overwrite,
)
from loadwright.plans.partition_loads import Partitioning
from loadwright.plans.run_log import LastRun
from loadwright.session import run_concurrently
from loadwright.sources.calendar import build_calendar
from loadwright.sources.database import Database
from loadwright.sources.files import read_files
from loadwright.sources.tables import Table, WriteResult, is_broadcastable

Columns = Mapping[str, Expression] | Sequence[str] | None


@dataclass(frozen=True)
class FileSource:
    """A step source that reads a folder of ``csv`` or ``json`` files with the schema declared in ``columns``."""

    folder: str
    format: str
    columns: str
    options: Mapping[str, Any] = field(default_factory=dict)

    def __call__(self, run: RunContext) -> DataFrame:
        return read_files(
            run.spark, self.folder, self.format, self.columns, **self.options
        )


@dataclass(frozen=True, kw_only=True)
class SourceStep(Step):
    """A step that reads ``source`` filtered by ``where``. If ``increment`` is set, it reads only new rows."""

    source: Source
    where: Filter | None = None
    increment: IncrementalStrategy | None = None

    @property
    def is_incremental(self) -> bool:
        return self.increment is not None

    def read(self, run: RunContext) -> tuple[DataFrame, str | None]:
        """Return this run's rows and the watermark to report once they have been processed."""
        df = filter_rows(run.read(self.source), self.where, run.bindings)
        return self.increment.select(run, df) if self.increment else (df, None)


@dataclass(frozen=True, kw_only=True)
class Load(SourceStep):
    """Map rows, add the run ID audit columns and load them into ``target``. Reports the number of affected rows.

    With ``sort_by``, the run parameters ``limit`` and ``offset`` paginate the sorted rows; an empty parameter is
    ignored. ``lookups`` are applied next: each holds the arguments of a ``Lookup``, with a table name as ``master``,
    and any lookup error fails the step. With ``aggregates``, the rows are then grouped by ``group_by``. ``columns``
    maps target columns to expressions, lists columns to copy unchanged, or is ``None`` to copy all columns.

    With ``partitioning``, a keyed mode rewrites only the changed partitions and records one row for each in
    ``<target>_partitions``.
    """

    target: str
    columns: Columns = None
    mode: LoadMode = Append()
    group_by: Mapping[str, Expression] = field(default_factory=dict)
    aggregates: Mapping[str, Expression] = field(default_factory=dict)
    sort_by: Order = ()
    lookups: Sequence[Mapping[str, Any]] = ()
    partitioning: Partitioning | None = None

    def __post_init__(self):
        _require_non_empty_mapping(self.columns)
        if self.sort_by and self.increment:
            raise ConfigurationError(
                "A page of an increment would leave rows behind its mark"
            )
        if self.partitioning and not isinstance(self.mode, KeyedMode):
            raise ConfigurationError(
                "Only a mode that matches on keys can tell which partitions it changes"
            )

    def run(self, run: RunContext) -> StepResult:
        df, watermark = self.read(run)
        return to_step_result(self.write(run, df), watermark)

    def read(self, run: RunContext) -> tuple[DataFrame, str | None]:
        df, watermark = super().read(run)
        return (
            paginate(df, self.sort_by, *run.page, ordered=False) if self.sort_by else df
        ), watermark

    def write(self, run: RunContext, df: DataFrame) -> WriteResult:
        for lookup_args in self.lookups:
            df = look_up(
                df, Lookup(**{**lookup_args, "master": run.read(lookup_args["master"])})
            )
            df = df.where(
                F.isnull(
                    F.assert_true(
                        F.isnull(LOOKUP_ERROR_COLUMN), F.col(LOOKUP_ERROR_COLUMN)
                    )
                )
            ).drop(LOOKUP_ERROR_COLUMN)
        if self.aggregates:
            group_keys, agg_exprs = (
                [expression(expr).alias(name) for name, expr in exprs.items()]
                for exprs in (self.group_by, self.aggregates)
            )
            df = df.groupBy(*group_keys).agg(*agg_exprs)
        table = run.warehouse.table(self.target)
        mapping = {
            **_build_mapping_with_run_ids(run, df, self.columns, table),
            **self.mode.arrival(),
        }
        mapped_df = map_columns(df, mapping, run.bindings)
        if self.partitioning:
            return self.partitioning.write(run, table, mapped_df, self.mode)
        if run.last_run.mark is not None and self._matches_rows:
            if not is_broadcastable(table.read(like=mapped_df)):
                # Spark estimates a filtered table at its unfiltered size. Materializing the incremental batch exposes
                # its actual size, so a small batch can be broadcast, which avoids shuffling the target.
                mapped_df = storage.materialize(mapped_df)
            if mapped_df.isEmpty():
                return Append().write(table, mapped_df.limit(0))
        return self.mode.write(table, mapped_df)

    @property
    def _matches_rows(self) -> bool:
        return not isinstance(self.mode, Append | Overwrite)


@dataclass(frozen=True, kw_only=True)
class Transfer(Load):
    """A load that reports the number of source rows read."""

    def run(self, run: RunContext) -> StepResult:
        df, watermark = self.read(run)
        if self._matches_rows or self.aggregates:
            write_result, read_count = run_concurrently(
                run.spark, lambda: self.write(run, df), df.count
            )
        else:
            write_result = self.write(run, df)
            read_count = write_result.rows
        return StepResult(
            read_count,
            {"reads": read_count, **to_step_result(write_result).counters},
            watermark,
        )


@dataclass(frozen=True, kw_only=True)
class AppendOnce(Load):
    """Append the rows of a ``BetweenWatermarks`` increment idempotently.

    The new watermark is committed to the target together with the rows, and the next run resumes from it rather than
    from the run log's watermark. This prevents duplicates after a failure between the write and its log entry, even if
    more rows have arrived since, and after runs are invalidated. Until the target has a watermark, the log's is used.
    """

    def __post_init__(self):
        super().__post_init__()
        if not (
            isinstance(self.mode, Append)
            and isinstance(self.increment, BetweenWatermarks)
        ):
            raise ConfigurationError(
                "Only an append between two marks knows which rows its target has"
            )

    def run(self, run: RunContext) -> StepResult:
        prefix = f"mark.{run.step_id}."
        tokens = run.warehouse.table(self.target).tokens()
        committed_watermarks = [
            bytes.fromhex(token.removeprefix(prefix)).decode()
            for token in tokens
            if token.startswith(prefix)
        ]
        if committed_watermarks:
            run = replace(
                run,
                last_run=LastRun(
                    step_run_id=run.last_run.step_run_id, mark=committed_watermarks[-1]
                ),
            )
        df, watermark = self.read(run)
        mode_with_token = replace(
            self.mode,
            token=None if watermark is None else prefix + watermark.encode().hex(),
        )
        return to_step_result(
            replace(self, mode=mode_with_token).write(run, df), watermark
        )


@dataclass(frozen=True, kw_only=True)
class UpdateWhere(Step):
    """Apply ``assignments`` to the rows of ``target`` that match ``where``. Both may reference parameters."""

    target: str
    where: Expression
    assignments: Mapping[str, Expression]

    def run(self, run: RunContext) -> StepResult:
        table = run.warehouse.table(self.target)
        df = table.read()
        new_values = {f"_new_{name}": value for name, value in self.assignments.items()}
        mapped_df = map_columns(
            df, {"_matches": self.where, **new_values}, run.bindings, inherit=df.columns
        )
        updated_df = loads.update_where(
            mapped_df, "_matches", dict(zip(self.assignments, new_values, strict=True))
        )
        return to_step_result(table.replace(updated_df.drop("_matches", *new_values)))


@dataclass(frozen=True, kw_only=True)
class DatabaseLoad(SourceStep):
    """Write mapped rows with run ID audit columns to a SQL database table. ``blanks`` is a ``normalize_blank`` mode."""

    database: Database
    target: str
    columns: Columns = None
    batch_size: int = 500
    blanks: str = "as_null"

    def __post_init__(self):
        _require_non_empty_mapping(self.columns)

    def run(self, run: RunContext) -> StepResult:
        df, watermark = self.read(run)
        mapped_df = map_columns(
            df, _build_mapping_with_run_ids(run, df, self.columns), run.bindings
        )
        row_count = self.database.write(
            normalize_blanks(mapped_df, self.blanks), self.target, self.batch_size
        )
        return to_step_result(WriteResult(row_count, row_count), watermark)


@dataclass(frozen=True, kw_only=True)
class DateDimension(Step):
    """Insert the missing dates around an anchor date into ``target``, or overwrite the table if ``rebuild`` is set.

    The anchor date is read from ``anchor`` and defaults to the run's clock.
    """

    target: str
    anchor: Source | None = None
    days_back: int = 0
    days_forward: int = 365
    column_names: Mapping[str, str] = field(default_factory=dict)
    rebuild: bool = False

    def run(self, run: RunContext) -> StepResult:
        anchor_df = (
            run.read(self.anchor)
            if self.anchor
            else run.spark.range(1).select(literal(run.clock))
        )
        table = run.warehouse.table(self.target)
        calendar_df = build_calendar(
            anchor_df, self.days_back, self.days_forward, self.column_names
        )
        mode = (
            Overwrite()
            if self.rebuild or not table.exists()
            else InsertIgnore(keys=["id"])
        )
        return to_step_result(
            mode.write(table, calendar_df.withColumns(run.stamps(table)))
        )


@dataclass(frozen=True, kw_only=True)
class Custom(SourceStep):
    """A user-defined step: ``transform(source_df, target_table, config, run)`` returns the rows to load."""

    target: str
    transform: Callable[[DataFrame, Table, Mapping[str, Any], RunContext], DataFrame]
    config: Mapping[str, Any] = field(default_factory=dict)
    mode: LoadMode = Append()

    def run(self, run: RunContext) -> StepResult:
        df, watermark = self.read(run)
        table = run.warehouse.table(self.target)
        output_df = self.transform(df, table, self.config, run).withColumns(
            self.mode.arrival()
        )
        return to_step_result(self.mode.write(table, output_df), watermark)


@dataclass(frozen=True, kw_only=True)
class GroupFunction(SourceStep):
    """Apply a user-defined table ``function`` to each group's sorted rows and load the result; see ``apply_per_group``.

    ``arguments`` names the parameters passed to the function after its rows. Rows that do not match ``applies_to``
    bypass the function without a shuffle: they get the columns in ``otherwise``, keep their existing values for other
    columns in ``returns``, and are null in the rest. Use this for rows without a key, which would form one skewed group.
    """

    target: str
    function: type
    returns: str
    group_by: Sequence[str]
    sort_by: Order = ()
    arguments: Sequence[str] = ()
    applies_to: Expression = "true"
    otherwise: Mapping[str, Expression] = field(default_factory=dict)
    mode: LoadMode = Append()

    def run(self, run: RunContext) -> StepResult:
        (df, watermark), condition = self.read(run), is_true(self.applies_to)
        args = [literal(run.bindings[name]) for name in self.arguments]
        output_df = apply_per_group(
            df.where(condition),
            self.function,
            self.returns,
            self.group_by,
            self.sort_by,
            *args,
        )
        passthrough_df = df.where(~condition).withColumns(
            {name: expression(value) for name, value in self.otherwise.items()}
        )
        passthrough_df = loads.conform_to_schema(
            passthrough_df.drop(*set(df.columns) - set(output_df.columns)),
            output_df.schema,
        )
        table = run.warehouse.table(self.target)
        result_df = output_df.unionByName(passthrough_df).withColumns(
            {**run.stamps(table), **self.mode.arrival()}
        )
        return to_step_result(self.mode.write(table, result_df), watermark)


def to_step_result(result: WriteResult, watermark: str | None = None) -> StepResult:
    write_count = result.inserted + result.updated
    counters = {
        "writes": write_count,
        "creates": result.inserted,
        "updates": result.updated,
        "deletes": result.deleted,
    }
    return StepResult(write_count + result.deleted, counters, watermark)


def _build_mapping_with_run_ids(
    run: RunContext, df: DataFrame, columns: Columns, table: Table | None = None
) -> dict:
    """Build the column mapping with the current run IDs, which override copied run IDs but not explicitly mapped ones."""
    if columns is None:
        return {**{name: quoted(name) for name in df.columns}, **run.stamps(table)}
    mapping = (
        columns
        if isinstance(columns, Mapping)
        else {name: quoted(name) for name in columns}
    )
    return {
        **mapping,
        **{
            name: value
            for name, value in run.stamps(table).items()
            if name not in mapping
        },
    }


def _require_non_empty_mapping(columns: Columns) -> None:
    if columns is not None and not columns:
        raise ConfigurationError("A mapping needs at least one column")
