"""Steps that import landed JSON messages and uploaded workbooks using a declared schema.

Each message or file is validated independently, so an invalid one never blocks the others. The input is parsed once,
and every output table is derived from the materialized result.

The target is written first, then its child tables level by level, so there are never orphaned rows. A retry writes
only the missing rows, even if its set of input messages differs; see ``attempts``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.errors import ConfigurationError, NothingImported
from loadwright.functions.expressions import with_pushdown_barrier
from loadwright.functions.json_schema import violations
from loadwright.operators import child_tables, imports
from loadwright.operators.child_sets import IS_MEMBER
from loadwright.operators.child_tables import ChildTable
from loadwright.operators.import_notes import ErrorReport, build_message_notes
from loadwright.operators.imports import ImportRules
from loadwright.operators.mapping import Mapper, apply_mappers
from loadwright.operators.reshape import expand_templates
from loadwright.plans.attempts import LoadAttempt
from loadwright.plans.flow import RunContext, StepResult
from loadwright.plans.load_modes import ReplaceSets, Upsert
from loadwright.plans.partition_loads import Partitioning
from loadwright.plans.table_steps import SourceStep, to_step_result
from loadwright.schema import MessageSchema, RecordSchema
from loadwright.session import run_concurrently
from loadwright.sources import workbooks
from loadwright.sources.live_tables import MergeOnReadSetTable, MergeOnReadTable
from loadwright.sources.messages import read_records
from loadwright.sources.tables import (
    Table,
    Warehouse,
    WriteResult,
    repartition_if_small,
)

ACCEPTED = "accepted"
REJECTED = "rejected"
REFUSED = "refused"
SCHEMA_VIOLATION = "schema_violation"


class _ImportContext(NamedTuple):
    """Shared state for a single import run. ``record`` is the schema with its templates expanded."""

    run: RunContext
    record: RecordSchema
    table: Table
    attempt: LoadAttempt
    store: storage.Materializer


@dataclass(frozen=True, kw_only=True)
class ImportStep(SourceStep):
    """Base class for JSON and workbook imports.

    ``target`` and ``match_columns`` override the schema's settings. With ``skip_invalid_rows``, the valid records of
    a partially invalid message are loaded; otherwise each message is all-or-nothing. ``carry`` lists passthrough
    columns to load in addition to the schema's: message columns, ``row_no``, or columns added by the rules' mappers.
    ``before_load`` transforms the accepted rows and may transpose them. ``child_tables`` maps each array of structs
    built by a mapper to its table.

    Template properties in the schema are expanded on every run, using ``attributes`` for attribute groups. If all
    input is rejected, the run writes the rejection reasons and then raises ``NothingImported``.

    Without match columns, rows and their children are appended. With them, each record is upserted and replaces the
    child sets included in the message. With ``only_newer``, the tables also track record versions and ignore stale
    records in later runs; they are then compacted only every ``max_pending`` runs (see ``stored_tables``).

    With ``once``, a message imported by a successful run of the step is skipped by all later runs. With
    ``partitioning``, only the affected target partitions are rewritten.
    """

    key: ClassVar[str]

    target: str | None = None
    match_columns: Sequence[str] | None = None
    rules: ImportRules = ImportRules()
    skip_invalid_rows: bool = False
    carry: Sequence[str] = ()
    before_load: Sequence[Mapper] = ()
    child_tables: Mapping[str, str] = field(default_factory=dict)
    attributes: RecordSchema | None = None
    once: bool = False
    only_newer: bool = False
    max_pending: int = 1
    partitioning: Partitioning | None = None

    def __post_init__(self):
        if self.partitioning and (self.only_newer or not self._keys):
            raise ConfigurationError(
                "A partitioning needs match columns, and a target that is not versioned"
            )

    @property
    def record(self) -> RecordSchema:
        raise NotImplementedError

    def run(self, ctx: RunContext) -> StepResult:
        schema = expand_templates(self.record, ctx.warehouse.read, self.attributes)
        table = ctx.warehouse.table(self._table_name)
        with storage.scratch_space(ctx.spark) as materialize:
            return self._import(
                _ImportContext(
                    ctx,
                    schema,
                    table,
                    LoadAttempt(ctx, table, self.key, self.once),
                    materialize,
                )
            )

    def stored_tables(
        self, warehouse: Warehouse
    ) -> dict[str, Table | MergeOnReadTable]:
        """Return the target followed by its child tables, keyed by name. Their reads include pending changes."""
        children = self._children(warehouse, self.record)
        tables = {
            name: warehouse.table(name)
            for name in (self._table_name, *(child.name for child in children))
        }
        if len(tables) <= len(children):
            raise ConfigurationError("Each kind of child row needs a table of its own")
        if self._is_versioned:
            tables[self._table_name] = MergeOnReadTable(
                tables[self._table_name], self._keys, self._arrival, self.max_pending
            )
            for child in children:
                table = tables[child.name]
                keys = [*self._keys, *child.set_key]
                tables[child.name] = MergeOnReadSetTable(
                    table, keys, self._arrival, child.positions, self.max_pending
                )
        return tables

    def _import(self, work: _ImportContext) -> StepResult:
        raise NotImplementedError

    @property
    def _table_name(self) -> str:
        return self.target or self.record.table

    @property
    def _keys(self) -> Sequence[str]:
        return (
            self.record.match_columns
            if self.match_columns is None
            else self.match_columns
        )

    @property
    def _is_versioned(self) -> bool:
        return self.only_newer and bool(self._keys)

    @property
    def _arrival(self) -> list[str]:
        return ["landed_on", self.key, "row_no"]

    @property
    def _judges_whole_messages(self) -> bool:
        return not self.skip_invalid_rows or bool(self.rules.stopping_checks)

    def _children(
        self, warehouse: Warehouse, expanded_schema: RecordSchema
    ) -> list[ChildTable]:
        declared_tables = child_tables.get_declared_tables(
            self.record, expanded_schema, warehouse.read
        )
        return declared_tables + child_tables.get_mapped_tables(self.child_tables)

    def _landed(self, work: _ImportContext) -> tuple[DataFrame, list[str], str | None]:
        """Return the pending messages or files, the columns to pass through to records, and the new watermark."""
        landed_df, watermark = self.read(work.run)
        passthrough_cols = dict.fromkeys(
            [
                self.key,
                "landed_on",
                *(name for name in self.carry if name in landed_df.columns),
            ]
        )
        return (
            work.attempt.pending(repartition_if_small(landed_df)).withColumn(
                "landed_on", F.col("created_on")
            ),
            list(passthrough_cols),
            watermark,
        )

    def _judge(
        self, work: _ImportContext, records_df: DataFrame, mapper: Callable
    ) -> DataFrame:
        mapper = partial(mapper, schema=work.record, tables=work.run.warehouse.read)
        return imports.validate_records(
            records_df, mapper, self.rules, [self.key], work.run.bindings
        )

    def _judge_messages(
        self, work: _ImportContext, landed_df: DataFrame, validated_df: DataFrame
    ) -> DataFrame:
        """Reject all records of a failed message when all-or-nothing loading or a stopping check requires it."""
        if not self._judges_whole_messages:
            return validated_df
        verdicts_df = imports.compute_message_verdicts(
            landed_df,
            validated_df,
            [self.key],
            skip_invalid_rows=self.skip_invalid_rows,
        )
        return imports.reject_failed_message_records(
            validated_df, _write_report(work, "verdicts", verdicts_df), [self.key]
        )

    def _quarantine(self, work: _ImportContext, validated_df: DataFrame) -> None:
        rejected_df = imports.get_quarantined_records(
            validated_df,
            [self.key],
            ["violations"] if "violations" in validated_df.columns else [],
        )
        quarantine_df = rejected_df.withColumns(work.run.stamps())
        work.attempt.append(
            work.table.companion("quarantine"), quarantine_df, REJECTED, widen=True
        )

    def _announce_and_load(
        self, work: _ImportContext, statuses_df: DataFrame, accepted_df: DataFrame
    ) -> WriteResult | None:
        """Record the attempt and load the target. Upserts are idempotent, so they can run concurrently with recording."""
        writes = (
            partial(work.attempt.announce, statuses_df),
            partial(self._load, work, accepted_df),
        )
        return (
            run_concurrently(work.run.spark, *writes)
            if self._keys
            else [write() for write in writes]
        )[1]

    def _load(self, work: _ImportContext, accepted_df: DataFrame) -> WriteResult | None:
        """Write accepted rows to the target. Write metrics for a versioned target are not known at this point."""
        ctx = work.run
        table = work.table
        mode = Upsert(keys=self._keys, order_by=self._arrival)
        if not self._keys:
            accepted_df = work.attempt.unwritten(table, accepted_df, ACCEPTED)
        audit_cols = {
            name: value
            for name, value in ctx.stamps(table).items()
            if name not in self.carry
        }
        mapped_df = apply_mappers(
            accepted_df, self.before_load, ctx.bindings
        ).withColumns(audit_cols)
        transposed_cols = {
            prop.column for prop in work.record.properties if prop.get("x-rows-in")
        }
        schema_cols = [
            name
            for name in work.record.columns
            if name in mapped_df.columns and name not in transposed_cols
        ]
        output_cols = [*schema_cols, *self.carry, *audit_cols]
        if self._is_versioned:
            versioned_df = mapped_df.select(
                *dict.fromkeys([*output_cols, *self._arrival])
            )
            return self.stored_tables(ctx.warehouse)[table.name].upsert(
                versioned_df, work.attempt.token
            )
        if not self._keys:
            return table.append(mapped_df.select(*output_cols), work.attempt.token)
        source_df = mapped_df.withColumns(mode.arrival()).select(
            *output_cols, *mode.arrival()
        )
        return (
            self.partitioning.write(ctx, table, source_df, mode)
            if self.partitioning
            else mode.write(table, source_df)
        )

    def _load_children(self, work: _ImportContext, accepted_df: DataFrame) -> None:
        ctx = work.run
        tables = self.stored_tables(work.run.warehouse)
        inherited_cols = list(
            dict.fromkeys([self.key, "row_no", *self._keys, "landed_on"])
        )

        def load_child(child: ChildTable) -> None:
            table = ctx.warehouse.table(child.name)
            mappers = self.before_load
            parent_df = apply_mappers(
                accepted_df,
                mappers if child.name in self.child_tables.values() else (),
                ctx.bindings,
            )
            changes_df = child.changes(parent_df, inherited_cols).withColumns(
                ctx.stamps(table)
            )
            if self._is_versioned:
                tables[child.name].upsert(changes_df, work.attempt.token)
            elif self._keys:
                mode = ReplaceSets(
                    keys=[*self._keys, *child.set_key], order_by=self._arrival
                )
                mode.write(
                    table, changes_df.withColumns(mode.arrival()).drop("landed_on")
                )
            else:
                work.attempt.append(
                    table,
                    changes_df.where(IS_MEMBER).drop(IS_MEMBER, "landed_on"),
                    ACCEPTED,
                )

        def get_depth(child: ChildTable) -> int:
            return max(len(child.positions), 1)

        for _, level in groupby(
            sorted(self._children(ctx.warehouse, work.record), key=get_depth), get_depth
        ):
            run_concurrently(
                ctx.spark, *(partial(load_child, child) for child in level)
            )

    def _result(
        self,
        work: _ImportContext,
        statuses_df: DataFrame,
        write_result: WriteResult | None,
        watermark: str | None,
    ) -> StepResult:
        """Build the step result, raising ``NothingImported`` if all input was rejected.

        Counts come from record statuses for versioned targets and for deliveries, since a replay may write nothing.
        """
        use_write_metrics = write_result is not None and not work.run.delivery
        if use_write_metrics and write_result.inserted + write_result.updated:
            return to_step_result(write_result, watermark)
        records_df = statuses_df.where(
            F.isnotnull("row_no") | (F.col("fate") == REFUSED)
        )
        reads, writes = records_df.agg(
            F.count("*"), F.count_if(F.col("fate") == ACCEPTED)
        ).first()
        if reads and not writes:
            raise NothingImported("All input of the import was rejected")
        if use_write_metrics:
            return to_step_result(write_result, watermark)
        return StepResult(
            writes,
            {"reads": reads, "writes": writes, "errors": reads - writes},
            watermark,
        )


@dataclass(frozen=True, kw_only=True)
class JsonImport(ImportStep):
    """Import messages with ``request_id``, ``created_on``, ``content_type`` and ``http_body`` columns.

    In addition to the target and its child tables, this writes ``<target>_quarantine``, ``<target>_outcomes`` with
    each record's outcome, ``<target>_verdicts`` when message-level validation applies, and one note per message. A
    message with no parseable records is also quarantined, with a reason and a null row number. ``report`` adds
    sender-facing notes and logs a failed step run for each message whose records were all rejected. With
    ``tracks_sent``, mappers get a ``sent`` column listing the properties present in any record of the message.

    With ``validate``, each record must also pass JSON Schema validation, including composition rules. Failing records
    are rejected as ``schema_violation`` and quarantined with the path and rule of each error in ``violations``.
    """

    key: ClassVar[str] = "request_id"

    schema: MessageSchema
    merge_fragments: bool = False
    tracks_sent: bool = False
    validate: bool = False
    report: ErrorReport | None = None

    @property
    def record(self) -> RecordSchema:
        return self.schema.record

    @property
    def _has_nested(self) -> bool:
        return any(prop.child_schema for prop in self.record.properties)

    def _import(self, work: _ImportContext) -> StepResult:
        ctx, (messages_df, passthrough_cols, watermark) = work.run, self._landed(work)
        passthrough_cols += (
            ["sent"]
            if self.tracks_sent or self._children(ctx.warehouse, work.record)
            else []
        )
        validated_df = self._judge(
            work,
            self._records(work, messages_df, passthrough_cols),
            imports.map_by_schema,
        )
        validated_df = work.store(self._worth_storing(validated_df))
        if child_tables.has_fallible_children(work.record):
            validated_df = work.store(
                child_tables.propagate_child_errors(
                    validated_df, work.record, [self.key, "row_no"], ctx.read
                )
            )
        validated_df = self._judge_messages(work, messages_df, validated_df)
        accepted_df = validated_df.where("rejection IS NULL")
        statuses_df = _get_record_statuses(validated_df, self.key)
        existing_df = work.table.read(like=validated_df.select(*work.record.columns))
        write_result = self._announce_and_load(work, statuses_df, accepted_df)
        run_concurrently(
            ctx.spark,
            lambda: self._account(work, validated_df, existing_df),
            lambda: self._load_children(work, accepted_df),
            lambda: self._quarantine(work, validated_df),
        )
        return self._result(work, statuses_df, write_result, watermark)

    def _records(
        self,
        work: _ImportContext,
        messages_df: DataFrame,
        passthrough_cols: Sequence[str],
    ) -> DataFrame:
        schema = self.schema.with_record(work.record)
        records_df = read_records(
            messages_df,
            schema,
            passthrough_cols,
            fragments=self.merge_fragments,
            outer=True,
        )
        if not self.validate:
            return records_df
        validated_df = records_df.withColumn(
            "violations",
            with_pushdown_barrier(violations(F.col("record"), work.record.definition)),
        )
        return validated_df.withColumn(
            "problem",
            F.coalesce("problem", F.when(F.size("violations") > 0, SCHEMA_VIOLATION)),
        )

    def _worth_storing(self, validated_df: DataFrame) -> DataFrame:
        """Prune redundant copies of each record before materializing, keeping only what downstream writes need."""
        if self.report:
            validated_df = validated_df.withColumn("error", self.report.wording())
        if self._has_nested:
            return validated_df.drop("raw")
        if not self._judges_whole_messages:
            validated_df = validated_df.withColumn(
                "record", F.when(F.col("rejection").isNotNull(), F.col("record"))
            )
        return validated_df.drop("raw", "nodes", "written")

    def _account(
        self, work: _ImportContext, validated_df: DataFrame, existing_df: DataFrame
    ) -> None:
        """Write per-record outcomes and log per-message notes.

        Versioned targets are not read for comparison, so their accepted records are all reported as ``loaded``.
        """
        ctx = work.run
        records_df = validated_df.where("row_no IS NOT NULL")
        if self._is_versioned:
            outcomes_df = records_df.withColumn(
                "outcome", F.coalesce("rejection", F.lit(imports.LOADED))
            )
        else:
            keys = [name for name in self._keys if name in validated_df.columns]
            outcomes_df = imports.add_record_outcomes(
                records_df, existing_df, keys, self._arrival
            )
        outcomes_df = outcomes_df.select(
            self.key, "row_no", "outcome", "has_duplicate_keys", *work.record.columns
        )
        report_df = (
            outcomes_df
            if ctx.delivery
            else _write_report(work, "outcomes", outcomes_df)
        )
        unparsed_df = validated_df.where("row_no IS NULL").select(
            self.key, F.col("rejection").alias("outcome")
        )
        notes_df = build_message_notes(
            report_df.unionByName(unparsed_df, allowMissingColumns=True), self.key
        )
        if self.report:
            failed_df = notes_df.where("count_reads > 0 AND count_writes = 0").select(
                *_failed_run_columns(ctx, F.col("message"))
            )
            ctx.record_batches(failed_df)
            notes_df = notes_df.unionByName(
                self.report.notes(validated_df, self.key), allowMissingColumns=True
            )
        ctx.note_all(notes_df)


@dataclass(frozen=True, kw_only=True)
class SheetImport(ImportStep):
    """Import workbook uploads with ``upload_id``, ``created_on`` and ``file_content`` columns.

    An invalid cell rejects the entire file; see ``validate_workbooks`` for details and for ``strict``. In addition to
    the target, this writes ``<target>_files`` with each file's validation result, ``<target>_refusals`` with the
    rejection reasons, and ``<target>_faults`` with the sheet rows that the sender must fix. Lookups and rules are then
    applied to the rows of valid files in the same way as to JSON records.
    """

    key: ClassVar[str] = "upload_id"

    schema: RecordSchema
    strict: bool = False
    first_row: int = 2

    @property
    def record(self) -> RecordSchema:
        return self.schema

    def _import(self, work: _ImportContext) -> StepResult:
        uploads_df, passthrough_cols, watermark = self._landed(work)
        # In a watched directory, the file name may be the only thing that distinguishes two files.
        file_keys = (
            [self.key, "file_name"]
            if work.run.delivery and "file_name" in uploads_df.columns
            else [self.key]
        )
        passthrough_cols = list(dict.fromkeys([*passthrough_cols, *file_keys]))
        workbooks_df = work.store(
            workbooks.read_workbooks(
                uploads_df, work.record, passthrough_cols, first_row=self.first_row
            )
        )
        files_df = _write_report(
            work,
            "files",
            workbooks.validate_workbooks(
                workbooks_df, work.record, passthrough_cols, strict=self.strict
            ),
        )
        valid_files_df = files_df.where(F.col("verdict") == workbooks.LOADED)
        rows_df = workbooks.select_sheet_rows(
            workbooks.filter_valid_files(workbooks_df, files_df, file_keys),
            passthrough_cols,
        )
        if any(prop.get("x-rows-in") for prop in self.schema.properties):
            rows_df = workbooks.with_sent_properties(
                rows_df, valid_files_df, work.record, file_keys
            )
        if self._judges_rows:
            records_df = rows_df.withColumn("has_duplicate_keys", F.lit(False))
            validated_df = self._judge_messages(
                work,
                valid_files_df,
                work.store(self._judge(work, records_df, imports.derive_by_schema)),
            )
        else:
            validated_df = rows_df.withColumn("rejection", F.lit(None).cast("string"))
        accepted_df = validated_df.where("rejection IS NULL")
        reasons_df = workbooks.get_rejection_reasons(files_df, file_keys)
        rejected_files_df = reasons_df.select(self.key, F.lit(REFUSED).alias("fate"))
        statuses_df = _get_record_statuses(validated_df, self.key).unionByName(
            rejected_files_df, allowMissingColumns=True
        )
        write_result = self._announce_and_load(work, statuses_df, accepted_df)
        self._load_children(work, accepted_df)
        rejection_tables = {
            "refusals": reasons_df,
            "faults": workbooks.get_invalid_rows(
                workbooks_df, files_df, work.record, file_keys
            ),
        }
        run_concurrently(
            work.run.spark,
            *(
                partial(_append_rejections, work, *table)
                for table in rejection_tables.items()
            )
        )
        if self._judges_rows:
            self._quarantine(work, validated_df)
        return self._result(work, statuses_df, write_result, watermark)

    @property
    def _judges_rows(self) -> bool:
        has_derived_cols = any(
            prop.calculation or prop.get("x-lookup") for prop in self.schema.properties
        )
        return has_derived_cols or self.rules != ImportRules()


def _get_record_statuses(validated_df: DataFrame, key: str) -> DataFrame:
    return validated_df.select(
        key,
        "row_no",
        F.when(F.isnull("rejection"), ACCEPTED).otherwise(REJECTED).alias("fate"),
    )


def _append_rejections(work: _ImportContext, purpose: str, rows: DataFrame) -> None:
    """Append details of rejected files to a companion table, once per file regardless of retries."""
    work.attempt.append(
        work.table.companion(purpose),
        rows.withColumns(work.run.stamps()),
        REFUSED,
        widen=True,
    )


def _write_report(work: _ImportContext, purpose: str, rows: DataFrame) -> DataFrame:
    """Overwrite a companion table with this run's report and read it back. Micro-batches use scratch space instead."""
    if work.run.delivery:
        return work.store(rows)
    work.table.companion(purpose).replace(rows)
    return work.table.companion(purpose).read()


def _failed_run_columns(ctx: RunContext, reason: Column) -> list[Column]:
    return [
        F.lit(ctx.flow_run_id).alias("flow_run_id"),
        F.xxhash64(F.lit(ctx.step_run_id), reason).alias("step_run_id"),
        F.lit(1).alias("error_flag"),
        reason.alias("error_message"),
    ]
