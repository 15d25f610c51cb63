"""Steps that run user-supplied Spark SQL.

The SQL references the step's source rows as ``IDENTIFIER(:source)`` and each of its ``tables`` as
``IDENTIFIER(:<name>)``. The caller's parameters, ``:flow_run_id``, ``:step_run_id``, ``:clock``, ``:last_mark`` and
``:current_mark`` are bound as values.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright import storage
from loadwright.errors import StepFailed
from loadwright.functions.aggregates import sorted_list
from loadwright.functions.expressions import Expression, sql_arguments
from loadwright.operators.assertions import Assertion, evaluate_view, find_violations
from loadwright.operators.loads import ACTION, INSERTED, UPDATED
from loadwright.operators.mapping import apply_mappers
from loadwright.plans.flow import RunContext, StepResult
from loadwright.plans.load_modes import LoadMode
from loadwright.plans.table_steps import SourceStep, to_step_result
from loadwright.session import run_concurrently
from loadwright.sources.tables import APPENDED, FULL, WriteResult

_INSERT_TARGET_PATTERN = re.compile(
    r"(\bINSERT\s+(?:INTO|OVERWRITE)\s+(?:TABLE\s+)?IDENTIFIER\s*\(\s*):target\b",
    re.IGNORECASE,
)


@dataclass(frozen=True, kw_only=True)
class SqlStep(SourceStep):
    tables: Sequence[str] = ()

    @contextmanager
    def bound(
        self, run: RunContext, **extra_tables: DataFrame
    ) -> Iterator[dict[str, Any]]:
        """Yield the bindings for all parameter markers available to the step's SQL."""
        df, watermark = self.read(run)
        with run.views(
            {
                **{name: run.read(name) for name in self.tables},
                "source": df,
                **extra_tables,
            }
        ) as bindings:
            yield {**bindings, "current_mark": watermark}


@dataclass(frozen=True, kw_only=True)
class SqlScript(SqlStep):
    """Run statements, separated by semicolons, that insert into ``IDENTIFIER(:target)``.

    What they insert is added to ``target`` when the last of them has succeeded, or with ``overwrite`` becomes its
    whole content. Where a statement reads the target, it sees the stored rows and those inserted so far;
    ``IDENTIFIER(:stored)`` is the target as it was. ``target_columns`` declares a target that may not exist yet.
    """

    script: str
    target: str
    target_columns: str | None = None
    overwrite: bool = False

    def run(self, run: RunContext) -> StepResult:
        spark = run.spark
        table = run.warehouse.table(self.target)
        is_new = self.target_columns is not None and not table.exists()
        schema = (
            StructType.fromDDL(self.target_columns) if is_new else table.read().schema
        )
        with table.new_part(schema, FULL if self.overwrite else APPENDED) as path:
            storage.make_folder(spark, path)
            inserted_df = spark.read.schema(schema).parquet(path)
            stored_df = table.read(like=inserted_df)
            script = _INSERT_TARGET_PATTERN.sub(
                r"\1:inserted", self.script.strip().removesuffix(";")
            )
            with self.bound(
                run,
                inserted=inserted_df,
                stored=stored_df,
                target=stored_df.unionByName(inserted_df),
            ) as bindings:
                spark.sql(f"BEGIN\n{script}\n;\nEND", sql_arguments(bindings))
            row_count = spark.read.schema(schema).parquet(path).count()
        return StepResult(row_count, {"writes": row_count}, bindings["current_mark"])


@dataclass(frozen=True)
class SqlChange:
    """A query and the load mode used to apply its result: insert, update, merge or delete."""

    sql: str
    mode: LoadMode


@dataclass(frozen=True, kw_only=True)
class SqlChanges(SqlStep):
    """Apply ``changes`` to ``target`` atomically and in order, and report the number of affected rows.

    Each query sees the result of the preceding changes as ``IDENTIFIER(:target)``. Rows that it inserts or updates get
    the run ID audit columns, unless the query selects those itself. Only the rows involved in a change are materialized
    between changes. The target is written once and keeps its partitioning.
    """

    changes: Sequence[SqlChange]
    target: str

    def run(self, run: RunContext) -> StepResult:
        table = run.warehouse.table(self.target)
        target_df, totals = table.read(), Counter()
        metric = F.struct(
            *(
                F.count_if(F.col(ACTION) == action).alias(action)
                for action in (UPDATED, INSERTED)
            )
        )
        with self.bound(run) as bindings, storage.scratch_space(
            run.spark
        ) as materialize:
            for change in self.changes:
                with run.views({"target": target_df}) as target_bindings:
                    df = run.spark.sql(
                        change.sql, sql_arguments({**bindings, **target_bindings})
                    )
                audit_columns = {
                    name: value
                    for name, value in run.stamps(table).items()
                    if name not in df.columns
                }
                df = materialize(
                    df.withColumns({**audit_columns, **change.mode.arrival()})
                )
                affected_df, unaffected_df = change.mode.split(target_df, df)
                changed_df, counts = storage.store_with_metric(
                    materialize, change.mode.next_state(affected_df, df), metric
                )
                target_df = unaffected_df.unionByName(changed_df.drop(ACTION))
                totals.update(counts.asDict())
            replace_result, count_before = run_concurrently(
                run.spark, lambda: table.replace(target_df), table.read().count
            )
        deleted_count = count_before + totals[INSERTED] - replace_result.rows
        write_result = WriteResult(
            replace_result.rows, totals[INSERTED], totals[UPDATED], deleted_count
        )
        return to_step_result(write_result, bindings["current_mark"])


@dataclass(frozen=True, kw_only=True)
class SqlAssertions(SqlStep):
    """Run every assertion and append the violations to ``target``, then fail if a blocking assertion was violated.

    ``columns`` defines extra columns to store with each violation. With ``per_run``, violations carry the
    ``flow_run_id`` of the run that staged their rows, and each run with a blocking violation is also logged as failed.
    """

    assertions: Sequence[Assertion]
    target: str
    columns: Mapping[str, Expression] | None = None
    per_run: bool = False

    def run(self, run: RunContext) -> StepResult:
        table = run.warehouse.table(self.target)
        with self.bound(run) as bindings:
            violations_df = find_violations(run.spark, self.assertions, bindings)
            audit_columns = {
                name: value
                for name, value in run.stamps().items()
                if name not in violations_df.columns
            }
            mapped_df = apply_mappers(
                violations_df.withColumns(audit_columns),
                [self.columns] if self.columns else [],
                bindings,
            )
            write_result = table.append(mapped_df, widen=True)
        if write_result.rows and any(assertion.stops for assertion in self.assertions):
            self._stop_on(
                run,
                table.last_load().where((F.col(ACTION) == INSERTED) & F.col("stops")),
            )
        return StepResult(0, {"warnings": write_result.rows}, bindings["current_mark"])

    def _stop_on(self, run: RunContext, blocking_df: DataFrame) -> None:
        failed_checks = F.concat(
            F.lit("Failed checks: "), sorted_list(F.col("check_name"), distinct=True)
        )
        violation_count, message = blocking_df.agg(F.count("*"), failed_checks).first()
        if not violation_count:
            return
        if self.per_run:
            failed_runs_df = blocking_df.groupBy("flow_run_id").agg(
                failed_checks.alias("error_message")
            )
            run.record_batches(failed_runs_df.withColumn("error_flag", F.lit(1)))
        raise StepFailed(f"{message} ({violation_count} hits)")


@dataclass(frozen=True, kw_only=True)
class ValidateView(SqlStep):
    """Evaluate every column of a query for all rows. Reports the row count, or fails on an evaluation error."""

    sql: str = "SELECT * FROM IDENTIFIER(:source)"

    def run(self, run: RunContext) -> StepResult:
        with self.bound(run) as bindings:
            row_count = evaluate_view(run.spark, self.sql, bindings)
        return StepResult(row_count, {"reads": row_count}, bindings["current_mark"])
