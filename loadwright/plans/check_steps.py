"""Steps for data quality checks and load auditing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.errors import StepFailed, validate_choice
from loadwright.operators.checks import (
    DUPLICATE_POLICIES,
    Check,
    apply_checks,
    duplicate_keys,
    evaluate_batches,
    get_passed_rows,
)
from loadwright.operators.notes import audit_loads
from loadwright.operators.ordering import number_rows
from loadwright.plans.flow import Flow, RunContext, Step, StepResult
from loadwright.plans.run_log import RunLog
from loadwright.plans.table_steps import Load, SourceStep, to_step_result

CONTROL_TOTALS = "Control totals"


@dataclass(frozen=True, kw_only=True)
class CheckRows(SourceStep):
    """Log the number of rows failing each check, then fail if any blocking check failed. Writes no table."""

    checks: Sequence[Check]

    def run(self, run: RunContext) -> StepResult:
        df, watermark = self.read(run)
        counts = (
            apply_checks(df, self.checks)
            .agg(*(F.count_if(check.was_failed) for check in self.checks))
            .first()
        )
        failures = [
            (check, count)
            for check, count in zip(self.checks, counts, strict=True)
            if count
        ]
        for check, count in failures:
            run.note(
                f"{count} rows failed check '{check.name}'",
                "ERROR" if check.stops else "WARNING",
            )
        blocking_failures = [check.name for check, _ in failures if check.stops]
        if blocking_failures:
            raise StepFailed(f"Failed checks: {', '.join(blocking_failures)}")
        return StepResult(0, {"warnings": sum(counts)}, watermark)


@dataclass(frozen=True, kw_only=True)
class Gate(SourceStep):
    """Validate each ``batch`` independently and append the remaining rows of passing batches to ``target``.

    The per-batch results are written first, to ``<target>_verdicts``.
    """

    checks: Sequence[Check]
    target: str
    batch: Sequence[str] = ("flow_run_id",)

    def run(self, run: RunContext) -> StepResult:
        df, watermark = self.read(run)
        table = run.warehouse.table(self.target)
        checked_df = apply_checks(df, self.checks)
        verdicts_table = table.companion("verdicts")
        verdicts_table.replace(evaluate_batches(checked_df, self.checks, self.batch))
        return to_step_result(
            table.append(
                get_passed_rows(checked_df, verdicts_table.read(), self.batch)
            ),
            watermark,
        )


@dataclass(frozen=True, kw_only=True)
class FindDuplicates(SourceStep):
    """Write to ``target`` the rows that have duplicate ``keys`` within the run that staged them.

    Rows are numbered within their run by ``order_by``. The ``error`` policy logs each affected run as failed, while
    ``warn`` logs a warning for it. No rows are removed.
    """

    keys: Sequence[str]
    order_by: Sequence[str]
    target: str
    policy: str = "error"

    def __post_init__(self):
        validate_choice("duplicate policy", self.policy, DUPLICATE_POLICIES)

    def run(self, run: RunContext) -> StepResult:
        df, watermark = self.read(run)
        table = run.warehouse.table(self.target)
        batch_keys = ["flow_run_id"]
        numbered_df = number_rows(
            df.select(*self.order_by, *batch_keys, *self.keys),
            batch_keys,
            self.order_by,
        )
        duplicate_count = table.replace(
            duplicate_keys(numbered_df, batch_keys, self.keys)
        ).rows
        duplicates_by_run = table.read().groupBy(*batch_keys)
        message = F.format_string("%d rows share their key with another", F.count("*"))
        if self.policy == "error":
            run.record_batches(
                duplicates_by_run.agg(
                    message.alias("error_message"), F.lit(1).alias("error_flag")
                )
            )
        else:
            run.note_all(
                duplicates_by_run.agg(
                    message.alias("message"), F.lit("WARNING").alias("message_type")
                )
            )
        return StepResult(
            0,
            {"errors" if self.policy == "error" else "warnings": duplicate_count},
            watermark,
        )


@dataclass(frozen=True, kw_only=True)
class AuditLoads(SourceStep):
    """Log audit metrics for loading each run's staged rows into ``target``; see ``audit_loads``.

    The counters are also written to ``<target>_audit``. The target itself is not modified.
    """

    target: str
    keys: Sequence[str]
    mark: str

    def run(self, run: RunContext) -> StepResult:
        df, watermark = self.read(run)
        table = run.warehouse.table(self.target)
        audit_table = table.companion("audit")
        batch_count = audit_table.replace(
            audit_loads(df, table.read(), ["flow_run_id"], self.keys, self.mark)
        ).rows
        batches = audit_table.read()
        outcome_exprs = [
            "count_reads AS result_count",
            "success_flag",
            "1 - success_flag AS error_flag",
        ]
        run.record_batches(
            batches.selectExpr(
                "flow_run_id",
                *outcome_exprs,
                "to_json(struct(increment_value)) AS result_json",
            )
        )
        counter_columns = [
            name for name in batches.columns if name.startswith("count_")
        ]
        message_exprs = [
            "'Load audited' AS message",
            "IF(success_flag = 1, 'SUCCESS', 'ERROR') AS message_type",
        ]
        run.note_all(
            batches.selectExpr("flow_run_id", *message_exprs, *counter_columns)
        )
        return StepResult(batch_count, mark=watermark)


@dataclass(frozen=True, kw_only=True)
class WithControlTotals(Step):
    """Run a load step, then immediately log aggregates of its target for reconciliation across runs."""

    step: Load
    totals: Mapping[str, str]

    @property
    def is_incremental(self) -> bool:
        return self.step.is_incremental

    def run(self, run: RunContext) -> StepResult:
        result = self.step.run(run)
        run_metrics = {"last_mark": run.last_run.mark, **result.counters}
        columns = [F.lit(value).alias(name) for name, value in run_metrics.items()]
        columns += [F.expr(total).alias(name) for name, total in self.totals.items()]
        run.note(
            CONTROL_TOTALS,
            context_data=run.read(self.step.target)
            .agg(F.to_json(F.struct(*columns)))
            .first()[0],
        )
        return result


def get_control_totals(log: RunLog, flow: Flow, totals_ddl: str) -> DataFrame:
    """Return a flow's step runs with ``last_mark``, ``reads``, ``creates``, ``updates`` and the ``totals_ddl`` columns."""
    context = F.from_json(
        "context_data",
        f"last_mark string, reads bigint, creates bigint, updates bigint, {totals_ddl}",
    )
    notes = (
        log.notes()
        .where(F.col("message") == CONTROL_TOTALS)
        .select("step_run_id", context.alias("_noted"))
    )
    return log.runs_of(flow.id).join(
        notes.select("step_run_id", "_noted.*"), "step_run_id"
    )
