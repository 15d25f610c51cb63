"""Route messages to their flows and load each one using the import step configured for its flow.

Each message is a separate run that succeeds or fails independently. All messages are processed together, so the number
of Spark jobs does not depend on the number of messages or flows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright import storage
from loadwright.functions.expressions import Expression, expression
from loadwright.operators.intake import route_messages
from loadwright.operators.joins import join_lookup
from loadwright.operators.ordering import first_per_key
from loadwright.plans.flow import RunContext, StepResult
from loadwright.plans.object_inputs import build_object_columns, extract_message_cells
from loadwright.plans.recipes import (
    NO_RESULT,
    NO_TARGET,
    STEP_COLUMN,
    RecipeRegistry,
    recipe_key,
)
from loadwright.plans.table_steps import SourceStep
from loadwright.schema import MessageSchema
from loadwright.session import run_concurrently
from loadwright.sources.messages import PARSER_LIMIT_ERRORS
from loadwright.sources.tables import repartition_if_small

INACTIVE = "inactive"
UNROUTABLE = "unroutable"
NO_RECORDS = "no_records"
FAILED = "failed"
DONE = "done"

_RUN_ID_COLUMNS = ["flow_run_id", "step_run_id"]


@dataclass(frozen=True, kw_only=True)
class DispatchStep(SourceStep):
    """Import messages as configured at run time in the ``endpoints``, ``flow_steps`` and ``step_configs`` tables.

    Each message is routed to the enabled JSON import with the lowest ID in its endpoint's flow; see ``Recipe`` for how
    its records are transformed. Results are appended to ``objects`` with the step's ``to_object`` as ``object_alias``,
    the ``object_columns``, the ``request_id`` and the message's run IDs. Rows are never overwritten, because the result
    must not depend on message arrival order.

    Each import then gets a run log row and a note with its counters or failure reason. Finally, every message gets a
    row in ``outcomes`` (``inactive``, ``unroutable``, ``no_records``, ``failed`` or ``done``) with its counts and the
    ``measures`` of its result.
    """

    envelope: MessageSchema
    objects: str
    object_columns: str
    outcomes: str
    masters: Sequence[str] = ()
    measures: Mapping[str, Expression] = field(default_factory=dict)

    def run(self, run: RunContext) -> StepResult:
        messages, watermark = self.read(run)
        with storage.scratch_space(run.spark) as materialize:
            registry = RecipeRegistry(
                run.warehouse,
                StructType.fromDDL(self.object_columns),
                self.masters,
                run.params,
                materialize,
            )
            routed = materialize(self._route(run, repartition_if_small(messages)))
            routed = join_lookup(
                routed, registry.compile(routed.where("outcome IS NULL")), ["recipe"]
            )
            records = materialize(
                self._records(routed.where("outcome IS NULL"), registry)
            )
            results, errors = registry.evaluate(
                records.where("row_no IS NOT NULL"), list(registry.recipes)
            )
            totals = F.struct(
                F.sum("count_reads"),
                F.sum("count_writes"),
                F.count_if(F.col("outcome") == FAILED),
            )
            outcomes, counts = storage.store_with_metric(
                materialize, self._judge(run, routed, records, results, errors), totals
            )

            self._load(run, outcomes, results)
            run_concurrently(
                run.spark,
                lambda: self._log_runs(run, outcomes),
                lambda: self._log_notes(run, outcomes),
            )
            run.warehouse.table(self.outcomes).append(outcomes, run.delivery)
        reads, writes, failures = (count or 0 for count in counts)
        return StepResult(
            writes, {"reads": reads, "writes": writes, "errors": failures}, watermark
        )

    def _route(self, run: RunContext, messages: DataFrame) -> DataFrame:
        """Join each message to its import step, setting ``outcome`` for inactive or unroutable messages."""
        imports = run.read("flow_steps").where(
            "step_kind = 'json_import' AND disabled_flag = 0"
        )
        first_imports = first_per_key(
            imports.select("flow_id", "step_id", "step_kind", "to_object"),
            ["flow_id"],
            ["step_id"],
        )
        steps = join_lookup(
            first_imports, run.read("step_configs"), ["step_id"]
        ).withColumn("recipe", recipe_key())
        requests = messages.select(
            "request_id", "service_id", "url_path", "content_type", "http_body"
        )
        routed = join_lookup(
            route_messages(requests, run.read("endpoints"), even_if_inactive=True),
            steps,
            ["flow_id"],
        )
        outcome = F.when(F.col("routing") == INACTIVE, INACTIVE).when(
            F.isnull("step_id"), UNROUTABLE
        )
        return routed.withColumns(
            {
                "outcome": outcome,
                "http_body": F.when(outcome.isNull(), F.col("http_body")),
            }
        )

    def _records(self, messages: DataFrame, registry: RecipeRegistry) -> DataFrame:
        keep_columns = [STEP_COLUMN, "recipe", "properties"]
        cells = extract_message_cells(
            messages.withColumn(STEP_COLUMN, F.col("request_id")),
            self.envelope,
            registry.json_properties,
            keep_columns,
        )
        return cells.select(
            STEP_COLUMN,
            "recipe",
            "row_no",
            "problem",
            *build_object_columns(registry.objects),
        )

    def _judge(
        self,
        run: RunContext,
        routed: DataFrame,
        records: DataFrame,
        results: DataFrame,
        errors: Mapping[int, str],
    ) -> DataFrame:
        measures = [
            expression(value).alias(name) for name, value in self.measures.items()
        ]
        read_stats = records.groupBy(STEP_COLUMN).agg(
            F.count("row_no").alias("count_reads"), F.max("problem").alias("problem")
        )
        write_stats = results.groupBy(STEP_COLUMN).agg(
            F.count("*").alias("count_writes"), *measures
        )
        metric_columns = ["count_reads", "count_writes", *self.measures]
        message_stats = join_lookup(
            join_lookup(routed, read_stats, {STEP_COLUMN: "request_id"}),
            write_stats,
            {STEP_COLUMN: "request_id"},
        ).fillna(0, metric_columns)
        error = F.coalesce(
            "fault",
            F.when(F.isnull("to_object"), NO_TARGET),
            *(
                F.when(F.col("request_id") == request_id, error)
                for request_id, error in errors.items()
            ),
            F.when(F.col("count_writes") == 0, NO_RESULT),
        )
        import_outcome = (
            F.when(F.col("count_reads") == 0, NO_RECORDS)
            .when(error.isNotNull(), FAILED)
            .otherwise(DONE)
        )
        outcomes = message_stats.withColumn(
            "outcome", F.coalesce("outcome", import_outcome)
        )
        outcome = F.col("outcome")
        run_ids = [
            F.xxhash64(F.lit(value), "request_id").bitwiseAND(2**62 - 1)
            for value in run.run_ids.values()
        ]
        return outcomes.select(
            "request_id",
            "flow_id",
            "step_id",
            "to_object",
            *(
                F.when(outcome.isin(FAILED, DONE), run_id).alias(name)
                for name, run_id in zip(_RUN_ID_COLUMNS, run_ids, strict=True)
            ),
            outcome,
            F.when(outcome == FAILED, error)
            .otherwise(F.col("problem"))
            .alias("reason"),
            "count_reads",
            *(
                F.when(outcome == DONE, F.col(name)).otherwise(0).alias(name)
                for name in metric_columns[1:]
            ),
        )

    def _load(self, run: RunContext, outcomes: DataFrame, results: DataFrame) -> None:
        succeeded = outcomes.where(F.col("outcome") == DONE).selectExpr(
            "request_id", "to_object AS object_alias", *_RUN_ID_COLUMNS
        )
        df = join_lookup(
            results.withColumnRenamed(STEP_COLUMN, "request_id").drop("record"),
            succeeded,
            ["request_id"],
            "inner",
        )
        df = df.withColumn(
            "row_id", F.xxhash64("flow_run_id", F.monotonically_increasing_id())
        )
        run.warehouse.table(self.objects).append(df, run.delivery, widen=True)

    def _log_runs(self, run: RunContext, outcomes: DataFrame) -> None:
        imports = outcomes.where(F.col("outcome").isin(FAILED, DONE))
        flags = [
            f"int(outcome = '{DONE}') AS success_flag",
            f"int(outcome = '{FAILED}') AS error_flag",
        ]
        counters = f"to_json(struct({', '.join(['request_id', 'count_reads', 'count_writes', *self.measures])}))"
        result_exprs = [
            "count_writes AS result_count",
            f"{counters} AS result_json",
            "reason AS error_message",
        ]
        run.log.record_all(
            imports.selectExpr(
                *_RUN_ID_COLUMNS, "flow_id", "step_id", *flags, *result_exprs
            ),
            run.delivery,
        )

    def _log_notes(self, run: RunContext, outcomes: DataFrame) -> None:
        outcomes_to_log = outcomes.where(
            F.col("outcome").isin(FAILED, DONE)
            | F.col("reason").isin(*PARSER_LIMIT_ERRORS)
        )
        run.note_all(
            outcomes_to_log.selectExpr(
                *_RUN_ID_COLUMNS,
                "format_string('Message %d: %s', request_id, coalesce(reason, 'imported')) AS message",
                "if(reason IS NULL, 'SUCCESS', 'ERROR') AS message_type",
                "count_reads",
                "count_writes",
                "int(reason IS NOT NULL) AS count_errors",
                "to_json(struct(request_id)) AS context_data",
            )
        )
