"""Run any number of stored flows as a batch, each with an isolated view of the objects.

Flows advance in lockstep, in turns: the first step of every flow, then the second, and so on. Each turn runs a few
Spark jobs over the rows of all its steps, so the job count scales with the longest flow, not the number of flows.

Objects are never modified in place. A write step produces a *version*, identified by the step, which holds either the
appended rows or a full snapshot for a merge or replace. Later steps in the run read the latest snapshot plus subsequent
appends, and a failed step's version is never read. Only merges read their target; measures are kept as running totals.

Most flows are far shorter than the longest, so the cost of a turn must not scale with the total number of flows. Each
turn carries forward only the versions that later steps read and the outcomes of unfinished flows, and materializes its
input partitioned by recipe.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.functions.expressions import any_of
from loadwright.operators.joins import join_lookup, drop_listed
from loadwright.plans.agenda import resolve_step_states, plan_runs
from loadwright.plans.object_inputs import LandedInputs
from loadwright.plans.recipes import (
    APPEND_STEP_KINDS,
    CHECK,
    EXPORT,
    IMPORT_STEP_KINDS,
    MERGE,
    NO_RESULT,
    NO_TARGET,
    STEP_COLUMN,
    RecipeRegistry,
    recipe_key,
    union_all,
)
from loadwright.plans.run_log import RunLog
from loadwright.session import run_concurrently
from loadwright.sources.tables import Warehouse

# Larger exports are split into shards of about this many records and written by multiple tasks.
RECORDS_PER_FILE = 500_000

# Sentinel recipe values for merge target rows and for rows carried forward to a later turn.
_TARGET, _WAITING = "target", "waiting"
# Metadata that later turns need about an executed step.
_EXECUTION_PLAN_COLUMNS = [
    *("step_id", "flow_id", "turn", "position", "skips_to", "last_turn", "last_read"),
    *("step_kind", "to_object", "writes", "replaces"),
]


@dataclass(frozen=True)
class ObjectFlows:
    """The tables and configuration used to run stored flows.

    ``steps`` holds the rows of ``flow_steps`` with their ``step_config``; see ``Recipe``. ``objects`` has the
    ``object_alias`` and the columns that all objects share. Lookups may use the tables named in ``masters``.
    ``measures`` are counts or sums over a step's target, reported as of the end of that step.
    """

    warehouse: Warehouse
    steps: DataFrame
    objects: DataFrame
    landed: LandedInputs
    masters: Sequence[str]
    measures: Mapping[str, Column]

    def run(self, flows: DataFrame, params: Mapping | None = None) -> DataFrame:
        """Run each of the ``flows`` once, and return the steps reached with their ``state``, ``error`` and counts.

        A flow has failed if any of its steps has ``ends_flow`` set. The final state of each object that a run wrote is
        appended to ``changed_objects``, and exported records go to a new directory under ``object_exports``. Every step
        reached is logged, with an error note for each failure.
        """
        with storage.scratch_space(self.warehouse.spark) as materialize:
            return _BatchState(self, flows, params or {}, materialize).finish()


class _BatchState:
    """Intermediate state for a batch of flow runs in progress."""

    def __init__(
        self,
        config: ObjectFlows,
        flows: DataFrame,
        params: Mapping,
        materialize: storage.Materializer,
    ):
        self._setup, self._store = config, materialize
        self._schema = config.objects.drop("object_alias").schema
        self._book = registry = RecipeRegistry(
            config.warehouse, self._schema, config.masters, params, materialize
        )
        planned_steps = materialize(
            plan_runs(flows, config.steps, materialize).withColumn(
                "recipe", recipe_key()
            )
        )
        self._agenda = materialize(
            join_lookup(
                planned_steps,
                registry.compile(planned_steps.where("turn IS NOT NULL")),
                ["recipe"],
            )
        )
        self._measures = [expr.alias(name) for name, expr in config.measures.items()]
        self._versions = [
            config.objects.select(
                _version("object", "object_alias"), *self._schema.names
            )
        ]
        scheduled_steps = self._agenda.where("turn IS NOT NULL").withColumn(
            STEP_COLUMN, F.col("step_id")
        )
        self._given, self._steps = run_concurrently(
            flows.sparkSession,
            lambda: materialize(self._given_rows(scheduled_steps)),
            lambda: materialize(self._with_outlook(scheduled_steps)),
        )
        empty_df = registry.no_rows.withColumn("clashes", F.lit(False))
        self._recent = self._judge(self._steps.limit(0), empty_df, empty_df, empty_df)
        self._passed_on, self._results, self._outcomes = (
            [],
            [registry.no_results],
            [self._recent],
        )

    def finish(self) -> DataFrame:
        recipes_by_turn = self._steps.groupBy("turn").agg(F.collect_set("recipe"))
        for turn, recipe_ids in sorted(recipes_by_turn.collect()):
            self._take_turn(
                turn,
                [
                    recipe_id
                    for recipe_id in recipe_ids
                    if recipe_id in self._book.recipes
                ],
            )
        outcomes = union_all(self._outcomes).select(
            "step_id", "error", "result_rows", *self._setup.measures
        )
        step_states = storage.materialize(resolve_step_states(self._agenda, outcomes))
        writers = (self._write_objects, self._write_exports, self._write_log)
        run_concurrently(
            step_states.sparkSession,
            *(partial(writer, step_states) for writer in writers),
        )
        return step_states

    def _given_rows(self, steps: DataFrame) -> DataFrame:
        """Return the stored and imported rows that any step may read, with the first and last turn that reads them."""
        imported_df = self._setup.landed.rows_for(
            steps, self._book.json_properties, self._schema
        )
        source_df = union_all(
            [
                *self._versions,
                imported_df.select(_version("input", "step_id"), *self._schema.names),
            ]
        )
        object_reads = _get_object_inputs(steps).select(
            "turn", _version("object", "to_object")
        )
        read_ranges = (
            object_reads.union(_get_import_inputs(steps).select(object_reads.columns))
            .groupBy("version")
            .agg(F.min("turn").alias("first_read"), F.max("turn").alias("last_read"))
        )
        return join_lookup(
            source_df, read_ranges, ["version"], "inner"
        ).sortWithinPartitions("last_read")

    def _with_outlook(self, steps: DataFrame) -> DataFrame:
        """Add the target's initial measures (``start``), its ``last_read`` in the flow and the flow's ``last_turn``."""
        initial_measures = self._setup.objects.groupBy(
            F.col("object_alias").alias("to_object")
        ).agg(*self._measures)
        initial_measures = initial_measures.select(
            "to_object", F.struct(*self._setup.measures).alias("start")
        )
        last_reads = (
            _get_object_inputs(steps)
            .groupBy("flow_id", "to_object")
            .agg(F.max("turn").alias("last_read"))
        )
        steps = join_lookup(
            join_lookup(steps, initial_measures, ["to_object"]),
            last_reads,
            ["flow_id", "to_object"],
        )
        steps = steps.withColumn(
            "last_turn", F.max("turn").over(Window.partitionBy("flow_id"))
        )
        config_columns = [
            STEP_COLUMN,
            "from_object",
            "recipe",
            "fault",
            "keys",
            "outputs",
            "start",
        ]
        return steps.select(
            *_EXECUTION_PLAN_COLUMNS, *config_columns
        ).sortWithinPartitions("turn")

    def _take_turn(self, turn: int, recipe_ids: Sequence[str]) -> None:
        prior_outcomes = self._recent.where(F.col("last_turn") >= turn)
        active_steps = self._store(self._due(turn, prior_outcomes).hint("rebalance"))
        valid_steps = active_steps.where("fault IS NULL")
        columns = self._schema.names
        staged_df = self._store(
            self._gather(turn, valid_steps, prior_outcomes).hint("rebalance", "recipe"),
            "recipe",
        )

        def filter_by_kind(*kinds: str) -> tuple[DataFrame, list[str]]:
            selected_ids = [
                recipe_id
                for recipe_id in recipe_ids
                if self._book.recipes[recipe_id].kind in kinds
            ]
            return staged_df.where(F.col("recipe").isin(selected_ids)), selected_ids

        def run_merges() -> tuple[DataFrame, dict[int, str], DataFrame]:
            input_df, selected_ids = filter_by_kind(MERGE)
            if not selected_ids:
                return (
                    self._book.no_results,
                    {},
                    self._book.no_rows.withColumn("clashes", F.lit(False)),
                )
            changes_df, errors = self._book.evaluate(input_df, selected_ids)
            merge_steps = valid_steps.where(F.col("step_kind") == MERGE)
            target_df = staged_df.where(F.col("recipe") == _TARGET)
            return (
                changes_df,
                errors,
                self._store(
                    self._merge(merge_steps, target_df, changes_df).hint("rebalance")
                ),
            )

        (result_df, errors), (changes_df, merge_errors, merged_df) = run_concurrently(
            active_steps.sparkSession,
            partial(
                self._book.evaluate, *filter_by_kind(*APPEND_STEP_KINDS, CHECK, EXPORT)
            ),
            run_merges,
        )
        error_exprs = [
            F.when(F.col("step_id") == step_id, error)
            for step_id, error in (errors | merge_errors).items()
        ]
        executed_steps, (imported_df, _) = active_steps.withColumn(
            "fault", F.coalesce("fault", *error_exprs)
        ), filter_by_kind(*IMPORT_STEP_KINDS)
        turn_outcomes = self._judge(
            executed_steps,
            imported_df,
            result_df.unionByName(changes_df),
            union_all([result_df, merged_df]),
        )
        self._recent = self._store(
            prior_outcomes.where(F.col("last_turn") > turn)
            .unionByName(turn_outcomes)
            .hint("rebalance")
        )
        self._outcomes.append(self._recent.where(F.col("turn") == turn))
        new_versions = [
            result_df.select(_version("result", STEP_COLUMN), *columns),
            merged_df.select(_version("merged", STEP_COLUMN), *columns),
        ]
        self._passed_on = [
            staged_df.where(F.col("recipe") == _WAITING).select("version", *columns),
            *new_versions,
        ]
        self._versions += new_versions
        self._results.append(result_df)

    def _due(self, turn: int, prior_outcomes: DataFrame) -> DataFrame:
        """Return the turn's steps that no earlier failure skips, with their target's measures in ``start``."""
        is_failed = F.isnotnull("error")
        skip_positions = (
            prior_outcomes.where(is_failed)
            .groupBy("flow_id")
            .agg(F.max("skips_to").alias("skipped_to"))
        )
        latest_measures = (
            prior_outcomes.where(~is_failed)
            .groupBy("flow_id", "to_object")
            .agg(F.max_by(F.struct(*self._setup.measures), "position").alias("latest"))
        )
        turn_steps = join_lookup(
            self._steps.where(F.col("turn") == turn), skip_positions, ["flow_id"]
        )
        return join_lookup(
            turn_steps.where("position > coalesce(skipped_to, 0)"),
            latest_measures,
            ["flow_id", "to_object"],
        ).withColumns(
            {
                "start": F.when(~_is_full_rewrite(), F.coalesce("latest", "start")),
                "fault": F.coalesce("fault", F.when(F.isnull("to_object"), NO_TARGET)),
            }
        )

    def _gather(
        self, turn: int, steps: DataFrame, prior_outcomes: DataFrame
    ) -> DataFrame:
        """Return the input rows of each step in the turn, plus earlier output that later turns still need."""
        retained_versions = _get_current_versions(prior_outcomes).where(
            F.col("last_read") > turn
        )
        required_versions = [
            _with_versions(_get_object_inputs(steps), prior_outcomes).select(
                STEP_COLUMN, "recipe", "version"
            ),
            _get_import_inputs(steps).select(STEP_COLUMN, "recipe", "version"),
            retained_versions.select(F.lit(_WAITING).alias("recipe"), "version"),
        ]
        source_df = self._given.where(
            (F.col("first_read") <= turn) & (F.col("last_read") >= turn)
        )
        return union_all(
            [source_df.drop("first_read", "last_read"), *self._passed_on]
        ).join(union_all(required_versions), "version")

    def _merge(
        self, merge_steps: DataFrame, before: DataFrame, source_df: DataFrame
    ) -> DataFrame:
        """Return each step's target after the upsert. ``clashes`` flags rows matched by multiple source rows."""
        columns = self._schema.names
        merge_configs = merge_steps.select(STEP_COLUMN, "keys", "outputs")
        key_fields = [
            F.when(F.array_contains("keys", name), F.col(name)).alias(name)
            for name in columns
        ]
        has_null_key = any_of(
            F.array_contains("keys", name) & F.isnull(name) for name in columns
        )
        join_key = F.when(~has_null_key, F.to_json(F.struct(*key_fields)))
        before, source_df = (
            df.join(merge_configs, STEP_COLUMN).withColumn("match", join_key)
            for df in (before, source_df)
        )
        keyed_target_df, keyed_source_df = (
            df.where("match IS NOT NULL") for df in (before, source_df)
        )

        changes_by_key = keyed_source_df.groupBy(STEP_COLUMN, "match").agg(
            F.min(F.struct(*columns)).alias("change"),
            (F.count("*") > 1).alias("clashes"),
        )
        should_update = {
            name: F.isnotnull("change") & F.array_contains("outputs", name)
            for name in columns
        }
        updated_df = join_lookup(
            keyed_target_df, changes_by_key, [STEP_COLUMN, "match"]
        ).withColumns(
            {
                name: F.when(should_update[name], F.col("change")[name]).otherwise(
                    F.col(name)
                )
                for name in columns
            }
        )
        unmatched_dfs = [
            before.where("match IS NULL"),
            source_df.where("match IS NULL"),
            drop_listed(keyed_source_df, keyed_target_df, [STEP_COLUMN, "match"]),
        ]
        return union_all([updated_df, *unmatched_dfs]).select(
            STEP_COLUMN, *columns, "clashes"
        )

    def _judge(
        self,
        executed_steps: DataFrame,
        input_df: DataFrame,
        result_df: DataFrame,
        output_df: DataFrame,
    ) -> DataFrame:
        """Return each step's outcome: its ``error``, or on success its ``result_rows`` and its target's measures."""
        measures = self._setup.measures
        metric_dfs = [
            input_df.groupBy(STEP_COLUMN).agg(F.count("*").alias("input_rows")),
            result_df.groupBy(STEP_COLUMN).agg(F.count("*").alias("result_rows")),
            output_df.groupBy(STEP_COLUMN).agg(
                F.count_if("clashes").alias("clashes"), *self._measures
            ),
        ]
        step_metrics = executed_steps
        for metric_df in metric_dfs:
            step_metrics = step_metrics.join(metric_df, STEP_COLUMN, "left").fillna(
                0, metric_df.columns
            )
        deltas = {
            name: F.when(F.col("writes"), F.col(name)).otherwise(0) for name in measures
        }
        totals = {
            name: deltas[name] + F.coalesce(F.col("start")[name], F.lit(0))
            for name in measures
        }
        step_metrics = step_metrics.withColumns(
            {
                name: totals[name].cast(step_metrics.schema[name].dataType)
                for name in measures
            }
        )
        kind = F.col("step_kind")
        has_result = F.col("result_rows") > 0
        error = F.coalesce(
            "fault",
            F.when(
                kind.isin(*IMPORT_STEP_KINDS) & (F.col("input_rows") > 0) & ~has_result,
                NO_RESULT,
            ),
            F.when(
                (kind == CHECK) & has_result,
                F.format_string("The check found %d rows", "result_rows"),
            ),
            F.when(
                F.col("clashes") > 0,
                F.format_string("Several rows match each of %d target rows", "clashes"),
            ),
        )
        metric_columns = [
            F.when(F.isnull("error"), F.col(name)).alias(name)
            for name in ("result_rows", *measures)
        ]
        return step_metrics.withColumn("error", error).select(
            *_EXECUTION_PLAN_COLUMNS, "error", *metric_columns
        )

    def _write_objects(self, step_states: DataFrame) -> None:
        successful_writes = step_states.where("writes AND state = 'success'")
        latest_writes = successful_writes.groupBy(
            "flow_id", "to_object", "flow_run_id"
        ).agg(F.max_by("step_run_id", "position").alias("step_run_id"))
        object_versions = _with_versions(
            latest_writes, successful_writes
        ).withColumnRenamed("to_object", "object_alias")
        changed_df = (
            union_all(self._versions)
            .join(object_versions, "version")
            .drop("version", "flow_id")
        )
        self._setup.warehouse.table("changed_objects").append(changed_df)

    def _write_exports(self, step_states: DataFrame) -> None:
        steps = step_states.select(
            F.col("step_id").alias(STEP_COLUMN), "step_run_id", "result_rows"
        )
        shard_id = F.pmod(
            F.xxhash64("record"), F.ceil(F.col("result_rows") / RECORDS_PER_FILE)
        ).alias("share")
        records_df = (
            union_all(self._results)
            .where("record IS NOT NULL")
            .join(steps, STEP_COLUMN)
        )
        records_df = records_df.select("step_run_id", shard_id, "record")
        # Each export gets its own file, so the write cost scales with the number of exports, however small they are.
        repartitioned_df = records_df.repartition(
            step_states.sparkSession.sparkContext.defaultParallelism,
            "step_run_id",
            "share",
        )
        repartitioned_df.drop("share").write.partitionBy("step_run_id").text(
            self._setup.warehouse.new_folder("object_exports")
        )

    def _write_log(self, step_states: DataFrame) -> None:
        log = RunLog(self._setup.warehouse)
        id_columns = ["flow_run_id", "step_run_id"]
        flag_exprs = [
            f"int(state = '{state}') AS {state}_flag"
            for state in ("success", "error", "disabled")
        ]
        detail_exprs = [
            "position AS flow_run_pos",
            "coalesce(result_rows, 0) AS result_count",
            "error AS error_message",
        ]
        log.record_all(
            step_states.selectExpr(
                *id_columns,
                "flow_id",
                "step_id",
                "step_name",
                *detail_exprs,
                *flag_exprs,
            )
        )
        failed_steps = step_states.where("state = 'error'")
        log.note_all(
            failed_steps.selectExpr(
                *id_columns,
                "error AS message",
                "'ERROR' AS message_type",
                "1 AS count_errors",
            )
        )


def _get_object_inputs(steps: DataFrame) -> DataFrame:
    """Return the objects each step reads, as ``to_object``: the source of its ``recipe`` and any merge target."""
    source = F.when(
        ~F.col("step_kind").isin(*IMPORT_STEP_KINDS),
        F.coalesce("from_object", "to_object"),
    )
    target = F.when(F.col("step_kind") == MERGE, F.col("to_object"))
    objects = F.stack(F.lit(2), F.col("recipe"), source, F.lit(_TARGET), target).alias(
        "recipe", "to_object"
    )
    return steps.select(STEP_COLUMN, "flow_id", "turn", objects).dropna(
        subset=["to_object"]
    )


def _get_import_inputs(steps: DataFrame) -> DataFrame:
    return steps.where(F.col("step_kind").isin(*IMPORT_STEP_KINDS)).select(
        "*", _version("input", STEP_COLUMN)
    )


def _get_current_versions(outcomes: DataFrame) -> DataFrame:
    """Return the successful writes not superseded later in the same flow, each with its ``version``."""
    last_rewrite_position = F.max(F.when(_is_full_rewrite(), F.col("position"))).over(
        Window.partitionBy("flow_id", "to_object")
    )
    origin = F.when(F.col("step_kind") == MERGE, "merged").otherwise("result")
    successful_writes = outcomes.where("writes AND error IS NULL").withColumn(
        "since", last_rewrite_position
    )
    return successful_writes.where("position >= coalesce(since, 0)").select(
        "*", _version(origin, "step_id")
    )


def _with_versions(objects: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Expand each row to one row per ``version`` that makes up its ``to_object`` in its flow after ``outcomes``."""
    join_keys = ["flow_id", "to_object"]
    current_versions = _get_current_versions(outcomes)
    base_df = objects.join(
        current_versions.where("position = since"), join_keys, "left_anti"
    )
    written_df = objects.join(current_versions.select(*join_keys, "version"), join_keys)
    return base_df.select("*", _version("object", "to_object")).unionByName(written_df)


def _is_full_rewrite() -> Column:
    return F.col("replaces") | (F.col("step_kind") == MERGE)


def _version(origin: Column | str, name: Column | str) -> Column:
    return F.concat(F.lit(origin), F.lit(":"), name).alias("version")
