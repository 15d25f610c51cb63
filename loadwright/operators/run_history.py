"""Run log queries. Flow runs are not stored; they are derived by grouping step runs by ``flow_run_id``."""

import operator
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError, validate_choice
from loadwright.functions import json_nodes as J
from loadwright.functions.dates import add_seconds, seconds_between
from loadwright.functions.expressions import literal
from loadwright.operators.graphs import fold_ancestors
from loadwright.operators.joins import (
    Relation,
    join_lookup,
    flag_key_exists,
    join_relations,
)
from loadwright.operators.loads import update_where
from loadwright.operators.ordering import last_per_key

RUN_KEY_COLUMNS = ("flow_run_id", "flow_id")
INVALIDATION_SCOPES = ("run", "latest", "all")


def run_is_valid() -> Column:
    """Return an aggregate that is true if every step succeeded or was disabled or skipped, and none was invalidated."""
    return F.expr(
        "sum(success_flag + disabled_flag + skipped_flag - invalidated_flag) = count(*)"
    )


def run_duration() -> Column:
    """Return an aggregate for the seconds from the earliest start to the latest end, or null if no step has ended."""
    return seconds_between(F.min("start_time"), F.max("end_time"))


def step_is_open() -> Column:
    return F.expr("success_flag = 0 AND end_time IS NULL")


def step_state() -> Column:
    return F.expr(
        """CASE WHEN disabled_flag = 1 THEN 'disabled' WHEN skipped_flag = 1 THEN 'skipped'
                WHEN error_flag = 1 THEN 'error' WHEN success_flag = 1 THEN 'success' ELSE 'open' END"""
    )


def extract_watermark() -> Column:
    """Extract the watermark from a step run's ``result_json`` as a string."""
    return J.get_property_text(F.col("result_json"), "increment_value")


def summarize_runs(step_runs: DataFrame, now: datetime) -> DataFrame:
    """Return one summary row per flow run. An open step counts as timed out if its timeout expired before ``now``."""
    is_overdue = add_seconds(F.col("start_time"), F.col("timeout_seconds")) < literal(
        now
    )
    return step_runs.groupBy(*RUN_KEY_COLUMNS).agg(
        F.count("*").alias("steps_started"),
        F.sum(F.col("success_flag") + F.col("error_flag")).alias("steps_run"),
        F.sum("error_flag").alias("errors"),
        F.sum("disabled_flag").alias("steps_disabled"),
        F.sum("skipped_flag").alias("steps_skipped"),
        F.sum("invalidated_flag").alias("steps_invalidated"),
        F.count_if(step_is_open() & ~is_overdue).alias("steps_running"),
        F.count_if(step_is_open() & is_overdue).alias("steps_timed_out"),
        run_is_valid().cast("int").alias("valid_flag"),
        F.when(run_is_valid(), F.sum("result_count")).otherwise(0).alias("valid_rows"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        run_duration().alias("duration_seconds"),
        F.max("error_message").alias("error_message"),
    )


def run_status() -> Column:
    """Derive a run's status from the output columns of ``summarize_runs``."""
    return F.expr(
        """CASE WHEN errors > 0 THEN 'error' WHEN steps_timed_out > 0 THEN 'timed_out'
                WHEN steps_running > 0 THEN 'running' WHEN steps_invalidated > 0 THEN 'invalidated'
                ELSE 'success' END"""
    )


def get_latest_runs(step_runs: DataFrame) -> DataFrame:
    """Return each flow's run with the latest step start (``last_step_start``), breaking ties by highest run ID."""
    latest = F.max(
        F.struct(F.col("start_time").alias("last_step_start"), "flow_run_id")
    ).alias("_latest")
    return (
        step_runs.groupBy("flow_id")
        .agg(latest)
        .select("flow_id", "_latest.flow_run_id", "_latest.last_step_start")
    )


def summarize_daily_runs(
    run_summaries: DataFrame, today: date, lookback_days: int = 30
) -> DataFrame:
    """Aggregate run summaries by start date over the last ``lookback_days`` days."""
    with_start_date = run_summaries.withColumn(
        "start_date", F.col("start_time").cast("date")
    )
    return (
        with_start_date.where(
            F.col("start_date") >= today - timedelta(days=lookback_days)
        )
        .groupBy("start_date")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("valid_flag") == 1).alias("valid_runs"),
            F.count_if(F.col("valid_flag") == 0).alias("invalid_runs"),
            F.sum("valid_rows").alias("valid_rows"),
            F.avg("duration_seconds").alias("avg_duration_seconds"),
        )
    )


def summarize_flows(
    flows: DataFrame, steps: DataFrame, endpoints: DataFrame, step_runs: DataFrame
) -> DataFrame:
    """Return every flow with its step and route counts and the outcome of its latest run."""
    relations = {
        "steps": Relation(steps, "flow_id", "flow_id"),
        "routes": Relation(
            endpoints.where("endpoint_kind IN ('IN', 'OUT')"), "flow_id", "flow_id"
        ),
    }
    count_paths = {
        "step_count": "steps__step_id:COUNT",
        "disabled_steps": "steps__disabled_flag:SUM",
        "route_count": "routes__endpoint_id:COUNT",
    }
    flow_counts = join_relations(
        flows.select("flow_id", "flow_name", "flow_version"), relations, count_paths
    )
    runs = step_runs.groupBy(
        "flow_id", F.col("flow_run_id").alias("latest_run_id")
    ).agg(
        F.min("start_time").alias("latest_start"),
        F.sum("error_flag").alias("latest_errors"),
        run_is_valid().alias("latest_valid"),
        F.max("start_time").alias("_last_step_start"),
    )
    latest_runs = last_per_key(
        runs, ["flow_id"], ["_last_step_start", "latest_run_id"]
    ).drop("_last_step_start")
    return join_lookup(
        flow_counts.fillna(0, ["disabled_steps"]), latest_runs, ["flow_id"]
    )


def with_run_outcomes(
    df: DataFrame, step_runs: DataFrame, notes: DataFrame, counter_cols: Sequence[str]
) -> DataFrame:
    """Add each run's outcome, duration and note counter totals to ``df``, joining on ``flow_run_id``."""
    outcomes = step_runs.groupBy("flow_run_id").agg(
        F.sum("error_flag").alias("failed_steps"),
        run_is_valid().alias("run_valid"),
        run_duration().alias("duration_seconds"),
    )
    counter_totals = notes.groupBy("flow_run_id").agg(
        *(F.sum(name).alias(name) for name in counter_cols)
    )
    run_metrics = outcomes.join(counter_totals, "flow_run_id", "full")
    return join_lookup(df, run_metrics, ["flow_run_id"]).fillna(0, list(counter_cols))


def get_last_valid_runs(step_runs: DataFrame) -> DataFrame:
    """Return each step's latest successful, non-invalidated run, with its watermark as ``increment_value``.

    The step's next run resumes from this one. Null values indicate a full load.
    """
    is_valid = F.expr("success_flag = 1 AND invalidated_flag = 0")
    latest = F.max(
        F.when(is_valid, F.struct("start_time", "step_run_id", "result_json"))
    ).alias("_latest")
    last_valid_runs = (
        step_runs.groupBy("step_id").agg(latest).select("step_id", "_latest.*")
    )
    return last_valid_runs.select(
        "step_id",
        "step_run_id",
        "start_time",
        extract_watermark().alias("increment_value"),
    )


def invalidate(
    step_runs: DataFrame,
    scope: str,
    *,
    flow_id: int | None = None,
    flow_run_id: int | None = None
) -> DataFrame:
    """Return the run log with the runs in ``scope`` invalidated.

    Affected rows have ``_action`` set to ``updated``; ``_was_invalidated`` holds the previous state. The scope is a
    single ``run``, the ``latest`` run or ``all`` runs. It applies to ``flow_id`` if given, otherwise to every flow.
    """
    validate_choice("scope", scope, INVALIDATION_SCOPES)
    if (scope == "run") != (flow_run_id is not None):
        raise ConfigurationError("The scope 'run', and no other, takes a flow_run_id")
    if scope == "latest":
        flagged = flag_key_exists(
            step_runs, get_latest_runs(step_runs), RUN_KEY_COLUMNS, "_in_scope"
        )
    else:
        flagged = step_runs.withColumn(
            "_in_scope",
            F.lit(True) if scope == "all" else F.col("flow_run_id") == flow_run_id,
        )
    should_invalidate = (
        F.col("_in_scope")
        if flow_id is None
        else F.col("_in_scope") & (F.col("flow_id") == flow_id)
    )
    with_previous_state = flagged.withColumn(
        "_was_invalidated", F.col("invalidated_flag") == 1
    )
    return update_where(
        with_previous_state, should_invalidate, {"invalidated_flag": "1"}
    ).drop("_in_scope")


def find_rows_from_invalid_runs(
    df: DataFrame, step_runs: DataFrame, steps: DataFrame, flows: DataFrame
) -> DataFrame:
    """Return the rows written by invalid runs, with the ``cause`` and the step and flow that wrote them."""
    cause = F.when(F.max("invalidated_flag") == 1, "invalidated").when(
        F.max("error_flag") == 1, "error"
    )
    runs = step_runs.groupBy("flow_run_id").agg(
        run_is_valid().alias("_is_valid"), cause.otherwise("unfinished").alias("cause")
    )
    affected = join_lookup(
        df, runs.where("NOT _is_valid").drop("_is_valid"), ["flow_run_id"], "inner"
    )
    nested_relations = {
        "step": Relation(steps, "step_id", "step_id"),
        "flow": Relation(flows, "flow_id", "flow_id"),
    }
    run_relation = Relation(step_runs, "step_run_id", "step_run_id", nested_relations)
    paths = {
        "step_start": "run__start_time",
        "step_name": "run__step__step_name",
        "flow_name": "run__flow__flow_name",
    }
    return join_relations(affected, {"run": run_relation}, paths)


def resolve_incremental_chains(step_runs: DataFrame) -> DataFrame:
    """Return each incremental step run with the base run of its chain and whether any ancestor run is invalidated.

    The metrics are null if the chain contains a cycle.
    """
    edges = step_runs.withColumn("result_count", F.col("result_count").cast("bigint"))
    reducers = {"result_count": operator.add, "invalidated_flag": operator.add}
    chains = fold_ancestors(edges, "step_run_id", "after_step_run_id", reducers)
    incremental_runs = step_runs.where("incremental_flag = 1").select(
        "step_run_id", F.col("invalidated_flag").alias("_own")
    )
    return incremental_runs.join(chains, "step_run_id", "left").select(
        "step_run_id",
        F.col("root").alias("base_step_run_id"),
        F.col("depth").alias("hops"),
        F.col("result_count").alias("rows_since_base"),
        (F.col("invalidated_flag") > F.col("_own")).alias("rests_on_invalid"),
    )
