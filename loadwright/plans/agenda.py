"""Plan many flow runs as DataFrames: step execution order and failure propagation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.operators.graphs import flatten_hierarchy
from loadwright.operators.joins import join_lookup, keep_listed
from loadwright.operators.versions import resolve_versions
from loadwright.plans.run_log import random_id
from loadwright.storage import Materializer

_END_OF_FLOW = 2**63 - 1


def select_flows(flows: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Select flows by ``alias`` (latest version) or ``alias:version``. Return all flows if there are no selectors."""
    if not selectors:
        return flows
    resolved_dfs = []
    for selector in selectors:
        alias, _, pinned_version = selector.partition(":")
        resolved_df = resolve_versions(
            flows.where(F.col("flow_alias") == alias), pinned_version or None
        )
        resolved_dfs.append(
            resolved_df.select(F.lit(selector).alias("selector"), "flow_id")
        )
    flow_ids = dict(reduce(DataFrame.union, resolved_dfs).dropna().collect())
    if unknown := [selector for selector in selectors if selector not in flow_ids]:
        raise ConfigurationError(f"There is no flow '{unknown[0]}'")
    return flows.where(F.col("flow_id").isin(*flow_ids.values()))


def plan_runs(
    flows: DataFrame, steps: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return the ``steps`` that each flow run reaches if nothing fails, with new run IDs and these columns:

    - ``flow_id`` and ``position``: the running flow and the step's depth-first position in it;
    - ``turn``: the step's sequence number among executable steps, which excludes groups and disabled steps;
    - ``fails_groups``: the enclosing groups that fail if the step fails;
    - ``skips_to``: the last position to skip if the step fails.
    """
    is_enabled = ~F.col("disabled_flag").eqNullSafe(1)
    is_group = F.col("step_kind").eqNullSafe("group")
    flags = F.struct(
        (is_enabled & is_group).alias("opens"),
        F.col("stop_on_error_flag").eqNullSafe(1).alias("stops"),
    )
    flagged_steps = steps.withColumn("chain", F.array(flags))
    tree = flatten_hierarchy(
        flagged_steps,
        "step_id",
        "parent_step_id",
        "step_sequence",
        ["flow_id"],
        {"chain": F.concat},
    )
    tree = keep_listed(tree, flows, ["flow_id"]).where(
        "NOT array_contains(slice(chain.opens, 1, depth), false)"
    )
    # A failure propagates up to the innermost step or group that does not stop on error.
    handler_offset = F.nullif(
        F.array_position(F.reverse("chain.stops"), False), F.lit(0)
    ).cast("int")
    tree = materialize(
        tree.withColumns(
            {
                "position": F.col("tree_position"),
                "contained_by": F.try_element_at("path", -handler_offset),
                "fails_groups": F.slice(
                    F.reverse("path"), 2, F.coalesce(handler_offset - 1, "depth")
                ),
            }
        )
    )
    subtree_positions = tree.select(F.explode("path").alias("contained_by"), "position")
    subtree_ends = subtree_positions.groupBy("contained_by").agg(
        F.max("position").alias("skips_to")
    )
    planned_steps = join_lookup(tree, subtree_ends, ["contained_by"]).select(
        "step_id",
        "flow_id",
        "position",
        "fails_groups",
        F.coalesce("skips_to", F.lit(_END_OF_FLOW)).alias("skips_to"),
    )
    is_executable = is_enabled & ~is_group
    execution_order = F.when(
        is_executable,
        F.count_if(is_executable).over(
            Window.partitionBy("flow_id").orderBy("position")
        ),
    )
    run_ids = {
        "flow_run_id": _generate_id("flow_id"),
        "step_run_id": _generate_id("step_id"),
    }
    return planned_steps.join(steps.drop("flow_id"), "step_id").withColumns(
        {"turn": execution_order, **run_ids}
    )


def resolve_step_states(planned_steps: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the reached steps with their ``state``. ``outcomes`` holds each executed step and its ``error``."""
    steps = planned_steps.join(outcomes, "step_id", "left")
    has_failed = F.col("error").isNotNull()
    group_errors = steps.where(has_failed).select(
        F.explode("fails_groups").alias("step_id"), F.col("error").alias("cause")
    )
    preceding_window = (
        Window.partitionBy("flow_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    skipped_to = F.max(F.when(has_failed, F.col("skips_to"))).over(preceding_window)
    reached_steps = steps.withColumn("skipped_to", skipped_to).where(
        "position > coalesce(skipped_to, 0)"
    )
    state = (
        F.when(F.col("disabled_flag") == 1, "disabled")
        .when(has_failed, "error")
        .otherwise("success")
    )
    return (
        reached_steps.withColumn(
            "ends_flow", has_failed & (F.col("skips_to") == _END_OF_FLOW)
        )
        .join(group_errors, "step_id", "left")
        .withColumn("error", F.coalesce("error", "cause"))
        .withColumn("state", state)
    )


def _generate_id(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(random_id()), key), 1)
