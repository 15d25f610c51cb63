"""Jobs for flow definitions: versions, step hierarchies and table lineage."""

import operator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.jobs.hub import open_hub
from loadwright.operators import lineage
from loadwright.operators.graphs import downstream_reach, flatten_hierarchy
from loadwright.operators.joins import flag_key_exists
from loadwright.operators.ordering import resequence
from loadwright.operators.retention import (
    DeletionSpec,
    CascadeDependency,
    cascade_delete,
)
from loadwright.operators.versions import resolve_versions, with_version_labels
from loadwright.plans.run_log import RunLog
from loadwright.session import run_concurrently
from loadwright.storage import materialize


def resolve_flow_versions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pin: str = "1.0.0"
) -> DataFrame:
    """Resolve each flow alias to both its latest version and the pinned version."""
    flows = open_hub(spark, data_dir, warehouse_dir).read("flows")
    latest = resolve_versions(flows).withColumn("selector", F.lit("newest"))
    pinned = resolve_versions(flows, pin).withColumn("selector", F.lit("pinned"))
    return with_version_labels(latest.unionByName(pinned)).select(
        "flow_alias", "selector", "flow_id", "label", "versioned_alias", "slug"
    )


def resequence_steps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Renumber each flow's steps to remove gaps and ties, placing unsequenced steps last."""
    steps = open_hub(spark, data_dir, warehouse_dir).table("flow_steps")
    original_steps = steps.read().withColumn("_old_sequence", F.col("step_sequence"))
    steps.replace(resequence(original_steps, ["flow_id"], "step_sequence", "step_id"))
    return steps.last_load().selectExpr(
        "step_id",
        "flow_id",
        "_old_sequence AS old_sequence",
        "step_sequence AS new_sequence",
    )


def flatten_step_tree(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten each flow's step tree into execution order. A step is active unless it or an ancestor is disabled."""
    flow_steps = open_hub(spark, data_dir, warehouse_dir).read("flow_steps")
    steps = flow_steps.withColumn("is_active", F.col("disabled_flag") != 1)
    reducers = {"is_active": operator.and_}
    tree = flatten_hierarchy(
        steps, "step_id", "parent_step_id", "step_sequence", ["flow_id"], reducers
    )
    return tree.selectExpr(
        "step_id",
        "flow_id",
        "depth",
        "path",
        "CAST(tree_position AS INT) AS run_pos",
        "is_active",
    )


def delete_flows_cascade(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete disabled steps and flows that never ran, cascading to dependent steps and routes; list deleted rows."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    flows = materialize(
        flag_key_exists(
            hub.read("flows"), RunLog(hub).step_runs(), ["flow_id"], "_has_run"
        )
    )
    step_parents = [
        CascadeDependency("flow_id", "flows"),
        CascadeDependency("parent_step_id", "flow_steps"),
    ]
    route_parents = [
        CascadeDependency("flow_id", "flows", where="endpoint_kind IN ('IN', 'OUT')")
    ]
    deletions = {
        "flows": DeletionSpec(flows, "flow_id", "NOT _has_run"),
        "flow_steps": DeletionSpec(
            hub.read("flow_steps"), "step_id", "disabled_flag = 1", step_parents
        ),
        "endpoints": DeletionSpec(
            hub.read("endpoints"), "endpoint_id", dependencies=route_parents
        ),
    }
    flagged_dfs = cascade_delete(deletions)
    retained_dfs = {
        name: df.where("cause IS NULL").drop("cause", "_has_run")
        for name, df in flagged_dfs.items()
    }
    run_concurrently(
        spark,
        *(partial(hub.table(name).replace, df) for name, df in retained_dfs.items())
    )
    audit_dfs = [
        df.select(
            F.lit(name).alias("table_name"),
            F.col(deletions[name].key).alias("row_id"),
            "cause",
        )
        for name, df in flagged_dfs.items()
    ]
    return reduce(DataFrame.unionByName, audit_dfs).where("cause IS NOT NULL")


def classify_flow_objects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify each table that a flow reads or writes as a source, intermediate or target."""
    return lineage.classify_objects(
        open_hub(spark, data_dir, warehouse_dir).read("flow_steps")
    )


def lineage_edges(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each flow's table-to-table edges, with labels and levels for lineage diagrams."""
    return lineage.build_table_edges(
        open_hub(spark, data_dir, warehouse_dir).read("flow_steps")
    )


def lineage_boundary_edges(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the lineage edges for each flow's inbound requests and uploads and its outbound responses."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    return lineage.build_boundary_edges(hub.read("flow_steps"), hub.read("endpoints"))


def lineage_downstream_impact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each table's downstream table count and dependency depth across all flows."""
    steps = open_hub(spark, data_dir, warehouse_dir).read("flow_steps")
    return downstream_reach(steps, "from_object", "to_object").withColumnRenamed(
        "node", "object_alias"
    )
