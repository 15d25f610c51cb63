"""Jobs that load staged orders into ``purchase_orders``, one per strategy for handling existing rows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.dates import add_seconds
from loadwright.functions.text import ascii_lower
from loadwright.jobs.hub import MANUAL_RUN_IDS, TODAY, open_hub
from loadwright.operators.conditional_merge import MATCH_COUNT, Match
from loadwright.operators.intervals import OverlapCondition
from loadwright.operators.loads import ACTION, INSERTED, UPDATED, classify_upserts
from loadwright.operators.ordering import last_per_key
from loadwright.plans.check_steps import AuditLoads
from loadwright.plans.flow import run_step
from loadwright.plans.load_modes import (
    InsertIgnore,
    Merge,
    MergeOnCondition,
    MergeOnOverlap,
    Replace,
    Update,
    Upsert,
)
from loadwright.plans.table_steps import Load, UpdateWhere
from loadwright.sources.tables import Warehouse

RunIds = Mapping[str, int]

ORDER_VALUE_COLUMNS = ["order_no", "quantity", "amount", "status"]


def load_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    since: date = date(2024, 4, 1),
    run_ids: RunIds = MANUAL_RUN_IDS,
) -> DataFrame:
    """Merge the latest version of each order modified on or after ``since``, trimming and lowercasing its status."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    changed_orders = hub.read("staged_orders").where(
        (F.col("order_no") != "") & (F.col("modified_on") >= since)
    )
    step = Load(
        name="load_merge",
        source=lambda _: last_per_key(
            changed_orders,
            ["order_no"],
            ["modified_on", "stage_id"],
            ORDER_VALUE_COLUMNS,
        ),
        target="purchase_orders",
        columns={
            "order_no": "order_no",
            "quantity": "quantity",
            "amount": "amount",
            "status": ascii_lower(F.trim("status")),
        },
        mode=Merge(keys=["order_no"]),
    )
    output_columns = [
        *ORDER_VALUE_COLUMNS,
        "internal_note",
        "flow_run_id",
        "step_run_id",
        F.col(ACTION).alias("action"),
    ]
    return _load_and_read_target(step, hub, run_ids).select(*output_columns)


def load_merge_on_condition(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    max_days_apart: int = 7,
) -> DataFrame:
    """Merge orders on ``order_no``, or on ``external_ref`` when the order dates are within ``max_days_apart`` days.

    Orders matched by multiple staged rows are left unchanged, with the matches listed in ``purchase_orders_conflicts``.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    columns = ["order_no", "external_ref", "order_date", "quantity", "amount"]
    step = Load(
        name="load_merge_on_condition",
        source=lambda run: last_per_key(
            run.read("staged_orders").where("order_no <> ''"),
            ["order_no"],
            ["stage_id"],
            columns,
        ),
        target="purchase_orders",
        mode=MergeOnCondition(
            alternatives=[
                Match(["order_no"]),
                Match(["external_ref"], {"order_date": max_days_apart}),
            ]
        ),
    )
    audit_columns = [F.col(MATCH_COUNT).alias("matches"), F.col(ACTION).alias("action")]
    return _load_and_read_target(step, hub).select(
        "order_no", "external_ref", "quantity", "amount", *audit_columns
    )


def load_merge_intervals(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    moment: str = "target.created_on",
    start: str = "source.created_on",
    end: str = "source.run_end",
    conditions: Sequence[str] = (
        "target.flow_run_id IS NULL",
        "target.flow_run_id = source.flow_run_id",
    ),
) -> DataFrame:
    """Merge runs into the request log, matching each request to the run whose time interval contains it.

    By default, a request that already has a ``flow_run_id`` can match only that run. A run spans its earliest step
    start to its latest step end, and unfinished steps end at their timeout. Requests matched by multiple runs are
    left unchanged, with the matches listed in ``matched_requests_conflicts``. Unmatched runs are inserted.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    requests = hub.read("web_requests").withColumn(
        "run_end", F.lit(None).cast("timestamp_ntz")
    )
    step_end = F.coalesce(
        "end_time", add_seconds(F.col("start_time"), F.col("timeout_seconds"))
    )
    step = Load(
        name="load_merge_intervals",
        source="step_runs",
        group_by={"flow_run_id": "flow_run_id"},
        aggregates={"created_on": "min(start_time)", "run_end": F.max(step_end)},
        target=hub.table("matched_requests", initial=requests).name,
        columns=["flow_run_id", "created_on", "run_end"],
        mode=MergeOnOverlap(
            overlap=OverlapCondition(moment, (start, end), conditions),
            update=["flow_run_id", "run_end"],
            identity=["request_id", "flow_run_id", "created_on"],
        ),
    )
    audit_columns = [F.col(MATCH_COUNT).alias("matches"), F.col(ACTION).alias("action")]
    return _load_and_read_target(step, hub).select(
        "request_id", *step.columns, *audit_columns
    )


def load_on_duplicate_update(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_ids: RunIds = MANUAL_RUN_IDS,
) -> DataFrame:
    """Upsert staged rows in ``stage_id`` order, updating only the mapped columns when ``order_no`` already exists."""
    step = Load(
        name="load_on_duplicate_update",
        source="staged_orders",
        where="order_no IS NOT NULL",
        target="purchase_orders",
        columns=ORDER_VALUE_COLUMNS,
        mode=Upsert(keys=["order_no"], order_by=["stage_id"], nulls_match=False),
    )
    target = _load_and_read_target(
        step, open_hub(spark, data_dir, warehouse_dir), run_ids
    )
    return target.select(
        *ORDER_VALUE_COLUMNS,
        "partner_id",
        "internal_note",
        "flow_run_id",
        "step_run_id",
    )


def load_replace(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_ids: RunIds = MANUAL_RUN_IDS,
) -> DataFrame:
    """Insert staged rows in ``stage_id`` order, replacing any rows with the same ``order_no`` or ``external_ref``."""
    step = Load(
        name="load_replace",
        source="staged_orders",
        where="order_no IS NOT NULL",
        target="purchase_orders",
        columns=["order_no", "external_ref", "quantity", "amount"],
        mode=Replace(
            unique_keys=[["order_no"], ["external_ref"]], order_by=["stage_id"]
        ),
    )
    target = _load_and_read_target(
        step, open_hub(spark, data_dir, warehouse_dir), run_ids
    )
    return target.select(*step.columns, "internal_note", "flow_run_id")


def load_insert_ignore(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    run_ids: RunIds = MANUAL_RUN_IDS,
) -> DataFrame:
    """Insert the first staged row for each new ``order_no``, leaving existing rows unchanged."""
    step = Load(
        name="load_insert_ignore",
        source="staged_orders",
        where="order_no IS NOT NULL",
        target="purchase_orders",
        columns=ORDER_VALUE_COLUMNS,
        mode=InsertIgnore(keys=["order_no"], order_by=["stage_id"]),
    )
    target = _load_and_read_target(
        step, open_hub(spark, data_dir, warehouse_dir), run_ids
    )
    return target.select(
        *ORDER_VALUE_COLUMNS,
        "internal_note",
        "flow_run_id",
        (F.col(ACTION) == INSERTED).alias("inserted"),
    )


def update_from_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update existing orders that staging reports as delivered with that status and the maximum delivered quantity."""
    step = Load(
        name="update_from_changes",
        source="staged_orders",
        where="status = 'delivered'",
        group_by={"order_no": "order_no", "status": "status"},
        aggregates={"quantity": "max(quantity)", "modified_on": "max(loaded_on)"},
        target="purchase_orders",
        mode=Update(keys=["order_no"]),
    )
    target = _load_and_read_target(step, open_hub(spark, data_dir, warehouse_dir))
    return target.select(
        *ORDER_VALUE_COLUMNS,
        "modified_on",
        (F.col(ACTION) == UPDATED).alias("was_updated"),
    )


def update_where(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    today: date = TODAY,
    days_open: int = 90,
) -> DataFrame:
    """Cancel open orders older than ``days_open`` days, negating the amount and recording the previous status."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = UpdateWhere(
        name="update_where",
        target="purchase_orders",
        where="status = 'open' AND order_date < date_sub(:today, :days_open)",
        assignments={
            "status": "'cancelled'",
            "amount": "-amount",
            "internal_note": "'was ' || status",
            "modified_on": ":today",
        },
    )
    run_step(step, hub, params={"today": today, "days_open": days_open})
    was_updated = (F.col(ACTION) == UPDATED).alias("was_updated")
    return (
        hub.table(step.target)
        .last_load()
        .select("order_no", *step.assignments, was_updated)
    )


def preview_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Dry-run an upsert on ``order_no`` and ``external_ref``, classifying each staged row as a create or an update."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    keys = ["order_no", "external_ref"]
    classified_orders = classify_upserts(
        hub.read("purchase_orders"), hub.read("staged_orders"), keys
    )
    return classified_orders.select(
        "stage_id",
        *keys,
        F.when(F.col(ACTION) == UPDATED, "update").otherwise("create").alias("action"),
    )


def load_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the creates, updates, errors and duplicates in each staged batch and log them under the batch's run."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = AuditLoads(
        name="load_audit",
        source="staged_orders",
        target="purchase_orders",
        keys=["order_no"],
        mark="modified_on",
    )
    run_step(step, hub)
    return hub.read("purchase_orders_audit")


def _load_and_read_target(
    step: Load, hub: Warehouse, run_ids: RunIds | None = None
) -> DataFrame:
    run_step(step, hub, **(run_ids or {}))
    return hub.table(step.target).last_load()
