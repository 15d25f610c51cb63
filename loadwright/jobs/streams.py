"""Scheduler entry points for the hub's streaming jobs.

Each call processes the data that has arrived since the last call with the same warehouse, then stops and returns
its target table. To run continuously, call ``start`` on the job from ``loadwright.streaming`` instead.
"""

from pyspark.sql import DataFrame

from loadwright.jobs.hub import API, OBJECT_COLUMNS
from loadwright.jobs.messages import (
    build_order_message_schema,
    build_order_import_rules,
    build_order_tracking_import,
    read_order_tracking_rows,
)
from loadwright.jobs.uploads import ACTIVITY_SCHEMA, SHEET_ROW_KEY
from loadwright.plans.dispatch import DispatchStep
from loadwright.plans.import_steps import JsonImport, SheetImport
from loadwright.sources.tables import Warehouse
from loadwright.streaming import imports, monitors


def import_arrived_messages(
    messages: DataFrame, hub: Warehouse, *, compact: bool = False
) -> DataFrame:
    """Upsert orders from incoming messages; ``request_id`` identifies the message that last wrote each order.

    Batch jobs read ``purchase_orders`` without its pending changes, so ``compact`` it before they run.
    """
    step = JsonImport(
        name="purchase_orders_messages",
        source="web_requests",
        schema=build_order_message_schema("ImportedOrder"),
        rules=build_order_import_rules(),
        skip_invalid_rows=True,
    )
    orders = imports.build_import_job(messages, hub, step).catch_up(compact=compact)
    return orders.select(
        "order_no",
        "order_date",
        "partner_id",
        "amount",
        "tags",
        "internal_note",
        "request_id",
    )


def track_arrived_orders(
    messages: DataFrame, hub: Warehouse, *, compact: bool = False
) -> DataFrame:
    """Update the order, line and milestone tables from incoming messages and return their rows.

    The result matches the batch job ``import_related_tables`` regardless of message arrival order.
    """
    imports.build_import_job(messages, hub, build_order_tracking_import()).catch_up(
        compact=compact
    )
    return read_order_tracking_rows(hub)


def dispatch_arrived_requests(
    messages: DataFrame, hub: Warehouse, *, min_amount: float = 100
) -> DataFrame:
    """Dispatch each incoming POST or PUT request to its flow's stored import and return all outcomes so far."""
    step = DispatchStep(
        name="dispatch_requests",
        source="web_requests",
        where="http_method IN ('POST', 'PUT')",
        envelope=API.message("OrderMessage"),
        objects="object_rows",
        object_columns=OBJECT_COLUMNS,
        outcomes="dispatched_requests",
        masters=["partners", "master_codes"],
        measures={"linked_rows": "count(partner_id)", "amount_sum": "sum(amount)"},
    )
    outcomes = imports.build_dispatch_job(
        messages, hub, step, {"min_amount": min_amount}
    ).catch_up()
    return outcomes.select(
        "request_id",
        "step_id",
        "outcome",
        "count_reads",
        "count_writes",
        *step.measures
    )


def import_arrived_workbooks(
    uploads: DataFrame, hub: Warehouse, inventory: DataFrame | None = None
) -> DataFrame:
    """Append the activities of each incoming workbook exactly once, tagged with its upload ID.

    The stream never picks up empty files, so any listed in the directory's ``inventory`` are rejected as unreadable.
    """
    step = SheetImport(
        name="arrived_activities_workbooks",
        source="file_uploads",
        schema=ACTIVITY_SCHEMA,
        target="arrived_activities",
        match_columns=(),
        carry=SHEET_ROW_KEY,
    )
    job = imports.build_import_job(uploads, hub, step)
    activities = job.catch_up()
    if inventory is not None:
        imports.reject_empty_files(inventory, job.target)
    return activities.select(*SHEET_ROW_KEY, *ACTIVITY_SCHEMA.columns)


def track_request_status(events: DataFrame, hub: Warehouse) -> DataFrame:
    """Return the current status of each request, handling late and duplicate events."""
    return monitors.monitor_request_status(events, hub).catch_up().drop("event_id")


def count_request_traffic(events: DataFrame, hub: Warehouse) -> DataFrame:
    """Count received, failed and finished requests per service and hour."""
    return monitors.monitor_request_traffic(
        events, hub.read("web_requests"), hub
    ).catch_up()


def monitor_flow_runs(step_runs: DataFrame, hub: Warehouse) -> DataFrame:
    """Return an up-to-date summary of each flow run."""
    return monitors.flow_runs(step_runs, hub).catch_up().drop("batch_id")
