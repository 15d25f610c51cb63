"""Routing, reporting and retention jobs for the web request log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadwright.jobs.hub import TODAY, open_hub
from loadwright.operators.intake import (
    describe_services,
    route_messages,
    resolve_run_messages,
)
from loadwright.operators.retention import purge_expired


def route_requests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Route each request to a flow by service and path, using the current endpoint configuration."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    routed_df = route_messages(hub.read("web_requests"), hub.read("endpoints"))
    return routed_df.select("request_id", "routing", "endpoint_id", "flow_id")


def select_run_messages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the message for each run with a JSON import, flagging runs where it is missing, ambiguous or empty."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    import_steps = hub.read("flow_steps").where("step_kind = 'json_import'")
    return resolve_run_messages(
        hub.read("step_runs").join(import_steps, "step_id", "left_semi"),
        hub.read("web_requests"),
    )


def service_overview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize the routes, flows and traffic of each web service."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    return describe_services(
        hub.read("endpoints"), hub.read("flows"), hub.read("web_requests")
    )


def purge_expired_requests(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    today: date = TODAY,
    days_to_keep: int = 90,
    batch_size: int = 100,
    max_purges: int | None = None,
) -> DataFrame:
    """Delete expired requests from the log, oldest first, and return them with their purge batch number."""
    requests_table = open_hub(spark, data_dir, warehouse_dir).table("web_requests")
    retained_df, deleted_df = purge_expired(
        requests_table.read(),
        "request_id",
        "created_on",
        today,
        days_to_keep,
        batch_size,
        max_purges,
    )
    requests_table.replace(retained_df)
    return deleted_df
