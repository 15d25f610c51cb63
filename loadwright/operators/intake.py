"""Routing, status tracking and reprocessing of ingested messages and uploads.

``request_states`` and ``count_hourly_traffic`` accept both batch and streaming event DataFrames.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.aggregates import sorted_list
from loadwright.functions.dates import hour_start, add_seconds
from loadwright.functions.text import ascii_lower
from loadwright.operators.joins import join_lookup
from loadwright.operators.ordering import number_rows
from loadwright.sources.messages import is_json

# Request status codes.
RECEIVED = 10
PROCESSING = 20
ERROR = 70
CANCELLED = 90
DONE = 99


def route_messages(
    messages: DataFrame, endpoints: DataFrame, *, even_if_inactive: bool = False
) -> DataFrame:
    """Route messages by ``service_id`` and ``url_path``, adding ``routing``, ``endpoint_id`` and ``flow_id``.

    ``routing`` is ``unknown_service``, ``inactive`` (any endpoint of the service is disabled), ``matched`` (by path),
    ``only_route`` (the service has a single route) or ``unroutable``. With ``even_if_inactive``, endpoints are also
    resolved for messages sent to an inactive service.
    """
    first_endpoint = F.min(F.struct("endpoint_id", "flow_id"))
    services = endpoints.groupBy("service_id").agg(
        F.count("*").alias("_routes"),
        F.some(F.col("enabled_flag") == 0).alias("_is_inactive"),
        first_endpoint.alias("_only"),
    )
    routes = endpoints.groupBy(
        "service_id", _normalize_path(F.col("route")).alias("_path")
    ).agg(first_endpoint.alias("_matched"))
    join_keys = {
        "service_id": "service_id",
        "_path": _normalize_path(F.col("url_path")),
    }
    candidates = join_lookup(
        join_lookup(messages, services, ["service_id"]), routes, join_keys
    )
    routing = (
        F.when(F.col("_routes").isNull(), "unknown_service")
        .when(F.col("_is_inactive"), "inactive")
        .when(F.col("_matched").isNotNull(), "matched")
        .when(F.col("_routes") == 1, "only_route")
        .otherwise("unroutable")
    )
    target_endpoint = F.coalesce(
        "_matched", F.when(F.col("_routes") == 1, F.col("_only"))
    )
    selected_endpoint = F.when(
        (routing != "inactive") | even_if_inactive, target_endpoint
    )
    routed = candidates.withColumns({"routing": routing, "_chosen": selected_endpoint})
    return routed.select(*messages.columns, "routing", "_chosen.*")


def describe_services(
    endpoints: DataFrame, flows: DataFrame, messages: DataFrame
) -> DataFrame:
    """Summarize each service's routes, flow aliases and request traffic."""
    routes = join_lookup(
        endpoints.where("service_id IS NOT NULL"),
        flows.select("flow_id", "flow_alias"),
        ["flow_id"],
    )
    services = routes.groupBy("service_id").agg(
        F.count("*").alias("route_count"),
        sorted_list(F.col("route")).alias("routes"),
        sorted_list(F.col("flow_alias"), distinct=True).alias("flow_aliases"),
    )
    traffic = messages.groupBy("service_id").agg(
        F.count("*").alias("request_count"), F.max("created_on").alias("last_request")
    )
    return services.join(traffic, "service_id", "left").fillna(0, ["request_count"])


def resolve_run_messages(runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``messages`` count, ``state`` and message (if unique) for each distinct ``flow_run_id`` in ``runs``.

    The state is ``missing``, ``ambiguous``, ``no_content`` or ``ready``.
    """
    is_unique = F.count("*") == 1
    state = F.when(~is_unique, "ambiguous").when(
        F.every(is_json() & F.col("http_body").isNotNull()), "ready"
    )
    message_stats = messages.groupBy("flow_run_id").agg(
        F.count("*").alias("messages"),
        state.otherwise("no_content").alias("state"),
        F.when(is_unique, F.min("request_id")).alias("request_id"),
        F.when(is_unique, F.min(F.length("http_body"))).alias("body_length"),
    )
    joined = (
        runs.select("flow_run_id").distinct().join(message_stats, "flow_run_id", "left")
    )
    return joined.fillna({"messages": 0, "state": "missing"})


def request_states(events: DataFrame) -> DataFrame:
    """Return the latest state of each request. Events must be deduplicated but may arrive out of order."""
    latest_event = F.max(
        F.struct("event_time", "event_id", "status", "response_code", "error_message")
    )
    states = events.groupBy("request_id").agg(
        latest_event.alias("_current"),
        F.min(F.when(F.col("status") == RECEIVED, F.col("event_time"))).alias(
            "received_on"
        ),
        F.count("*").alias("event_count"),
        F.count_if(F.col("status") == PROCESSING).alias("attempts"),
    )
    state_cols = [
        "_current.status",
        "_current.response_code",
        "_current.error_message",
        "_current.event_time AS status_time",
        "_current.event_id",
    ]
    return states.selectExpr(
        "request_id", *state_cols, "received_on", "event_count", "attempts"
    )


def combine_states(states: DataFrame) -> DataFrame:
    """Merge the ``request_states`` results of disjoint event sets into one state per request."""
    latest_state = F.max(
        F.struct("status_time", "event_id", "status", "response_code", "error_message")
    )
    combined = states.groupBy("request_id").agg(
        latest_state.alias("_current"),
        F.min("received_on").alias("received_on"),
        *(F.sum(name).alias(name) for name in ("event_count", "attempts")),
    )
    return combined.select("*", "_current.*").select(*states.columns)


def count_hourly_traffic(
    events: DataFrame, messages: DataFrame, late_after_seconds: int = 600
) -> DataFrame:
    """Count already deduplicated events per service and event-time hour, including all late arrivals."""
    is_late = F.col("arrived_on") > add_seconds(
        F.col("event_time"), F.lit(late_after_seconds)
    )
    status_codes = {"received": RECEIVED, "failed": ERROR, "done": DONE}
    return (
        events.join(messages.select("request_id", "service_id"), "request_id", "left")
        .groupBy("service_id", hour_start(F.col("event_time")).alias("hour_start"))
        .agg(
            F.count("*").alias("event_count"),
            *(
                F.count_if(F.col("status") == status).alias(name)
                for name, status in status_codes.items()
            ),
            F.count_if(is_late).alias("late_events"),
        )
    )


def assign_new_run_ids(
    rows: DataFrame, key: str, existing_tables: Sequence[DataFrame]
) -> DataFrame:
    """Assign new ``flow_run_id`` values above the maximum in ``existing_tables``; keep the old as ``old_run_id``."""
    existing_ids = reduce(
        DataFrame.union, (table.select("flow_run_id") for table in existing_tables)
    )
    max_run_id = existing_ids.agg(F.max("flow_run_id")).first()[0] or 0
    new_ids = number_rows(
        rows.select(key), [], [key], "flow_run_id", start=max_run_id + 1
    )
    return rows.withColumnRenamed("flow_run_id", "old_run_id").join(new_ids, key)


def _normalize_path(path: Column) -> Column:
    return ascii_lower(F.ltrim(F.coalesce(path, F.lit("")), F.lit("/")))
