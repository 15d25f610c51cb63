"""Streaming aggregations over request events and the run log. Late rows are never dropped.

Event aggregations bound their state with an event-time watermark; see ``repeats``. The run log aggregation keeps one
state row per run. State is partitioned by key across executors and kept off-heap in Spark's RocksDB state store.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.operators.intake import (
    combine_states,
    count_hourly_traffic,
    request_states,
)
from loadwright.operators.joins import keep_listed
from loadwright.operators.run_history import RUN_KEY_COLUMNS, run_is_valid, step_is_open
from loadwright.plans.flow import RunContext, StepResult
from loadwright.plans.table_steps import SourceStep
from loadwright.session import run_concurrently
from loadwright.sources.live_tables import RunningTotals
from loadwright.sources.tables import Warehouse
from loadwright.streaming.repeats import EventDeduplicator
from loadwright.streaming.sinks import StreamJob, build_aggregate_upsert_job

DEFAULT_WATERMARK_DELAY = "1 day"

Summarizer = Callable[[DataFrame], DataFrame]


def monitor_request_status(
    events_df: DataFrame,
    warehouse: Warehouse,
    watermark_delay: str = DEFAULT_WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that maintains ``request_status`` from an at-least-once event stream."""
    return _build_deduplicated_aggregate_job(
        "request_status",
        events_df,
        warehouse,
        watermark_delay,
        request_states,
        combine_states,
    )


def monitor_request_traffic(
    events_df: DataFrame,
    messages_df: DataFrame,
    warehouse: Warehouse,
    watermark_delay: str = DEFAULT_WATERMARK_DELAY,
) -> StreamJob:
    """Build a job that maintains ``request_traffic``, looking up each request's service in ``messages_df``.

    Each batch's request id range is pushed down to the ``messages_df`` scan to skip files outside that range.
    """
    group_keys = ["service_id", "hour_start"]

    def summarize(new_events_df: DataFrame) -> DataFrame:
        min_id, max_id = new_events_df.agg(
            F.min("request_id"), F.max("request_id")
        ).first()
        in_range_df = messages_df.where(F.col("request_id").between(min_id, max_id))
        return count_hourly_traffic(
            new_events_df, keep_listed(in_range_df, new_events_df, ["request_id"])
        )

    def combine(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*group_keys).agg(
            *(
                F.sum(name).alias(name)
                for name in partials_df.columns
                if name not in group_keys
            )
        )

    return _build_deduplicated_aggregate_job(
        "request_traffic", events_df, warehouse, watermark_delay, summarize, combine
    )


def flow_runs(step_runs_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that maintains ``flow_run_monitor`` from step runs that may arrive out of order."""
    summary_df = step_runs_df.groupBy(*RUN_KEY_COLUMNS).agg(
        F.count("*").alias("steps_started"),
        F.sum("error_flag").alias("errors"),
        F.count_if(step_is_open()).alias("open_steps"),
        F.sum("result_count").alias("rows_processed"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        run_is_valid().alias("is_valid"),
    )
    return build_aggregate_upsert_job(
        "flow_run_monitor", summary_df, warehouse, RUN_KEY_COLUMNS
    )


@dataclass(frozen=True, kw_only=True)
class _AddNewEvents(SourceStep):
    deliveries: EventDeduplicator
    summarize: Summarizer
    totals: RunningTotals

    def run(self, context: RunContext) -> StepResult:
        with storage.scratch_space(context.spark) as materializer:
            new_events_df, counters = self.deliveries.new_events(
                self.read(context)[0], context.delivery, materializer
            )
            run_concurrently(
                context.spark,
                lambda: self.totals.add(
                    self.summarize(new_events_df), context.delivery
                ),
                lambda: self.deliveries.remember(new_events_df, context.delivery),
            )
        return StepResult(counters["writes"], counters)


def _build_deduplicated_aggregate_job(
    name: str,
    events_df: DataFrame,
    warehouse: Warehouse,
    watermark_delay: str,
    summarize: Summarizer,
    combine: Summarizer,
) -> StreamJob:
    table = warehouse.table(name)
    deduplicator = EventDeduplicator(
        table.companion("events"), "event_id", "event_time", watermark_delay
    )
    totals = RunningTotals(table, combine)
    step = _AddNewEvents(
        name=name,
        source="request_events",
        deliveries=deduplicator,
        summarize=summarize,
        totals=totals,
    )
    return StreamJob(deduplicator.screen(events_df), warehouse, step, totals)
