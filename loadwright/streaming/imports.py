"""Streaming imports of JSON messages and workbooks.

Each micro-batch runs the same step as a batch import, so both modes produce the same tables.
"""

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.joins import drop_listed
from loadwright.plans.dispatch import DispatchStep
from loadwright.plans.import_steps import ImportStep
from loadwright.sources.live_tables import MAX_PENDING
from loadwright.sources.tables import Table, Warehouse
from loadwright.sources.xlsx import UNREADABLE
from loadwright.streaming.sinks import StreamJob

UPLOAD = ["upload_id", "file_name"]


def build_import_job(
    stream_df: DataFrame,
    warehouse: Warehouse,
    step: ImportStep,
    params: Mapping[str, Any] | None = None,
    max_pending: int = MAX_PENDING,
) -> StreamJob:
    """Build a job that runs an import step with each micro-batch of messages or uploads as its source.

    Keyed tables track which source record wrote each row and row set, so late data never overwrites newer data. Each
    batch is stored as a delta, and tables are compacted after ``max_pending`` deltas. Master data is reloaded per batch.
    """
    step = replace(step, only_newer=True, max_pending=max_pending)
    target, *related = step.stored_tables(warehouse).values()
    return StreamJob(stream_df, warehouse, step, target, related, params)


def build_dispatch_job(
    messages_df: DataFrame,
    warehouse: Warehouse,
    step: DispatchStep,
    params: Mapping[str, Any] | None = None,
) -> StreamJob:
    """Build a job that dispatches each micro-batch of messages using the routes and configurations stored at that time."""
    return StreamJob(
        messages_df, warehouse, step, warehouse.table(step.outcomes), params=params
    )


def reject_empty_files(files_df: DataFrame, table: Table) -> None:
    """Record each file whose ``size_bytes`` is 0 as unreadable, unless already recorded. Spark streams skip empty files."""
    rejects_table = table.companion("refusals")
    empty_files_df = files_df.where("size_bytes = 0").select(
        *UPLOAD, F.lit(UNREADABLE).alias("verdict")
    )
    rejects_table.append(
        drop_listed(
            empty_files_df,
            rejects_table.read(like=empty_files_df),
            UPLOAD,
            nulls_match=True,
        ),
        widen=True,
    )
