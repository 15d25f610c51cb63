"""Incremental loads of staged orders, run as a backfill over a series of logical run times (``clocks``).

Each run sees only rows staged before its run time and resumes from the position stored in the run log. Runs are
numbered from 1, and the run number is used as the ``flow_run_id``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.jobs.hub import NOW, open_hub
from loadwright.operators.assertions import Assertion
from loadwright.operators.joins import join_lookup
from loadwright.operators.run_history import step_state
from loadwright.plans.check_steps import WithControlTotals, get_control_totals
from loadwright.plans.flow import Flow, Step, run_flow
from loadwright.plans.increments import BetweenWatermarks, SinceLastRun
from loadwright.plans.load_modes import Append, Upsert
from loadwright.plans.partition_loads import Partitioning
from loadwright.plans.run_log import RunLog
from loadwright.plans.sql_steps import SqlAssertions, SqlScript
from loadwright.plans.table_steps import AppendOnce, Load, Transfer
from loadwright.sources.tables import Warehouse

RUN_TIMES = (datetime(2024, 3, 1), datetime(2024, 5, 1), NOW)
STAGED_BEFORE_CLOCK = "loaded_on < :clock"
ORDER_MONTH = {"order_month": "trunc(order_date, 'month')"}

APPEND_INCREMENT_SQL = """
    INSERT INTO IDENTIFIER(:target)
    SELECT stage_id, order_no, amount, :flow_run_id,
           CAST(:last_mark AS TIMESTAMP_NTZ), CAST(:current_mark AS TIMESTAMP_NTZ)
    FROM IDENTIFIER(:source)
"""
ROW_ASSERTIONS = (
    Assertion(
        "negative_amount",
        "SELECT stage_id, order_no FROM IDENTIFIER(:source) WHERE amount < 0",
        "Negative amount in order {order_no}",
        severity="warning",
        stops=False,
    ),
    Assertion(
        "unknown_partner",
        """SELECT stage_id, partner_no
           FROM IDENTIFIER(:source) ANTI JOIN IDENTIFIER(:partners) USING (partner_no)
           WHERE partner_no IS NOT NULL""",
        "Unknown partner {partner_no}",
        severity="warning",
        stops=False,
    ),
)

_CONTROL_TOTALS = {"table_rows": "count(*)", "amount_sum": "coalesce(sum(amount), 0)"}
_COPY_STEP = Transfer(
    name="copy",
    source="staged_orders",
    where=f"order_no <> '' AND {STAGED_BEFORE_CLOCK}",
    increment=SinceLastRun("loaded_on"),
    target="order_work",
    columns=["order_no", "stage_id", "loaded_on", "amount", "status"],
)
_LOAD_STEP = Transfer(
    name="load",
    source=_COPY_STEP.target,
    increment=_COPY_STEP.increment,
    target="latest_orders",
    mode=Upsert(keys=["order_no"], order_by=["loaded_on", "stage_id"]),
)
# Each step resumes from its own last successful run, so the flow is safe to restart after an interruption.
COPY_AND_LOAD = Flow(
    "copy_and_load",
    [
        WithControlTotals(name=step.name, step=step, totals=_CONTROL_TOTALS)
        for step in (_COPY_STEP, _LOAD_STEP)
    ],
)


def transfer_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    clocks: Sequence[datetime] = RUN_TIMES,
    overlap_minutes: int = 60,
) -> DataFrame:
    """Upsert rows changed since the last run into ``current_orders``, with a lookback window for late-arriving rows.

    The table is partitioned by order month, and each run rewrites only the partitions of the orders it reads.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    passthrough_columns = {
        name: name for name in ("order_no", "stage_id", "amount", "status")
    }
    output_columns = {
        **passthrough_columns,
        "first_run_no": ":flow_run_id",
        "last_run_no": ":flow_run_id",
    }
    step = Transfer(
        name="transfer_incremental",
        source="staged_orders",
        where=f"order_no <> '' AND {STAGED_BEFORE_CLOCK}",
        increment=SinceLastRun("modified_on", -overlap_minutes),
        target="current_orders",
        columns={**output_columns, "order_date": "order_date"},
        mode=Upsert(
            keys=["order_no"], order_by=["stage_id"], insert_only=["first_run_no"]
        ),
        partitioning=Partitioning(ORDER_MONTH),
    )
    _backfill(step, hub, clocks)
    return hub.read(step.target).select(*output_columns)


def load_changed_partitions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    clocks: Sequence[datetime] = (
        datetime(2024, 6, 1),
        datetime(2024, 6, 24),
        datetime.max,
    ),
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally upsert into ``monthly_orders``, rewriting only the affected month partitions.

    An order whose month changes moves to the new partition. ``row_run_no`` is the last run that wrote an order and
    ``partition_run_no`` is the last run that rewrote its partition; each is 0 if there is no such run.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    value_columns = ["order_no", "order_date", "amount", "status"]
    orders = hub.read("purchase_orders").withColumn("row_run_no", F.lit(0))
    step = Load(
        name="load_changed_partitions",
        source="staged_orders",
        where=f"order_no <> '' AND {STAGED_BEFORE_CLOCK}",
        increment=BetweenWatermarks("loaded_on"),
        target=hub.table("monthly_orders", initial=orders).name,
        columns={
            **{name: name for name in value_columns},
            "row_run_no": ":flow_run_id",
        },
        mode=Upsert(keys=["order_no"], order_by=["stage_id"]),
        partitioning=Partitioning(ORDER_MONTH, buckets),
    )
    _backfill(step, hub, clocks)
    output_columns = [
        "order_no",
        "order_month",
        *value_columns[1:],
        "internal_note",
        "row_run_no",
        "partition_run_no",
    ]
    return _with_partition_runs(hub, step.target).select(*output_columns)


def sync_order_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    clocks: Sequence[datetime] = (datetime(2024, 6, 24), NOW, NOW),
) -> DataFrame:
    """Sync a source without usable change timestamps by reading a full snapshot each run and writing only changes.

    ``order_mirror`` is partitioned by order month. ``row_run_no`` is the last run that changed an order's values, and
    ``partition_run_no`` is the last run that rewrote its partition. By default the last two runs read the same
    snapshot, so the final run rewrites nothing.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = Load(
        name="sync_order_snapshots",
        source="staged_orders",
        where=f"order_no <> '' AND {STAGED_BEFORE_CLOCK}",
        target="order_mirror",
        columns=["order_no", "order_date", "amount", "status"],
        mode=Upsert(keys=["order_no"], order_by=["stage_id"]),
        partitioning=Partitioning(ORDER_MONTH, skip_unchanged=True),
    )
    _backfill(step, hub, clocks)
    row_run_no = F.col("flow_run_id").cast("int").alias("row_run_no")
    return _with_partition_runs(hub, step.target).select(
        *step.columns, "order_month", row_run_no, "partition_run_no"
    )


def archive_staged_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    clocks: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Idempotently append staged rows to an archive partitioned by load month."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    passthrough_columns = {
        name: name for name in ("stage_id", "order_no", "amount", "status")
    }
    step = AppendOnce(
        name="archive_staged_orders",
        source="staged_orders",
        where=STAGED_BEFORE_CLOCK,
        increment=BetweenWatermarks("loaded_on"),
        target="staging_archive",
        columns={
            **passthrough_columns,
            "load_month": "trunc(CAST(loaded_on AS DATE), 'month')",
        },
        mode=Append(partition_by=["load_month"]),
    )
    _backfill(step, hub, clocks)
    return hub.read(step.target).select(
        *step.columns, F.col("flow_run_id").cast("int").alias("run_no")
    )


def run_sql_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    clocks: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Use SQL to append the rows between the stored watermark and a high watermark queried before each load."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = SqlScript(
        name="run_sql_incremental",
        source="staged_orders",
        where=STAGED_BEFORE_CLOCK,
        increment=BetweenWatermarks(
            "modified_on", "SELECT max(modified_on) FROM IDENTIFIER(:source)"
        ),
        script=APPEND_INCREMENT_SQL,
        target="order_changes",
        target_columns="""stage_id bigint, order_no string, amount decimal(18,2), run_no int,
                          from_mark timestamp_ntz, to_mark timestamp_ntz""",
    )
    _backfill(step, hub, clocks)
    return hub.read(step.target)


def sql_assertions_incremental(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    clocks: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Validate each staged row once, in the first run after it arrives, and return the findings from all runs."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = SqlAssertions(
        name="sql_assertions_incremental",
        source="staged_orders",
        tables=["partners"],
        where=STAGED_BEFORE_CLOCK,
        increment=BetweenWatermarks("loaded_on"),
        assertions=ROW_ASSERTIONS,
        target="row_findings",
        columns={
            "run_no": ":flow_run_id",
            "to_mark": "CAST(:current_mark AS TIMESTAMP_NTZ)",
        },
    )
    _backfill(step, hub, clocks)
    return hub.read(step.target).select(
        "stage_id", "check_name", "message", *step.columns
    )


def invalidate_and_reload(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Recover late-arriving rows missed by an incremental load by invalidating its latest run, then all runs.

    Returns the read and created row counts for each of the four runs. After the last, the target matches a full load.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    transfer = Transfer(
        name="load",
        source="staged_orders",
        where=STAGED_BEFORE_CLOCK,
        increment=SinceLastRun("modified_on"),
        target="order_versions",
        columns=["stage_id", "order_no", "modified_on", "amount", "status"],
        mode=Upsert(keys=["stage_id"], unique_source=True),
    )
    flow = Flow(
        "invalidate_and_reload",
        [
            WithControlTotals(
                name="load", step=transfer, totals={"target_rows": "count(*)"}
            )
        ],
    )
    run_log = RunLog(hub)
    schedule = [
        (RUN_TIMES[0], None),
        (RUN_TIMES[1], None),
        (datetime(2024, 6, 1), "latest"),
        (NOW, "all"),
    ]
    for run_no, (run_time, invalidation_scope) in enumerate(schedule, start=1):
        if invalidation_scope:
            run_log.invalidate(invalidation_scope, flow_id=flow.id)
        run_flow(flow, hub, flow_run_id=run_no, clock=run_time)
    return get_control_totals(run_log, flow, "target_rows bigint").selectExpr(
        "CAST(flow_run_id AS INT) AS run_no",
        "CAST(last_mark AS TIMESTAMP_NTZ) AS read_from",
        "reads AS rows_read",
        "creates AS rows_created",
        "target_rows",
    )


def copy_and_load_history(hub: Warehouse) -> DataFrame:
    """Return each ``COPY_AND_LOAD`` step run with its state, start watermark, rows read and target control totals."""
    step_runs = get_control_totals(
        RunLog(hub), COPY_AND_LOAD, "table_rows bigint, amount_sum decimal(28,2)"
    )
    return step_runs.withColumn("state", step_state()).selectExpr(
        "CAST(flow_run_id AS INT) AS run_no",
        "step_name",
        "state",
        "CAST(last_mark AS TIMESTAMP_NTZ) AS read_from",
        "reads AS rows_read",
        *_CONTROL_TOTALS,
    )


def _with_partition_runs(hub: Warehouse, target: str) -> DataFrame:
    """Read ``target`` and add ``partition_run_no``: the last run to rewrite the row's month partition, or 0 if none."""
    last_run = (
        F.max_by("flow_run_id", "loaded_on").cast("int").alias("partition_run_no")
    )
    rewrites = hub.read(f"{target}_partitions").groupBy("order_month").agg(last_run)
    return join_lookup(
        hub.read(target), rewrites, ["order_month"], nulls_match=True
    ).fillna({"partition_run_no": 0})


def _backfill(step: Step, hub: Warehouse, clocks: Sequence[datetime]) -> None:
    flow = Flow(step.name, [step])
    for run_no, run_time in enumerate(clocks, start=1):
        run_flow(flow, hub, flow_run_id=run_no, clock=run_time)
