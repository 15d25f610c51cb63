"""Jobs that run flows and user-defined steps."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.errors import validate_choice
from loadwright.jobs import credit
from loadwright.jobs.hub import API, MANUAL_RUN_IDS, OBJECT_COLUMNS, open_hub
from loadwright.jobs.quality import UNKNOWN_PARTNER_ASSERTION
from loadwright.operators.checks import Check
from loadwright.operators.joins import join_lookup
from loadwright.operators.run_history import step_state
from loadwright.plans.agenda import select_flows
from loadwright.plans.check_steps import CheckRows
from loadwright.plans.export_steps import JsonExport
from loadwright.plans.flow import Flow, StepGroup, RunContext, run_flows, run_step
from loadwright.plans.load_modes import Append, Delete, Overwrite, Update, Upsert
from loadwright.plans.object_flows import ObjectFlows
from loadwright.plans.object_inputs import LandedInputs
from loadwright.plans.run_log import RunLog, random_id
from loadwright.plans.sql_steps import (
    SqlChange,
    SqlAssertions,
    SqlChanges,
    SqlScript,
    ValidateView,
)
from loadwright.plans.table_steps import Custom, GroupFunction, Load, Transfer
from loadwright.plans.unread import report_unread
from loadwright.sources.tables import Table, Warehouse

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(credit)

PUBLISH_ORDERS = Flow(
    "publish_orders",
    [
        Transfer(
            name="extract",
            source="staged_orders",
            where="order_no <> ''",
            target="work_orders",
            mode=Overwrite(),
        ),
        Transfer(
            name="legacy", source="work_orders", target="legacy_orders", disabled=True
        ),
        StepGroup(
            name="quality",
            stop_on_error=False,
            steps=[
                CheckRows(
                    name="check_amounts",
                    source="work_orders",
                    checks=[Check("negative_amount", "amount < 0", stops=True)],
                ),
                ValidateView(name="read_all", source="work_orders"),
            ],
        ),
        Load(
            name="load",
            source="work_orders",
            target="purchase_orders",
            columns=["order_no", "order_date", "quantity", "amount", "status", "tags"],
            mode=Upsert(keys=["order_no"], order_by=["stage_id"]),
        ),
        SqlAssertions(
            name="check_partners",
            source="work_orders",
            tables=["partners"],
            assertions=[UNKNOWN_PARTNER_ASSERTION],
            target="work_findings",
        ),
        JsonExport(
            name="publish",
            source="purchase_orders",
            schema=API.record("ExportedOrder"),
            target="published_orders",
        ),
    ],
)
FLOWS = {PUBLISH_ORDERS.name: PUBLISH_ORDERS}

PARTNER_BUCKETS_SQL = """
    INSERT INTO IDENTIFIER(:target)
    SELECT 'regular', partner_no, count(*), sum(amount), :flow_run_id, :step_run_id
    FROM IDENTIFIER(:source)
    WHERE flow_run_id = :flow_run_id AND amount >= :min_amount
    GROUP BY partner_no;

    INSERT INTO IDENTIFIER(:target)
    SELECT 'review', partner_no, count(*), sum(amount), :flow_run_id, :step_run_id
    FROM IDENTIFIER(:source)
    WHERE flow_run_id = :flow_run_id AND (amount < :min_amount OR amount IS NULL)
    GROUP BY partner_no;
"""

_LATEST_ROWS_SQL = """
    SELECT newest.* FROM (
        SELECT max_by(struct(order_no, partner_no, amount, status), stage_id) AS newest
        FROM IDENTIFIER(:source) WHERE order_no <> '' GROUP BY order_no
    )
"""
_CANCELLED_ORDERS_SQL = (
    f"SELECT order_no FROM ({_LATEST_ROWS_SQL}) WHERE status = 'cancelled'"
)
_NEW_OPEN_ORDERS_SQL = f"""
    SELECT order_no, partner_id, amount, status
    FROM ({_LATEST_ROWS_SQL})
    ANTI JOIN IDENTIFIER(:target) USING (order_no)
    LEFT JOIN (
        SELECT partner_no AS known_no, min(partner_id) AS partner_id
        FROM IDENTIFIER(:partners) WHERE partner_no IS NOT NULL GROUP BY partner_no HAVING count(*) = 1
    ) ON partner_no <=> known_no
    WHERE status = 'open'
"""
_ORDERS_OVER_LIMIT_SQL = """
    SELECT order_no, :hold_status AS status
    FROM IDENTIFIER(:target)
    SEMI JOIN (
        SELECT partner_id AS indebted_id
        FROM (SELECT partner_id, sum(amount) AS owed FROM IDENTIFIER(:target) WHERE status = 'open' GROUP BY partner_id)
        JOIN IDENTIFIER(:partners) USING (partner_id)
        WHERE owed > credit_limit
    ) ON partner_id <=> indebted_id
    WHERE status = 'open'
"""
ORDER_CHANGES = (
    SqlChange(_CANCELLED_ORDERS_SQL, Delete(keys=["order_no"])),
    SqlChange(_NEW_OPEN_ORDERS_SQL, Append()),
    SqlChange(_ORDERS_OVER_LIMIT_SQL, Update(keys=["order_no"])),
)


def run_named_flow(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    flow_name: str = PUBLISH_ORDERS.name,
    flow_run_id: int | None = None,
    params: Mapping[str, Any] | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Run a built-in flow by name and return its run log, where failed steps have the state ``error``."""
    validate_choice("flow", flow_name, FLOWS)
    hub = open_hub(spark, data_dir, warehouse_dir)
    flow = FLOWS[flow_name]
    flow_run_id = random_id() if flow_run_id is None else flow_run_id
    failures = run_flows({flow_run_id: flow}, hub, params)
    if failures and raise_on_failure:
        raise failures[flow_run_id]
    step_runs = RunLog(hub).runs_of(flow.id).where(F.col("flow_run_id") == flow_run_id)
    return step_runs.select(
        "flow_run_pos", "step_name", step_state().alias("state"), "result_count"
    )


def run_stored_flows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    min_amount: float = 100,
) -> DataFrame:
    """Run each stored flow against an isolated view of the objects and return the state of every step.

    Successful steps report their output row count, plus the target's row count, resolved partner count and total
    amount immediately after the step. Steps that were never reached have the state ``not_run``.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    metrics = ["result_rows", "table_rows", "linked_rows", "amount_sum"]
    step_results = start_object_flows(hub, params={"min_amount": min_amount}).select(
        "step_id", "state", *metrics
    )
    state = F.when(F.col("disabled_flag") == 1, "disabled").otherwise(
        F.coalesce("state", F.lit("not_run"))
    )
    return (
        hub.read("flow_steps")
        .join(step_results, "step_id", "left")
        .select("step_id", "flow_id", state.alias("state"), *metrics)
    )


def start_object_flows(
    hub: Warehouse,
    selectors: Sequence[str] = (),
    params: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run flows selected by ``alias`` or ``alias:version`` (default: all) on hub objects; see ``ObjectFlows.run``."""
    messages = hub.read("web_requests")
    uploads = hub.read("file_uploads")
    report_unread(messages, API.message("OrderMessage"), hub)
    object_flows = ObjectFlows(
        warehouse=hub,
        steps=hub.read("flow_steps").join(hub.read("step_configs"), "step_id", "left"),
        objects=hub.read("object_rows").select(
            "object_alias", *StructType.fromDDL(OBJECT_COLUMNS).names
        ),
        landed=LandedInputs(
            hub.read("endpoints"),
            messages,
            API.message("OrderMessage"),
            uploads,
            API.record("Activity"),
        ),
        masters=["partners", "master_codes"],
        measures={
            "table_rows": F.count("*"),
            "linked_rows": F.count("partner_id"),
            "amount_sum": F.sum("amount"),
        },
    )
    return object_flows.run(select_flows(hub.read("flows"), selectors), params)


def run_sql_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    hold_status: str = "on hold",
) -> DataFrame:
    """In one step, delete cancelled orders, insert new open ones and hold those of partners over their credit limit."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = SqlChanges(
        name="run_sql_changes",
        source="staged_orders",
        tables=["partners"],
        changes=ORDER_CHANGES,
        target="purchase_orders",
    )
    run_step(step, hub, **MANUAL_RUN_IDS, params={"hold_status": hold_status})
    return hub.read(step.target).select(
        "order_no", "partner_id", "amount", "status", "internal_note", "flow_run_id"
    )


def run_sql_step(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    script: str = PARTNER_BUCKETS_SQL,
    flow_run_id: int | None = None,
    min_amount: float = 0,
) -> DataFrame:
    """Aggregate one run's staged orders by partner using a SQL script. Defaults to the run with the most rows."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    if flow_run_id is None:
        row_counts = hub.read("staged_orders").groupBy("flow_run_id").count()
        flow_run_id = row_counts.agg(
            F.max_by("flow_run_id", F.struct("count", "flow_run_id"))
        ).first()[0]
    step = SqlScript(
        name="run_sql_step",
        source="staged_orders",
        script=script,
        target="partner_buckets",
        target_columns="""bucket string, partner_no string, row_count bigint, amount_sum decimal(28,2),
                          flow_run_id bigint, step_run_id bigint""",
    )
    run_step(
        step,
        hub,
        flow_run_id=flow_run_id,
        step_run_id=MANUAL_RUN_IDS["step_run_id"],
        params={"min_amount": min_amount},
    )
    return hub.read(step.target)


def custom_step(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    count: int = 3,
    days_apart: int = 30,
) -> DataFrame:
    """Build an instalment schedule for each order using a custom transform function."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = Custom(
        name="split_into_instalments",
        source="purchase_orders",
        target="instalments",
        transform=split_into_instalments,
        config={"count": count, "days_apart": days_apart},
        mode=Overwrite(),
    )
    run_step(step, hub, **MANUAL_RUN_IDS)
    return hub.read(step.target)


def custom_group_function(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Release each partner's orders by date, up to its credit limit, using a user-defined table function.

    Orders without a known partner or credit limit are marked ``unchecked``.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    credit_limits = hub.read("partners").select("partner_id", "credit_limit")
    orders = hub.read("purchase_orders").select(
        "order_no", "partner_id", "order_date", "amount"
    )
    step = GroupFunction(
        name="release_orders",
        source=lambda _: join_lookup(orders, credit_limits, ["partner_id"]),
        target="credit_decisions",
        function=credit.ReleaseOrders,
        returns=credit.DECISION_SCHEMA,
        group_by=["partner_id"],
        sort_by=["order_date", "order_no"],
        applies_to="credit_limit IS NOT NULL",
        otherwise={"decision": "'unchecked'"},
        mode=Overwrite(),
    )
    run_step(step, hub)
    return hub.read(step.target).drop(*MANUAL_RUN_IDS)


def split_into_instalments(
    orders: DataFrame, _: Table, config: Mapping[str, int], run: RunContext
) -> DataFrame:
    """Split each order into equal whole-cent instalments, adding the remainder to the last to preserve the total."""
    count = config["count"]
    instalment_no = F.col("instalment_no")
    base_amount = F.expr(f"CAST((amount * 100) div {count:d} AS DECIMAL(20,0)) * 0.01")
    final_amount = F.col("amount") - base_amount * (count - 1)
    instalments = orders.withColumn(
        "instalment_no", F.explode(F.sequence(F.lit(1), F.lit(count)))
    )
    return instalments.where("amount IS NOT NULL").select(
        "order_no",
        "instalment_no",
        F.when(instalment_no < count, base_amount)
        .otherwise(final_amount)
        .cast("decimal(18,2)")
        .alias("amount"),
        F.date_add("order_date", instalment_no * config["days_apart"]).alias(
            "due_date"
        ),
        run.stamps()["flow_run_id"].alias("flow_run_id"),
    )
