"""Data quality jobs for staged orders. A batch is the set of rows staged by one flow run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.dates import month_start
from loadwright.functions.text import is_empty
from loadwright.jobs.hub import open_hub
from loadwright.operators import checks, notes
from loadwright.operators.assertions import Assertion
from loadwright.operators.checks import Check
from loadwright.operators.joins import flag_key_exists
from loadwright.operators.ordering import number_rows
from loadwright.operators.profiling import profile_columns
from loadwright.plans.check_steps import FindDuplicates, Gate
from loadwright.plans.flow import Flow, run_flow, run_step
from loadwright.plans.run_log import RunLog
from loadwright.plans.sql_steps import SqlAssertions, ValidateView

BATCH_KEY = ["flow_run_id"]

NEGATIVE_AMOUNT = Check(
    "negative_amount",
    "amount < 0",
    removes=True,
    severity="error",
    message="Order {order_no} has amount {amount}",
)
SMALL_AMOUNT = Check("small_amount", "amount < 10")
EARLY_DELIVERY = Check(
    "early_delivery",
    "delivery_date < order_date",
    message="Delivery {delivery_date} precedes {order_date}",
)
BAD_QUANTITY = Check(
    "bad_quantity", "quantity <= 0", message="Order {order_no} has quantity {quantity}"
)
MISSING_NUMBER = Check(
    "missing_number", "order_no IS NULL OR order_no = ''", stops=True
)
MISSING_AUTHOR = Check("missing_author", "author IS NULL OR author = ''")

MISSING_AUTHOR_ASSERTION = Assertion(
    "missing_author",
    """SELECT flow_run_id, order_no AS subject, count(*) AS row_count
       FROM IDENTIFIER(:source) WHERE author IS NULL GROUP BY ALL""",
    "No author for order {subject}",
    severity="warning",
    stops=False,
)
DUPLICATE_ORDER_ASSERTION = Assertion(
    "repeated_order",
    """SELECT flow_run_id, order_no AS subject, count(*) AS row_count
       FROM IDENTIFIER(:source) WHERE order_no IS NOT NULL GROUP BY ALL HAVING count(*) > 1""",
    "Order {subject} occurs {row_count} times",
)
UNKNOWN_PARTNER_ASSERTION = Assertion(
    "unknown_partner",
    """SELECT *
       FROM (SELECT flow_run_id, partner_no AS subject, count(*) AS row_count
             FROM IDENTIFIER(:source) WHERE partner_no IS NOT NULL GROUP BY ALL)
       ANTI JOIN IDENTIFIER(:partners) ON subject = partner_no""",
    "Partner {subject} unknown in {row_count} rows",
)

VIEWS = {
    "lead_times": "SELECT stage_id, date_diff(delivery_date, order_date) AS lead_days FROM IDENTIFIER(:source)",
    "unit_prices": "SELECT stage_id, amount / quantity AS unit_price FROM IDENTIFIER(:source)",
    "positive_unit_prices": """
        SELECT stage_id, amount / quantity AS unit_price FROM IDENTIFIER(:source) WHERE quantity > 0""",
    "recent_small_amounts": """
        SELECT stage_id, CAST(amount AS DECIMAL(9,2)) AS amount
        FROM IDENTIFIER(:source) WHERE loaded_on >= TIMESTAMP_NTZ '2024-06-01'""",
}


def check_rows_ordered(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    row_checks: Sequence[Check] = (NEGATIVE_AMOUNT, SMALL_AMOUNT, EARLY_DELIVERY),
) -> DataFrame:
    """Apply checks in order, write removed rows to ``removed_orders``, and return the rest with their check results."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    checked_df = checks.apply_checks(hub.read("staged_orders"), row_checks)
    hub.table("removed_orders").replace(checks.get_removed_rows(checked_df))
    return checks.get_remaining_rows(checked_df).select(
        "stage_id", "order_no", "amount", "is_valid", "failed_checks"
    )


def check_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load only batches with no missing order numbers into ``checked_orders`` and return each batch's verdict."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    row_checks = [NEGATIVE_AMOUNT, MISSING_NUMBER, EARLY_DELIVERY]
    run_step(
        Gate(
            name="check_gate",
            source="staged_orders",
            checks=row_checks,
            target="checked_orders",
        ),
        hub,
    )
    return hub.read("checked_orders_verdicts")


def check_messages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one message per row and failed check, including the row's values and the action taken."""
    row_checks = [NEGATIVE_AMOUNT, EARLY_DELIVERY, BAD_QUANTITY]
    checked_df = checks.apply_checks(
        open_hub(spark, data_dir, warehouse_dir).read("staged_orders"), row_checks
    )
    messages = checks.build_failure_messages(
        checked_df, row_checks, ["stage_id", *BATCH_KEY]
    )
    return messages.select("stage_id", "check_name", *BATCH_KEY, "severity", "message")


def detect_duplicate_keys(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    policy: str = "error",
) -> DataFrame:
    """Return rows with duplicate order numbers within a batch. The batch fails unless ``policy`` is ``warn``."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = FindDuplicates(
        name="detect_duplicate_keys",
        source="staged_orders",
        keys=["order_no"],
        order_by=["stage_id"],
        target="duplicate_orders",
        policy=policy,
    )
    run_step(step, hub)
    return hub.read(step.target)


def group_errors(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    threshold: int = 5,
) -> DataFrame:
    """Store each batch's row errors as notes: one per error, or one per distinct message above ``threshold``."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    orders = flag_key_exists(
        hub.read("staged_orders"), hub.read("partners"), ["partner_no"], "is_known"
    )
    message = F.coalesce(
        F.when(is_empty(F.col("order_no")), "Order number missing"),
        F.when(~F.col("is_known"), F.concat(F.lit("Unknown partner "), "partner_no")),
        F.when(F.col("quantity") <= 0, "Quantity not positive"),
    )
    errors = orders.select(*BATCH_KEY, "stage_id", message.alias("message")).where(
        "message IS NOT NULL"
    )
    notes_table = hub.table("error_notes")
    notes_table.replace(notes.group_errors(errors, BATCH_KEY, "stage_id", threshold))
    return notes_table.read()


def sample_affected_rows(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    sample_size: int = 10,
) -> DataFrame:
    """Return all affected row numbers and the first ``sample_size`` rows for each batch and failed check."""
    staged_df = open_hub(spark, data_dir, warehouse_dir).read("staged_orders")
    independent_checks = [
        Check(check.name, check.fails_when)
        for check in (NEGATIVE_AMOUNT, EARLY_DELIVERY, MISSING_AUTHOR)
    ]
    checked_df = checks.apply_checks(staged_df, independent_checks).select(
        *BATCH_KEY, "stage_id", "order_no", "failed_checks"
    )
    failures = number_rows(checked_df, BATCH_KEY, ["stage_id"]).withColumn(
        "check_name", F.explode("failed_checks")
    )
    summary_df = notes.affected_rows(
        failures, [*BATCH_KEY, "check_name"], ["stage_id", "order_no"], sample_size
    )
    sample_columns = {
        "sample_stage_ids": F.col("sample.stage_id"),
        "sample_order_nos": F.col("sample.order_no"),
    }
    return summary_df.withColumns(sample_columns).drop("sample")


def sql_assertions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    assertions: Sequence[Assertion] = (
        MISSING_AUTHOR_ASSERTION,
        DUPLICATE_ORDER_ASSERTION,
        UNKNOWN_PARTNER_ASSERTION,
    ),
) -> DataFrame:
    """Run SQL assertions on staging, write violations to ``findings``, and log runs with a critical one as failed."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = SqlAssertions(
        name="sql_assertions",
        source="staged_orders",
        tables=["partners"],
        assertions=assertions,
        target="findings",
        per_run=True,
        stop_on_error=False,
    )
    run_flow(Flow(step.name, [step]), hub)
    findings = hub.read(step.target)
    flagged_df = flag_key_exists(
        findings, findings.where("stops"), BATCH_KEY, "run_stopped"
    )
    return flagged_df.select(
        *BATCH_KEY,
        "check_name",
        "subject",
        "row_count",
        "message",
        "severity",
        "run_stopped",
    )


def validate_view(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    views: Mapping[str, str] = VIEWS,
) -> DataFrame:
    """Fully evaluate each view over staged orders and report its row count or evaluation error."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    steps = [
        ValidateView(name=name, source="staged_orders", sql=sql, stop_on_error=False)
        for name, sql in views.items()
    ]
    flow = Flow("validate_view", steps)
    flow_run_id = run_flow(flow, hub)
    passed = F.col("success_flag") == 1
    step_runs = RunLog(hub).runs_of(flow.id).where(F.col("flow_run_id") == flow_run_id)
    return step_runs.select(
        F.col("step_name").alias("view_name"),
        passed.alias("passed"),
        F.when(passed, F.col("result_count")).alias("row_count"),
        F.col("error_message").alias("error_text"),
    )


def approx_staging_profile(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile the key staging columns by load month to help choose match keys and detect broken feeds."""
    staged_df = open_hub(spark, data_dir, warehouse_dir).read("staged_orders")
    columns = ["order_no", "external_ref", "partner_no", "country", "status", "author"]
    return profile_columns(
        staged_df, {"load_month": month_start(F.col("loaded_on"))}, columns
    )
