"""Jobs that import, validate and reshape JSON order messages."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.convert import convert, is_negative_number
from loadwright.functions.expressions import quoted
from loadwright.jobs.hub import API, open_hub, run_import
from loadwright.operators.checks import Check
from loadwright.operators.import_notes import ErrorReport, flatten_error_notes
from loadwright.operators.imports import (
    ImportRules,
    validate_records,
    map_by_schema,
    get_quarantined_records,
)
from loadwright.operators.intake import ERROR, request_states, assign_new_run_ids
from loadwright.operators.joins import join_lookup, keep_listed
from loadwright.operators.loads import ACTION, KEPT, UPDATED
from loadwright.operators.mapping import add_template_columns
from loadwright.operators.profiling import merge_latest_non_null
from loadwright.operators.reshape import expand_templates, unpivot_columns
from loadwright.operators.validation import (
    find_violations_with_paths,
    find_parameter_violations,
    find_record_violations,
    validate_documents,
    validate_requests,
)
from loadwright.plans.export_steps import JsonExport
from loadwright.plans.flow import RunContext, run_step
from loadwright.plans.import_steps import JsonImport
from loadwright.plans.run_log import RunLog, random_id
from loadwright.plans.table_steps import Load
from loadwright.plans.unread import report_unread
from loadwright.schema import MessageSchema, RecordSchema
from loadwright.sources.files import read_files, write_files
from loadwright.sources.messages import read_records
from loadwright.sources.tables import Warehouse, repartition_if_small

RECORD_KEY = ["request_id", "row_no"]
# Sender-facing error message templates, keyed by rejection reason.
ORDER_ERROR_MESSAGES = {
    "missing_number": "Number missing",
    "bad_date": "Bad date",
    "bad_partner": "Unknown partner {raw.PartnerNo}",
}


def build_order_message_schema(record_schema: str | RecordSchema) -> MessageSchema:
    """Wrap a record schema, given directly or by name, in the order message envelope."""
    return API.message("OrderMessage").with_record(
        API.record(record_schema) if isinstance(record_schema, str) else record_schema
    )


def build_order_import_rules() -> ImportRules:
    """Build rules that filter out credit notes (orders with a negative amount) without treating them as errors."""
    return ImportRules(
        [
            Check(
                "negative_amount", is_negative_number(F.col("raw.Amount")), removes=True
            )
        ]
    )


def build_order_tracking_import() -> JsonImport:
    """Build the import step for orders, lines and milestones, shared by the batch and streaming jobs."""
    return JsonImport(
        name="track_orders",
        source="web_requests",
        schema=build_order_message_schema("TrackedOrder"),
        skip_invalid_rows=True,
        only_newer=True,
    )


def read_order_tracking_rows(hub: Warehouse) -> DataFrame:
    """Union the three target tables of ``build_order_tracking_import``, with the request that wrote each row."""
    orders, lines, milestones = (
        table.read()
        for table in build_order_tracking_import().stored_tables(hub).values()
    )

    def select_tracking_columns(
        df: DataFrame, row_kind: str, item_expr: str, value_column: str
    ) -> DataFrame:
        return df.selectExpr(
            "order_no",
            f"'{row_kind}' AS row_kind",
            f"bigint({item_expr}) AS item_no",
            "request_id",
            value_column,
        )

    return (
        select_tracking_columns(orders, "order", "0", "partner_id")
        .unionByName(
            select_tracking_columns(lines, "line", "line_no", "article"),
            allowMissingColumns=True,
        )
        .unionByName(
            select_tracking_columns(
                milestones, "milestone", "code_id", "milestone_date"
            ),
            allowMissingColumns=True,
        )
    )


def import_json_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert valid order records from all messages, quarantine the rest, and return each record's outcome.

    Accepted records are marked ``created`` or ``updated`` and include the values written. If an order appears in
    multiple messages, the latest wins. A message with duplicate order numbers is rejected entirely.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = JsonImport(
        name="import_json_orders",
        source="web_requests",
        schema=build_order_message_schema("ImportedOrder"),
        rules=build_order_import_rules(),
        skip_invalid_rows=True,
    )
    run_import(step, hub)
    is_accepted = F.col("outcome").isin("created", "updated")
    written_columns = [
        F.when(is_accepted, F.col(name)).alias(name)
        for name in ("order_date", "partner_id", "amount", "tags")
    ]
    return hub.read("purchase_orders_outcomes").select(
        *RECORD_KEY, "order_no", "outcome", *written_columns
    )


def import_outcome_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Import all order messages and return the record count, message count and total amount per outcome."""
    by_outcome = import_json_orders(spark, data_dir, warehouse_dir).groupBy("outcome")
    return by_outcome.agg(
        F.count("*").alias("records"),
        F.count_distinct("request_id").alias("messages"),
        F.sum("amount").alias("amount"),
    )


def import_json_all_or_nothing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append each message to ``imported_orders`` on an all-or-nothing basis and return its verdict."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = JsonImport(
        name="import_json_all_or_nothing",
        source="web_requests",
        schema=build_order_message_schema("ImportedOrder"),
        rules=build_order_import_rules(),
        target="imported_orders",
        match_columns=(),
        carry=RECORD_KEY,
    )
    run_import(step, hub)
    return hub.read("imported_orders_verdicts")


def import_json_direct(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    origin: str = "web",
) -> DataFrame:
    """Stage each order record as unvalidated strings, with its message's run ID, its origin and a label."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    schema = API.record("CopiedOrder")
    columns = [*RECORD_KEY, *schema.columns, "flow_run_id", "origin", "label"]

    def read_labelled_records(run: RunContext) -> DataFrame:
        records = map_by_schema(_records(hub, schema, "flow_run_id"), schema)
        return add_template_columns(
            records, {"origin": "{origin}", "label": "{origin}/{order_no}"}, run.params
        )

    step = Load(
        name="import_json_direct",
        source=read_labelled_records,
        target=schema.table,
        columns=columns,
    )
    run_step(step, hub, params={"origin": origin})
    return hub.read(schema.table).select(*columns)


def import_json_order_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load orders into ``order_heads`` and their nested lines into ``order_lines``; return the lines."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = JsonImport(
        name="import_json_order_lines",
        source="web_requests",
        schema=build_order_message_schema("OrderWithLines"),
        skip_invalid_rows=True,
        carry=RECORD_KEY,
    )
    run_import(step, hub)
    return hub.read("order_lines").select(
        *RECORD_KEY, "line_no", "order_no", "article", "quantity", "price"
    )


def import_related_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert orders, load their lines and milestones into child tables, and return the rows of all three tables.

    An update to an order replaces its lines, and each of its milestones, only if the message includes that property.
    The latest message wins for each property.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    run_import(build_order_tracking_import(), hub)
    return read_order_tracking_rows(hub)


def import_new_messages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    clocks: Sequence[datetime] = (datetime(2024, 4, 1), datetime.max),
) -> DataFrame:
    """Append each message's valid orders exactly once, even though every run reads all messages before its cutoff.

    No high-water mark is stored, so late-arriving messages are not missed. Records are validated against the composed
    rules of their schema. ``run_no`` is the 1-based position in ``clocks`` of the run that loaded the order.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = JsonImport(
        name="import_new_messages",
        source="web_requests",
        where="created_on < :clock",
        schema=build_order_message_schema("CheckedOrder"),
        skip_invalid_rows=True,
        validate=True,
        once=True,
        carry=RECORD_KEY,
    )
    for run_no, cutoff in enumerate(clocks, start=1):
        run_import(step, hub, run_no, cutoff)
    return hub.read("checked_orders").selectExpr(
        *RECORD_KEY, "order_no", "int(flow_run_id) AS run_no"
    )


def import_error_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    threshold: int = ErrorReport.threshold,
    success: str = ErrorReport.success,
    failure: str = ErrorReport.failure,
) -> DataFrame:
    """Append valid order records to ``accepted_orders`` and export the import notes as a CSV report for senders.

    Each message gets one note per error (grouped by error type above ``threshold``), one listing all skipped records,
    and one reporting success or failure. Returns the contents of the exported files.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    flow_run_id = random_id()
    step = JsonImport(
        name="import_error_report",
        source="web_requests",
        schema=build_order_message_schema("AcceptedOrder"),
        skip_invalid_rows=True,
        carry=RECORD_KEY,
        report=ErrorReport(
            ORDER_ERROR_MESSAGES, threshold, success=success, failure=failure
        ),
    )
    run_import(step, hub, flow_run_id)
    notes = flatten_error_notes(
        RunLog(hub).notes().where(F.col("flow_run_id") == flow_run_id), "request_id"
    )
    report_dir = hub.new_folder("import_reports")
    write_files(notes, report_dir, "csv")
    return read_files(spark, report_dir, "csv", notes.schema)


def import_json_milestones(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert one date per order and master data milestone, then export the dates as one JSON record per order.

    A message updates only the milestones present in at least one of its records, and clears those for which a record
    has no date. Records with unparseable dates are quarantined, and the latest message wins.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    schema = API.record("MilestoneReport")
    columns = _milestone_columns(expand_templates(schema, hub.read))

    def unpivot_dates(orders: DataFrame) -> DataFrame:
        date_exprs = {name: F.col(quoted(column)) for name, column in columns.items()}
        unpivoted_df = unpivot_columns(
            orders, date_exprs, "milestone", "milestone_date", "date"
        ).drop(*columns.values())
        return unpivoted_df.where(F.array_contains("sent", F.col("milestone"))).join(
            _read_milestones(hub), "milestone"
        )

    def pivot_dates(run: RunContext) -> DataFrame:
        agg_exprs = [
            F.max(F.when(F.col("milestone") == name, F.col("milestone_date"))).alias(
                column
            )
            for name, column in columns.items()
        ]
        return (
            run.read(schema.table)
            .join(_read_milestones(hub), "code_id")
            .groupBy("order_no")
            .agg(F.count("*"), *agg_exprs)
        )

    step = JsonImport(
        name="import_json_milestones",
        source="web_requests",
        schema=build_order_message_schema(schema),
        skip_invalid_rows=True,
        tracks_sent=True,
        before_load=[unpivot_dates],
        match_columns=["order_no", "code_id"],
        carry=["code_id", "milestone_date", *RECORD_KEY],
    )
    run_import(step, hub)
    run_step(
        JsonExport(
            name="export_milestones",
            source=pivot_dates,
            schema=schema,
            target="milestone_exports",
        ),
        hub,
    )
    return hub.read(schema.table).select("order_no", *step.carry)


def replay_failed_requests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reimport the stored bodies of failed requests, each with a new run ID, and return the orders written."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    requests = hub.read("web_requests")
    failed_requests = request_states(hub.read("request_events")).where(
        F.col("status") == ERROR
    )
    replay_table = hub.table("replayed_requests")
    run_id_sources = [requests, replay_table.read(like=requests)]
    replay_table.replace(
        assign_new_run_ids(
            keep_listed(requests, failed_requests, ["request_id"]),
            "request_id",
            run_id_sources,
        )
    )
    step = JsonImport(
        name="replay_failed_requests",
        source="replayed_requests",
        schema=build_order_message_schema("ReplayedOrder"),
        skip_invalid_rows=True,
        carry=["flow_run_id"],
    )
    run_import(step, hub)

    written_df = hub.table("purchase_orders").last_load().where(F.col(ACTION) != KEPT)
    action = (
        F.when(F.col(ACTION) == UPDATED, "updated").otherwise("created").alias("action")
    )
    joined_df = written_df.join(
        replay_table.read().select("flow_run_id", "request_id"), "flow_run_id"
    )
    return joined_df.select(
        "order_no",
        "request_id",
        "amount",
        "status",
        action,
        F.col("flow_run_id").alias("new_run_id"),
    )


def trace_rejects_to_source(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine orders that have an inactive partner or exceed the credit limit, with their raw source records."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    schema = API.record("CreditedOrder")
    partner_terms = hub.read("partners").select(
        "partner_id", "is_active", "credit_limit"
    )
    rules = ImportRules(
        mappers=[lambda orders: join_lookup(orders, partner_terms, ["partner_id"])],
        output_checks=[
            Check("inactive_partner", "NOT is_active", removes=True),
            Check("over_credit_limit", "amount > credit_limit", removes=True),
        ],
    )
    validated_df = validate_records(
        _records(hub, schema),
        partial(map_by_schema, schema=schema, tables=hub.read),
        rules,
        ["request_id"],
    )
    raw_columns = {
        "raw_number": F.col("raw.Number"),
        "raw_partner_no": F.col("raw.PartnerNo"),
        "raw_amount": F.col("raw.Amount"),
    }
    rejected_df = validated_df.where("removed_by IS NOT NULL").withColumns(raw_columns)
    rejects_table = hub.table("credit_rejects")
    rejects_table.replace(
        get_quarantined_records(
            rejected_df, ["request_id"], ["partner_id", "amount", *raw_columns]
        )
    )
    return rejects_table.read()


def flatten_json_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten order records of any body shape to strings: arrays delimited, objects as JSON, and fragments merged."""
    schema = API.record("FlatOrder")
    records = _records(open_hub(spark, data_dir, warehouse_dir), schema, fragments=True)
    return map_by_schema(records, schema).select(
        *RECORD_KEY, "body_shape", *schema.columns
    )


def validate_json_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all order schema violations by message, record position and property."""
    schema = API.record("ValidOrder")
    return find_record_violations(
        _records(open_hub(spark, data_dir, warehouse_dir), schema), schema, RECORD_KEY
    )


def validate_composed_schemas(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return all schema violations in records and GET query parameters, with the path of each invalid value.

    The record schema combines alternatives and exclusions. Parameters use their name as path and have no ``row_no``.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    schema = build_order_message_schema("ConsistentOrder")
    record_violations = find_violations_with_paths(
        _read_and_check_messages(hub), schema, ["request_id"]
    )
    export_requests = hub.read("web_requests").where("http_method = 'GET'")
    parameter_violations = find_parameter_violations(
        export_requests, API.parameters("/orders", "get"), ["request_id"]
    )
    return record_violations.unionByName(parameter_violations, allowMissingColumns=True)


def validate_messages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate each POST/PUT body and stored response as a whole, returning its first error and full error list."""
    messages = repartition_if_small(
        open_hub(spark, data_dir, warehouse_dir).read("web_requests")
    )
    requests = messages.where("http_method IN ('POST', 'PUT')").withColumn(
        "direction", F.lit("request")
    )
    responses = messages.where("response_body IS NOT NULL").withColumn(
        "direction", F.lit("response")
    )
    key_columns = ["request_id", "direction"]
    request_results = validate_requests(
        requests, API.message("OrderMessage"), key_columns
    )
    return request_results.unionByName(
        validate_documents(
            responses, "response_body", API.definition("Response"), key_columns
        )
    )


def unpivot_milestones(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Unpivot order records to one row per reported milestone, using the milestones defined in master data."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    schema = API.record("OrderWithMilestones")
    expanded_schema = expand_templates(schema, hub.read)
    records = _records(hub, expanded_schema).withColumn("order_no", F.col("raw.Number"))
    raw_columns = {
        name: F.col("raw")[name] for name in _milestone_columns(expanded_schema)
    }
    unpivoted_df = unpivot_columns(
        records, raw_columns, "milestone", "raw_value", "string"
    ).where("raw_value <> ''")
    unpivoted_df = unpivoted_df.join(_read_milestones(hub), "milestone")
    milestone_date = convert(F.col("raw_value"), schema["Milestones"]).alias(
        "milestone_date"
    )
    return unpivoted_df.select(
        *RECORD_KEY, "code_id", "milestone", "order_no", "raw_value", milestone_date
    )


def pivot_milestones(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per order and one column per master data milestone, holding its latest reported date."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    schema = expand_templates(API.record("OrderWithMilestones"), hub.read)
    records = map_by_schema(_records(hub, schema, "created_on"), schema).where(
        "order_no <> ''"
    )
    milestone_columns = list(_milestone_columns(schema).values())
    return merge_latest_non_null(
        records, ["order_no"], milestone_columns, ["created_on", *RECORD_KEY]
    )


def _read_milestones(hub: Warehouse) -> DataFrame:
    return (
        hub.read("master_codes")
        .where("code_kind = 'milestone'")
        .selectExpr("code_id", "short_code AS milestone")
    )


def _milestone_columns(expanded_schema: RecordSchema) -> dict[str, str]:
    return {
        prop.name: prop.column
        for prop in expanded_schema.properties
        if prop.column != "order_no"
    }


def _records(
    hub: Warehouse, schema: RecordSchema, *extra_columns: str, fragments: bool = False
) -> DataFrame:
    return read_records(
        _read_and_check_messages(hub),
        build_order_message_schema(schema),
        ["request_id", *extra_columns],
        fragments=fragments,
    )


def _read_and_check_messages(hub: Warehouse) -> DataFrame:
    """Return all messages, first reporting any that may be valid but whose records will not be read."""
    report_unread(hub.read("web_requests"), API.message("OrderMessage"), hub)
    return repartition_if_small(hub.read("web_requests"))
