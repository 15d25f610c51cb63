"""Jobs that deliver hub data to downstream consumers: exports, responses and published sample data."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import json_nodes as J
from loadwright.functions import json_spelling as spelling
from loadwright.functions.convert import to_number
from loadwright.functions.expressions import all_of, let
from loadwright.functions.json_merge import merge_documents, with_defaults
from loadwright.functions.text import url_parameter
from loadwright.jobs.hub import API, TODAY, open_hub
from loadwright.operators.exports import select_pages, with_document, with_record
from loadwright.operators.mapping import filter_rows
from loadwright.operators.notes import extract_row_numbers
from loadwright.operators.ordering import paginate
from loadwright.operators.profiling import mask_columns, select_most_complete_rows
from loadwright.operators.saved_filters import aggregate_by_filter
from loadwright.plans.export_steps import JsonExport
from loadwright.plans.flow import run_step
from loadwright.plans.run_log import RunLog
from loadwright.schema import RecordSchema
from loadwright.sources.files import read_files, write_files
from loadwright.sources.tables import repartition_if_small

PAGE_NUMBER_PATTERN = "[0-9]{1,9}"
# Fields that an export step adds to the response of the request that triggered it.
EXPORT_RESPONSE_DEFAULTS = {
    "status": "done",
    "messages": ["exported"],
    "paging": {"limit": 50},
}
# Open or confirmed orders from the last 90 days that are high-value, are tagged as returns or have no partner.
REVIEW_ORDERS_FILTER = {
    "ignore_empty_values": True,
    "conditions": [
        {"expression": "status", "comparator": "[", "value": "open,confirmed"},
        {
            "expression": "order_date",
            "comparator": ">=",
            "value": {"parameter": "today", "days": -90},
        },
        {"expression": "partner_id", "value": {"parameter": "partner_id"}},
    ],
    "nested_groups": [
        {
            "operator": "OR",
            "conditions": [
                {
                    "expression": "amount",
                    "comparator": ">=",
                    "value": {"parameter": "min_amount"},
                },
                {"expression": "tags", "comparator": "][", "value": "return"},
                {"expression": "partner_id IS NULL", "value": True},
            ],
        }
    ],
}
PARTNER_RELATIONS = {
    "country": {
        "table": "master_codes",
        "local": "country_id",
        "remote": "code_id",
        "relations": {
            "region": {
                "table": "master_codes",
                "local": "parent_id",
                "remote": "code_id",
            }
        },
    },
    "orders": {
        "table": "purchase_orders",
        "local": "partner_id",
        "remote": "partner_id",
    },
}


def export_json_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export partners as JSON records with their country, region and order totals, then read the files back."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = JsonExport(
        name="export_json_records",
        source="partners",
        schema=API.record("Partner"),
        relations=PARTNER_RELATIONS,
        folder=hub.new_folder("partner_exports"),
    )
    run_step(step, hub)
    return read_files(spark, step.folder, "json", step.schema.exported_columns)


def export_json_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    page_size: int = 500,
) -> DataFrame:
    """Export all orders as paginated JSON, newest first, then read the pages back."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = JsonExport(
        name="export_json_pages",
        source="purchase_orders",
        schema=API.message("OrderPage"),
        order_by=["-order_date", "order_no"],
        page_size=page_size,
        folder=hub.new_folder("order_pages"),
    )
    run_step(step, hub)
    page = F.from_json(
        "document", RecordSchema(step.schema.definition).exported_columns
    )
    pages = spark.read.text(step.folder).toDF("document").withColumn("page", page)
    summary_exprs = [
        "size(page.result.rows) AS row_count",
        "page.result.rows.Number AS order_nos",
    ]
    return pages.selectExpr(
        "page.page_offset", "page.page_limit", *summary_exprs, "document"
    )


def select_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    conditions: Mapping[str, Any] = REVIEW_ORDERS_FILTER,
    today: date = TODAY,
    min_amount: float | None = 1000,
    partner_id: int | None = None,
) -> DataFrame:
    """Return the orders matching a parameterized saved filter. Conditions with an empty parameter are ignored."""
    orders = open_hub(spark, data_dir, warehouse_dir).read("purchase_orders")
    filtered = filter_rows(
        orders,
        conditions,
        {"today": today, "min_amount": min_amount, "partner_id": partner_id},
    )
    return filtered.select(
        "order_no", "partner_id", "order_date", "amount", "status", "tags"
    )


def measure_saved_filters(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    today: date = TODAY,
) -> DataFrame:
    """Return the count and total amount of orders matching each saved filter, or the reason the filter is invalid."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    aggregations = {"orders": F.count("*"), "amount": F.sum("amount")}
    filter_stats = aggregate_by_filter(
        hub.read("purchase_orders"), hub.read("saved_filters"), today, aggregations
    )
    order_count = F.when(F.isnull("problem"), F.coalesce("orders", F.lit(0))).alias(
        "orders"
    )
    return filter_stats.select(
        "filter_id", "filter_name", order_count, "amount", "problem"
    )


def page_changed_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    limit: int | None = 100,
    offset: int | None = 100,
) -> DataFrame:
    """Return one page of orders, most recently modified first, for clients that poll for changes."""
    orders = open_hub(spark, data_dir, warehouse_dir).read("purchase_orders")
    projected = orders.select("order_no", "modified_on", "amount", "status")
    return paginate(projected, ["-modified_on", "order_no"], limit, offset)


def answer_export_requests(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process all logged requests for a partner's orders in one batch and write the results to ``responses``.

    The query string takes a required ``partner`` and optional ``status``, ``limit`` and ``offset``. A request with no
    partner, or with a non-numeric limit or offset, gets status code 400.
    """
    hub = open_hub(spark, data_dir, warehouse_dir)
    schema = API.message("OrderPage").with_record(API.record("OrderAmount"))
    query_params = [
        url_parameter(F.col("url"), name).alias(name)
        for name in ("partner", "status", "limit", "offset")
    ]
    requests = (
        hub.read("web_requests")
        .where("http_method = 'GET'")
        .select("request_id", *query_params)
    )
    paging_params = {
        name: to_number(F.col(name), "int", PAGE_NUMBER_PATTERN)
        for name in ("limit", "offset")
    }
    is_paging_valid = all_of(
        F.col(name).isNull() | number.isNotNull()
        for name, number in paging_params.items()
    )
    is_valid = F.col("partner").isNotNull() & is_paging_valid
    paging_cols = [
        F.nullif(number, F.lit(0)).alias(f"page_{name}")
        for name, number in paging_params.items()
    ]
    valid_requests = requests.where(is_valid).select(
        "request_id", "partner", "status", *paging_cols
    )

    partners = hub.read("partners").select(
        "partner_id", F.col("partner_no").alias("partner")
    )
    orders = with_record(
        hub.read("purchase_orders").join(partners, "partner_id"), schema.record
    )
    pages = with_document(
        select_pages(valid_requests, orders, ["partner"], ["status"], ["order_no"]),
        schema,
    )
    success_responses = pages.selectExpr(
        "request_id",
        "200 AS response_code",
        "page_limit",
        "page_offset",
        "records.Number AS order_nos",
        "document",
    )
    error_responses = requests.where(~is_valid).selectExpr(
        "request_id", "400 AS response_code"
    )
    responses = hub.table("responses")
    responses.replace(
        success_responses.unionByName(error_responses, allowMissingColumns=True)
    )
    return responses.read()


def merge_response_documents(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the export fields into each draft response from earlier steps, then apply the defaults."""
    requests = repartition_if_small(
        open_hub(spark, data_dir, warehouse_dir).read("web_requests")
    )
    drafts = requests.select(
        "request_id", "response_body", J.parse(F.col("response_body")).alias("draft")
    )
    merged = merge_documents(
        J.fields(F.col("draft")),
        J.constant_fields(EXPORT_RESPONSE_DEFAULTS),
        add_keys=False,
    )
    responses = drafts.withColumn(
        "fields",
        with_defaults(merged, J.constant_fields(API.definition("Response")["default"])),
    )
    fields = F.col("fields")
    get_raw_json = partial(spelling.at, F.col("response_body"))

    def get_text(key: str, *path: str) -> Column:
        return let(
            J.member(fields[key], *path),
            lambda node: J.text_as_written(node, get_raw_json(key, *path)),
        )

    return responses.select(
        "request_id",
        get_text("status").alias("status"),
        J.element_texts(fields["messages"], get_raw_json("messages")).alias("messages"),
        get_text("paging", "limit").alias("page_limit"),
        get_text("paging", "offset").alias("page_offset"),
        get_text("ticket").alias("ticket"),
        let(J.object_node(F.map_entries(fields)), J.to_json).alias("document"),
    )


def export_rejected_rows_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the rejected row numbers in run log notes as CSV for senders to fix, then read the files back."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    sections = {
        "row_numbers": "affected_rows",
        "row_numbers_current": "affected_rows_current",
    }
    rejected_rows = extract_row_numbers(
        RunLog(hub).notes(), sections, ["note_id", "flow_run_id"]
    )
    folder = hub.new_folder("rejected_rows")
    write_files(rejected_rows, folder, "csv")
    return read_files(spark, folder, "csv", rejected_rows.schema)


def mask_sample_values(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    salt: str = "examples",
) -> DataFrame:
    """Mask partner names, contact details, categories and credit limits. Use a secret salt if publishing the output."""
    sensitive_cols = ["partner_name", "email", "phone", "categories", "credit_limit"]
    partners = open_hub(spark, data_dir, warehouse_dir).read("partners")
    return mask_columns(partners, sensitive_cols, salt).select(
        "partner_id", *sensitive_cols, "is_active"
    )


def most_complete_row(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    newest: int = 40,
) -> DataFrame:
    """Return one sample order per partner: the row with the most populated columns among its latest staged rows."""
    staged = (
        open_hub(spark, data_dir, warehouse_dir)
        .read("staged_orders")
        .where("partner_no IS NOT NULL")
    )
    scored_cols = [
        "order_no",
        "external_ref",
        "delivery_date",
        "amount",
        "currency",
        "author",
        "remark",
        "custom_fields",
    ]
    output_cols = ["stage_id", "order_no", "amount"]
    return select_most_complete_rows(
        staged,
        ["partner_no"],
        scored_cols,
        ["modified_on", "stage_id"],
        output_cols,
        newest,
    )
