"""Jobs that apply column mappings, defaults and lookups to staged orders."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions import json_nodes as J
from loadwright.functions.convert import to_date
from loadwright.functions.expressions import let
from loadwright.functions.identity import row_uid
from loadwright.functions.text import BLANK_MODES, ascii_upper, normalize_blank
from loadwright.jobs.hub import API, TODAY, open_hub
from loadwright.operators import mapping
from loadwright.operators.lookups import (
    LOOKUP_ERROR_COLUMN,
    Lookup,
    look_up,
    find_lookup_failures,
    lookup_scalar,
)
from loadwright.operators.profiling import replace_key_with_label, merge_latest_non_null
from loadwright.sources.tables import Warehouse, repartition_if_small


def build_order_mappers(hub: Warehouse) -> list[mapping.Mapper]:
    """Build the mappers that clean, price and label orders, in the order they are applied."""
    regions = hub.read("master_codes").where("code_kind = 'region'")
    return [
        {
            "order_no": ascii_upper(F.trim("order_no")),
            "due_date": "coalesce(delivery_date, date_add(order_date, 30))",
            "delay_seconds": "CAST(loaded_on - modified_on AS BIGINT)",
            "short_remark": "replace(left(remark, 60), ',', ';')",
        },
        {
            "gross": "CAST(amount * 1.19 AS DECIMAL(28,2))",
            "due_text": "date_format(due_date, 'dd.MM.yyyy')",
        },
        {
            "size_class": "IF(gross >= 1000, 'large', 'small')",
            "label": ":system || '/' || order_no",
            "home_region": lookup_scalar(regions, "code_name", first_by="code_id"),
            "row_uid": row_uid("stage_id"),
        },
    ]


def map_columns_chain(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    mappers: Sequence[dict] | None = None,
    system: str = "hub",
) -> DataFrame:
    """Apply a chain of mappers to staged orders and return all mapped columns."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    mappers = build_order_mappers(hub) if mappers is None else mappers
    mapped_df = mapping.apply_mappers(
        hub.read("staged_orders"), mappers, {"system": system}
    )
    return mapped_df.select(
        "stage_id", *dict.fromkeys(name for mapper in mappers for name in mapper)
    )


def map_outbound_fields(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Format staged orders for a downstream system using numeric, array, JSON and binary expressions."""
    staged_df = open_hub(spark, data_dir, warehouse_dir).read("staged_orders")
    field_exprs = {
        "amount_text": "format_number(amount, 2) || coalesce(' ' || nullif(currency, ''), '')",
        "unit_price": "CAST(try_divide(amount, quantity) AS DECIMAL(18,2))",
        "is_priced": "NOT isnull(amount)",
        "age_days": "date_diff(:today, order_date)",
        "period": "year(order_date) || '-Q' || quarter(order_date)",
        "main_tags": "array_join(slice(split(tags, ','), 1, 2), ';')",
        "pickup_date": let(
            J.get_property_text(F.col("custom_fields"), "pickup"),
            lambda text: to_date(text, "dd.MM.yyyy"),
        ),
        "key_json": "to_json(struct(order_no, external_ref), map('ignoreNullFields', 'false'))",
        "key_token": r"replace(base64(CAST(order_no AS BINARY)), '\r\n')",
        "remark_md5": "md5(remark)",
    }
    return mapping.map_columns(
        staged_df, field_exprs, {"today": TODAY}, inherit=["stage_id"]
    )


def map_attribute_group(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    group: str = "custom",
) -> DataFrame:
    """Convert the untyped custom fields of staged orders to typed columns and report conversion failures."""
    staged_df = (
        open_hub(spark, data_dir, warehouse_dir)
        .read("staged_orders")
        .where("custom_fields IS NOT NULL")
    )
    attributes = API.record("OrderAttributes").attribute_group(group)
    select_exprs = [
        (
            f"lower(hex({prop.name})) AS {prop.name}_hex"
            if prop.spark_type == "binary"
            else prop.name
        )
        for prop in attributes
    ]
    typed_df = mapping.map_attributes(
        repartition_if_small(staged_df.select("stage_id", "custom_fields")),
        "custom_fields",
        attributes,
    )
    return typed_df.selectExpr("stage_id", *select_exprs, "faults")


def fill_default_columns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fill currency, author and channel with defaults in batches where no row supplies the column."""
    defaults = {"currency": "'EUR'", "author": "'import'", "channel": "'batch'"}
    staged_df = open_hub(spark, data_dir, warehouse_dir).read("staged_orders")
    return mapping.fill_default_columns(staged_df, defaults, ["flow_run_id"]).select(
        "stage_id", "flow_run_id", *defaults
    )


def normalize_empty_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return author and remark normalized with each of the three blank-handling modes for database loads."""
    normalized_columns = [
        normalize_blank(F.col(name), mode).alias(f"{name}_{mode}")
        for name in ("author", "remark")
        for mode in BLANK_MODES
    ]
    return (
        open_hub(spark, data_dir, warehouse_dir)
        .read("staged_orders")
        .select("stage_id", *normalized_columns)
    )


def lookup_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Look up each order's country by name, then its partner by number and country, and report the outcome."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    partner_join_keys = {"partner_no": "partner_no", "country_id": "country_id"}
    partner_lookup = Lookup(
        "partner",
        hub.read("partners"),
        partner_join_keys,
        "partner_id",
        "partner_id",
        replaces="partner_no",
    )
    # Only some feeds send a region; this lookup is skipped for staging tables without that column.
    regions = hub.read("master_codes").where("code_kind = 'region'")
    region_lookup = Lookup(
        "region",
        regions,
        {"region": "code_name"},
        "code_id",
        "region_id",
        optional=True,
    )
    resolved_df = reduce(
        look_up,
        [_build_country_lookup(hub), partner_lookup, region_lookup],
        hub.read("staged_orders"),
    )
    outcome = F.coalesce(LOOKUP_ERROR_COLUMN, F.lit("ok")).alias("outcome")
    return resolved_df.select(
        "stage_id", "country", "country_id", "partner_id", outcome
    )


def lookup_miss_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report partner numbers and countries that are missing or duplicated in master data, with row and run counts."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    partner_lookup = Lookup(
        "partner",
        hub.read("partners"),
        {"partner_no": "partner_no"},
        "partner_id",
        "partner_id",
    )
    measures = {
        "row_count": F.count("*"),
        "run_count": F.count_distinct("flow_run_id"),
        "first_seen": F.min("loaded_on"),
    }

    def build_report(lookup: Lookup) -> DataFrame:
        failures = find_lookup_failures(hub.read("staged_orders"), lookup, measures)
        return failures.select(
            F.lit(lookup.name).alias("lookup_name"),
            failures[0].alias("lookup_value"),
            "master_rows",
            *measures,
        )

    return build_report(partner_lookup).unionByName(
        build_report(_build_country_lookup(hub))
    )


def stitched_row(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per order with the latest non-null value of each column and the partner resolved to its name."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    versions = (
        hub.read("staged_orders")
        .where("order_no <> ''")
        .withColumnRenamed("partner_no", "partner")
    )
    columns = ["partner", "delivery_date", "amount", "currency", "remark"]
    merged_df = merge_latest_non_null(
        versions, ["order_no"], columns, ["modified_on", "stage_id"]
    )
    return replace_key_with_label(
        merged_df,
        "partner",
        hub.read("partners"),
        "partner_no",
        "partner_name",
        first_by="partner_id",
    )


def _build_country_lookup(hub: Warehouse) -> Lookup:
    countries = hub.read("master_codes").where("code_kind = 'country'")
    return Lookup(
        "country",
        countries,
        {"country": "code_name"},
        "code_id",
        "country_id",
        "leave_empty",
    )
