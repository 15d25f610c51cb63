"""Prepare raw records for loading: validation, type conversion, lookups and per-record outcomes.

Inputs are records as read by ``sources.messages``. Each record keeps its message's columns and its ``row_no``
throughout, so a row that fails at any stage can be traced back to its source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError, validate_choice
from loadwright.functions import json_nodes as J
from loadwright.functions import json_spelling as spelling
from loadwright.functions.convert import convert, is_invalid_value
from loadwright.functions.expressions import Expression, any_of, is_true, quoted
from loadwright.functions.text import is_empty
from loadwright.operators.checks import (
    DUPLICATE_POLICIES,
    NO_ROWS_LEFT,
    STOPPED,
    Check,
    apply_checks,
    drop_check_markers,
)
from loadwright.operators.joins import join_lookup, drop_listed
from loadwright.operators.lookups import Lookup, look_up
from loadwright.operators.mapping import (
    Mapper,
    Params,
    apply_mappers,
    fill_default_columns,
)
from loadwright.schema import Property, RecordSchema
from loadwright.sources.messages import extract_record_texts

TableResolver = Callable[[str], DataFrame]

LOADED = "loaded"
DUPLICATE_IN_REQUEST = "duplicate_in_request"
WORKING_COLUMNS = {
    "row_no",
    "record",
    "nodes",
    "written",
    "raw",
    "problem",
    "fault",
    "removed_by",
    "stops",
    "rejection",
    "outcome",
    "violations",
}


@dataclass(frozen=True)
class ImportRules:
    """Validation and transformation rules applied in addition to the schema, in execution order.

    ``input_checks`` run on the raw property text, available as ``raw.<Name>``. Type conversion and lookups follow,
    then ``defaults`` for columns that are empty across a whole message, then ``mappers`` and ``output_checks``.

    A message that contains duplicate record keys fails unless ``duplicates`` is ``warn``.
    """

    input_checks: Sequence[Check] = ()
    defaults: Mapping[str, Expression] = field(default_factory=dict)
    mappers: Sequence[Mapper] = ()
    output_checks: Sequence[Check] = ()
    duplicates: str = "error"

    def __post_init__(self):
        validate_choice("duplicate policy", self.duplicates, DUPLICATE_POLICIES)

    @property
    def stopping_checks(self) -> list[Check]:
        return [
            check for check in (*self.input_checks, *self.output_checks) if check.stops
        ]


def map_by_schema(
    records: DataFrame, schema: RecordSchema, tables: TableResolver | None = None
) -> DataFrame:
    """Add the schema's columns (converted, calculated or looked up in ``tables``) and each record's first ``fault``.

    The fault is ``missing_<name>`` for an empty required property, or ``bad_<name>`` for a failed conversion or
    lookup. With ``x-if-invalid: leave_empty``, a value that fails conversion becomes null without a fault.
    ``x-if-empty: leave_empty`` does the same for empty strings.
    """
    input_props = [prop for prop in schema.bound_properties if not prop.calculation]
    converted = records.withColumns(
        {prop.column: convert(F.col("raw")[prop.name], prop) for prop in input_props}
    )
    return derive_by_schema(converted, schema, tables)


def derive_by_schema(
    rows: DataFrame, schema: RecordSchema, tables: TableResolver | None = None
) -> DataFrame:
    """Add calculated columns, lookup columns and ``fault`` to already converted rows, such as those from workbooks."""
    reserved = sorted(
        WORKING_COLUMNS.intersection(name.lower() for name in schema.columns)
    )
    if reserved:
        raise ConfigurationError(f"Imports use the column names {reserved} themselves")
    props_by_error_col = {
        f"_fault_{index}": prop for index, prop in enumerate(schema.bound_properties)
    }
    rows = rows.withColumns(
        {
            error_col: _conversion_error(prop)
            for error_col, prop in props_by_error_col.items()
        }
    )
    for error_col, prop in props_by_error_col.items():
        if prop.calculation:
            rows = rows.withColumn(
                prop.column, F.expr(prop.calculation).cast(prop.spark_type)
            )
        if prop.get("x-lookup"):
            lookup_error = F.when(F.col("_miss").isNotNull(), f"bad_{prop.fault_name}")
            rows = look_up(rows, _build_declared_lookup(prop, tables), "_miss")
            rows = rows.withColumn(error_col, F.coalesce(error_col, lookup_error)).drop(
                "_miss"
            )
    return rows.withColumn("fault", F.coalesce(*props_by_error_col)).drop(
        *props_by_error_col
    )


def validate_records(
    records: DataFrame,
    map_records: Callable[[DataFrame], DataFrame],
    rules: ImportRules,
    message_key: Sequence[str],
    params: Params = None,
) -> DataFrame:
    """Apply the import rules before and after ``map_records`` (e.g. ``map_by_schema``) and flag invalid records.

    ``rejection`` is null for a valid record. Otherwise it is ``duplicate_in_request``, the name of the check that
    removed the record (also in ``removed_by``) or its ``fault``. ``stops`` flags a failed stopping check. The
    placeholder row of a message without records is rejected with its ``problem`` and skips formula evaluation.
    """
    rows = map_records(apply_checks(records, rules.input_checks))
    rows = rows.withColumn(
        "fault", F.when(F.col("removed_by").isNull(), F.col("fault"))
    )
    if "problem" in records.columns:
        removed_by = F.when(F.isnull("problem"), F.col("removed_by"))
        rows = rows.withColumns(
            {"fault": F.coalesce("problem", "fault"), "removed_by": removed_by}
        )
    if rules.defaults or rules.mappers or rules.output_checks:
        # Evaluate formulas on valid rows only, because already rejected values could raise errors.
        is_valid = F.col("removed_by").isNull() & F.col("fault").isNull()
        valid_rows = fill_default_columns(
            rows.where(is_valid), rules.defaults, message_key
        )
        valid_rows = apply_checks(
            apply_mappers(valid_rows, rules.mappers, params), rules.output_checks
        )
        failure_flags = [check.was_failed for check in rules.input_checks]
        rejected_rows = rows.where(~is_valid).select(
            *records.columns, "removed_by", "fault", *failure_flags
        )
        rows = valid_rows.unionByName(rejected_rows, allowMissingColumns=True)
    should_stop = is_true(any_of(check.was_failed for check in rules.stopping_checks))
    has_fatal_duplicates = F.col("has_duplicate_keys") & (rules.duplicates == "error")
    rejection = F.coalesce(
        F.when(has_fatal_duplicates, DUPLICATE_IN_REQUEST), "removed_by", "fault"
    )
    return drop_check_markers(
        rows.withColumns({"stops": should_stop, "rejection": rejection})
    ).drop("failed_checks")


def compute_message_verdicts(
    messages: DataFrame,
    validated: DataFrame,
    message_key: Sequence[str],
    *,
    skip_invalid_rows: bool = False,
) -> DataFrame:
    """Return each message's ``verdict`` and its ``records``, ``removed``, ``errors`` and ``written`` counts.

    In order of precedence, the verdict is ``no_content``, ``duplicate_keys``, ``no_rows_left``, ``stopped``,
    ``row_errors`` or ``loaded``. With ``skip_invalid_rows``, errors fail a message only if no valid record remains.
    """
    counts = {
        "records": F.count("*"),
        "removed": F.count("removed_by"),
        "errors": F.count("fault"),
    }
    message_stats = (
        validated.where("row_no IS NOT NULL")
        .groupBy(*message_key)
        .agg(
            *(value.alias(name) for name, value in counts.items()),
            F.some(F.col("rejection") == DUPLICATE_IN_REQUEST).alias("_has_duplicates"),
            F.some("stops").alias("_is_stopped"),
        )
    )
    record_count, removed_count, error_count = map(F.col, counts)
    valid_count = record_count - removed_count - error_count
    verdict = (
        F.when(record_count == 0, "no_content")
        .when(F.col("_has_duplicates"), "duplicate_keys")
        .when(removed_count == record_count, NO_ROWS_LEFT)
        .when(F.col("_is_stopped"), STOPPED)
        .when(valid_count == 0 if skip_invalid_rows else error_count > 0, "row_errors")
        .otherwise(LOADED)
    )
    return (
        join_lookup(messages.select(*message_key), message_stats, message_key)
        .fillna(0, list(counts))
        .select(*message_key, *counts, verdict.alias("verdict"))
        .withColumn(
            "written", F.when(F.col("verdict") == LOADED, valid_count).otherwise(0)
        )
    )


def reject_failed_message_records(
    validated: DataFrame, verdicts: DataFrame, message_key: Sequence[str]
) -> DataFrame:
    """Reject the otherwise valid records of each failed message with the reason ``request_<verdict>``."""
    failed_messages = verdicts.where(F.col("verdict") != LOADED)
    reasons = failed_messages.select(
        *message_key, F.concat(F.lit("request_"), "verdict").alias("_reason")
    )
    joined = join_lookup(validated, reasons, message_key)
    return joined.withColumn("rejection", F.coalesce("rejection", "_reason")).drop(
        "_reason"
    )


def add_record_outcomes(
    validated: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add ``outcome``: the rejection reason, ``created`` for the first record of a new key, or else ``updated``."""
    if not keys:
        return validated.withColumn(
            "outcome", F.coalesce("rejection", F.lit("created"))
        )
    sort_key = F.struct(*order_by)
    first_per_key = (
        validated.where("rejection IS NULL")
        .groupBy(*keys)
        .agg(F.min(sort_key).alias("_first"))
    )
    new_keys = drop_listed(first_per_key, target, keys, nulls_match=True)
    outcome = F.coalesce(
        "rejection", F.when(sort_key == F.col("_first"), "created").otherwise("updated")
    )
    return (
        join_lookup(validated, new_keys, keys, nulls_match=True)
        .withColumn("outcome", outcome)
        .drop("_first")
    )


def get_quarantined_records(
    validated: DataFrame, message_key: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return rejected records with message key, ``row_no``, ``reason``, ``extra_cols`` and ``raw_record`` as JSON."""
    raw_record = (
        J.to_json(F.col("record"))
        if "record" in validated.columns
        else F.to_json("raw")
    )
    rejected = validated.where("rejection IS NOT NULL").withColumnRenamed(
        "rejection", "reason"
    )
    return rejected.select(
        *message_key, "row_no", "reason", *extra_cols, raw_record.alias("raw_record")
    )


def explode_child_rows(
    parents: DataFrame,
    prop: Property,
    parent_key: Sequence[str],
    tables: TableResolver | None = None,
) -> DataFrame:
    """Explode an array property's objects into mapped rows with parent key, position (``line_no``) and ``fault``."""
    schema = prop.child_schema
    names = [child.name for child in schema.properties]
    members = F.transform(
        J.elements(F.col("nodes")[prop.name]), lambda element: J.members(element, names)
    )
    raw_elements = F.coalesce(
        spelling.elements(spelling.get_raw_value(F.col("written"), prop.name)),
        F.array(),
    )
    lines = F.posexplode(
        F.arrays_zip(members.alias("nodes"), raw_elements.alias("written"))
    ).alias("line_no", "_line")
    children = parents.select(*parent_key, lines).where("_line.nodes IS NOT NULL")
    children = children.withColumns(
        {
            "nodes": F.col("_line.nodes"),
            "written": spelling.members(F.col("_line.written")),
        }
    )
    raw = extract_record_texts(schema.properties, F.col("nodes"), F.col("written"))
    mapped = map_by_schema(children.withColumn("raw", raw), schema, tables)
    return mapped.select(
        *parent_key, "line_no", *schema.columns, "fault", "nodes", "written"
    )


def can_fail(schema: RecordSchema) -> bool:
    """Return whether a record can fail validation against this schema."""

    def accepts_any_value(prop: Property) -> bool:
        is_free_text = (
            prop.json_type == prop.spark_type == "string"
            and not prop.get("enum")
            and not prop.get("format")
        )
        return is_free_text or prop.get("x-if-invalid") == "leave_empty"

    return any(
        prop.required or prop.get("x-lookup") or not accepts_any_value(prop)
        for prop in schema.bound_properties
    )


def explode_struct_array(
    parents: DataFrame, array_col: str, parent_key: Sequence[str]
) -> DataFrame:
    """Explode a mapper-generated array of structs into rows with the parent key and ``line_no``."""
    children = parents.select(
        *parent_key, F.posexplode(array_col).alias("line_no", "_child")
    )
    return children.where("_child IS NOT NULL").select(
        *parent_key, "line_no", "_child.*"
    )


def _conversion_error(prop: Property) -> Column:
    raw_text = F.col("raw")[prop.name]
    errors = [F.lit(None).cast("string")]
    if prop.required and not prop.calculation:
        errors.append(F.when(is_empty(raw_text), f"missing_{prop.fault_name}"))
    if not prop.calculation and prop.get("x-if-invalid") != "leave_empty":
        is_present = (
            raw_text != ""
            if prop.get("x-if-empty") == "leave_empty"
            else raw_text.isNotNull()
        )
        errors.append(
            F.when(
                is_present & is_invalid_value(F.col(prop.column), prop),
                f"bad_{prop.fault_name}",
            )
        )
    return F.coalesce(*errors)


def _build_declared_lookup(prop: Property, tables: TableResolver | None) -> Lookup:
    config = prop.get("x-lookup")
    if tables is None:
        raise ConfigurationError(
            f"Property '{prop.name}' is looked up, but no tables were given"
        )
    return Lookup(
        name=prop.fault_name,
        master=tables(config["lookup_object_alias"]),
        matches={
            f"raw.{quoted(match['from'])}": match["lookup"]
            for match in config["matches"]
        },
        value=config["lookup_column"],
        to=config.get("to", prop.column),
        if_not_found=config.get("if_not_found", "error"),
        if_ambiguous=config.get("if_ambiguous", "error"),
    )
