"""Export tables as JSON records, paginated JSON documents or batched SQL statements."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import all_of, literal, quoted
from loadwright.functions.text import empty_as_null, fill_template, sql_literal
from loadwright.operators.joins import (
    Relation,
    join_lookup,
    join_relations,
    keep_listed,
)
from loadwright.operators.mapping import Params
from loadwright.operators.ordering import (
    Order,
    collect_ordered,
    assign_batch_numbers,
    get_sort_column_names,
)
from loadwright.schema import MessageSchema, Property, RecordSchema, is_record_array

# Requested pages are sliced from blocks of this many rows.
BLOCK_ROWS = 256


def with_record(
    rows: DataFrame,
    schema: RecordSchema,
    relations: Mapping[str, Relation] | None = None,
) -> DataFrame:
    """Add a ``record`` struct of the schema's bound properties, using their declared names and types.

    Each value comes from the property's calculation or from its ``x-attribute-alias``, which is either a column
    name or a join path through ``relations``.
    """
    exported_props = [
        prop for prop in schema.properties if prop.calculation or prop.column
    ]
    paths = {
        f"_property_{index}": prop.column
        for index, prop in enumerate(exported_props)
        if not prop.calculation
    }
    joined = join_relations(rows, relations or {}, paths)
    enriched = joined.withColumns(
        {
            f"_property_{index}": F.expr(prop.calculation)
            for index, prop in enumerate(exported_props)
            if prop.calculation
        }
    )
    dtypes = dict(enriched.dtypes)
    fields = [
        _to_export_value(
            F.col(f"_property_{index}"), dtypes[f"_property_{index}"], prop
        ).alias(prop.name)
        for index, prop in enumerate(exported_props)
    ]
    return enriched.select(
        *map(quoted, rows.columns), F.struct(*fields).alias("record")
    )


def document(
    schema: MessageSchema, records: Column, params: Mapping[str, Any]
) -> Column:
    """The JSON text of an envelope around ``records``, its ``x-placeholder`` properties filled, nulls written out."""

    def build_field(name: str, definition: Mapping[str, Any]) -> Column | None:
        if is_record_array(definition):
            return records
        prop = Property(name, definition)
        if prop.parameter:
            param_value = empty_as_null(
                literal(params.get(prop.parameter)).cast("string")
            )
            return param_value.try_cast(prop.spark_type)
        children = {
            key: build_field(key, value)
            for key, value in definition.get("properties", {}).items()
        }
        fields = [
            value.alias(key) for key, value in children.items() if value is not None
        ]
        return F.struct(*fields) if fields else None

    return F.to_json(build_field("", schema.definition), {"ignoreNullFields": "false"})


def export_pages(
    rows: DataFrame,
    schema: MessageSchema,
    order_by: Order,
    page_size: int,
    params: Params = None,
    offset: int = 0,
) -> DataFrame:
    """Sort and paginate rows that have a ``record`` column.

    Each page has ``page_offset``, ``page_limit``, ``records`` and ``document``. Page offsets start at ``offset``,
    the number of rows already skipped.
    """
    numbered = assign_batch_numbers(
        rows.select(*get_sort_column_names(order_by), "record"), [], order_by, page_size
    )
    pages = numbered.groupBy(
        (F.col("batch_no") * page_size + offset).alias("page_offset")
    ).agg(
        F.lit(page_size).alias("page_limit"),
        collect_ordered("record", "row_no").alias("records"),
    )
    return with_document(pages, schema, params)


def with_document(
    pages: DataFrame, schema: MessageSchema, params: Params = None
) -> DataFrame:
    """Add each page's JSON ``document``, filling the ``limit`` and ``offset`` placeholders from the page's columns."""
    placeholders = {
        **(params or {}),
        "limit": F.col("page_limit"),
        "offset": F.col("page_offset"),
    }
    return pages.withColumn(
        "document", document(schema, F.col("records"), placeholders)
    )


def select_pages(
    requests: DataFrame,
    rows: DataFrame,
    filters: Sequence[str],
    optional_filters: Sequence[str],
    order_by: Order,
) -> DataFrame:
    """Add the requested ``records`` to each page request, using a single pass over ``rows``.

    A request matches rows by equality on the filter columns; a null optional filter matches all rows. It skips
    ``page_offset`` rows and returns up to ``page_limit``, or all remaining rows if the limit is null. The result for
    each distinct filter combination is sorted once and split into blocks, and a request fetches only the blocks
    that its page overlaps. ``requests`` must not contain duplicate rows.
    """
    filter_cols = [*filters, *optional_filters]
    keyed_requests = requests.withColumn(
        "_selection", F.to_json(F.struct(*filter_cols))
    )
    join_keys = []
    for mask in product((True, False), repeat=len(optional_filters)):
        key_cols = [
            *filters,
            *(
                name
                for name, is_used in zip(optional_filters, mask, strict=True)
                if is_used
            ),
        ]
        join_keys.append(
            F.when(
                all_of(F.col(name).isNotNull() for name in key_cols),
                F.to_json(F.struct(*key_cols)),
            )
        )
    keyed_rows = rows.select(
        F.explode(F.array(*join_keys)).alias("_selection"),
        *get_sort_column_names(order_by),
        "record",
    )
    matched_rows = storage.materialize(
        keep_listed(keyed_rows, keyed_requests, ["_selection"])
    )
    sizes = matched_rows.groupBy("_selection").agg(F.count("*").alias("_size"))
    blocks = (
        assign_batch_numbers(matched_rows, ["_selection"], order_by, BLOCK_ROWS)
        .groupBy("_selection", "batch_no")
        .agg(collect_ordered("record", "row_no").alias("_block"))
    )

    start = F.coalesce(F.col("page_offset").cast("bigint"), F.lit(0))
    end = F.least(start + F.col("page_limit"), F.coalesce("_size", F.lit(0)))
    block_ids = F.when(
        start < end,
        F.sequence(F.floor(start / BLOCK_ROWS), F.floor((end - 1) / BLOCK_ROWS)),
    )
    block_requests = join_lookup(keyed_requests, sizes, ["_selection"]).withColumn(
        "batch_no", F.explode_outer(block_ids)
    )
    block_start = F.col("batch_no") * BLOCK_ROWS
    block_slice = F.filter(
        "_block", lambda _, index: (block_start + index).between(start, end - 1)
    )
    slices = join_lookup(block_requests, blocks, ["_selection", "batch_no"]).withColumn(
        "_piece", F.coalesce(block_slice, F.array())
    )
    return slices.groupBy(*requests.columns).agg(
        F.flatten(collect_ordered("_piece", "batch_no")).alias("records")
    )


def render_batches(
    rows: DataFrame,
    statement: str,
    row_templates: Mapping[str, str],
    group_by: Sequence[str],
    order_by: Order,
    batch_size: int = 500,
    delimiter: str = "\n,",
    blank_policy: str = "as_null",
) -> DataFrame:
    """Render one SQL ``statement`` per group and ``batch_no``, with its ``row_count``. Nothing is executed.

    In a row template, ``{column}`` is replaced with the column's value as an SQL literal. In ``statement``, a row
    template name in braces is replaced with the batch's rendered rows, joined by ``delimiter``.
    """

    def render_literal(name: str) -> Column:
        return sql_literal(F.col(name), rows.schema[name].dataType, blank_policy)

    def concat_rendered_rows(name: str) -> Column:
        if name not in row_templates:
            raise ConfigurationError(
                f"The statement uses '{name}', which is no row template"
            )
        return F.array_join(collect_ordered(f"_row_{name}", "row_no"), delimiter)

    lines = [
        fill_template(template, render_literal).alias(f"_row_{name}")
        for name, template in row_templates.items()
    ]
    batches = assign_batch_numbers(
        rows.select(*group_by, *get_sort_column_names(order_by), *lines),
        group_by,
        order_by,
        batch_size,
    )
    return batches.groupBy(*group_by, "batch_no").agg(
        F.count("*").alias("row_count"),
        fill_template(statement, concat_rendered_rows).alias("statement"),
    )


def _to_export_value(value: Column, source_type: str, prop: Property) -> Column:
    if prop.json_type == "array" and source_type == "string":
        elements = F.split(value, f"\\Q{prop.get('x-list-delimiter', ',')}\\E")
        return F.when(value == "", F.array()).otherwise(elements)
    if prop.json_type in ("array", "object"):
        return value
    if prop.get("x-date-pattern"):
        return F.date_format(value, prop.get("x-date-pattern"))
    return value.cast(prop.spark_type)
