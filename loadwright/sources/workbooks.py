"""Read uploaded spreadsheets into typed, validated rows.

Workbooks are not splittable, so work is parallelized by file. Python only extracts the cells, producing one DataFrame
row per sheet row. Type conversion and cell validation use Spark expressions, and file validation is an aggregation.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from loadwright.errors import ConfigurationError
from loadwright.functions import json_nodes as J
from loadwright.functions.convert import (
    ISO_DATE,
    convert,
    is_invalid_value,
    serial_to_date,
    serial_to_time,
)
from loadwright.functions.expressions import matching_labels
from loadwright.functions.identity import composite_key
from loadwright.functions.json_schema import ANNOTATIONS, violations
from loadwright.operators.joins import join_lookup, keep_listed
from loadwright.schema import Property, RecordSchema
from loadwright.sources import xlsx

# Pickle the reader module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

LOADED = "loaded"

_CHECKED_BY_CONVERSION = ("type", "format", "enum", *ANNOTATIONS)


def read_workbooks(
    df: DataFrame,
    schema: RecordSchema,
    keep_cols: Sequence[str],
    content: str = "file_content",
    first_row: int = 2,
) -> DataFrame:
    """Read every sheet row from ``first_row`` onward that has a cell in a declared column.

    Each output row has its file's ``keep_cols`` and the following columns:

    - ``row_no`` and ``faults``: the row number and the headers of cells that fail conversion or violate a constraint;
    - ``raw`` and ``numeric``: for each property, the cell's text and whether it is stored as a number;
    - ``values``: the typed values by column.

    Each file also yields a status row with a null ``row_no``. Its ``problem`` is ``unreadable``, ``no_sheet`` or null,
    and ``missing_headers`` lists the declared headers that are absent from row 1.

    Properties that are not mapped to a header are skipped.
    """
    properties = [prop for prop in schema.bound_properties if prop.header]
    if not schema.sheet or not properties:
        raise ConfigurationError(
            "A workbook schema needs x-excel-sheet and a property with x-excel-column"
        )

    read = partial(
        xlsx.read_sheets,
        content=content,
        sheet=schema.sheet,
        headers=[prop.header for prop in properties],
    )
    output_schema = StructType(
        [
            *df.select(*keep_cols).schema,
            StructField("sheet", from_arrow_type(xlsx.ROW_TYPE)),
        ]
    )
    cells = [
        (prop, F.col("sheet.texts")[i], F.col("sheet.numeric")[i])
        for i, prop in enumerate(properties)
    ]
    rows_df = (
        df.select(*keep_cols, content)
        .mapInArrow(read, output_schema)
        .select(
            *keep_cols,
            "sheet.row_no",
            "sheet.problem",
            "sheet.missing_headers",
            F.struct(*(text.alias(prop.name) for prop, text, _ in cells)).alias("raw"),
            F.struct(
                *(is_numeric.alias(prop.name) for prop, _, is_numeric in cells)
            ).alias("numeric"),
            F.struct(
                *(_convert_cell(*cell).alias(cell[0].column) for cell in cells)
            ).alias("values"),
        )
    )
    errors = F.when(
        F.isnotnull("row_no"),
        matching_labels((prop.header, _is_invalid_cell(prop)) for prop in properties),
    )
    return rows_df.where(
        F.isnull("row_no") | (F.col("row_no") >= first_row)
    ).withColumn("faults", errors)


def validate_workbooks(
    df: DataFrame,
    schema: RecordSchema,
    file_keys: Sequence[str],
    *,
    strict: bool = False,
) -> DataFrame:
    """Return each file's ``verdict``, ``rows_read`` and ``rows_written``. ``file_keys`` must uniquely identify a file.

    ``verdict`` is the file's ``problem`` if set, and otherwise ``invalid_cells``, ``duplicate_keys`` or ``loaded``.
    In strict mode, every property must be mapped to a header, a file that lacks one gets ``missing_header``, and
    duplicate keys are allowed. ``bad_rows`` counts rows with invalid cells, the first of which is ``first_bad_row``.
    ``repeated_keys`` counts rows that duplicate an earlier row's key. ``get_invalid_rows`` returns both kinds of row.
    """
    unmapped = [prop.name for prop in schema.properties if not prop.header]
    if strict and unmapped:
        raise ConfigurationError(
            f"A strict import needs x-excel-column on every property; it is missing on {unmapped}"
        )

    key = _row_key(schema)
    invalid_row_no = F.when(F.size("faults") > 0, F.col("row_no"))
    file_stats_df = df.groupBy(*file_keys).agg(
        F.max("problem").alias("problem"),
        F.max("missing_headers").alias("missing_headers"),
        F.when(F.count("problem") == 0, F.count("row_no")).alias("rows_read"),
        F.count(invalid_row_no).alias("bad_rows"),
        F.min(invalid_row_no).alias("first_bad_row"),
        (F.count(key) - F.count_distinct(key)).alias("repeated_keys"),
    )
    status = (
        F.when(F.isnotnull("problem"), F.col("problem"))
        .when((F.size("missing_headers") > 0) & strict, "missing_header")
        .when(F.col("bad_rows") > 0, "invalid_cells")
        .when((F.col("repeated_keys") > 0) & (not strict), "duplicate_keys")
        .otherwise(LOADED)
    )
    rows_written = F.when(F.col("verdict") == LOADED, F.col("rows_read")).otherwise(0)
    return file_stats_df.withColumn("verdict", status).withColumn(
        "rows_written", rows_written
    )


def select_sheet_rows(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Drop the file status rows and select ``keep_cols``, ``row_no``, the typed columns, ``faults`` and ``raw``."""
    return df.where("row_no IS NOT NULL").select(
        *keep_cols, "row_no", "values.*", "faults", "raw"
    )


def filter_valid_files(
    df: DataFrame, validation_df: DataFrame, file_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of files whose ``verdict`` is ``loaded``."""
    return keep_listed(
        df, validation_df.where(F.col("verdict") == LOADED), file_keys, nulls_match=True
    )


def with_sent_properties(
    df: DataFrame,
    validation_df: DataFrame,
    schema: RecordSchema,
    file_keys: Sequence[str],
) -> DataFrame:
    """Add a ``sent`` column listing the properties whose headers are present in each row's file."""
    mapped_props = [prop for prop in schema.properties if prop.header]
    sent_props = matching_labels(
        (prop.name, ~F.array_contains("missing_headers", prop.header))
        for prop in mapped_props
    )
    return join_lookup(
        df,
        validation_df.select(*file_keys, sent_props.alias("sent")),
        file_keys,
        nulls_match=True,
    )


def get_rejection_reasons(
    validation_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return each rejected file's ``verdict``, ``missing_headers`` and counts of invalid and duplicate-key rows."""
    return validation_df.where(F.col("verdict") != LOADED).select(
        *keep_cols, "verdict", "missing_headers", "bad_rows", "repeated_keys"
    )


def get_invalid_rows(
    df: DataFrame,
    validation_df: DataFrame,
    schema: RecordSchema,
    file_keys: Sequence[str],
) -> DataFrame:
    """Return the rows of rejected files that have invalid cells or a duplicate key, for the sender to fix.

    Each row has its number as ``sheet_row``, its ``raw`` cells and its ``faults``. For duplicates, ``repeats_row`` is
    the first row with the same key. A file's invalid rows are never collected into one task, however many there are.
    """
    rejected_df = keep_listed(
        df, get_rejection_reasons(validation_df, file_keys), file_keys, nulls_match=True
    )
    rows_df = rejected_df.where("row_no IS NOT NULL").select(
        *file_keys, "row_no", "raw", "faults", _row_key(schema).alias("_key")
    )
    grouped = rows_df.where("_key IS NOT NULL").groupBy(*file_keys, "_key")
    duplicates_df = grouped.agg(
        F.when(F.count("*") > 1, F.min("row_no")).alias("_first")
    ).where("_first IS NOT NULL")
    joined_df = join_lookup(
        rows_df, duplicates_df, [*file_keys, "_key"], nulls_match=True
    ).select(
        *file_keys,
        F.col("row_no").alias("sheet_row"),
        "raw",
        "faults",
        F.nullif("_first", "row_no").alias("repeats_row"),
    )
    return joined_df.where("size(faults) > 0 OR repeats_row IS NOT NULL")


def _row_key(schema: RecordSchema) -> Column:
    return composite_key(
        [F.col("raw")[name] for name in schema.identity] or [F.lit("")]
    )


def _convert_cell(prop: Property, text: Column, is_numeric: Column) -> Column:
    if prop.spark_type == "date":
        from_number = serial_to_date(text)
    elif prop.spark_type == "timestamp_ntz":
        from_number = serial_to_time(text)
    elif prop.json_type == "number":
        from_number = text.try_cast(prop.spark_type)
    else:
        return convert(text, prop)
    return F.when(is_numeric, from_number).otherwise(convert(text, prop))


def _is_invalid_cell(prop: Property) -> Column:
    is_invalid = is_invalid_value(
        F.col("values")[prop.column], prop
    ) | _violates_constraints(prop)
    return (
        is_invalid
        if prop.required
        else is_invalid & F.col("raw")[prop.name].isNotNull()
    )


def _violates_constraints(prop: Property) -> Column:
    """Return whether a cell violates a pattern, length, range or schema composition constraint.

    The cell is validated as a JSON number, boolean or string, according to its declared type.
    """
    constraints = {
        key: rule
        for key, rule in prop.definition.items()
        if key not in _CHECKED_BY_CONVERSION
    }
    if all(key.startswith("x-") for key in constraints):
        return F.lit(False)
    text = (
        F.col("values")[prop.column].cast("string")
        if prop.json_type == "boolean"
        else F.col("raw")[prop.name]
    )
    if prop.spark_type == "date":
        formatted_date = F.date_format(
            F.col("values")[prop.column], prop.get("x-date-pattern", ISO_DATE)
        )
        text = F.when(F.col("numeric")[prop.name], formatted_date).otherwise(text)
    is_literal = prop.json_type in ("integer", "number", "boolean")
    return (
        F.size(
            violations(
                F.concat(F.lit("#"), text) if is_literal else J.string_node(text),
                constraints,
            )
        )
        > 0
    )
