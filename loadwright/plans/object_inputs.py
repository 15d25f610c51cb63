"""Inputs for object import steps: the messages and workbooks received by their flow's endpoints."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from loadwright.functions import json_nodes as J
from loadwright.functions.convert import INTEGER_PATTERN, NUMBER_PATTERN
from loadwright.functions.text import is_full_match
from loadwright.operators.joins import keep_listed
from loadwright.schema import MessageSchema, RecordSchema
from loadwright.sources.messages import read_records
from loadwright.sources.tables import repartition_if_small
from loadwright.sources.workbooks import read_workbooks, select_sheet_rows


@dataclass(frozen=True)
class LandedInputs:
    """Landed ``messages`` and ``uploads``, their schemas, and the ``endpoints`` that route them to flows."""

    endpoints: DataFrame
    messages: DataFrame
    envelope: MessageSchema
    uploads: DataFrame
    sheet: RecordSchema

    def rows_for(
        self, steps: DataFrame, json_properties: set[str], object_schema: StructType
    ) -> DataFrame:
        """Return the input rows of the import ``steps``, with ``step_id`` and the object columns.

        Each step must have a ``properties`` map. A message or file is parsed once, however many steps read it.
        """
        records_df = self._records(
            self._readers(steps, "json_import", "service_id"), json_properties
        )
        input_df = records_df.unionByName(
            self._sheet_rows(self._readers(steps, "sheet_import", "endpoint_id"))
        )
        return input_df.select("step_id", *build_object_columns(object_schema))

    def _readers(self, steps: DataFrame, kind: str, join_key: str) -> DataFrame:
        flow_endpoints = self.endpoints.select("flow_id", join_key).distinct()
        return (
            steps.where(F.col("step_kind") == kind)
            .join(flow_endpoints, "flow_id")
            .select("step_id", "properties", join_key)
        )

    def _records(self, import_steps: DataFrame, properties: set[str]) -> DataFrame:
        messages_df = keep_listed(
            repartition_if_small(self.messages), import_steps, ["service_id"]
        )
        records_df = extract_message_cells(
            messages_df, self.envelope, properties, ["service_id"]
        ).where("row_no IS NOT NULL")
        return (
            records_df.select("service_id", "cells")
            .join(import_steps, "service_id")
            .drop("service_id")
        )

    def _sheet_rows(self, import_steps: DataFrame) -> DataFrame:
        workbooks_df = read_workbooks(
            keep_listed(
                repartition_if_small(self.uploads), import_steps, ["endpoint_id"]
            ),
            self.sheet,
            ["endpoint_id"],
        )
        valid_df = select_sheet_rows(workbooks_df, ["endpoint_id", "numeric"]).where(
            F.size("faults") == 0
        )
        header_properties = [
            prop for prop in self.sheet.bound_properties if prop.header
        ]
        cells = _build_cell_map(
            {
                prop.header: (F.col("raw")[prop.name], F.col("numeric")[prop.name])
                for prop in header_properties
            }
        )
        return (
            valid_df.select("endpoint_id", cells)
            .join(import_steps, "endpoint_id")
            .drop("endpoint_id")
        )


def extract_message_cells(
    messages_df: DataFrame,
    envelope: MessageSchema,
    properties: set[str],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return one row per record, with the string values of ``properties`` in ``cells``.

    A message without records still produces one row. A schema cannot declare two names that differ only in case, so
    additional case variants are extracted individually.
    """
    names = sorted(properties) or ["none"]
    declared_names = {name.lower(): name for name in names}.values()
    record_schema = RecordSchema(
        {"x-object-alias": "objects", "properties": dict.fromkeys(declared_names, {})}
    )
    records_df = read_records(
        messages_df, envelope.with_record(record_schema), keep_columns, outer=True
    )
    raw_values = {
        name: (
            F.col("raw")[name]
            if name in declared_names
            else J.text_at(F.col("record"), name)
        )
        for name in names
    }
    cells = _build_cell_map(
        {name: (text, F.lit(False)) for name, text in raw_values.items()}
    )
    return records_df.select(*keep_columns, "row_no", "problem", cells)


def build_object_columns(object_schema: StructType) -> list[Column]:
    """Build each object column from the entry in ``cells`` that the row's ``properties`` map it to."""
    return [_cast_cell(field).alias(field.name) for field in object_schema]


def _build_cell_map(cells_by_name: dict[str, tuple[Column, Column]]) -> Column:
    cells = [
        F.struct(text.alias("text"), is_numeric.alias("is_numeric"))
        for text, is_numeric in cells_by_name.values()
    ]
    return F.map_from_arrays(F.lit(list(cells_by_name)), F.array(*cells)).alias("cells")


def _cast_cell(field: StructField) -> Column:
    cell = F.col("cells")[F.col("properties")[field.name]]
    value = cell["text"].try_cast(field.dataType)
    if not isinstance(field.dataType, NumericType):
        return value
    pattern = (
        INTEGER_PATTERN if isinstance(field.dataType, IntegralType) else NUMBER_PATTERN
    )
    return F.when(cell["is_numeric"] | is_full_match(cell["text"], pattern), value)
