"""Step for exporting a table as JSON using a declared schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.operators.exports import export_pages, with_record
from loadwright.operators.joins import Relation
from loadwright.operators.ordering import Order, paginate
from loadwright.operators.reshape import expand_templates
from loadwright.plans.flow import RunContext, StepResult
from loadwright.plans.table_steps import SourceStep
from loadwright.schema import MessageSchema, RecordSchema
from loadwright.sources.files import write_files


@dataclass(frozen=True, kw_only=True)
class JsonExport(SourceStep):
    """Write JSON Lines to a new ``folder``: records for a record schema, pages of ``page_size`` for a message schema.

    The folder defaults to a run-specific directory under ``target``. The ``limit`` and ``offset`` parameters apply to
    the rows sorted by ``order_by``, which defaults to the schema's key; empty parameters are ignored. Each page's
    envelope records its position in the full result set.

    ``relations`` defines the joins used to resolve the schema's paths. Each has a ``table``, ``local`` and ``remote``
    join keys, and optional nested ``relations``. Template properties are expanded as in an import.
    """

    schema: RecordSchema | MessageSchema
    target: str = "exports"
    folder: str | None = None
    order_by: Order = ()
    page_size: int = 500
    relations: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    attributes: RecordSchema | None = None

    def run(self, run: RunContext) -> StepResult:
        df, watermark = self.read(run)
        limit, offset = run.page
        is_paginated = isinstance(self.schema, MessageSchema)
        schema = expand_templates(
            self.schema.record if is_paginated else self.schema,
            run.warehouse.read,
            self.attributes,
        )
        order_by = (
            self.order_by
            or schema.match_columns
            or [schema[name].column for name in schema.identity]
        )
        if (is_paginated or limit or offset) and not order_by:
            raise ConfigurationError(
                "An export in pages needs order_by, or a schema with a key"
            )
        if limit or offset:
            df = paginate(df, order_by, limit, offset)

        folder = self.folder or run.warehouse.new_folder(self.target)
        records = with_record(df, schema, _build_relations(self.relations, run))
        if is_paginated:
            page_size = min(self.page_size, limit or self.page_size)
            row_count = _write_pages(
                export_pages(
                    records, self.schema, order_by, page_size, run.params, offset
                ),
                folder,
            )
        else:
            row_count = _write_records(
                paginate(records, order_by) if order_by else records, folder
            )
        run.note(f"Exported {row_count} rows to {folder}")
        return StepResult(row_count, {"reads": row_count}, watermark)


def _build_relations(
    relation_configs: Mapping[str, Mapping[str, Any]], run: RunContext
) -> dict[str, Relation]:
    return {
        name: Relation(
            run.read(config["table"]),
            config["local"],
            config["remote"],
            _build_relations(config.get("relations", {}), run),
        )
        for name, config in relation_configs.items()
    }


def _write_pages(pages: DataFrame, folder: str) -> int:
    observation = Observation()
    pages.observe(observation, F.sum(F.size("records")).alias("rows")).select(
        "document"
    ).write.text(folder)
    return observation.get["rows"] or 0


def _write_records(df: DataFrame, folder: str) -> int:
    observation = Observation()
    write_files(
        df.select("record.*").observe(observation, F.count("*").alias("rows")),
        folder,
        "json",
    )
    return observation.get["rows"]
