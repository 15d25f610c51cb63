"""Generate schema properties from master data or attribute groups, and unpivot columns into rows."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import quoted
from loadwright.schema import Property, RecordSchema

_TEMPLATE_KEYWORDS = ("x-properties-from-data", "x-attribute-group-alias")


def expand_templates(
    schema: RecordSchema,
    tables: Callable[[str], DataFrame],
    attributes: RecordSchema | None = None,
) -> RecordSchema:
    """Expand each template property in a schema into concrete properties.

    ``x-properties-from-data`` generates one property per distinct value in ``column`` of the table ``object_alias``,
    optionally filtered by ``where``. ``x-attribute-group-alias`` generates one per writable member of that group
    in ``attributes``. Each property inherits the template's other keywords, with ``{name}`` replaced by its name,
    and maps to the column with its lowercased name unless those keywords override the mapping.
    """
    properties = {}
    required = list(schema.definition.get("required", ()))
    for prop in schema.properties:
        if prop.get("x-properties-from-data"):
            generated = [
                Property(name, {})
                for name in _get_distinct_property_names(
                    prop.get("x-properties-from-data"), tables
                )
            ]
        elif prop.get("x-attribute-group-alias"):
            if attributes is None:
                raise ConfigurationError(
                    f"Property '{prop.name}' names an attribute group, but no attributes were given"
                )
            generated = attributes.attribute_group(prop.get("x-attribute-group-alias"))
        else:
            properties[prop.name] = prop.definition
            continue
        for member in generated:
            properties[member.name] = {
                **_inherit_template_keywords(prop, member.name),
                **member.definition,
            }
        required += [member.name for member in generated if member.required]
    return RecordSchema(
        {**schema.definition, "properties": properties, "required": required}
    )


def unpivot_columns(
    df: DataFrame,
    values: Mapping[str, Column],
    name_col: str,
    value_col: str,
    value_type: str,
) -> DataFrame:
    """Repeat each row once per entry in ``values`` (which may be empty), adding ``name_col`` and ``value_col``."""
    pairs = F.array(
        *(
            F.struct(F.lit(label).alias(name_col), column.alias(value_col))
            for label, column in values.items()
        )
    )
    return df.select(
        "*",
        F.inline(
            pairs.cast(
                f"array<struct<{quoted(name_col)}: string, {quoted(value_col)}: {value_type}>>"
            )
        ),
    )


def _get_distinct_property_names(
    source: Mapping[str, str], tables: Callable[[str], DataFrame]
) -> list[str]:
    master_data = (
        tables(source["object_alias"])
        .where(source.get("where", "true"))
        .dropna(subset=[source["column"]])
    )
    ranked = master_data.groupBy(source["column"]).agg(
        F.min(source.get("order_by", source["column"])).alias("_rank")
    )
    return [row[0] for row in ranked.orderBy("_rank", source["column"]).collect()]


def _inherit_template_keywords(template: Property, name: str) -> dict[str, Any]:
    keywords = {
        keyword: value.replace("{name}", name) if isinstance(value, str) else value
        for keyword, value in template.definition.items()
        if keyword not in _TEMPLATE_KEYWORDS
    }
    return {"x-attribute-alias": name.lower(), **keywords}
