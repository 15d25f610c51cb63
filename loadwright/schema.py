"""Declared record schemas: JSON Schema objects whose ``x-`` annotations bind properties to table columns.

Imports, exports and validation all take their columns, types, lookups and keys from these schemas; nothing is
inferred from data. The README lists the annotations.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any

from loadwright.errors import ConfigurationError

# Spark types by JSON Schema format, with the JSON Schema type as the fallback when no format applies.
FORMAT_TYPES = {
    "date": "date",
    "date-time": "timestamp_ntz",
    "datetime": "timestamp_ntz",
    "byte": "binary",
    "binary": "binary",
    "int32": "int",
}
PRIMITIVE_TYPES = {
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
    "date": "date",
}
# The annotation for a calculated property, followed by its legacy aliases.
CALCULATION_KEYWORDS = (
    "x-calculation",
    "x-attribute-calculation",
    "x-attribute-dataaddress",
)


@dataclass(frozen=True)
class Property:
    """A single record property and its annotations."""

    name: str
    definition: Mapping[str, Any]
    required: bool = False

    def get(self, keyword: str, default: Any = None) -> Any:
        return self.definition.get(keyword, default)

    @property
    def json_type(self) -> str:
        """The declared JSON type, or the first non-``null`` type if a list is declared."""
        type_spec = self.get("type", "string")
        return (
            type_spec
            if isinstance(type_spec, str)
            else next(name for name in type_spec if name != "null")
        )

    @property
    def spark_type(self) -> str:
        """The Spark type of the column. Arrays and objects are stored as strings."""
        default = FORMAT_TYPES.get(self.get("format")) or PRIMITIVE_TYPES.get(
            self.json_type, "string"
        )
        return self.get("x-column-type", default)

    @property
    def exported_type(self) -> str:
        """The Spark type used to read the property from an export."""
        if self.json_type == "array":
            return f"array<{Property(self.name, self.get('items', {})).exported_type}>"
        if self.get("properties"):
            return f"struct<{RecordSchema(self.definition).exported_columns}>"
        return "string" if self.get("x-date-pattern") else self.spark_type

    @property
    def column(self) -> str | None:
        """The column that the property is bound to, falling back to its lookup's target column."""
        alias = self.get("x-attribute-alias") or self.get("x-lookup", {}).get("to")
        return None if not alias or alias.startswith("=") else alias

    @property
    def header(self) -> str | None:
        return self.get("x-excel-column")

    @property
    def calculation(self) -> str | None:
        """The Spark SQL expression that computes the property, if any. An optional leading ``=`` is stripped."""
        formulas = [self.get(keyword) for keyword in CALCULATION_KEYWORDS]
        formulas.append(self.get("x-custom-attribute", {}).get("data_address"))
        if not self.column:
            formulas.append(self.get("x-attribute-alias"))
        return next(
            (formula.removeprefix("=") for formula in formulas if formula), None
        )

    @property
    def parameter(self) -> str | None:
        """The parameter that fills the property: ``x-placeholder`` is its name, bare or as ``[#~parameter:name#]``."""
        return (
            self.get("x-placeholder", "")
            .removeprefix("[#~parameter:")
            .removesuffix("#]")
            or None
        )

    @property
    def fault_name(self) -> str:
        """The name used for the property in rejection reasons, such as ``date`` in ``bad_date``."""
        return self.get("x-fault-name", self.name.lower())

    @property
    def child_schema(self) -> "RecordSchema | None":
        """The schema of nested records that are stored in a child table, if any."""
        items = self.get("items", {})
        return RecordSchema(items) if "x-object-alias" in items else None


@dataclass(frozen=True)
class RecordSchema:
    """An object schema that describes the rows of one table."""

    definition: Mapping[str, Any]

    def __post_init__(self):
        names = [prop.name for prop in self.properties]
        if not names:
            raise ConfigurationError("A record schema needs at least one property")
        if len({name.lower() for name in names}) < len(names):
            raise ConfigurationError(
                f"Declared properties must differ in more than case: {names}"
            )
        unknown_keys = set(self.identity) - set(names)
        if unknown_keys:
            raise ConfigurationError(
                f"x-object-uid names undeclared properties: {sorted(unknown_keys)}"
            )

    @cached_property
    def properties(self) -> list[Property]:
        required = self.definition.get("required", ())
        definitions = self.definition.get("properties", {})
        return [
            Property(name, definition, name in required)
            for name, definition in definitions.items()
        ]

    @property
    def bound_properties(self) -> list[Property]:
        """The properties that are loaded into a column."""
        return [
            prop for prop in self.properties if prop.column and not prop.get("readOnly")
        ]

    @property
    def columns(self) -> list[str]:
        """All columns that an import populates, including lookup target columns."""
        lookup_columns = [
            prop.get("x-lookup", {}).get("to") for prop in self.bound_properties
        ]
        return list(
            dict.fromkeys(
                [prop.column for prop in self.bound_properties]
                + list(filter(None, lookup_columns))
            )
        )

    @property
    def exported_columns(self) -> str:
        """The Spark DDL schema used to read exported records."""
        return ", ".join(
            f"`{prop.name}` {prop.exported_type}" for prop in self.properties
        )

    @property
    def table(self) -> str | None:
        return self.definition.get("x-object-alias")

    @property
    def sheet(self) -> str | None:
        return self.definition.get("x-excel-sheet")

    @property
    def identity(self) -> list[str]:
        """The properties that form a record's unique key within one message or file."""
        unique_key = self.definition.get("x-object-uid", [])
        return [unique_key] if isinstance(unique_key, str) else list(unique_key)

    @property
    def match_columns(self) -> list[str]:
        """The key columns that an import upserts on. If there are none, the import appends."""
        return list(self.definition.get("x-update-if-matching-attributes", []))

    def attribute_group(self, group: str) -> list[Property]:
        """The writable properties that list ``group`` under ``x-attribute-groups``."""
        members = [
            prop
            for prop in self.properties
            if group in prop.get("x-attribute-groups", ())
        ]
        if not members:
            raise ConfigurationError(f"There is no attribute group '{group}'")
        return [prop for prop in members if not prop.get("readOnly")]

    def __getitem__(self, name: str) -> Property:
        return {prop.name: prop for prop in self.properties}[name]


@dataclass(frozen=True)
class MessageSchema:
    """The schema of a whole JSON document: an envelope around an array of records."""

    definition: Mapping[str, Any]

    @property
    def path(self) -> tuple[str, ...]:
        """The key path from the document root to the record array."""
        return self._record_array[0]

    @property
    def record(self) -> RecordSchema:
        return self._record_array[1]

    def with_record(self, record_schema: RecordSchema) -> "MessageSchema":
        """Return a copy with the same envelope and the given record schema."""

        def replace_items(
            definition: Mapping[str, Any], path: tuple[str, ...]
        ) -> dict[str, Any]:
            if not path:
                return {**definition, "items": record_schema.definition}
            properties = definition["properties"]
            return {
                **definition,
                "properties": {
                    **properties,
                    path[0]: replace_items(properties[path[0]], path[1:]),
                },
            }

        return MessageSchema(replace_items(self.definition, self.path))

    @cached_property
    def _record_array(self) -> tuple[tuple[str, ...], RecordSchema]:
        queue = [((), self.definition)]
        while queue:
            path, definition = queue.pop(0)
            if is_record_array(definition):
                return path, RecordSchema(
                    {
                        "x-object-alias": definition.get("x-object-alias"),
                        **definition["items"],
                    }
                )
            queue += [
                ((*path, name), child)
                for name, child in definition.get("properties", {}).items()
            ]
        raise ConfigurationError(
            "No array in the message schema is marked with x-object-alias"
        )


def is_record_array(definition: Mapping[str, Any]) -> bool:
    """Return whether a schema describes an array whose elements are the rows of a table."""
    items = definition.get("items")
    return items is not None and (
        "x-object-alias" in definition or "x-object-alias" in items
    )


class ApiDocument:
    """The named schemas under ``components.schemas`` of an OpenAPI document, and the parameters of its paths."""

    def __init__(self, document: Mapping[str, Any]):
        self._schemas = document.get("components", {}).get("schemas", {})
        self._paths = document.get("paths", {})

    @classmethod
    def load(cls, path: str | Path) -> "ApiDocument":
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def definition(self, name: str) -> dict[str, Any]:
        """Return the schema called ``name``, or else the first one bound to table ``name``, with ``$ref`` resolved."""
        table_matches = (
            key
            for key, schema in self._schemas.items()
            if schema.get("x-object-alias") == name
        )
        return self.expand(
            {"$ref": name if name in self._schemas else next(table_matches, name)}
        )

    def expand(self, definition: Mapping[str, Any]) -> dict[str, Any]:
        """Resolve every ``$ref`` in a schema. Sibling keywords override those of the referenced schema."""
        return self._expand(definition, ())

    def parameters(self, path: str, method: str) -> list[dict[str, Any]]:
        """Return an operation's parameters, including the path-level parameters shared by all methods."""
        path_item = self._paths.get(path, {})
        if method not in path_item:
            raise ConfigurationError(
                f"The API document has no operation '{method} {path}'"
            )
        parameters = self._expand(
            [
                *path_item.get("parameters", ()),
                *path_item[method].get("parameters", ()),
            ],
            (),
        )
        return list(
            {
                (parameter["in"], parameter["name"]): parameter
                for parameter in parameters
            }.values()
        )

    def record(self, name: str) -> RecordSchema:
        return RecordSchema(self.definition(name))

    def message(self, name: str) -> MessageSchema:
        return MessageSchema(self.definition(name))

    def _expand(self, value: Any, ref_stack: tuple[str, ...]) -> Any:
        if isinstance(value, list):
            return [self._expand(child, ref_stack) for child in value]
        if not isinstance(value, Mapping):
            return value
        local_keywords = {
            key: self._expand(child, ref_stack)
            for key, child in value.items()
            if key != "$ref"
        }
        if "$ref" not in value:
            return local_keywords
        name = value["$ref"].rpartition("/")[2]
        if name not in self._schemas:
            raise ConfigurationError(f"The API document has no schema '{name}'")
        if name in ref_stack:
            raise ConfigurationError(f"Schema '{name}' contains itself")
        return {
            **self._expand(self._schemas[name], (*ref_stack, name)),
            **local_keywords,
        }
