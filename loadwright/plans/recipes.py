"""Recipes: stored configurations for steps that operate on *objects*, tables that all share one schema.

Many steps share a recipe, so it is applied once to their combined input. The ``_step`` column holds each row's step ID.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright import storage
from loadwright.errors import ConfigurationError, summarize_error, validate_choice
from loadwright.functions.expressions import quoted, sql_arguments
from loadwright.operators.lookups import Lookup, look_up
from loadwright.operators.mapping import Params
from loadwright.sources.tables import Warehouse

STEP_COLUMN = "_step"

IMPORT_STEP_KINDS = ("json_import", "sheet_import")
APPEND_STEP_KINDS = (*IMPORT_STEP_KINDS, "transfer", "sql")
MERGE = "merge"
CHECK = "check"
EXPORT = "json_export"

NO_TARGET = "The step has no target object"
NO_RESULT = "The import has input but no result"

_PARAMETER_PATTERN = re.compile(r"\[#~parameter:(\w+)#\]")
_STRING_LITERAL_PATTERN = re.compile(
    r"""(\b[rR])?(['"])((?(1).*?|(?:\\.|\2\2|(?!\2).)*))\2""", re.DOTALL
)
_WINDOW_FUNCTION_PATTERN = re.compile(r"\bOVER\s*\(", re.IGNORECASE)
_LOOKUP_KEYS = {"from", "table", "match", "take", "to"}
_RECIPE_COLUMNS = """
    recipe string, fault string, writes boolean, replaces boolean, keys array<string>, outputs array<string>,
    properties map<string,string>
"""
# SQLSTATE prefixes for data exceptions, such as overflow, and for errors raised explicitly by an expression.
_DATA_ERROR_SQLSTATES = ("22", "P0001")


def _is_string_list(value: Any) -> bool:
    return isinstance(value, list) and all(isinstance(item, str) for item in value)


def _is_string_mapping(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and bool(value)
        and _is_string_list(list(value.values()))
    )


_CONFIG_VALIDATORS = {
    "properties": _is_string_mapping,
    "lookups": lambda value: isinstance(value, list)
    and all(_is_string_mapping(item) and set(item) == _LOOKUP_KEYS for item in value),
    "where": lambda value: isinstance(value, str),
    "group_by": _is_string_list,
    "columns": _is_string_mapping,
    "keys": _is_string_list,
    "replace": lambda value: isinstance(value, bool),
}


@dataclass(frozen=True)
class Recipe:
    """The transformations that a step of a given ``kind`` applies to its input, in field order.

    ``properties`` maps each column of an import to its source JSON property or sheet header. A lookup sets column
    ``to`` to the ``take`` value of the single row in ``table`` whose ``match`` equals the input row's ``from``.
    ``where`` and ``columns`` are SQL expressions in which ``[#~parameter:name#]`` is a bound parameter. A merge joins
    on ``keys``, and ``replace`` truncates the target before an append.
    """

    kind: str
    properties: Mapping[str, str] = field(default_factory=dict)
    lookups: Sequence[Mapping[str, str]] = ()
    where: str = "true"
    group_by: Sequence[str] | None = None
    columns: Mapping[str, str] | None = None
    keys: Sequence[str] = ()
    replace: bool = False

    @classmethod
    def parse(
        cls, kind: str, config: str | None, object_columns: Sequence[str]
    ) -> "Recipe":
        """Parse and validate the JSON object in ``config``, raising ``ConfigurationError`` if it is invalid."""
        validate_choice("step kind", kind, (*APPEND_STEP_KINDS, MERGE, CHECK, EXPORT))
        try:
            settings = json.loads(config or "null")
        except ValueError as error:
            raise ConfigurationError(
                f"The configuration is no JSON: {error}"
            ) from error
        if not isinstance(settings, dict):
            raise ConfigurationError("The step has no configuration")
        if invalid_keys := [
            key
            for key, value in settings.items()
            if key not in _CONFIG_VALIDATORS or not _CONFIG_VALIDATORS[key](value)
        ]:
            raise ConfigurationError(
                f"The configuration has unknown or malformed keys: {invalid_keys}"
            )
        recipe = cls(kind, **settings)
        output_columns = recipe.outputs(object_columns) if recipe.writes else []
        if unknown_columns := [
            name
            for name in (*recipe.properties, *output_columns)
            if name not in object_columns
        ]:
            raise ConfigurationError(f"Objects have no columns {unknown_columns}")
        if kind == MERGE and not (
            recipe.keys and set(recipe.keys) <= set(output_columns)
        ):
            raise ConfigurationError("A merge needs keys that are among its columns")
        if any(
            _WINDOW_FUNCTION_PATTERN.search(_STRING_LITERAL_PATTERN.sub("", sql))
            for sql in (recipe.columns or {}).values()
        ):
            raise ConfigurationError(
                "A formula sees one row or group, and cannot use a window"
            )
        return recipe

    @property
    def writes(self) -> bool:
        return self.kind not in (CHECK, EXPORT)

    def outputs(self, object_columns: Sequence[str]) -> list[str]:
        """Return the output column names."""
        lookup_columns = (
            [] if self.writes else [lookup["to"] for lookup in self.lookups]
        )
        return list(
            self.columns
            or self.group_by
            or dict.fromkeys([*object_columns, *lookup_columns])
        )

    def apply(
        self,
        df: DataFrame,
        objects: StructType,
        masters: Callable[[str], DataFrame],
        params: Params,
    ) -> DataFrame:
        """Apply the recipe to all steps in ``df``. Return the columns they write, or a JSON ``record`` for exports."""
        for lookup in self.lookups:
            lookup_df = masters(lookup["table"])
            join_keys = {lookup["from"]: lookup["match"]}
            df = look_up(
                df,
                Lookup(
                    lookup["to"], lookup_df, join_keys, lookup["take"], lookup["to"]
                ),
            )
        column_exprs = self.columns or {
            name: quoted(name) for name in self.outputs(objects.names)
        }
        select_exprs = [
            STEP_COLUMN,
            *(
                f"({_to_parameter_markers(expr)}) AS {quoted(name)}"
                for name, expr in column_exprs.items()
            ),
        ]
        group_by_clause = (
            ""
            if self.group_by is None
            else "GROUP BY " + ", ".join(map(quoted, [STEP_COLUMN, *self.group_by]))
        )
        clauses = [
            f"SELECT {', '.join(select_exprs)} FROM ",
            f" AS source WHERE ({_to_parameter_markers(self.where)}) {group_by_clause}",
        ]
        query = "{rows}".join(
            clause.replace("{", "{{").replace("}", "}}") for clause in clauses
        )
        result_df = df.sparkSession.sql(query, sql_arguments(params), rows=df)

        def cast_column(name: str) -> Column:
            column = F.col(quoted(name))
            return (
                column.cast(objects[name].dataType) if name in objects.names else column
            ).alias(name)

        if self.kind == EXPORT:
            record = F.to_json(
                F.struct(*map(cast_column, column_exprs)), {"ignoreNullFields": "false"}
            )
            return result_df.select(STEP_COLUMN, record.alias("record"))
        return result_df.select(
            STEP_COLUMN, *map(cast_column, column_exprs if self.writes else ())
        )


class RecipeRegistry:
    """Registry of the distinct recipes used by a set of steps. Lookups may use the tables named in ``masters``."""

    def __init__(
        self,
        warehouse: Warehouse,
        objects: StructType,
        masters: Sequence[str],
        params: Params,
        materialize: storage.Materializer,
    ):
        self._read = cache(warehouse.read)
        self._masters = masters
        self._params = params
        self._store = materialize
        self.objects, self.recipes = objects, {}
        self.no_rows = warehouse.spark.createDataFrame(
            [], f"{STEP_COLUMN} bigint, {objects.toDDL()}"
        ).limit(0)
        self.no_results = self.no_rows.withColumn("record", F.lit(""))

    @property
    def json_properties(self) -> set[str]:
        import_recipes = [
            recipe for recipe in self.recipes.values() if recipe.kind == "json_import"
        ]
        return {
            name for recipe in import_recipes for name in recipe.properties.values()
        }

    def compile(self, steps: DataFrame) -> DataFrame:
        """Validate and register each distinct recipe. Return a row per recipe with its write metadata or ``fault``."""
        metadata_rows = []
        for recipe_id, kind, config in (
            steps.select("recipe", "step_kind", "step_config").distinct().collect()
        ):
            try:
                recipe = Recipe.parse(kind, config, self.objects.names)
                self._apply(recipe, self.no_rows)
            except (ConfigurationError, AnalysisException) as error:
                metadata_rows.append(
                    {"recipe": recipe_id, "fault": summarize_error(error)}
                )
                continue
            self.recipes[recipe_id] = recipe
            metadata_rows.append(
                {
                    "recipe": recipe_id,
                    "writes": recipe.writes,
                    "replaces": recipe.replace and kind in APPEND_STEP_KINDS,
                    "keys": recipe.keys,
                    "outputs": recipe.outputs(self.objects.names),
                    "properties": recipe.properties,
                }
            )
        schema = StructType.fromDDL(_RECIPE_COLUMNS)
        return steps.sparkSession.createDataFrame(
            pa.Table.from_pylist(metadata_rows, to_arrow_schema(schema)), schema
        )

    def _apply(self, recipe: Recipe, df: DataFrame) -> DataFrame:
        def read_lookup_table(name: str) -> DataFrame:
            validate_choice("lookup table", name, self._masters)
            return self._read(name)

        return recipe.apply(df, self.objects, read_lookup_table, self._params)

    def evaluate(
        self, input_df: DataFrame, recipe_ids: Sequence[str]
    ) -> tuple[DataFrame, dict[int, str]]:
        """Return the results and any errors by step ID. On a data error, bisect the steps to isolate the failures."""
        result_dfs = [
            self._apply(
                self.recipes[recipe_id],
                input_df.where(F.col("recipe") == recipe_id).select(
                    self.no_rows.columns
                ),
            )
            for recipe_id in recipe_ids
        ]
        try:
            return (
                self._store(
                    union_all([self.no_results, *result_dfs]).hint("rebalance")
                ),
                {},
            )
        except PySparkException as error:
            if not (error.getSqlState() or "").startswith(_DATA_ERROR_SQLSTATES):
                raise
            min_step_id, max_step_id, used_recipe_ids = input_df.agg(
                F.min(STEP_COLUMN), F.max(STEP_COLUMN), F.collect_set("recipe")
            ).first()
            if len(used_recipe_ids) < len(recipe_ids):
                return self.evaluate(input_df, used_recipe_ids)
            if min_step_id == max_step_id:
                return self.no_results, {min_step_id: summarize_error(error)}
        is_lower_half = F.col(STEP_COLUMN) <= (min_step_id + max_step_id) // 2
        (lower_df, lower_errors), (upper_df, upper_errors) = (
            self.evaluate(input_df.where(predicate), recipe_ids)
            for predicate in (is_lower_half, ~is_lower_half)
        )
        return lower_df.unionByName(upper_df), lower_errors | upper_errors


def recipe_key() -> Column:
    """Return the hash of ``step_kind`` and ``step_config`` that identifies a recipe."""
    return F.md5(F.to_json(F.struct("step_kind", "step_config")))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _to_parameter_markers(sql: str) -> str:
    """Convert ``[#~parameter:name#]`` placeholders to named parameter markers.

    Spark does not bind parameters inside string literals, so a literal that contains more than a single placeholder is
    rewritten as a ``concat`` of its segments.
    """

    def rewrite_literal(match: re.Match) -> str:
        raw_prefix = match[1] or ""
        quote = match[2]
        segments = _PARAMETER_PATTERN.split(match[3])
        if len(segments) == 1:
            return match[0]
        if _PARAMETER_PATTERN.fullmatch(match[3]):
            return match[3]
        concat_args = (
            f"string(:{segment})" if i % 2 else f"{raw_prefix}{quote}{segment}{quote}"
            for i, segment in enumerate(segments)
        )
        return f"concat({', '.join(concat_args)})"

    return _PARAMETER_PATTERN.sub(
        r":\1", _STRING_LITERAL_PATTERN.sub(rewrite_literal, sql)
    )
