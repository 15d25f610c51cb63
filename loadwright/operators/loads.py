"""Ways to load source rows into a target. Each returns the target's next state; nothing is written here.

The source's columns are the mapped ones: they overwrite, nulls too, and the target's other columns survive. Keys
take the target's types and compare as in SQL, where null matches nothing, unless ``nulls_match``. ``order_by`` gives
the order in which source rows arrive and must tell any two apart. The result's ``_action`` says what became of a row.

An upsert reduces the source to one row per key before it meets the target, so a frequent key costs no more.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import (
    Expression,
    any_of,
    expression,
    is_true,
    quoted,
)
from loadwright.operators.joins import join_lookup, drop_listed, flag_key_exists
from loadwright.operators.ordering import first_per_key, last_per_key

ACTION = "_action"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# With these options, the JSON of two rows is equal only if the rows are.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_ALONE, _MATCH = "_alone", "_match"


def conform_to_schema(
    rows: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Expression] | None = None,
) -> DataFrame:
    """``rows`` with exactly the columns and types of a target; those they lack get their default, or null."""
    _require_columns(schema.names, rows.columns, "The target has no columns")
    rows = rows.withColumns(
        {
            name: expression(value)
            for name, value in (defaults or {}).items()
            if name not in rows.columns
        }
    )
    present = dict(rows.dtypes)
    columns = []
    for field in schema:
        if present.get(field.name) == field.dataType.simpleString():
            columns.append(quoted(field.name))
        else:
            value = F.col(quoted(field.name)) if field.name in present else F.lit(None)
            columns.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*columns)


def cast_keys_to_target(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The source with its keys as the target would store them. A join alone would compare them in other types."""
    _require_key_columns(source, keys)
    _require_columns(target.columns, keys, "The target has no columns")
    differing = [
        name
        for name in keys
        if source.schema[name].dataType != target.schema[name].dataType
    ]
    typed = {name: F.col(name).cast(target.schema[name].dataType) for name in differing}
    return source.withColumns(typed) if typed else source


def append(target: DataFrame, source: DataFrame) -> DataFrame:
    """Add every source row."""
    return _with_action(target, KEPT).unionByName(_prepare_inserts(source, target))


def classify_upserts(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = True,
) -> DataFrame:
    """The source rows with the ``_action`` that loading each of them on its own would take."""
    _require_key_columns(source, keys)
    typed = {name: F.col(name).cast(target.schema[name].dataType) for name in keys}
    flagged = flag_key_exists(source, target, typed, ACTION, nulls_match=nulls_match)
    return flagged.withColumn(
        ACTION, F.when(F.col(ACTION), UPDATED).otherwise(INSERTED)
    )


def find_changed_keys(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    ignored: Sequence[str] = (),
) -> DataFrame:
    """The keys whose rows are not the same in both states, as bags and apart from the ``ignored`` columns.

    Null equals null. Only the columns of ``before`` count, and a frequent key is spread by its other values.
    """
    compared = [
        quoted(name) for name in before.columns if name in keys or name not in ignored
    ]
    signed = before.select(*compared, F.lit(-1).alias("_sign")).union(
        after.select(*compared, F.lit(1))
    )
    balances = signed.groupBy(*compared).agg(F.sum("_sign").alias("_balance"))
    return balances.where("_balance <> 0").select(*keys).distinct()


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    nulls_match: bool = False,
    insert_only: Sequence[str] = (),
    only_newer: bool = False,
    small_source: bool = False,
) -> DataFrame:
    """Update the target rows that have a source row's key and insert the rest; the last source row per key wins.

    ``insert_only`` columns are set on new rows and never updated. With ``only_newer`` the target stores the
    ``order_by`` columns too and refuses older rows, so the order in which batches are applied does not matter.

    A full outer join reads and shuffles each side once. It cannot broadcast, so for a ``small_source`` updates and
    inserts are separate joins, of which the one can leave the target unshuffled and the other reads only its keys.
    """
    _require_key_columns(source, keys)
    mapped = _get_mapped_columns(source, target, order_by).columns
    changes = source.select(
        _build_join_key(keys, target, nulls_match, order_by),
        F.struct(*mapped).alias("_change"),
        *order_by,
    )
    # If the keys alone tell any two rows apart, there is nothing to choose.
    if not set(order_by) <= set(keys):
        changes = last_per_key(changes, [_MATCH], order_by, [_MATCH, "_change"])
    paired = _join_changes(
        target, changes.select(_MATCH, "_change"), keys, nulls_match, small_source
    )

    is_new = F.col("_exists").isNull()
    applies = F.col("_change").isNotNull()
    if only_newer:
        applies &= F.struct(*(f"_change.{name}" for name in order_by)) >= F.struct(
            *order_by
        )
    values = {name: F.col(f"_change.{name}") for name in mapped}
    values.update(
        {
            name: F.when(is_new, values[name]).otherwise(F.col(name))
            for name in insert_only
        }
    )
    action = F.when(is_new, INSERTED).otherwise(UPDATED)
    return _apply_assignments(paired, target.schema, values, applies, action).select(
        *target.columns, ACTION
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    two_joins: bool = False,
) -> DataFrame:
    """SQL ``MERGE``: update matches and insert the rest. Two source rows matching one target row fail the job.

    One join reads and shuffles each side once. ``two_joins`` read them twice, but can broadcast a small source and
    split a key that very many new rows share.
    """
    source = cast_keys_to_target(source, target, keys)
    if two_joins:
        return update_from(target, source, keys).unionByName(
            _prepare_inserts(drop_listed(source, target, keys), target)
        )
    _require_columns(target.columns, source.columns, "The target has no columns")
    changes = source.select(
        _build_join_key(keys, target, False, source.columns),
        F.struct("*").alias("_change"),
    )
    numbered = changes.withColumn(
        "_copy", F.row_number().over(Window.partitionBy(_MATCH).orderBy(_MATCH))
    )
    is_new = F.col("_exists").isNull()
    applies = F.when(
        ~is_new & (F.col("_copy") > 1), _raise_ambiguous_match(keys)
    ).otherwise(F.col("_change").isNotNull())
    values = {name: F.col("_change")[name] for name in source.columns}
    action = F.when(is_new, INSERTED).otherwise(UPDATED)
    paired = _join_changes(target, numbered, keys)
    return _apply_assignments(paired, target.schema, values, applies, action).select(
        *target.columns, ACTION
    )


def delete(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the target rows that have a source row's key."""
    return _with_action(
        drop_listed(target, cast_keys_to_target(source, target, keys), keys), KEPT
    )


def update_from(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update the target rows that have a change and insert nothing. Two changes for one row fail the job."""
    changes = cast_keys_to_target(changes, target, keys)
    _require_columns(target.columns, changes.columns, "The target has no columns")
    changed = [name for name in changes.columns if name not in keys]
    per_key = changes.groupBy(*keys).agg(
        F.count("*").alias("_rows"), *(F.first(name).alias(name) for name in changed)
    )
    applies = F.when(
        F.col("_change._rows") > 1, _raise_ambiguous_match(keys)
    ).otherwise(F.col("_change").isNotNull())
    matched = join_lookup(
        target, per_key.select(*keys, F.struct("*").alias("_change")), keys
    )
    values = {name: F.col(f"_change.{name}") for name in changed}
    return _apply_assignments(matched, target.schema, values, applies).drop("_change")


def update_where(
    target: DataFrame, where: Expression, assignments: Mapping[str, Expression]
) -> DataFrame:
    """Assign to the rows that meet ``where``. The filter and all assignments see the row as it was."""
    _require_columns(target.columns, assignments, "The target has no columns")
    values = {name: expression(value) for name, value in assignments.items()}
    return _apply_assignments(target, target.schema, values, is_true(where))


def replace(
    target: DataFrame,
    source: DataFrame,
    unique_keys: Sequence[Sequence[str]],
    order_by: Sequence[str],
    defaults: Mapping[str, Expression] | None = None,
    store_all: Callable[[list[DataFrame]], list[DataFrame]] = list,
) -> DataFrame:
    """Insert each source row after deleting all rows that share one of the unique keys with it.

    A target row survives if no source row shares a key with it, and a source row if no later one does. Unmapped
    columns of new rows get their ``defaults``.

    Both follow from the last source row per value of each unique key. If ``store_all`` stores those, the source is
    scanned just once for each key.
    """
    source = cast_keys_to_target(
        source,
        target,
        list(dict.fromkeys(name for keys in unique_keys for name in keys)),
    )
    needed = [
        source,
        *(
            source.select(*dict.fromkeys([*keys, *order_by]))
            for keys in unique_keys[1:]
        ),
    ]
    winners = store_all(
        [
            _deduplicate_by_key(*own, order_by, last_per_key)
            for own in zip(needed, unique_keys, strict=True)
        ]
    )
    kept, survivors = target, winners[0]
    for also_last in winners[1:]:
        survivors = join_lookup(
            survivors,
            also_last.select(*order_by),
            order_by,
            "left_semi",
            nulls_match=True,
        )
    for last, keys in zip(winners, unique_keys, strict=True):
        kept = join_lookup(kept, last.select(*keys), keys, "left_anti")
    return _with_action(kept, KEPT).unionByName(
        _prepare_inserts(
            _get_mapped_columns(survivors, target, order_by), target, defaults
        )
    )


def find_rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """The first source row of each key that the target lacks: all that an insert which ignores collisions adds."""
    source = cast_keys_to_target(source, target, keys)
    return drop_listed(
        _get_mapped_columns(
            _deduplicate_by_key(source, keys, order_by, first_per_key), target, order_by
        ),
        target,
        keys,
    )


def _deduplicate_by_key(
    source: DataFrame, keys: Sequence[str], order_by: Sequence[str], pick: Callable
) -> DataFrame:
    _require_key_columns(source, keys)
    rows = source.withColumn(
        _ALONE,
        _null_key_discriminator(
            keys, F.to_json(F.struct(*order_by), LOSSLESS_JSON_OPTIONS)
        ),
    )
    # If the keys alone tell any two rows apart, there is nothing to choose.
    return rows if set(order_by) <= set(keys) else pick(rows, [*keys, _ALONE], order_by)


def _null_key_discriminator(keys: Sequence[str], identity: Column) -> Column:
    """A row with a null in its key collides with nothing. This further key puts each in a group of its own."""
    return F.when(any_of(F.col(name).isNull() for name in keys), identity).otherwise("")


def _get_mapped_columns(
    source: DataFrame, target: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    mapped = source.drop(
        _ALONE, *(name for name in order_by if name not in target.columns)
    )
    _require_columns(target.columns, mapped.columns, "The target has no columns")
    return mapped


def _build_join_key(
    keys: Sequence[str],
    target: DataFrame,
    nulls_match: bool,
    identity: Sequence[str],
    side: str = "source",
) -> Column:
    """The keys as one text that is never null, so that grouping and joining on it can share a shuffle.

    Where null matches nothing, a row with a null key gets a text of its own from its ``identity``.
    """
    typed = [
        F.col(name).cast(target.schema[name].dataType).alias(str(at))
        for at, name in enumerate(keys)
    ]
    text = F.to_json(F.struct(*typed), LOSSLESS_JSON_OPTIONS)
    own = F.concat(F.lit(side), F.to_json(F.struct(*identity), LOSSLESS_JSON_OPTIONS))
    return (
        text if nulls_match else F.concat(text, _null_key_discriminator(keys, own))
    ).alias(_MATCH)


def _join_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = False,
    two_joins: bool = False,
) -> DataFrame:
    match = _build_join_key(keys, target, nulls_match, target.columns, "target")
    existing = target.select("*", match, F.lit(True).alias("_exists"))
    if not two_joins:
        return existing.join(changes, _MATCH, "full")
    new = drop_listed(
        changes,
        target.select(_build_join_key(keys, target, nulls_match, keys, "target")),
        [_MATCH],
        nulls_match=True,
    )
    return join_lookup(existing, changes, [_MATCH], nulls_match=True).unionByName(
        new, allowMissingColumns=True
    )


def _raise_ambiguous_match(keys: Sequence[str]) -> Column:
    return F.raise_error(
        F.concat(
            F.lit("Several source rows match the target row "),
            F.to_json(F.struct(*keys)),
        )
    )


def _apply_assignments(
    rows: DataFrame,
    schema: StructType,
    values: Mapping[str, Column],
    applies: Column,
    action: Column | str = UPDATED,
) -> DataFrame:
    typed = {name: value.cast(schema[name].dataType) for name, value in values.items()}
    assigned = {
        name: F.when(applies, value).otherwise(F.col(name))
        for name, value in typed.items()
    }
    return rows.withColumns(
        {**assigned, ACTION: F.when(applies, action).otherwise(KEPT)}
    )


def _prepare_inserts(
    rows: DataFrame, target: DataFrame, defaults: Mapping[str, Expression] | None = None
) -> DataFrame:
    return _with_action(conform_to_schema(rows, target.schema, defaults), INSERTED)


def _with_action(rows: DataFrame, action: str) -> DataFrame:
    return rows.withColumn(ACTION, F.lit(action))


def _require_key_columns(source: DataFrame, keys: Sequence[str]) -> None:
    if not keys:
        raise ConfigurationError("A load needs at least one column to match on")
    _require_columns(source.columns, keys, "The mapping lacks the match columns")


def _require_columns(
    available: Sequence[str], needed: Sequence[str], complaint: str
) -> None:
    missing = [name for name in needed if name not in available]
    if missing:
        raise ConfigurationError(f"{complaint} {missing}")
