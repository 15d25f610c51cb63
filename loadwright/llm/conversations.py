"""Repair conversations with the minimum-cost edits that make their role sequence conform to a grammar.

The problem is modelled as a lattice: rows are steps, the last speaker is the state, and edits are arcs. See ``lattice``
for how the path is chosen. Short conversations need one shuffle. Arbitrarily long ones are sorted, checked for
duplicates and repaired across multiple tasks, with the same result.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright import storage
from loadwright.errors import ConfigurationError
from loadwright.llm import arrays
from loadwright.llm.corpus import validate_range, workspace
from loadwright.llm.lattice import (
    INFINITE_COST,
    Lattice,
    decode_long_paths,
    decode_short_paths,
)
from loadwright.operators.joins import (
    join_lookup,
    drop_listed,
    keep_listed,
    with_group_aggregates,
)
from loadwright.operators.ordering import collect_ordered, number_rows

DELETE, INSERT, KEEP, REROLE = "DIKR"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
MAX_ROWS_PER_BLOCK = 2**13

# End-of-conversation sentinel. It sorts before all edit codes, so an edit sequence sorts before its extensions.
_END_EDIT = "$"
_CONDITIONS = _SOUND, _CUT_OFF, _USELESS, _PAST_END = range(4)
_INPUT_COLUMNS = ("conv_id", "turn", "role", "text")
_ROW_KEY = ["conv_id", "position"]
_SORT_COLUMNS = ["has_turn", "turn", "speaker", "words"]
_COUNT_COLUMNS = ["gaps", *FAULTS, "illegal", "cost"]


class Grammar(NamedTuple):
    """Valid role sequences. ``follows`` maps a role's initial, or ``""`` for the start, to the allowed next initials.

    A conversation may end after any of ``endings``, which must include ``""``. Edits only assign ``assignable`` roles.
    """

    follows: Mapping[str, str]
    endings: Sequence[str]
    assignable: Sequence[str]


class EditCosts(NamedTuple):
    """Cost per edit. Keeping a row is free; ``truncated`` is added for each truncated row that is not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


# An optional system prompt, followed by alternating user and assistant turns.
CHAT_GRAMMAR = Grammar(
    {"": "su", "s": "u", "u": "a", "a": "u"},
    endings=("", "a"),
    assignable=("user", "assistant"),
)


def repair_conversations(
    turns: DataFrame,
    grammar: Grammar = CHAT_GRAMMAR,
    costs: EditCosts = EditCosts(),
    block_rows: int = 1024,
) -> DataFrame:
    """Return one row per edit for each conversation in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``edit`` is ``K`` (keep the row), ``R`` (reassign its ``role``), ``D`` (delete it) or ``I`` (insert a row with empty
    text). ``step`` orders the edits, and ``cost`` is the cost of each. Ties between minimum-cost repairs are broken
    lexicographically by edit code. A row's ``fault`` is the first that applies of ``blank``, ``duplicate`` (same role
    and text as an earlier row) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows are
    always deleted. ``gap`` counts the turns missing before a row, and ``illegal`` flags an invalid role transition
    from the previous row.

    Rows are ordered by turn (nulls first), then role and text, so a repeated row counts as a duplicate. Null ids form
    one conversation, and a null role or text is treated as empty. Texts are compared in full regardless of length.
    Other columns pass through and are null on inserted rows; result columns replace input columns of the same name.
    Empty input produces empty output.

    ``block_rows`` only affects the execution plan, with one exception: if the grammar allows an edit several roles
    with the same cost and edit codes, it may also affect which role is chosen.
    """
    validate_range("block_rows", block_rows, 2, MAX_ROWS_PER_BLOCK)
    for name, cost in costs._asdict().items():
        validate_range(f"The cost '{name}'", cost, int(name == "insert"), 10**6)
    internal_names = [
        name if name in _INPUT_COLUMNS else f"extra_{index}"
        for index, name in enumerate(turns.columns)
    ]
    df = turns.toDF(*internal_names)
    lattice = _build_edit_lattice(grammar, costs)
    long_ids = df.groupBy("conv_id").count().where(F.col("count") >= block_rows)
    paths = []
    if long_ids.count():
        long_ids = storage.materialize(long_ids)
        with workspace(turns.sparkSession) as materialize:
            positioned = _assign_positions_distributed(
                keep_listed(df, long_ids, ["conv_id"], nulls_match=True), materialize
            )
            steps = materialize(_to_lattice_steps(positioned, grammar, internal_names))
            paths.append(
                storage.materialize(
                    decode_long_paths(
                        steps, "conv_id", lattice, block_rows, materialize
                    )
                )
            )
        df = drop_listed(df, long_ids, ["conv_id"], nulls_match=True)
    paths.append(
        decode_short_paths(
            _to_lattice_steps(_assign_positions_local(df), grammar, internal_names),
            "conv_id",
            lattice,
            block_rows,
        )
    )
    return _arcs_to_edits(
        reduce(DataFrame.unionByName, paths),
        grammar,
        dict(zip(internal_names, turns.columns, strict=True)),
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations, with ``step`` defining the order of their rows."""
    return edits.where(F.col("edit") != DELETE).drop(
        "edit", "cost", "fault", "gap", "illegal"
    )


def audit_repairs(edits: DataFrame) -> DataFrame:
    """Return per-conversation counts of ``gaps``, each fault and ``illegal`` rows, and the total repair ``cost``.

    ``audit`` holds the edit codes in order, and ``repaired_sha256`` is the digest of the remaining rows as
    ``role:text`` lines. The digest is sequential, so a single task streams each conversation batch by batch.
    """
    counts = [
        F.col("gap"),
        *(F.col("fault").eqNullSafe(fault) for fault in FAULTS),
        F.col("illegal"),
        F.col("cost"),
    ]
    line = F.when(
        F.col("edit") != DELETE, F.concat(F.lit("\n"), "role", F.lit(":"), "text")
    ).alias("line")
    count_columns = [
        count.cast("bigint").alias(name)
        for name, count in zip(_COUNT_COLUMNS, counts, strict=True)
    ]
    lines = edits.select("conv_id", "step", *count_columns, "edit", line)
    schema = StructType(
        [
            *lines.drop("edit", "line").schema,
            *StructType.fromDDL("audit string, digest string"),
        ]
    )
    partial_audits = (
        lines.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .mapInArrow(_compute_partial_digests, schema)
    )
    return partial_audits.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.array_join(collect_ordered("audit", "step"), "").alias("audit"),
        F.max_by("digest", "step").alias("repaired_sha256"),
    )


def _normalize_sort_columns(df: DataFrame) -> DataFrame:
    filled_columns = {
        "speaker": F.coalesce("role", F.lit("")),
        "words": F.coalesce("text", F.lit("")),
    }
    return df.withColumns({"has_turn": F.isnotnull("turn"), **filled_columns})


def _assign_positions_local(df: DataFrame) -> DataFrame:
    """Add ``position``, ``is_last``, ``repeats`` (duplicate flag) and ``before`` (previous turn and speaker)."""
    duplicate_window = Window.partitionBy("conv_id", "speaker", "words").orderBy("turn")
    flagged = _normalize_sort_columns(df.repartition("conv_id")).withColumn(
        "repeats", F.row_number().over(duplicate_window) > 1
    )
    turn_window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS, "repeats")
    return flagged.withColumns(
        {
            "position": F.row_number().over(turn_window).cast("bigint") - 1,
            "is_last": F.lead("repeats").over(turn_window).isNull(),
            "before": F.lag(F.struct("turn", "speaker")).over(turn_window),
        }
    )


def _assign_positions_distributed(
    df: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Add the position columns using a range sort, joins and aggregates, so no task needs a whole conversation."""
    positioned = number_rows(
        _normalize_sort_columns(df),
        ["conv_id"],
        _SORT_COLUMNS,
        "position",
        max_window_rows=0,
    )
    positioned = _normalize_sort_columns(
        materialize(positioned.withColumn("digest", F.sha2("words", 256)).drop("words"))
    )
    previous_rows = positioned.selectExpr(
        "conv_id", "position + 1 AS position", "struct(turn, speaker) AS before"
    )
    row_metadata = with_group_aggregates(
        positioned, ["conv_id", "speaker", "digest"], {"first": F.min("position")}
    )
    row_metadata = join_lookup(
        with_group_aggregates(row_metadata, ["conv_id"], {"last": F.max("position")}),
        previous_rows,
        _ROW_KEY,
        nulls_match=True,
    )
    row_metadata = row_metadata.selectExpr(
        *_ROW_KEY, "position > first AS repeats", "position = last AS is_last", "before"
    )
    return join_lookup(positioned, row_metadata, _ROW_KEY, nulls_match=True)


def _to_lattice_steps(
    positioned: DataFrame, grammar: Grammar, columns: Sequence[str]
) -> DataFrame:
    """Build one step per row plus a terminal step. Only ``condition`` and ``initial`` affect a step's edit costs."""
    last_character = F.substring(F.rtrim("words", F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(last_character == "", BLANK).when(F.col("repeats"), DUPLICATE)
    fault = fault.when(~last_character.isin(*".!?"), TRUNCATED)
    initials = F.lit(list(grammar.follows))
    previous_initial, initial = (
        F.array_position(initials, F.substring(name, 1, 1))
        for name in ("before.speaker", "speaker")
    )
    initial_ids = {name: index for index, name in enumerate(grammar.follows, start=1)}
    valid_transitions = [
        f"{initial_ids[source]} {initial_ids[target]}"
        for source, targets in grammar.follows.items()
        if source
        for target in targets
    ]
    missing_turns = (
        F.try_subtract(F.col("turn").cast("bigint"), F.col("before.turn")) - 1
    )
    diagnostics = {
        "fault": fault,
        "gap": F.greatest(missing_turns, F.lit(0)),
        "illegal": F.isnotnull("before")
        & ~F.concat_ws(" ", previous_initial, initial).isin(valid_transitions),
    }
    condition = (
        F.when(F.isnull("fault"), _SOUND)
        .when(F.col("fault") == TRUNCATED, _CUT_OFF)
        .otherwise(_USELESS)
    )
    conditions = F.posexplode(
        F.array_compact(F.array(condition, F.when(F.col("is_last"), _PAST_END)))
    )
    return (
        positioned.withColumns(diagnostics)
        .select("*", conditions.alias("past", "condition"))
        .select(
            "conv_id",
            (F.col("position") + F.col("past")).alias("position"),
            "condition",
            initial.alias("initial"),
            F.struct(*columns, *diagnostics).alias("payload"),
        )
    )


def _build_arcs(grammar: Grammar) -> list[tuple[str, str]]:
    """Return the outgoing arcs shared by all states, as (edit, target role) pairs."""
    keep_arcs = [(KEEP, initial) for initial in grammar.follows if initial]
    return [
        (_END_EDIT, ""),
        (DELETE, ""),
        *keep_arcs,
        *product((INSERT, REROLE), grammar.assignable),
    ]


def _build_edit_lattice(grammar: Grammar, costs: EditCosts) -> Lattice:
    """Build the edit lattice. Its states are the start (``""``), the role initials and the end (``None``)."""
    arcs = _build_arcs(grammar)
    initials = [None, *grammar.follows]
    states = ["", *filter(None, grammar.follows), None]
    if "" not in grammar.endings or {"", *"".join(grammar.follows.values())} - set(
        grammar.follows
    ):
        raise ConfigurationError(
            "A grammar must allow the empty conversation, and say what follows each initial"
        )
    if not all(role and role[0] in grammar.follows for role in grammar.assignable):
        raise ConfigurationError(
            "A grammar must know the initials of its assignable roles"
        )

    def get_arc_cost(
        condition: int, initial: str | None, state: str | None, edit: str, role: str
    ) -> int:
        if edit == _END_EDIT:
            return (
                0
                if condition == _PAST_END and state in grammar.endings
                else INFINITE_COST
            )
        if state is None or (role and role[0] not in grammar.follows[state]):
            return INFINITE_COST
        if edit == INSERT:
            return costs.insert
        if edit == DELETE:
            return INFINITE_COST if condition == _PAST_END else costs.delete
        if condition in (_USELESS, _PAST_END) or (role[0] == initial) != (edit == KEEP):
            return INFINITE_COST
        return costs.rerole * (edit == REROLE) + costs.truncated * (
            condition == _CUT_OFF
        )

    def get_next_state(state: str | None, edit: str, role: str) -> int:
        return states.index({_END_EDIT: None, DELETE: state}.get(edit, role[:1]))

    table = np.array(
        [
            get_arc_cost(*step, *arc)
            for *step, arc in product(_CONDITIONS, initials, states, arcs)
        ]
    )
    table = table.reshape(len(_CONDITIONS), len(initials), len(states), len(arcs))
    next_states = np.array(
        [[get_next_state(state, *arc) for arc in arcs] for state in states]
    )
    letters = np.array([ord(edit) for edit, _ in arcs])
    return Lattice(next_states, letters != ord(INSERT), partial(_weigh, table, letters))


def _weigh(
    table: np.ndarray, letters: np.ndarray, steps: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    costs = table[steps["condition"].to_numpy(), steps["initial"].to_numpy()]
    return costs, np.broadcast_to(letters, costs.shape)


def _arcs_to_edits(
    arcs: DataFrame, grammar: Grammar, original_names: Mapping[str, str]
) -> DataFrame:
    edit, new_role = (
        F.lit(list(values))[F.col("arc")]
        for values in zip(*_build_arcs(grammar), strict=True)
    )

    def get_payload_field(name: str, insert_default: object = None) -> Column:
        return F.when(edit != INSERT, F.col("payload")[name]).otherwise(insert_default)

    results = {
        "conv_id": F.col("conv_id"),
        "step": F.col("step"),
        "edit": edit,
        "cost": F.col("cost"),
        "turn": get_payload_field("turn"),
        "role": F.when(edit.isin(INSERT, REROLE), new_role).otherwise(
            get_payload_field("role")
        ),
        "text": get_payload_field("text", ""),
        "fault": get_payload_field("fault"),
        "gap": get_payload_field("gap", 0),
        "illegal": get_payload_field("illegal", False),
    }
    passthrough = [
        get_payload_field(internal_name).alias(name)
        for internal_name, name in original_names.items()
        if name.lower() not in results
    ]
    return arcs.where(edit != _END_EDIT).select(
        *(value.alias(name) for name, value in results.items()), *passthrough
    )


def _compute_partial_digests(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Emit one row per conversation per batch, with its first step, partial sums, edit codes and running digest."""
    for batch in filter(len, batches):
        is_first_step = batch["step"].to_numpy() == 0
        starts = np.union1d(0, np.flatnonzero(is_first_step))
        (lines, offsets), (letters, _) = arrays.concat_bytes(
            batch["line"]
        ), arrays.concat_bytes(batch["edit"])
        bounds = np.append(starts, len(batch))
        digests = []
        for start, stop in pairwise(bounds.tolist()):
            if is_first_step[start]:
                digest, is_empty = hashlib.sha256(), True
            digest.update(lines[offsets[start] + is_empty : offsets[stop]])
            is_empty &= offsets[start] == offsets[stop]
            digests.append(digest.hexdigest())
        yield pa.record_batch(
            {
                **{name: batch[name].take(starts) for name in ("conv_id", "step")},
                **{
                    name: np.add.reduceat(batch[name].to_numpy(), starts)
                    for name in _COUNT_COLUMNS
                },
                "audit": arrays.to_binary_array(letters, bounds).view(pa.string()),
                "digest": digests,
            }
        )
