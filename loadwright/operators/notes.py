"""Run notes: aggregate row-level errors into a manageable number of notes, and query them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions import json_nodes as J
from loadwright.functions import json_spelling as spelling
from loadwright.functions.aggregates import total
from loadwright.functions.conditions import intersect_delimited
from loadwright.functions.expressions import any_of, with_pushdown_barrier
from loadwright.functions.text import empty_as_null, is_empty
from loadwright.operators.joins import join_lookup, with_group_aggregates
from loadwright.operators.loads import ACTION, INSERTED, UPDATED, classify_upserts
from loadwright.operators.ordering import collect_ordered, top_n_per_group

# Role implicitly granted to every reader.
DEFAULT_READER_ROLE = "AUTHENTICATED"
# Row numbers are collected in buckets of this size, then concatenated into one list per note.
ROW_NUMBER_BUCKET_SIZE = 65_536


def group_errors(
    errors: DataFrame, batch_keys: Sequence[str], position_col: str, threshold: int = 5
) -> DataFrame:
    """Create one note per error, or one per ``message`` if a batch has more than ``threshold`` errors.

    Each note includes ``first_<position_col>``, ``row_count`` and ``is_grouped``.
    """
    flagged = with_group_aggregates(
        errors, batch_keys, {"is_grouped": F.count("*") > threshold}
    )
    ungrouped_key = F.when(~F.col("is_grouped"), F.col(position_col)).alias("_own_note")
    notes = flagged.groupBy(*batch_keys, "message", "is_grouped", ungrouped_key).agg(
        F.min(position_col).alias(f"first_{position_col}"),
        F.count("*").alias("row_count"),
    )
    return notes.select(
        *batch_keys, f"first_{position_col}", "message", "row_count", "is_grouped"
    )


def affected_rows(
    failures: DataFrame,
    note_keys: Sequence[str],
    context_cols: Sequence[str],
    sample_size: int = 10,
) -> DataFrame:
    """Return each note's ``row_count``, all ``row_numbers``, and a ``sample`` of its first rows' ``context_cols``.

    Each task limits the sample before the shuffle, and row numbers are bucketed so they can be sorted in parallel.
    Only the row numbers, which the note has to store anyway, are collected in full into a single task.
    """
    buckets = failures.groupBy(
        *note_keys, F.expr(f"row_no div {ROW_NUMBER_BUCKET_SIZE} AS _span")
    ).agg(F.sort_array(F.collect_list("row_no")).alias("_numbers"))
    row_numbers = buckets.groupBy(*note_keys).agg(
        F.sum(F.size("_numbers")).alias("row_count"),
        F.flatten(collect_ordered("_numbers", "_span")).alias("row_numbers"),
    )
    first_rows = top_n_per_group(failures, note_keys, ["row_no"], sample_size, "_rank")
    samples = first_rows.groupBy(*note_keys).agg(
        collect_ordered(F.struct(*context_cols), "row_no").alias("sample")
    )
    return join_lookup(row_numbers, samples, note_keys, nulls_match=True)


def audit_loads(
    source: DataFrame,
    target: DataFrame,
    batch_keys: Sequence[str],
    keys: Sequence[str],
    watermark_col: str,
) -> DataFrame:
    """Compute the audit counters and watermark that loading each batch into ``target`` independently would produce.

    Rows with an empty key count as errors and duplicates as warnings, so reads = writes + errors + warnings.
    """
    per_key = source.groupBy(*batch_keys, *keys).agg(
        F.count("*").alias("_rows"), F.max(watermark_col).alias("_mark")
    )
    has_key = ~any_of(is_empty(F.col(name)) for name in keys)
    write_count = F.count_if(has_key)
    return (
        classify_upserts(target, per_key, keys)
        .groupBy(*batch_keys)
        .agg(
            F.sum("_rows").alias("count_reads"),
            write_count.alias("count_writes"),
            F.count_if(has_key & (F.col(ACTION) == INSERTED)).alias("count_creates"),
            F.count_if(has_key & (F.col(ACTION) == UPDATED)).alias("count_updates"),
            F.lit(0).cast("bigint").alias("count_deletes"),
            total(F.when(~has_key, F.col("_rows"))).alias("count_errors"),
            total(F.when(has_key, F.col("_rows") - 1)).alias("count_warnings"),
            (write_count > 0).cast("int").alias("success_flag"),
            F.when(write_count > 0, F.max("_mark")).alias("increment_value"),
        )
    )


def keep_latest_notes(notes: DataFrame, limit: int = 500) -> DataFrame:
    """Return the latest ``limit`` notes per run; ``ordering_id`` is a note's position among all of the run's notes."""
    run_notes = notes.where("flow_run_id IS NOT NULL")
    latest_notes = top_n_per_group(
        run_notes, ["flow_run_id"], ["-created_on", "-note_id"], limit, "_from_end"
    )
    note_counts = run_notes.groupBy("flow_run_id").agg(F.count("*").alias("_notes"))
    numbered = latest_notes.join(note_counts, "flow_run_id").withColumn(
        "ordering_id", F.col("_notes") - F.col("_from_end") + 1
    )
    return numbered.drop("_notes", "_from_end")


def filter_visible_notes(notes: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Return the notes visible to a reader with ``roles``, adding the matching roles as ``shared_roles``."""
    shared_roles = intersect_delimited(
        F.col("visible_for_roles"), [*roles, DEFAULT_READER_ROLE]
    )
    return notes.withColumn("shared_roles", shared_roles).where(
        F.size("shared_roles") > 0
    )


def rollup_counters(notes: DataFrame, counter_cols: Sequence[str]) -> DataFrame:
    """Sum the counters at each ``total_level``: ``detail`` (per run and message type), ``run`` and ``all``."""
    sums = [total(name).alias(name) for name in counter_cols]
    detail = notes.groupBy("flow_run_id", "message_type").agg(
        F.count("*").alias("notes"), *sums
    )
    rollup = detail.select(F.lit("detail").alias("total_level"), "*")
    for level, keys in (("run", ["flow_run_id"]), ("all", [])):
        totals = detail.groupBy(*keys).agg(
            F.lit(level).alias("total_level"), total("notes").alias("notes"), *sums
        )
        rollup = rollup.unionByName(totals, allowMissingColumns=True)
    return rollup


def extract_row_numbers(
    notes: DataFrame, sections: Mapping[str, str], keep_cols: Sequence[str]
) -> DataFrame:
    """Return the notes whose ``context_data`` lists row numbers, with one comma-separated column per section."""
    row_number_lists = F.array(
        *(
            J.member(F.col("_sections")[section], "row_numbers")
            for section in sections.values()
        )
    )
    parsed = (
        notes.where("context_data IS NOT NULL")
        .withColumn(
            "_sections", J.parse_members(F.col("context_data"), list(sections.values()))
        )
        .select(
            *keep_cols,
            F.col("context_data").alias("_context"),
            with_pushdown_barrier(row_number_lists).alias("_lists"),
        )
    )
    nodes = {name: F.col("_lists")[index] for index, name in enumerate(sections)}
    raw_json = {
        name: spelling.at(F.col("_context"), section, "row_numbers")
        for name, section in sections.items()
    }
    csv_cols = [
        F.array_join(J.element_texts(node, raw_json[name]), ",", "").alias(name)
        for name, node in nodes.items()
    ]
    extracted = parsed.where(any_of(map(J.is_array, nodes.values()))).select(
        *keep_cols, *csv_cols
    )
    return extracted.withColumns(
        {name: empty_as_null(F.col(name)) for name in sections}
    )
