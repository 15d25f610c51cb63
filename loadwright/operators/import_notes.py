"""The notes that an import leaves for the senders of its messages.

A note's ``context_data`` names its message and, under ``affected_rows``, the records to fix. Every list in it is
bounded by the size of that one message.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import json_nodes as J
from loadwright.functions.aggregates import sorted_list
from loadwright.functions.text import fill_template
from loadwright.operators.notes import affected_rows, group_errors


@dataclass(frozen=True)
class ErrorReport:
    """Notes in the sender's terms.

    ``errors`` words each reason for a rejection, as a template in which ``{raw.Name}`` is a property's text. Up to
    ``threshold`` faulty records of a message get a note each; beyond it there is one per wording. A further note lists
    all ``skipped`` records and holds the first ``sample_size`` of them, and one tells of ``success`` or ``failure``.
    """

    errors: Mapping[str, str] = field(default_factory=dict)
    threshold: int = 5
    sample_size: int = 10
    skipped: str = "Rows skipped"
    success: str = "Import done"
    failure: str = "Import failed"

    def wording(self) -> Column:
        """The ``error`` of a judged record; null for a good one."""
        worded = [
            F.when(F.col("rejection") == reason, fill_template(text))
            for reason, text in self.errors.items()
        ]
        return F.coalesce(*worded, "rejection")

    def notes(self, judged: DataFrame, key: str) -> DataFrame:
        """The notes on records that have their ``error``.

        The context has ``note_kind``, ``first_row_no`` and ``row_count``.
        """
        records = judged.where("row_no IS NOT NULL").withColumn(
            "message", F.coalesce("error", "rejection")
        )
        faulty = records.where("message IS NOT NULL")
        errors = group_errors(faulty, [key], "row_no", self.threshold)
        skipped = affected_rows(faulty, [key], ["record"], self.sample_size).withColumn(
            "first_row_no", F.col("row_numbers")[0]
        )
        listed = F.struct(
            "row_numbers", F.transform("sample.record", J.to_json).alias("data")
        ).alias("affected_rows")

        loaded = F.when(F.isnull("message"), F.col("row_no"))
        totals = records.groupBy(key).agg(
            (F.count(loaded) > 0).alias("is_loaded"),
            F.coalesce(F.min(loaded), F.min("row_no")).alias("first_row_no"),
            F.coalesce(F.nullif(F.count(loaded), F.lit(0)), F.count("*")).alias(
                "row_count"
            ),
        )

        def as_notes(
            rows: DataFrame,
            kind: str,
            severity: str,
            message: Column | str,
            *context: Column,
        ) -> DataFrame:
            data = F.struct(
                key,
                F.lit(kind).alias("note_kind"),
                "first_row_no",
                "row_count",
                *context,
            )
            return rows.select(
                F.lit(message).alias("message"),
                F.lit(severity).alias("message_type"),
                F.to_json(data).alias("context_data"),
            )

        return (
            as_notes(errors, "error", "ERROR", F.col("message"))
            .union(as_notes(skipped, "skipped", "WARNING", self.skipped, listed))
            .union(
                as_notes(totals.where("is_loaded"), "success", "SUCCESS", self.success)
            )
            .union(
                as_notes(
                    totals.where("NOT is_loaded"), "failure", "ERROR", self.failure
                )
            )
        )


def flatten_error_notes(notes: DataFrame, key: str) -> DataFrame:
    """The stored notes of error reports as flat rows, their ``row_numbers`` joined by commas."""
    columns = f"""{key} bigint, note_kind string, first_row_no int, row_count bigint,
        affected_rows struct<row_numbers: array<string>>"""
    opened = notes.withColumn("context", F.from_json("context_data", columns)).select(
        "message", "context.*"
    )
    numbers = F.array_join("affected_rows.row_numbers", ",").alias("row_numbers")
    return opened.where("note_kind IS NOT NULL").select(
        key, "note_kind", "first_row_no", "message", "row_count", numbers
    )


def build_message_notes(outcomes: DataFrame, key: str) -> DataFrame:
    """A note per message with the counters of its import; it is an error if no record was accepted or could be read."""
    outcome = F.col("outcome")
    is_accepted = outcome.isin("created", "updated", "loaded")
    rejected = F.when(~is_accepted, F.col("row_no"))
    reads = F.count("row_no")
    writes = F.count_if(is_accepted)
    errors = F.count(rejected)
    reasons = F.concat(
        F.lit("rejected: "),
        sorted_list(F.when(~is_accepted, outcome), distinct=True, delimiter=", "),
    )
    summary = F.format_string(
        "Message %s: %d of %d records loaded", F.col(key), writes, reads
    )
    has_repeats = F.some("has_duplicate_keys")
    severity = (
        F.when(writes == 0, "ERROR")
        .when((errors > 0) | has_repeats, "WARNING")
        .otherwise("SUCCESS")
    )
    affected = F.when(
        errors > 0,
        F.struct(F.sort_array(F.collect_list(rejected)).alias("row_numbers")),
    )
    notes = outcomes.groupBy(key).agg(
        F.concat_ws("; ", summary, F.when(has_repeats, "keys repeat"), reasons).alias(
            "message"
        ),
        severity.alias("message_type"),
        reads.alias("count_reads"),
        writes.alias("count_writes"),
        F.count_if(outcome == "created").alias("count_creates"),
        F.count_if(outcome == "updated").alias("count_updates"),
        errors.alias("count_errors"),
        F.to_json(F.struct(key, affected.alias("affected_rows"))).alias("context_data"),
    )
    return notes.drop(key)
