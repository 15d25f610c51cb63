"""Idempotent appends: each record of a message is written once across step retries, even if the input changes.

Before writing, an attempt saves its records, and which of them it accepts, to a ledger. All its appends carry its
idempotency token, which a table commits atomically with the rows. A table therefore holds exactly the records of the
attempts whose tokens it has committed, and later attempts skip those records on a per-table basis.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.joins import drop_listed, keep_listed
from loadwright.plans.flow import RunContext
from loadwright.sources.tables import Table, WriteResult


class LoadAttempt:
    """A single attempt by a step to load messages, identified by ``key``, into ``target`` and its companion tables.

    With ``once``, records written by any earlier attempt are never appended again. Otherwise a record is skipped only
    until an attempt containing it succeeds; rerunning the step on it after that is treated as an intentional reload.

    Streams replay a failed batch unchanged, so the token alone ensures idempotency and no ledger entries are written.
    """

    def __init__(self, run: RunContext, target: Table, key: str, once: bool):
        self._ledger = target.companion("attempts")
        self._key = key
        self._once = once
        self._prefix = f"import.{run.step_id}."
        self._is_recorded = run.delivery is None
        self._succeeded, self._failed = [], []
        if not self._is_recorded:
            self.token = run.delivery
            return
        # A token encodes the attempt number and the number of successful step runs before that attempt.
        previous_tokens = [
            token for token in self._ledger.tokens() if token.startswith(self._prefix)
        ]
        success_count = run.log.count_successes(run.flow_id, run.step_id)
        self.token = f"{self._prefix}{len(previous_tokens):08d}.{success_count}"
        for token, next_token in zip(
            previous_tokens, [*previous_tokens[1:], self.token], strict=False
        ):
            has_failed = token.rpartition(".")[2] == next_token.rpartition(".")[2]
            (self._failed if has_failed else self._succeeded).append(token)

    def pending(self, messages: DataFrame) -> DataFrame:
        """Return the messages that still need to be processed."""
        if not (self._once and self._succeeded):
            return messages
        return drop_listed(
            messages, self._records(self._succeeded), [self._key], nulls_match=True
        )

    def announce(self, records: DataFrame) -> None:
        """Save each record's message key, ``row_no`` and ``fate`` to the ledger. Call before writing any records."""
        self._own = records
        if self._is_recorded:
            entries = records.select(
                self._key, "row_no", "fate", F.lit(self.token).alias("attempt")
            )
            self._ledger.append(entries, self.token, widen=True)

    def append(
        self, table: Table, rows: DataFrame, status: str, *, widen: bool = False
    ) -> WriteResult:
        """Append rows derived from records whose ``fate`` is ``status``, skipping records already in the table."""
        return table.append(
            self.unwritten(table, rows, status), self.token, widen=widen
        )

    def unwritten(self, table: Table, rows: DataFrame, status: str) -> DataFrame:
        """Return the rows that ``append`` would write."""
        candidate_tokens = set(
            self._failed + self._succeeded if self._once else self._failed
        )
        committed_tokens = (
            [token for token in table.tokens() if token in candidate_tokens]
            if candidate_tokens
            else []
        )
        if not committed_tokens:
            return rows
        record_keys = [name for name in (self._key, "row_no") if name in rows.columns]
        later_successes = (
            []
            if self._once
            else [token for token in self._succeeded if token > committed_tokens[0]]
        )
        entries = keep_listed(
            self._records(committed_tokens + later_successes),
            self._own,
            [self._key],
            nulls_match=True,
        )
        relevant_entries = entries.where(
            (F.col("fate") == status) | F.col("attempt").isin(later_successes)
        )
        latest_attempts = relevant_entries.groupBy(*record_keys).agg(
            F.max("attempt").alias("attempt")
        )
        return drop_listed(
            rows,
            latest_attempts.where(F.col("attempt").isin(committed_tokens)),
            record_keys,
            nulls_match=True,
        )

    def _records(self, tokens: list[str]) -> DataFrame:
        return self._ledger.read().where(F.col("attempt").isin(tokens))
