"""Deduplicate an at-least-once stream with bounded state, no matter how late events or their duplicates arrive.

Spark's stateful deduplication only tracks events within the watermark delay and drops older ones, so its output is
unioned with the raw stream. An event emitted by the stateful branch is guaranteed to be new. One seen only in the raw
branch is either a duplicate or late. Only those few are looked up in a table of seen keys, pruned to their months.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.functions.dates import month_start
from loadwright.operators.joins import join_lookup, drop_listed
from loadwright.sources.tables import Table

_IS_FIRST, _COPIES = "_is_first", "_copies"


@dataclass(frozen=True)
class EventDeduplicator:
    """Deduplicates events by ``key``, storing every processed key in the ``seen`` table.

    Rows with the same key must be exact duplicates, including their timezone-naive ``time``. ``horizon`` is the watermark
    delay, such as ``1 hour``. It trades state size against table lookups and never affects the result.
    """

    seen: Table
    key: str
    time: str
    horizon: str

    def screen(self, events_df: DataFrame) -> DataFrame:
        """Union the deduplicated and raw streams, flagging first occurrences. Pass its batches to ``new_events``."""
        epoch_seconds = (F.col(self.time) - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
            "bigint"
        )
        watermarked_df = events_df.withColumn(
            "_instant", F.timestamp_seconds(epoch_seconds)
        ).withWatermark("_instant", self.horizon)
        deduplicated_df = watermarked_df.dropDuplicates([self.key, "_instant"]).drop(
            "_instant"
        )
        return deduplicated_df.withColumn(_IS_FIRST, F.lit(True)).unionByName(
            events_df.withColumn(_IS_FIRST, F.lit(False))
        )

    def new_events(
        self, batch_df: DataFrame, delivery_id: str, materializer: storage.Materializer
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the events not seen in earlier batches, with counters for rows read, new events and late events."""
        is_first = F.col(_IS_FIRST)
        columns = [name for name in batch_df.columns if name != _IS_FIRST]
        distinct_df = batch_df.groupBy(*columns).agg(
            F.some(is_first).alias(_IS_FIRST), F.count_if(~is_first).alias(_COPIES)
        )
        candidate_months = F.collect_set(
            F.when(~is_first, month_start(F.col(self.time)))
        )
        metrics = F.struct(
            F.sum(_COPIES),
            F.count_if(is_first),
            F.count_if(~is_first),
            candidate_months,
        )
        events_df, (read_count, on_time_count, late_count, months) = (
            storage.store_with_metric(materializer, distinct_df, metrics)
        )
        if late_count and self.seen.exists():
            candidates_df = events_df.where(~is_first)
            seen_df = self.seen.read().where(
                F.col("month").isin(months) & (F.col("delivery") != delivery_id)
            )
            duplicates_df = join_lookup(
                seen_df, candidates_df.select(self.key), [self.key], "left_semi"
            )
            late_df, late_count = storage.store_with_metric(
                materializer,
                drop_listed(candidates_df, duplicates_df, [self.key]),
                F.count("*"),
            )
            events_df = events_df.where(is_first).unionByName(late_df)
        return events_df.select(*columns), {
            "reads": read_count or 0,
            "writes": on_time_count + late_count,
            "warnings": late_count,
        }

    def remember(self, events_df: DataFrame, delivery_id: str) -> None:
        keys_df = events_df.select(
            self.key,
            F.lit(delivery_id).alias("delivery"),
            month_start(F.col(self.time)).alias("month"),
        )
        self.seen.append(
            keys_df.hint("rebalance", "month"), delivery_id, partition_by=["month"]
        )
