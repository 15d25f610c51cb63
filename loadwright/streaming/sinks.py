"""Exactly-once delivery of micro-batches to warehouse tables.

Each micro-batch is one step run, logged like any other with the metrics Spark observes while computing it. After a
failure, Spark replays the last batch with the same batch id, which determines the run's ``delivery`` id. Writes and
notes use that as an idempotency token, and the replay's log entry replaces the previous one.
"""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwright import storage
from loadwright.errors import NothingImported
from loadwright.plans.flow import RunContext, StepResult, run_step
from loadwright.plans.table_steps import SourceStep
from loadwright.session import temporary_settings
from loadwright.sources.live_tables import MergeOnReadTable, RunningTotals
from loadwright.sources.tables import Table, Warehouse

Target = Table | MergeOnReadTable | RunningTotals

# Keep state on disk instead of the heap. State older than the watermark is evicted in the next non-empty batch.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that runs ``step`` on each micro-batch to populate the ``target`` and ``related`` tables.

    The checkpoint is stored in the warehouse under the step's name, so a job recreated with that name resumes from it.
    """

    rows: DataFrame
    warehouse: Warehouse
    step: SourceStep
    target: Target
    related: Sequence[Target] = ()
    params: Mapping[str, Any] | None = None
    output_mode: str = "append"

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. If nothing can be imported, the run is logged as failed and the stream continues."""
        step = replace(self.step, source=lambda _: batch_df, increment=None)
        with suppress(NothingImported):
            run_step(
                step,
                self.warehouse,
                params=self.params,
                delivery=f"{step.name}.{batch_id}",
            )

    def start(self, **trigger) -> StreamingQuery:
        """Start the query, forwarding keyword arguments to Spark's ``trigger``. By default it runs until stopped.

        Uses the RocksDB state store unless the session configures its own provider.
        """
        spark = self.warehouse.spark
        missing_settings = {
            key: value
            for key, value in STATE_STORE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.warehouse.folder('checkpoints')}/{self.step.name}",
            )
            .foreachBatch(self.handle)
        )
        with temporary_settings(spark, missing_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *, compact: bool = False) -> DataFrame:
        """Process all available data, stop the query, and return the target's current contents.

        This does not force a rewrite of the target. Set ``compact`` if direct readers of its base table need the updates.
        """
        spark = self.warehouse.spark
        # Cap file listing parallelism: by default Spark launches one task per new file just to get its size.
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
        }
        with temporary_settings(spark, listing_settings):
            self.start(availableNow=True).awaitTermination()
        if not self.target.exists():
            # No data has arrived yet, so process an empty batch to initialize the target's schema.
            self.handle(spark.createDataFrame([], self.rows.schema), -1)
        for table in (self.target, *self.related):
            if compact and not isinstance(table, Table):
                table.compact()
        return self.target.read()


@dataclass(frozen=True, kw_only=True)
class _UpsertAggregates(SourceStep):
    target: MergeOnReadTable

    def run(self, context: RunContext) -> StepResult:
        # A stateful query only commits state when its batch is computed, so materialize replayed batches too.
        with storage.scratch_space(context.spark) as materializer:
            updates_df, row_count = storage.store_with_metric(
                materializer, self.read(context)[0], F.count("*")
            )
            batch_id = F.lit(int(context.delivery.rpartition(".")[2])).cast("bigint")
            self.target.upsert(
                updates_df.withColumn("batch_id", batch_id), context.delivery
            )
        return StepResult(row_count, {"writes": row_count})


def build_aggregate_upsert_job(
    name: str, summary_df: DataFrame, warehouse: Warehouse, keys: Sequence[str]
) -> StreamJob:
    """Build a job that writes a streaming aggregate to the table ``name``, upserting each batch's changed groups."""
    target = MergeOnReadTable(warehouse.table(name), keys, ["batch_id"])
    step = _UpsertAggregates(name=name, source=name, target=target)
    return StreamJob(summary_df, warehouse, step, target, output_mode="update")
