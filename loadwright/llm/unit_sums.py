"""Count text units, such as words or byte sequences, and sum their model weights.

The model grows with the corpus, so it stays a DataFrame. A bounded number of its most frequent units, covering nearly
all occurrences, are broadcast. Only rare units go through a shuffle join, which avoids skewed join keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loadwright import storage
from loadwright.llm.arrays import SLICE_BYTES, Batches, slice_batches

MAX_BROADCAST_UNIT_BYTES = 64


@dataclass(frozen=True)
class UnitSplitter:
    """Splits texts into units. ``split`` yields one or more ``(text_indices, units)`` chunks per batch of texts."""

    unit_type: pa.DataType
    split: Callable[[pa.Array], Iterator[tuple[np.ndarray, pa.Array]]]

    def count(self, corpus: DataFrame) -> DataFrame:
        """Return each distinct ``unit`` in the corpus with its ``count``."""
        partial_counts = corpus.select("text").mapInArrow(
            self._count, f"{self._column}, count bigint"
        )
        return partial_counts.groupBy("unit").agg(F.sum("count").alias("count"))

    def sum_weights(
        self,
        corpus: DataFrame,
        model: DataFrame,
        add_unknown_weights: Callable[[DataFrame], DataFrame],
        max_broadcast: int,
        materialize: storage.Materializer,
    ) -> DataFrame:
        """Return ``n_units``, ``n_known`` (the units found in the model) and the total ``weight`` per ``doc``.

        ``model`` has the columns ``unit``, ``count`` and ``weight``. ``add_unknown_weights`` adds a weight to rows
        with out-of-vocabulary units.
        """
        frequent_units = corpus.sparkSession.sparkContext.broadcast(
            _most_frequent_units(model, max_broadcast)
        )
        schema = f"doc bigint, {self._column}, n_units bigint, weight double"
        partial_sums = materialize(
            corpus.select("doc", "text").mapInArrow(
                partial(self._weigh, frequent_units), schema
            )
        )
        frequent_units.unpersist()
        rare_df = partial_sums.where("unit IS NOT NULL").drop("weight")
        rare_df = materialize(
            rare_df.join(model.select("unit", "weight"), "unit", "left")
        )
        known_df = partial_sums.where("unit IS NULL").unionByName(
            rare_df.where("weight IS NOT NULL")
        )
        unknown_df = add_unknown_weights(rare_df.where("weight IS NULL").drop("weight"))
        weighted_df = known_df.withColumn("n_known", F.col("n_units")).unionByName(
            unknown_df.withColumn("n_known", F.lit(0))
        )
        return weighted_df.groupBy("doc").agg(
            *(F.sum(name).alias(name) for name in ("n_units", "n_known", "weight"))
        )

    @property
    def _column(self) -> str:
        return f"unit {from_arrow_type(self.unit_type).simpleString()}"

    def _count(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for _, units in self.split(batch["text"]):
                yield pa.record_batch(units.value_counts().flatten(), ["unit", "count"])

    def _weigh(
        self, frequent_units: Broadcast, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        """For each text, yield a subtotal row (null ``unit``) for frequent units and a row per rare unit occurrence."""
        index = pd.Index(frequent_units.value["unit"].to_numpy())
        weights = np.append(frequent_units.value["weight"].to_numpy(), 0)
        names = ["doc", "unit", "n_units", "weight"]
        for batch in slice_batches(batches, SLICE_BYTES // 8):
            for text_indices, units in self.split(batch["text"]):
                unit_indices = index.get_indexer(units.to_numpy(zero_copy_only=False))
                rare_indices = np.flatnonzero(unit_indices < 0)
                frequent_counts = np.bincount(
                    text_indices[unit_indices >= 0], minlength=len(batch)
                )
                totals = np.bincount(text_indices, weights[unit_indices], len(batch))
                yield pa.record_batch(
                    [
                        batch["doc"],
                        pa.nulls(len(batch), units.type),
                        frequent_counts,
                        totals,
                    ],
                    names,
                )
                ones = np.ones(len(rare_indices), np.int64)
                yield pa.record_batch(
                    [
                        batch["doc"].take(text_indices[rare_indices]),
                        units.take(rare_indices),
                        ones,
                        np.zeros(len(rare_indices)),
                    ],
                    names,
                )


def _most_frequent_units(model: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short units with their weights, using a log-scale count histogram."""
    short_units = model.where(
        F.octet_length(F.col("unit").cast("string")) <= MAX_BROADCAST_UNIT_BYTES
    )
    count_bucket = F.floor(8 * F.log2("count"))
    min_bucket, total = float("inf"), 0
    for bucket, n_units in sorted(
        short_units.groupBy(count_bucket).count().collect(), reverse=True
    ):
        total += n_units
        if total <= limit:
            min_bucket = bucket
    return (
        short_units.where(count_bucket >= min_bucket)
        .select("unit", "weight")
        .toArrow()
        .combine_chunks()
    )
