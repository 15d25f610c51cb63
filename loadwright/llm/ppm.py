"""Byte-level prediction by partial matching (PPM), with escape method C and exclusion (Moffat, 1990).

The model is a context trie stored as an edge table. In a context with ``total`` observations of ``kinds`` distinct
bytes, a byte has probability ``count / (total + kinds)``. The remaining probability mass escapes to the context one
byte shorter, excluding bytes seen in the longer context. The final fallback is uniform over all unseen bytes.

Each n-gram (a byte and its context) is packed into one integer, ``gram``, with the predicted byte in the lowest bits.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm.arrays import SLICE_BYTES, concat_bytes, join_words, split_words
from loadwright.llm.corpus import validate_range
from loadwright.llm.unit_sums import UnitSplitter
from loadwright.operators.joins import join_lookup

MAX_ORDER = 6
MAX_BROADCAST_GRAMS = 1_500_000

# Sentinel bytes that never occur in UTF-8. START pads the initial context, and END is predicted after the text.
START, END = 0xFE, 0xFF
ALPHABET_SIZE = 256


@dataclass(frozen=True)
class PpmModel:
    """A pretrained model with contexts of up to ``order`` bytes. ``edges`` can be written and read like any table.

    It has one row per ``depth`` and ``gram``, with the n-gram's ``count`` and its context's ``total`` and ``kinds``.
    Text is normalized by lowercasing ASCII letters and collapsing whitespace.
    """

    order: int
    edges: DataFrame

    @classmethod
    def train(
        cls,
        texts: DataFrame,
        order: int = 5,
        materialize: storage.Materializer = storage.materialize,
    ) -> "PpmModel":
        """Train a model by counting all byte n-grams in ``text``, without pruning."""
        validate_range("order", order, 0, MAX_ORDER)
        suffixes = _explode_suffixes(_ngram_units(order).count(texts), order)
        edges = suffixes.groupBy("depth", "gram").agg(F.sum("count").alias("count"))
        context_window = Window.partitionBy(_ngram_context(), "depth")
        context_stats = {
            "total": F.sum("count").over(context_window),
            "kinds": F.count("*").over(context_window),
        }
        return cls(order, materialize(edges.withColumns(context_stats)))

    def score(
        self,
        corpus: DataFrame,
        materialize: storage.Materializer,
        max_broadcast: int = MAX_BROADCAST_GRAMS,
    ) -> DataFrame:
        """Return the byte count including END (``n_bytes``) and the log10 probability (``score``) of each ``doc``."""
        leaves = self.edges.where(F.col("depth") == self.order).select(
            F.col("gram").alias("unit"), "count", _log_probability()
        )
        sums = _ngram_units(self.order).sum_weights(
            corpus, leaves, self.weigh, max_broadcast, materialize
        )
        return sums.selectExpr("doc", "n_units AS n_bytes", "weight AS score")

    def weigh(self, ngrams: DataFrame) -> DataFrame:
        """Add ``weight``, the log10 probability of each ``unit`` (a full-order n-gram, possibly unseen in training).

        A byte seen in one context is also seen in all shorter ones, so an escape applies to exactly the contexts in
        which the byte is unseen.
        """
        suffixes = _explode_suffixes(
            ngrams.select("unit").distinct(), self.order
        ).withColumn("context", _ngram_context())
        suffixes = suffixes.join(
            self.edges.select("gram", "depth", _log_probability()),
            ["gram", "depth"],
            "left",
        )
        suffixes = join_lookup(suffixes, self._escapes(), ["context", "depth"])
        is_seen = F.col("weight").isNotNull()
        byte_log_prob = F.coalesce(
            F.max_by("weight", F.when(is_seen, F.col("depth"))),
            F.lit(-math.log10(ALPHABET_SIZE)),
        )
        escape_log_prob = F.coalesce(
            F.sum(F.when(~is_seen, F.col("escape"))), F.lit(0.0)
        )
        return join_lookup(
            ngrams,
            suffixes.groupBy("unit").agg(
                (escape_log_prob + byte_log_prob).alias("weight")
            ),
            ["unit"],
        )

    def _escapes(self) -> DataFrame:
        """Return each context's log10 escape probability, adjusted for exclusion in the next shorter context."""
        lower_order = self.edges.selectExpr(
            "gram suffix", "depth + 1 depth", "count excluded", "total + kinds mass"
        )
        edges = self.edges.withColumn("suffix", _lowest_bytes("gram", "depth"))
        edges = edges.join(lower_order, ["suffix", "depth"], "left").fillna(
            {"excluded": 1, "mass": ALPHABET_SIZE}
        )
        contexts = edges.groupBy(_ngram_context().alias("context"), "depth")
        escape_prob = F.count("*") / (F.sum("count") + F.count("*"))
        return contexts.agg(
            F.log10(
                escape_prob * F.max("mass") / (F.max("mass") - F.sum("excluded"))
            ).alias("escape")
        )


def _ngram_context() -> Column:
    return F.shiftright("gram", 8)


def _log_probability() -> Column:
    return F.log10(F.col("count") / (F.col("total") + F.col("kinds"))).alias("weight")


def _lowest_bytes(value: str, num_bytes: str) -> Column:
    return F.expr(f"{value} & (shiftleft(1L, 8 * ({num_bytes})) - 1)")


def _explode_suffixes(units: DataFrame, order: int) -> DataFrame:
    """Explode each unit into one row per ``depth``, with ``gram`` truncated to that many context bytes."""
    exploded = units.withColumn("depth", F.explode(F.lit(list(range(order + 1)))))
    return exploded.withColumn("gram", _lowest_bytes("unit", "depth + 1"))


def _ngram_units(order: int) -> UnitSplitter:
    return UnitSplitter(pa.int64(), partial(_split_ngrams, order))


def _split_ngrams(order: int, texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    normalized = join_words(split_words(pc.ascii_lower(texts))).cast(pa.binary())
    data, offsets = concat_bytes(
        pc.binary_join_element_wise(bytes([START] * 7), normalized, bytes([END]), b"")
    )
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    for start in range(0, len(windows), 2 * SLICE_BYTES):
        block = slice(start, min(start + 2 * SLICE_BYTES, len(windows)))
        doc_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            np.diff(offsets.clip(block.start, block.stop)),
        )
        non_padding_mask = data[7:][block] != START
        yield doc_indices[non_padding_mask], pa.array(
            (windows[block] & (256 ** (order + 1) - 1))[non_padding_mask]
        )
