"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Packing runs on the histogram of chunk lengths, so the plan is as small for a trillion chunks as for a thousand.
The plan counts the sequences per packing pattern. Each chunk is assigned by its rank among chunks of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm.arrays import (
    Batches,
    to_binary_array,
    concat_bytes,
    integer_table,
    lengths_to_offsets,
    slice_batches,
    expand_lengths,
)
from loadwright.llm.corpus import (
    allocate_by_rank,
    add_doc_key,
    validate_range,
    workspace,
)
from loadwright.llm.tokens import ID_TYPE, BatchTokenizer
from loadwright.operators.ordering import collect_ordered

# The chunk lengths in one sequence, in order.
PackingPattern = tuple[int, ...]


class Slot(NamedTuple):
    """Assignment of ``count`` same-length chunks, from ``first_rank`` on, to ``offset`` in consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the ids into chunks of ``capacity`` tokens plus a remainder.

    Each chunk has a ``doc_id``, a ``doc`` key that distinguishes rows with the same id, its ``start`` offset within the
    document's ``doc_tokens``, its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers.
    ``tokenizer_path`` must point to a ``tokenizers`` JSON file that Spark can read.

    Null or empty text yields one chunk containing only the end id. Long texts are never truncated. Duplicate rows and
    rows with a null id are processed normally. Empty input yields empty output, and other columns are ignored.
    """
    validate_range("capacity", capacity, 1)
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(storage.read_file(spark, tokenizer_path))
    texts = add_doc_key(docs).select(
        "doc", F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )
    schema = "doc bigint, doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return texts.mapInArrow(
        partial(_chunk_batches, definition, capacity, end_id), schema
    )


def pack_chunks(chunks: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each chunk from ``tokenize_and_chunk`` a ``sequence_id`` and an ``offset``, both gapless from 0.

    Ties in length are broken by document order, so the result does not depend on input partitioning. Columns other
    than ``doc``, ``start`` and ``length`` are passed through.
    """
    # Tokenization runs during this write and benefits from larger batches, which contain more repeated words.
    with workspace(chunks.sparkSession, batch_bytes=40 * 2**20):
        chunks = storage.materialize(chunks.drop("sequence_id", "offset"))
    histogram = dict(chunks.groupBy("length").count().collect())
    slots = integer_table(
        Slot._fields, list(_iter_slots(shortest_pack_first(histogram, capacity)))
    )
    assignments = allocate_by_rank(
        chunks.select("doc", "start", "length"), "length", ["doc", "start"], slots
    )
    return chunks.join(
        assignments.selectExpr(
            "doc", "start", "first_sequence + place AS sequence_id", "offset"
        ),
        ["doc", "start"],
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, padding_id: int = 0
) -> DataFrame:
    """Return the padded ``input_ids`` per ``sequence_id``, with the chunk ``lengths`` for an attention mask."""
    chunks = packed.withColumn(
        "ids", F.arrow_udf(_decode_token_ids, "array<int>")("ids")
    )
    sequences = chunks.groupBy("sequence_id").agg(
        F.flatten(collect_ordered("ids", "offset")).alias("ids"),
        collect_ordered("length", "offset").alias("lengths"),
    )
    padded_ids = F.concat(
        "ids", F.array_repeat(F.lit(padding_id), capacity - F.size("ids"))
    )
    return sequences.select("sequence_id", padded_ids.alias("input_ids"), "lengths")


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> dict[PackingPattern, int]:
    """Return the number of sequences for each packing pattern.

    Lengths are processed in descending order and added to the shortest packs. If a length fits in no existing pack,
    new packs are created with as many chunks of that length as fit.
    """
    validate_range("The longest piece", max(histogram, default=1), 1, capacity)
    packs: list[tuple[int, PackingPattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= capacity:
                (pack_length, pattern, count), chunks_per_pack = heapq.heappop(packs), 1
            else:
                chunks_per_pack = min(capacity // length, remaining)
                pack_length = 0
                pattern = ()
                count = remaining // chunks_per_pack
            num_extended = min(count, remaining)
            heapq.heappush(
                packs,
                (
                    pack_length + chunks_per_pack * length,
                    pattern + (length,) * chunks_per_pack,
                    num_extended,
                ),
            )
            if num_extended < count:
                heapq.heappush(packs, (pack_length, pattern, count - num_extended))
            remaining -= num_extended * chunks_per_pack
    pattern_counts = Counter()
    for _, pattern, count in sorted(packs, reverse=True):
        pattern_counts[pattern] += count
    return pattern_counts


def _iter_slots(pattern_counts: Mapping[PackingPattern, int]) -> Iterator[Slot]:
    """Yield one slot per position in each pattern.

    Each length adds at most two patterns, so the slot count is bounded by the capacity, not by the number of chunks.
    """
    next_rank, next_sequence_id = Counter(), 0
    for pattern, count in pattern_counts.items():
        offset = 0
        for length in pattern:
            yield Slot(length, next_rank[length], count, next_sequence_id, offset)
            next_rank[length] += count
            offset += length
        next_sequence_id += count


def _chunk_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or BatchTokenizer(definition.value)
        slices = list(slice_batches([batch]))
        for docs, (ids, offsets) in zip(
            slices, tokenizer.encode([docs["text"] for docs in slices]), strict=True
        ):
            yield _pieces(
                docs,
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                capacity,
            )
        # Workers are reused across tasks, and Arrow would otherwise retain the memory used by the batch's dictionary.
        pa.default_memory_pool().release_unused()


def _pieces(
    docs: pa.RecordBatch, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_indices, chunk_indices = expand_lengths(-(-token_counts // capacity))
    lengths = np.minimum(token_counts[doc_indices] - chunk_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc": docs["doc"].take(doc_indices),
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": chunk_indices * capacity,
            "length": lengths,
            "doc_tokens": token_counts[doc_indices],
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
    )


def _decode_token_ids(ids: pa.Array) -> pa.Array:
    data, offsets = concat_bytes(ids)
    return pa.ListArray.from_arrays(
        (offsets // ID_TYPE.itemsize).astype(np.int32),
        data.view(ID_TYPE).astype(np.int32),
    )
