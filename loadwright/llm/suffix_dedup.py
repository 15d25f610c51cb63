"""Exact substring deduplication on bytes, using a distributed suffix array.

Only candidate spans that may contain a repeat (see ``stretches``) are sorted, using the difference-cover recursion in
``suffix_array``. Identical candidates count at most twice, since a third copy adds no new repeated strings. Adjacent
suffixes are then compared byte by byte. That comparison alone determines what is removed, never a hash match.

Within a repeat, each pair of adjacent suffixes is followed by the pair at the next position. Each such run of pairs is
compared in one step, by shuffling a single excerpt from the block of its first side to the block of the other.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm import arrays
from loadwright.llm.corpus import (
    SPAN_BYTES,
    join_with_size_check,
    merge_spans,
    add_doc_key,
    validate_range,
    collect_spans_per_document,
    select_with_results,
    workspace,
)
from loadwright.llm.stretches import find_candidate_spans
from loadwright.llm.suffix_array import BlockLayout, adjacent_suffixes
from loadwright.llm.suffix_order import order_by
from loadwright.operators.joins import join_lookup
from loadwright.session import temporary_settings

MAX_BUCKET_BYTES = 2**20
MAX_WINDOW_BYTES = 2**14

# The sort runs in waves, each covering whole ``lot`` partitions. It needs about 30 bytes of scratch space per input
# byte, so a wave of this fraction of the corpus should need about twice the corpus size. The upper bound also limits
# the samples collected to the driver.
TEXT_BYTES_PER_WAVE_BYTE = 18
MIN_WAVE_BYTES, MAX_WAVE_BYTES = 2**23, 2**31

# Each row in the sort's tables is a whole block of integers that compress poorly. Starting a Python task costs about
# as much as sorting a block, so each task processes several blocks.
_BLOCK_SPARK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.parquet.compression.codec": "uncompressed",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "parquet.column.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
_SPAN_SCHEMA = "doc binary, start bigint, end bigint"


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    max_bucket_bytes: int = 2**19,
    waves: int | None = None,
) -> DataFrame:
    """Remove every byte in a substring of ``min_length`` bytes that also starts at another position.

    All occurrences are removed, including overlapping ones and those in the same document; matches never cross document
    boundaries. Adds ``removed``, the maximal spans as ``start`` and exclusive ``end`` in UTF-8 bytes, and ``kept``, the
    remaining bytes. ``kept`` is binary because a span can end inside a multi-byte character.

    Two settings affect only the execution plan. A task sorts the suffixes of about ``max_bucket_bytes`` at a time.
    Fewer ``waves`` mean fewer Spark jobs but more scratch space; by default, wave size is based on the corpus size.

    Null and empty texts yield no bytes, and very long texts are distributed across blocks like any other. Duplicate
    rows count as copies regardless of their ids, so no tie-breaking is needed. Empty input produces empty output, and
    input columns with the same names as the result columns are overwritten.
    """
    validate_range("min_length", min_length, 1, MAX_WINDOW_BYTES)
    validate_range("max_bucket_bytes", max_bucket_bytes, 1, MAX_BUCKET_BYTES)
    if waves is not None:
        validate_range("waves", waves, 1)
    corpus = add_doc_key(docs)
    with workspace(docs.sparkSession) as store:
        candidates = store(
            find_candidate_spans(corpus, min_length, store).withColumn(
                "stretch", _digest("text")
            )
        )
        deduplicated = candidates.groupBy("lot", "text").agg(
            (F.count("*") > 1).alias("twice")
        )
        deduplicated = store(deduplicated.sortWithinPartitions("lot"))
        repeats = docs.sparkSession.createDataFrame([], _SPAN_SCHEMA).limit(0)
        for wave_filter in _build_wave_filters(corpus, deduplicated, waves):
            repeats = repeats.union(
                _find_repeat_spans(
                    deduplicated.where(wave_filter), min_length, max_bucket_bytes, store
                )
            )
        repeats = collect_spans_per_document(repeats).toDF("stretch", "spans")
        matched = join_lookup(
            candidates.selectExpr("doc", "start AS shift", "stretch"),
            repeats,
            ["stretch"],
            "inner",
        )
        exploded = matched.select("doc", "shift", F.inline("spans"))
        spans = exploded.selectExpr(
            "doc", "shift + start AS start", "shift + end AS end"
        )
        removed_spans = storage.materialize(
            collect_spans_per_document(merge_spans(spans))
        )
    spans_col = F.coalesce("spans", F.array())
    remaining_bytes = F.arrow_udf(_remove_byte_spans, "binary")(
        F.col("text").cast("binary"), spans_col
    )
    joined = join_with_size_check(
        corpus, removed_spans, "left", SPAN_BYTES * F.size("spans")
    )
    return select_with_results(joined, docs, removed=spans_col, kept=remaining_bytes)


def _build_wave_filters(
    corpus: DataFrame, candidates: DataFrame, count: int | None
) -> list[Column]:
    """Return filters that group the fixed number of ``lot`` partitions into waves of roughly equal size."""
    sizes = (
        candidates.groupBy("lot").agg(F.sum(F.length("text"))).toArrow().sort_by("lot")
    )
    lot_ids, sizes = (column.to_numpy() for column in sizes.columns)
    if not len(lot_ids):
        return []
    if count is None:
        target_bytes = (
            corpus.agg(F.sum(F.octet_length("text"))).first()[0]
            // TEXT_BYTES_PER_WAVE_BYTE
        )
        count = math.ceil(
            sizes.sum() / min(max(target_bytes, MIN_WAVE_BYTES), MAX_WAVE_BYTES)
        )
    is_wave_start = arrays.changes(
        arrays.lengths_to_offsets(sizes)[:-1] // math.ceil(sizes.sum() / count)
    )
    return [
        F.col("lot").between(*bounds)
        for bounds in np.column_stack(
            [lot_ids[is_wave_start], lot_ids[np.roll(is_wave_start, -1)]]
        ).tolist()
    ]


def _find_repeat_spans(
    candidates: DataFrame, length: int, block_bytes: int, store: storage.Materializer
) -> DataFrame:
    """Find and materialize the repeated spans in deduplicated candidates. ``doc`` holds the candidate's digest."""
    spark = candidates.sparkSession
    total_bytes = candidates.agg(F.sum(F.length("text"))).first()[0]
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    with temporary_settings(spark, _BLOCK_SPARK_CONF), storage.scratch_space(
        spark
    ) as scratch_store:
        blocks, layout = _partition_into_blocks(candidates, num_blocks, scratch_store)
        pairs = adjacent_suffixes(blocks, layout, length, scratch_store)
        return store(
            merge_spans(_find_common_prefix_spans(blocks, pairs, layout, length))
        )


def _partition_into_blocks(
    candidates: DataFrame, count: int, store: storage.Materializer
) -> tuple[DataFrame, BlockLayout]:
    """Hash-partition deduplicated candidates into ``count`` blocks. Candidates are short, so blocks are balanced."""
    partitioned = candidates.withColumn(
        "block", F.pmod(F.xxhash64("text"), F.lit(count))
    ).repartition("block")
    grouped = partitioned.groupBy("block").agg(
        F.collect_list(F.struct("text", "twice")).alias("held")
    )
    blocks = grouped.selectExpr("block", "held.text AS texts", "held.twice AS twice")
    block_size = F.aggregate(
        "texts", F.lit(0), lambda total, text: total + F.length(text)
    )
    materialized, max_block_size = storage.store_with_metric(
        store,
        blocks.withColumn("digests", F.transform("texts", _digest)),
        F.max(block_size),
    )
    return materialized, BlockLayout(count, 3 * math.ceil(max_block_size / 3))


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _find_common_prefix_spans(
    blocks: DataFrame, pairs: DataFrame, layout: BlockLayout, length: int
) -> DataFrame:
    """Return the matching spans of at least ``length`` bytes on both sides of the suffix pairs."""

    def cogroup_by_block(df: DataFrame, func: partial, schema: str) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, messages: func(block.to_struct_array()[0], messages), schema
        )

    excerpt_schema = "block bigint, place bigint, doc binary, start bigint, text binary"
    excerpts = cogroup_by_block(
        pairs, partial(_extract_run_excerpts, layout, length), excerpt_schema
    )
    return cogroup_by_block(excerpts, partial(_match_excerpts, length), _SPAN_SCHEMA)


def _extract_run_excerpts(
    layout: BlockLayout, length: int, block: pa.StructScalar, pairs: pa.Table
) -> pa.Table:
    """Extract one excerpt per run of suffix pairs, keyed by the block to compare it with.

    Suffixes less than ``length`` apart are in the same candidate span, so a run never crosses a candidate boundary.
    """
    data, offsets = arrays.concat_bytes(block["texts"].values)
    source_pos, target_pos = layout.unpack(pairs["entries"], 2)[0].astype(
        np.int64, order="C"
    )
    order = order_by([target_pos - source_pos, source_pos])
    source_pos = source_pos[order]
    target_pos = target_pos[order]
    is_run_start = arrays.changes(target_pos - source_pos)
    is_run_start[1:] |= np.diff(source_pos) >= length
    start = source_pos[is_run_start] % layout.stride
    last = source_pos[np.roll(is_run_start, -1)] % layout.stride
    text = arrays.extract_byte_ranges(data, start, last + length)
    columns = [
        *np.divmod(target_pos[is_run_start], layout.stride),
        *_to_span_offsets(block, offsets, start),
        text,
    ]
    return pa.table(columns, ["block", "place", "doc", "start", "text"])


def _match_excerpts(
    length: int, block: pa.StructScalar, excerpts: pa.Table
) -> pa.Table:
    data, offsets = arrays.concat_bytes(block["texts"].values)
    (excerpt_bytes, bounds), target_start = (
        arrays.concat_bytes(excerpts["text"].combine_chunks()),
        excerpts["place"].to_numpy(),
    )
    is_mismatch = (
        excerpt_bytes
        != arrays.concat_bytes(
            arrays.extract_byte_ranges(
                data, target_start, target_start + np.diff(bounds)
            )
        )[0]
    )
    split_points = np.unique(
        np.concatenate(
            [bounds, np.flatnonzero(is_mismatch), np.flatnonzero(is_mismatch) + 1]
        )
    )
    is_match = (np.diff(split_points) >= length) & ~is_mismatch[split_points[:-1]]
    match_start = split_points[:-1][is_match]
    match_len = np.diff(split_points)[is_match]
    excerpt_idx = np.searchsorted(bounds, match_start, "right") - 1
    shift = match_start - bounds[excerpt_idx]
    source_side = (
        excerpts["doc"].take(excerpt_idx),
        excerpts["start"].to_numpy()[excerpt_idx] + shift,
    )
    sides = [
        source_side,
        _to_span_offsets(block, offsets, target_start[excerpt_idx] + shift),
    ]
    return pa.concat_tables(
        pa.table({"doc": doc, "start": start, "end": start + match_len})
        for doc, start in sides
    )


def _to_span_offsets(
    block: pa.StructScalar, offsets: np.ndarray, places: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Map each index in a block to the digest of its candidate span and its offset within that span."""
    candidate_idx = np.searchsorted(offsets, places, "right") - 1
    return block["digests"].values.take(candidate_idx), places - offsets[candidate_idx]


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: bytes, doc_spans: list[dict]) -> bytes:
        gaps = zip(
            [0, *(span["end"] for span in doc_spans)],
            [*(span["start"] for span in doc_spans), len(text)],
            strict=True,
        )
        return b"".join(text[start:end] for start, end in gaps)

    return pa.array(
        [
            remove_spans(text.as_py() or b"", doc_spans.as_py())
            for text, doc_spans in zip(texts, spans, strict=True)
        ],
        pa.binary(),
    )
