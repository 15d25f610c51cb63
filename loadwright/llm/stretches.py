"""Find candidate spans that may contain repeated substrings, so that suffix sorting can skip the rest of the corpus.

Only the leading bytes of a suffix, its *window*, are compared. Equal windows have the same minimizer: the minimum hash
of their substrings of a fixed seed length. Adjacent windows usually share a minimizer and form one *segment*. A segment
whose minimizer occurs nowhere else cannot contain a repeat. The remaining segments are merged into *spans*.

Spans are partitioned into hash *buckets* (the ``lot`` column) that can be sorted independently. A segment's bucket is
derived from the first document containing its minimizer, so equal windows always share a bucket and a copied passage
stays in one span.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm import arrays
from loadwright.llm.anchors import Anchors, find_anchor_hits
from loadwright.llm.corpus import SPAN_BYTES, join_with_size_check
from loadwright.operators.joins import join_lookup

NUM_HASH_BUCKETS = 2**16

# Approximate number of segments per span. Span boundaries are content-defined by the minimizer hash, so
# near-duplicates share most of their spans.
_SEGMENTS_PER_SPAN = 16
_MAX_SPAN_WINDOWS = 2**15
# Number of bytes hashed at a time, small enough to keep the arrays in the CPU cache.
_BLOCK_BYTES = 2**15


def find_candidate_spans(
    corpus: DataFrame, length: int, store: storage.Materializer
) -> DataFrame:
    """Return spans (``doc``, ``start``, binary ``text``, ``lot``) that cover every repeated window exactly once."""
    seed_length = max(length * 2 // 5, 1)
    hits_df = find_anchor_hits(
        corpus, partial(_minimizer_anchors, length, seed_length), store
    )
    schema = "doc bigint, start bigint, end bigint, minimizer bigint"
    segments_df = store(
        hits_df.mapInArrow(partial(_resolve_hit_segments, length, seed_length), schema)
    )
    buckets_df = segments_df.groupBy("minimizer").agg(
        F.pmod(F.xxhash64(F.min("doc")), F.lit(NUM_HASH_BUCKETS)).alias("lot")
    )
    spans_df = store(
        _merge_segments(join_lookup(segments_df, buckets_df, ["minimizer"], "inner"))
    )
    texts = join_with_size_check(
        corpus.select("doc", "text"),
        spans_df,
        "inner",
        2 * SPAN_BYTES * F.size("spans"),
    )
    return texts.mapInArrow(
        partial(_extract_span_text, length),
        "doc bigint, start bigint, text binary, lot bigint",
    )


def _merge_segments(segments_df: DataFrame) -> DataFrame:
    """Merge adjacent segments into a list of ``spans`` (ranges of window start offsets) per ``doc``.

    The size of the collected list is bounded by the document length.
    """
    window_spec = Window.partitionBy("doc").orderBy("start")
    merge_key = F.expr(f"start div {_MAX_SPAN_WINDOWS}") * NUM_HASH_BUCKETS + F.col(
        "lot"
    )
    can_merge = (F.lag("end").over(window_spec) == F.col("start")) & (
        F.lag(merge_key).over(window_spec) == merge_key
    )
    continues_span = can_merge & (F.xxhash64("minimizer") % _SEGMENTS_PER_SPAN != 0)
    marked_df = segments_df.withColumn(
        "opening", F.when(continues_span, None).otherwise(F.col("start"))
    )
    forward_filled_df = marked_df.withColumn(
        "start",
        F.max("opening").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    spans_df = forward_filled_df.groupBy("doc", "start", "lot").agg(
        F.max("end").alias("end")
    )
    return spans_df.groupBy("doc").agg(
        F.collect_list(F.struct("start", "end", "lot")).alias("spans")
    )


class _Segments(NamedTuple):
    """Runs of windows that share a minimizer. ``recurs`` flags segments in which its seed occurs more than once."""

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    minimizer: np.ndarray
    recurs: np.ndarray


def _minimizer_anchors(length: int, seed: int, texts: pa.Array) -> Anchors:
    """Return one anchor per segment, or two if the segment may contain an internal repeat."""
    data, offsets = arrays.concat_bytes(texts)
    segments = _find_segments(data, offsets, length, seed)
    doc_idx, start, _, minimizer, _ = (
        np.repeat(column, 1 + segments.recurs) for column in segments
    )
    return Anchors(
        doc_idx, start - offsets[doc_idx], minimizer, np.ones(len(doc_idx), bool)
    )


def _find_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, seed: int
) -> _Segments:
    """Split each text into segments of at most ``length`` windows, independently of the other texts."""
    change_points, minimizers, minimizer_positions = _scan_minimizers(
        data, length, seed
    )
    bounds = np.union1d(change_points, offsets)
    doc_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    run_length = np.maximum(
        np.minimum(bounds[1:], offsets[doc_idx + 1] - length + 1) - bounds[:-1], 0
    )
    run_idx, chunk_idx = arrays.expand_lengths(-(-run_length // length))
    start = bounds[run_idx] + chunk_idx * length
    n_windows = np.minimum(run_length[run_idx] - chunk_idx * length, length)
    recurs = np.searchsorted(
        minimizer_positions, start + n_windows - 1
    ) > np.searchsorted(minimizer_positions, start)
    return _Segments(
        doc_idx[run_idx],
        start,
        n_windows,
        minimizers[np.searchsorted(change_points, start, "right") - 1],
        recurs,
    )


def _scan_minimizers(data: np.ndarray, length: int, seed: int) -> list[np.ndarray]:
    """Compute sliding-window minimizers block by block.

    Return the window offsets at which the minimizer changes, the minimizers at those offsets, and the offsets of
    windows whose first seed is their minimizer.
    """
    results = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    prev_minimizer = None
    for start in range(0, len(data) - length + 1, _BLOCK_BYTES):
        seed_hashes = arrays.rolling_hashes(
            data[start : start + _BLOCK_BYTES + length - 1], seed
        )
        minimizers = arrays.sliding_minimum(seed_hashes, length - seed + 1)
        changed = arrays.changes(minimizers)
        changed[0], prev_minimizer = prev_minimizer != minimizers[0], minimizers[-1]
        is_minimizer = seed_hashes[: len(minimizers)] == minimizers
        results.append(
            (
                start + np.flatnonzero(changed),
                minimizers[changed],
                start + np.flatnonzero(is_minimizer),
            )
        )
    return [np.concatenate(column) for column in zip(*results, strict=True)]


def _resolve_hit_segments(
    length: int, seed: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, 8 * _BLOCK_BYTES):
        data, offsets = arrays.concat_bytes(batch["text"])
        segments = _find_segments(data, offsets, length, seed)
        hits = batch["hits"].flatten().to_numpy() + np.repeat(
            offsets[:-1], batch["hits"].value_lengths()
        )
        matched_idx = np.unique(np.searchsorted(segments.start, hits))
        doc_idx, start, n_windows, minimizer, _ = (
            column[matched_idx] for column in segments
        )
        start = start - offsets[doc_idx]
        columns = [
            batch["doc"].take(doc_idx),
            start,
            start + n_windows,
            minimizer.view(np.int64),
        ]
        yield pa.record_batch(columns, ["doc", "start", "end", "minimizer"])


def _extract_span_text(
    length: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches):
        data, offsets = arrays.concat_bytes(batch["text"])
        doc_idx, _ = arrays.expand_lengths(batch["spans"].value_lengths().to_numpy())
        start, end, bucket = (
            column.to_numpy() for column in batch["spans"].flatten().flatten()
        )
        text = arrays.extract_byte_ranges(
            data, offsets[doc_idx] + start, offsets[doc_idx] + end + length - 1
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(doc_idx),
                "start": start,
                "text": text,
                "lot": bucket,
            }
        )
