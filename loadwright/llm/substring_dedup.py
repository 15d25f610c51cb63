"""Remove repeated word sequences using fixed-block anchors, following Bentley and McIlroy (1999).

Each text is split into blocks of half a window, so every window contains a complete block. The blocks are indexed, and
the index is probed with every n-gram of the same length. Each hit is shuffled to its block's bucket with its context
words, then extended in both directions against earlier hits. Extensions on one diagonal merge into maximal repeats.

A window with several hits is assigned to the hit with the minimum hash, which is the same in every occurrence of the
window. Hits of a block that is too frequent for one task are split into individual windows and deduplicated map-side,
so only the text of each task's first occurrences is shuffled.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm import arrays
from loadwright.llm.anchors import Anchors, find_anchor_hits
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

MAX_BUCKET_HITS = 2048

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_REPEAT_SCHEMA = "doc bigint, start bigint, end bigint, source bigint, shift bigint"
# ``at`` is the block's word offset. ``text`` covers the hit's assigned windows and has ``lead`` words before the block.
_HIT_SCHEMA = "doc bigint, at bigint, lead bigint, bucket bigint, text string"


@dataclass(frozen=True)
class _WindowLayout:
    """Window, block and margin sizes in words. The margin is how far a window can extend beyond a block."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def margin(self) -> int:
        return self.window - self.block


def remove_repeated_words(
    docs: DataFrame, window: int = 20, max_bucket_hits: int = MAX_BUCKET_HITS
) -> DataFrame:
    """Remove from ``text`` every word in a sequence of ``window`` words that also starts at an earlier position.

    Earlier means in a document with a smaller id, or at a lower offset in the same one, so the first occurrence is
    kept. Words are split on ASCII whitespace and compared exactly; retained words keep their whitespace. Adds
    ``n_words`` (counted before removal) and ``n_removed``. ``max_bucket_hits`` affects only the execution plan.

    Null and empty texts have no words and are unchanged; very long texts are searched in full. Rows with the same id
    are ordered by the MD5 of their text and null ids sort last, so one copy of a duplicate row stays intact. Empty
    input produces empty output, and input columns with the same names as the result columns are overwritten.
    """
    corpus = add_doc_key(docs)
    with workspace(docs.sparkSession) as store:
        removed_spans = storage.materialize(
            collect_spans_per_document(
                merge_spans(_find_repeat_spans(corpus, window, max_bucket_hits, store))
            )
        )
    remove_spans_udf = F.arrow_udf(
        _remove_word_spans, "text binary, n_words bigint, n_removed bigint"
    )
    joined = join_with_size_check(
        corpus, removed_spans, "left", SPAN_BYTES * F.size("spans")
    )
    joined = joined.withColumn(
        "cut", remove_spans_udf(F.col("text").cast("binary"), "spans")
    )
    counts = {name: F.col("cut")[name] for name in ("n_words", "n_removed")}
    return select_with_results(
        joined, docs, text=F.col("cut.text").cast("string"), **counts
    )


def find_repeats(
    docs: DataFrame, window: int = 20, max_bucket_hits: int = MAX_BUCKET_HITS
) -> DataFrame:
    """Return the exact repeats of at least ``window`` words that ``remove_repeated_words`` would remove.

    The words of ``doc_id`` in ``[start, end)`` match those of ``source_id`` starting at ``source_start``. A repeat
    extends for as long as that source is the first occurrence of its windows.
    """
    corpus = add_doc_key(docs)
    with workspace(docs.sparkSession) as store:
        repeats = storage.materialize(
            _find_repeat_spans(corpus, window, max_bucket_hits, store)
        )
    sources = corpus.select(
        F.col("doc").alias("source"), F.col("doc_id").alias("source_id")
    )
    with_ids = repeats.join(corpus.select("doc", "doc_id"), "doc").join(
        sources, "source"
    )
    return with_ids.selectExpr(
        "doc_id", "start", "end", "source_id", "start + shift AS source_start"
    )


def _find_repeat_spans(
    corpus: DataFrame, window: int, max_bucket_hits: int, store: storage.Materializer
) -> DataFrame:
    validate_range("window", window, 1)
    shape = _WindowLayout(window)
    anchor_hits = find_anchor_hits(
        corpus, partial(_block_and_probe_anchors, shape.block), store
    )
    hits = store(anchor_hits.mapInArrow(partial(_add_hit_context, shape), _HIT_SCHEMA))
    skewed_buckets = store(
        hits.groupBy("bucket")
        .count()
        .where(F.col("count") > max_bucket_hits)
        .hint("rebalance")
    )
    rebucketed = hits.join(skewed_buckets, "bucket", "left").mapInArrow(
        partial(_split_skewed_buckets, shape),
        f"{_HIT_SCHEMA}, source bigint, shift bigint",
    )
    partitioned = rebucketed.repartition("bucket").sortWithinPartitions(
        "bucket", "doc", "at"
    )
    return merge_spans(
        partitioned.mapInArrow(partial(_extend_hits, shape), _REPEAT_SCHEMA),
        "source",
        "shift",
    )


def _block_and_probe_anchors(block: int, texts: pa.Array) -> Anchors:
    words = arrays.split_words(texts)
    lengths = words.value_lengths().to_numpy()
    encoded = words.values.dictionary_encode()
    fingerprints = arrays.rolling_hashes(
        arrays.xxh64(encoded.dictionary)[encoded.indices.to_numpy()], block
    )
    row_idx, position = arrays.expand_lengths(np.maximum(lengths - block + 1, 0))
    return Anchors(
        row_idx,
        position,
        fingerprints[words.offsets.to_numpy()[row_idx] + position],
        position % block == 0,
    )


def _add_hit_context(
    shape: _WindowLayout, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, arrays.SLICE_BYTES // 4):
        words = arrays.split_words(batch["text"])
        row_idx, _ = arrays.expand_lengths(batch["hits"].value_lengths().to_numpy())
        position = batch["hits"].flatten().to_numpy().astype(np.int64)
        bucket = arrays.xxh64(
            arrays.extract_phrases(words, row_idx, position, position + shape.block)
        ).view(np.int64)
        hit, first, last = _assign_windows(words, row_idx, position, bucket, shape)
        text = arrays.extract_phrases(words, row_idx[hit], first, last + shape.window)
        columns = {
            "doc": batch["doc"].take(row_idx[hit]),
            "at": position[hit],
            "lead": position[hit] - first,
            "bucket": bucket[hit],
        }
        yield pa.record_batch({**columns, "text": text})


def _assign_windows(
    words: pa.ListArray,
    row_idx: np.ndarray,
    position: np.ndarray,
    hashes: np.ndarray,
    shape: _WindowLayout,
) -> tuple[np.ndarray, ...]:
    """Return each hit that has the minimum hash in some window, with the starts of its first and last such windows."""
    offsets = words.offsets.to_numpy()
    order = np.argsort(hashes, kind="stable")
    ranks = np.full(offsets[-1], len(order))
    ranks[(offsets[row_idx] + position)[order]] = np.arange(len(order))
    window_row_idx, start = arrays.expand_lengths(
        np.maximum(np.diff(offsets) - shape.window + 1, 0)
    )
    min_ranks = arrays.sliding_minimum(ranks, shape.margin + 1)[
        offsets[window_row_idx] + start
    ]
    bounds = np.append(np.flatnonzero(arrays.changes(min_ranks)), len(min_ranks))
    has_hit = min_ranks[bounds[:-1]] < len(order)
    first = bounds[:-1][has_hit]
    last = bounds[1:][has_hit] - 1
    return order[min_ranks[first]], start[first], start[last]


def _split_skewed_buckets(
    shape: _WindowLayout, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    """Split hits in skewed buckets into individual windows and deduplicate them within each batch slice.

    A duplicate window is emitted with null text, and with ``source`` and ``shift`` pointing to its first occurrence.
    """
    names = ["doc", "at", "lead", "bucket", "text", "source", "shift"]
    for batch in arrays.slice_batches(batches):
        unskewed, skewed = batch.filter(batch["count"].is_null()), batch.filter(
            batch["count"].is_valid()
        )
        nulls = pa.nulls(len(unskewed), pa.int64())
        yield pa.record_batch(
            [*unskewed.select(names[:-2]).columns, nulls, nulls], names
        )
        if not len(skewed):
            continue
        skewed = skewed.sort_by([("doc", "ascending"), ("at", "ascending")])
        words = arrays.split_words(skewed["text"])
        row_idx, offset = arrays.expand_lengths(
            words.value_lengths().to_numpy() - shape.window + 1
        )
        doc, position, lead = (
            skewed[name].to_numpy()[row_idx] for name in ("doc", "at", "lead")
        )
        start = position - lead + offset
        text = arrays.extract_phrases(words, row_idx, offset, offset + shape.window)
        first = _first_occurrence_indices(text)
        is_duplicate = first < np.arange(len(first))
        bucket = np.where(is_duplicate, doc, arrays.xxh64(text).view(np.int64))
        text = text.take(pa.array(first, mask=is_duplicate))
        yield pa.record_batch(
            [
                doc,
                start,
                np.zeros_like(start),
                bucket,
                text,
                doc[first],
                start[first] - start,
            ],
            names,
        )


def _extend_hits(
    shape: _WindowLayout, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    """Extend hits against earlier hits to form repeat spans. Input must be sorted by bucket, document and position.

    When a bucket spans batches, only the hits that can be a source are carried over.
    """
    carryover = []
    for batch in arrays.slice_batches(batches, arrays.SLICE_BYTES // 4):
        duplicates = batch.filter(batch["text"].is_null())
        start = duplicates["at"].to_numpy()
        yield _to_repeat_batch(
            duplicates["doc"],
            start,
            start + shape.window,
            duplicates["source"],
            duplicates["shift"],
        )
        if len(duplicates) == len(batch):
            continue
        hits = pa.concat_batches([*carryover, batch.filter(batch["text"].is_valid())])
        doc, position, lead, bucket = (
            hits[name].to_numpy() for name in ("doc", "at", "lead", "bucket")
        )
        word_ids = _align_hits(
            arrays.split_words(hits["text"]), shape.margin - lead, shape
        )
        hit, source = _find_earliest_sources(word_ids, shape)
        is_new = (source < hit) & (hit >= sum(map(len, carryover)))
        carryover = [hits.take(np.unique(source[bucket[source] == bucket[-1]]))]
        hit, source = hit[is_new], source[is_new]
        matches = word_ids[hit] == word_ids[source]
        forward_len = np.logical_and.accumulate(matches[:, shape.margin :], axis=1).sum(
            axis=1
        )
        backward_len = np.logical_and.accumulate(
            matches[:, : shape.margin][:, ::-1], axis=1
        ).sum(axis=1)
        yield _to_repeat_batch(
            doc[hit],
            position[hit] - backward_len,
            position[hit] + forward_len,
            doc[source],
            position[source] - position[hit],
        )


def _to_repeat_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["doc", "start", "end", "source", "shift"])


def _align_hits(
    words: pa.ListArray, left_padding: np.ndarray, shape: _WindowLayout
) -> np.ndarray:
    """Build a matrix of word ids with one row per hit and all blocks in the same columns. Padding never matches."""
    word_ids = np.repeat(
        -1 - np.arange(len(words), dtype=np.int32)[:, None],
        shape.margin + shape.window,
        axis=1,
    )
    row_idx, position = arrays.expand_lengths(words.value_lengths().to_numpy())
    word_ids[row_idx, left_padding[row_idx] + position] = (
        words.values.dictionary_encode().indices.to_numpy()
    )
    return word_ids


def _find_earliest_sources(
    word_ids: np.ndarray, shape: _WindowLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return (hit, source) row pairs, where the source is the first row containing one of the hit's windows.

    Using only the first row containing the block would miss repeats: its context may differ where a later row matches.
    """
    pairs = []
    for column in range(shape.margin + 1):
        window_words = word_ids[:, column : column + shape.window]
        rows = np.flatnonzero((window_words[:, 0] >= 0) & (window_words[:, -1] >= 0))
        windows = arrays.to_binary_array(
            window_words[rows].ravel(), np.arange(len(rows) + 1) * shape.window
        )
        pairs.append(rows * len(word_ids) + rows[_first_occurrence_indices(windows)])
    return np.divmod(np.unique(np.concatenate(pairs)), len(word_ids))


def _first_occurrence_indices(values: pa.Array) -> np.ndarray:
    codes = values.dictionary_encode().indices.to_numpy()
    return np.unique(codes, return_index=True)[1][codes]


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: bytes | None, doc_spans: list[dict] | None) -> tuple:
        if not doc_spans:
            return text, len((text or b"").split()), 0
        words = _WORD_AND_SPACE.findall(text)
        gaps = zip(
            [0, *(span["end"] for span in doc_spans)],
            [*(span["start"] for span in doc_spans), len(words)],
            strict=True,
        )
        remaining_text = b"".join(b"".join(words[start:end]) for start, end in gaps)
        return (
            remaining_text,
            len(words),
            sum(span["end"] - span["start"] for span in doc_spans),
        )

    results = [
        remove_spans(text.as_py(), doc_spans.as_py())
        for text, doc_spans in zip(texts, spans, strict=True)
    ]
    return pa.array(
        results,
        pa.struct(
            {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
        ),
    )
