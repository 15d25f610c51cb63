"""Find candidate positions of duplicate text in a corpus with a hash join on fingerprints.

There can be one fingerprint per word, far too many to shuffle as individual rows. Tasks therefore pack them into binary
values by bucket, and each bucket's task probes them against an index of its distinct reference fingerprints.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm.arrays import (
    Batches,
    to_binary_array,
    changes,
    concat_bytes,
    slice_batches,
)

# Scaling the bucket count with the text size keeps each bucket's index size independent of the corpus size.
TEXT_BYTES_PER_BUCKET = 8 * 2**20
# A fingerprint with more occurrences than this in one batch slice is sent to its bucket's build phase only once.
MAX_LOCAL_COPIES = 8

_ENTRY_DTYPE = np.dtype(
    [("key", "<u4"), ("position", "<i4"), ("doc", "<i8"), ("frequent", "?")]
)
# Each bucket builds its index, probes it, and finally emits the references that were matched.
_PHASES = _BUILD, _PROBE, _RECALL = range(3)


class Anchors(NamedTuple):
    """Fingerprints of a batch of texts, each with its text index (``owner``), position and reference flag."""

    owner: np.ndarray
    position: np.ndarray
    fingerprint: np.ndarray
    is_reference: np.ndarray


def find_anchor_hits(
    corpus: DataFrame,
    anchors_of: Callable[[pa.Array], Anchors],
    materialize: storage.Materializer,
) -> DataFrame:
    """Return ``doc``, ``text`` and ``hits`` for documents with at least one hit.

    ``hits`` holds the sorted positions of all anchors whose fingerprint occurs at least twice, at least once as a
    reference. It may include false positives, so the caller must compare the texts. Among anchors with the same
    fingerprint, either all are hits or none are.
    """
    spark = corpus.sparkSession
    texts = corpus.select("doc", "text")
    min_buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_BUCKET + 1
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(min_buckets, spark.sparkContext.defaultParallelism),
    )
    # Buckets are equally sized, so assigning the same number to each partition balances better than hash partitioning.
    buckets = num_partitions * math.ceil(min_buckets / num_partitions)
    packed = texts.mapInArrow(
        partial(_pack_entries, anchors_of, buckets),
        "bucket bigint, phase bigint, entries binary",
    )
    sorted_entries = packed.repartitionById(
        num_partitions, F.col("bucket").cast("int")
    ).sortWithinPartitions("bucket", "phase")
    hits = sorted_entries.mapInArrow(_probe_buckets, "doc bigint, position int")
    return texts.join(
        materialize(
            hits.groupBy("doc").agg(
                F.sort_array(F.collect_list("position")).alias("hits")
            )
        ),
        "doc",
    )


def _pack_entries(
    anchors_of: Callable[[pa.Array], Anchors], buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        text_index, position, fingerprint, is_reference = anchors_of(batch["text"])
        codes, uniques = pd.factorize(fingerprint)
        is_frequent = np.bincount(codes)[codes] > MAX_LOCAL_COPIES
        representatives = np.zeros(len(uniques), np.int64)
        representatives[codes] = np.arange(len(codes))

        entries = np.empty(len(codes), _ENTRY_DTYPE)
        entries["key"], entries["position"] = fingerprint.astype(np.uint32), position
        entries["doc"], entries["frequent"] = (
            batch["doc"].to_numpy()[text_index],
            is_frequent,
        )
        bucket_hashes = (fingerprint >> 32).astype(np.int64)
        # Frequent fingerprints are always hits, so their probes can be salted across buckets to avoid skew.
        salted_hashes = np.where(
            is_frequent, bucket_hashes + np.arange(len(bucket_hashes)), bucket_hashes
        )

        reference_rows = np.flatnonzero(is_reference & ~is_frequent)
        build_rows = np.concatenate(
            [reference_rows, representatives[is_frequent[representatives]]]
        )
        probe_rows = np.flatnonzero(~is_reference | is_frequent)
        routes = [
            (build_rows, bucket_hashes, _BUILD),
            (probe_rows, salted_hashes, _PROBE),
            (reference_rows, bucket_hashes, _RECALL),
        ]
        sort_keys = np.concatenate(
            [
                hashes[rows] % buckets * len(_PHASES) + phase
                for rows, hashes, phase in routes
            ]
        )
        order = np.argsort(
            sort_keys.astype(np.min_scalar_type(buckets * len(_PHASES))), kind="stable"
        )
        starts = np.flatnonzero(changes(sort_keys[order]))
        bucket, phase = np.divmod(sort_keys[order[starts]], len(_PHASES))
        values = entries.take(
            np.concatenate([build_rows, probe_rows, reference_rows])[order]
        )
        yield pa.record_batch(
            {
                "bucket": bucket,
                "phase": phase,
                "entries": to_binary_array(values, np.r_[starts, len(order)]),
            }
        )


def _probe_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
    current_bucket = None
    for bucket, phase, entries in _unpack_entries(batches):
        if bucket != current_bucket:
            current_bucket = bucket
            index = pd.Index([], np.int64)
            counts = np.zeros(0)
        keys = entries["key"].astype(np.int64)
        if phase == _BUILD:
            slots, index = index.append(pd.Index(keys)).factorize()
            counts = np.bincount(
                slots, np.concatenate([counts, 1 + entries["frequent"]])
            )
            continue
        slots = index.get_indexer(keys)
        if phase == _PROBE:
            counts[slots[slots >= 0]] += 1
            is_hit = (slots >= 0) | entries["frequent"]
        else:
            is_hit = counts[slots] > 1
        yield pa.record_batch(
            {"doc": entries["doc"][is_hit], "position": entries["position"][is_hit]}
        )


def _unpack_entries(batches: Batches) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        bucket = batch["bucket"].to_numpy()
        phase = batch["phase"].to_numpy()
        data, offsets = concat_bytes(batch["entries"])
        for start, stop in pairwise(
            [*np.flatnonzero(changes(bucket, phase)), len(batch)]
        ):
            yield bucket[start], phase[start], data[
                offsets[start] : offsets[stop]
            ].view(_ENTRY_DTYPE)
