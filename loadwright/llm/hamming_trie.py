"""Self-join 64-bit fingerprints by Hamming distance using a binary trie.

The trie is traversed in node pairs. Descending to children with different bits adds one to the pair's Hamming distance,
and pairs that exceed the maximum are pruned. The trie is implicit: each node is a range of the sorted fingerprints.

The trie is dense near the root, so nothing can be pruned there. To skip those levels, each fingerprint gets
``distance + 1`` bit rotations. Any matching pair shares its leading block in at least one rotation, so traversal starts
below that block. Spark expands node pairs that are too large for one task; tasks traverse the rest to the leaves.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.llm.arrays import Batches, changes, lengths_to_offsets, rebatch_by_group
from loadwright.llm.components import merge_local_components
from loadwright.llm.corpus import validate_range
from loadwright.operators.joins import drop_listed, keep_listed

FINGERPRINT_BITS = 64
MAX_PAIR_SIZE = 50_000

# A node pair is keyed by its rotation, the smaller of its two prefixes, and the XOR of the prefixes.
_NODE_PAIR_KEY = ["rotation", "prefix", "differing"]
_LEVELS_PER_PASS = 4
_FINGERPRINT_BATCH_SIZE = 10_000
_NODE_PAIR_BATCH_SIZE = 20_000


def link_similar_fingerprints(
    fingerprints: DataFrame,
    distance: int,
    materialize: storage.Materializer,
    max_pair_size: int = MAX_PAIR_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect distinct fingerprints within Hamming ``distance``.

    The edges form the same connected components as the full set of matching pairs. Each task reduces its pairs to a
    spanning forest, so a dense cluster produces few edges.
    """
    validate_range("distance", distance, 0, FINGERPRINT_BITS - 1)
    depth = FINGERPRINT_BITS // (distance + 1)
    fingerprint = F.col("fingerprint")
    rotations = [
        F.shiftleft(fingerprint, shift).bitwiseOR(
            F.shiftrightunsigned(fingerprint, FINGERPRINT_BITS - shift)
        )
        for shift in range(0, (distance + 1) * depth, depth)
    ]
    members = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*rotations)).alias("rotation", "key")
    )
    members = members.withColumns(
        {"prefix": _prefix(depth), "differing": F.lit(0).cast("bigint")}
    )
    return _traverse_node_pairs(
        members, depth, distance, max(max_pair_size, 2), materialize
    )


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", FINGERPRINT_BITS - depth)


def _traverse_node_pairs(
    members: DataFrame,
    depth: int,
    distance: int,
    max_pair_size: int,
    materialize: storage.Materializer,
) -> DataFrame:
    """Traverse node pairs from ``depth``, recursively splitting those larger than ``max_pair_size``.

    ``members`` has one row per fingerprint for each node pair that contains it on either side.
    """
    has_both_sides = (F.col("differing") == 0) | (
        F.min(_prefix(depth)) != F.max(_prefix(depth))
    )
    sizes = members.groupBy(*_NODE_PAIR_KEY).agg(
        F.count("*").alias("size"), has_both_sides.alias("has_both_sides")
    )
    oversized = materialize(sizes.where(F.col("size") > max_pair_size))
    if oversized.isEmpty():
        return _traverse_in_partitions(members, depth, distance)
    next_depth = min(depth + _LEVELS_PER_PASS, FINGERPRINT_BITS)
    children = _expand_child_pairs(
        keep_listed(members, oversized.where("has_both_sides"), _NODE_PAIR_KEY),
        depth,
        next_depth,
        distance,
    )
    edges = _traverse_in_partitions(
        drop_listed(members, oversized, _NODE_PAIR_KEY), depth, distance
    )
    return edges.unionByName(
        _traverse_node_pairs(
            materialize(children), next_depth, distance, max_pair_size, materialize
        )
    )


def _expand_child_pairs(
    members: DataFrame, depth: int, next_depth: int, distance: int
) -> DataFrame:
    with_masks = members.withColumn(
        "flips", F.explode(F.lit(list(range(2 ** (next_depth - depth)))))
    )
    paired = with_masks.withColumn(
        "differing",
        F.shiftleft("differing", next_depth - depth).bitwiseOR(F.col("flips")),
    )
    prefix = F.least(
        _prefix(next_depth), _prefix(next_depth).bitwiseXOR(F.col("differing"))
    )
    return (
        paired.where(F.bit_count("differing") <= distance)
        .withColumn("prefix", prefix)
        .drop("flips")
    )


def _traverse_in_partitions(members: DataFrame, depth: int, distance: int) -> DataFrame:
    sorted_members = members.repartition(*_NODE_PAIR_KEY).sortWithinPartitions(
        "prefix", "rotation", "differing", "key"
    )
    return sorted_members.mapInArrow(
        partial(_link_members, depth, distance), "node bigint, other bigint"
    )


def _link_members(
    depth: int, distance: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _NODE_PAIR_KEY, _FINGERPRINT_BATCH_SIZE):
        keys = batch["key"].to_numpy().view(np.uint64)
        rotation, prefix, xor_mask = (batch[name].to_numpy() for name in _NODE_PAIR_KEY)
        start = np.flatnonzero(changes(rotation, prefix, xor_mask))
        stop = np.append(start[1:], len(keys))
        split = start + np.add.reduceat(
            (keys >> (FINGERPRINT_BITS - depth)).view(np.int64) == prefix, start
        )
        mismatches = np.bitwise_count(xor_mask[start])
        pairs = np.stack(
            [start, split, np.where(mismatches, split, start), stop, mismatches]
        )
        fingerprints, fingerprint_idx = np.unique(
            batch["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for left, right in _find_matching_leaves(keys, pairs, depth, distance):
            roots = merge_local_components(
                roots, fingerprint_idx[left], fingerprint_idx[right]
            )
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {
                "node": fingerprints[is_non_root],
                "other": fingerprints[roots[is_non_root]],
            }
        )


def _find_matching_leaves(
    keys: np.ndarray, pairs: np.ndarray, start_depth: int, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs depth-first in bounded batches, yielding the indices of matching leaves.

    Each column of ``pairs`` holds five values: the start and stop of both nodes in ``keys``, and the number of
    mismatched bits so far.
    """
    bit_prefix_sums = {
        depth: lengths_to_offsets(keys >> (FINGERPRINT_BITS - 1 - depth) & 1)
        for depth in range(start_depth, FINGERPRINT_BITS)
    }
    stack = [(start_depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        start, stop, other_start, other_stop, mismatches = pairs
        # Pair a node only with itself or a later node to avoid duplicate leaf pairs.
        is_valid = (
            (start < stop)
            & (other_start < other_stop)
            & (start <= other_start)
            & (other_stop - start > 1)
        )
        start, stop, other_start, other_stop, mismatches = pairs[
            :, is_valid & (mismatches <= distance)
        ]
        if depth == FINGERPRINT_BITS:
            yield start, other_start
            continue
        children = np.hstack(
            [
                np.stack([*child, *other_child, mismatches + (bit != other_bit)])
                for bit, child in enumerate(
                    _split_range(bit_prefix_sums[depth], start, stop)
                )
                for other_bit, other_child in enumerate(
                    _split_range(bit_prefix_sums[depth], other_start, other_stop)
                )
            ]
        )
        batch_offsets = range(0, children.shape[1], _NODE_PAIR_BATCH_SIZE)
        stack += [
            (depth + 1, children[:, offset : offset + _NODE_PAIR_BATCH_SIZE])
            for offset in batch_offsets
        ]


def _split_range(
    bit_prefix_sums: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    split = stop - (bit_prefix_sums[stop] - bit_prefix_sums[start])
    return [(start, split), (split, stop)]
