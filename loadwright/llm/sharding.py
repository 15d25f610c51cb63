"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a 64-bit hash ring. A key is assigned to the first node clockwise whose shard has
spare capacity. All keys in an arc probe the same sequence of nodes, so overflow is computed from per-arc counts alone
and then joined back to the rows by their rank within the arc.
"""

import json
import math
from collections import deque
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import integer_table
from loadwright.llm.corpus import (
    allocate_by_rank,
    add_doc_key,
    validate_range,
    select_with_results,
)

# Maximum ring size. Bounds the data that is collected and broadcast, regardless of row count.
MAX_RING_NODES = 2**19


class ShardAllocation(NamedTuple):
    """Assignment of ``count`` keys of an arc, starting at ``first_rank``, to ``shard``, starting at ``first_slot``."""

    arc: int
    first_rank: int
    count: int
    shard: int
    first_slot: int


def assign_shards(
    docs: DataFrame, n_shards: int, slack: float = 0.0, virtual_nodes: int = 256
) -> DataFrame:
    """Add each document's ``shard``, its ``slot`` there (contiguous from 0) and the ``home_shard`` it hashed to.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With no slack, shard sizes differ by at
    most one. More slack keeps more rows in their home shard, so fewer move when shards or rows are added.

    The shard key is ``doc_id``; the text is ignored, even if null, empty or very long. Null is a valid key, and rows
    sharing a key overflow like any others, so duplicates cannot exceed the load bound. Ties on the ring are broken by
    id. Empty input produces empty output. Input columns with the same names as the result columns are overwritten.
    """
    validate_range("shards", n_shards, 1, MAX_RING_NODES)
    validate_range("virtual_nodes", virtual_nodes, 1, MAX_RING_NODES // n_shards)
    validate_range("slack", slack, 0)
    node_hashes, owners = zip(*build_hash_ring(n_shards, virtual_nodes), strict=True)
    corpus = add_doc_key(docs)
    keys = corpus.select(
        "doc", F.xxhash64(F.col("doc_id").cast("bigint")).alias("point")
    )
    keys = keys.withColumn("arc", _find_successor_node(F.col("point"), node_hashes))
    arc_counts = dict(keys.groupBy("arc").count().collect())
    allocations = allocate_with_bounded_loads(
        arc_counts, owners, _shard_capacities(sum(arc_counts.values()), n_shards, slack)
    )
    assigned_df = allocate_by_rank(
        keys,
        "arc",
        ["point", "doc"],
        integer_table(ShardAllocation._fields, allocations),
    ).select(
        "doc",
        F.col("shard").cast("int"),
        (F.col("first_slot") + F.col("place")).alias("slot"),
        F.get(_array_literal(owners, "int"), "arc").alias("home_shard"),
    )
    return select_with_results(
        corpus.join(assigned_df, "doc"), docs, "shard", "slot", "home_shard"
    )


def build_hash_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the nodes as (signed hash, shard) pairs in clockwise order. Adding a shard never moves existing nodes."""
    return sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}".encode()) - 2**63, shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )


def allocate_with_bounded_loads(
    arc_counts: Mapping[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> list[ShardAllocation]:
    """Allocate each arc's keys to shards without exceeding their capacities.

    Arcs advance round-robin, so a shard takes its own keys before overflow from other shards. Each allocation exhausts
    an arc or fills a shard, so the number of allocations is at most the number of arcs plus the number of shards.
    """
    loads = [0] * len(capacities)
    queue = deque((arc, arc, 0) for arc in sorted(arc_counts))
    allocations = []
    while queue:
        arc, node, n_allocated = queue.popleft()
        shard = owners[node]
        count = min(arc_counts[arc] - n_allocated, capacities[shard] - loads[shard])
        if count:
            allocations.append(
                ShardAllocation(arc, n_allocated, count, shard, loads[shard])
            )
            loads[shard] += count
        if n_allocated + count < arc_counts[arc]:
            queue.append((arc, (node + 1) % len(owners), n_allocated + count))
    return allocations


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _find_successor_node(key_hash: Column, node_hashes: Sequence[int]) -> Column:
    """Binary search for the first node at or after ``key_hash``, wrapping around at the end of the ring."""
    ring = _array_literal(node_hashes, "bigint")
    steps = F.lit(
        [2**power for power in reversed(range(len(node_hashes).bit_length()))]
    )
    insertion_idx = F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(ring, acc + step - 1) < key_hash, acc + step
        ).otherwise(acc),
    )
    return insertion_idx % len(node_hashes)


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array column from a single literal, avoiding one expression per element in the query plan."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
