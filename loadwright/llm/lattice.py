"""Find the minimum-cost path through a lattice, breaking ties by the lexicographically smallest label sequence.

A lattice is a sequence of *steps*. All steps share the same arcs over a small set of states, with their own cost and
label for each arc. The remaining cost from each node identifies the arcs on a shortest path. Prefix doubling then ranks
those arcs' nodes by their smallest label prefixes of length 1, 2, 4, ... The ranks select one arc per node, and pointer
jumping reconstructs the path.

Tasks process *blocks* of steps. A multi-block lattice is first condensed: each block becomes one step whose arcs are
its best state-to-state transitions, labeled by rank. Decoding that lattice gives each block's entry and exit states.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright import storage
from loadwright.llm import arrays
from loadwright.operators.joins import join_lookup

INFINITE_COST = 2**61


class Lattice(NamedTuple):
    """The topology and weight function of a lattice. Paths run from the first state to the last.

    ``heads`` holds the target state of each state's arcs. The target is in the next step if the arc ``advances``, and
    in the same step otherwise. ``weigh`` returns the costs and positive labels for a batch of steps, indexed by step,
    state and arc. Non-advancing arcs must have a positive cost.
    """

    heads: np.ndarray
    advances: np.ndarray
    weigh: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def decode_short_paths(
    steps: DataFrame, key: str, lattice: Lattice, block: int
) -> DataFrame:
    """Return one row per arc on the best path for each ``key``.

    Each key must have at most ``block`` steps, all in one partition, with a zero-based ``position``. Output rows have
    the step's columns, the source ``state``, the ``arc`` index within that state, its ``cost``, and ``step``, which
    starts at 0 and increases along the path.
    """
    endpoints = {"entry": F.lit(0), "exit": F.lit(len(lattice.heads) - 1)}
    return _decode_partitions(steps.withColumns(endpoints), key, lattice, block)


def decode_long_paths(
    steps: DataFrame,
    key: str,
    lattice: Lattice,
    block: int,
    materialize: storage.Materializer,
) -> DataFrame:
    """Like ``decode_short_paths``, but for any length. ``lattice.weigh`` must not depend on the ``payload`` column."""
    n_states = len(lattice.heads)
    schema = _extend_schema(
        steps.select(key), "position bigint, costs array<bigint>, labels array<bigint>"
    )
    partitioned = (
        steps.drop("payload")
        .repartition(key, _block_number(block))
        .sortWithinPartitions(key, "position")
    )
    blocks = materialize(
        partitioned.mapInArrow(
            partial(_compute_block_transitions, key, lattice, block), schema
        )
    )

    condensed = Lattice(
        np.tile(np.arange(n_states), (n_states, 1)),
        np.ones(n_states, bool),
        partial(_unpack_transition_matrices, n_states),
    )
    if blocks.where(F.col("position") >= block).isEmpty():
        block_paths = decode_short_paths(blocks.repartition(key), key, condensed, block)
    else:
        block_paths = decode_long_paths(blocks, key, condensed, block, materialize)
    endpoints = block_paths.select(key, "position", "state", "arc").toDF(
        key, "block", "entry", "exit"
    )
    with_endpoints = join_lookup(
        steps,
        endpoints,
        {key: F.col(key), "block": _block_number(block)},
        nulls_match=True,
    )
    return _decode_partitions(
        with_endpoints.repartition(key, _block_number(block)), key, lattice, block
    )


def _block_number(block: int) -> Column:
    return F.expr(f"position div {block:d}")


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def _decode_partitions(
    steps: DataFrame, key: str, lattice: Lattice, block: int
) -> DataFrame:
    schema = _extend_schema(steps, "state bigint, arc bigint, cost bigint, step bigint")
    return steps.sortWithinPartitions(key, "position").mapInArrow(
        partial(_decode_blocks, lattice, block), schema
    )


def _decode_blocks(
    lattice: Lattice, block: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch, starts, lengths in _align_batches_to_blocks(batches, block):
        entry_states, exit_states, positions = (
            batch[name].to_numpy()[starts] for name in ("entry", "exit", "position")
        )
        costs, labels = lattice.weigh(batch)
        graph = _build_shortest_path_graph(lattice, costs, labels, lengths, exit_states)
        path_ids, offsets, arcs = _trace_best_paths(
            graph, graph.origins[np.arange(len(starts)), entry_states]
        )
        step, state, arc = (index[arcs] for index in graph.arcs)
        path_cols = {"state": state, "arc": arc, "cost": costs[step, state, arc]}
        path_cols["step"] = positions[path_ids] * len(lattice.heads) + offsets
        yield pa.record_batch(
            [*batch.take(step).columns, *path_cols.values()],
            [*batch.column_names, *path_cols],
        )


def _compute_block_transitions(
    key: str, lattice: Lattice, block: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    """Compute the cost and rank of each block's best transition between every pair of states.

    Each block is solved once per exit state, all in a single graph so that its transition ranks are comparable.
    """
    n_states = len(lattice.heads)
    for batch, starts, lengths in _align_batches_to_blocks(batches, block):
        costs, labels = (
            np.tile(values, (n_states, 1, 1)) for values in lattice.weigh(batch)
        )
        graph = _build_shortest_path_graph(
            lattice,
            costs,
            labels,
            np.tile(lengths, n_states),
            np.arange(n_states).repeat(len(starts)),
        )
        origins = (
            graph.origins.reshape(n_states, len(starts), n_states)
            .transpose(1, 2, 0)
            .reshape(len(starts), -1)
        )
        transitions = [
            pa.array(values[origins].tolist())
            for values in (graph.remaining, 1 + _rank_nodes(graph))
        ]
        block_ids = batch["position"].to_numpy()[starts] // block
        yield pa.record_batch(
            [batch[key].take(starts), block_ids, *transitions],
            [key, "position", "costs", "labels"],
        )


def _unpack_transition_matrices(
    states: int, blocks: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        blocks[name].flatten().to_numpy().reshape(-1, states, states)
        for name in ("costs", "labels")
    )


def _align_batches_to_blocks(
    batches: arrays.Batches, block: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rebatch on block boundaries, yielding each batch with the start rows and lengths of its blocks."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        starts = np.flatnonzero(buffer["position"].to_numpy() % block == 0)
        if len(starts) > 1:
            yield buffer.slice(0, starts[-1]), starts[:-1], np.diff(starts)
            buffer = buffer.slice(starts[-1])
    if buffer is not None:
        yield buffer, np.array([0]), np.array([len(buffer)])


class _ShortestPathGraph(NamedTuple):
    """The arcs on shortest paths, as (step, state, arc) indices. ``origins`` has each block's entry nodes by state."""

    arcs: tuple[np.ndarray, np.ndarray, np.ndarray]
    tails: np.ndarray
    heads: np.ndarray
    labels: np.ndarray
    remaining: np.ndarray
    origins: np.ndarray


def _build_shortest_path_graph(
    lattice: Lattice,
    costs: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    exit_states: np.ndarray,
) -> _ShortestPathGraph:
    """Build the shortest-path graph with a backward pass from the exit states, vectorized across blocks."""
    n_states = len(lattice.heads)
    stops = np.cumsum(lengths)
    block_idx, _ = arrays.expand_lengths(lengths)
    layers = np.arange(len(costs)) + block_idx
    tails = layers[:, None] * n_states + np.arange(n_states)
    heads = (layers[:, None, None] + lattice.advances) * n_states + lattice.heads
    remaining = np.full((len(costs) + len(lengths)) * n_states, INFINITE_COST)
    remaining[(layers[stops - 1] + 1) * n_states + exit_states] = 0
    for steps_from_end in range(1, lengths.max() + 1):
        step = stops[lengths >= steps_from_end] - steps_from_end
        nodes = tails[step]
        arc_costs = costs[step]
        successors = heads[step]
        while (
            (
                min_costs := (arc_costs + remaining[successors]).min(
                    axis=2, initial=INFINITE_COST
                )
            )
            < remaining[nodes]
        ).any():
            remaining[nodes] = min_costs
    total_costs = costs + remaining[heads]
    arcs = np.nonzero(
        (total_costs == remaining[tails][:, :, None]) & (total_costs < INFINITE_COST)
    )
    return _ShortestPathGraph(
        arcs,
        tails[arcs[:2]],
        heads[arcs],
        labels[arcs],
        remaining,
        tails[stops - lengths],
    )


def _rank_nodes(graph: _ShortestPathGraph) -> np.ndarray:
    """Rank nodes by their lexicographically smallest label sequence to an exit, using prefix doubling.

    In round ``k``, each node is ranked by its first ``2**k`` labels and points to the nodes reached by that prefix.
    """
    n_nodes = len(graph.remaining)
    is_sink = np.bincount(graph.tails, minlength=n_nodes) == 0
    tails, heads = (
        np.concatenate([nodes, np.flatnonzero(is_sink)])
        for nodes in (graph.tails, graph.heads)
    )
    order = np.argsort(tails, kind="stable")
    rank, is_min = _min_per_node(
        tails[order], np.pad(graph.labels, (0, is_sink.sum()))[order]
    )
    tails = tails[order[is_min]]
    heads = heads[order[is_min]]
    while not is_sink[heads].all():
        suffix_rank, is_min = _min_per_node(tails, rank[heads])
        rank = np.unique(rank * (rank.max() + 1) + suffix_rank, return_inverse=True)[1]
        out_degrees = np.bincount(tails)
        midpoints = heads[is_min]
        arc_idx, offsets = arrays.expand_lengths(out_degrees[midpoints])
        doubled_arcs = (
            tails[is_min][arc_idx] * n_nodes
            + heads[
                arrays.lengths_to_offsets(out_degrees)[midpoints[arc_idx]] + offsets
            ]
        )
        doubled_arcs.sort(kind="stable")
        tails, heads = np.divmod(doubled_arcs[arrays.changes(doubled_arcs)], n_nodes)
    return rank


def _min_per_node(
    tails: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    min_values = np.minimum.reduceat(values, np.flatnonzero(arrays.changes(tails)))
    return min_values, values == min_values[tails]


def _trace_best_paths(
    graph: _ShortestPathGraph, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trace the best paths from ``nodes``, returning each arc's path id, offset in the path and index in the graph."""
    order = np.lexsort((_rank_nodes(graph)[graph.heads], graph.labels, graph.tails))
    best_arcs = order[arrays.changes(graph.tails[order])]
    jump = np.arange(len(graph.remaining))
    arc_by_node = np.full(len(graph.remaining), -1)
    jump[graph.tails[best_arcs]], arc_by_node[graph.tails[best_arcs]] = (
        graph.heads[best_arcs],
        best_arcs,
    )
    path_ids = np.arange(len(nodes))
    offsets = np.zeros(len(nodes), np.int64)
    stride = 1
    while (has_next := arc_by_node[jump[nodes]] >= 0).any():
        path_ids = np.append(path_ids, path_ids[has_next])
        offsets = np.append(offsets, offsets[has_next] + stride)
        nodes = np.append(nodes, jump[nodes[has_next]])
        jump = jump[jump]
        stride = 2 * stride
    order = np.lexsort((offsets, path_ids))
    return path_ids[order], offsets[order], arc_by_node[nodes[order]]
