"""Cycle-safe traversal of graphs and hierarchies of arbitrary depth.

Each iteration is materialized to shared storage. This truncates the query plan and limits recomputation after an
executor failure to one iteration.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.operators.ordering import number_rows

Fold = Callable[[Column, Column], Column]

JUMPS_PER_PASS = 3
# Increase the stride only if the ratio of node pairs at that distance to edges does not exceed this limit.
MAX_JUMPS_PER_EDGE = 4


def topmost(upper: Column, _: Column) -> Column:
    """Return the ancestor's value, so that folding a path yields the value of its root."""
    return upper


def fold_ancestors(
    rows: DataFrame, key: str, parent_key: str, folds: Mapping[str, Fold]
) -> DataFrame:
    """Fold columns along each row's ancestor path, following ``parent_key`` until it is null or matches no row.

    The result has ``key``, the path's ``root``, the ``depth`` in edges, and each folded column. A fold combines the
    values of an upper (closer to the root) and a lower path segment and must be associative. Rows whose path
    reaches a cycle are dropped.

    Uses pointer jumping: each row points to its first ancestor not yet folded and merges in that ancestor's
    segment. Segments grow fourfold per iteration, so a path of a million edges takes ten iterations.
    """
    state = rows.select(
        key,
        F.col(parent_key).alias("_next"),
        F.col(key).alias("root"),
        F.lit(0).alias("depth"),
        *folds,
    )
    all_folds = {
        "root": topmost,
        "depth": lambda upper, lower: upper + lower + 1,
        **folds,
    }
    has_ancestor = F.col("_next") == F.col(f"_upper_{key}")
    updated_cols = [
        F.when(has_ancestor, fold(F.col(f"_upper_{name}"), F.col(name)))
        .otherwise(F.col(name))
        .alias(name)
        for name, fold in all_folds.items()
    ]
    updated_cols.append(F.when(has_ancestor, F.col("_upper__next")).alias("_next"))
    # Join resolved rows to themselves to avoid skew: null join keys would all shuffle to one partition.
    join_condition = F.coalesce("_next", key) == F.col(f"_upper_{key}")

    unresolved_count = None
    while True:
        ancestors = state.toDF(*(f"_upper_{name}" for name in state.columns))
        for _ in range(JUMPS_PER_PASS):
            state = state.join(ancestors, join_condition, "left").select(
                key, *updated_cols
            )
        previous_count = unresolved_count
        state, unresolved_count = storage.materialize_with_metric(
            state, F.count("_next")
        )
        # Each iteration resolves at least one row while acyclic paths remain, so no progress means only cycles remain.
        if unresolved_count in (0, previous_count):
            return state.where("_next IS NULL").drop("_next")


def flatten_hierarchy(
    rows: DataFrame,
    key: str,
    parent_key: str,
    position_col: str,
    group_by: Sequence[str] = (),
    folds: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Return rows reachable from a root, with ``depth``, a ``path`` of keys and a depth-first ``tree_position``.

    A root has no parent. Siblings are ordered by ``position_col``, nulls last, and then by key. Rows inherit the
    ``group_by`` columns from their root and are numbered from 1 within each group.
    """
    sort_key = F.struct(F.col(position_col).isNull(), position_col, key)
    seeded = rows.withColumns(
        {
            "path": F.array(key),
            "_places": F.array(sort_key),
            "_is_rooted": F.col(parent_key).isNull(),
        }
    )
    inherited = dict.fromkeys([*group_by, "_is_rooted"], topmost)
    folded = fold_ancestors(
        seeded,
        key,
        parent_key,
        {"path": F.concat, "_places": F.concat, **inherited, **(folds or {})},
    )
    numbered = number_rows(
        folded.where("_is_rooted"), group_by, ["_places"], "tree_position", start=1
    )
    return numbered.drop("_places", "_is_rooted")


def downstream_reach(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Compute each ``node``'s out-degree (``direct_count``), number of other reachable nodes
    (``downstream_count``) and maximum shortest-path distance to them (``max_distance``), ignoring self-loops.

    Nodes get sequential IDs, and the nodes reached at each distance are stored as bitsets of 64-bit words rather
    than as pairs. Each new shortest path is a jump of exactly ``stride`` edges followed by a known path, so each
    iteration extends the search depth by ``stride``. The stride grows to the current depth while there are few
    such jumps, which traverses long chains in few iterations, and stays small where high-degree nodes produce
    many. Each iteration materializes only the newly found distances.
    """
    links = edges.select(
        F.col(source_col).alias("node"), F.col(target_col).alias("_to")
    ).dropna()
    nodes = number_rows(
        links.select(F.explode(F.array("node", "_to")).alias("node")).distinct(),
        [],
        ["node"],
        "_id",
    )
    self_layer = nodes.selectExpr(
        "*",
        "_id div 64 AS _word",
        "shiftleft(1L, int(_id % 64)) AS _bits",
        "0 AS _distance",
    )
    target_bits = self_layer.selectExpr(
        "node AS _to", "_word", "_bits", "1 AS _distance"
    )
    neighbors = _merge_bitsets(
        links.where("node <> _to").join(nodes, "node").join(target_bits, "_to")
    )
    layers, edge_count = storage.materialize_with_metric(
        neighbors.unionByName(self_layer.drop("node")), _count_reached_at(1)
    )

    depth, stride, frontier_size = 1, 1, edge_count
    while frontier_size:
        if frontier_size <= MAX_JUMPS_PER_EDGE * edge_count:
            stride = depth
        discovered = _expand_frontier(layers, depth, stride).where(
            F.col("_distance") > depth
        )
        new_layers, frontier_size = storage.materialize_with_metric(
            discovered, _count_reached_at(depth + stride)
        )
        layers = layers.unionByName(new_layers)
        depth = depth + stride

    totals = layers.groupBy("_id").agg(
        _count_reached_at(1).alias("direct_count"),
        (F.sum(F.bit_count("_bits")) - 1).alias("downstream_count"),
        F.max("_distance").alias("max_distance"),
    )
    return nodes.join(totals, "_id").drop("_id")


def _expand_frontier(layers: DataFrame, depth: int, stride: int) -> DataFrame:
    set_bits = "filter(sequence(_word * 64, _word * 64 + 63), id -> bit_get(_bits, int(id % 64)) = 1)"
    jumps = layers.where(F.col("_distance") == stride).selectExpr(
        "_id", f"explode({set_bits}) AS _via"
    )
    suffixes = layers.where(F.col("_distance") > depth - stride).withColumnRenamed(
        "_id", "_via"
    )
    candidates = _merge_bitsets(
        jumps.join(suffixes, "_via").withColumn(
            "_distance", F.col("_distance") + stride
        )
    )
    window = (
        Window.partitionBy("_id", "_word")
        .orderBy("_distance")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unvisited_bits = F.col("_bits").bitwiseAND(
        F.bitwise_not(F.coalesce(F.bit_or("_bits").over(window), F.lit(0)))
    )
    return (
        layers.unionByName(candidates)
        .withColumn("_bits", unvisited_bits)
        .where("_bits <> 0")
    )


def _merge_bitsets(bitsets: DataFrame) -> DataFrame:
    return bitsets.groupBy("_id", "_word", "_distance").agg(
        F.bit_or("_bits").alias("_bits")
    )


def _count_reached_at(distance: int) -> Column:
    return F.sum(
        F.when(F.col("_distance") == distance, F.bit_count("_bits")).otherwise(0)
    )
