"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright import storage
from loadwright.operators.joins import join_lookup


def connected_components(
    input_edges: DataFrame, materialize: storage.Materializer
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    Each row of ``input_edges`` connects ``node`` to ``other``. Stars are built with a min aggregate and a join, so no
    task has to collect all of a node's neighbours. A chain converges in roughly a logarithmic number of iterations.
    """
    edges = materialize(
        input_edges.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")


def merge_local_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into ``roots`` with an in-memory union-find, mapping each index to its component's minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("least")
    )
    return join_lookup(edges, min_neighbours, ["other"]).select(
        "node", F.coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = join_lookup(
        edges, edges.groupBy("node").agg(F.min("other").alias("least")), ["node"]
    )
    return with_min_neighbour.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_greater)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("is_greater").alias("is_greater")
    )
    return degrees.where("is_greater AND degree > 1").count() == 0
