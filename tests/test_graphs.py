import operator
import random

import pytest

from loadwright.errors import ConfigurationError
from loadwright.operators.graphs import (
    downstream_reach,
    flatten_hierarchy,
    fold_ancestors,
)
from loadwright.operators.retention import (
    DeletionSpec,
    CascadeDependency,
    cascade_delete,
)
from tests.support import bag, make_df


def test_fold_ancestors_resolves_long_chain_and_excludes_cycle(spark):
    chain_df = spark.range(5000).selectExpr("id", "id - 1 AS parent", "1L AS weight")
    cycle_df = spark.range(10_000, 10_333).selectExpr(
        "id", "IF(id = 10000, 10100, id - 1) AS parent", "1L AS weight"
    )
    result_df = fold_ancestors(
        chain_df.union(cycle_df), "id", "parent", {"weight": operator.add}
    )
    assert bag(result_df) == [(n, 0, n, n + 1) for n in range(5000)]


def test_flatten_hierarchy_orders_nodes_depth_first():
    rows = [
        (1, None, None),
        (2, None, 5),
        (3, 2, 1),
        (4, 2, 1),
        (5, 3, 0),
        (6, 99, 0),
        (7, 7, 0),
        (8, 6, 0),
    ]
    tree_df = flatten_hierarchy(
        make_df("id int, parent int, place int", *rows), "id", "parent", "place"
    )
    assert bag(tree_df, "tree_position", "path") == [
        (1, [2]),
        (2, [2, 3]),
        (3, [2, 3, 5]),
        (4, [2, 4]),
        (5, [1]),
    ]


@pytest.mark.parametrize("max_jumps_per_edge", [0.2, 4, 1000])
def test_downstream_reach_matches_bfs_from_every_node(monkeypatch, max_jumps_per_edge):
    monkeypatch.setattr(
        "loadwright.operators.graphs.MAX_JUMPS_PER_EDGE", max_jumps_per_edge
    )
    rng = random.Random(2)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(260)] + [
        (n, 0) for n in range(150, 300)
    ]
    edges += [(400, 400), (401, None)]
    valid_edges = [edge for edge in edges if None not in edge]
    expected = []
    for origin in sorted({node for edge in valid_edges for node in edge}):
        levels, visited = [{origin}], {origin}
        while levels[-1]:
            levels.append(
                {dst for src, dst in valid_edges if src in levels[-1]} - visited
            )
            visited |= levels[-1]
        expected.append((origin, len(levels[1]), len(visited) - 1, len(levels) - 2))
    assert bag(downstream_reach(make_df("a int, b int", *edges), "a", "b")) == expected


def test_downstream_reach_handles_long_chain(spark):
    chain_df = spark.range(500).selectExpr("id AS a", "id + 1 AS b")
    assert bag(downstream_reach(chain_df, "a", "b")) == [
        (n, int(n < 500), 500 - n, 500 - n) for n in range(501)
    ]


def test_downstream_reach_handles_hub_node_and_large_cycle():
    hub_edges = [(n, 1000) for n in range(150)] + [(1000, n) for n in range(150, 300)]
    cycle_edges = [(2000 + n, 2000 + (n + 1) % 200) for n in range(200)]
    metrics_df = downstream_reach(
        make_df("a int, b int", *hub_edges, *cycle_edges), "a", "b"
    ).drop("node")
    assert bag(metrics_df.groupBy(*metrics_df.columns).count()) == [
        (0, 0, 0, 150),
        (1, 151, 2, 150),
        (1, 199, 199, 200),
        (150, 150, 1, 1),
    ]


def test_cascade_delete_propagates_through_cycle_and_keeps_orphans():
    df = make_df("id int, parent int", (1, 2), (2, 1), (3, 2), (4, 5), (5, 4), (6, 99))
    flagged_tables = cascade_delete(
        {
            "steps": DeletionSpec(
                df, "id", "id = 1", [CascadeDependency("parent", "steps")]
            )
        }
    )
    assert bag(flagged_tables["steps"].where("cause IS NOT NULL"), "id", "cause") == [
        (1, "selected"),
        (2, "cascade"),
        (3, "cascade"),
    ]


def test_tables_must_be_listed_after_their_parents():
    with pytest.raises(ConfigurationError, match="listed before"):
        cascade_delete(
            {
                "steps": DeletionSpec(
                    make_df("id int", (1,)),
                    "id",
                    dependencies=[CascadeDependency("id", "flows")],
                )
            }
        )
