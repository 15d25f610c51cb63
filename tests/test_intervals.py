"""Tests for interval joins and merges, using a nested-loop join as the reference."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.operators import intervals
from loadwright.operators.intervals import OverlapCondition, find_overlapping_pairs
from loadwright.plans.load_modes import MergeOnOverlap
from tests.support import parse_timestamp, bag, make_df, physical_plan

JOIN_CONDITIONS = [
    "target.tag IS NULL",
    "target.tag = source.tag",
    "target.tag + source.tag > 4",
]


def random_intervals(seed: int, count: int) -> list[tuple]:
    """Generate clustered intervals of varied length, with a hot start value and null, reversed or infinite bounds."""
    rng, rows = random.Random(seed), []
    for row_id in range(count):
        start = rng.choice(
            [7.0, float(rng.randrange(300)), rng.gauss(50, 0.01), rng.random() * 10**6]
        )
        end = start + rng.choice(
            [0, 0, -1, 1, 0.001, 5, 40, 10**3, rng.choice([10**6, 1e308 * 10])]
        )
        bounds = rng.choice([(start, end)] * 20 + [(None, end), (start, None)])
        rows.append((row_id, *bounds, rng.choice([None, 1, 2, 3])))
    return rows


@pytest.mark.parametrize("source_bounds", ["low", ("low", "high")])
@pytest.mark.parametrize("target_bounds", ["low", ("target.low", "target.high")])
def test_overlapping_pairs_match_reference_without_nested_loop_join(
    target_bounds, source_bounds
):
    def get_valid_intervals(rows, bounds):
        normalized_rows = [
            (row_id, low, low if bounds == "low" else high, tag)
            for row_id, low, high, tag in rows
        ]
        return [
            row for row in normalized_rows if None not in row[1:3] and row[1] <= row[2]
        ]

    target_rows = random_intervals(1, 1400)
    source_rows = random_intervals(2, 100)
    expected = [
        (target_id, source_id)
        for target_id, low, high, target_tag in get_valid_intervals(
            target_rows, target_bounds
        )
        for source_id, start, end, source_tag in get_valid_intervals(
            source_rows, source_bounds
        )
        if low <= end
        and start <= high
        and (target_tag in (None, source_tag) or target_tag + (source_tag or 0) > 4)
    ]
    schema_suffix = "int, low double, high double, tag int"
    input_dfs = make_df(f"_target_id {schema_suffix}", *target_rows), make_df(
        f"_source_id {schema_suffix}", *source_rows
    )
    pairs_df = find_overlapping_pairs(
        *input_dfs, OverlapCondition(target_bounds, source_bounds, JOIN_CONDITIONS)
    )
    assert sorted(map(tuple, pairs_df.collect())) == expected
    assert "Cartesian" not in physical_plan(
        pairs_df
    ) and "NestedLoop" not in physical_plan(pairs_df)


def test_cell_assignment_splits_hot_key_and_limits_interval_replication(spark):
    points_df = spark.range(60_000).selectExpr(
        "id AS _target_id", "if(id % 3 = 0, 500, id) AS _target_start"
    )
    intervals_df = spark.range(17).selectExpr(
        "id", "400L AS _source_start", "400 + shiftleft(1L, int(id)) AS _source_end"
    )
    points_df, intervals_df = intervals._assign_cells(
        points_df, "target", intervals_df, "source"
    )
    assert (
        points_df.groupBy("_target_cell").count().agg(F.max("count")).first()[0]
        < 60_000 / 8
    )
    assert intervals_df.groupBy("id").count().agg(F.max("count")).first()[0] <= 8 * 8


def test_merge_on_overlap_updates_inserts_and_records_conflicts(warehouse):
    events = [("one", parse_timestamp("2024-03-10 02:30"), 0)] * 2 + [
        ("edge", parse_timestamp("2024-03-12"), 0),
        ("none", None, 0),
    ]
    table = warehouse.table(
        "t", initial=make_df("name string, time timestamp_ntz, period int", *events)
    )
    day_ranges = [(10, 12), (12, 13), (20, 21), (13, 9)]
    periods = [
        (period_id, date(2024, 3, first), date(2024, 3, last))
        for period_id, (first, last) in enumerate(day_ranges, 1)
    ]
    mode = MergeOnOverlap(
        overlap=OverlapCondition("time", ("first", "last")), update=["period"]
    )
    write_result = mode.write(
        table, make_df("period int, first date, last date", *periods)
    )
    assert bag(table.last_load(), "name", "period", "_matches", "_action") == [
        (None, 3, 0, "inserted"),
        (None, 4, 0, "inserted"),
        ("edge", 0, 2, "conflict"),
        ("none", 0, 0, "kept"),
        *[("one", 1, 1, "updated")] * 2,
    ]
    assert (write_result.inserted, write_result.updated) == (2, 2)
    conflicts_df = warehouse.read("t_conflicts").select(
        F.get_json_object("target_row", "$.name"), "period"
    )
    assert bag(conflicts_df) == [("edge", 1), ("edge", 2)]


def test_string_bounds_raise_configuration_error():
    with pytest.raises(ConfigurationError, match="not string"):
        find_overlapping_pairs(
            make_df("_target_id int, a string"),
            make_df("_source_id int, b string"),
            OverlapCondition("a", ("b", "b")),
        )
