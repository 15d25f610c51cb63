"""Tests for load modes, using a fixed example and random data checked against row-by-row reference implementations."""

import json
import random
from collections import defaultdict
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.errors import PySparkException

from loadwright.errors import ConfigurationError
from loadwright.operators import loads
from loadwright.operators.conditional_merge import (
    Match,
    describe_conflicts,
    merge_on_condition,
)
from tests.support import assert_same_multiset, bag, make_df, physical_plan

SOURCE_SCHEMA = "id int, val string, seq int"


@pytest.fixture
def target():
    return make_df("id bigint, val string, note string", (1, "a", "x"), (2, "b", "y"))


@pytest.fixture
def source():
    return make_df(SOURCE_SCHEMA, (2, "B", 1), (3, "C", 2), (2, "Z", 3), (3, "D", 4))


@pytest.fixture(params=[False, True], ids=["one join", "two joins"])
def upsert(request):
    return partial(loads.upsert, small_source=request.param)


def test_append(target):
    assert bag(loads.append(target, make_df("id int", (2,))))[1:] == [
        (2, None, None, "inserted"),
        (2, "b", "y", "kept"),
    ]


def test_upsert_preserves_unmapped_columns_and_is_idempotent(upsert, target, source):
    first_df = upsert(target, source, ["id"], ["seq"])
    assert bag(first_df) == [
        (1, "a", "x", "kept"),
        (2, "Z", "y", "updated"),
        (3, "D", None, "inserted"),
    ]
    second_df = upsert(first_df.drop(loads.ACTION), source, ["id"], ["seq"])
    assert bag(second_df, *target.columns) == bag(first_df, *target.columns)


def test_null_keys_match_only_when_nulls_match_is_enabled(upsert):
    target = make_df("id int, val string", (None, "a"))
    source = make_df(SOURCE_SCHEMA, (None, "b", 1), (None, "c", 2))
    assert bag(upsert(target, source, ["id"], ["seq"]), "val") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert bag(upsert(target, source, ["id"], ["seq"], nulls_match=True)) == [
        (None, "c", "updated")
    ]


def test_only_newer_ignores_stale_source_rows(upsert):
    target = make_df(SOURCE_SCHEMA, (1, "new", 5), (2, "old", 1), (3, "by hand", None))
    source = make_df(SOURCE_SCHEMA, (1, "late", 4), (2, "next", 2), (3, "first", 3))
    assert bag(
        upsert(target, source, ["id"], ["seq"], only_newer=True), "id", "val"
    ) == [
        (1, "new"),
        (2, "next"),
        (3, "first"),
    ]


def test_replace_resets_unmapped_columns(target, source):
    replaced_df = loads.replace(target, source, [["id"]], ["seq"], {"note": "'none'"})
    assert bag(replaced_df, *target.columns) == [
        (1, "a", "x"),
        (2, "Z", "none"),
        (3, "D", "none"),
    ]


def test_insert_ignore_keeps_first_row_per_new_key(target, source):
    assert bag(loads.find_rows_to_insert(target, source, ["id"], ["seq"])) == [(3, "C")]


def test_merge_rejects_duplicate_source_keys_only_when_matched(target, source):
    merged_df = loads.merge(target, source.where("seq > 1").drop("seq"), ["id"])
    assert bag(merged_df, "id", "val") == [(1, "a"), (2, "Z"), (3, "C"), (3, "D")]
    with pytest.raises(PySparkException, match="Several source rows match"):
        loads.merge(target, source.drop("seq"), ["id"]).collect()


def test_assignments_use_pre_update_values(target):
    swapped_df = loads.update_where(target, "val = 'a'", {"val": "note", "note": "val"})
    assert bag(swapped_df) == [(1, "x", "a", "updated"), (2, "b", "y", "kept")]


def test_mapping_must_include_keys_and_match_target_schema(upsert, target, source):
    with pytest.raises(ConfigurationError, match="match columns.*note"):
        upsert(target, source, ["id", "note"], ["seq"])
    with pytest.raises(ConfigurationError, match="no columns.*seq"):
        loads.append(target, source)


@pytest.mark.parametrize("seed", range(3))
def test_replace_on_two_keys_matches_row_by_row_load(seed):
    rng = random.Random(seed)
    rows = [
        (rng.choice([None, *range(60)]), rng.choice([None, *range(60)]), n)
        for n in range(70)
    ]
    expected = rows[:30]
    for new in rows[30:]:
        expected = [
            old
            for old in expected
            if all(new[key] is None or new[key] != old[key] for key in (0, 1))
        ] + [new]
    target = make_df("a int, b int, n int", *rows[:30])
    source = make_df("a int, b int, n int", *rows[30:])
    assert_same_multiset(
        bag(loads.replace(target, source, [["a"], ["b"]], ["n"]), "a", "b", "n"),
        expected,
    )


@pytest.mark.parametrize(
    "alternatives",
    [
        [Match(["a"]), Match(["b"], {"day": 3})],
        [Match(["a"], {"day": 9}), Match(["b"], {"day": 2}), Match([], {"day": 0})],
    ],
)
def test_merge_on_condition_matches_pairwise_comparison(alternatives):
    rng = random.Random(5)
    schema = "a int, b int, day date, n int"

    def make_random_row(n: int) -> dict:
        day = rng.choice(
            [None, *(date(1969, 12, 1) + timedelta(days) for days in range(60))]
        )
        return {
            "a": rng.choice([None, *range(50)]),
            "b": rng.choice([None, 0, 0, 0, *range(9)]),
            "day": day,
            "n": n,
        }

    def is_match(old: dict, new: dict, match: Match) -> bool:
        if any(
            row[name] is None
            for row in (old, new)
            for name in (*match.equal, *match.within_days)
        ):
            return False
        within_tolerance = all(
            abs(old[name] - new[name]).days <= days
            for name, days in match.within_days.items()
        )
        return within_tolerance and all(old[name] == new[name] for name in match.equal)

    target_rows = [make_random_row(n) for n in range(60)]
    source_rows = [make_random_row(n) for n in range(100, 150)]
    pairs = {
        (old["n"], new["n"])
        for old in target_rows
        for new in source_rows
        if any(is_match(old, new, m) for m in alternatives)
    }
    expected = [
        (*new.values(), 0, "inserted")
        for new in source_rows
        if all(new["n"] != n for _, n in pairs)
    ]
    for old in target_rows:
        matches = [source_id for target_id, source_id in pairs if target_id == old["n"]]
        action = {0: "kept", 1: "updated"}.get(len(matches), "conflict")
        expected.append(
            (
                old["a"],
                old["b"],
                old["day"],
                matches[0] if action == "updated" else old["n"],
                len(matches),
                action,
            )
        )

    target, source = (
        make_df(schema, *(tuple(row.values()) for row in rows))
        for rows in (target_rows, source_rows)
    )
    merged_df = merge_on_condition(target, source, alternatives, ["n"])
    assert_same_multiset(merged_df.collect(), expected)
    assert "NestedLoop" not in physical_plan(merged_df)

    conflicts = defaultdict(lambda: {"target": [], "source": []})
    for conflict_key, side, row_json in describe_conflicts(
        merged_df, source, alternatives
    ).collect():
        conflicts[conflict_key][side].append(json.loads(row_json)["n"])
    reported_pairs = {
        (old, new)
        for sides in conflicts.values()
        for old in sides["target"]
        for new in sides["source"]
    }
    conflicting_ids = {row[3] for row in expected if row[-1] == "conflict"}
    assert conflicting_ids and reported_pairs == {
        pair for pair in pairs if pair[0] in conflicting_ids
    }


@pytest.mark.parametrize(
    ("stored", "sent", "actions"),
    [
        ("'00000007'", "7", ["inserted", "kept"]),
        ("'7'", "7", ["updated"]),
        ("DATE '2024-01-02'", "TIMESTAMP_NTZ '2024-01-02 10:00:00'", ["updated"]),
    ],
)
def test_all_load_modes_cast_keys_to_target_type(spark, stored, sent, actions):
    target, source = (
        spark.sql(f"SELECT {key} AS key, {value} AS value")
        for value, key in enumerate((stored, sent))
    )
    results = [
        loads.merge(target, source, ["key"], two_joins=two_joins)
        for two_joins in (False, True)
    ]
    results += [
        loads.upsert(target, source, ["key"], ["value"], small_source=is_small)
        for is_small in (False, True)
    ]
    assert [bag(result, "_action") for result in results] == [list(zip(actions))] * 4
    unmatched = [
        loads.delete(target, source, ["key"]),
        loads.find_rows_to_insert(target, source, ["key"], ["value"]),
    ]
    assert [df.count() for df in unmatched] == [len(actions) - 1] * 2
    assert loads.replace(target, source, [["key"]], ["value"]).count() == len(actions)
