"""Tests for partitioned loads, which rewrite only the affected partitions."""

import random
import re
from datetime import date
from pathlib import Path

import pytest

from loadwright.errors import ConfigurationError
from loadwright.plans import partition_loads
from loadwright.plans.flow import run_step
from loadwright.plans.import_steps import JsonImport
from loadwright.plans.load_modes import (
    Append,
    Delete,
    Merge,
    ReplaceSets,
    Update,
    Upsert,
)
from loadwright.plans.partition_loads import Partitioning
from loadwright.plans.run_log import RunLog
from loadwright.plans.table_steps import Load
from loadwright.schema import MessageSchema
from loadwright.session import temporary_settings
from loadwright.sources.buckets import BucketLayout
from loadwright.sources.tables import Warehouse
from tests.support import bag, make_df, physical_plan

MONTHLY_PARTITIONING = Partitioning({"month": "trunc(day, 'month')"}, buckets=2)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))
ORDERS = [
    (1, JANUARY, "a"),
    (2, JANUARY, "b"),
    (3, FEBRUARY, "c"),
    (4, MARCH, "d"),
    (5, None, "e"),
    (6, None, "f"),
]


def load(warehouse, *rows, run_id=1, partitioning=MONTHLY_PARTITIONING):
    source_df = make_df("id int, day date", *rows)
    mode = Upsert(keys=["id"])
    step = Load(
        name="l",
        source=lambda _: source_df,
        target="orders",
        mode=mode,
        partitioning=partitioning,
    )
    run_step(step, warehouse, flow_run_id=run_id)


@pytest.fixture
def orders(warehouse):
    return warehouse.table(
        "orders", initial=make_df("id int, day date, note string", *ORDERS)
    )


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(
    spark, warehouse, orders
):
    load(warehouse, (3, date(2024, 4, 9)), (5, MARCH), (7, None))
    files_before = set(orders.read().inputFiles())
    paths_before = orders.partition_paths()
    reopened = Warehouse(spark, warehouse.root)
    load(reopened, run_id=2)
    load(reopened, (4, FEBRUARY), run_id=3)

    assert bag(orders.last_load(), "id", "month", "note", "_action") == [
        (1, JANUARY, "a", "kept"),
        (2, JANUARY, "b", "kept"),
        (3, APRIL, "c", "kept"),
        (4, FEBRUARY, "d", "updated"),
        (5, MARCH, "e", "kept"),
        (6, None, "f", "kept"),
        (7, None, None, "kept"),
    ]
    rewritten = {
        Path(file).parent.name
        for file in files_before ^ set(orders.read().inputFiles())
    }
    assert rewritten == {"month=2024-02-01", "month=2024-03-01"}
    assert set(orders.superseded_paths()) & set(paths_before.values()) == {
        paths_before[name] for name in rewritten
    }
    assert bag(
        warehouse.read("orders_partitions"),
        "flow_run_id",
        "month",
        "found",
        "inserted",
        "updated",
    ) == [
        (1, None, 1, 1, 0),
        (1, FEBRUARY, 1, 0, 0),
        (1, MARCH, 0, 0, 1),
        (1, APRIL, 0, 0, 1),
        (3, FEBRUARY, 0, 0, 1),
        (3, MARCH, 1, 0, 0),
    ]
    counters = bag(
        RunLog(warehouse).notes(), "flow_run_id", "count_creates", "count_updates"
    )
    assert counters == [(1, 1, 2), (2, 0, 0), (3, 0, 1)]
    january_plan = physical_plan(orders.read().where("month = '2024-01-01'"))
    assert re.search(r"PartitionFilters: \[.*month#\d+ = 2024", january_plan)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_target_is_not_shuffled_and_is_unchanged_after_failed_write(
    spark, warehouse, orders, monkeypatch
):
    plans, original_write = [], BucketLayout.write

    def write_then_fail(layout, df, path):
        original_write(layout, df, path)
        if "_action" in df.columns:
            plans.append(physical_plan(df))
            raise OSError("the disk is full")

    monkeypatch.setattr(BucketLayout, "write", write_then_fail)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), pytest.raises(OSError):
        load(warehouse, (3, APRIL))
    plan_above_scan, bucketed_marker, _ = plans[0].partition("Bucketed: true")
    assert (
        bucketed_marker
        and "SortMergeJoin" in plan_above_scan
        and "Exchange" not in plan_above_scan
    )
    assert bag(orders.read(), "id", "day", "note") == ORDERS


def test_keyed_modes_match_full_rewrite(warehouse):
    rng, keys = random.Random(4), ["name", "number"]
    partitioning = Partitioning(
        {"size": "value div 4", "is_odd": "value % 2 = 1"}, buckets=2
    )
    for mode in (
        Upsert(keys=keys),
        Update(keys=keys),
        Append(),
        ReplaceSets(keys=keys),
        Delete(keys=keys),
    ):
        sampled_keys = {
            (rng.choice([None, "", "a", "b"]), rng.choice([None, *range(5)]))
            for _ in range(20)
        }
        df = make_df(
            "name string, number int, value int",
            *((*key, rng.choice([None, *range(8)])) for key in sampled_keys)
        )
        expected = mode.write(warehouse.table("plain"), df)
        table = warehouse.table("parted")
        actual = (
            mode.write(table, df)
            if mode == Append()
            else partitioning.load(table, df, mode)[0]
        )
        assert bag(table.read(), *df.columns) == bag(warehouse.read("plain"))
        assert list(vars(actual).values())[1:] == list(vars(expected).values())[1:]


def test_snapshot_load_preserves_unchanged_partitions_and_run_ids(warehouse):
    partitioning = Partitioning(
        MONTHLY_PARTITIONING.columns, buckets=2, skip_unchanged=True
    )
    table = warehouse.table("orders")
    unchanged_rows = [(1, JANUARY), (None, JANUARY), (2, FEBRUARY), (3, None)]
    load(warehouse, *unchanged_rows, (4, FEBRUARY), partitioning=partitioning)
    first_files = set(table.read().inputFiles())
    load(warehouse, *unchanged_rows, (4, MARCH), run_id=2, partitioning=partitioning)
    second_files = set(table.read().inputFiles())
    load(warehouse, *unchanged_rows, (4, MARCH), run_id=3, partitioning=partitioning)

    assert {Path(file).parent.name for file in first_files ^ second_files} == {
        "month=2024-02-01",
        "month=2024-03-01",
    }
    assert set(table.read().inputFiles()) == second_files
    assert bag(table.read(), "id", "flow_run_id") == [
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    counters = bag(
        RunLog(warehouse).notes(), "flow_run_id", "count_creates", "count_updates"
    )
    assert counters == [(1, 5, 0), (2, 0, 1), (3, 0, 0)]


def test_skip_unchanged_counts_duplicates_and_keeps_unmatched_null_keys(warehouse):
    partitioning = Partitioning({"size": "value div 2"}, buckets=2, skip_unchanged=True)
    batches = [
        (
            ReplaceSets(keys=["id"]),
            [(1, 0), (1, 0), (2, 2), (2, 4), (3, 6), (None, 8)],
            [0, 1, 2, 3, 4],
        ),
        (ReplaceSets(keys=["id"]), [(1, 0), (2, 4), (2, 2), (None, 8)], [0]),
        (Merge(keys=["id"]), [(3, 6), (None, 8)], [4]),
        (Delete(keys=["id"]), [(2, None), (9, None)], [1, 2]),
    ]
    for mode, rows, expected_partitions in batches:
        source_df = make_df("id int, value int", *rows)
        mode.write(warehouse.table("plain"), source_df)
        _, partitions_df = partitioning.load(warehouse.table("parted"), source_df, mode)
        assert bag(warehouse.read("parted"), *source_df.columns) == bag(
            warehouse.read("plain")
        )
        assert bag(partitions_df, "size") == [(size,) for size in expected_partitions]


def test_import_loads_by_partition_and_bucket_count_scales_with_table_size(
    warehouse, orders, monkeypatch
):
    schema = MessageSchema(
        {
            "items": {
                "x-object-alias": "orders",
                "properties": {"Id": {"x-attribute-alias": "id"}},
            }
        }
    )
    inbox_schema = "request_id int, created_on timestamp_ntz, content_type string, http_body string"
    warehouse.table(
        "inbox",
        initial=make_df(inbox_schema, (1, None, "application/json", '{"Id": 3}')),
    )
    partitioning = Partitioning(MONTHLY_PARTITIONING.columns)
    step = JsonImport(
        name="i",
        source="inbox",
        schema=schema,
        match_columns=["id"],
        partitioning=partitioning,
    )
    run_step(step, warehouse)
    assert bag(warehouse.read("orders_partitions"), "month", "updated") == [
        (FEBRUARY, 1)
    ]
    assert orders.layout_token().endswith(".1")
    monkeypatch.setattr(partition_loads, "BYTES_PER_BUCKET", 1)
    monkeypatch.setattr(partition_loads, "MAX_DEFAULT_BUCKETS", 4)
    partitioning.load(orders, make_df("id int", (3,)), Upsert(keys=["id"]))
    assert (
        orders.layout_token().endswith(".4")
        and bag(orders.read(), "id", "day", "note") == ORDERS
    )


def test_rejects_invalid_partitioning_config(orders):
    with pytest.raises(ConfigurationError, match="matches on keys"):
        Load(name="l", source="s", target="t", partitioning=MONTHLY_PARTITIONING)
    with pytest.raises(ConfigurationError, match="empty text"):
        Partitioning({"initial": "left(note, 1)"}).load(
            orders, make_df("id int"), Upsert(keys=["id"])
        )
