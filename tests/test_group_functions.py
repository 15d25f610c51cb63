"""Test user-defined table functions (UDTFs) over sorted groups against a plain Python reference."""

import random
from itertools import accumulate, groupby

import pyarrow as pa
import pytest

from loadwright.errors import ConfigurationError
from loadwright.jobs.credit import DECISION_SCHEMA, ReleaseOrders
from loadwright.operators.group_functions import apply_per_group
from loadwright.plans.flow import run_step
from loadwright.plans.run_log import RunLog
from loadwright.plans.table_steps import GroupFunction
from loadwright.session import temporary_settings
from tests.support import assert_same_multiset, bag, make_df, physical_plan


def test_state_persists_across_batches_and_resets_between_groups(spark, warehouse):
    class TankLevelUDTF:
        level = 0

        def eval(self, batch, capacity):
            levels = []
            for change in batch["change"].to_pylist():
                self.level = min(max(self.level + change, 0), capacity[0].as_py())
                levels.append(self.level)
            yield pa.table({"id": batch["id"], "level": levels})

        def terminate(self):
            yield pa.table({"id": pa.nulls(1, pa.int64()), "level": [self.level]})

    rng = random.Random(7)
    tanks = ["hot"] * 5 + [None, "a", "b"]
    rows = [
        (n, rng.choice(tanks), rng.choice([None, 1, 2]), rng.randint(-5, 6))
        for n in range(400)
    ]
    expected = [(row_id, -1) for row_id, _, _, change in rows if not change]
    sorted_rows = sorted(
        (row for row in rows if row[3]),
        key=lambda row: (repr(row[1]), -(row[2] or 0), row[0]),
    )
    for _, group_rows in groupby(sorted_rows, lambda row: row[1]):
        row_ids, _, _, changes = zip(*group_rows, strict=True)
        levels = list(
            accumulate(
                changes,
                lambda level, change: min(max(level + change, 0), 12),
                initial=0,
            )
        )[1:]
        expected += [*zip(row_ids, levels, strict=True), (None, levels[-1])]

    step = GroupFunction(
        name="fill",
        source=lambda _: make_df(
            "id bigint, tank string, priority int, change int", *rows
        ),
        target="levels",
        function=TankLevelUDTF,
        returns="id bigint, level bigint",
        group_by=["tank"],
        sort_by=["-priority", "id"],
        arguments=["capacity"],
        applies_to="change <> 0",
        otherwise={"level": "-1"},
    )
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        run_step(step, warehouse, params={"capacity": 12})
    assert_same_multiset(bag(warehouse.read("levels"), "id", "level"), expected)
    assert bag(RunLog(warehouse).step_runs(), "result_count") == [(len(expected),)]


def test_groups_are_hash_partitioned_across_tasks(spark):
    orders_df = spark.range(10).selectExpr("id % 3 AS partner_id")
    plan = physical_plan(
        apply_per_group(
            orders_df, ReleaseOrders, DECISION_SCHEMA, ["partner_id"], ["partner_id"]
        )
    )
    assert (
        "ArrowEvalPythonUDTF" in plan
        and "hashpartitioning" in plan
        and "SinglePartition" not in plan
    )
    with pytest.raises(ConfigurationError):
        apply_per_group(orders_df, ReleaseOrders, DECISION_SCHEMA, [], ["partner_id"])
