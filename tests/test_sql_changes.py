"""Tests for SQL steps that read and modify a populated target table."""

import pytest
from pyspark.errors import ArithmeticException

from loadwright import storage
from loadwright.plans.flow import run_step
from loadwright.plans.load_modes import Append, Delete, Update
from loadwright.plans.run_log import RunLog
from loadwright.plans.sql_steps import SqlChange, SqlChanges, SqlScript
from tests.support import bag, make_df

NEW_ROWS_SQL = "SELECT * FROM IDENTIFIER(:source) s WHERE NOT EXISTS (SELECT 1 FROM IDENTIFIER(:target) WHERE id = s.id)"
CHANGES = [
    SqlChange("SELECT id FROM IDENTIFIER(:source)", Delete(keys=["id"])),
    SqlChange(NEW_ROWS_SQL, Append()),
    SqlChange(
        "SELECT id, n * :factor AS n FROM IDENTIFIER(:target) WHERE n > 25",
        Update(keys=["id"]),
    ),
]


@pytest.fixture
def tables(warehouse) -> dict:
    warehouse.table("stock", initial=make_df("id int, n int", (1, 1), (2, 2)))
    warehouse.table("news", initial=make_df("id int, n int", (2, 20), (3, 30)))
    return {"name": "step", "source": "news", "target": "stock"}


def test_each_change_reads_results_of_previous_changes(warehouse, tables):
    result = run_step(
        SqlChanges(**tables, changes=CHANGES, success_note="Stock is current"),
        warehouse,
        params={"factor": 2},
    )
    assert bag(warehouse.read("stock")) == [(1, 1), (2, 20), (3, 60)]
    assert result.rows == 4
    assert bag(
        RunLog(warehouse).notes(),
        "message",
        "count_creates",
        "count_updates",
        "count_deletes",
    ) == [("Stock is current", 2, 1, 1)]


def test_failed_change_rolls_back_previous_changes(warehouse, tables):
    failing_change = SqlChange(
        "SELECT id, n div 0 AS n FROM IDENTIFIER(:target)", Update(keys=["id"])
    )
    with pytest.raises(ArithmeticException):
        run_step(
            SqlChanges(
                **tables,
                changes=[*CHANGES[:2], failing_change],
                failure_note="Stock is stale",
            ),
            warehouse,
        )
    assert bag(warehouse.read("stock")) == [(1, 1), (2, 2)]
    assert ("Stock is stale",) in bag(RunLog(warehouse).notes(), "message")


def test_script_reads_existing_rows_and_its_own_inserts(warehouse, tables):
    run_step(
        SqlScript(
            **tables, script=f"INSERT INTO IDENTIFIER(:target) {NEW_ROWS_SQL};" * 2
        ),
        warehouse,
    )
    assert bag(warehouse.read("stock")) == [(1, 1), (2, 2), (3, 30)]


def test_target_is_written_once_and_preserves_partitioning(warehouse, monkeypatch):
    stock = warehouse.table("stock")
    row_counts = []
    original_write = storage._write_and_read
    stock.replace(
        make_df("id int, n int, shelf int", *((id, 1, id % 2) for id in range(500))),
        partition_by=["shelf"],
    )
    warehouse.table(
        "news", initial=make_df("id int, n int, shelf int", (2, 20, 0), (3, 30, 7))
    )

    def write_and_count(*args):
        written_df = original_write(*args)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(storage, "_write_and_read", write_and_count)
    run_step(
        SqlChanges(name="step", source="news", target="stock", changes=CHANGES),
        warehouse,
        params={"factor": 2},
    )
    assert (
        max(row_counts) == 2
        and len(stock.tokens()) == 2
        and stock.read().count() == 500
    )
    assert list(stock.partition_paths()) == ["shelf=0", "shelf=1", "shelf=7"]
