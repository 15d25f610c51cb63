"""Tests for incremental appends that commit the watermark atomically with the rows."""

from dataclasses import replace

import pytest

from loadwright.errors import ConfigurationError
from loadwright.plans.flow import run_step
from loadwright.plans.increments import BetweenWatermarks, SinceLastRun
from loadwright.plans.load_modes import Overwrite
from loadwright.plans.table_steps import AppendOnce, Load
from loadwright.sources.tables import Warehouse
from tests.support import bag, fail_next_append, make_df


def step(*ids, kind=AppendOnce):
    source_df = make_df("id int", *((row_id,) for row_id in ids))
    return kind(
        name="archive",
        source=lambda _: source_df,
        increment=BetweenWatermarks("id"),
        target="archive",
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_retry_with_new_rows_appends_exactly_once(
    spark, warehouse, monkeypatch, after_writing
):
    run_step(step(9, 9), warehouse, flow_run_id=1)
    fail_next_append(monkeypatch, "archive", after_writing=after_writing)
    with pytest.raises(OSError):
        run_step(step(9, 9, 10), warehouse, flow_run_id=2)
    reopened = Warehouse(spark, warehouse.root)
    for run_id in (3, 4):
        run_step(step(9, 9, 10, 11), reopened, flow_run_id=run_id)
    expected = [(9, 1), (9, 1), (10, 2 if after_writing else 3), (11, 3)]
    assert bag(reopened.read("archive"), "id", "flow_run_id") == expected


def test_resumes_from_watermark_of_plain_append(warehouse):
    run_step(step(1, kind=Load), warehouse)
    run_step(step(1, 2), warehouse)
    assert bag(warehouse.read("archive"), "id") == [(1,), (2,)]


@pytest.mark.parametrize(
    "setting",
    [{"increment": None}, {"increment": SinceLastRun("id")}, {"mode": Overwrite()}],
)
def test_rejects_settings_that_could_duplicate_rows(setting):
    with pytest.raises(ConfigurationError, match="between two marks"):
        replace(step(), **setting)
