"""Tests for query plan properties that affect performance on large tables."""

import re

import pytest

from loadwright.jobs import history, mappings, messages, quality, uploads
from loadwright.jobs.hub import open_hub
from loadwright.operators import loads
from loadwright.plans.flow import run_step
from loadwright.plans.increments import SinceLastRun
from loadwright.plans.load_modes import Append, Upsert
from loadwright.plans.run_log import RunLog
from loadwright.plans.table_steps import Custom, Load
from tests.support import parse_timestamp, bag, make_df, physical_plan


def count_key_shuffles(plan: str) -> int:
    return len(re.findall("Exchange (hash|range|Single)", plan))


@pytest.mark.parametrize(
    "job",
    [
        messages.flatten_json_records,
        messages.validate_json_records,
        messages.validate_messages,
        mappings.map_attribute_group,
        quality.check_messages,
    ],
)
def test_parsing_and_validation_avoid_python_udfs_and_key_shuffles(
    spark, sample_hub, job
):
    plan = physical_plan(job(spark, sample_hub))
    assert count_key_shuffles(plan) == 0
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    "job",
    [
        messages.validate_json_records,
        messages.validate_composed_schemas,
        messages.unpivot_milestones,
        messages.pivot_milestones,
    ],
)
def test_filters_do_not_reparse_message_body(spark, sample_hub, job):
    """The plan parses the body in two places: once with its envelope and once as a fallback without it."""
    assert physical_plan(job(spark, sample_hub)).count('$1"#$2$3"') == 2


def test_workbooks_are_opened_once(spark, sample_hub):
    plan = physical_plan(uploads.read_workbook_rows(spark, sample_hub))
    assert (plan.count("MapInArrow"), count_key_shuffles(plan)) == (1, 0)


def test_report_prunes_unused_columns(spark, sample_hub):
    plan = physical_plan(history.latest_flow_run(spark, sample_hub))
    assert (
        "ReadSchema: struct<flow_run_id:bigint,flow_id:bigint,start_time:timestamp_ntz>"
        in plan
    )
    assert count_key_shuffles(plan) == 1


def test_watermark_filter_is_pushed_down_to_scan(spark, sample_hub, tmp_path):
    plans = []

    def capture_plan(df, *_):
        plans.append(physical_plan(df))
        return df.limit(0)

    step = Custom(
        name="c",
        source="staged_orders",
        increment=SinceLastRun("loaded_on"),
        target="t",
        transform=capture_plan,
    )
    for _ in range(2):
        run_step(
            step,
            open_hub(spark, sample_hub, str(tmp_path)),
            clock=parse_timestamp("2024-05-01"),
        )
    assert (
        "GreaterThanOrEqual(loaded_on,2024-05-01"
        in plans[1].partition("PushedFilters")[2]
    )


@pytest.mark.parametrize("nulls_match", [False, True])
def test_upsert_scans_and_shuffles_each_side_once(spark, sample_hub, nulls_match):
    hub = open_hub(spark, sample_hub)
    source_df = hub.read("staged_orders").select("order_no", "status", "stage_id")
    plan = physical_plan(
        loads.upsert(
            hub.read("purchase_orders"),
            source_df,
            ["order_no"],
            ["stage_id"],
            nulls_match=nulls_match,
        )
    )
    assert (
        plan.count("FileScan"),
        count_key_shuffles(plan),
        plan.count("partial_max_by"),
    ) == (2, 2, 1)


def test_small_source_upsert_avoids_shuffling_full_target_rows(spark, sample_hub):
    target_df = open_hub(spark, sample_hub).read("purchase_orders")
    source_df = make_df("order_no string, n int", ("A", 1))
    plan = physical_plan(
        loads.upsert(target_df, source_df, ["order_no"], ["n"], small_source=True)
    )
    assert re.search(
        r"BroadcastHashJoin .*LeftOuter.*\n(.*Project.*\n)?.*FileScan parquet", plan
    )


def test_merge_scans_and_shuffles_each_side_once(spark, sample_hub):
    hub = open_hub(spark, sample_hub)
    source_df = hub.read("staged_orders").select("order_no", "status")
    plan = physical_plan(
        loads.merge(hub.read("purchase_orders"), source_df, ["order_no"])
    )
    assert (plan.count("FileScan"), count_key_shuffles(plan)) == (2, 2)


def test_empty_incremental_load_does_not_rewrite_target(warehouse):
    warehouse.table(
        "source",
        initial=make_df(
            "id int, changed timestamp_ntz", (1, parse_timestamp("2024-01-01"))
        ),
    )
    step = Load(
        name="l",
        source="source",
        increment=SinceLastRun("changed"),
        target="t",
        mode=Upsert(keys=["id"]),
    )
    assert [
        run_step(step, warehouse, clock=parse_timestamp("2024-05-01")).rows
        for _ in range(2)
    ] == [1, 0]
    assert warehouse.read("t").count() == 1 and not warehouse.superseded_paths()


def test_run_id_filter_prunes_staging_partitions(warehouse):
    warehouse.table("staging").append(make_df("flow_run_id bigint, id int", (None, 0)))
    step = Load(
        name="l",
        source=lambda _: make_df("id int", (5,)),
        target="staging",
        mode=Append(partition_by=["flow_run_id"]),
    )
    for flow_run_id in (1, 2):
        run_step(step, warehouse, flow_run_id=flow_run_id)
    assert bag(warehouse.read("staging")) == [(None, 0), (1, 5), (2, 5)]
    assert re.search(
        r"PartitionFilters: \[.*flow_run_id#\d+L = 2",
        physical_plan(warehouse.read("staging").where("flow_run_id = 2")),
    )


def test_flow_reads_only_its_own_log_entries(warehouse):
    log = RunLog(warehouse)
    for flow_id in (1, 2, 2):
        log.record(
            {"flow_id": flow_id, "step_id": 1, "flow_run_id": 1, "step_run_id": 1}
        )
    assert len(log.runs_of(1).inputFiles()) == 1


def test_replace_scans_source_once_per_unique_key(spark, sample_hub):
    hub, plans = open_hub(spark, sample_hub), []

    def capture_plans(dfs):
        plans.extend(map(physical_plan, dfs))
        return [spark.createDataFrame([], df.schema) for df in dfs]

    keys = ["order_no", "external_ref"]
    source_df = hub.read("staged_orders").select(*keys, "stage_id")
    result_df = loads.replace(
        hub.read("purchase_orders"),
        source_df,
        [keys[:1], keys[1:]],
        ["stage_id"],
        None,
        capture_plans,
    )
    assert "".join(plans).count("FileScan") == 2 and not set(
        result_df.inputFiles()
    ) & set(source_df.inputFiles())
