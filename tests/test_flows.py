"""Tests for flows, flow steps and the run log."""

import json
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pytest

from loadwright import storage
from loadwright.errors import ConfigurationError, FlowFailed, StepFailed
from loadwright.operators.assertions import Assertion
from loadwright.operators.checks import Check
from loadwright.operators.run_history import run_status, step_state, summarize_runs
from loadwright.plans.check_steps import AuditLoads, CheckRows, FindDuplicates, Gate
from loadwright.plans.export_steps import JsonExport
from loadwright.plans.flow import Flow, StepGroup, Step, run_flow, run_step
from loadwright.plans.increments import BetweenWatermarks, SinceLastRun
from loadwright.plans.load_modes import Merge, Replace, Upsert
from loadwright.plans.run_log import RunLog, utc_now
from loadwright.plans.sql_steps import SqlAssertions, SqlScript, ValidateView
from loadwright.plans.table_steps import Custom, DateDimension, Load, Transfer
from loadwright.schema import RecordSchema
from loadwright.session import temporary_settings
from tests.support import parse_timestamp, bag, make_df


@dataclass(frozen=True, kw_only=True)
class FailingStep(Step):
    error: type = RuntimeError

    def run(self, run):
        raise self.error("broken")


@pytest.fixture
def warehouse(warehouse):
    rows = [
        (1, "a", 10, parse_timestamp("2024-01-01")),
        (2, "a", 10, parse_timestamp("2024-01-02")),
        (3, "b", 11, parse_timestamp("2024-01-03")),
    ]
    warehouse.table(
        "staging",
        initial=make_df(
            "id int, code string, flow_run_id bigint, changed timestamp_ntz", *rows
        ),
    )
    return warehouse


def copy(name: str, **options) -> Transfer:
    return Transfer(name=name, source="staging", target=name, **options)


def get_step_states(warehouse) -> list[tuple]:
    return bag(
        RunLog(warehouse).step_runs().select("flow_run_pos", "step_name", step_state())
    )


def test_failure_aborts_group_and_aborts_flow_only_with_stop_on_error(warehouse):
    non_blocking_group = StepGroup(
        name="tolerant",
        stop_on_error=False,
        steps=[FailingStep(name="inner"), copy("unreached")],
    )
    disabled_group = StepGroup(name="off", disabled=True, steps=[copy("hidden")])
    with pytest.raises(FlowFailed, match="Run 7 of flow 'f' failed: broken"):
        run_flow(
            Flow(
                "f",
                [
                    non_blocking_group,
                    disabled_group,
                    copy("kept"),
                    FailingStep(name="outer"),
                    copy("late"),
                ],
            ),
            warehouse,
            flow_run_id=7,
        )
    assert get_step_states(warehouse) == [
        (1, "tolerant", "error"),
        (2, "inner", "error"),
        (4, "off", "disabled"),
        (6, "kept", "success"),
        (7, "outer", "error"),
    ]
    assert bag(warehouse.read("kept"), "flow_run_id") == [(7,)] * 3
    assert RunLog(warehouse).notes().where("message_type = 'ERROR'").count() == 3


def test_killed_step_remains_logged_as_running(warehouse):
    with pytest.raises(SystemExit):
        run_step(FailingStep(name="killed", error=SystemExit), warehouse)
    runs_df = summarize_runs(RunLog(warehouse).step_runs(), utc_now())
    assert bag(runs_df.select(run_status(), "valid_flag")) == [("running", 0)]


def test_invalid_definitions_raise_on_construction():
    with pytest.raises(ConfigurationError, match="distinct names"):
        Flow("f", [copy("a"), StepGroup(name="g", steps=[copy("a")])])
    with pytest.raises(ConfigurationError, match="at least one column"):
        copy("a", columns={})


def test_transfer_reports_rows_read_and_load_reports_rows_affected(warehouse):
    options = {
        "source": "staging",
        "target": "codes",
        "columns": ["code", "id"],
        "mode": Upsert(keys=["code"], order_by=["changed"]),
    }
    assert (
        run_step(Transfer(name="first", where="id < 3", **options), warehouse).rows == 2
    )
    result = run_step(Load(name="second", **options), warehouse)
    assert (result.rows, result.counters) == (
        2,
        {"writes": 2, "creates": 1, "updates": 1, "deletes": 0},
    )
    assert bag(warehouse.read("codes"), "code", "id") == [("a", 2), ("b", 3)]


def test_replace_counts_deleted_rows(warehouse):
    warehouse.table(
        "codes", initial=make_df("code string, id int", ("a", 0), ("z", 3), ("y", 9))
    )
    mode = Replace(unique_keys=[["code"], ["id"]], order_by=["changed"])
    result = run_step(
        Load(
            name="r",
            source="staging",
            target="codes",
            columns=["code", "id"],
            mode=mode,
        ),
        warehouse,
    )
    assert (result.rows, result.counters["creates"], result.counters["deletes"]) == (
        4,
        2,
        2,
    )


def test_increment_is_materialized_before_upsert_into_large_target(
    warehouse, monkeypatch
):
    materialized_counts = []
    materialize = storage.materialize
    monkeypatch.setattr(
        storage,
        "materialize",
        lambda df: materialized_counts.append(df.count()) or materialize(df),
    )
    step = copy(
        "codes",
        where="id <= :upto",
        increment=BetweenWatermarks("id"),
        mode=Upsert(keys=["code"], order_by=["id"]),
    )
    with temporary_settings(
        warehouse.spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}
    ):
        for max_id in (1, 3):
            run_step(step, warehouse, params={"upto": max_id})
    assert (materialized_counts, bag(warehouse.read("codes"), "code", "id")) == (
        [2],
        [("a", 2), ("b", 3)],
    )


def test_ambiguous_merge_leaves_target_unchanged(warehouse):
    target = warehouse.table("codes", initial=make_df("code string, id int", ("a", 0)))
    with pytest.raises(Exception, match="Several source rows match"):
        run_step(
            Load(
                name="m",
                source="staging",
                target="codes",
                columns=["code", "id"],
                mode=Merge(keys=["code"]),
            ),
            warehouse,
        )
    assert bag(target.read()) == [("a", 0)]


def test_only_successful_valid_runs_advance_watermark(warehouse):
    def make_step(code_expr: str = "code") -> Transfer:
        return copy(
            "new",
            where="id <= :upto",
            increment=BetweenWatermarks("id"),
            columns={"id": "id", "code": code_expr},
        )

    run_log = RunLog(warehouse)
    flow = Flow("new", [make_step()])
    assert [
        run_step(
            make_step(), warehouse, flow_run_id=max_id, params={"upto": max_id}
        ).rows
        for max_id in (1, 2)
    ] == [1, 1]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        run_step(
            make_step("string(int(code))"), warehouse, flow_run_id=3, params={"upto": 3}
        )
    assert run_log.last_run(flow.id, flow.id_of(make_step())).mark == "2"
    run_log.invalidate("run", flow_run_id=2)
    assert run_log.last_run(flow.id, flow.id_of(make_step())).mark == "1"
    run_log.invalidate("all", flow_id=flow.id)
    assert run_step(make_step(), warehouse, params={"upto": 3}).rows == 3
    assert run_log.step_runs().count() == 4


@pytest.mark.parametrize(
    "increment", [SinceLastRun("changed"), BetweenWatermarks("changed")]
)
def test_earlier_clock_does_not_rewind_watermark(warehouse, increment):
    step = copy("new", where="changed < :clock", increment=increment)
    assert [
        run_step(step, warehouse, clock=parse_timestamp(f"2024-01-0{day}")).rows
        for day in (3, 2, 4)
    ] == [2, 0, 1]


@pytest.mark.parametrize(
    "query",
    ["SELECT 1, 2", "SELECT id FROM IDENTIFIER(:source)", "SELECT 1 WHERE false"],
)
def test_watermark_query_must_return_single_value(warehouse, query):
    with pytest.raises(StepFailed, match="exactly one"):
        run_step(copy("new", increment=BetweenWatermarks("id", query)), warehouse)


def test_sql_script_runs_statements_in_order_and_commits_atomically(warehouse):
    def make_script_step(last_statement: str) -> SqlScript:
        first_statement = "INSERT INTO IDENTIFIER(:target) SELECT id FROM IDENTIFIER(:source) WHERE code <> ';'"
        script = f"{first_statement}; {last_statement} -- the end"
        return SqlScript(
            name="s",
            source="staging",
            target="ids",
            target_columns="id int",
            script=script,
        )

    insert_total_step = make_script_step(
        "INSERT INTO IDENTIFIER(:target) SELECT sum(id) FROM IDENTIFIER(:target)"
    )
    assert run_step(insert_total_step, warehouse).rows == 4
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_step(
            make_script_step(
                "INSERT INTO IDENTIFIER(:target) SELECT id FROM IDENTIFIER(:stored) WHERE id / 0 > 0"
            ),
            warehouse,
        )
    assert bag(warehouse.read("ids")) == [(1,), (2,), (3,), (6,)]


def test_all_assertion_violations_are_written_before_step_fails(warehouse):
    base_query = "SELECT flow_run_id, id FROM IDENTIFIER(:source) WHERE "
    assertions = [
        Assertion("high", base_query + "id > :most", "{id} exceeds {most}"),
        Assertion("low", base_query + "id = 1", "low", stops=False),
    ]
    step = SqlAssertions(
        name="s",
        source="staging",
        target="findings",
        assertions=assertions,
        per_run=True,
    )
    with pytest.raises(StepFailed, match="high"):
        run_step(step, warehouse, flow_run_id=0, params={"most": 2})
    assert bag(warehouse.read("findings"), "message") == [("3 exceeds 2",), ("low",)]
    assert bag(RunLog(warehouse).step_runs(), "flow_run_id", "error_flag") == [
        (0, 1),
        (11, 1),
    ]


def test_validate_view_uses_ansi_mode_regardless_of_session_config(spark, warehouse):
    step = ValidateView(
        name="v", source="staging", sql="SELECT 1 / (id - 3) FROM IDENTIFIER(:source)"
    )
    with temporary_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            run_step(step, warehouse)
        assert spark.conf.get("spark.sql.ansi.enabled") == "false"


def test_row_checks_log_failure_counts(warehouse):
    with pytest.raises(StepFailed, match="Failed checks: b$"):
        run_step(
            CheckRows(
                name="c",
                source="staging",
                checks=[Check("b", "code = 'b'", stops=True), Check("all", "true")],
            ),
            warehouse,
        )
    assert ("3 rows failed check 'all'",) in bag(RunLog(warehouse).notes(), "message")


def test_gate_writes_only_batches_that_pass_blocking_checks(warehouse):
    checks = [Check("b", "code = 'b'", stops=True), Check("first", "id = 1")]
    run_step(
        Gate(name="g", source="staging", checks=checks, target="passed"), warehouse
    )
    assert bag(warehouse.read("passed"), "id", "is_valid") == [(1, False), (2, True)]


@pytest.mark.parametrize(
    ("policy", "failed", "warned"), [("error", [(10,)], []), ("warn", [], [(10,)])]
)
def test_duplicate_policy_logs_error_or_warning_for_batch(
    warehouse, policy, failed, warned
):
    run_step(
        FindDuplicates(
            name="d",
            source="staging",
            keys=["code"],
            order_by=["id"],
            target="twins",
            policy=policy,
        ),
        warehouse,
    )
    assert (
        bag(RunLog(warehouse).step_runs().where("error_flag = 1"), "flow_run_id")
        == failed
    )
    assert (
        bag(RunLog(warehouse).notes().where("message_type = 'WARNING'"), "flow_run_id")
        == warned
    )
    assert warehouse.read("staging").count() == 3


def test_audit_logs_one_run_and_one_note_per_batch(warehouse):
    warehouse.table("codes", initial=make_df("code string", ("a",)))
    run_step(
        AuditLoads(
            name="a", source="staging", target="codes", keys=["code"], mark="id"
        ),
        warehouse,
        flow_run_id=0,
    )
    run_log = RunLog(warehouse)
    assert bag(run_log.step_runs(), "flow_run_id", "result_json")[1:] == [
        (10, '{"increment_value":2}'),
        (11, '{"increment_value":3}'),
    ]
    assert bag(
        run_log.notes(),
        "flow_run_id",
        "count_creates",
        "count_updates",
        "count_warnings",
    ) == [
        (10, 0, 1, 1),
        (11, 1, 0, 0),
    ]


def test_date_dimension_is_extended_or_rebuilt(warehouse):
    def build_dimension(run_date: str, **options) -> int:
        step = DateDimension(
            name="d",
            target="days",
            days_back=1,
            days_forward=1,
            column_names={"week_no": "week"},
            **options,
        )
        return run_step(step, warehouse, clock=parse_timestamp(run_date)).rows

    assert [build_dimension("2021-01-03"), build_dimension("2021-01-04")] == [3, 1]
    days = bag(
        warehouse.read("days"), "id", "year", "week", "weekday_no", "weekend_flag"
    )
    assert days[1] == (20210103, 2021, 53, 6, 1)
    build_dimension("2020-02-29", rebuild=True)
    assert bag(warehouse.read("days"), "date") == [
        (date(2020, 2, 28),),
        (date(2020, 2, 29),),
        (date(2020, 3, 1),),
    ]


def test_custom_step_can_read_target_and_is_logged(warehouse):
    def select_new_keys(df, target, config, run):
        return df.select(config["key"]).exceptAll(target.read())

    warehouse.table("ids", initial=make_df("id int", (1,)))
    run_step(
        Custom(
            name="c",
            source="staging",
            target="ids",
            transform=select_new_keys,
            config={"key": "id"},
        ),
        warehouse,
    )
    assert bag(RunLog(warehouse).step_runs(), "step_name", "result_count") == [("c", 2)]


def test_json_export_writes_only_mapped_properties_and_keeps_nulls(warehouse, tmp_path):
    properties = {
        "Id": {"type": "integer", "x-attribute-alias": "id"},
        "Codes": {"type": "array", "x-attribute-alias": "code"},
        "Day": {
            "format": "date",
            "x-date-pattern": "dd.MM.yyyy",
            "x-attribute-alias": "changed",
        },
        "Late": {"type": "boolean", "x-calculation": "nullif(id, 2)"},
        "Unbound": {},
    }
    schema = RecordSchema({"properties": properties})
    step = JsonExport(
        name="e",
        source="staging",
        schema=schema,
        order_by=["id"],
        folder=str(tmp_path / "out"),
    )
    assert run_step(step, warehouse, params={"offset": "1", "limit": ""}).rows == 2
    lines = [
        line
        for file in sorted(Path(step.folder).glob("*.json"))
        for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {"Id": 2, "Codes": ["a"], "Day": "02.01.2024", "Late": None},
        {"Id": 3, "Codes": ["b"], "Day": "03.01.2024", "Late": True},
    ]
