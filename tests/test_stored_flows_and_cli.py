import json
from decimal import Decimal

import pytest

from loadwright.cli import main
from loadwright.errors import ConfigurationError
from loadwright.jobs.exports import PARTNER_RELATIONS
from loadwright.jobs.flows import start_object_flows
from loadwright.jobs.history import flow_run_status
from loadwright.jobs.hub import API, open_hub
from loadwright.operators.checks import Check
from loadwright.operators.run_history import step_state
from loadwright.plans.check_steps import CheckRows
from loadwright.plans.export_steps import JsonExport
from loadwright.plans.flow import Flow, StepGroup, run_flow
from loadwright.plans.import_steps import JsonImport
from loadwright.plans.increments import BetweenWatermarks
from loadwright.plans.load_modes import Upsert
from loadwright.plans.run_log import RunLog
from loadwright.plans.sql_steps import SqlScript
from loadwright.plans.table_steps import FileSource, Load, Transfer
from loadwright.schema import MessageSchema
from tests.support import parse_timestamp, bag, write_hub_tables

ORDERS = MessageSchema(
    API.expand(
        {"type": "array", "items": {"$ref": "#/components/schemas/ReplayedOrder"}}
    )
)
FAILING_CHECK = CheckRows(
    name="check", source="flows", checks=[Check("c", "true", stops=True)]
)
LARGE_ORDERS = Flow(
    "large_orders",
    [
        JsonImport(
            name="import", source="web_requests", target="app.stage", schema=ORDERS
        ),
        StepGroup(name="group", steps=[FAILING_CHECK], stop_on_error=False),
        Load(
            name="merge",
            source="app.stage",
            where="amount >= :least",
            target="app.core",
            mode=Upsert(keys=["order_no"]),
        ),
        Transfer(name="unused", source="nowhere", target="nowhere", disabled=True),
        SqlScript(
            name="sql",
            source="app.core",
            script="INSERT INTO IDENTIFIER(:target) SELECT sum(amount) FROM IDENTIFIER(:source)",
            target="app.totals",
            target_columns="total decimal(28,2)",
            overwrite=True,
        ),
    ],
)
COPY = Flow(
    "copy",
    [
        Transfer(
            name="copy",
            source="flows",
            target="app.flows",
            increment=BetweenWatermarks("flow_id"),
        )
    ],
    1,
)
BROKEN = Flow("broken", [FAILING_CHECK], 3)


def step(
    step_id: int,
    flow_id: int,
    kind: str,
    source=None,
    target=None,
    config=None,
    **columns,
) -> dict:
    return {
        "step_id": step_id,
        "flow_id": flow_id,
        "step_name": kind,
        "step_kind": kind,
        "from_object": source,
        "to_object": target,
        "step_config": config and json.dumps(config),
        "step_sequence": step_id,
        "disabled_flag": 0,
        "stop_on_error_flag": 1,
        **columns,
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    versions = [(1, "orders", "1.9"), (2, "orders", "1.10"), (3, "broken", None)]
    body = '[{"Number": "A", "Amount": 5}, {"Number": "B", "Amount": 1}]'
    return write_hub_tables(
        tmp_path_factory.mktemp("stored"),
        flows=[
            {
                "flow_id": n,
                "flow_name": alias,
                "flow_alias": alias,
                "flow_version": version,
            }
            for n, alias, version in versions
        ],
        flow_steps=[
            step(1, 1, "transfer", "stage", "core", {"where": "true"}),
            step(
                2,
                2,
                "transfer",
                "stage",
                "core",
                {"where": "amount >= [#~parameter:least#]"},
            ),
            step(3, 3, "transfer", "stage", "core", {"colour": "red"}),
        ],
        object_rows=[
            {"object_alias": "stage", "amount": Decimal(amount)} for amount in (1, 5)
        ],
        web_requests=[
            {
                "request_id": 1,
                "created_on": parse_timestamp("2024-01-01"),
                "content_type": "application/json",
                "http_body": body,
            }
        ],
    )


def test_stored_flows_start_by_their_newest_or_a_pinned_version(
    spark, data_dir, tmp_path, capsys
):
    places = ["--data", data_dir, "--warehouse", str(tmp_path)]
    assert (
        main(["batch", "orders", "orders:1.9", "broken", "--set", "least=2", *places])
        == 1
    )
    assert "unknown or malformed keys: ['colour']" in capsys.readouterr().out
    written = open_hub(spark, data_dir, str(tmp_path)).read("changed_objects")
    assert sorted(
        row["count"] for row in written.groupBy("flow_run_id").count().collect()
    ) == [1, 2]
    reported = bag(flow_run_status(spark, data_dir, str(tmp_path)), "label", "status")
    assert reported == [
        ("broken", "error"),
        ("orders [1.10]", "success"),
        ("orders [1.9]", "success"),
    ]


def test_a_flow_of_a_module_starts_by_its_name(spark, data_dir, tmp_path):
    places = ["--data", data_dir, "--warehouse", str(tmp_path)]
    assert main(["flow", f"{__name__}:LARGE_ORDERS", "--set", "least=2", *places]) == 0
    hub = open_hub(spark, data_dir, str(tmp_path))
    assert bag(
        RunLog(hub)
        .step_runs()
        .select("flow_run_pos", "step_name", step_state(), "result_count")
    ) == [
        (1, "import", "success", 2),
        (2, "group", "error", 0),
        (3, "check", "error", 0),
        (4, "merge", "success", 1),
        (5, "unused", "disabled", 0),
        (6, "sql", "success", 1),
    ]
    assert bag(hub.read("app.totals")) == [(Decimal(5),)]


def test_files_lookups_and_relations_need_only_configuration(spark, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "a.csv").write_text("order_no,partner_no\nA,P1\nB,P1\n")
    partner = {
        "master": "partners",
        "matches": {"partner_no": "partner_no"},
        "value": "partner_id",
        "to": "partner_id",
    }
    load = Transfer(
        name="load",
        source=FileSource(
            str(tmp_path / "orders"), "csv", "order_no string, partner_no string"
        ),
        lookups=[{"name": "partner", **partner}],
        target="purchase_orders",
        columns=["order_no", "partner_id"],
    )
    folder = str(tmp_path / "exported")
    schema = API.record("Partner")
    export = JsonExport(
        name="export",
        source="partners",
        target="exports",
        schema=schema,
        relations=PARTNER_RELATIONS,
        folder=folder,
    )
    data_dir = write_hub_tables(
        tmp_path / "data",
        partners=[{"partner_id": 1, "partner_no": "P1", "country_id": 5}],
        master_codes=[{"code_id": 5, "code_name": "Peru"}],
    )
    run_flow(Flow("partners", [load, export]), open_hub(spark, data_dir))
    assert bag(spark.read.json(folder), "country", "order_count") == [("Peru", 2)]


def test_nothing_runs_unless_every_selector_resolves(spark, data_dir, tmp_path):
    with pytest.raises(ConfigurationError, match="orders:3"):
        start_object_flows(
            open_hub(spark, data_dir, str(tmp_path)), ["orders:1.9", "orders:3"]
        )
    for name in (
        "orders",
        "orders:1.9",
        "no_such_module:COPY",
        f"{__name__}:MISSING",
        f"{__name__}:ORDERS",
    ):
        assert (
            main(
                [
                    "flow",
                    f"{__name__}:COPY",
                    name,
                    "--data",
                    data_dir,
                    "--warehouse",
                    str(tmp_path),
                ]
            )
            == 2
        )
    assert not list(tmp_path.iterdir())


def test_a_scheduler_can_start_flows_again_and_again(spark, data_dir, tmp_path, capsys):
    places = ["--data", data_dir, "--warehouse", str(tmp_path)]
    assert main(["flow", f"{__name__}:BROKEN", f"{__name__}:COPY", *places]) == 1
    assert "Failed checks: c" in capsys.readouterr().out
    assert main(["flow", f"{__name__}:COPY", "--run-id", "77", *places]) == 0
    assert "Run 77 of flow 'copy' succeeded" in capsys.readouterr().out
    assert open_hub(spark, data_dir, str(tmp_path)).read("app.flows").count() == 3
    reported = bag(flow_run_status(spark, data_dir, str(tmp_path)), "label", "status")
    assert reported == [
        ("broken", "error"),
        ("orders [1.9]", "success"),
        ("orders [1.9]", "success"),
    ]


def test_a_job_takes_parameters_and_writes_its_result(spark, data_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(
            [
                "job",
                "resolve_flow_versions",
                "--data",
                data_dir,
                "--set",
                "pin=1.10",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert ("pinned", "orders:1.10") in bag(
        spark.read.parquet(output), "selector", "versioned_alias"
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["daily_run_timeline", "--set", "colour=red"],
        ["daily_run_timeline", "--set", "today=soon"],
    ],
)
def test_a_wrong_call_has_its_own_exit_code(data_dir, arguments, capsys):
    assert main(["job", *arguments, "--data", data_dir]) == 2
    assert capsys.readouterr().err


def test_only_replaced_parts_are_listed_as_unused(spark, warehouse, capsys):
    for write, size in (("append", 1), ("replace", 2), ("append", 3)):
        getattr(warehouse.table("t"), write)(spark.range(size))
    assert main(["unused", "--warehouse", warehouse.root]) == 0
    assert spark.read.parquet(*capsys.readouterr().out.splitlines()).count() == 1


def test_jobs_are_listed_with_their_purpose(capsys):
    assert main(["list"]) == 0
    assert "latest_flow_run" in capsys.readouterr().out
