"""Tests that batched flows produce the same results as individual runs, using synthetic messages and configurations."""

import json
from collections import defaultdict
from contextlib import suppress
from decimal import Decimal

import duckdb
import pytest

from loadwright import storage
from loadwright.cli import main
from loadwright.jobs.expected import expand_sql
from loadwright.jobs.flows import run_stored_flows
from loadwright.jobs.hub import open_hub
from loadwright.plans import object_flows
from loadwright.plans.run_log import RunLog
from tests.support import (
    assert_same_multiset,
    bag,
    connect_duckdb,
    read_rows,
    write_hub_tables,
)
from tests.test_stored_flows_and_cli import step
from tests.workbook_files import HEADERS, parse_activities, build_workbook

COLUMNS = "order_no, partner_no, partner_id, status, amount"
NULL_VALUES = (None,) * 4
EXPECTED_ERRORS = (ValueError, duckdb.BinderException)


class SequentialFlowRunner:
    """DuckDB reference implementation that runs each flow in isolation, one step at a time."""

    def __init__(self, data_dir: str):
        self.db = connect_duckdb(data_dir)
        self.steps = read_rows(data_dir, "flow_steps")
        self.configs = {
            row["step_id"]: row["step_config"]
            for row in read_rows(data_dir, "step_configs")
        }
        self.children = defaultdict(list)
        self.outcomes = {}
        for row in sorted(
            self.steps,
            key=lambda row: (
                row["step_sequence"] is None,
                row["step_sequence"],
                row["step_id"],
            ),
        ):
            self.children[row["parent_step_id"]].append(row)
        self.db.execute(
            expand_sql(
                """CREATE TABLE initial AS FROM object_rows;
                CREATE TABLE json_import AS
                SELECT service_id AS link, number_text AS Number, partner_text AS PartnerNo,
                       record ->> '$.Status' AS Status, {{money: amount_text}} AS Amount FROM {{order_records}};
                CREATE TABLE sheet_import (link BIGINT, Order_No TEXT, Status TEXT, Hours DECIMAL(18, 2))"""
            )
        )
        for upload in read_rows(data_dir, "file_uploads"):
            valid_rows = [
                row
                for row in parse_activities(upload["file_content"])[1]
                if not row[-1]
            ]
            column_values = [
                [row[2] for row in valid_rows],
                [row[5] for row in valid_rows],
                [None if row[4] is None else str(row[4]) for row in valid_rows],
            ]
            self.db.execute(
                "INSERT INTO sheet_import SELECT ?, unnest(?::TEXT[]), unnest(?::TEXT[]), unnest(?::TEXT[])",
                [upload["endpoint_id"], *column_values],
            )
        for flow in read_rows(data_dir, "flows"):
            self.flow_id = flow["flow_id"]
            with suppress(*EXPECTED_ERRORS):
                self.run_all(
                    [
                        row
                        for row in self.children[None]
                        if row["flow_id"] == self.flow_id
                    ]
                )

    def rows(self) -> list[tuple]:
        def get_outcome(row):
            return (
                ("disabled", *NULL_VALUES)
                if row["disabled_flag"]
                else self.outcomes.get(row["step_id"], ("not_run", *NULL_VALUES))
            )

        return [
            (row["step_id"], row["flow_id"], *get_outcome(row)) for row in self.steps
        ]

    def run_all(self, steps: list[dict]) -> tuple:
        for row in (row for row in steps if not row["disabled_flag"]):
            try:
                metrics = (
                    self.run_all(self.children[row["step_id"]])
                    if row["step_kind"] == "group"
                    else self.run(row)
                )
                self.outcomes[row["step_id"]] = ("success", *metrics)
            except EXPECTED_ERRORS:
                self.outcomes[row["step_id"]] = ("error", *NULL_VALUES)
                if row["stop_on_error_flag"]:
                    raise
        return NULL_VALUES

    def table(self, alias: str) -> str:
        name = f'"{self.flow_id} {alias}"'
        self.db.execute(
            f"CREATE TABLE IF NOT EXISTS {name} AS SELECT {COLUMNS} FROM initial WHERE object_alias = '{alias}'"
        )
        return name

    def count(self, query: str) -> int:
        return self.db.sql(f"SELECT count(*) FROM ({query})").fetchall()[0][0]

    def run(self, row: dict) -> tuple:
        kind = row["step_kind"]
        config = json.loads(self.configs.get(row["step_id"]) or "")
        if row["to_object"] is None:
            raise ValueError
        target = self.table(row["to_object"])
        query = f"FROM {self.table(row['from_object'] or row['to_object'])}"
        if is_import := kind.endswith("_import"):
            join_key = "service_id" if kind == "json_import" else "endpoint_id"
            key_query = (
                f"SELECT {join_key} FROM endpoints WHERE flow_id = {self.flow_id}"
            )
            projection = ", ".join(
                f"{source} AS {name}" for name, source in config["properties"].items()
            )
            query = f"(FROM {target} LIMIT 0) UNION ALL BY NAME SELECT {projection} FROM {kind} WHERE link IN ({key_query})"
        self.db.execute(
            f"CREATE OR REPLACE TABLE result AS {self.shaped(query, config)}"
        )
        row_count = self.count("FROM result")
        if (kind == "check" and row_count) or (
            is_import and not row_count and self.count(query)
        ):
            raise ValueError
        if kind == "merge":
            self.merge(target, config)
        elif kind not in ("check", "json_export"):
            self.db.execute(
                f"DELETE FROM {target} WHERE {config.get('replace', False)}; INSERT INTO {target} BY NAME FROM result"
            )
        aggregates = "count(*), count(partner_id), coalesce(sum(amount), 0)"
        return (
            row_count,
            *self.db.sql(f"SELECT {aggregates} FROM {target}").fetchall()[0],
        )

    @staticmethod
    def shaped(query: str, config: dict) -> str:
        for lookup in config.get("lookups", []):
            subquery = "SELECT min(m.{take}) FROM {table} m WHERE m.{match} = r.{from} HAVING count(*) = 1".format_map(
                lookup
            )
            query = f"SELECT COLUMNS(lambda name: name <> '{lookup['to']}'), ({subquery}) AS {lookup['to']} FROM ({query}) r"
        predicate = config.get("where", "true").replace(
            "[#~parameter:min_amount#]", "100"
        )
        projection = (
            ", ".join(
                f'{expr} AS "{name}"'
                for name, expr in config.get("columns", {}).items()
            )
            or "*"
        )
        group_by_clause = (
            "GROUP BY " + ", ".join(config["group_by"]) if "group_by" in config else ""
        )
        return f"SELECT {projection} FROM (FROM ({query}) WHERE {predicate}) {group_by_clause}"

    def merge(self, target: str, config: dict) -> None:
        keys = ", ".join(config["keys"])
        if self.count(
            f"SELECT 1 FROM result SEMI JOIN {target} USING ({keys}) GROUP BY {keys} HAVING count(*) > 1"
        ):
            raise ValueError
        assignments = ", ".join(f"{name} = result.{name}" for name in config["columns"])
        join_condition = " AND ".join(
            f"{target}.{name} = result.{name}" for name in config["keys"]
        )
        self.db.execute(
            f"UPDATE {target} SET {assignments} FROM result WHERE {join_condition}"
        )
        self.db.execute(
            f"INSERT INTO {target} BY NAME FROM result ANTI JOIN {target} USING ({keys})"
        )


def test_sample_flows_match_sequential_execution(spark, sample_hub):
    assert_same_multiset(
        run_stored_flows(spark, sample_hub).collect(),
        SequentialFlowRunner(sample_hub).rows(),
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    copy_config = {"where": "true"}
    merge_config = {
        "keys": ["order_no"],
        "columns": {"order_no": "order_no", "amount": "amount / 3"},
    }
    partner_lookup = {
        "from": "partner_no",
        "table": "partners",
        "match": "partner_no",
        "take": "partner_id",
        "to": "partner_id",
    }
    import_config = {
        "properties": {"order_no": "Number", "partner_no": "By", "amount": "Amount"},
        "lookups": [partner_lookup],
    }
    body = '[{"Number": "A", "By": "P", "Amount": 0.125}, {"Amount": "1e1"}, {"Number": "N"}, {"Number": "N"}]'
    return write_hub_tables(
        tmp_path_factory.mktemp("objects"),
        flows=[
            {"flow_id": n, "flow_alias": f"flow{n}", "flow_name": f"flow{n}"}
            for n in range(1, 8)
        ],
        flow_steps=[
            step(1, 1, "json_import", None, "inbox", import_config),
            step(2, 1, "merge", "inbox", "core", merge_config),
            step(3, 2, "group", stop_on_error_flag=0),
            step(4, 2, "group", parent_step_id=3),
            step(5, 2, "merge", "core", "core", merge_config, parent_step_id=4),
            step(6, 2, "group", parent_step_id=3),
            step(
                7,
                2,
                "json_export",
                None,
                "core",
                {
                    "where": "amount < [#~parameter:min_amount#]",
                    "columns": {"No": "order_no"},
                },
            ),
            step(
                8,
                3,
                "sql",
                None,
                "core",
                {"columns": {"amount": "1 / (amount - 5)"}, "replace": True},
            ),
            step(9, 3, "transfer", None, "core", copy_config),
            step(
                10,
                4,
                "sql",
                None,
                "other",
                {"columns": {"amount": "1 / (amount - 5)"}, "replace": True},
            ),
            step(11, 4, "group", disabled_flag=1),
            step(12, 4, "transfer", None, "core", copy_config, parent_step_id=11),
            step(13, 4, "transfer", None, "core", copy_config, parent_step_id=10),
            step(14, 4, "group", parent_step_id=14),
            step(
                15, 5, "sheet_import", None, "core", {"properties": {"amount": "Hours"}}
            ),
            step(
                16,
                5,
                "json_import",
                None,
                "core",
                {"properties": {"status": "by"}, "where": "status <> ''"},
            ),
            step(
                17,
                6,
                "transfer",
                None,
                "core",
                {"columns": {"colour": "status"}},
                stop_on_error_flag=0,
            ),
            step(18, 6, "check", None, "core", {"where": "amount > 100"}),
            step(19, 7, "transfer", "core", None, copy_config),
            step(20, 99, "transfer", None, "core", copy_config),
        ],
        object_rows=[
            {
                "object_alias": alias,
                "order_no": "A",
                "status": "open",
                "amount": Decimal(amount),
            }
            for alias, amount in (("core", 5), ("core", 500), ("other", 7))
        ],
        endpoints=[
            {"endpoint_id": n, "flow_id": flow_id, "service_id": 1}
            for n, flow_id in enumerate((1, 1, 5))
        ],
        web_requests=[
            {
                "request_id": 1,
                "service_id": 1,
                "content_type": "application/json",
                "http_body": body,
            }
        ],
        file_uploads=[
            {
                "endpoint_id": 2,
                "file_content": build_workbook(
                    {"Activities": [HEADERS, ["a", None, None, 1.005], [None, "b"]]}
                ),
            }
        ],
        partners=[{"partner_id": 9, "partner_no": "P"}],
    )


def test_flows_match_manually_computed_results(spark, data_dir, tmp_path):
    success_metrics = {
        1: (4, 4, 1, Decimal("0.13")),
        2: (4, 5, 0, Decimal("0.08")),
        7: (1, 2, 0, 505),
        10: (1, 1, 0, Decimal("0.5")),
        15: (1, 3, 0, Decimal("506.01")),
    }
    states = {
        **dict.fromkeys([3, 4, 5, 8, 16, 17, 18, 19], "error"),
        11: "disabled",
        **dict.fromkeys(success_metrics, "success"),
    }
    expected = [
        (n, states.get(n, "not_run"), *success_metrics.get(n, NULL_VALUES))
        for n in range(1, 21)
    ]
    assert (
        bag(run_stored_flows(spark, data_dir, str(tmp_path)).drop("flow_id"))
        == expected
    )

    hub = open_hub(spark, data_dir, str(tmp_path))
    step_runs_df = RunLog(hub).step_runs()
    assert bag(step_runs_df, "step_id") == [(n,) for n in sorted(states)]
    assert step_runs_df.select("flow_run_id").distinct().count() == 7
    errors = dict(
        bag(RunLog(hub).notes().join(step_runs_df, "step_run_id"), "step_id", "message")
    )
    assert len(errors) == 8 and "DIVIDE_BY_ZERO" in errors[8] and "colour" in errors[17]
    counts_df = (
        hub.read("changed_objects")
        .join(step_runs_df, "step_run_id")
        .groupBy("step_id", "object_alias")
        .count()
    )
    assert bag(counts_df) == [
        (1, "inbox", 4),
        (2, "core", 5),
        (10, "other", 1),
        (15, "core", 3),
    ]
    assert bag(
        spark.read.text(str(tmp_path / "object_exports"), recursiveFileLookup=True)
    ) == [('{"No":"A"}',)]


def test_long_flow_does_not_rewrite_rows_of_finished_flows(
    spark, tmp_path_factory, monkeypatch
):
    def spy_write(*args):
        written_df = original_write(*args)
        row_counts.append(written_df.count())
        return written_df

    def spy_take_turn(batch, iteration, step_specs):
        row_counts.clear()
        original_take_turn(batch, iteration, step_specs)
        max_rows_written[iteration] = max(row_counts)

    copy_config = {"where": "true"}
    short_flow_ids = range(10, 110)
    long_flow_steps = [
        step(1, 1, "transfer", "core", "early", copy_config),
        step(2, 1, "check", None, "core", {"where": "amount < 0"}),
        step(3, 1, "json_export", None, "early", {"columns": {"No": "order_no"}}),
    ]
    hub_dir = write_hub_tables(
        tmp_path_factory.mktemp("uneven"),
        flows=[
            {"flow_id": n, "flow_alias": f"flow{n}", "flow_name": f"flow{n}"}
            for n in (1, *short_flow_ids)
        ],
        flow_steps=[
            *long_flow_steps,
            *(
                step(n, n, "transfer", "core", "other", copy_config)
                for n in short_flow_ids
            ),
        ],
        object_rows=[
            {"object_alias": "core", "order_no": order_no, "amount": Decimal(5)}
            for order_no in "AABC"
        ],
    )
    row_counts = []
    max_rows_written = {}
    original_write = storage._write_and_read
    original_take_turn = object_flows._BatchState._take_turn
    monkeypatch.setattr(storage, "_write_and_read", spy_write)
    monkeypatch.setattr(object_flows._BatchState, "_take_turn", spy_take_turn)
    monkeypatch.setattr(object_flows, "RECORDS_PER_FILE", 1, raising=False)
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    expected = [
        (n, n if n in short_flow_ids else 1, "success", 0 if n == 2 else 4, 4, 0, 20)
        for n in (1, 2, 3, *short_flow_ids)
    ]
    assert_same_multiset(
        run_stored_flows(spark, hub_dir, str(warehouse_dir)).collect(), expected
    )
    exported_df = spark.read.text(
        str(warehouse_dir / "object_exports"), recursiveFileLookup=True
    )
    assert bag(exported_df) == [(f'{{"No":"{order_no}"}}',) for order_no in "AABC"]
    assert max_rows_written == {1: 404, 2: 8, 3: 4}


def test_cli_reports_failed_flows(spark, data_dir, capsys):
    assert main(["batch", "flow7", "--data", data_dir]) == 1
    assert (
        "of flow 'flow7' failed: The step has no target object"
        in capsys.readouterr().out
    )
    assert main(["batch", "flow8", "--data", data_dir]) == 2


def test_no_flows(spark, empty_hub):
    assert run_stored_flows(spark, empty_hub).collect() == []
