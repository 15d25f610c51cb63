"""Command-line interface for listing jobs and running jobs or flows, either manually or from a scheduler."""

import argparse
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from loadwright.errors import (
    ConfigurationError,
    FlowFailed,
    LoadwrightError,
    validate_choice,
)
from loadwright.jobs import (
    definitions,
    exports,
    flows,
    history,
    incremental,
    loads,
    mappings,
    messages,
    quality,
    requests,
    transfers,
    uploads,
)
from loadwright.jobs.hub import open_hub
from loadwright.operators.versions import with_version_labels
from loadwright.plans.flow import Flow, run_flows
from loadwright.plans.run_log import random_id
from loadwright.session import build_session
from loadwright.sources.tables import Warehouse

JOB_MODULES = (
    messages,
    uploads,
    transfers,
    loads,
    incremental,
    flows,
    quality,
    mappings,
    exports,
    requests,
    history,
    definitions,
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that take a ``data_dir`` parameter, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a flow or step failed, 2 on a configuration error."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options)
    except LoadwrightError as error:
        print(error, file=sys.stderr)
        return 2 if isinstance(error, ConfigurationError) else 1


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of input tables, one <name>.parquet each"
    )
    common_parser.add_argument(
        "--warehouse", help="folder for tables and the run log; by default a fresh one"
    )
    common_parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter; may be repeated",
    )

    parser = argparse.ArgumentParser(
        prog="loadwright", description="Data integration on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)
    job_parser = subparsers.add_parser("job", parents=[common_parser], help="run a job")
    job_parser.add_argument("name")
    job_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    job_parser.set_defaults(command=_run_job)
    flow_parser = subparsers.add_parser(
        "flow",
        parents=[common_parser],
        help="start flows written in Python, one after another",
    )
    flow_parser.add_argument(
        "names",
        nargs="+",
        metavar="[MODULE:]NAME",
        help="a flow of that module, or a built-in one",
    )
    flow_parser.add_argument(
        "--run-id",
        type=int,
        action="append",
        help="the id of a run; repeat it for several flows",
    )
    flow_parser.set_defaults(command=_run_flows)
    batch_parser = subparsers.add_parser(
        "batch",
        parents=[common_parser],
        help="run many stored flows on objects together",
    )
    batch_parser.add_argument(
        "selectors",
        nargs="*",
        metavar="ALIAS[:VERSION]",
        help="by default every stored flow",
    )
    batch_parser.set_defaults(command=_run_batch)
    unused_parser = subparsers.add_parser(
        "unused", help="list the folders of a warehouse that no table needs any more"
    )
    unused_parser.add_argument("--warehouse", required=True)
    unused_parser.set_defaults(command=_list_unused)
    return parser


def _list_jobs(_: argparse.Namespace) -> int:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0].replace("``", "")
        for name, job in find_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:28}{summary}\n" for name, summary in summaries.items())
    )
    return 0


def _list_unused(options: argparse.Namespace) -> int:
    for path in Warehouse(build_session(), options.warehouse).superseded_paths():
        print(path)
    return 0


def _run_job(options: argparse.Namespace) -> int:
    jobs = find_jobs()
    if options.name not in jobs:
        raise ConfigurationError(
            f"There is no job '{options.name}'; 'loadwright list' shows all"
        )
    defaults = jobs[options.name].__kwdefaults__ or {}
    params = {}
    for name, raw_value in _parse_settings(options).items():
        validate_choice("parameter", name, defaults)
        params[name] = _parse_param_value(raw_value, defaults[name])
    result_df = jobs[options.name](
        build_session(options.master), options.data, options.warehouse, **params
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return 0


def _run_flows(options: argparse.Namespace) -> int:
    run_ids = options.run_id or [random_id() for _ in options.names]
    if not len(options.names) == len(run_ids) == len(set(run_ids)):
        raise ConfigurationError("Give each flow a --run-id of its own, or none at all")
    params = {
        name: _parse_param_value(raw_value)
        for name, raw_value in _parse_settings(options).items()
    }
    hub = open_hub(build_session(options.master), options.data, options.warehouse)
    flows_by_run_id = dict(zip(run_ids, map(_find_flow, options.names), strict=True))
    failures = run_flows(flows_by_run_id, hub, params)
    for flow_run_id, flow in flows_by_run_id.items():
        print(
            failures.get(
                flow_run_id, f"Run {flow_run_id} of flow '{flow.name}' succeeded"
            )
        )
    print(f"Tables and run log: {hub.root}")
    return 1 if failures else 0


def _find_flow(name: str) -> Flow:
    if ":" not in name:
        validate_choice("flow", name, flows.FLOWS)
        return flows.FLOWS[name]
    try:
        resolved = pkgutil.resolve_name(name)
    except (ValueError, ImportError, AttributeError) as error:
        raise ConfigurationError(
            f"There is no flow '{name}': {error}. Stored flows start with 'batch'"
        ) from error
    if not isinstance(resolved, Flow):
        raise ConfigurationError(f"'{name}' is no flow")
    return resolved


def _run_batch(options: argparse.Namespace) -> int:
    params = {
        name: _parse_param_value(raw_value)
        for name, raw_value in _parse_settings(options).items()
    }
    hub = open_hub(build_session(options.master), options.data, options.warehouse)
    failed_df = flows.start_object_flows(hub, options.selectors, params).where(
        "ends_flow"
    )
    labeled_df = failed_df.join(
        with_version_labels(hub.read("flows")), "flow_id"
    ).select("flow_run_id", "versioned_alias", "error")
    exit_code = 0
    for run in labeled_df.toLocalIterator():
        print(FlowFailed(run.versioned_alias, run.flow_run_id, run.error))
        exit_code = 1
    print(f"Tables and run log: {hub.root}")
    return exit_code


def _parse_settings(options: argparse.Namespace) -> dict[str, str]:
    if any("=" not in setting for setting in options.set):
        raise ConfigurationError("--set takes NAME=VALUE")
    return dict(setting.split("=", 1) for setting in options.set)


def _parse_param_value(raw_value: str, default: Any = None) -> Any:
    """Parse a value according to the type of its default: a date, datetime, string or comma-separated list.

    For any other type, parse it as JSON and fall back to the raw string.
    """
    if isinstance(default, date | datetime):
        try:
            return type(default).fromisoformat(raw_value)
        except ValueError as error:
            raise ConfigurationError(str(error)) from error
    if isinstance(default, tuple):
        return [_parse_param_value(item, default[0]) for item in raw_value.split(",")]
    try:
        return raw_value if isinstance(default, str) else json.loads(raw_value)
    except json.JSONDecodeError:
        return raw_value
