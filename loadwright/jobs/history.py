"""Jobs that report on the run log and invalidate runs, including runs of this package's own flows."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.dates import month_start
from loadwright.jobs.hub import NOW, TODAY, open_hub
from loadwright.operators import durations, notes, run_history
from loadwright.operators.joins import join_lookup, filter_group_extreme
from loadwright.operators.versions import with_version_labels
from loadwright.plans.run_log import RunLog
from loadwright.storage import materialize


def flow_run_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Return each flow run with its step counts, validity, row count, duration and error."""
    return run_history.summarize_runs(
        _open_run_log(spark, data_dir, warehouse_dir).step_runs(), now
    )


def flow_run_status(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    now: datetime = NOW,
) -> DataFrame:
    """Return each run with its flow label and status, for monitoring."""
    flows = with_version_labels(
        open_hub(spark, data_dir, warehouse_dir).read("flows")
    ).select("flow_id", "label")
    runs = join_lookup(
        flow_run_summary(spark, data_dir, warehouse_dir, now=now), flows, ["flow_id"]
    )
    return runs.select(
        "flow_run_id",
        "flow_id",
        "label",
        "start_time",
        run_history.run_status().alias("status"),
    )


def slowest_run_steps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the slowest successful step of each run, including ties."""
    slowest_steps = filter_group_extreme(
        _read_step_durations(spark, data_dir, warehouse_dir),
        ["flow_run_id"],
        "actual_seconds",
    )
    return slowest_steps.select(
        "flow_run_id", "step_run_id", "step_id", "step_kind", "actual_seconds"
    )


def latest_flow_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest run of each flow that has run at least once."""
    return run_history.get_latest_runs(
        _open_run_log(spark, data_dir, warehouse_dir).step_runs()
    )


def daily_run_timeline(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    today: date = TODAY,
    days: int = 30,
) -> DataFrame:
    """Return daily valid and invalid run counts, rows processed and mean duration for the last ``days`` days."""
    return run_history.summarize_daily_runs(
        flow_run_summary(spark, data_dir, warehouse_dir), today, days
    )


def flow_overview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each flow with its step count, route count and latest run outcome."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    definitions = map(hub.read, ("flows", "flow_steps", "endpoints"))
    return run_history.summarize_flows(*definitions, RunLog(hub).step_runs())


def intake_outcomes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each request and upload with the outcome, duration and counters of the run it triggered."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    requests = hub.read("web_requests").selectExpr(
        "'request' AS intake_kind", "request_id AS intake_id", "flow_run_id"
    )
    uploads = hub.read("file_uploads").selectExpr(
        "'upload' AS intake_kind", "upload_id AS intake_id", "flow_run_id"
    )
    run_log = RunLog(hub)
    counters = ["count_reads", "count_writes", "count_errors"]
    return run_history.with_run_outcomes(
        requests.unionByName(uploads), run_log.step_runs(), run_log.notes(), counters
    )


def last_valid_watermark(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the stored watermark that each step's next incremental run resumes from."""
    return run_history.get_last_valid_runs(
        _open_run_log(spark, data_dir, warehouse_dir).step_runs()
    )


def invalidate_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    scope: str = "latest",
    flow_id: int | None = None,
    flow_run_id: int | None = None,
) -> DataFrame:
    """Invalidate runs (by default, the latest of each flow) and return the fallback run for each affected step."""
    run_log = _open_run_log(spark, data_dir, warehouse_dir)
    invalidated_runs = run_log.invalidate(
        scope, flow_id=flow_id, flow_run_id=flow_run_id
    )
    fallback_runs = run_history.get_last_valid_runs(run_log.step_runs()).selectExpr(
        "step_id", "step_run_id AS fallback_step_run_id"
    )
    report = invalidated_runs.select(
        "step_run_id", "flow_id", "flow_run_id", "step_id", "was_invalidated"
    )
    return join_lookup(report, fallback_runs, ["step_id"])


def incremental_run_chains(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Trace each incremental step run back to its base full load, flagging chains that contain an invalidated run."""
    return run_history.resolve_incremental_chains(
        _open_run_log(spark, data_dir, warehouse_dir).step_runs()
    )


def trace_rows_to_runs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return orders last written by a failed, hung or invalidated run, with the step and flow that wrote them."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    orders = hub.read("purchase_orders").select(
        "order_no", "flow_run_id", "step_run_id"
    )
    affected_orders = run_history.find_rows_from_invalid_runs(
        orders, RunLog(hub).step_runs(), hub.read("flow_steps"), hub.read("flows")
    )
    return affected_orders.drop("step_run_id")


def note_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up note counters by run and type, with subtotals per run and a grand total."""
    counters = [
        f"count_{name}"
        for name in ("reads", "writes", "creates", "updates", "deletes", "errors")
    ]
    return notes.rollup_counters(
        _open_run_log(spark, data_dir, warehouse_dir).notes(), counters
    )


def keep_last_notes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    limit: int = 500,
) -> DataFrame:
    """Return the latest ``limit`` notes of each run, numbered in arrival order before the limit is applied."""
    latest_notes = notes.keep_latest_notes(
        _open_run_log(spark, data_dir, warehouse_dir).notes(), limit
    )
    return latest_notes.select("note_id", "flow_run_id", "ordering_id", "message")


def visible_notes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    roles: Sequence[str] = ("AUDITOR", "BUYER"),
) -> DataFrame:
    """Return the notes visible to a user with the given roles."""
    filtered_notes = notes.filter_visible_notes(
        _open_run_log(spark, data_dir, warehouse_dir).notes(), roles
    )
    return filtered_notes.select(
        "note_id", "flow_run_id", "message_type", "message", "shared_roles"
    )


def approx_step_durations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute duration percentiles by step kind and month, for use in setting timeouts."""
    step_durations = _read_step_durations(spark, data_dir, warehouse_dir).withColumn(
        "run_month", month_start(F.col("start_time"))
    )
    return durations.compute_duration_percentiles(
        step_durations, ["step_kind", "run_month"]
    )


def fit_step_duration_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    train_before: date = date(2024, 6, 1),
) -> DataFrame:
    """Fit a model on step runs before ``train_before`` and return actual and predicted durations for the rest."""
    step_durations = _read_step_durations(spark, data_dir, warehouse_dir).where(
        "step_kind <> 'group'"
    )
    is_training = F.col("start_time") < train_before
    model = materialize(durations.fit_duration_model(step_durations.where(is_training)))
    predictions = durations.predict_durations(step_durations.where(~is_training), model)
    return predictions.select(
        "step_run_id", "step_kind", "result_count", "actual_seconds", "expected_seconds"
    )


def _open_run_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> RunLog:
    return RunLog(open_hub(spark, data_dir, warehouse_dir))


def _read_step_durations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> DataFrame:
    hub = open_hub(spark, data_dir, warehouse_dir)
    return durations.compute_step_durations(
        RunLog(hub).step_runs(), hub.read("flow_steps")
    )
