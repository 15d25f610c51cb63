"""Jobs that process uploaded activity workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.jobs.hub import API, open_hub, run_import
from loadwright.operators.checks import Check
from loadwright.operators.imports import ImportRules
from loadwright.operators.intake import assign_new_run_ids
from loadwright.operators.joins import join_lookup, with_group_aggregates
from loadwright.operators.ordering import first_per_key
from loadwright.plans.import_steps import SheetImport
from loadwright.plans.run_log import RunLog
from loadwright.sources.tables import repartition_if_small
from loadwright.sources.uploads import store_uploads
from loadwright.sources.workbooks import LOADED, read_workbooks, select_sheet_rows

ACTIVITY_SCHEMA = API.record("Activity")
SHEET_ROW_KEY = ["upload_id", "row_no"]


def read_workbook_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return typed activity rows from all workbooks, with the column headers of each row's invalid cells."""
    uploads = repartition_if_small(
        open_hub(spark, data_dir, warehouse_dir).read("file_uploads")
    )
    return select_sheet_rows(
        read_workbooks(uploads, ACTIVITY_SCHEMA, ["upload_id"]), ["upload_id"]
    ).drop("raw")


def import_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert activities from all valid workbooks and return the target table. Later files take precedence."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = SheetImport(
        name="import_workbooks",
        source="file_uploads",
        schema=ACTIVITY_SCHEMA,
        before_load=[
            lambda df: with_group_aggregates(
                df, ["activity_id"], {"times_loaded": F.count("*")}
            )
        ],
        carry=[*SHEET_ROW_KEY, "times_loaded"],
    )
    run_import(step, hub)
    return hub.read(ACTIVITY_SCHEMA.table).select(*ACTIVITY_SCHEMA.columns, *step.carry)


def import_workbooks_strict(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append workbooks to ``activity_log``, rejecting any with a missing column or invalid cell; report per file."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    step = SheetImport(
        name="import_workbooks_strict",
        source="file_uploads",
        schema=ACTIVITY_SCHEMA,
        strict=True,
        target="activity_log",
        match_columns=(),
        carry=SHEET_ROW_KEY,
    )
    run_import(step, hub)
    was_read = F.col("verdict").isin("invalid_cells", LOADED)
    return hub.read("activity_log_files").select(
        "upload_id",
        "verdict",
        F.when(was_read, F.col("rows_read")).alias("rows_read"),
        F.when(was_read, F.col("bad_rows")).alias("bad_rows"),
        F.when(was_read, F.col("first_bad_row")).alias("first_bad_row"),
        "rows_written",
    )


def import_partner_hours(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Attribute the hours of finished activities to each order's partner and quarantine rows with unknown orders."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    schema = API.record("BookedHours")
    step = SheetImport(
        name="import_partner_hours",
        source="file_uploads",
        schema=schema,
        rules=ImportRules(
            [Check("unfinished", "raw.Status IS DISTINCT FROM 'done'", removes=True)]
        ),
        skip_invalid_rows=True,
        carry=SHEET_ROW_KEY,
    )
    run_import(step, hub)
    return hub.read(schema.table).select(
        *SHEET_ROW_KEY, "order_no", "partner_id", "hours"
    )


def replay_failed_uploads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reimport uploads from failed runs, each with a new run ID that is logged alongside the original."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    uploads = hub.read("file_uploads")
    run_log = RunLog(hub)
    step_runs = run_log.step_runs()
    failed_steps = step_runs.where("error_flag = 1").select(
        "flow_run_id", "flow_run_pos", "flow_id", "step_id"
    )
    failed_uploads = join_lookup(
        uploads,
        first_per_key(failed_steps, ["flow_run_id"], ["flow_run_pos"]),
        ["flow_run_id"],
        "inner",
    )
    hub.table("replayed_uploads").replace(
        assign_new_run_ids(failed_uploads, "upload_id", [uploads, step_runs])
    )
    step = SheetImport(
        name="replay_failed_uploads",
        source="replayed_uploads",
        schema=ACTIVITY_SCHEMA,
        target="replayed_activities",
        match_columns=(),
        carry=[*SHEET_ROW_KEY, "flow_run_id"],
    )
    run_import(step, hub)

    original_runs = hub.read("replayed_uploads").select(
        "upload_id", "old_run_id", "flow_id", "step_id"
    )
    replays = hub.read("replayed_activities_files").join(original_runs, "upload_id")
    is_loaded = F.col("verdict") == LOADED
    outcome_columns = {
        "success_flag": is_loaded.cast("int"),
        "error_flag": (~is_loaded).cast("int"),
        "error_message": F.when(~is_loaded, F.col("verdict")),
        "result_count": F.col("rows_written"),
    }
    run_log.record_all(
        replays.withColumns(outcome_columns).select(
            "flow_run_id", "flow_id", "step_id", *outcome_columns
        )
    )
    return replays.select(
        "upload_id",
        "old_run_id",
        F.when(is_loaded, LOADED).otherwise("failed").alias("verdict"),
        F.col("rows_written").alias("rows_loaded"),
        F.col("flow_run_id").alias("new_run_id"),
    )


def register_uploads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each uploaded file in its endpoint's directory and return its path, MIME type, size and checksum."""
    hub = open_hub(spark, data_dir, warehouse_dir)
    inventory_table = hub.table("upload_inventory")
    inventory_table.replace(
        store_uploads(
            repartition_if_small(hub.read("file_uploads")),
            hub.read("endpoints"),
            hub.folder("uploaded_files"),
        )
    )
    return inventory_table.read().select(
        "upload_id", "storage_path", "mime_type", "size_bytes", "md5", "flow_run_id"
    )
