"""Table schemas, API schemas and shared job defaults for the order hub."""

import json
from contextlib import suppress
from datetime import datetime
from importlib import resources

from pyspark.sql import SparkSession

from loadwright.errors import NothingImported
from loadwright.plans.flow import Step, run_step
from loadwright.schema import ApiDocument
from loadwright.sources.tables import Warehouse, parquet_inputs

API = ApiDocument(
    json.loads(resources.files(__package__).joinpath("hub_api.json").read_bytes())
)

# End of the hub's log data. For reproducibility, jobs take the time as an argument instead of using the system clock.
NOW = datetime(2024, 7, 1)
TODAY = NOW.date()

# Default run IDs written to rows by manually triggered loads.
MANUAL_RUN_IDS = {"flow_run_id": -1, "step_run_id": -2}

# Schema shared by all objects in stored flows.
OBJECT_COLUMNS = "order_no string, partner_no string, partner_id bigint, status string, amount decimal(18,2)"

TABLE_SCHEMAS = {
    "staged_orders": """
        stage_id bigint, flow_run_id bigint, loaded_on timestamp_ntz, modified_on timestamp_ntz, order_no string,
        external_ref string, partner_no string, country string, order_date date, delivery_date date, quantity int,
        amount decimal(18,2), currency string, status string, tags string, author string, remark string,
        custom_fields string""",
    "purchase_orders": """
        order_no string, external_ref string, partner_id bigint, order_date date, quantity int, amount decimal(18,2),
        status string, tags string, internal_note string, modified_on timestamp_ntz, flow_run_id bigint,
        step_run_id bigint""",
    "partners": """
        partner_id bigint, partner_no string, partner_name string, country_id bigint, email string, phone string,
        credit_limit decimal(18,2), is_active boolean, categories array<string>, modified_on timestamp_ntz""",
    "master_codes": "code_id bigint, code_kind string, short_code string, code_name string, parent_id bigint",
    "web_requests": """
        request_id bigint, created_on timestamp_ntz, service_id bigint, flow_run_id bigint, url string,
        url_path string, http_method string, http_headers string, content_type string, http_body string,
        response_body string""",
    "request_events": """
        event_id bigint, request_id bigint, event_time timestamp_ntz, arrived_on timestamp_ntz, status int,
        response_code int, error_message string""",
    "file_uploads": """
        upload_id bigint, created_on timestamp_ntz, endpoint_id bigint, flow_run_id bigint, file_name string,
        upload_comment string, file_content binary""",
    "flows": """
        flow_id bigint, flow_name string, flow_alias string, flow_version string, app_name string,
        description string, created_on timestamp_ntz""",
    "flow_steps": """
        step_id bigint, flow_id bigint, parent_step_id bigint, step_sequence int, step_name string, step_type string,
        step_kind string, from_object string, from_name string, to_object string, to_name string, disabled_flag int,
        stop_on_error_flag int""",
    "step_configs": "step_id bigint, step_config string",
    "object_rows": f"row_id bigint, object_alias string, {OBJECT_COLUMNS}",
    "saved_filters": "filter_id bigint, filter_name string, condition_group string, parameters string",
    "endpoints": """
        endpoint_id bigint, flow_id bigint, endpoint_kind string, endpoint_name string, service_id bigint,
        local_url string, service_version string, route string, subfolder string, enabled_flag int""",
    "step_runs": """
        step_run_id bigint, flow_run_id bigint, flow_id bigint, step_id bigint, flow_run_pos int,
        start_time timestamp_ntz, end_time timestamp_ntz, timeout_seconds int, result_count int, result_json string,
        after_step_run_id bigint, incremental_flag int, success_flag int, error_flag int, disabled_flag int,
        skipped_flag int, invalidated_flag int, error_message string, error_log_id string""",
    "step_notes": """
        note_id bigint, created_on timestamp_ntz, flow_run_id bigint, step_run_id bigint, message string,
        message_type string, count_reads int, count_writes int, count_creates int, count_updates int,
        count_deletes int, count_errors int, count_warnings int, context_data string, visible_for_roles string""",
}


def open_hub(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> Warehouse:
    """Return a warehouse whose tables are initialized from the Parquet files in ``data_dir``."""
    return Warehouse(
        spark, warehouse_dir, parquet_inputs(spark, data_dir, TABLE_SCHEMAS)
    )


def run_import(
    step: Step,
    hub: Warehouse,
    flow_run_id: int | None = None,
    clock: datetime | None = None,
) -> None:
    """Run an import step, suppressing ``NothingImported`` so that the calling job can report on it.

    An import that rejects all of its input is still logged as failed.
    """
    with suppress(NothingImported):
        run_step(step, hub, flow_run_id=flow_run_id, clock=clock)
