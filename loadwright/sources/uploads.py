"""Store uploaded files and collect their metadata."""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright import storage
from loadwright.functions.text import ascii_lower, empty_as_null
from loadwright.operators.joins import join_lookup
from loadwright.sources import file_writer

# Pickle the writer module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_writer)

# Media types by file extension.
MEDIA_TYPES = {
    ".xlsx": "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet",
    ".csv": "text/csv",
}
UNKNOWN_MEDIA_TYPE = "application/octet-stream"


def infer_media_type(file_name: Column) -> Column:
    matches = [
        F.when(ascii_lower(file_name).endswith(ext), media_type)
        for ext, media_type in MEDIA_TYPES.items()
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN_MEDIA_TYPE))


def store_files(
    df: DataFrame, folder: str, path: Column, content: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return a DataFrame that, when evaluated, writes each non-null ``content`` to ``path`` under ``folder``.

    The result has ``keep_cols`` plus metadata from reading each file back: ``size_bytes``, ``md5`` and ``stored_as``,
    which differs from ``path`` only if it had to be sanitized. The writes are idempotent, so recomputation is safe.
    """
    non_null_df = df.where(F.col(content).isNotNull())
    files_df = non_null_df.select(
        *keep_cols, path.alias("path"), F.col(content).alias("content")
    )
    metadata_schema = StructType.fromDDL(
        "stored_as string, size_bytes bigint, md5 string"
    )
    folder_uri = storage.qualify_path(df.sparkSession, folder).replace(
        "s3a://", "s3://", 1
    )
    write_batches = partial(file_writer.write_files, folder_uri=folder_uri)
    return files_df.mapInArrow(
        write_batches, StructType([*df.select(*keep_cols).schema, *metadata_schema])
    )


def store_uploads(
    uploads_df: DataFrame, endpoints_df: DataFrame, folder: str
) -> DataFrame:
    """Lazily store each upload at ``<endpoint subfolder>/<upload_id>/<file_name>`` and return the file metadata."""
    path = F.concat_ws("/", empty_as_null(F.col("subfolder")), "upload_id", "file_name")
    enriched_df = join_lookup(
        uploads_df, endpoints_df.select("endpoint_id", "subfolder"), ["endpoint_id"]
    ).withColumns(
        {"storage_path": path, "mime_type": infer_media_type(F.col("file_name"))}
    )
    keep_cols = ["upload_id", "flow_run_id", "storage_path", "mime_type"]
    return store_files(
        enriched_df, folder, F.col("storage_path"), "file_content", keep_cols
    )
