"""Streaming file sources. Spark's checkpoint tracks which files have been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def read_upload_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files that arrive in a directory as uploads, parsing ``upload_id`` from the file name prefix."""
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        .load(input_dir)
    )
    file_name = F.substring_index("path", "/", -1)
    upload_id = F.regexp_extract(file_name, "^-?[0-9]+", 0).try_cast("bigint")
    created_on = F.convert_timezone(None, F.lit("UTC"), "modificationTime")
    uploads_df = files_df.select(upload_id, created_on, file_name, "content")
    return uploads_df.toDF("upload_id", "created_on", "file_name", "file_content")
