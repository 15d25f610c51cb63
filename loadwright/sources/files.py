"""Read and write folders of CSV and JSON Lines files so that values round-trip losslessly.

The only exception is an empty string in CSV, which is read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadwright.errors import validate_choice

# Use RFC 4180 quoting, where the quote is the only special character, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

WRITE_OPTIONS = {
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
}
READ_OPTIONS = {
    "csv": {**_CSV_OPTIONS, "multiLine": True, "lineSep": "\n", "enforceSchema": False},
    "json": {},
}


def write_files(
    df: DataFrame, folder: str, file_format: str, rows_per_file: int = 1_000_000
) -> None:
    """Write ``df`` to a new folder in the given file format.

    Multiline CSV is not splittable, so ``rows_per_file`` limits the size of each file to keep reads parallel.
    """
    validate_choice("file format", file_format, WRITE_OPTIONS)
    df.write.format(file_format).options(
        maxRecordsPerFile=rows_per_file, **WRITE_OPTIONS[file_format]
    ).save(folder)


def read_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    **options,
) -> DataFrame:
    """Read a folder with an explicit schema. A record or CSV header that does not match the schema fails the job.

    ``options`` are passed to Spark's reader, for example ``lineSep="\\r\\n"`` or ``sep=";"``.
    """
    validate_choice("file format", file_format, READ_OPTIONS)
    reader_options = {"mode": "FAILFAST", **READ_OPTIONS[file_format], **options}
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**reader_options)
        .load(folder)
    )
