"""SQL assertions and full-view validation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.functions.expressions import sql_arguments
from loadwright.operators.mapping import add_template_columns
from loadwright.session import temporary_settings


@dataclass(frozen=True)
class Assertion:
    """A query that returns one row per violation. ``message`` is a template filled from the row and the parameters."""

    name: str
    sql: str
    message: str
    severity: str = "critical"
    stops: bool = True


def find_violations(
    spark: SparkSession, assertions: Sequence[Assertion], params: Mapping[str, Any]
) -> DataFrame:
    """Return all violations, with each query's columns, ``check_name``, ``message``, ``severity`` and ``stops``."""
    if not assertions:
        raise ConfigurationError("There is no assertion to run")

    def run_assertion(assertion: Assertion) -> DataFrame:
        violations = spark.sql(assertion.sql, sql_arguments(params))
        metadata = {
            "check_name": assertion.name,
            "severity": assertion.severity,
            "stops": assertion.stops,
        }
        with_message = add_template_columns(
            violations, {"message": assertion.message}, params
        )
        return with_message.withColumns(
            {name: F.lit(value) for name, value in metadata.items()}
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(run_assertion, assertions),
    )


def evaluate_view(
    spark: SparkSession, sql: str, params: Mapping[str, Any] | None = None
) -> int:
    """Evaluate every column of every row of a query and return the row count, raising any evaluation error.

    ``count()`` is not enough: Spark prunes the columns that a count does not need, which hides their errors.
    """
    observation = Observation()
    with temporary_settings(spark, {"spark.sql.ansi.enabled": "true"}):
        df = spark.sql(sql, sql_arguments(params)).observe(
            observation, F.count("*").alias("rows")
        )
        df.write.format("noop").mode("append").save()
    return observation.get["rows"]
