"""Step duration statistics: percentiles for choosing timeouts and a regression model for detecting slow runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.dates import seconds_between
from loadwright.operators.joins import join_lookup

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def compute_step_durations(step_runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the successful, finished runs of known steps with their ``step_kind`` and ``actual_seconds``."""
    finished_runs = step_runs.where("success_flag = 1 AND end_time IS NOT NULL")
    durations = finished_runs.withColumn(
        "actual_seconds", seconds_between(F.col("start_time"), F.col("end_time"))
    )
    return durations.join(steps.select("step_id", "step_kind"), "step_id")


def compute_duration_percentiles(
    durations: DataFrame,
    group_by: Sequence[str],
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute exact ``run_count`` and ``max_seconds`` and approximate percentiles (e.g. ``p95_seconds``) per group."""
    estimates = F.percentile_approx(
        "actual_seconds",
        [percent / 100 for percent in percentiles],
        PERCENTILE_ACCURACY,
    )
    return durations.groupBy(*group_by).agg(
        F.count("*").alias("run_count"),
        F.max("actual_seconds").alias("max_seconds"),
        *(
            estimates[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(percentiles)
        ),
    )


def fit_duration_model(durations: DataFrame) -> DataFrame:
    """Fit ``base_seconds + seconds_per_row * rows`` per ``step_kind``, plus a global model with a null ``step_kind``.

    Hung runs would dominate a fit to the raw durations, so runs are bucketed by row count on a log scale. The model
    is fitted to the bucket medians by weighted least squares, minimizing the relative error.
    """
    magnitude = F.floor(2 * F.log2(F.greatest("result_count", F.lit(0)) + F.lit(1.0)))
    buckets = (
        durations.withColumn("_magnitude", magnitude)
        .groupingSets(
            [["step_kind", "_magnitude"], ["_magnitude"]], "step_kind", "_magnitude"
        )
        .agg(
            F.avg("result_count").alias("x"),
            F.median("actual_seconds").alias("y"),
            F.count("*").alias("runs"),
        )
    )
    weight = F.col("runs") / (F.abs("y") + 1) ** 2
    weighted_means = [
        (F.sum(weight * F.expr(term)) / F.sum(weight))
        for term in ("x", "y", "x * x", "x * y")
    ]
    mean_x, mean_y, mean_xx, mean_xy = weighted_means
    slope = F.when(
        F.count("*") > 1,
        F.try_divide(mean_xy - mean_x * mean_y, mean_xx - mean_x * mean_x),
    )
    seconds_per_row = F.greatest(slope, F.lit(0.0))
    return buckets.groupBy("step_kind").agg(
        (mean_y - seconds_per_row * mean_x).alias("base_seconds"),
        seconds_per_row.alias("seconds_per_row"),
    )


def predict_durations(runs: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``expected_seconds``, falling back to the global model for unseen step kinds."""
    coefficients = model.select(
        "step_kind", F.struct("base_seconds", "seconds_per_row").alias("_line")
    )
    resolved_coefficients = F.coalesce(
        "_line", coefficients.where("step_kind IS NULL").select("_line").scalar()
    )
    prediction = F.col("_line.base_seconds") + F.col("_line.seconds_per_row") * F.col(
        "result_count"
    )
    joined = join_lookup(runs, coefficients, ["step_kind"]).withColumn(
        "_line", resolved_coefficients
    )
    return joined.withColumn(
        "expected_seconds", F.greatest(prediction, F.lit(0.0))
    ).drop("_line")
