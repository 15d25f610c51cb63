"""Watermark strategies for selecting new rows in incremental steps.

The watermark is a string stored in the run log by the step's last valid run. Bounds are added to the query plan as
literals, so predicate pushdown can skip old files. Watermarks never decrease; invalidate runs to reprocess rows.
"""

from dataclasses import dataclass
from datetime import timedelta
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import StepFailed
from loadwright.functions.expressions import quoted, sql_arguments
from loadwright.plans.flow import RunContext


class IncrementalStrategy(Protocol):
    def select(self, ctx: RunContext, df: DataFrame) -> tuple[DataFrame, str | None]:
        """Return the rows to process in this run and the watermark to store after they are written."""


@dataclass(frozen=True)
class SinceLastRun:
    """Do a full load first, then read rows whose ``column`` is at or after the previous run's logical timestamp.

    A negative ``offset_minutes`` adds a lookback window for late-arriving rows. Rows may be read more than once,
    so use this strategy with an upsert.
    """

    column: str
    offset_minutes: int = 0

    def select(self, ctx: RunContext, df: DataFrame) -> tuple[DataFrame, str]:
        last_watermark = ctx.last_run.mark
        new_watermark = (ctx.clock + timedelta(minutes=self.offset_minutes)).isoformat(
            sep=" "
        )
        if last_watermark is None:
            return df, new_watermark
        return df.where(
            F.col(self.column) >= _cast_watermark(last_watermark, df, self.column)
        ), max(last_watermark, new_watermark)


@dataclass(frozen=True)
class BetweenWatermarks:
    """Compute the new watermark first, then read rows where last watermark < ``column`` <= new watermark.

    The watermark defaults to the column's maximum. ``mark_query`` overrides this with a scalar query, which may read
    ``IDENTIFIER(:source)``. No row is read twice; late-arriving rows at or below the stored watermark are never read.
    """

    column: str
    mark_query: str | None = None

    def select(self, ctx: RunContext, df: DataFrame) -> tuple[DataFrame, str | None]:
        last_watermark = ctx.last_run.mark
        new_watermark = self._current_mark(ctx, df)
        is_new = F.col(self.column) <= _cast_watermark(new_watermark, df, self.column)
        if last_watermark is not None:
            is_new &= F.col(self.column) > _cast_watermark(
                last_watermark, df, self.column
            )
        return df.where(is_new), new_watermark

    def _current_mark(self, ctx: RunContext, df: DataFrame) -> str | None:
        query = (
            self.mark_query
            or f"SELECT max({quoted(self.column)}) FROM IDENTIFIER(:source)"
        )
        with ctx.views({"source": df}) as bindings:
            result_df = ctx.spark.sql(query, sql_arguments(bindings))
            watermark = F.greatest(
                _cast_watermark(result_df[0], df, self.column),
                _cast_watermark(ctx.last_run.mark, df, self.column),
            )
            result_rows = result_df.select(watermark.cast("string")).take(2)
        if len(result_df.columns) != 1 or len(result_rows) != 1:
            raise StepFailed(
                "The mark query must return exactly one row with one column"
            )
        return result_rows[0][0]


def _cast_watermark(
    watermark: Column | str | None, df: DataFrame, column: str
) -> Column:
    return F.lit(watermark).cast(df.schema[column].dataType)
