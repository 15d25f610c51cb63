"""Date and time arithmetic on timezone-naive values. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole seconds, truncated toward zero."""
    return (end - start).cast("bigint")


def add_seconds(time: Column, seconds: Column) -> Column:
    return time + F.make_dt_interval(secs=seconds)


def hour_start(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def month_start(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")
