"""Date dimension generation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError

# SQL expression for each date attribute. Week numbers follow ISO 8601, and Monday is weekday 0.
DAY_ATTRIBUTES = {
    "year": "year(date)",
    "month": "month(date)",
    "day": "day(date)",
    "quarter": "quarter(date)",
    "week_no": "weekofyear(date)",
    "weekday_no": "weekday(date)",
    "weekend_flag": "CAST(weekday(date) >= 5 AS INT)",
}


def build_calendar(
    dates_df: DataFrame,
    days_back: int = 0,
    days_forward: int = 365,
    column_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build a date dimension around the dates in the first column of ``dates_df``.

    The result has one row per day from ``days_back`` days before to ``days_forward`` days after each input date.
    ``id`` is the date as yyyymmdd. ``column_names`` renames attributes other than ``id`` and ``date``.
    """
    aliases = dict(column_names or {})
    unknown = aliases.keys() - DAY_ATTRIBUTES.keys()
    if unknown:
        raise ConfigurationError(
            f"A date dimension has no attributes {sorted(unknown)}"
        )
    if days_back + days_forward < 0:
        raise ConfigurationError("A date dimension cannot end before it starts")
    anchor_date = dates_df[0].cast("date")
    date_range = F.sequence(
        F.date_sub(anchor_date, days_back), F.date_add(anchor_date, days_forward)
    )
    days_df = dates_df.select(F.explode(date_range).alias("date")).distinct()
    attributes = [
        F.expr(sql).alias(aliases.get(name, name))
        for name, sql in DAY_ATTRIBUTES.items()
    ]
    return days_df.select(
        F.expr("year(date) * 10000 + month(date) * 100 + day(date) AS id"),
        "date",
        *attributes,
    )
