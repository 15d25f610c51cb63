"""Apply a user-defined table function (UDTF) to the sorted rows of each group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.operators.ordering import Order, build_sort_orders


def apply_per_group(
    rows: DataFrame,
    udtf_class: type,
    return_type: str,
    group_by: Sequence[str],
    order_by: Order,
    *args: Column
) -> DataFrame:
    """Apply an Arrow UDTF to each group and return its output with the schema ``return_type``.

    ``udtf_class`` follows Spark's ``arrow_udtf`` interface and is instantiated once per group. Its ``eval`` receives
    consecutive Arrow batches of the group's sorted rows, plus one array for each of ``args``. ``terminate`` is called
    last, if defined. Both yield Arrow batches or tables. Null keys are grouped like any other value.

    Groups run in parallel. Each is processed by a single task, but is sorted on disk and never fully held in memory.
    """
    if not group_by:
        raise ConfigurationError(
            "A table function needs columns to group by, or all rows would go to one task"
        )
    partitioned = rows.asTable().partitionBy(*group_by)
    table_arg = (
        partitioned.orderBy(*build_sort_orders(order_by)) if order_by else partitioned
    )
    return F.arrow_udtf(udtf_class, returnType=return_type)(table_arg, *args)
