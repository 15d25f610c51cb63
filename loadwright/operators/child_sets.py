"""Replace child rows by parent: a new version of a parent replaces its entire set of child rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators import loads
from loadwright.operators.joins import join_lookup, drop_listed

# False on marker rows, which only record that a set was sent. This allows replacing a set with an empty one.
IS_MEMBER = "is_set_member"


def replace_child_sets(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    only_newer: bool = False
) -> DataFrame:
    """Replace target rows with the set in ``changes`` that has the same ``keys``; return the target with ``_action``.

    All rows of one version of a set share their ``order_by`` values, and only the latest version is applied. With
    ``only_newer`` the target also stores those columns and keeps its set if it is newer. Null keys match each other.

    Sets are compared using one aggregated row each, so a frequently updated parent does not cause task skew.
    """
    changes = loads.cast_keys_to_target(changes, target, keys)
    version = _version(order_by)
    latest_versions = changes.groupBy(*keys).agg(F.max(version).alias("_newest"))
    if only_newer:
        newer_in_target = join_lookup(
            target, latest_versions, keys, "inner", nulls_match=True
        ).where(version > F.col("_newest"))
        latest_versions = drop_listed(
            latest_versions, newer_in_target, keys, nulls_match=True
        )
    members = changes.where(IS_MEMBER) if IS_MEMBER in changes.columns else changes
    latest_members = join_lookup(
        members, latest_versions, keys, "inner", nulls_match=True
    ).where(version == F.col("_newest"))
    inserts = latest_members.drop(
        "_newest", IS_MEMBER, *(name for name in order_by if name not in target.columns)
    )
    return loads.append(
        join_lookup(target, latest_versions, keys, "left_anti", nulls_match=True),
        inserts,
    )


def get_emptied_sets(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return tombstones for sets left empty. They must be stored separately, as the target has no rows for them."""
    latest_changes = changes.groupBy(*keys).agg(
        F.max(F.struct(*order_by, IS_MEMBER)).alias("_last")
    )
    return loads.conform_to_schema(
        latest_changes.select(*keys, "_last.*").where(~F.col(IS_MEMBER)), changes.schema
    )


def _version(order_by: Sequence[str]) -> Column:
    return F.struct(*order_by) if order_by else F.lit(0)
