"""Flow version resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.text import empty_as_null, slugify

# Up to three numeric components and an optional pre-release suffix.
VERSION_PATTERN = r"\A([0-9]{1,9})(?:\.([0-9]{1,9}))?(?:\.([0-9]{1,9}))?(-(?s:.*))?\z"


def version_sort_key(version: Column) -> Column:
    """Return a semantic version sort key, or null for an invalid version. A release sorts after its pre-releases."""
    numbers = [
        F.coalesce(
            F.regexp_extract(version, VERSION_PATTERN, group).try_cast("int"), F.lit(0)
        )
        for group in (1, 2, 3)
    ]
    suffix = F.regexp_extract(version, VERSION_PATTERN, 4)
    return F.when(
        version.rlike(VERSION_PATTERN), F.struct(*numbers, suffix == "", suffix)
    )


def resolve_versions(flows: DataFrame, pinned_version: str | None = None) -> DataFrame:
    """Return one row per ``flow_alias`` with its resolved ``flow_id``, ``flow_name`` and ``flow_version``.

    An alias with a single flow always resolves to that flow. Otherwise it resolves to ``pinned_version`` or, if none
    is given, the highest version. Ties go to the highest ID. All three columns are null if no version qualifies.
    """
    version = F.col("flow_version")
    rank = (
        version_sort_key(version)
        if pinned_version is None
        else F.when(version == pinned_version, 0)
    )
    flow = F.struct("flow_id", "flow_name", "flow_version")
    top_ranked_flow = F.max_by(
        flow, F.when(F.col("_rank").isNotNull(), F.struct("_rank", "flow_id"))
    )
    resolved_flow = F.when(F.count("*") == 1, F.first(flow)).otherwise(top_ranked_flow)
    return (
        flows.withColumn("_rank", rank)
        .groupBy("flow_alias")
        .agg(resolved_flow.alias("_flow"))
        .select("flow_alias", "_flow.*")
    )


def with_version_labels(flows: DataFrame) -> DataFrame:
    """Add ``label`` (``name [version]``), ``versioned_alias`` (``alias:version``) and the ``slug`` of the name."""
    version = empty_as_null(F.col("flow_version"))
    return flows.withColumns(
        {
            "label": F.coalesce(
                F.concat("flow_name", F.lit(" ["), version, F.lit("]")), "flow_name"
            ),
            "versioned_alias": F.when(
                F.col("flow_id").isNotNull(), F.concat_ws(":", "flow_alias", version)
            ),
            "slug": slugify(F.col("flow_name")),
        }
    )
