"""Table lineage from step definitions: which objects a flow reads and writes, and how data enters and leaves it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.text import empty_as_null
from loadwright.operators.joins import join_lookup, with_group_aggregates

# The object that steps read uploaded files from.
UPLOAD_OBJECT = "sys.file_upload"


def classify_objects(steps: DataFrame) -> DataFrame:
    """Compute ``in_degree``, ``out_degree``, ``object_type`` and ``object_level`` per flow and object.

    Only E, T and L steps are considered. An object read by an E step is a source (E, 1). An object written by an L step
    is a target (L, 3), as is one that a T step reads but the flow never writes, since that is master data. All other
    objects are intermediate (T, 2).
    """
    step_objects = steps.where("step_type IN ('E', 'T', 'L')").unpivot(
        ["flow_id", "step_type"], ["from_object", "to_object"], "end", "object_alias"
    )
    is_read = F.col("end") == "from_object"
    step_type = F.col("step_type")
    in_degree = F.count_if(~is_read)
    level = (
        F.when(F.some(is_read & (step_type == "E")), 1)
        .when(F.some(~is_read & (step_type == "L")), 3)
        .when(F.some(is_read & (step_type == "T")) & (in_degree == 0), 3)
        .otherwise(2)
    )
    return (
        step_objects.where("object_alias IS NOT NULL")
        .groupBy("flow_id", "object_alias")
        .agg(
            in_degree.alias("in_degree"),
            F.count_if(is_read).alias("out_degree"),
            F.element_at(F.lit(["E", "T", "L"]), level).alias("object_type"),
            level.alias("object_level"),
        )
    )


def build_table_edges(steps: DataFrame) -> DataFrame:
    """Build one edge, with levels and labels, per step whose source and target both have a level in its flow."""
    objects = classify_objects(steps)
    edges = steps
    for prefix, side in (("from", "source"), ("to", "target")):
        levels = objects.select(
            "flow_id", "object_alias", F.col("object_level").alias(f"{side}_level")
        )
        edges = join_lookup(
            edges,
            levels,
            {"flow_id": "flow_id", "object_alias": f"{prefix}_object"},
            "inner",
        )
        edges = edges.withColumn(
            f"{side}_label",
            F.concat(f"{prefix}_name", F.lit(" ["), f"{prefix}_object", F.lit("]")),
        )
    return edges.select(
        "step_id",
        "flow_id",
        "step_name",
        "source_level",
        "target_level",
        "source_label",
        "target_label",
    )


def build_boundary_edges(steps: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Build edges from request and upload endpoints to a flow's lowest level, and from its highest level to responses.

    Steps are first filtered and tagged with their endpoint kind, so the final join produces only actual edges.
    """
    level_bounds = {"_lowest": F.min("object_level"), "_highest": F.max("object_level")}
    objects = with_group_aggregates(classify_objects(steps), ["flow_id"], level_bounds)
    step_objects = steps.unpivot(
        ["step_id", "flow_id"], ["from_object", "to_object"], "end", "object_alias"
    )

    level = F.col("object_level")
    is_read = F.col("end") == "from_object"
    inbound_kind = F.when(F.col("object_alias") == UPLOAD_OBJECT, "UPLOAD").otherwise(
        "IN"
    )
    boundary_steps = (
        join_lookup(step_objects, objects, ["flow_id", "object_alias"], "inner")
        .where(level == F.when(is_read, F.col("_lowest")).otherwise(F.col("_highest")))
        .withColumn("endpoint_kind", F.when(is_read, inbound_kind).otherwise("OUT"))
    )
    is_upload = F.col("endpoint_kind") == "UPLOAD"
    source_level = F.when(is_read, level - 1).otherwise(level)
    upload_label = F.concat(F.lit("File upload ["), "endpoint_name", F.lit("]"))
    return boundary_steps.join(endpoints, ["flow_id", "endpoint_kind"]).select(
        "step_id",
        "endpoint_id",
        "flow_id",
        F.when(is_upload, "upload")
        .when(is_read, "request")
        .otherwise("response")
        .alias("edge_kind"),
        source_level.alias("source_level"),
        (source_level + 1).alias("target_level"),
        "object_alias",
        F.when(is_upload, upload_label)
        .otherwise(_service_label())
        .alias("endpoint_label"),
    )


def _service_label() -> Column:
    version = F.coalesce(
        F.concat(empty_as_null(F.col("service_version")), F.lit(" /")), F.lit("")
    )
    return F.concat(F.lit("Web service: /"), "local_url", F.lit(" /"), version, "route")
