"""Extract records from landed JSON messages.

A message is a row with ``content_type`` and ``http_body``. Message-level values are computed before the records are
exploded into rows, so reading never requires a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions import json_nodes as J
from loadwright.functions import json_spelling as spelling
from loadwright.functions.expressions import any_of, matching_labels, let
from loadwright.functions.identity import has_duplicates, composite_key
from loadwright.functions.json_merge import merge_fragments
from loadwright.schema import MessageSchema, Property

JSON_MEDIA_TYPE = "application/json"
# Error codes for bodies that may be valid JSON but exceed the limits of Spark's parser.
PARSER_LIMIT_ERRORS = ("too_deep", "name_too_long")


def is_json() -> Column:
    """Return whether a message's content type exactly matches the JSON media type."""
    return F.col("content_type").eqNullSafe(JSON_MEDIA_TYPE)


def parse_messages(messages_df: DataFrame, path: Sequence[str]) -> DataFrame:
    """Parse each message, adding ``records`` (JSON nodes), ``body_shape`` and ``problem`` (set if parsing fails).

    A message must contain valid JSON and have the JSON content type. Records are read from ``path`` if it points to an
    array or object, and otherwise from the whole body. An array yields one record per element; an object yields one.
    """
    body = F.when(is_json(), F.col("http_body"))
    path_node = F.col("_named")
    content = F.col("_content")
    path_expr = _get_node_at_path(body, path) if path else F.lit(None).cast("string")
    parse_error = F.when(~is_json(), "content_type").when(
        content.isNull(), J.parse_failure_reason(body)
    )
    json_type = F.when(J.is_array(content), "array").when(
        J.is_object(content), "object"
    )
    body_shape = F.when(
        J.is_container(path_node), F.concat(F.lit("named_"), json_type)
    ).otherwise(json_type)
    records = F.when(J.is_object(content), F.array(content)).otherwise(
        F.coalesce(J.elements(content), F.array())
    )
    return (
        messages_df.withColumn("_named", path_expr)
        .withColumn(
            "_content",
            F.when(J.is_container(path_node), path_node).otherwise(J.parse(body)),
        )
        .withColumns(
            {"records": records, "body_shape": body_shape, "problem": parse_error}
        )
        .drop("_named", "_content")
    )


def read_records(
    df: DataFrame,
    schema: MessageSchema,
    keep_cols: Sequence[str],
    *,
    fragments: bool = False,
    outer: bool = False,
) -> DataFrame:
    """Explode messages into one row per record, with the message's ``keep_cols`` and the following columns:

    - ``row_no`` and ``body_shape``: the record's zero-based position and the shape of the message body;
    - ``record`` and ``nodes``: the record's JSON node and a struct with the node of each declared property;
    - ``written``: the record's members as original JSON text, if needed to extract the text of a property;
    - ``raw``: a struct with the text of each declared property, with arrays as delimited lists;
    - ``has_duplicate_keys``: whether any two records in the message have the same identity key.

    ``keep_cols`` may also include ``sent``: the declared properties present in any record of the message, even if null.
    With ``fragments``, fragmented records are merged first. With ``outer``, a message without records yields one row
    with a null ``row_no`` and the reason in ``problem``.
    """
    properties = schema.record.properties
    parsed_df = parse_messages(df, schema.path)
    if fragments:
        parsed_df = parsed_df.withColumn(
            "records", F.transform("records", merge_fragments)
        )
    names = [prop.name for prop in properties]
    nodes_df = parsed_df.withColumn(
        "nodes", F.transform("records", lambda record: J.members(record, names))
    )
    derived_cols = {
        "has_duplicate_keys": _has_duplicate_keys(
            F.col("nodes"), schema.record.identity
        ),
        "problem": F.coalesce("problem", F.when(F.size("records") == 0, "no_records")),
        "written": _extract_raw_records(schema, fragments),
    }
    if "sent" in keep_cols:
        derived_cols["sent"] = matching_labels(
            (name, F.exists(F.col("nodes")[name], F.isnotnull)) for name in names
        )

    meta_cols = [
        *keep_cols,
        "body_shape",
        "has_duplicate_keys",
        *(["problem"] if outer else []),
    ]
    exploded = (F.posexplode_outer if outer else F.posexplode)(
        F.arrays_zip("records", "nodes", "written")
    )
    rows = nodes_df.withColumns(derived_cols).select(
        *meta_cols, exploded.alias("row_no", "_item")
    )
    nodes = F.col("_item.nodes")
    members = F.col("_item.written")
    texts = extract_record_texts(properties, nodes, members)
    return rows.select(
        *meta_cols,
        "row_no",
        F.col("_item.records").alias("record"),
        nodes,
        members,
        texts.alias("raw"),
    )


def extract_record_texts(
    properties: Sequence[Property], nodes: Column, raw_members: Column
) -> Column:
    """Return a struct with the result of ``extract_property_text`` for each property of a record."""
    texts = {
        prop.name: extract_property_text(
            nodes[prop.name], prop, spelling.get_raw_value(raw_members, prop.name)
        )
        for prop in properties
    }
    return F.struct(*(text.alias(name) for name, text in texts.items()))


def extract_property_text(node: Column, prop: Property, raw_value: Column) -> Column:
    """Return the text of a JSON value before type conversion.

    An array becomes a list delimited by ``x-list-delimiter`` or, with ``x-list-format: json``, its JSON text
    without the outer brackets. An array or object the schema does not expect keeps its original text, ``raw_value``.
    """
    to_text = J.text_as_written
    if prop.json_type == "object":
        return F.when(J.is_object(node), J.to_json(node)).otherwise(
            to_text(node, raw_value)
        )
    if prop.json_type != "array":
        return to_text(node, raw_value)
    if _is_json_list(prop):
        list_text = F.array_join(F.transform(J.elements(node), J.to_json), ",")
    else:
        texts = F.zip_with(
            J.elements(node),
            F.coalesce(spelling.elements(raw_value), F.array()),
            to_text,
        )
        list_text = F.array_join(texts, prop.get("x-list-delimiter", ","), "")
    return F.when(J.is_array(node), list_text).otherwise(to_text(node, raw_value))


def _get_node_at_path(body: Column, path: Sequence[str]) -> Column:
    """Return the JSON node at ``path``, skipping the parse for bodies that cannot contain the first key."""
    may_contain_key = body.contains(f'"{path[0]}"') | body.contains("\\")
    return J.member(
        J.parse_members(F.when(may_contain_key, body), path[:1])[path[0]], *path[1:]
    )


def _is_json_list(prop: Property) -> bool:
    return prop.get("x-list-format") == "json" or "properties" in prop.get("items", {})


def _needs_raw_text(node: Column, prop: Property) -> Column:
    """Return whether extracting a value or its nested records requires the original JSON text."""
    if prop.json_type == "object":
        return J.is_array(node)
    if prop.json_type != "array":
        return J.is_container(node)
    if prop.child_schema:
        return node.rlike(r'(?s)\A\{|\A\[.*?":[{\[]')
    return (
        J.is_object(node)
        if _is_json_list(prop)
        else node.rlike(r"(?s)\A\{|\A\[.*?[{\[]")
    )


def _extract_raw_records(schema: MessageSchema, fragments: bool) -> Column:
    """Return each record's members as original JSON text, or null for records that do not need them."""

    def needs_raw(nodes: Column) -> Column:
        return any_of(
            _needs_raw_text(nodes[prop.name], prop) for prop in schema.record.properties
        )

    def parse_if_needed(text: Column, nodes: Column) -> Column:
        return F.when(
            needs_raw(nodes), parse_fragments(text) if fragments else parse_object(text)
        )

    def parse_object(text: Column) -> Column:
        return F.when(text.startswith("{"), spelling.members(text)).otherwise(F.array())

    def unnest(member: Column) -> Column:
        is_fragment = member["name"].rlike(r"\A[0-9]+\z") & member["value"].startswith(
            "{"
        )
        return F.when(is_fragment, spelling.members(member["value"])).otherwise(
            F.array(member)
        )

    def parse_fragments(text: Column) -> Column:
        array_members = F.transform(F.reverse(spelling.elements(text)), parse_object)
        return F.flatten(
            F.when(text.startswith("["), array_members).otherwise(
                F.transform(parse_object(text), unnest)
            )
        )

    body = spelling.at(F.col("http_body"))
    path_text = spelling.at(F.col("http_body"), *schema.path)
    content = F.when(F.col("body_shape").startswith("named_"), path_text).otherwise(
        body
    )
    records = let(
        content,
        lambda text: F.when(text.startswith("["), spelling.elements(text)).otherwise(
            F.array(text)
        ),
    )
    return F.when(
        F.exists("nodes", needs_raw), F.zip_with(records, "nodes", parse_if_needed)
    ).otherwise(F.array())


def _has_duplicate_keys(records: Column, keys: Sequence[str]) -> Column:
    if not keys:
        return F.lit(False)
    return has_duplicates(
        F.transform(
            records, lambda nodes: composite_key([J.text(nodes[name]) for name in keys])
        )
    )
