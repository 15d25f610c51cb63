"""Functions for merging JSON objects, represented as nodes or field maps (see ``json_nodes``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadwright.functions import json_nodes as J
from loadwright.functions.text import is_full_match


def merge_fragments(record: Column) -> Column:
    """Merge a fragmented record into a single object, keeping the last value of each duplicate property.

    Fragments are the objects in an array, or the objects nested under an object's numeric keys.
    """

    def expand_entry(entry: Column) -> Column:
        is_fragment = is_full_match(entry["key"], "[0-9]+") & J.is_object(
            entry["value"]
        )
        return F.when(is_fragment, J.entries(entry["value"])).otherwise(F.array(entry))

    array_fragments = F.transform(F.filter(J.elements(record), J.is_object), J.entries)
    fragments = F.when(J.is_array(record), array_fragments).otherwise(
        F.transform(J.entries(record), expand_entry)
    )
    may_have_fragments = J.is_array(record) | (
        J.is_object(record) & record.rlike(r'"[0-9]++":\{')
    )
    return F.when(may_have_fragments, J.object_node(F.flatten(fragments))).otherwise(
        record
    )


def merge_documents(base: Column, updates: Column, *, add_keys: bool = True) -> Column:
    """Merge the field map ``updates`` into ``base``, one level deep. Return ``updates`` if ``base`` is null.

    For keys present in both, arrays are concatenated and objects are shallow-merged. In all other conflicts, including
    those inside merged objects, ``updates`` takes precedence. Keys found only in ``updates`` are dropped unless
    ``add_keys`` is set.
    """

    def merge_values(_, old: Column, new: Column) -> Column:
        merged_object = J.object_node(
            F.map_entries(with_defaults(J.fields(new), J.fields(old)))
        )
        latest_value = F.coalesce(new, old)
        return (
            F.when(
                J.is_array(old) & J.is_array(new),
                J.array_node(F.concat(J.elements(old), J.elements(new))),
            )
            .when(J.is_object(old) & J.is_object(new), merged_object)
            .otherwise(
                latest_value if add_keys else F.when(old.isNotNull(), latest_value)
            )
        )

    return F.coalesce(
        F.map_filter(
            F.map_zip_with(base, updates, merge_values),
            lambda _, node: node.isNotNull(),
        ),
        updates,
    )


def with_defaults(fields: Column, defaults: Column) -> Column:
    """Return ``fields`` with missing keys filled in from ``defaults``."""
    return F.map_zip_with(
        fields, defaults, lambda _, value, default: F.coalesce(value, default)
    )
