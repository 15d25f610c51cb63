from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.operators.joins import (
    Relation,
    join_relations,
    keep_listed,
    with_group_aggregates,
)
from loadwright.operators.lookups import Lookup, look_up
from loadwright.session import temporary_settings
from tests.support import bag, make_df, physical_plan

# Lower the join thresholds so Spark treats small test data as a large table.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def countries():
    return make_df(
        "id int, name string", (1, "Aland"), (2, "Twin"), (3, "Twin"), (4, None)
    )


@pytest.mark.parametrize("operator", ["lookup", "totals"])
def test_skewed_join_key_is_split_across_tasks(spark, operator):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    with temporary_settings(spark, LARGE_JOIN_CONF):
        if operator == "lookup":
            joined_df = look_up(
                skewed_df,
                Lookup("key", spark.range(90_000), {"key": "id"}, "id", "found"),
            )
        else:
            joined_df = with_group_aggregates(
                skewed_df, ["key"], {"size": F.count("*")}
            )
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in physical_plan(joined_df)


def test_lookup_flags_unmatched_and_ambiguous_keys_without_fan_out(countries):
    df = make_df("country string", ("Aland",), ("Atlantis",), ("Twin",), (None,))
    resolved_df = look_up(
        df, Lookup("country", countries, {"country": "name"}, "id", "id")
    )
    assert bag(resolved_df, "country", "id", "lookup_fault") == [
        (None, None, None),
        ("Aland", 1, None),
        ("Atlantis", None, "unknown_country"),
        ("Twin", None, "ambiguous_country"),
    ]


def test_lookup_can_replace_input_column_and_allow_unmatched_keys(countries):
    lookup = Lookup(
        "country",
        countries,
        {"country": "name"},
        "id",
        "id",
        "leave_empty",
        replaces="country",
    )
    resolved_df = look_up(make_df("country string", ("Aland",), ("Atlantis",)), lookup)
    assert resolved_df.columns == ["lookup_fault", "id"]
    assert bag(resolved_df) == [(None, None), (None, 1)]


def test_missing_key_column_raises_unless_lookup_is_optional(countries):
    df = make_df("other int", (1,))
    lookup = Lookup("country", countries, {"country": "name"}, "id", "id")
    assert "id" not in look_up(df, replace(lookup, optional=True)).columns
    with pytest.raises(ConfigurationError, match="country"):
        look_up(df, lookup)


def test_null_safe_matching_is_opt_in(countries):
    df = make_df("name string", ("Twin",), (None,), ("x",))
    assert bag(keep_listed(df, countries, ["name"])) == [("Twin",)]
    assert bag(keep_listed(df, countries, ["name"], nulls_match=True)) == [
        (None,),
        ("Twin",),
    ]


def test_join_relations_resolves_many_to_one_and_one_to_many_paths(countries):
    partners_df = make_df("id int, name string, home int", (1, "p", 1), (2, "q", 9))
    orders_df = make_df(
        "partner int, amount int, sent_to int", (1, 5, 2), (1, None, 3), (1, 7, 1)
    )
    relations = {
        "home": Relation(countries, "home", "id"),
        "orders": Relation(
            orders_df, "id", "partner", {"to": Relation(countries, "sent_to", "id")}
        ),
    }
    paths = {
        "name": "home__name",
        "total": "orders__amount:SUM",
        "priced": "orders__amount:COUNT",
        "markets": "orders__to__name:LIST_DISTINCT",
    }
    assert bag(join_relations(partners_df, relations, paths), "id", *paths) == [
        (1, "Aland", 12, 2, "Aland,Twin"),
        (2, None, None, 0, None),
    ]
    with pytest.raises(ConfigurationError, match="away__name"):
        join_relations(partners_df, relations, {"x": "away__name"})
