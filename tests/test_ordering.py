import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from loadwright.operators import ordering
from loadwright.operators.ordering import number_rows, paginate, top_n_per_group
from loadwright.session import temporary_settings
from tests.support import bag, make_df, physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None, "", "a", "b", "c"]
    return [
        (rng.choice(groups), rng.choice([None, 1, 1, 2, 3]), key)
        for key in rng.sample(range(10**6), 3000)
    ]


def expected_row_numbers(rows: list[tuple], group_key) -> dict[int, int]:
    sorted_rows = sorted(
        rows, key=lambda row: (group_key(row), row[1] is None, -(row[1] or 0), row[2])
    )
    return {
        row[2]: row_no
        for _, group in groupby(sorted_rows, group_key)
        for row_no, row in enumerate(group, start=1)
    }


@pytest.mark.parametrize("max_window_rows", [10, 10_000])
@pytest.mark.parametrize("group", [["name"], []])
def test_row_numbers_are_independent_of_partitioning(
    spark, rows, group, max_window_rows
):
    with temporary_settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(
            make_df("name string, rank int, id int", *rows),
            group,
            ["-rank", "id"],
            "n",
            1,
            max_window_rows,
        )
        assert dict(bag(numbered_df, "id", "n")) == expected_row_numbers(
            rows, lambda row: repr(row[0]) if group else ""
        )


def test_skewed_group_is_numbered_across_partitions(spark):
    with temporary_settings(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(
            spark.range(150_000).withColumn("name", F.col("id") < 0), ["name"], ["id"]
        )
        assert (
            max(
                size
                for _, size in numbered_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 75_000
        )
        assert numbered_df.where("row_no <> id").isEmpty()


@pytest.mark.parametrize("count", [5, 1200])
def test_top_n_per_group(rows, count):
    top_df = top_n_per_group(
        make_df("name string, rank int, id int", *rows),
        ["name"],
        ["-rank", "id"],
        count,
        "n",
    )
    expected = expected_row_numbers(rows, lambda row: repr(row[0]))
    assert dict(bag(top_df, "id", "n")) == {
        key: row_no for key, row_no in expected.items() if row_no <= count
    }


def test_group_limit_is_applied_before_shuffle(spark):
    plan = physical_plan(
        top_n_per_group(
            spark.range(100).withColumn("name", F.col("id") % 2), ["name"], ["id"], 40
        )
    )
    assert "40, Partial" in plan.partition("Exchange")[2]


@pytest.mark.parametrize("near_start", [5, 1000])
@pytest.mark.parametrize(("limit", "offset"), [(3, 4), (None, 17), (0, None), (5, 30)])
def test_paginate_applies_limit_and_offset(
    spark, monkeypatch, limit, offset, near_start
):
    monkeypatch.setattr(ordering, "MAX_WINDOW_ROWS", near_start)
    page_df = paginate(spark.range(20), ["-id"], limit, offset)
    assert [row.id for row in page_df.collect()] == list(range(19, -1, -1))[offset:][
        : limit or None
    ]


def test_large_offsets_and_ranks_preserve_order_and_types(spark):
    df = spark.range(50).withColumn("name", F.lit("a"))
    page_df = paginate(df, ["-id"], offset=3)
    assert [row.id for row in page_df.collect()] == list(
        range(46, -1, -1)
    ) and "Sort [_position" in physical_plan(page_df)
    assert (
        top_n_per_group(df, ["name"], ["id"], 5).dtypes
        == top_n_per_group(df, ["name"], ["id"], 5000).dtypes
    )


@pytest.mark.parametrize(
    ("limit", "offset"), [(100, 1150), (700, 2000), (None, 2950), (5, 3000)]
)
def test_deep_pagination_prunes_rows_and_sorts_once(rows, monkeypatch, limit, offset):
    sorted_row_counts = []

    def spy_number_rows(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return number_rows(df, *args, **kwargs)

    for name, value in {
        "MAX_WINDOW_ROWS": 100,
        "PAGE_SAMPLE_ROWS": 400,
        "number_rows": spy_number_rows,
    }.items():
        monkeypatch.setattr(ordering, name, value)
    page_df = paginate(
        make_df("name string, rank int, id int", *rows),
        ["-rank", "id"],
        limit,
        offset,
        ordered=False,
    )
    expected = list(expected_row_numbers(rows, lambda _: ""))[offset:][:limit]
    assert bag(page_df, "id") == sorted(zip(expected))
    assert sorted_row_counts[0] <= 2 * len(
        expected
    ) + 200 and "Sort" not in physical_plan(page_df)
