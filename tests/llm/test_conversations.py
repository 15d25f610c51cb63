"""Tests for conversation repair. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from loadwright.errors import ConfigurationError
from loadwright.llm import jobs
from loadwright.llm.conversations import (
    CHAT_GRAMMAR,
    EditCosts,
    Grammar,
    audit_repairs,
    repair_conversations,
    apply_repairs,
)
from loadwright.session import temporary_settings
from tests.llm.corpora import generate_prose
from tests.llm.dialogues import expected_audits
from tests.support import assert_same_multiset, bag, make_df, physical_plan, read_rows

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
TEXTS = [
    None,
    "",
    " \t\x0b\n",
    "Yes.",
    "Yes.",
    "No! \n",
    "Why?",
    "and then",
    "😀",
    "\x1f",
    "\xa0",
    "3.5",
]


def make_conversations_df(turns):
    return make_df("conv_id bigint, turn bigint, role string, text string", *turns)


def generate_random_turns(seed, lengths):
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [None, 1, 2 * turn]),
            rng.choice(ROLES),
            rng.choice(TEXTS + [f"{turn}."] * 20),
        )
        for conv_id, length in zip([None, *range(len(lengths))], lengths, strict=False)
        for turn in range(length)
    ]


def test_records_edit_for_each_row():
    turns = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello."),
        (1, 4, "user", "Why"),
        (1, 4, "user", "Why"),
        (1, 5, "user", "Because."),
        (1, 6, None, None),
    ]
    conflicting_cols = {
        name: F.lit(name)
        for name in (
            "edit",
            "position",
            "payload",
            "count",
            "words",
            "extra_5",
            "a.b`c",
        )
    }
    edits_df = repair_conversations(
        make_conversations_df(turns).withColumns(
            {**conflicting_cols, "tags": F.expr("map(1, 2)")}
        )
    )
    result_df = edits_df.orderBy("step").select(
        "edit", "cost", "turn", "role", "text", "fault", "gap", "illegal", "position"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        ("K", 0, 0, "system", "Be brief.", None, 0, False, "position"),
        ("I", 2, None, "user", "", None, 0, False, None),
        ("K", 0, 1, "assistant", "Hello.", None, 0, True, "position"),
        ("K", 1, 4, "user", "Why", "truncated", 2, False, "position"),
        ("D", 3, 4, "user", "Why", "duplicate", 0, True, "position"),
        ("R", 2, 5, "assistant", "Because.", None, 0, True, "position"),
        ("D", 3, 6, None, None, "blank", 0, True, "position"),
    ]
    assert (
        "".join(
            row.role[0] for row in apply_repairs(edits_df).orderBy("step").collect()
        )
        == "suaua"
    )


def test_random_and_edge_case_conversations_match_exhaustive_search():
    turns = generate_random_turns(1, [1 + index % 9 for index in range(400)])
    turns += [
        (-1, turn, "user", f"{generate_prose(1, 40_000)}{end}")
        for turn, end in enumerate("..!")
    ] + turns[:40]
    with temporary_settings(
        make_conversations_df([]).sparkSession,
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"},
    ):
        assert_same_multiset(
            audit_repairs(repair_conversations(make_conversations_df(turns))).collect(),
            expected_audits(turns),
        )


def test_repairs_skewed_conversation_in_nested_blocks():
    turns = generate_random_turns(2, [150, 7, 8, 9, 16, 63, 64, 2])
    assert_same_multiset(
        audit_repairs(
            repair_conversations(make_conversations_df(turns), block_rows=8)
        ).collect(),
        expected_audits(turns),
    )


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_ranking_uses_lookahead_when_edit_code_has_multiple_next_states(block_rows):
    roles = ("user", "assistant", "system", "tool")
    grammar = Grammar(
        {"": "su", "s": "u", "u": "at", "t": "a", "a": "u"}, ("", "a"), roles
    )
    turns = generate_random_turns(3, [5 + index % 30 for index in range(120)])
    audits_df = audit_repairs(
        repair_conversations(
            make_conversations_df(turns), grammar, block_rows=block_rows
        )
    )
    expected = [
        (audit[0], *audit[-3:-1])
        for audit in expected_audits(turns, "(s?(ut?a)+)?", roles)
    ]
    assert_same_multiset(
        audits_df.select("conv_id", "cost", "audit").collect(), expected
    )


def test_minimizes_cost_and_breaks_ties_by_edit_code():
    turns_df = make_conversations_df([(1, 0, "user", "Hi.")])
    edits_by_cost = {
        cost: bag(repair_conversations(turns_df, costs=EditCosts(insert=cost)), "edit")
        for cost in (2, 3)
    }
    assert edits_by_cost == {2: [("I",), ("K",)], 3: [("D",)]}


@pytest.mark.parametrize(
    "settings",
    [
        {"costs": EditCosts(insert=0)},
        {"grammar": CHAT_GRAMMAR._replace(endings=["a"])},
        {"grammar": CHAT_GRAMMAR._replace(assignable=["tool"])},
    ],
)
def test_rejects_settings_with_no_optimal_repair(settings):
    with pytest.raises(ConfigurationError):
        repair_conversations(make_conversations_df([]), **settings)


def test_shuffles_once_and_handles_empty_input():
    edits_df = repair_conversations(make_conversations_df([(1, 0, "user", "Hi.")]))
    assert physical_plan(edits_df).count("Exchange") == 1
    assert (
        audit_repairs(repair_conversations(make_conversations_df([]))).collect() == []
    )


def test_job_on_sample_corpus(spark, sample_corpus):
    turns = [tuple(row.values()) for row in read_rows(sample_corpus, "conversations")]
    assert_same_multiset(
        jobs.conversation_audits(spark, sample_corpus).collect(), expected_audits(turns)
    )
