"""Tests for conversation repair. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import lit

from rinkflow.llm.conversations import (
    audit_conversations,
    compute_conversation_edits,
    conversation_report,
    repair_conversations,
)
from rinkflow.llm.turn_order import EditCosts
from tests.llm.plain_versions import reference_conversation_audit
from tests.llm.support import read_rows, collect_rows, table
from tests.support.comparison import assert_same_rows

ROLES = "system", "user", "assistant", "tool"


def make_turns_df(spark, rows):
    extra_cols = (
        lit("extra").alias(name) for name in ("fault", "kind", "place", "copy", "a.b")
    )
    return table(
        spark, "conv_id long, turn long, role string, text string", rows
    ).select("*", *extra_cols)


def make_random_rows(seed, lengths):
    rng = random.Random(seed)
    endings = [".", "!", "? \n", ".", ".", "", ","]
    return [
        (
            conv_id,
            rng.choice([turn, turn, turn, turn + 1, 3 * turn, None]),
            rng.choices([*ROLES, ROLES[1 + turn % 2]], [1, 1, 1, 1, 6])[0],
            rng.choices([f"say {turn}", "again", " "], [8, 1, 1])[0]
            + rng.choice(endings),
        )
        for conv_id, length in enumerate(lengths)
        for turn in range(length)
    ]


@pytest.fixture
def small_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


def test_edits_and_audit_match_worked_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello!"),
        (1, 2, "user", "What is icing"),
        (1, 4, "user", "A long clearing pass."),
        (1, 5, "user", "What is icing"),
        (1, 6, "user", "Thanks."),
    ]
    edits_df = compute_conversation_edits(make_turns_df(spark, rows)).sort("step")
    assert collect_rows(edits_df, "edit", "cost", "turn", "fault", "role") == [
        ("K", 0, 0, None, "system"),
        ("I", 3, None, None, "user"),
        ("K", 0, 1, None, "assistant"),
        ("D", 4, 2, "truncated", None),
        ("K", 0, 4, None, "user"),
        ("D", 4, 5, "duplicate", None),
        ("R", 3, 6, None, "assistant"),
    ]
    assert audit_conversations(make_turns_df(spark, rows)).first()[:8] == (
        1,
        1,
        0,
        1,
        1,
        4,
        14,
        "KIKDKDR",
    )


def test_short_conversations_get_min_cost_repair_with_lexicographic_tie_break(spark):
    turn_templates = [
        *((role, "{}.") for role in ROLES),
        ("user", "{}"),
        ("system", "{}"),
        ("user", ""),
    ]
    conversations = [
        turns
        for length in range(1, 5)
        for turns in product(turn_templates, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, text.format(turn))
        for conv_id, turns in enumerate(conversations)
        for turn, (role, text) in enumerate(turns)
    ]
    assert_same_rows(
        audit_conversations(make_turns_df(spark, rows)).collect(),
        reference_conversation_audit(rows),
    )


@pytest.mark.parametrize(
    "costs",
    [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(9, 2, 1, 1), EditCosts(1, 9, 5, 20)],
    ids=str,
)
def test_audit_matches_reference_across_arrow_batches(small_batches, costs):
    rows = make_random_rows(costs.rerole, [400, 1, 7, 14, 90, *range(30)])
    audit_df = audit_conversations(make_turns_df(small_batches, rows), costs)
    assert_same_rows(
        audit_df.collect(), reference_conversation_audit(rows, **vars(costs))
    )


def test_first_edit_can_depend_on_last_turn_of_long_conversation(small_batches):
    rows = [(n, turn, "tool", f"{turn}.") for n in (60, 61) for turn in range(n)]
    audits = dict(
        collect_rows(
            audit_conversations(make_turns_df(small_batches, rows)), "conv_id", "audit"
        )
    )
    assert audits == {60: "R" * 60, 61: "D" + "R" * 60}


def test_large_conversation_is_audited_with_single_shuffle(spark):
    turns_df = spark.range(60_001).selectExpr(
        "0 AS conv_id",
        "id AS turn",
        "IF(id % 2 = 0, 'assistant', 'user') AS role",
        "id || '.' AS text",
    )
    audit_df = audit_conversations(turns_df)
    assert (
        audit_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert collect_rows(audit_df, "cost", "audit") == [(3, "I" + "K" * 60_001)]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, 1, "assistant", "No id."),
        (None, None, None, None),
        (2**63 - 1, -(2**63), "", "Ünï 😀."),
        (2**63 - 1, 2**63 - 1, "user", "x" * 3_000_000),
        (2**63 - 2, None, "user", "Same turn?"),
        (2**63 - 2, None, "user", "Same turn?"),
        (2**63 - 2, None, "assistant", "\x00"),
        (3, 2**62 + 1, "user", " \t\n\v\f\r"),
        (3, 2**62 + 3, "user", "\xa0"),
    ]
    assert_same_rows(
        audit_conversations(make_turns_df(spark, rows)).collect(),
        reference_conversation_audit(rows),
    )
    original_turns_df = compute_conversation_edits(make_turns_df(spark, rows)).filter(
        "edit != 'I'"
    )
    assert_same_rows(
        collect_rows(original_turns_df, "conv_id", "turn"), [row[:2] for row in rows]
    )


def test_repaired_conversations_have_valid_role_transitions(spark):
    repaired_df = repair_conversations(
        make_turns_df(spark, make_random_rows(5, range(40)))
    )
    assert set(collect_rows(audit_conversations(repaired_df), "illegal")) == {(0,)}


def test_conversation_report_matches_reference(spark, small_dir):
    rows = [tuple(row.values()) for row in read_rows(small_dir, "conversations")]
    assert_same_rows(
        conversation_report(spark, small_dir).collect(),
        reference_conversation_audit(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(make_turns_df(spark, [])).collect() == []
    assert repair_conversations(make_turns_df(spark, [])).collect() == []
