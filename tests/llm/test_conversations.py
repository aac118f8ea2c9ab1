"""Tests for conversation repair. All chat turns are synthetic."""

import itertools
import re
import tracemalloc
from collections import deque

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import CONVERSATION_SCHEMA, table, with_clashes
from tests.llm.dialogues import make_random_turns, reference_repair
from tickerloom.llm.conversations import PIECE_BYTES, Repair
from tickerloom.llm.turn_edits import START, TRUNCATED, UNUSABLE, Costs

LOW_INSERT_COSTS = Costs(rerole=2, delete=3, insert=1, truncated=2)
TURN_KIND_STRATEGY = st.builds(
    int.__add__, st.integers(0, 3), st.sampled_from([0, 0, TRUNCATED, UNUSABLE])
)


def enumerate_repairs(kinds, costs):
    """Yield (cost, edit script) for every valid repair with at most one insertion before a turn and two at the end."""
    for steps in itertools.product(
        *[["D", "K", "R", "ID", "IK", "IR"]] * len(kinds), ["", "I", "II"]
    ):
        edit_script = "".join(steps)
        remaining_kinds = list(kinds)
        role_initials = ""
        cost = 0
        for op in edit_script:
            kind = 0 if op == "I" else remaining_kinds.pop(0)
            cost += dict(D=costs.delete, I=costs.insert, K=0, R=costs.rerole)[op]
            if op != "D":
                expected_role = "a" if role_initials.endswith("u") else "u"
                role_initials += (
                    "?"
                    if kind & UNUSABLE
                    else "?sua"[kind % 4] if op == "K" else expected_role
                )
                cost += costs.truncated * bool(kind & TRUNCATED)
        if re.fullmatch("(s?(ua)+)?", role_initials):
            yield cost, edit_script


@settings(deadline=None)
@given(
    st.lists(TURN_KIND_STRATEGY, min_size=1, max_size=4),
    st.builds(Costs, *[st.integers(1, 4)] * 4),
)
def test_edits_minimize_cost_and_break_ties_lexicographically(kinds, costs):
    edits = list(costs.edits(kinds, START, costs.at_end()))
    edits += costs.closing(edits[-1].state)
    assert (
        sum(edit.cost for edit in edits),
        "".join(edit.letter for edit in edits),
    ) == min(enumerate_repairs(kinds, costs))


def test_edit_search_keeps_peak_memory_low():
    kinds, costs = [2, 3, 3, 6] * 1_500, Costs()
    tracemalloc.start()
    deque(costs.edits(kinds, START, costs.at_end()), maxlen=0)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 10 * len(kinds)


@pytest.mark.parametrize(
    ("costs", "piece_bytes"),
    [(Costs(), PIECE_BYTES), (Costs(), 2_000), (LOW_INSERT_COSTS, 600)],
)
def test_report_and_turns_match_reference_for_any_chunk_size(spark, costs, piece_bytes):
    conversations = {
        conv_id: make_random_turns(conv_id, conv_id, 1 + conv_id % 12)
        for conv_id in range(120)
    }
    conversations[None] = make_random_turns(1, None, 30)
    conversations[200] = make_random_turns(2, 200, 400)
    conversations[201] = [(201, 5, "user", "Again.")] * 60 + [
        (201, 6, "assistant", "word " * 100_000 + ".")
    ]
    conversations[202] = [(202, None, None, None)] * 20
    turns_df = spark.createDataFrame(
        with_clashes(table(sum(conversations.values(), []), CONVERSATION_SCHEMA))
    ).repartition(3)
    repair = Repair(turns_df, costs, piece_bytes)
    expected = {
        conv_id: reference_repair(turns, costs)
        for conv_id, turns in conversations.items()
    }
    report = repair.report().collect()
    assert len(report) == len(conversations) and {
        row[0]: row[1:] for row in report
    } == {k: v[0] for k, v in expected.items()}

    actual_turns = {conv_id: [] for conv_id in conversations}
    for row in repair.turns().orderBy("position").collect():
        actual_turns[row.conv_id].append((row.role, row.text))
    assert actual_turns == {
        conv_id: repaired for conv_id, (_, repaired) in expected.items()
    }
    assert any("I" in row.audit for row in report) == (costs == LOW_INSERT_COSTS)


def test_repairs_known_example_and_reports_missing_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi!")] * 2,
        (4, "user", "Hello."),
        (5, "user", "So"),
    ]
    repair = Repair(
        spark.createDataFrame(
            table([(1, *turn) for turn in turns], CONVERSATION_SCHEMA)
        )
    )
    report = sorted(
        repair.report(spark.createDataFrame([(2,), (2,)], "conv_id long")).collect()
    )
    assert [row[:-1] for row in report] == [
        (1, 2, 0, 1, 1, 3, 5, "KKDRD"),
        (2, 0, 0, 0, 0, 0, 0, ""),
    ]
    assert report[1].repaired_sha256.startswith("e3b0c442")
    assert [row[2:] for row in sorted(repair.turns().collect())] == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hi!", "K"),
        (4, "assistant", "Hello.", "R"),
    ]


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError, match="positive"):
        Costs(insert=0)
