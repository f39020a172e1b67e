import hashlib
import re
from collections import defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm import turn_edits
from hazecast.llm.conversation_repair import repair_conversations, hash_transcripts
from hazecast.llm.turn_edits import EditCosts, cheapest_edits
from tests.llm.chats import (
    make_conversations_df,
    reference_repair,
    reference_report,
    group_ordered_turns,
)


def make_random_conversation(conv_id: int, n_rows: int) -> list[tuple]:
    """Generate synthetic turns with numbering gaps and ties, mixed roles, and often duplicate, blank or truncated text."""
    rng = Random(conv_id)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "élève", None]
    texts = [
        None,
        " \t",
        "\xa0",
        *[
            f"t{n}{end}"
            for n in range(n_rows // 3 + 1)
            for end in (".", "?\n", "! ", "")
        ],
    ]
    turns = [None, *range(2 * n_rows)]
    return [
        (conv_id, rng.choice(turns), rng.choice(roles), rng.choice(texts))
        for _ in range(n_rows)
    ]


ROWS = [
    *[
        row
        for conv_id in range(120)
        for row in make_random_conversation(conv_id, conv_id % 9)
    ],
    *make_random_conversation(500, 300),
    *[(600, 7, "user", "Again.")] * 100,
    (None, None, "user", "Who am I?"),
    (None, None, "assistant", "word " * 1_000_000 + "."),
    (2**63 - 1, -(2**63), "user", "First."),
    (2**63 - 1, 2**63 - 1, "assistant", "Last."),
]


@pytest.mark.parametrize(
    ("initials", "faults", "audit", "cost"),
    [
        ("", "", "", 0),
        ("suaua", "-----", "KKKKK", 0),
        ("u", "-", "KI", 3),
        ("a", "-", "IK", 3),
        ("s", "-", "D", 4),
        ("uu", "--", "KR", 3),
        ("ua", "t-", "KK", 3),
        ("uau", "--t", "KKD", 4),
        ("uua", "-d-", "KDK", 4),
        ("ua", "b-", "DIK", 7),
    ],
)
def test_edits_match_hand_computed_examples(initials, faults, audit, cost):
    edits = list(cheapest_edits(initials, faults, EditCosts()))
    assert (
        "".join(edit for edit, _, _ in edits),
        sum(edit_cost for _, _, edit_cost in edits),
    ) == (audit, cost)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from("suuaax"), st.sampled_from("---bdt")), max_size=30
    )
)
def test_edits_minimize_cost_and_break_ties_lexicographically(rows):
    initials, faults = ("".join(row[column] for row in rows) for column in (0, 1))
    edits = list(cheapest_edits(initials, faults, EditCosts()))
    cost, audit, repaired = reference_repair(
        [(initial, "") for initial in initials], faults
    )
    assert (
        sum(edit_cost for _, _, edit_cost in edits),
        "".join(edit for edit, _, _ in edits),
    ) == (cost, audit)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_backward_pass_uses_blocks_of_about_sqrt_n_rows(monkeypatch):
    block_sizes = []
    original_backward = turn_edits._backward
    monkeypatch.setattr(
        turn_edits,
        "_backward",
        lambda rows, *args: block_sizes.append(len(rows))
        or original_backward(rows, *args),
    )
    assert len(list(cheapest_edits("ua" * 5000, "-" * 10_000, EditCosts()))) == 10_000
    assert max(block_sizes) == 101 and sum(block_sizes) < 20_000


@pytest.mark.parametrize("batch_rows", [10_000, 7], indirect=True)
def test_reports_and_repairs_match_reference_across_batch_sizes(spark, batch_rows):
    expected = {
        conv_id: reference_report(rows)
        for conv_id, rows in group_ordered_turns(ROWS).items()
    }
    result = repair_conversations(make_conversations_df(spark, ROWS))
    repaired = defaultdict(tuple)
    assert sorted(map(tuple, result.report.collect()), key=str) == sorted(
        [(conv_id, *report) for conv_id, (report, _) in expected.items()], key=str
    )
    for segment in result.stretches.orderBy("part").collect():
        assert len(segment.messages) <= 2 * batch_rows + 2
        repaired[segment.conv_id] += tuple(map(tuple, segment.messages))
    assert repaired == {
        conv_id: messages for conv_id, (_, messages) in expected.items()
    }

    digests = dict(hash_transcripts(result.stretches).collect())
    for conv_id, messages in repaired.items():
        assert (
            digests[conv_id]
            == hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
        )


def test_handles_empty_input(spark):
    assert [
        df.count() for df in repair_conversations(make_conversations_df(spark, []))
    ] == [0, 0]
