"""Test that conversation repair matches an exhaustive edit search, regardless of segmentation.

All chat turns in these tests are synthetic.
"""

import hashlib
import random
import re
from itertools import pairwise, product
from operator import add

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinetrace.llm.conversation_repair import (
    FAULTS,
    repair_conversations,
    build_repair_report,
    repaired_turns,
)
from kinetrace.llm.turn_alignment import (
    align,
    best_repair,
    chain_transitions,
    passages_of,
)
from kinetrace.operators.frames import local_table
from tests.llm.texts import with_extra_columns
from tests.support import collect_sorted_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"u": "user", "a": "assistant"}


def search_edits(turn_codes):
    """Return the minimal (cost, audit, role initials) over all edit sequences, keeping the best per partial result."""

    def prune(candidates):
        valid = (
            path
            for path in sorted(candidates, reverse=True)
            if re.fullmatch("s?(ua)*u?", path[2])
        )
        return list({path[2]: path for path in valid}.values())

    def extend(paths, edits):
        return [tuple(map(add, path, edit)) for path in paths for edit in edits]

    paths, insertions = [(0, "", "")], [
        (2 * len(seq), "I" * len(seq), seq) for seq in ("", "u", "a", "ua", "au")
    ]
    for code in turn_codes:
        edits = [(3, "D", "")]
        if code != "x":
            edits += [
                (code.isupper(), "K", code.lower()),
                *((2 + code.isupper(), "R", role) for role in "ua"),
            ]
        paths = prune(extend(extend(paths, insertions), edits))
    return min(
        path
        for path in extend(paths, insertions)
        if re.fullmatch("(s?(ua)+)?", path[2])
    )


def reference_report(rows):
    """Compute the expected report values for one conversation from its (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for has_turn, turn, *_ in rows if has_turn}
    messages = [row[2:] for row in rows]
    faults, turn_codes = [], ""
    for i, (role, text) in enumerate(messages):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault_flags = (
            not last_char,
            (role, text) in messages[:i],
            last_char not in ".!?",
        )
        faults.append(
            next(
                (name for name, has_fault in zip(FAULTS, fault_flags) if has_fault),
                None,
            )
        )
        initial = role[0] if role.startswith(("s", "u", "a")) else "o"
        turn_codes += {None: initial, "truncated": initial.upper()}.get(faults[-1], "x")
    cost, audit, initials = search_edits(turn_codes)
    messages_iter = iter(messages)
    initials_iter = iter(initials)
    lines = []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(messages_iter)
        if edit != "D":
            target_initial = next(initials_iter)
            lines.append(f"{role if edit == 'K' else ROLES[target_initial]}:{text}")
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, FAULTS),
        sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(messages)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def generate_turns(rng, count):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    texts = [None, "", " \t\n", "Same again.", "cut off", "Fine?\n", "no break.\xa0"]
    options = (
        ([turn] * 6 + [turn - 1, 3 * turn, None], roles, texts + [f"{turn}!"] * 9)
        for turn in range(count)
    )
    return [tuple(map(rng.choice, turn_options)) for turn_options in options]


def test_short_sequences_get_minimal_cost_and_audit():
    for turn_codes in (
        "".join(codes)
        for length in range(5)
        for codes in product("suaoSUx", repeat=length)
    ):
        assert best_repair(turn_codes) == search_edits(turn_codes)


@settings(deadline=None, database=None, max_examples=150)
@given(st.text("suaoSUAOx" + "ua" * 3, min_size=1, max_size=24), st.integers(1, 9))
def test_banding_and_segmentation_preserve_repair(turn_codes, segment_size):
    expected = search_edits(turn_codes)
    assert best_repair(turn_codes) == expected
    segments = [
        turn_codes[start : start + segment_size]
        for start in range(0, len(turn_codes), segment_size)
    ]
    paths = chain_transitions(
        [
            passages_of(segment, i == 0, i == len(segments) - 1)
            for i, segment in enumerate(segments)
        ]
    )
    [(transition, states)] = paths.items()
    audits = (
        best_repair(segment, *endpoints).audit
        for segment, endpoints in zip(segments, pairwise(states), strict=True)
    )
    assert (transition.cost, "".join(audits)) == expected[:2]


def test_alignment_stays_within_diagonal_band():
    assert align("auaua", "uauau", slack=0)[:2] == (10, "RRRRR")
    assert align("auaua", "uauau", slack=1)[:2] == (5, "DKKKKI")


@pytest.mark.parametrize("segment_turns", [64, 3])
def test_reports_match_brute_force(spark, monkeypatch, segment_turns):
    monkeypatch.setattr("kinetrace.llm.conversation_repair._FAN_IN", 5)
    rng = random.Random(22)
    conversations = {
        conv_id: generate_turns(rng, rng.randint(1, 9))
        for conv_id in (None, *range(60))
    }
    conversations |= {
        70: generate_turns(rng, 64),
        71: [(4, "user", "Echo.")] * 40,
        72: [(0, "user", "long " * 50_000)],
        73: [],
    }
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    turns_df = with_extra_columns(
        local_table(spark, rng.sample(rows, len(rows)), SCHEMA),
        "conv",
        "audit",
        "segment",
    )
    segments_df = repair_conversations(turns_df.repartition(3), segment_turns)
    actual = build_repair_report(
        segments_df, local_table(spark, zip(conversations), "conv_id bigint")
    ).collect()
    assert {row.conv_id: tuple(row)[1:] for row in actual} == {
        conv_id: reference_report(turns) for conv_id, turns in conversations.items()
    }
    assert (
        len(actual) == len(conversations)
        and segments_df.selectExpr("max(size(turns))").first()[0] == segment_turns
    )


def test_repaired_turns_alternate_roles(spark, tmp_path):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("bot", "Hey."),
        ("user", "So?"),
    ]
    turns_df = local_table(
        spark, [(7, turn, *row) for turn, row in enumerate(messages)], SCHEMA
    )
    turns_df.write.parquet(str(tmp_path / "conversations.parquet"))
    actual = [
        row[3:] for row in collect_sorted_rows(repaired_turns(spark, str(tmp_path)))
    ]
    assert actual == [
        *messages[:2],
        ("assistant", "Hey."),
        ("user", "So?"),
        ("assistant", ""),
    ]


def test_empty_table(spark):
    assert (
        build_repair_report(
            repair_conversations(local_table(spark, [], SCHEMA))
        ).collect()
        == []
    )
