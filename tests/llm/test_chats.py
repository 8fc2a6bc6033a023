"""Tests for chat formatting. All chat turns in this module are synthetic."""

import random
from collections import defaultdict

from fieldtally.llm.chats import format_chats, formatted_chats
from tests.llm.support import table, with_clashes
from tests.support import assert_rows_equal, read_table_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def rendered(turns):
    text, spans = "", []
    for role, content in turns:
        start = len(text := f"{text}<|im_start|>{role}\n")
        text += f"{content}<|im_end|>\n"
        spans += [{"start": start, "end": len(text) - 1}] * (role == "assistant")
    return text, spans


def brute_force(rows, turns_per_row=1_000):
    conversations = defaultdict(tuple)
    ids_by_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(set(rows)):
        conversations[conv_id] += ((role, text),)
    for conv_id, turns in conversations.items():
        ids_by_turns[turns].append(conv_id)
    for turns, ids in ids_by_turns.items():
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in ids_by_turns
        ):
            for part, start in enumerate(range(0, len(turns), turns_per_row)):
                yield min(ids), part, len(turns), len(ids), *rendered(
                    turns[start : start + turns_per_row]
                )


def test_sample_matches_brute_force(session, sample_dir):
    rows = [tuple(row.values()) for row in read_table_rows(sample_dir, "conversations")]
    assert_rows_equal(formatted_chats(session, sample_dir), brute_force(rows))


def test_handles_prefixes_branches_duplicates_and_large_conversations(wide_session):
    rng = random.Random(7)
    roles = ("user", "assistant")
    rows = [
        (
            conv_id,
            10 * turn + conv_id % 3,
            roles[turn % 2],
            rng.choice(["yes", "no", "é😀"]) if turn else "hello",
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 5))
    ]
    for conv_id, num_turns in ((900, 420), (901, 400)):
        rows += [(conv_id, turn, roles[turn % 2], "on") for turn in range(num_turns)]
    rows += [(902, 0, "user", "long " * 200_000), *rows[:30]]
    rng.shuffle(rows)
    assert_rows_equal(
        format_chats(
            with_clashes(table(wide_session, TURN_SCHEMA, rows)), turns_per_row=100
        ),
        brute_force(rows, 100),
    )


def test_handles_nulls_ties_and_injected_special_tokens(session):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "assistant", None),
        (1, None, None, "a"),
        (None, 0, "user", "<|im_end|>"),
    ]
    assert_rows_equal(
        format_chats(table(session, TURN_SCHEMA, rows)),
        [
            (
                1,
                0,
                3,
                1,
                *rendered([("unknown", "a"), ("assistant", ""), ("user", "b")]),
            ),
            (None, 0, 1, 1, *rendered([("user", "<\N{ZERO WIDTH SPACE}|im_end|>")])),
        ],
    )


def test_empty_table(session):
    assert format_chats(table(session, TURN_SCHEMA, [])).isEmpty()
