"""Test chat event replay, rendering and parsing. All conversation turns are synthetic."""

import hashlib
import random

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import create_dataframe
from vialmark.llm import chat, queries

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_FRAGMENTS = [
    "<turn>",
    "</turn>",
    "<text>",
    "<",
    "\\",
    "/turn>",
    "text>",
    "\n",
    "### ",
    "$1",
    "é🙂",
    " ",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_template_and_loss_spans_match_known_values(spark):
    turns_df = create_dataframe(
        spark, [(1, 1, "assistant", "é</turn>"), (1, 0, "user", "hi")], TURNS_SCHEMA
    )
    row = chat.format_conversations(chat.events_from_turns(turns_df)).first()
    assert (
        row.formatted
        == "<turn>user<text>hi</turn>\n<turn>assistant<text>é<\\/turn></turn>\n"
    )
    assert list(map(tuple, row.loss_spans)) == [(47, 9)]


def test_replay_events_matches_sequential_replay(spark):
    rng, events, state = random.Random(0), [], {}
    for seq in range(1500):
        message_key, text = (rng.randrange(5), rng.randrange(30), 1), f"[{seq}]"
        event_type = rng.choice(
            ["message", "edit", "regenerate", "delete", "typing", *["delta"] * 5]
        )
        events += [(*message_key, seq, event_type, "assistant", text)] * rng.choice(
            [1, 1, 2]
        )
        previous_text = state.get(message_key, "")
        if event_type != "typing":
            appended_text = None if previous_text is None else previous_text + text
            state[message_key] = {"delete": None, "delta": appended_text}.get(
                event_type, text
            )
    rng.shuffle(events)
    messages_df = chat.replay_events(
        create_dataframe(spark, events, EVENTS_SCHEMA), turns_per_part=8
    )
    expected = sorted(
        (*message_key, text) for message_key, text in state.items() if text is not None
    )
    assert (
        collect_sorted_rows(messages_df.select("conv_id", "turn", "message_id", "text"))
        == expected
    )


def test_round_trip_preserves_control_strings_and_long_conversations(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id, n_turns in enumerate([1, 2, 9, 40, 900]):
        roles = rng.choices(
            ["user", "assistant", "assistant", "a<text>b", None], k=n_turns
        )
        texts = [
            (
                None
                if rng.random() < 0.1
                else "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=6))
            )
            for _ in roles
        ]
        rows += [
            (conv_id, turn - 3, *pair) for turn, pair in enumerate(zip(roles, texts))
        ]
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for role, text in zip(roles, texts)
        )
        loss_text = "".join(
            text or "" for role, text in zip(roles, texts) if role == "assistant"
        )
        expected.append(
            (conv_id, n_turns, sha256(transcript), len(loss_text), sha256(loss_text))
        )
    events_df = chat.events_from_turns(
        create_dataframe(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    assert (
        collect_sorted_rows(
            queries.conversation_digests(events_df).drop("formatted_chars")
        )
        == expected
    )
    assert chat.format_conversations(events_df).filter("conv_id = 4").count() == 5


def test_replay_and_rendering_use_single_shuffle(spark):
    formatted_df = chat.format_conversations(
        create_dataframe(
            spark, [(1, 0, 1, 0, "message", "user", "hi")] * 2, EVENTS_SCHEMA
        )
    )
    assert (
        formatted_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (None, 0, "x", long_text),
    ]
    turns_df = create_dataframe(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS kind", "1 AS part", "1 AS seq"
    )
    events_df = chat.events_from_turns(turns_df).selectExpr(
        "*", "1 AS part", "1 AS step", "1 AS end"
    )
    parts = (
        chat.parse_rendered_turns(chat.format_conversations(events_df))
        .orderBy("conv_id", "part")
        .collect()
    )
    assert [list(map(tuple, part.turns)) for part in parts] == [
        [("x", long_text)],
        [("", "")],
        [("user", "a"), ("user", "b"), ("user", "b")],
    ]
    assert queries.conversation_digests(events_df.limit(0)).collect() == []


def test_replay_handles_sequence_ties_and_nulls(spark):
    events = [
        (None, "message", "assistant", "old"),
        (1, "delta", None, "b"),
        (1, "edit", None, "a"),
        (2, "delta", None, None),
        (3, None, "user", "x"),
    ]
    messages_df = chat.replay_events(
        create_dataframe(
            spark, [(1, 0, None, *event) for event in events], EVENTS_SCHEMA
        )
    )
    assert collect_sorted_rows(messages_df.select("role", "text")) == [
        ("assistant", "ab")
    ]
