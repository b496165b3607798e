"""Tests for chat event replay and formatting round trips. All chats are synthetic."""

import random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text, sha256, table
from tests.support import assert_same_rows, collect_records, values
from wardlake.llm import chat

LOG_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MARKERS = ("<turn>", "<text>", "</turn>")


def expected_digest(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        sha256(transcript),
        len(assistant_text),
        sha256(assistant_text),
    )


def compute_digests(spark, rows, **options):
    formatted = chat.format_conversations(
        chat.turns_to_event_log(table(spark, rows, TURNS_SCHEMA)), **options
    )
    return values(chat.compute_conversation_digests(formatted).drop("formatted_chars"))


@given(
    st.lists(st.sampled_from([*MARKERS, "\\", "<", "/turn>", "\n", "a"])).map("".join)
)
def test_escaping_removes_markers_and_is_reversible(text):
    assert not any(marker in chat.escape(text) for marker in MARKERS)
    assert chat.unescape(chat.escape(text)) == text


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    events = [
        (0, "message", "user", "Helo"),
        (1, "delta", "assistant", "Go"),
        (0, "edit", None, "Hello </turn>"),
        (1, "delta", None, " away"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hé"),
        (1, "typing", None, "..."),
        (1, "delta", None, "😀"),
        (1, "delta", None, "😀"),
        (2, "message", "user", "oops"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
    ]
    log = [(5, turn, turn, seq, *event) for seq, (turn, *event) in enumerate(events)]
    log.append(log[5])
    random.Random(0).shuffle(log)
    (row,) = collect_records(chat.format_conversations(table(spark, log, LOG_SCHEMA)))
    assert row["text"] == (
        "<turn>user<text>Hello <\\/turn></turn>\n<turn>assistant<text>Hé😀😀</turn>\n"
    )
    assert [
        row["text"][span["start"] : span["stop"]] for span in row["loss_spans"]
    ] == ["Hé😀😀"]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(300_000, 1)
    rows = [(1, None, "user", "last"), (1, 1, "user", "b"), (1, 1, "assistant", "z\\")]
    rows += [
        (1, 1, "user", "b"),
        (1, -3, None, None),
        (None, 0, "a<text>\n", "</turn>\n"),
    ]
    rows += [
        (2, 0, "assistant", long_text),
        (2, 1, "assistant", ""),
        (2, 2, "assistant", "end"),
    ]
    first = [
        ("", ""),
        ("assistant", "z\\"),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    second = [("assistant", text) for text in (long_text, "", "end")]
    assert_same_rows(
        compute_digests(spark, rows),
        [
            expected_digest(1, first),
            expected_digest(2, second),
            expected_digest(None, [("a<text>\n", "</turn>\n")]),
        ],
    )
    assert compute_digests(spark, []) == []


def test_splits_long_conversation_into_parts(spark):
    turns = [(("user", "assistant")[n % 2], f"turn {n}") for n in range(1000)]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    log = chat.turns_to_event_log(table(spark, rows, TURNS_SCHEMA))
    assert chat.format_conversations(log, turns_per_part=10).count() == 100
    assert compute_digests(spark, rows, turns_per_part=10) == [
        expected_digest(1, turns)
    ]


def test_whole_flag_is_set_only_for_complete_conversations(spark):
    turns_by_conv = {
        1: [0, 9],
        2: [0, 10],
        3: [-1, 0],
        4: [0, None],
        5: [10],
        None: [0, 25],
    }
    rows = [
        (conv, turn, "user", str(turn))
        for conv, turns in turns_by_conv.items()
        for turn in turns
    ]
    formatted = chat.format_conversations(
        chat.turns_to_event_log(table(spark, rows, TURNS_SCHEMA)), 10
    )
    assert values(formatted.filter("whole"), "conv_id") == [(1,)]
    assert values(formatted.filter("conv_id = 5"), "part") == [(1,)]
    assert_same_rows(
        compute_digests(spark, rows, turns_per_part=10),
        [
            expected_digest(conv, [("user", str(n)) for n in turns])
            for conv, turns in turns_by_conv.items()
        ],
    )
