"""Convert a chat event log into training text with a loss mask.

The log has one row per event: conv_id, turn, message_id, seq, kind, role and text. `turn` is the
message's position in its conversation, `message_id` distinguishes messages within a turn, and
`seq` orders the events of a message. The event kinds are:

    message      sets the full text
    delta        appends streamed text
    edit         replaces the text
    regenerate   discards the current text; deltas of the new attempt follow
    delete       removes the message, unless a later event sets its text again

Conversations are partitioned into *parts* with a bounded number of turns, so a very large one is
distributed across tasks. Concatenating the parts in order gives the full text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.batches import map_row_stream
from wardlake.llm.documents import text_or_empty
from wardlake.operators.projection import alias_columns
from wardlake.sources.scratch import materialize

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256

_MAX_ROW_LENGTH = 1 << 20
_ESCAPE_PATTERN = re.compile(r"\\|<(?=/?turn>|text>)")
_UNESCAPE_PATTERN = re.compile(r"\\(.)")
_TURN_PATTERN = re.compile(f"{TURN_START}(.*?){TEXT_START}(.*?){TURN_END}", re.DOTALL)
_PIECES_SCHEMA = """
    conv_id long, part long, piece int, text string,
    loss_spans array<struct<start: long, stop: long>>"""
_DIGESTS_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"""


def escape(text: str) -> str:
    """Escape template markers by inserting a backslash, and double existing backslashes."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation, or one of its parts, into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def turns_to_event_log(turns: DataFrame) -> DataFrame:
    """Convert completed turns (conv_id, turn, role, text) to one `message` event per row."""
    event_cols = alias_columns(
        message_id=F.monotonically_increasing_id(), seq=F.lit(0), kind=F.lit("message")
    )
    return turns.select("conv_id", "turn", *event_cols, "role", "text")


def format_conversations(
    event_log: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format an event log as (conv_id, part, piece, text, loss_spans, whole), shuffling it once.

    A part too large for one row is split into multiple pieces. `whole` is true if the row is known
    to contain the entire conversation: it is the only piece of part 0, and no event belongs to
    another part. Loss spans (start, stop) are code point offsets into `text` and cover exactly
    the assistant's escaped messages.

    Null texts and roles are treated as empty. Null turns come last, in a null part, and null
    conversation ids form one conversation. Messages within a turn are ordered by role, then text.
    Events are deduplicated, ties on `seq` are broken by the remaining columns, and unknown event
    kinds are ignored. Empty input returns no rows.
    """
    key_cols = [
        F.col(name).cast("long") for name in ("conv_id", "turn", "message_id", "seq")
    ]
    events = event_log.select(*key_cols, "kind", text_or_empty("role"), text_or_empty())
    events = events.select(F.floor(F.col("turn") / turns_per_part).alias("part"), "*")
    # Flag multipart conversations with a null-text sentinel row, which sorts first in part 0.
    multipart_ids = (
        events.filter(~F.col("part").eqNullSafe(0)).select("conv_id").distinct()
    )
    events = events.unionByName(
        multipart_ids.withColumn("part", F.lit(0)), allowMissingColumns=True
    )
    sorted_events = events.repartition("conv_id", "part").sortWithinPartitions(
        *events.columns
    )

    messages = map_row_stream(
        sorted_events,
        _replay_events,
        "part long, conv_id long, turn long, role string, text string",
    )
    messages = messages.sortWithinPartitions(*messages.columns)
    return map_row_stream(
        messages, _render_messages, f"{_PIECES_SCHEMA}, whole boolean"
    )


def _replay_events(events: Iterator[tuple]) -> Iterator[tuple]:
    for (*turn_key, _), message_events in groupby(events, itemgetter(0, 1, 2, 3)):
        role, chunks, is_deleted = "", [], False
        for (*_, kind, new_role, text), _ in groupby(message_events):
            if text is None:
                yield *turn_key, None, None
            elif kind in ("message", "edit", "regenerate"):
                chunks, is_deleted = [text], False
            elif kind == "delta":
                chunks.append(text)
            elif kind == "delete":
                is_deleted = True
            else:
                continue
            role = new_role or role
        if chunks and not is_deleted:
            yield *turn_key, role, "".join(chunks)


def _render_messages(messages: Iterator[tuple]) -> Iterator[tuple]:
    for (part, conv_id), turns in groupby(messages, itemgetter(0, 1)):
        first_row = next(turns)
        has_sentinel = first_row[-1] is None
        for piece, (text, spans) in enumerate(
            _pieces(turns if has_sentinel else chain([first_row], turns))
        ):
            is_whole = (
                part == piece == 0 and not has_sentinel and len(text) < _MAX_ROW_LENGTH
            )
            yield conv_id, part, piece, text, spans, is_whole


def _pieces(turns: Iterable[tuple]) -> Iterator[tuple[str, list]]:
    chunks, spans, length = [], [], 0
    for *_, role, text in turns:
        header = f"{TURN_START}{escape(role)}{TEXT_START}"
        body = escape(text)
        if role == TRAINED_ROLE:
            spans.append((length + len(header), length + len(header) + len(body)))
        chunks.append(header + body + TURN_END)
        length += len(chunks[-1])
        if length >= _MAX_ROW_LENGTH:
            yield "".join(chunks), spans
            chunks, spans, length = [], [], 0
    if chunks:
        yield "".join(chunks), spans


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests to validate formatted conversations against their source.

    `turns_sha256` hashes each turn's role and text, each followed by a newline. `loss_sha256`
    hashes the unescaped text in the loss spans. Conversations marked `whole` need no shuffle. The
    rest are shuffled because hashing is sequential: one task streams a conversation's rows, one
    at a time.
    """

    def hash_whole_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *piece_key, text, spans, is_whole in rows:
            if is_whole:
                yield *piece_key, None, None, _compute_digests([(text, spans)])
            else:
                yield *piece_key, text, spans, None

    def hash_split_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, pieces in groupby(rows, itemgetter(0)):
            yield conv_id, *_compute_digests(piece[1:] for piece in pieces)

    pieces_df = formatted.select(
        "conv_id", "part", "piece", "text", "loss_spans", "whole"
    )
    first_pass = materialize(
        map_row_stream(
            pieces_df,
            hash_whole_conversations,
            f"{_PIECES_SCHEMA}, digests struct<{_DIGESTS_SCHEMA}>",
        )
    )

    sort_cols = ["conv_id", F.asc_nulls_last("part"), "piece"]
    split_pieces = (
        first_pass.filter(F.isnotnull("text"))
        .repartition("conv_id")
        .sortWithinPartitions(*sort_cols)
    )
    split_pieces = split_pieces.select("conv_id", "text", "loss_spans")
    whole_digests = first_pass.filter(F.isnull("text")).select("conv_id", "digests.*")
    return whole_digests.union(
        map_row_stream(
            split_pieces, hash_split_conversations, f"conv_id long, {_DIGESTS_SCHEMA}"
        )
    )


def _compute_digests(pieces: Iterable[tuple[str, list]]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = 0
    for text, spans in pieces:
        turns = parse_turns(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["stop"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        num_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        num_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
