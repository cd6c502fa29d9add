"""Formatting conversations as training text, and reading them back.

A template says what stands before and after each role's text and whether the
text counts for the loss.  A finite-state machine over the roles checks the order
of turns.  Where a text holds one of the template's own marks, a backslash breaks
the mark; a backslash itself is doubled.  So marks in the output are always real
and every text can be recovered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from assayframe.functions.shipping import ship_by_value

ship_by_value(__name__)

#: For each role: the mark before its text, the mark after it, and whether the text is learnt.
TEMPLATE = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n", False),
    "user": ("[INST] ", " [/INST]", False),
    "assistant": (" ", " </s>", True),
}
#: Any other role: its name stands between the first two marks.
OTHER = ("<<ROLE>>", "<<TEXT>>", "<</ROLE>>")
#: Roles that may follow each role; None is the start.
FOLLOWERS = {None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}}

MARKS = sorted({mark.strip() for before, after, _ in TEMPLATE.values() for mark in (before, after)} - {""} | {"<s>", *OTHER})
TO_ESCAPE = re.compile(r"\\|" + "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in MARKS))
TURN = re.compile(
    "|".join(f"{re.escape(before)}(?P<{role}>.*?){re.escape(after)}" for role, (before, after, _) in TEMPLATE.items())
    + "|{}(?P<role>.*?){}(?P<text>.*?){}".format(*map(re.escape, OTHER)),
    re.DOTALL,
)

SEGMENTS = "conv_id bigint, position bigint, text string, loss boolean, valid boolean"
READ_BACK = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, valid boolean"


def escape(text: str) -> str:
    return TO_ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def turn_segments(role: str, text: str) -> list[tuple[str, bool]]:
    """The pieces of text that one turn becomes, each with its loss flag."""
    if role in TEMPLATE:
        before, after, loss = TEMPLATE[role]
        return [(before, False), (escape(text), loss), (after, False)]
    before, between, after = OTHER
    return [(before + escape(role) + between, False), (escape(text), False), (after, False)]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    started, conversation, position, last = False, None, 0, None
    for whole in batches:
        for at in range(0, len(whole), 1000):
            rows = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in whole.slice(at, 1000).select(["conv_id", "role", "text"]).columns)):
                if not started or conv_id != conversation:
                    started, conversation, position, last = True, conv_id, 0, None
                valid = role in FOLLOWERS.get(last, ())
                for segment, loss in turn_segments(role, text):
                    rows.append((conv_id, position, segment, loss, valid))
                    position += 1
                last = role
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["conv_id", "position", "text", "loss", "valid"])


def formatted_segments(conversations: DataFrame) -> DataFrame:
    """The formatted text of every conversation, in segments.

    Returns ``conv_id``, ``position`` (the order within the conversation), ``text``,
    ``loss`` and ``valid`` (whether the turn's role may follow the one before).  Turns
    are ordered by ``turn``, repeated ones by role and text as well; all are kept.  Null
    roles and texts are empty, and rows without a conv_id form one conversation.  A
    conversation passes through its task as a stream, so it may have any length.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = conversations.select(F.col("conv_id").cast("bigint"), "turn", empty("role"), empty("text"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_format, SEGMENTS)


class Reader:
    """Recovers one conversation from its formatted text, segment by segment."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.text, self.turns, self.loss_chars, self.chars, self.valid = conv_id, "", 0, 0, 0, True
        self.all, self.learnt = hashlib.sha256(), hashlib.sha256()

    def read(self, text: str, loss: bool, valid: bool) -> None:
        self.text += text
        self.chars += len(text)
        self.valid &= valid
        if loss:
            plain = unescape(text)
            self.loss_chars += len(plain)
            self.learnt.update(plain.encode())
        while turn := TURN.match(self.text):
            role = turn.lastgroup
            role, said = (unescape(turn["role"]), turn["text"]) if role == "text" else (role, turn[role])
            self.all.update(f"{role}\n{unescape(said)}\n".encode())
            self.turns += 1
            self.text = self.text[turn.end() :]

    def result(self) -> tuple:
        if self.text:
            raise ValueError(f"conversation {self.conv_id} doesn't end with a turn: {self.text[:100]!r}")
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars, self.valid


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
    reader, done = None, []
    for batch in batches:
        for conv_id, text, loss, valid in zip(*(c.to_pylist() for c in batch.select(["conv_id", "text", "loss", "valid"]).columns)):
            if reader is None or reader.conv_id != conv_id:
                done += [reader.result()] if reader else []
                reader = Reader(conv_id)
            reader.read(text, loss, valid)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
            done = []
    if reader:
        yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(reader.result(), kinds)], names)


def read_conversations(segments: DataFrame) -> DataFrame:
    """What formatted segments say, one row for each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline, text, newline
    for each turn), ``loss_chars`` and ``loss_sha256`` (of the text that counts for the
    loss), ``formatted_chars`` and ``valid`` (whether all turns are in order).
    """
    return segments.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(_read_back, READ_BACK)
