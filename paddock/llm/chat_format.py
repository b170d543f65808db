"""Render conversations as training text that parses back to the same turns.

A turn is written as ``<|im_start|>role``, a line end, its text and ``<|im_end|>``.
Rendering is checked by a round trip: the output is parsed again and compared with
the source, and turns that come back different, because their text holds control
strings, are escaped until all are identical.  Most texts are therefore written as
they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import arrow_schema, to_batch, tuples

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat models read as control tokens; none may reach the output from a text.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
#: A control string, or one with backslashes after its first character.
GUARDED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROL))
TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}", re.DOTALL)
#: Characters after which a conversation continues in another row.
PIECE_CHARS = 16_000_000


def escape(text: str) -> str:
    """Add a backslash inside every control string, also inside those that have some."""
    return GUARDED.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    """Take one backslash from every control string that has some."""
    return GUARDED.sub(lambda found: found[0][1:], text)


def escape_role(role: str) -> str:
    """A role on one line: backslashes and line ends escaped, then control strings."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered text; raises ValueError if it holds anything else."""
    turns, at = [], 0
    while at < len(formatted):
        found = TURN.match(formatted, at)
        if not found or any(c in part for part in found.groups() for c in CONTROL):
            raise ValueError(f"not a turn at character {at}")
        turns.append((unescape_role(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def render_turn(role: str, text: str) -> tuple[str, int]:
    """One turn that parses back to itself, and where its text begins."""
    forms = ((role, text), (role, escape(text)), (escape_role(role), escape(text)))
    for shown_role, shown_text in forms:
        head = f"{START}{shown_role}\n"
        formatted = f"{head}{shown_text}{END}"
        try:
            if parse(formatted) == [(role, text)]:
                return formatted, len(head)
        except ValueError:
            pass
    raise ValueError("a turn does not survive its round trip")


def format_conversations(conversations: DataFrame, learned_roles=("assistant",)) -> DataFrame:
    """Render every conversation and mark the characters a model learns from.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row per
    turn; turns are ordered by ``turn``, then role and text.  Null roles and texts
    count as empty, a null turn comes first, and rows without conv_id form one
    conversation.  Returns ``conv_id``, ``piece``, ``formatted`` and
    ``loss_spans`` (begin and end characters of learned texts).  Only a
    conversation over PIECE_CHARS has more than one piece; it is cut between turns.
    Pieces of a conversation follow each other in one partition.
    """
    schema = "conv_id long, piece int, formatted string, loss_spans array<struct<begin:long,end:long>>"
    out_schema = arrow_schema(schema)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, piece, length, parts, spans = None, 0, 0, [], []
        for batch in batches:
            out = []
            for conv_id, role, text in tuples(batch):
                if parts and (conv_id != current or length > PIECE_CHARS):
                    out.append((current, piece, "".join(parts), spans))
                    piece = piece + 1 if conv_id == current else 0
                    length, parts, spans = 0, [], []
                current = conv_id
                formatted, begin = render_turn(role, text)
                if role in learned_roles:
                    spans.append({"begin": length + begin, "end": length + len(formatted) - len(END)})
                parts.append(formatted)
                length += len(formatted)
            yield to_batch(out, out_schema)
        if parts:
            yield to_batch([(current, piece, "".join(parts), spans)], out_schema)

    turns = conversations.select(
        F.col("conv_id").cast("long"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(render, schema))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of turns and learned texts, read back from rendered conversations.

    Takes the output of :func:`format_conversations` as it comes.  Returns a row
    per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line
    end, text, line end for each turn), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long")

    out_schema = arrow_schema(schema)

    def finished(state) -> list[tuple]:
        return [] if state is None else [
            (state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5])]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            out = []
            for conv_id, piece, text, spans in tuples(batch):
                if piece == 0:
                    out += finished(state)
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode())
                for span in spans:
                    learned = unescape(text[span["begin"]:span["end"]])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(text)
            yield to_batch(out, out_schema)
        yield to_batch(finished(state), out_schema)

    return formatted.mapInArrow(read, schema)
