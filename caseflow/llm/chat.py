r"""Conversations as training text that a deterministic parser reads back exactly.

Each turn is written between the markers of its role. A text may itself hold control strings; every
written turn is therefore parsed again and compared with its source, and a text that does not come back
identical is escaped: a backslash goes in after the first character of each control string, such as
`[\INST]`, and the parser takes one away.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKERS = {"system": ("[SYS] ", " [/SYS]"), "user": ("[INST] ", " [/INST]"), "assistant": ("<s> ", " </s>")}
OTHER_ROLE = re.compile(r'<\|turn ("(?:[^"\\]|\\.)*"|null)\|> ')
CONTROLS = ("[SYS]", "[/SYS]", "[INST]", "[/INST]", "<s>", "</s>", "<|turn", "<|end|>", "<|startoftext|>", "<|endoftext|>")
"""Strings that mean something to the template or a tokenizer. None has a bracket after its first character."""

_REST = "|".join(re.escape(c[1:]) for c in CONTROLS)
_CONTROL = re.compile(rf"(?:{'|'.join(map(re.escape, CONTROLS))})")
_ESCAPABLE = re.compile(rf"([<\[])(\\*)(?={_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_REST})")


class Turn(NamedTuple):
    """A turn read from formatted text; start and end bound its text as written."""

    role: str | None
    text: str
    start: int
    end: int


def markers(role: str | None) -> tuple[str, str]:
    return MARKERS.get(role) or (f"<|turn {json.dumps(role)}|> ", " <|end|>")


def parse(formatted: str) -> list[Turn]:
    """The turns of formatted text. Raises ValueError where the text does not follow the template."""
    turns, at = [], 0
    while at < len(formatted):
        role, opening = next(((r, o) for r, (o, _) in MARKERS.items() if formatted.startswith(o, at)), (None, ""))
        if not opening:
            other = OTHER_ROLE.match(formatted, at)
            if not other:
                raise ValueError(f"no turn starts at {at}")
            role, opening = json.loads(other[1]), other[0]
        closing = markers(role)[1]
        start = at + len(opening)
        control = _CONTROL.search(formatted, start)
        if not control or control.start() - 1 < start or not formatted.startswith(closing, control.start() - 1):
            raise ValueError(f"the turn at {at} does not end with its own marker")
        end = control.start() - 1
        turns.append(Turn(role, _ESCAPED.sub(r"\1\2", formatted[start:end]), start, end))
        at = end + len(closing)
    return turns


def render(role: str | None, text: str) -> tuple[str, Turn]:
    """The turn as formatted text, escaped if it would not be read back identical, and the turn read back."""
    opening, closing = markers(role)
    for body in (text, _ESCAPABLE.sub(r"\1\2\\", text)):
        formatted = f"{opening}{body}{closing}"
        try:
            turns = parse(formatted)
        except ValueError:
            continue
        if [(t.role, t.text) for t in turns] == [(role, text)]:
            return formatted, turns[0]
    raise ValueError("the turn can't be written reversibly")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, turn, formatted, and the loss mask as loss_start and loss_end.

    The rows of a conversation in the order of `turn`, joined with nothing between, are its training text.
    The mask bounds the text of assistant turns in code points of `formatted`; it is null for other turns.
    Needs conv_id, turn, role and text; other columns are ignored. A null text is empty, a null role is kept
    as a role of its own, and repeated rows are repeated turns.
    """
    schema = "conv_id long, turn long, formatted string, loss_start int, loss_end int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [render(r, t or "") for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            masks = [(t.start, t.end) if t.role == "assistant" else (None, None) for _, t in made]
            columns = [pa.array([f for f, _ in made], pa.string()), *(pa.array([m[k] for m in masks], pa.int32()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), *columns], names=["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    typed = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return typed.mapInArrow(run, schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted turns back and returns a row per conversation with digests of what they say.

    Columns: conv_id, n_turns, turns_sha256 (role, line break, text, line break of every turn), loss_chars and
    loss_sha256 (all text under the loss mask, unescaped) and formatted_chars. Turns of equal number follow in
    the order of their formatted text; null conv_ids are one conversation, a null role counts as empty.
    A task reads its conversations as a sorted stream, so the longest one needs no more memory than a batch.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> dict:
            turns, loss, counts = state
            return {"conv_id": current, "n_turns": counts[0], "turns_sha256": turns.hexdigest(), "loss_chars": counts[1], "loss_sha256": loss.hexdigest(), "formatted_chars": counts[2]}

        for batch in batches:
            done = []
            for conv, _, text, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv != current:
                    if state:
                        done.append(row())
                    current, state = conv, (hashlib.sha256(), hashlib.sha256(), [0, 0, 0])
                turns, loss, counts = state
                for turn in parse(text):
                    turns.update(f"{turn.role or ''}\n{turn.text}\n".encode())
                    counts[0] += 1
                if start is not None:
                    masked = _ESCAPED.sub(r"\1\2", text[start:end])
                    loss.update(masked.encode())
                    counts[1] += len(masked)
                counts[2] += len(text)
            yield pa.RecordBatch.from_pylist(done, DIGESTS)
        if state:
            yield pa.RecordBatch.from_pylist([row()], DIGESTS)

    columns = ["conv_id", "turn", "formatted", "loss_start", "loss_end"]
    ordered = formatted.select(columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(run, schema)


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
