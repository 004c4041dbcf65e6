"""Conversations as training text: turns marked by a template, with a loss flag per segment.

A finite-state machine over roles checks the order of turns and picks the marks of each turn from a
declarative template. Each turn becomes three segments: its opening mark, its text and its closing
mark, of which only texts of trained roles carry the loss flag. Control strings inside texts are
escaped, so a text can't open or close a turn, and unescaping restores it exactly.

Turns are dealt out by conversation, sorted, and streamed: a task holds one batch of turns and the
state of one conversation, however long that is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """Marks per role, which roles are trained on, and which role may follow which.

    A role without marks of its own is named inside the ``other`` marks. ``order`` maps a state (the
    role before; "" at the start) to the roles that may follow; a conversation may end in ``ends``.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"),
    })
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained: frozenset[str] = frozenset(("assistant",))
    order: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset(("system", "user")), "system": frozenset(("user",)), "user": frozenset(("assistant",)), "assistant": frozenset(("user",)),
    })
    ends: frozenset[str] = frozenset(("assistant",))

    @property
    def controls(self) -> re.Pattern:
        return re.compile("|".join(re.escape(x) for x in [*sum(self.marks.values(), ()), *self.other]))

    def escape(self, text: str) -> str:
        """Doubles escape characters and puts one behind the first character of each control string."""
        return self.controls.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text.replace(ESCAPE, ESCAPE * 2))

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's segments, each with its loss flag. Joined, they are the turn's training text."""
        if role in self.marks:
            opening, closing = self.marks[role]
        else:
            opening, closing = self.other[0] + self.escape(role) + self.other[1], self.other[2]
        return [(opening, False), (self.escape(text), role in self.trained), (closing, False)]

    def read(self, segments: list[tuple[str, bool]]) -> tuple[str, str]:
        """Role and text of a turn from its segments."""
        opening = segments[0][0]
        role = next((r for r, marks in self.marks.items() if marks[0] == opening), None)
        if role is None:
            role = self.unescape(opening[len(self.other[0]) : -len(self.other[1])])
        return role, self.unescape(segments[1][0])


SEGMENTS = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
CHAT = Template()


def format_turns(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per turn, in order: ``conv_id``, ``turn``, ``segments`` (text and loss flag) and ``in_order``.

    ``in_order`` is false where a role may not follow the one before. Turns are sorted by ``turn``,
    then role and text; those without a number come first. Null roles and texts are empty; turns
    without a ``conv_id`` are one conversation. Repeated turns stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = object(), ""
        for batch in batches:
            out = []
            roles, texts = batch.column("role").to_pylist(), batch.column("text").to_pylist()
            fits = []
            for key, role, text in zip(batch.column("conv_id").to_pylist(), roles, texts):
                if key != conversation:
                    conversation, state = key, ""
                role = role or ""
                fits.append(role in template.order.get(state, ()))
                state = role
                out.append([{"text": t, "loss": loss} for t, loss in template.segments(role, text or "")])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(out, SEGMENTS), pa.array(fits, pa.bool_())],
                names=["conv_id", "turn", "segments", "in_order"],
            )

    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kinds = ", ".join(f"{c} {turns.schema[c].dataType.simpleString()}" for c in ("conv_id", "turn"))
    return turns.mapInArrow(run, f"{kinds}, segments array<struct<text: string, loss: boolean>>, in_order boolean")


def summarise(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """Reads formatted turns back: one row of lengths and SHA-256 digests per conversation.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn; ``loss_sha256`` the text
    under the loss flag, unescaped; ``formatted_chars`` is the length of the whole training text;
    ``valid`` says whether all turns are in order and the last one may end a conversation. The rows
    must come as ``format_turns`` gives them, with the turns of a conversation together and in order.
    """
    numbers = ("n_turns", "loss_chars", "formatted_chars")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, totals, turns, loss, valid, last = object(), None, None, None, True, ""
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]

        def row() -> tuple:
            ended = valid and last in template.ends
            return conversation, totals["n_turns"], turns.hexdigest(), totals["loss_chars"], loss.hexdigest(), totals["formatted_chars"], ended

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            done = []
            for key, segments, fits in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "segments", "in_order"))):
                if totals is None or key != conversation:
                    if totals is not None:
                        done.append(row())
                    conversation, totals, valid = key, dict.fromkeys(numbers, 0), True
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                pairs = [(s["text"], s["loss"]) for s in segments]
                role, text = template.read(pairs)
                turns.update(f"{role}\n{text}\n".encode())
                for part, trained in pairs:
                    totals["formatted_chars"] += len(part)
                    if trained:
                        plain = template.unescape(part)
                        totals["loss_chars"] += len(plain)
                        loss.update(plain.encode())
                totals["n_turns"] += 1
                valid, last = valid and fits, role
            if done:
                yield batch_of(done)
        if totals is not None:
            yield batch_of([row()])

    return formatted.select("conv_id", "segments", "in_order").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"
    )
