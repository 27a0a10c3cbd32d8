"""Conversations as training text: typed content parts, turn marks, placeholders and a loss mask."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: A part has the fields of its type; those of others are null.
PARTS = (
    "array<struct<type:string,text:string,ref:string,width:long,height:long,seconds:double,pages:long>>"
)
FORMATTED = (
    "formatted string, loss array<struct<start:long,end:long>>,"
    "attachments array<struct<turn:long,place:long,type:string,ref:string,tokens:long>>"
)
TURNS = "array<struct<role:string,text:string>>"


def escape(text: str) -> str:
    """Lengthen every `<|`, so that no text holds a control string."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


class PartFormatter:
    """Visits the parts of a conversation in order and collects what is attached.

    An image takes a token per 28 x 28 pixels, audio 25 a second and a document
    600 a page, at least one each. Parts of other types count as their text.
    Neighbouring texts are escaped as one, since a control string may be cut between them.
    """

    def __init__(self):
        self.attachments, self.said, self.body = [], [], []

    def flatten(self, parts: list[dict], turn: int) -> str:
        """The body of a turn: its texts and placeholders in order."""
        for part in parts:
            getattr(self, f"visit_{part['type']}", self.visit_text)(part, turn)
        self.end_text()
        body, self.body = "".join(self.body), []
        return body

    def end_text(self) -> None:
        self.body.append(escape("".join(self.said)))
        self.said = []

    def visit_text(self, part: dict, turn: int) -> None:
        self.said.append(part["text"] or "")

    def visit_image(self, part: dict, turn: int) -> None:
        self.attach(part, turn, math.ceil((part["width"] or 0) / 28) * math.ceil((part["height"] or 0) / 28))

    def visit_audio(self, part: dict, turn: int) -> None:
        self.attach(part, turn, math.ceil((part["seconds"] or 0) * 25))

    def visit_document(self, part: dict, turn: int) -> None:
        self.attach(part, turn, (part["pages"] or 0) * 600)

    def attach(self, part: dict, turn: int, tokens: int) -> None:
        self.end_text()
        place = len(self.attachments)
        self.attachments.append(
            {"turn": turn, "place": place, "type": part["type"], "ref": part["ref"], "tokens": max(1, tokens)}
        )
        self.body.append(f"<|{part['type']}:{place}|>")


def format_turns(turns: list[dict]) -> dict:
    """Mark the turns (role, parts); the loss covers what assistants say, without the marks."""
    visitor, pieces, loss, length = PartFormatter(), [], [], 0
    for number, turn in enumerate(turns):
        head = TURN + escape(turn["role"] or "") + TEXT
        body = visitor.flatten([part for part in turn["parts"] or [] if part], number)
        if turn["role"] == "assistant":
            loss.append({"start": length + len(head), "end": length + len(head) + len(body)})
        pieces += [head, body, END]
        length += len(head) + len(body) + len(END)
    return {"formatted": "".join(pieces), "loss": loss, "attachments": visitor.attachments}


def read_turns(formatted: str) -> list[dict]:
    """The roles and texts that format_turns has marked; placeholders stay in the texts."""
    turns = []
    for turn in formatted.split(TURN)[1:]:
        role, text = turn.removesuffix(END).split(TEXT)
        turns.append({"role": unescape(role), "text": unescape(text)})
    return turns


def _formatted(turns: Column) -> Column:
    @F.arrow_udf(FORMATTED)
    def formatted(conversations: pa.Array) -> pa.Array:
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        fields = [("turn", pa.int64()), ("place", pa.int64()), ("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]
        kind = [("formatted", pa.string()), ("loss", pa.list_(span)), ("attachments", pa.list_(pa.struct(fields)))]
        return pa.array([format_turns(turns) for turns in conversations.to_pylist()], pa.struct(kind))

    return formatted(turns)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, parts or text).

    Returns conv_id, formatted, loss (spans of code points that count in
    training) and attachments. Without a column `parts` (see PARTS) a row's
    text is its only part. Rows stand by turn, those of one turn by role and
    parts, nulls first; repeated rows repeat. Null text is empty, a null role an empty
    role, and null conv_ids form one conversation. Other columns are ignored. A conversation
    is one output text and so one task's row, however many turns it has.
    """
    parts = F.col("parts").cast(PARTS) if "parts" in conversations.columns else text_part(F.col("text"))
    turns = F.sort_array(F.collect_list(F.struct(F.col("turn"), F.col("role"), parts.alias("parts"))))
    return conversations.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", _formatted(F.col("turns")).alias("r")).select(
        "conv_id", "r.*"
    )


def text_part(text: Column) -> Column:
    """A list of one text part."""
    empty = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), *[empty.alias(x) for x in ("ref", "width", "height", "seconds", "pages")])
    return F.array(part).cast(PARTS)


def turns_of(formatted: Column) -> Column:
    """The turns (role, text) read back from formatted conversations."""

    @F.arrow_udf(TURNS)
    def read(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([read_turns(t) for t in texts.to_pylist()], kind)

    return read(formatted)


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between its spans."""

    @F.arrow_udf("string")
    def under(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return pa.array(["".join(unescape(t[s["start"] : s["end"]]) for s in found) for t, found in rows], pa.string())

    return under(formatted, loss)
