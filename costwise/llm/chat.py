"""Chat turns with typed content parts, formatted as training text.

A turn's content is a list of parts: text, images, audio or documents.  A
visitor flattens them in order; what isn't text becomes a numbered placeholder,
with a record of the attachment and of how many tokens it will take once it is
expanded.  Strings that control this or common other templates are escaped
inside texts and roles, and unescaping restores them exactly.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>\n"
#: What can follow an opening bracket in a control string: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
_UNESCAPED = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_PIECE = re.compile(re.escape(TURN) + "(.*?)" + re.escape(CONTENT) + "(.*)" + re.escape(END), re.DOTALL)

_KINDS = ("text", "image", "audio", "document")
PART_TYPE = ("array<struct<type: string, text: string, ref: string, width: int, height: int, "
             "seconds: double, pages: int>>")
_FORMATTED = ("formatted string, loss_start int, loss_end int, "
              "attachments array<struct<kind: string, ref: string, position: int, n_tokens: long>>")


def escape(text: str) -> str:
    """Put a backslash behind the bracket of every control string."""
    return _UNESCAPED.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


@dataclass(frozen=True)
class ExpansionRates:
    """Tokens that attachments take: per image tile and its side in pixels, per second, per page."""

    tile: int = 28
    per_tile: int = 1
    per_second: float = 25.0
    per_page: int = 512


@dataclass
class PartFlattener:
    """Visits content parts in order and gathers text, placeholders and attachments."""

    rates: ExpansionRates
    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, parts: list[dict]) -> str:
        """The content as one string.  Neighbouring texts are escaped as one, since a
        control string may begin in one and end in the next."""
        for kind, some in groupby(parts, lambda part: part["type"]):
            getattr(self, f"visit_{kind}" if kind in _KINDS else "visit_other")(list(some))
        return "".join(self.pieces)

    def visit_text(self, parts: list[dict]) -> None:
        self.pieces.append(escape("".join(part["text"] or "" for part in parts)))

    def visit_image(self, parts: list[dict]) -> None:
        for part in parts:
            tiles = math.ceil((part["width"] or 0) / self.rates.tile) * math.ceil((part["height"] or 0) / self.rates.tile)
            self._attach("image", part, tiles * self.rates.per_tile)

    def visit_audio(self, parts: list[dict]) -> None:
        for part in parts:
            self._attach("audio", part, math.ceil((part["seconds"] or 0) * self.rates.per_second))

    def visit_document(self, parts: list[dict]) -> None:
        for part in parts:
            self._attach("document", part, (part["pages"] or 0) * self.rates.per_page)

    def visit_other(self, parts: list[dict]) -> None:
        for part in parts:
            self._attach("attachment", part, 0)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self.attachments.append({"kind": kind, "ref": part["ref"], "position": len(self.attachments) + 1,
                                 "n_tokens": tokens})
        self.pieces.append(f"<|{kind} {len(self.attachments)}|>")


def format_turn(role: str | None, parts: list[dict], learned: str, rates: ExpansionRates) -> dict:
    """One turn as text, the range of it that a model learns from, and its attachments."""
    flat = PartFlattener(rates)
    content, head = flat.visit(parts), f"{TURN}{escape(role or '')}{CONTENT}"
    start = len(head)
    end = start + len(content) if role == learned else start
    return {"formatted": f"{head}{content}{END}", "loss_start": start, "loss_end": end,
            "attachments": flat.attachments}


def text_part(text: Column) -> Column:
    """Content of a single text part, for turns that have nothing else."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"))
    return F.array(F.struct(part["type"].alias("type"), part["text"].alias("text"),
                            *[F.lit(None).cast(kind).alias(name) for name, kind in (
                                ("ref", "string"), ("width", "int"), ("height", "int"),
                                ("seconds", "double"), ("pages", "int"))]))


def format_conversations(turns: DataFrame, learned_role: str = "assistant",
                         rates: ExpansionRates = ExpansionRates()) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``parts``), one row for each.

    Adds ``formatted``; ``loss_start`` and ``loss_end``, the range of it in code
    points that is under the loss mask (empty but for ``learned_role``); and
    ``attachments``, numbered within the turn.  A conversation's training text
    is its rows' ``formatted`` in order, so that even one that holds a large
    share of all turns is formatted by many tasks.  Null roles, texts and part
    lists count as empty; a part of another or no type is kept as an attachment
    without tokens; columns of the new names are replaced.
    """

    @F.pandas_udf(_FORMATTED)
    def render(roles: pd.Series, parts: pd.Series) -> pd.DataFrame:
        rows = [format_turn(role, [] if content is None else list(content), learned_role, rates)
                for role, content in zip(roles, parts)]
        return pd.DataFrame(rows, columns=["formatted", "loss_start", "loss_end", "attachments"])

    out = turns.withColumn("__turn", render.asNondeterministic()("role", "parts"))
    for name in ("formatted", "loss_start", "loss_end", "attachments"):
        out = out.withColumn(name, F.col(f"__turn.{name}"))
    return out.drop("__turn")


@dataclass
class _Digest:
    """What is read back from one conversation, turn by turn."""

    conv_id: int
    turns: int = 0
    loss: int = 0
    size: int = 0
    texts_hash: object = field(default_factory=sha256)
    loss_hash: object = field(default_factory=sha256)

    def add(self, formatted: str, start: int, end: int) -> None:
        role, content = map(unescape, _PIECE.fullmatch(formatted).groups())
        learned = unescape(formatted[start:end])
        self.turns, self.loss, self.size = self.turns + 1, self.loss + len(learned), self.size + len(formatted)
        self.texts_hash.update(f"{role}\n{content}\n".encode("utf-8", "replace"))
        self.loss_hash.update(learned.encode("utf-8", "replace"))

    def row(self) -> tuple:
        return (self.conv_id, self.turns, self.texts_hash.hexdigest(), self.loss, self.loss_hash.hexdigest(), self.size)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, parse the formatted turns again and digest what they say.

    ``turns_sha256`` covers role, line break, text, line break of each turn in
    order, ``loss_sha256`` the unescaped text under the loss mask.  Turns stream
    through running hashes, so a conversation of any length needs little memory.
    Turns without a number come first; repeated numbers are taken in the order
    of their formatted text.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, done = None, []
        for batch in batches:
            for conv_id, text, start, end in zip(batch["conv_id"], batch["formatted"], batch["loss_start"], batch["loss_end"]):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(text, start, end)
            yield pd.DataFrame(done, columns=columns)
            done = []
        if current:
            yield pd.DataFrame([current.row()], columns=columns)

    return (formatted.where("conv_id is not null").select("conv_id", "turn", "formatted", "loss_start", "loss_end")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long"))
