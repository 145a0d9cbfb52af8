"""Format conversations of typed parts as training text with a loss mask.

Each turn becomes one segment of text, so a conversation of any length is never
held in one place; segments in turn order make up the whole.  Control strings
inside a text are escaped, and ``read_turn`` gets role, text and mask back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"

# Tokens that one unit of an attachment takes: an image tile, a second of audio, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 640}

# Strings that would steer a model: this template's own and those of common others.
_CONTROL = r"/?s>|/?SYS>>|/?INST\]|(?:image|audio|document):[0-9]+>"
_TO_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_TO_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_SEGMENT = re.compile(r"<s>([^\n]*)\n(.*)</s>\n", re.DOTALL)

PARTS_TYPE = "array<struct<type:string,text:string,uri:string,units:bigint>>"


def escape(text: str) -> str:
    """Break every control string with a backslash, one more than it had."""
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _TO_UNESCAPE.sub(r"\1\2", text)


class PartVisitor:
    """Flattens the parts of one turn and notes what they attach.

    Texts that follow each other are joined before they are escaped, so that no
    control string can come together from their ends.
    """

    def __init__(self) -> None:
        self._done: list[str] = []
        self._texts: list[str] = []
        self.attachments: list[str | None] = []
        self.tokens = 0

    def visit(self, part: dict) -> None:
        kind = part["type"] or "text"
        if kind == "text":
            self._texts.append(part["text"] or "")
        elif kind in UNIT_TOKENS:
            self.attachment(kind, part)
        else:
            raise ValueError(f"unknown part type: {kind}")

    def attachment(self, kind: str, part: dict) -> None:
        self._done += [escape("".join(self._texts)), f"<{kind}:{len(self.attachments)}>"]
        self._texts.clear()
        self.attachments.append(part["uri"])
        units = 1 if part["units"] is None else part["units"]
        self.tokens += units * UNIT_TOKENS[kind]

    def body(self) -> str:
        return "".join([*self._done, escape("".join(self._texts))])


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    """One turn's segment, the span of it under the loss mask, and its attachments."""
    visitor = PartVisitor()
    for part in parts or ():
        visitor.visit(part)
    body = visitor.body()
    head = f"{OPEN}{quote(role or '', safe=' ')}\n"
    masked = role == "assistant"
    return {
        "segment": f"{head}{body}{CLOSE}\n",
        "loss_start": len(head) if masked else 0,
        "loss_end": len(head) + len(body) if masked else 0,
        "attachments": visitor.attachments,
        "attachment_tokens": visitor.tokens,
    }


def read_turn(segment: str) -> tuple[str, str]:
    """Role and text of a segment; placeholders of attachments stay in the text."""
    role, body = _SEGMENT.fullmatch(segment).groups()
    return unquote(role), unescape(body)


_FORMATTED = (
    ("segment", pa.string(), "string"),
    ("loss_start", pa.int64(), "bigint"),
    ("loss_end", pa.int64(), "bigint"),
    ("attachments", pa.list_(pa.string()), "array<string>"),
    ("attachment_tokens", pa.int64(), "bigint"),
)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = [format_turn(*x) for x in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist())]
        formatted = [pa.array([t[name] for t in turns], kind) for name, kind, _ in _FORMATTED]
        kept = ["conv_id", "turn", "role"]
        yield pa.record_batch(
            [*(batch.column(c) for c in kept), *formatted], names=[*kept, *(name for name, _, _ in _FORMATTED)]
        )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted segment for each row of ``turns``.

    ``turns`` has ``conv_id``, ``turn`` and ``role``, and ``parts`` (see
    ``PARTS_TYPE``) or plain ``text``.  A null text or role is empty.  The text of
    role ``assistant`` is under the loss mask, from ``loss_start`` to
    ``loss_end`` in characters.  ``attachments`` lists the references in the order
    of their placeholders, and ``attachment_tokens`` is what they add when a
    model expands them; an attachment of unknown extent counts as one unit.
    Other columns are left out.
    """
    if "parts" not in turns.columns:
        part = F.struct(
            F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("bigint").alias("units")
        )
        turns = turns.withColumn("parts", F.array(part))
    turns = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", F.col("parts").cast(PARTS_TYPE))
    added = ", ".join(f"{name} {kind}" for name, _, kind in _FORMATTED)
    return turns.mapInArrow(_format, f"conv_id bigint, turn bigint, role string, {added}")


class _Digest:
    """Running totals of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, start: int, end: int) -> None:
        role, text = read_turn(segment)
        learned = unescape(segment[start:end])
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())
        self.n_turns += 1
        self.loss_chars += len(learned)
        self.formatted_chars += len(segment)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count, digest = pa.int64(), pa.string()
    kinds = [count, count, digest, count, digest, count]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current = None
    for batch in batches:
        done = []
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "segment", "loss_start", "loss_end"))
        for conv_id, *segment in zip(*columns):
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Digest(conv_id)
            current.add(*segment)
        if done:
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(zip(*done), kinds)], names=names)
    if current:
        yield pa.record_batch([pa.array([x], kind) for x, kind in zip(current.row(), kinds)], names=names)


def conversation_digests(segments: DataFrame) -> DataFrame:
    """What each conversation's segments say when read back, as counts and digests.

    Rows of a conversation are taken by turn (null first), then role and text.
    They pass through the task one by one, so a very long conversation needs no
    more memory than a short one.  Rows without ``conv_id`` form one conversation.
    """
    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "segment")
    return ordered.select("conv_id", "segment", "loss_start", "loss_end").mapInArrow(
        _fold,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
