"""Chat formatting of conversations with typed content parts.

A turn's content is a list of parts.  A visitor flattens them in order: text
is escaped, an image, a clip of audio or a document becomes a numbered
placeholder.  The attachment behind each placeholder and the tokens that it
expands to are recorded beside the text.

Control strings start with ``<|``.  Inside a text a backslash is doubled and
``<|`` written as ``<\\|``, so only the template's own marks read as marks and
every text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One content part: text has ``text``; others have ``ref`` and their size.
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT = "struct<number:int,type:string,ref:string,tokens:long>"
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.S)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document):\d+\|>")


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text)


@dataclass
class PartVisitor:
    """Flattens the parts of one turn; ``visit`` calls the method named for the part's type."""

    patch: int = 28
    audio_rate: float = 25.0
    page_tokens: int = 1024
    text: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        text = escape(part["text"] or "")
        if text.startswith("|") and self.text and self.text[-1].endswith("<"):
            text = "\\" + text  # the end of the last part and the start of this one would read as a mark
        if text:
            self.text.append(text)

    def visit_image(self, part: dict) -> None:
        self._attach(part, ceil((part["width"] or 0) / self.patch) * ceil((part["height"] or 0) / self.patch))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, ceil((part["seconds"] or 0) * self.audio_rate))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.page_tokens)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"no placeholder for a part of type {part['type']!r}")

    def _attach(self, part: dict, tokens: int) -> None:
        number = len(self.attachments) + 1
        self.text.append(f"<|{part['type']}:{number}|>")
        self.attachments.append({"number": number, "type": part["type"], "ref": part["ref"], "tokens": tokens})


def text_parts(text_col: str = "text") -> Column:
    """The content of a turn that is one text, a NULL one as empty."""
    part = F.struct(F.lit("text").alias("type"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rest = ("ref string", "width int", "height int", "seconds double", "pages int")
    for name, kind in map(str.split, rest):
        part = part.withField(name, F.lit(None).cast(kind))
    return F.array(part).cast(f"array<{PART}>")


def format_turns(turns: DataFrame) -> DataFrame:
    """Format each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns ``conv_id``, ``turn``, ``formatted`` and ``attachments``, one row
    for each input row.  A conversation's text is its turns' in order.  A NULL
    role counts as empty, NULL parts as none.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, attached = [], []
            for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist(), strict=True):
                visitor = PartVisitor()
                for part in parts or []:
                    visitor.visit(part)
                name = escape(role or "").replace("\n", "\\n")
                formatted.append(f"<|im_start|>{name}\n{''.join(visitor.text)}<|im_end|>\n")
                attached.append(visitor.attachments)
            kind = pa.list_(pa.struct([("number", pa.int32()), ("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(formatted, pa.string()), pa.array(attached, kind)],
                names=["conv_id", "turn", "formatted", "attachments"])

    kinds = dict(turns.dtypes)
    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(
        render, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, attachments array<{ATTACHMENT}>")


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders are no text."""
    role, content = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(_PLACEHOLDER.sub("", content))


class _Digest:
    """Running digests of one conversation."""

    def __init__(self, conv_id: object):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str) -> None:
        role, text = parse_turn(formatted)
        self.turns += 1
        self.chars += len(formatted)
        self.all.update(f"{role}\n{text}\n".encode())
        if role == "assistant":  # the loss mask covers what the assistant says, not the marks
            self.loss_chars += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted turns again and digest each conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, a line end after either), ``loss_chars`` and ``loss_sha256`` (the
    text under the loss mask) and ``formatted_chars``.  Turns go by number,
    equal numbers by their text.  Rows without ``conv_id`` are one
    conversation.  Conversations stream through in order, so one of any
    length needs no more memory than a batch.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done, kind = [], batch.column("conv_id").type
            for conv_id, text in zip(batch.column("conv_id").to_pylist(), batch.column("formatted").to_pylist(), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(text)
            if done:
                yield _batch(done, kind)
        if current:
            yield _batch([current.row()], kind)

    def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    ordered = formatted.select("conv_id", "turn", "formatted").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(digest, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts (``conv_id``, ``turn``, ``role``, ``text``) and read them back."""
    return read_back(format_turns(turns.select("conv_id", "turn", "role", text_parts().alias("parts"))))
