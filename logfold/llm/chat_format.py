"""Chat formatting with typed content parts.

A message is a list of parts: text, image, audio or document.  A visitor
walks the parts of a conversation in order and writes one training text, in
which attachments stand as placeholders; it records where each attachment
is, how many tokens it expands to, and which characters carry loss (the
texts of the assistant).  Control strings inside texts are escaped, so the
turns can be read back from the output.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = ("struct<kind:string,text:string,uri:string,width:int,height:int,"
        "seconds:double,pages:int>")
FORMATTED = ("conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>, "
             "attachments array<struct<kind:string,uri:string,position:long,tokens:long>>, "
             "n_turns long")
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
           "loss_sha256 string, formatted_chars long")

TURN, END = "<|turn|>", "<|end|>"
# Strings that chat templates use as controls: <|name|>, [INST], [/INST], <s>, </s>.
# A text's own ones get a backslash after their first character, and those
# that already have backslashes there get one more.
_TAIL = r"(?=\|[a-z]+\|>|/?INST\]|/?s>)"
_ESCAPE = re.compile(r"([<\[]\\*)" + _TAIL)
_UNESCAPE = re.compile(r"([<\[]\\*)\\" + _TAIL)
_TURNS = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


@dataclass(frozen=True)
class TokenCosts:
    """Tokens that one placeholder expands to in the model's input."""

    image_patch: int = 28
    audio_per_second: float = 25.0
    document_page: int = 1024

    def image(self, part: dict) -> int:
        across, down = (-(-max(part[side] or 0, 1) // self.image_patch) for side in ("width", "height"))
        return across * down

    def audio(self, part: dict) -> int:
        return max(1, round((part["seconds"] or 0) * self.audio_per_second))

    def document(self, part: dict) -> int:
        return self.document_page * max(1, part["pages"] or 0)


@dataclass
class ConversationWriter:
    """Visits the turns and parts of one conversation and writes its training text."""

    costs: TokenCosts = field(default_factory=TokenCosts)
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def turn(self, role: str, parts: Iterable[dict]) -> None:
        # a role is one line; its line breaks are written as escapes
        role = role.replace("\\", "\\\\").replace("\n", "\\n")
        self.write(f"{TURN}{escape(role)}\n")
        # adjoining texts are escaped as one, so no control string forms where they meet
        run = ""
        for part in parts:
            if part["kind"] == "text":
                run += part["text"] or ""
            else:
                self.text(run, role)
                run = ""
                self.attachment(part)
        self.text(run, role)
        self.write(END)

    def text(self, text: str, role: str) -> None:
        start = self.length
        self.write(escape(text))
        if role == "assistant" and text:
            self.loss.append({"start": start, "end": self.length})

    def attachment(self, part: dict) -> None:
        kind = part["kind"]
        if kind not in ("image", "audio", "document"):
            raise ValueError(f"unknown content part {kind!r}")
        self.attachments.append({"kind": kind, "uri": part["uri"], "position": self.length,
                                 "tokens": getattr(self.costs, kind)(part)})
        self.write(f"<|{kind}|>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and content of each turn; placeholders stay as written."""
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text))
            for role, text in _TURNS.findall(formatted)]


def format_chats(messages: DataFrame, costs: TokenCosts | None = None) -> DataFrame:
    """One training text per conversation of messages (conv_id, turn, role, parts).

    Turns are ordered by ``turn``, ties by role and parts, nulls first, and
    repeated rows are repeated turns.  A null role or text is empty, null
    parts are none, and rows without a ``conv_id`` form one conversation.
    Returns the columns of ``FORMATTED``; other columns are ignored.
    """
    costs = costs or TokenCosts()
    turns = messages.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "parts"))).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                out = ConversationWriter(costs)
                for turn in row["turns"]:
                    out.turn(turn["role"] or "", turn["parts"] or [])
                rows.append((row["conv_id"], "".join(out.pieces), out.loss, out.attachments, len(row["turns"])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _ARROW, strict=True)]
                if rows else [pa.array([], kind) for kind in _ARROW], _NAMES)

    return turns.mapInArrow(write, FORMATTED)


_NAMES = ["conv_id", "formatted", "loss_spans", "attachments", "n_turns"]
_ARROW = [pa.int64(), pa.string(),
          pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
          pa.list_(pa.struct([("kind", pa.string()), ("uri", pa.string()),
                              ("position", pa.int64()), ("tokens", pa.int64())])), pa.int64()]


def text_messages(conversations: DataFrame) -> DataFrame:
    """Plain turns (conv_id, turn, role, text) as messages of one text part each."""
    part = F.struct(F.lit("text").alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
                    *[F.lit(None).alias(c) for c in ("uri", "width", "height", "seconds", "pages")])
    return conversations.select("conv_id", "turn", "role", F.array(part.cast(PART)).alias("parts"))


def digest_of_chats(formatted: DataFrame) -> DataFrame:
    """Digests of what reads back from formatted conversations.

    ``turns_sha256`` covers role, line feed, text, line feed of every turn;
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_turns(text)
                said = "".join(unescape(text[s["start"]:s["end"]]) for s in row["loss_spans"])
                whole = "".join(f"{role}\n{content}\n" for role, content in turns)
                rows.append({"conv_id": row["conv_id"], "n_turns": len(turns),
                             "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(),
                             "loss_chars": len(said),
                             "loss_sha256": hashlib.sha256(said.encode()).hexdigest(),
                             "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, _DIGEST_ARROW)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(digest, DIGESTS)


_DIGEST_ARROW = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                           ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
                           ("formatted_chars", pa.int64())])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats plain conversations and returns the digests of what reads back."""
    return digest_of_chats(format_chats(text_messages(conversations)))
