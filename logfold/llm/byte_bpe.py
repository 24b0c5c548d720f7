"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

Encoded stretches of text form a monoid: two neighbours are joined by
encoding anew a window around their border, which grows until each side ends
where a word must end whatever follows or, inside a long unbroken run, until
the tokens at its edges are ones that would also stand side by side on their
own.  Tokens outside the window are then the same in the joined text.  A text
is halved down to leaves, leaves are encoded on their own, and the halves are
joined on the way up; a text of any length thus takes little more than linear
time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.words import slices
from logfold.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# No piece crosses from a letter, digit or other visible character to one of these.
_BORDER = regex.compile(r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=\P{White_Space})(?=\p{White_Space})")
# Runs that stay in one piece, but for up to two characters at their ends.
_UNBROKEN = regex.compile(r"\p{L}++|\p{N}++|\p{White_Space}++|[^\p{White_Space}\p{L}\p{N}]++")

LEAF_CHARS = 16384
WINDOW_CHARS = 64


class ByteBpe:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: bytes, leaf: int = LEAF_CHARS, window: int = WINDOW_CHARS):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.base = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.n_bytes = np.zeros(max(table.values()) + 1, np.int64)
        self.n_bytes[list(table.values())] = [len(token) for token in table]
        self.leaf, self.window = leaf, window

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``, special tokens treated as ordinary text."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, low: int, high: int) -> np.ndarray:
        if high - low <= self.leaf:
            return self.base.encode_to_numpy(text[low:high], disallowed_special=())
        middle = (low + high) // 2
        return self._join(text, low, middle, high, self._encode(text, low, middle), self._encode(text, middle, high))

    def _join(self, text: str, low: int, middle: int, high: int,
              left: np.ndarray, right: np.ndarray) -> np.ndarray:
        inside = self._join_inside(text, low, middle, high, left, right)
        if inside is not None:
            return inside
        start, end = self._last_border(text, low, middle), self._next_border(text, middle, high)
        if start == end:
            return np.concatenate([left, right])
        kept_left = len(left) - self._tokens_in(left[::-1], text[start:middle])
        skipped_right = self._tokens_in(right, text[middle:end])
        between = self.base.encode_to_numpy(text[start:end], disallowed_special=())
        return np.concatenate([left[:kept_left], between, right[skipped_right:]])

    def _join_inside(self, text: str, low: int, middle: int, high: int,
                     left: np.ndarray, right: np.ndarray) -> np.ndarray | None:
        """Joins two halves of one long piece; None if the border is not that deep inside one.

        Neighbouring tokens of a piece are right if each two of them are what
        their bytes alone encode to, so only the pairs at the window's edges
        need a look.
        """
        size = self.window
        while low <= middle - size and middle + size <= high and _UNBROKEN.fullmatch(text, middle - size, middle + size):
            # tokens that lie in the window, less one on either side to compare with; up to two
            # characters at a run's ends may form a piece of their own ('ll, or the last white space)
            before = self._whole_tokens(left[::-1], text[middle - size + 2:middle]) - 1
            after = self._whole_tokens(right, text[middle:middle + size - 2]) - 1
            if before > 0 and after > 0:
                kept, rest = left[:len(left) - before], right[after:]
                between = self._piece(np.concatenate([left[len(left) - before:], right[:after]]))
                if self._stable(kept[-1], between[0]) and self._stable(between[-1], rest[0]):
                    return np.concatenate([kept, between, rest])
            size *= 2
        return None

    def _piece(self, ids: np.ndarray) -> np.ndarray:
        """Encodes the bytes of ``ids`` anew as one piece."""
        return np.array(self.base._encode_single_piece(self.base.decode_bytes(ids)), np.uint32)

    def _stable(self, a: int, b: int) -> bool:
        return self._piece([a, b]).tolist() == [a, b]

    def _whole_tokens(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` fit into the bytes of ``text``."""
        n_bytes = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.n_bytes[ids[:n_bytes]]), n_bytes, "right"))

    def _last_border(self, text: str, low: int, middle: int) -> int:
        size = self.window
        while middle - size > low:
            found = -1
            # one character of context on either side lets the border stand at the edge
            for match in _BORDER.finditer(text, middle - size, middle + 1):
                if match.start() <= middle:
                    found = match.start()
            if found >= 0:
                return found
            size *= 2
        return low

    def _next_border(self, text: str, middle: int, high: int) -> int:
        size = self.window
        while middle + size < high:
            match = _BORDER.search(text, middle, middle + size)
            if match:
                return match.start()
            size *= 2
        return high

    def _tokens_in(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` make up the bytes of ``text``."""
        n_bytes = len(text.encode())
        if not n_bytes:
            return 0
        return int(np.searchsorted(np.cumsum(self.n_bytes[ids[:n_bytes]]), n_bytes)) + 1

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a token sequence, joined up the same kind of tree."""
        if len(ids) <= self.leaf:
            return self.base.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file of a vocabulary; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values).astype(np.int32) if values else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def encode_documents(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Token ids of each whole text: doc_id and ``ids``, one row per input row.

    A null text counts as empty and has no ids; other columns are ignored.
    The rank file travels with the tasks, so executors need no copy of it.
    """
    ranks = ranks or read_ranks()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in slices(batches, "text"):
            ids = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(ids, pa.int32())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """Replaces ``ids`` by ``data``, the bytes they stand for; other columns stay.  Null ids are no ids."""
    ranks = ranks or read_ranks()
    rest = [c for c in encoded.columns if c not in ("ids", "data")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            ids = batch.column("ids")
            flat, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
            data = [codec.decode(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in rest] + [pa.array(data, pa.binary())],
                                             [*rest, "data"])

    columns = encoded.select(*rest, F.lit(b"").alias("data")).schema
    return encoded.select(*rest, F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(decode, columns)


def documents_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "ids")
    return decode_documents(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))
