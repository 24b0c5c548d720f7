"""Which tokens of two tokenizers stand for the same text, and how usual each pairing is.

Both token sequences of a text cover the same bytes.  Where a token of either
ends the text is cut, so each stretch between two cuts links one token of the
first tokenizer with one of the second.

An inverted index tells how many documents link a pair of tokens.  The
documents of a chunk are numbered, and each pair has a bitmap of those that
hold it, compressed to the bytes that are not zero, and further planes that
tell how often.  The bitmaps give each pair's document count; sent back to
their chunks with these counts as scores, they give each document its totals.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.byte_bpe import SPLIT_PATTERN
from logfold.llm.components import stored
from logfold.llm.words import slices
from logfold.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Text bytes and documents of a chunk.
CHUNK_BYTES, CHUNK_DOCS = 16 << 20, 1 << 16
_B_IDS = 1 << 16


def byte_encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE vocabulary file, whose merges are listed in the order of their ids."""
    model = json.loads(vocabulary)["model"]
    merged = ["".join(merge) if isinstance(merge, list) else merge.replace(" ", "") for merge in model["merges"]]
    if [model["vocab"][token] for token in merged] != list(range(256, 256 + len(merged))):
        raise ValueError("the merges are not in the order of the token ids")
    # visible Latin-1 characters stand for themselves, the other bytes for characters from U+0100 on
    visible = [b for b in range(256) if 33 <= b < 127 or b > 160 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in model["vocab"].items() if rank < 256 + len(merged)}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class _Side:
    """Bytes and spellings of a tokenizer's ids."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.size = np.array([len(token) for token in tokens], np.int64)
        self.listed, self.closed = (np.array([f"{i}{end}" for i in range(len(tokens))], object) for end in (",", ""))

    def join(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Aligner:
    """Encodes texts both ways and links the tokens that overlap."""

    def __init__(self, vocabulary: bytes, pieces: bytes):
        self.first = byte_encoder(vocabulary)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a = _Side([self.first.decode_single_token_bytes(i) for i in range(self.first.n_vocab)])
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b = _Side([bytes([int(name[3:-1], 16)]) if self.second.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)])

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by both tokenizers; none where they don't stand for the whole text."""
        texts = [text or "" for text in texts]
        first, second = [], []
        for text, pieces in zip(texts, self.second.encode(texts, num_threads=1), strict=True):
            whole = f" {text}"
            ids = self.first.encode_ordinary(whole) if text else []
            data = whole.encode()
            same = bool(text) and self.a.join(ids) == data and self.b.join(pieces) == data
            first.append(ids if same else [])
            second.append(pieces if same else [])
        return first, second


def _spelled(aligner: Aligner, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """The ids as text in the order ``a1,a2|b1;a3|b2,b3;``; ``last_a`` and ``last_b`` tell the last tokens of groups."""
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    upto_a, upto_b = np.flatnonzero(last_a) + 1, np.append(0, np.flatnonzero(last_b) + 1)
    out = np.empty(len(a) + len(b), object)
    out[np.arange(len(a)) + upto_b[group_a]] = np.where(last_a, aligner.a.closed[a] + "|", aligner.a.listed[a])
    out[np.arange(len(b)) + upto_a[group_b]] = np.where(last_b, aligner.b.closed[b] + ";", aligner.b.listed[b])
    return out


@lru_cache(maxsize=1)
def _aligner(vocabulary: bytes, pieces: bytes) -> Aligner:
    return Aligner(vocabulary, pieces)


def align(aligner: Aligner, texts: list[str | None]) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Counts and digests of each text, and its links: pair (first id times 2**16 plus second id) and text number."""
    first, second = aligner.encode(texts)
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (first, second))
    a, b = (np.fromiter((i for ids in side for i in ids), np.int64) for side in (first, second))
    end_a, end_b = np.cumsum(aligner.a.size[a]), np.cumsum(aligner.b.size[b])
    cuts = np.union1d(end_a, end_b)
    at_a, at_b = np.searchsorted(end_a, cuts), np.searchsorted(end_b, cuts)
    last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
    text = np.repeat(np.arange(len(texts)), n_a)
    groups = np.bincount(text[last_a], minlength=len(texts))
    spelled = _spelled(aligner, a, b, last_a, last_b)
    edges = np.concatenate([[0], np.cumsum(n_a + n_b)])
    digests = ["" if low == high else hashlib.sha256("".join(spelled[low:high])[:-1].encode()).hexdigest()
               for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
    links = text[at_a]
    return ({"n_a": n_a, "n_b": n_b, "n_groups": groups, "n_links": np.bincount(links, minlength=len(texts)),
             "groups_sha256": digests}, a[at_a] * _B_IDS + b[at_b], links)


def pair_bitmaps(pairs: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Compressed bitmaps of the documents that hold each pair, for links in any order.

    Returns pairs and planes, one each for a bitmap, and the bitmaps: offsets,
    places of the bytes that are not zero, and these bytes.  Plane 0 has all
    documents of the pair; plane k has bit k - 1 of the number of further links.
    """
    keys, times = np.unique(pairs << 16 | docs, return_counts=True)
    planes, wanted = [np.ones(len(keys), bool)], times - 1
    while wanted.any():
        planes.append(wanted & 1 > 0)
        wanted = wanted >> 1
    parts = []
    for plane, chosen in enumerate(planes):
        own = keys[chosen]
        # documents of one byte are merged into it
        starts = np.flatnonzero(np.append(True, own[1:] >> 3 != own[:-1] >> 3)[:len(own)])
        merged = np.bitwise_or.reduceat(np.left_shift(1, own & 7), starts).astype(np.uint8) if len(own) else np.zeros(0, np.uint8)
        place = own[starts] >> 3
        parts.append((place >> 13, np.full(len(place), plane), (place & 0x1FFF).astype(np.uint16), merged))
    pair, plane, place, data = (np.concatenate(column) for column in zip(*parts, strict=True))
    first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (plane[1:] != plane[:-1]))[:len(pair)])
    return pair[first], plane[first], [np.append(first, len(pair)), place, data]


def _binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Runs of ``values`` as binary values."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer((offsets * values.itemsize).astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_INDEX = pa.schema([("chunk", pa.int64()), ("doc", pa.int32()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS),
                    ("groups_sha256", pa.string()), ("pair", pa.int64()), ("plane", pa.int32()), ("n_docs", pa.int64()),
                    ("places", pa.binary()), ("bits", pa.binary())])
_INDEX_DDL = ("chunk long, doc int, doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS)
              + ", groups_sha256 string, pair long, plane int, n_docs long, places binary, bits binary")


def _rows(n: int, **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in _INDEX], schema=_INDEX)


def alignment_index(docs: DataFrame, vocabulary: bytes, pieces: bytes) -> DataFrame:
    """Rows of two kinds: one for each document (``doc`` is its number in its chunk), and the bitmaps of each chunk."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabulary, pieces)
        chunk, n_docs, n_bytes, links = TaskContext.get().partitionId() << 32, 0, 0, []

        def bitmaps() -> Iterator[pa.RecordBatch]:
            pair, plane, (offsets, place, data) = pair_bitmaps(*(np.concatenate(side) for side in zip(*links, strict=True)))
            set_bits = np.concatenate([[0], np.cumsum(np.bitwise_count(data), dtype=np.int64)])[offsets]
            yield _rows(len(pair), chunk=pa.array(np.full(len(pair), chunk)), pair=pa.array(pair), plane=pa.array(plane, pa.int32()),
                        n_docs=pa.array(np.diff(set_bits)), places=_binary(offsets, place), bits=_binary(offsets, data))

        for batch in slices(batches, "text"):
            for low in range(0, batch.num_rows, CHUNK_DOCS):
                part = batch.slice(low, CHUNK_DOCS)
                if links and (n_docs + part.num_rows > CHUNK_DOCS or n_bytes > CHUNK_BYTES):
                    yield from bitmaps()
                    chunk, n_docs, n_bytes, links = chunk + 1, 0, 0, []
                counts, pair, doc = align(aligner, part.column("text").to_pylist())
                yield _rows(part.num_rows, chunk=pa.array(np.full(part.num_rows, chunk)), doc_id=part.column("doc_id"),
                            doc=pa.array(np.arange(n_docs, n_docs + part.num_rows), pa.int32()),
                            **{name: pa.array(values) for name, values in counts.items()})
                links.append((pair, doc + n_docs))
                n_docs, n_bytes = n_docs + part.num_rows, n_bytes + part.column("text").nbytes
        if links:
            yield from bitmaps()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _INDEX_DDL)


def pair_scores(index: DataFrame) -> DataFrame:
    """Of each linked pair: the number of documents that hold it, and if no other pair of its first token has more."""
    counts = index.where("plane = 0").groupBy("pair").agg(F.sum("n_docs").alias("count"))
    first = F.shiftright("pair", 16)
    most = counts.groupBy(first.alias("first")).agg(F.max("count").alias("most"))
    return counts.join(most, first == F.col("first")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def document_scores(index: DataFrame, scores: DataFrame) -> DataFrame:
    """Sends the pairs' scores back along their bitmaps: chunk, doc, n_best and count_sum over the document's links."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, totals = None, np.zeros((2, CHUNK_DOCS), np.int64)

        def result() -> Iterator[pa.RecordBatch]:
            doc = np.flatnonzero(totals[0])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), now)), pa.array(doc, pa.int32()),
                                              pa.array(totals[1, doc]), pa.array(totals[0, doc])],
                                             ["chunk", "doc", "n_best", "count_sum"])

        for batch in batches:
            chunk = batch.column("chunk").to_numpy()
            edges = np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1])[:len(chunk)])
            for low, high in zip(edges, np.append(edges[1:], len(chunk)), strict=True):
                if chunk[low] != now:
                    if now is not None:
                        yield from result()
                    now, totals = int(chunk[low]), np.zeros_like(totals)
                part = batch.slice(low, high - low)
                data = np.frombuffer(b"".join(part.column("bits").to_pylist()), np.uint8)
                place = np.frombuffer(b"".join(part.column("places").to_pylist()), np.uint16).astype(np.int64)
                row = np.repeat(np.arange(high - low), pc.binary_length(part.column("bits")).to_numpy())
                at, bit = np.nonzero(np.unpackbits(data[:, None], axis=1, bitorder="little"))
                doc, row = place[at] * 8 + bit, row[at]
                times = np.left_shift(1, np.maximum(part.column("plane").to_numpy() - 1, 0))
                np.add.at(totals[0], doc, (times * part.column("count").to_numpy())[row])
                np.add.at(totals[1], doc, (times * part.column("best").to_numpy(zero_copy_only=False))[row])
        if now is not None:
            yield from result()

    rows = index.where(F.col("pair").isNotNull()).select("chunk", "pair", "plane", "places", "bits").join(scores, "pair")
    rows = rows.repartition("chunk").sortWithinPartitions("chunk")
    return rows.select("chunk", "plane", "places", "bits", "count", "best").mapInArrow(
        add, "chunk long, doc int, n_best long, count_sum long")


def read_models(folder: str | None = None) -> tuple[bytes, bytes]:
    """The two tokenizers' files; the folder defaults to TOKENIZER_DIR."""
    out = []
    for name in (BYTE_FILE, PIECE_FILE):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            out.append(file.read())
    return out[0], out[1]


def align_documents(docs: DataFrame, models: tuple[bytes, bytes] | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each whole text, one row per input row.

    Returns doc_id, n_a and n_b (tokens), n_groups (stretches that end where
    tokens of both end), n_links (pairs of overlapping tokens), n_best (links
    that the most documents hold among those of their first token), count_sum
    (of the documents that hold each link) and groups_sha256, the digest of
    the ids as ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those that a
    tokenizer does not keep byte for byte, have no tokens: zeros and an empty
    digest.  Each row counts as a document; other columns are ignored.
    """
    index = stored(alignment_index(docs, *(models or read_models())), "alignment")
    found = document_scores(index, pair_scores(index))
    return index.where(F.col("doc").isNotNull()).select("chunk", "doc", "doc_id", *_COUNTS, "groups_sha256").join(
        found, ["chunk", "doc"], "left").select(
        "doc_id", *_COUNTS, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def documents_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return align_documents(read_table(spark, tables_dir, "documents"))
