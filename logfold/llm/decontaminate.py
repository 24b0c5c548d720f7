"""Benchmark decontamination by spaced-seed hashing.

Words of a benchmark item that occur in a training text, some of them
replaced, still agree at most positions.  Fixed masks pick six of up to ten
neighbouring words (five for short items) and ignore the rest, so that one of
them fits wherever the replaced words stand; texts whose picked words hash alike
are compared word by word around the hit, and the longest stretch that
agrees but for a few substitutions is reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.words import hash_words, mix, slices
from logfold.sources.tables import read_table

# 1: the word at this place counts; 0: any word may stand there.
# Every stretch of 13 words or more of which 80% agree holds the agreeing words of one of these,
MASKS = ("111111", "1101111", "11101011", "110110011", "1011001101", "101001111")
# and every such stretch of six words or more those of one of all.
SHORT_ITEM_MASKS = ("11111", "101111", "110111", "111011", "111101")
OVERLAPS = "doc_id {doc}, item_id {item}, doc_word long, item_word long, n_words long, n_same long"


@dataclass(frozen=True)
class OverlapRule:
    """When a stretch counts as leaked.

    It has at least ``min_words`` words, or as many as the item if it is
    shorter, of which the share ``min_same`` agrees.  Items of fewer than six
    words never count, as ordinary prose holds them.
    """

    min_words: int = 13
    min_same: float = 0.8
    # words of the benchmark that go to all tasks at once; more are taken in several passes
    block_words: int = 500_000


def _seeds(hashes: np.ndarray, first: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the masked words at each place where the mask fits into a text, and the place."""
    count = len(hashes) - len(mask) + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    seed = np.zeros(count, np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            seed = seed * np.uint64(0x9E3779B97F4A7C55) + hashes[k:k + count]
    last = np.repeat(first[1:], np.diff(first))[:count]
    at = np.flatnonzero(np.arange(count) + len(mask) <= last)
    return mix(seed[at] + np.uint64(len(mask))), at


class BenchmarkIndex:
    """Seeds of a block of benchmark items, looked up for whole batches of texts."""

    def __init__(self, items: pa.Table, rule: OverlapRule):
        self.rule = rule
        self.ids = items.column("item_id").combine_chunks()
        self.words = hash_words(items.column("text").combine_chunks(), punctuation=False)
        self.item_of_word = self.words.text_of_word()
        self.tables = []
        n_words = np.diff(self.words.first)
        short = ((n_words >= 6) & (n_words < 13))[self.item_of_word]
        for mask in MASKS + SHORT_ITEM_MASKS:
            seed, at = _seeds(self.words.hash, self.words.first, mask)
            if mask in SHORT_ITEM_MASKS:
                seed, at = seed[short[at]], at[short[at]]
                if not len(at):
                    continue
            order = np.argsort(seed, kind="stable")
            present = np.zeros(1 << 20, bool)
            present[seed >> np.uint64(44)] = True
            self.tables.append((mask, seed[order], at[order], present))

    def overlaps(self, texts: pa.Array) -> np.ndarray:
        """Rows (text, item, word in text, word in item, words, same words) of leaked stretches."""
        words = hash_words(texts, punctuation=False)
        text_of_word = words.text_of_word()
        hits = []
        for mask, seeds, places, present in self.tables:
            seed, at = _seeds(words.hash, words.first, mask)
            maybe = np.flatnonzero(present[seed >> np.uint64(44)])
            low = np.searchsorted(seeds, seed[maybe], "left")
            count = np.searchsorted(seeds, seed[maybe], "right") - low
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            there = places[np.repeat(low, count) + nth]
            here = np.repeat(at[maybe], count)
            hits.append(np.stack([text_of_word[here], self.item_of_word[there], here - there], axis=1))
        found = [self._stretch(words, *hit) for hit in np.unique(np.concatenate(hits), axis=0)]
        kept = sorted({row for row in found if row})
        return np.array(kept, np.int64).reshape(-1, 6)

    def _stretch(self, words, text: int, item: int, shift: int) -> tuple | None:
        """The longest stretch of a text and an item laid over each other of which enough agrees."""
        low = max(self.words.first[item], words.first[text] - shift)
        high = min(self.words.first[item + 1], words.first[text + 1] - shift)
        same = self.words.hash[low:high] == words.hash[low + shift:high + shift]
        # enough agrees between two places if the score is not lower at the second
        score = np.concatenate([[0.0], np.cumsum(same - self.rule.min_same)])
        starts = np.searchsorted(-np.minimum.accumulate(score), -score - 1e-9)
        end = int((np.arange(len(score)) - starts).argmax())
        start = int(starts[end])
        n_item = self.words.first[item + 1] - self.words.first[item]
        if end - start < min(self.rule.min_words, n_item):
            return None
        return (int(text), int(item), int(low + start + shift - words.first[text]),
                int(low + start - self.words.first[item]), end - start, int(same[start:end].sum()))


def benchmark_blocks(benchmark: DataFrame, rule: OverlapRule) -> Iterator[pa.Table]:
    """The benchmark in parts of bounded size, each small enough to go to every task."""
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    n_words = items.select(F.sum(F.size(F.split("text", r"\s+"))).alias("n")).first()["n"] or 0
    blocks = -(-n_words // rule.block_words)
    for block in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()


def find_overlaps(docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None) -> DataFrame:
    """Stretches that whole texts share with benchmark items, one row each.

    Places and lengths are in words, punctuation aside.  Null and empty texts
    and items share nothing; repeated rows and items are each reported.
    """
    rule = rule or OverlapRule()
    kinds = OVERLAPS.format(doc=docs.schema["doc_id"].dataType.simpleString(),
                            item=benchmark.schema["item_id"].dataType.simpleString())

    def search(items: pa.Table):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(items, rule)
            for batch in slices(batches, "text"):
                rows = index.overlaps(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows[:, 0])), index.ids.take(pa.array(rows[:, 1]))]
                    + [pa.array(rows[:, c]) for c in range(2, 6)],
                    ["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_same"])
        return find

    found = docs.sparkSession.createDataFrame([], kinds)
    for items in benchmark_blocks(benchmark, rule):
        found = found.union(docs.select("doc_id", "text").mapInArrow(search(items), kinds))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None) -> DataFrame:
    """The documents that share no leaked stretch with the benchmark, all columns kept."""
    rule = rule or OverlapRule()

    def clean(items: pa.Table):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(items, rule)
            for batch in slices(batches, "text"):
                stays = np.ones(batch.num_rows, bool)
                stays[index.overlaps(batch.column("text"))[:, 0]] = False
                yield batch.filter(pa.array(stays))
        return keep

    for items in benchmark_blocks(benchmark, rule):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs


def documents_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch that a document shares with a benchmark item."""
    return find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
