"""Substring deduplication by MinHash banding of paragraphs.

Copied passages start and end anywhere, so paragraphs are cut by content: a
paragraph begins at each word run whose hash is the smallest among its
neighbours, and so at the same words in every copy.  Any passage of fifty
words holds a whole paragraph.

Each distinct paragraph has several bands of minwise values of its shingle
set.  Paragraphs that collide in a band are joined and linked if the exact
Jaccard similarity of their sets is high enough.  Few bucket-mates are
compared exhaustively; those of crowded buckets are found by what their sets
share, so no bucket is too large.  Clusters are connected components, and all
but the first paragraph of a cluster are marked for removal.  A marked span
reaches on, word by word, as far as the text agrees with another copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.llm.components import connected_components, discard, stored
from logfold.llm.near_dedup import whole_groups
from logfold.llm.words import hash_words, mix, shingle_hashes, slices
from logfold.sources.tables import read_table


@dataclass(frozen=True)
class Paragraphs:
    """How texts are cut and compared.

    Runs of ``window + words - 1`` or more equal words always share a
    paragraph.  With six bands of two values, 99.8 percent of the pairs at a
    similarity of 0.8 collide.  Buckets of up to ``bucket`` paragraphs are
    compared exhaustively.
    """

    words: int = 20
    window: int = 31
    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 6
    bucket: int = 64

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1


def _cut(column: pa.Array, how: Paragraphs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and first word of each paragraph, and its shingle hashes."""
    shingles, offsets = shingle_hashes(hash_words(column), how.shingle_words)
    text = np.repeat(np.arange(len(column)), np.diff(offsets))
    at = np.zeros(0, np.int64)
    if len(shingles) >= how.window:
        # the smallest hash of each window, found by doubling
        least, size = shingles, 1
        while size < how.window:
            step = min(size, how.window - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        smallest = np.zeros(len(shingles), bool)
        for k in range(how.window):
            smallest[k:k + len(least)] |= shingles[k:k + len(least)] == least
        at = np.flatnonzero(smallest)
    # texts shorter than a window are cut at their start
    short = np.flatnonzero(np.diff(offsets) < how.window)
    at = np.union1d(at, offsets[:-1][short[np.diff(offsets)[short] > 0]])
    at = at[at + how.shingles <= offsets[text[at] + 1]]
    own = shingles[at[:, None] + np.arange(how.shingles)] if len(at) else np.zeros((0, how.shingles), np.uint64)
    return text[at], at - offsets[text[at]], own


def _binary(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(matrix.dtype.itemsize * matrix.shape[1]), len(matrix),
        [None, pa.py_buffer(np.ascontiguousarray(matrix).tobytes())]).cast(pa.binary())


def paragraphs(docs: DataFrame, how: Paragraphs) -> DataFrame:
    """Paragraphs of each text: doc_id, word, content (hash of the shingle set) and the set (sorted 32-bit hashes)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, word, own = _cut(batch.column("text"), how)
            ordered = np.sort(own, axis=1)
            # a repeated shingle counts once
            terms = mix(ordered)
            terms[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(word.astype(np.int32)),
                 pa.array(mix(terms.sum(axis=1, dtype=np.uint64)).view(np.int64)),
                 _binary((ordered >> np.uint64(32)).astype(np.uint32))],
                ["doc_id", "word", "content", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, word int, content long, shingles binary")


def _sets(column: pa.Array, how: Paragraphs) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, how.shingles)


def band_keys(contents: DataFrame, how: Paragraphs) -> DataFrame:
    """One row (key, content) for each band of each distinct paragraph; similar ones share keys."""
    factors = np.random.default_rng(22).integers(0, 1 << 63, (how.bands, 2), np.uint64) * np.uint64(2) + np.uint64(1)

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # one row for each shingle of the sets, which numpy compares faster than short columns
            sets = mix(np.ascontiguousarray(_sets(batch.column("shingles"), how).T).astype(np.uint64))
            for k, pair in enumerate(factors):
                first, second = (mix(sets * factor).min(axis=0, initial=np.iinfo(np.uint64).max) for factor in pair)
                keys = mix(first * np.uint64(31) + second + np.uint64(k))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("content")], ["key", "content"])

    return contents.select("content", "shingles").mapInArrow(band, "key long NOT NULL, content long NOT NULL")


def _similar(a: np.ndarray, b: np.ndarray, how: Paragraphs) -> np.ndarray:
    """Which rows of two matrices of sorted shingles have a high enough Jaccard similarity."""
    new_a, new_b = (np.column_stack([np.ones(len(x), bool), x[:, 1:] != x[:, :-1]]) for x in (a, b))
    common = ((a[:, :, None] == b[:, None, :]).any(axis=2) & new_a).sum(axis=1)
    return common >= how.min_similarity * (new_a.sum(axis=1) + new_b.sum(axis=1) - common) - 1e-9


def bucket_links(members: DataFrame, how: Paragraphs) -> DataFrame:
    """Links (a, b) that connect the similar paragraphs of each bucket (key, content, shingles)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, starts in whole_groups(batches, "key"):
            sets, content = _sets(batch.column("shingles"), how), batch.column("content").to_numpy()
            root = np.arange(len(sets))
            bucket = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            links = []
            # each paragraph meets the one ``step`` places before it, in all buckets at once
            for step in range(1, how.bucket):
                later = np.arange(step, len(sets))
                later = later[bucket[later] == bucket[later - step]]
                if not len(later):
                    break
                for at in np.array_split(later, len(later) // 4096 + 1):
                    for i in at[_similar(sets[at - step], sets[at], how)].tolist():
                        x, y = i - step, i
                        while root[x] != x:
                            x = root[x]
                        while root[y] != y:
                            y = root[y]
                        if x != y:
                            root[max(x, y)] = min(x, y)
                            links.append((i - step, i))
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(content[pairs[:, 0]]), pa.array(content[pairs[:, 1]])], ["a", "b"])

    rows = members.select("key", "content", "shingles").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(compare, "a long, b long")


def crowd_links(contents: DataFrame, how: Paragraphs) -> DataFrame:
    """Links that connect the similar ones of any number of paragraphs (content, shingles).

    Sets of so few shingles are similar if they are equal but for one shingle
    on either side.  So each is listed by its hash without one of its
    shingles, and with all of them; of those in one list, the one that lacks
    least is linked with every other.
    """
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch.column("shingles"), how)
            terms = mix(sets.astype(np.uint64))
            terms[:, 1:][sets[:, 1:] == sets[:, :-1]] = 0
            total, size = terms.sum(axis=1, dtype=np.uint64), (terms != 0).sum(axis=1)
            for k in range(-1, how.shingles):
                part = total if k < 0 else total - terms[:, k]
                there = np.flatnonzero(terms[:, k]) if k >= 0 else np.arange(len(sets))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(part[there]).view(np.int64)), batch.column("content").take(pa.array(there)),
                     pa.array(np.full(len(there), int(k >= 0))), pa.array(size[there] - (k >= 0))],
                    ["part", "content", "missing", "size"])

    parts = contents.select("content", "shingles").mapInArrow(lists, "part long, content long, missing long, size long")
    shared = parts.groupBy("part").agg(F.min(F.struct("missing", "content")).alias("root"), F.count("*").alias("times"))
    union = F.col("size") + F.col("missing") + F.col("root.missing")
    return parts.join(shared.where("times > 1").select("part", "root"), "part").where(
        (F.col("size") >= how.min_similarity * union - 1e-9) & (F.col("content") != F.col("root.content"))
    ).select(F.col("root.content").alias("a"), F.col("content").alias("b"))


def bucket_members(contents: DataFrame, how: Paragraphs) -> DataFrame:
    """Which of the distinct paragraphs (content, shingles) collide: a row (key, size, content, shingles) for each bucket of each."""
    # dealt by key once, for the sizes of the buckets and for their members
    keys = band_keys(contents, how).repartition("key")
    buckets = keys.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor("content").alias("held")).where("size > 1")
    # similar paragraphs collide in several bands; a bucket that holds the same ones is compared once
    buckets = buckets.groupBy("size", "held").agg(F.min("key").alias("key")).select("key", "size")
    members = stored(keys.join(buckets, "key"), "bucket-members")
    # most paragraphs meet no other; the rest of the work is on those that do
    sets = stored(members.join(contents.select("content", "shingles"), "content"), "member-sets")
    discard(members)
    return sets


def similar_contents(members: DataFrame, how: Paragraphs) -> DataFrame:
    """Links (a, b) that connect the paragraphs of enough similarity among those that ``bucket_members`` found."""
    few = members.where(F.col("size") <= how.bucket)
    crowd = members.where(F.col("size") > how.bucket).select("content", "shingles").distinct()
    return bucket_links(few, how).union(crowd_links(crowd, how))


def repeated_paragraphs(docs: DataFrame, how: Paragraphs | None = None) -> DataFrame:
    """Places of paragraphs found in more than one document: doc_id, word, cluster, removed.

    ``removed`` is false for the first place of a cluster, by doc_id and
    word.  Texts shorter than a paragraph, null and empty ones have no
    paragraphs; rows without a doc_id take no part, and repeated rows count
    as one document.
    """
    how = how or Paragraphs()
    docs = docs.where(F.col("doc_id").isNotNull())
    distinct = stored(paragraphs(docs, how).groupBy("content").agg(
        F.min(F.struct("doc_id", "word")).alias("first"), F.max("doc_id").alias("high"),
        F.any_value("shingles").alias("shingles")), "paragraph-sets")
    members = bucket_members(distinct, how)
    contents = stored(distinct.select("content", "first", "high"), "contents")
    # the sets of all paragraphs take the most room, and only those that collide are compared
    discard(distinct)
    links = stored(similar_contents(members, how), "similar-contents")
    discard(members)
    clusters = connected_components(links)
    # the smallest paragraph of a cluster is not among its nodes
    linked = clusters.toDF("content", "cluster").union(clusters.select("component", "component").distinct())
    # one that resembles no other is repeated only if several documents hold it; few are left to be grouped
    candidates = stored(contents.join(linked, "content", "left").where("cluster IS NOT NULL OR first.doc_id < high").select(
        "content", F.coalesce("cluster", "content").alias("cluster"), "high", "first"), "candidates")
    discard(contents)
    repeated = candidates.groupBy("cluster").agg(F.max("high").alias("high"), F.min("first").alias("first")).where("first.doc_id < high")
    known = stored(candidates.select("content", "cluster").join(repeated.select("cluster", "first"), "cluster"), "repeated")
    discard(candidates)
    # cutting the texts again is cheaper than keeping every place
    places = stored(paragraphs(docs, how).select("content", "doc_id", "word").join(known, "content").select(
        "doc_id", F.col("word").cast("long").alias("word"), "cluster",
        (F.struct("doc_id", "word") != F.col("first")).alias("removed")).distinct(), "places")
    discard(known)
    return places


def with_open_sides(rows: DataFrame, how: Paragraphs) -> DataFrame:
    """Adds ``before`` and ``after``: if the words on that side of a place must be looked at.

    They need not where another repeated paragraph of the same verdict reaches
    over the side at every place of the cluster.
    """
    near = Window.partitionBy("doc_id", "removed").orderBy("word")
    rows = rows.select("*", F.coalesce(F.col("word") - F.lag("word").over(near) > how.words, F.lit(True)).alias("_before"),
                       F.coalesce(F.lead("word").over(near) - F.col("word") > how.words, F.lit(True)).alias("_after"))
    sides = rows.groupBy("cluster").agg(F.bool_or("_before").alias("before"), F.bool_or("_after").alias("after"))
    return rows.drop("_before", "_after").join(sides, "cluster")


def surroundings(docs: DataFrame, rows: DataFrame, how: Paragraphs) -> DataFrame:
    """Words on the open sides of each repeated paragraph: doc_id, word, cluster, removed, side, words (hashes).

    Side 0 has the words before it, nearest first, and side 1 those after it.
    A common passage has a paragraph less than a window from either end, so no more are needed.
    """
    wanted = rows.where("before OR after").groupBy("doc_id").agg(F.collect_list(
        F.struct("word", "cluster", "removed", "before", "after")).alias("places"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hash_words(batch.column("text"))
            hashes = (words.hash >> np.uint64(32)).astype(np.uint32).view(np.int32)
            places = batch.column("places")
            text = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy())
            places = places.flatten()
            low, high = words.first[text], words.first[text + 1]
            start = low + places.field("word").to_numpy()
            end = start + how.words
            before = [hashes[a:b][::-1] for a, b in zip(np.maximum(low, start - how.window), start, strict=True)]
            after = [hashes[a:b] for a, b in zip(end, np.minimum(high, end + how.window), strict=True)]
            for side, near in enumerate((before, after)):
                open_side = pa.array(np.flatnonzero(places.field(3 + side).to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)).take(open_side),
                     *(places.field(k).take(open_side) for k in range(3)),
                     pa.array(np.full(len(open_side), side, np.int32)),
                     pa.array(near, pa.list_(pa.int32())).take(open_side)],
                    ["doc_id", "word", "cluster", "removed", "side", "words"])

    return texts.select("doc_id", "text", "places").mapInArrow(
        read, "doc_id long, word long, cluster long, removed boolean, side int, words array<int>")


def agreements(kinds: DataFrame) -> DataFrame:
    """How many first words surroundings share with others of their cluster and side: kind, earlier, any.

    ``kinds`` has distinct surroundings (kind, cluster, side, words).
    ``earlier`` counts the words shared with one of a smaller kind, ``any``
    those shared with any other; both are null or missing if there is none.
    """
    first = kinds.groupBy("cluster", "side").agg(
        F.min(F.struct("kind", "words")).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    differs = F.array_position(F.zip_with("words", "first.words", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    met = stored(kinds.select("kind", "cluster", "side", "words").join(first, ["cluster", "side"]).where(
        "kind <> first.kind").select("kind", F.col("first.kind").alias("least"), "words", differs.cast("int").alias("next"),
                                     F.xxhash64("cluster", "side", F.slice("words", 1, differs.cast("int"))).alias("branch")),
                 "met-surroundings")
    begins = open_beginnings(met)
    shared = begins.groupBy("begin").agg(F.min("kind").alias("least"), F.max("kind").alias("most")).where("least < most")
    further = begins.join(shared.select("begin", "least"), "begin").select(
        "kind", F.when(F.col("least") < F.col("kind"), F.col("n")).alias("earlier"), F.col("n").alias("any"))
    with_first = met.select("kind", (F.col("next") - 1).alias("earlier"), (F.col("next") - 1).alias("any"))
    of_first = met.groupBy("least").agg(F.max("next").alias("next")).select(
        F.col("least").alias("kind"), F.lit(None).cast("int").alias("earlier"), (F.col("next") - 1).alias("any"))
    found = stored(further.union(with_first).union(of_first).groupBy("kind").agg(
        F.max("earlier").alias("earlier"), F.max("any").alias("any")), "agreements")
    discard(met)
    return found


def open_beginnings(met: DataFrame) -> DataFrame:
    """Beginnings that surroundings may share with others than the first of their cluster: kind, n (words), begin (hash).

    ``next`` is the first word in which they differ from that one.  Others
    can only agree with them further if they leave it at the same word and
    for the same one, which gives them an equal ``branch``.
    """
    left = met.where(F.col("next") <= F.size("words"))
    several = left.groupBy("branch").count().where("count > 1")
    lengths = left.join(several, "branch", "left_semi").select(
        "kind", "branch", "next", "words", F.explode(F.sequence("next", F.size("words"))).alias("n"))
    rest = F.slice("words", F.col("next") + 1, F.col("n") - F.col("next"))
    return lengths.select("kind", "n", F.xxhash64("branch", "n", rest).alias("begin"))


def common_runs(near: DataFrame, how: Paragraphs) -> DataFrame:
    """Spans of paragraphs with the words around them that other copies share: doc_id, cluster, removed, start, end.

    Removed paragraphs reach as far as the text agrees with an earlier copy,
    kept ones as far as it agrees with any.
    """
    place, key = F.struct("doc_id", "word"), F.xxhash64("cluster", "side", "words").alias("key")
    # copies with the same surroundings agree all the way; only different surroundings are compared
    kinds = near.groupBy("cluster", "side", "words").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # sorted first, so that an earlier place has a smaller number
    kinds = stored(kinds.orderBy("first").withColumn("kind", F.monotonically_increasing_id()), "surroundings")
    reach = kinds.select(key, "kind", "first", "last").join(agreements(kinds), "kind", "left")
    more = (F.when(F.col("removed") & (place != F.col("first")), F.col("words"))
            .when(F.col("removed"), F.coalesce("earlier", F.lit(0)))
            .when(F.col("first") != F.col("last"), F.col("words")).otherwise(F.coalesce("any", F.lit(0))))
    return near.select("doc_id", "word", "cluster", "removed", "side", F.size("words").alias("words"), key).join(reach, "key").select(
        "doc_id", "cluster", "removed", (F.col("word") - F.when(F.col("side") == 0, more).otherwise(0)).alias("start"),
        (F.col("word") + how.words + F.when(F.col("side") == 1, more).otherwise(0)).alias("end"))


def repeated_passages(docs: DataFrame, how: Paragraphs | None = None) -> DataFrame:
    """Per document with repeated passages: their word spans, and which of them are later copies.

    Returns doc_id, passages (start, end, removed; overlapping spans with
    the same verdict are merged), clusters, and n_removed (words).
    """
    how = how or Paragraphs()
    places = repeated_paragraphs(docs, how)
    rows = stored(with_open_sides(places, how), "repeated-places")
    discard(places)
    # those with an open side are among the common runs already
    spans = common_runs(stored(surroundings(docs, rows, how), "paragraph-sides"), how).union(rows.where("NOT (before OR after)").select(
        "doc_id", "cluster", "removed", F.col("word").alias("start"), (F.col("word") + how.words).alias("end")))
    grouped = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("removed", "start", "end"))).alias("spans"),
        F.array_sort(F.collect_set("cluster")).alias("clusters"))
    merged = F.expr("""aggregate(spans, cast(array() AS array<struct<removed:boolean,start:bigint,end:bigint>>),
        (done, s) -> CASE WHEN size(done) > 0 AND element_at(done, -1).removed = s.removed
                           AND element_at(done, -1).end >= s.start
                     THEN concat(slice(done, 1, size(done) - 1), array(named_struct('removed', s.removed,
                          'start', element_at(done, -1).start,
                          'end', greatest(element_at(done, -1).end, s.end))))
                     ELSE concat(done, array(s)) END)""")
    return grouped.select("doc_id", merged.alias("passages"), "clusters").select(
        "doc_id", "passages", "clusters",
        F.expr("aggregate(filter(passages, p -> p.removed), 0L, (n, p) -> n + p.end - p.start)").alias("n_removed"))


def documents_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that several documents share, with all but their first copy marked for removal."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
