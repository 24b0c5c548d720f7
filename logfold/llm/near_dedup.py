"""MinHash near-deduplication by a chosen-path set similarity join.

Documents are sets of word shingles.  Each of several random trees branches
documents by the minwise tokens of their sets: similar sets choose the same
token and so stay together with a probability equal to their Jaccard
similarity.  A node with few documents is a leaf, whose documents are
compared exhaustively on their full sets; a larger one branches again.

All trees are built by one range-partitioned sort.  A document's path is the
sequence of tokens it would choose, so the sorted paths of a tree list its
nodes as runs with a common prefix, and a node of any size spreads over as
many partitions as it fills.  Documents with equal sets take part once, and
later trees only compare documents that earlier ones have not yet connected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.components import connected_components, no_links, stored
from logfold.llm.words import distinct_sorted, hash_words, shingle_hashes, slices
from logfold.sources.tables import read_table

COORDINATES = 128


@dataclass(frozen=True)
class SimilarityJoin:
    """Which documents are linked, and how hard to search for them.

    Sets of ``shingle_words``-word shingles are linked when 100 times their
    intersection is at least ``percent`` times their union.  A pair at
    exactly that similarity is missed by one tree with a probability of
    1 - (percent / 100) ** depth, and ``tree_rounds`` lists how many trees
    each round adds.  In crowds of half similar documents, even similar ones
    often part before they reach a leaf, so the last round is repeated with
    new trees until it links fewer than ``few_links`` of all distinct sets.
    """

    shingle_words: int = 5
    percent: int = 80
    tree_rounds: tuple[int, ...] = (4, 16)
    depth: int = 16
    leaf_size: int = 96
    few_links: float = 0.002
    # sketches let through pairs this far below the limit, over four standard errors
    sketch_margin: float = 0.16

    @property
    def trees(self) -> int:
        return sum(self.tree_rounds)


def minhash(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The COORDINATES minwise values of each text; all ones for a text without shingles."""
    factors = np.random.default_rng(20).integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.full((len(offsets) - 1, COORDINATES), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        for k, factor in enumerate(factors):
            values = ((shingles * factor) >> np.uint64(32)).astype(np.uint32)
            out[filled, k] = np.minimum.reduceat(values, offsets[filled])
    return out


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, a digest of the set and its minwise values."""
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            shingles, offsets = shingle_hashes(hash_words(batch.column("text")), shingle_words)
            sets = distinct_sorted(shingles, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 _binary(minhash(shingles, offsets))],
                ["doc_id", "n_shingles", "digest", "minwise"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        fingerprint, "doc_id long, n_shingles long, digest binary, minwise binary")


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    if not len(column):
        return np.zeros((0, width), kind)
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, np.int32)[column.offset]
    return np.frombuffer(data, kind, len(column) * width, int(first)).reshape(len(column), width)


def _binary(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    width = matrix.dtype.itemsize * matrix.shape[1]
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(matrix), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix).tobytes())])


def tree_paths(sets: DataFrame, join: SimilarityJoin, trees: range) -> DataFrame:
    """One row per set and tree: tree, path (chosen tokens), set_id and a sketch."""
    order = {tree: np.random.default_rng([21, tree]).permutation(COORDINATES) for tree in trees}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minwise = _matrix(batch.column("minwise"), np.uint32, COORDINATES)
            bits = np.stack([minwise & 1, (minwise >> 1) & 1], axis=2).astype(np.uint8)
            sketch = _binary(np.packbits(bits.reshape(len(minwise), 2 * COORDINATES), axis=1))
            for tree in trees:
                tokens = minwise[:, order[tree][:join.depth]]
                # the first token counts in full, later ones by 16 bits, high bytes first
                path = np.concatenate([tokens[:, :1] >> 16, tokens & 0xFFFF], axis=1).astype(">u2")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(path), tree, np.int32)), _binary(path),
                     batch.column("set_id"), sketch], ["tree", "path", "set_id", "sketch"])

    return sets.select("set_id", "minwise").mapInArrow(
        walk, "tree int, path binary, set_id long, sketch binary")


def _runs(keys: np.ndarray, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Runs of two or more equal keys."""
    cuts = np.flatnonzero(keys[low + 1:high] != keys[low:high - 1]) + low + 1
    edges = np.concatenate([[low], cuts, [high]])
    for i in np.flatnonzero(np.diff(edges) > 1):
        yield int(edges[i]), int(edges[i + 1])


def _leaves(path: np.ndarray, low: int, high: int, level: int, size: int) -> Iterator[np.ndarray]:
    """Rows of each leaf of two or more sets below a node, which is a run of sorted paths."""
    if high - low < 2:
        return
    if high - low <= size:
        yield np.arange(low, high)
    elif level < path.shape[1]:
        for a, b in _runs(path[:, level], low, high):
            yield from _leaves(path, a, b, level + 1, size)
    else:
        # sets that agree in every token are all but equal: each part is compared with the first
        for a in range(low + 1, high, size - 1):
            yield np.concatenate([[low], np.arange(a, min(a + size - 1, high))])


def _alike(sketches: np.ndarray, limit: float) -> np.ndarray:
    """Which sets of a leaf look similar to another one."""
    differ = sketches[:, None, :] ^ sketches[None, :, :]
    same = COORDINATES - np.bitwise_count((differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)).sum(axis=2)
    similar = (same / COORDINATES - 0.25) / 0.75 >= limit
    np.fill_diagonal(similar, False)
    return similar.any(axis=1)


def leaf_members(paths: DataFrame, join: SimilarityJoin) -> DataFrame:
    """Sets (tree, leaf, set_id) of all leaves, without those that resemble no other in their leaf."""
    limit = join.percent / 100 - join.sketch_margin

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), _PATHS).combine_chunks()
        if not table.num_rows:
            return
        trees, ids = table.column("tree").to_numpy(), table.column("set_id").to_numpy()
        path = _matrix(table.column("path").combine_chunks(), ">u2", join.depth + 1).astype(np.uint16)
        sketch = _matrix(table.column("sketch").combine_chunks(), np.uint64, COORDINATES // 32)
        rows, leaves = [], []
        for low, high in _runs(trees, 0, len(trees)):
            for leaf in _leaves(path, low, high, 0, join.leaf_size):
                leaf = leaf[_alike(sketch[leaf], limit)]
                if len(leaf):
                    rows.append(leaf)
                    # leaves of the same sets share a name, so they are compared once a round
                    name = hashlib.blake2b(ids[leaf].tobytes(), digest_size=8).digest()
                    leaves.append(np.full(len(leaf), int.from_bytes(name, "little", signed=True)))
        if rows:
            at = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(trees[at]), pa.array(np.concatenate(leaves)), pa.array(ids[at])],
                ["tree", "leaf", "set_id"])

    spread = paths.repartitionByRange("tree", "path", "set_id").sortWithinPartitions("tree", "path", "set_id")
    return spread.mapInArrow(split, "tree int, leaf long, set_id long")


_PATHS = pa.schema([("tree", pa.int32()), ("path", pa.binary()), ("set_id", pa.int64()), ("sketch", pa.binary())])


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of rows sorted by ``key``, cut between groups, with the groups' offsets."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if rest is None else pa.concat_batches([rest, batch])
        keys = batch.column(key).to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
        if len(starts) > 1:
            yield batch.slice(0, int(starts[-1])), starts
        rest = batch.slice(int(starts[-1]))
    if rest is not None:
        yield rest, np.array([0, rest.num_rows])


def _find(parent: dict, x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _leaf_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """All pairs of a large leaf's sets that are similar, from one product of their incidence matrix."""
    size = np.array([len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    # only shingles of several sets count for an intersection
    column = np.cumsum(times > 1) - 1
    several = times[place] > 1
    owner, place = owner[several], column[place[several]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int((times > 1).sum()), 4096):
        inside = (place >= low) & (place < low + 4096)
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[inside], place[inside] - low] = 1
        common += held @ held.T
    similar = 100 * common.astype(np.int64) >= percent * (size[:, None] + size - common.astype(np.int64))
    yield from zip(*(side.tolist() for side in np.nonzero(np.triu(similar, 1))), strict=True)


def confirm_links(members: DataFrame, join: SimilarityJoin) -> DataFrame:
    """Links (a, b) that connect the similar sets of each leaf.

    ``members`` has leaf, set_id, component and text.  Every two sets of
    different components are compared in full until they are connected.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, groups in whole_groups(batches, "leaf"):
            ids, components = batch.column("set_id").to_pylist(), batch.column("component").to_pylist()
            sets = distinct_sorted(*shingle_hashes(hash_words(batch.column("text")), join.shingle_words))
            links = []
            for low, high in zip(groups[:-1].tolist(), groups[1:].tolist(), strict=True):
                parent = {components[i]: components[i] for i in range(low, high)}
                if high - low > 16:
                    for i, j in _leaf_pairs(sets[low:high], join.percent):
                        x, y = _find(parent, components[low + i]), _find(parent, components[low + j])
                        if x != y:
                            parent[x] = y
                            links.append((ids[low + i], ids[low + j]))
                    continue
                order = sorted(range(low, high), key=lambda i: len(sets[i]))
                for n, i in enumerate(order):
                    for j in order[n + 1:]:
                        a, b = len(sets[i]), len(sets[j])
                        if 100 * a < join.percent * b:
                            break
                        x, y = _find(parent, components[i]), _find(parent, components[j])
                        if x == y:
                            continue
                        both = np.concatenate([sets[i], sets[j]])
                        both.sort(kind="stable")
                        common = int((both[1:] == both[:-1]).sum())
                        if 100 * common >= join.percent * (a + b - common):
                            parent[x] = y
                            links.append((ids[i], ids[j]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in links], pa.int64()), pa.array([x[1] for x in links], pa.int64())], ["a", "b"])

    grouped = members.repartition("leaf").sortWithinPartitions("leaf")
    return grouped.select("leaf", "set_id", "component", "text").mapInArrow(compare, "a long, b long")


def leaf_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """One text for each set of ``members``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("set_id"), "text").where(F.col("text").isNotNull())
    return stored(texts.join(members.select("set_id").distinct(), "set_id", "left_semi").dropDuplicates(["set_id"]), "leaf-texts")


def new_links(members: DataFrame, texts: DataFrame, components: DataFrame, join: SimilarityJoin) -> DataFrame:
    """Links found in leaves whose sets are not all connected yet."""
    leaves = members.select("leaf", "set_id").distinct().join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    open_leaves = leaves.groupBy("leaf").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    leaves = leaves.join(open_leaves.where("low < high").select("leaf"), "leaf", "left_semi")
    return stored(confirm_links(leaves.join(texts, "set_id"), join), "links")


def near_duplicates(docs: DataFrame, join: SimilarityJoin | None = None) -> DataFrame:
    """Every document with its group of near copies.

    Returns doc_id, n_shingles (distinct shingles), component_id (the
    smallest doc_id that links lead to) and kept (doc_id = component_id), one
    row per input row.  Texts with fewer words than a shingle have one, their
    whole sequence; null and blank texts have none and are linked with
    nothing.  Rows without a doc_id take no part: their component is null and
    they are kept.  Repeated rows get the same result; a doc_id is expected to
    have one text.
    """
    join = join or SimilarityJoin()
    rows = stored(shingle_sets(docs, join.shingle_words), "shingle-sets")
    usable = rows.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # the smallest id stands for all rows with the same set
    sets = usable.groupBy("digest").agg(F.min("doc_id").alias("set_id"), F.first("minwise").alias("minwise"))
    sets = stored(sets, "distinct-sets")
    members = stored(leaf_members(tree_paths(sets, join, range(join.trees)), join), "leaves")
    texts = leaf_texts(docs, members)
    links, first_tree = no_links(docs.sparkSession), 0
    components = links.toDF("node", "component")
    for n_trees in join.tree_rounds:
        found = new_links(members.where(F.col("tree").between(first_tree, first_tree + n_trees - 1)), texts, components, join)
        first_tree += n_trees
        links = links.union(found)
        components = connected_components(links)
    few = join.few_links * sets.count()
    while found.count() > few:
        members = stored(leaf_members(tree_paths(sets, join, range(first_tree, first_tree + n_trees)), join), "leaves")
        found = new_links(members, leaf_texts(docs, members), components, join)
        first_tree += n_trees
        links = links.union(found)
        components = connected_components(links)
    groups = sets.select("digest", "set_id").join(components, F.col("set_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "set_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return rows.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, join: SimilarityJoin | None = None) -> DataFrame:
    """One document of each group of near copies, all columns as they are.

    Of rows that share a doc_id one stays; rows without one all stay.
    """
    kept = near_duplicates(docs, join).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    one = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one.select(docs.columns).union(docs.where(F.col("doc_id").isNull()))


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles agree by 85 percent or more."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), SimilarityJoin(3, 85))
