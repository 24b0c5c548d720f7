"""What the text classifiers share: labelled rows, feature counts by label, bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logfold.llm.components import stored
from logfold.llm.words import slices

# Distinct features of each text of a column, and each text's offsets.
Extract = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, used: Column,
                   rows_per_label: int = 10_000) -> tuple[DataFrame, np.ndarray]:
    """Label (0 or 1) and text of labelled documents for which ``used`` holds, and the rows of either label.

    At most ``rows_per_label`` labelled rows of each label are taken, chosen
    by the hash of their ids.  So few ids can go to every task, and the
    corpus is scanned for their texts without a shuffle.  The counts are
    those of all labelled rows, so they tell how common each label is
    whatever the bound.
    """
    known = labels.where(F.col(label).isin(0, 1) & used).select("doc_id", F.col(label).alias("label"))
    counts = np.zeros(2, np.int64)
    for row in known.groupBy("label").agg(F.count("*").alias("n")).collect():
        counts[int(row["label"])] = row["n"]
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
              for value in (0, 1)]
    texts = docs.select("doc_id", "text").where(used).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    return stored(texts.select("doc_id", "label", "text"), "labelled-texts"), counts


def counts_by_label(texts: DataFrame, extract: Extract, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with each feature, for label 0 and 1, and the number of texts of either label.

    Every task sums its own texts first, so what reaches the driver is
    bounded by the number of features, not by the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size + 1), np.int64)
        for batch in slices(batches, "text"):
            features, offsets = extract(batch.column("text"))
            label = batch.column("label").to_numpy()
            of_feature = np.repeat(label, np.diff(offsets))
            for value in (0, 1):
                total[value, :size] += np.bincount(features[of_feature == value], minlength=size)
                total[value, size] += int((label == value).sum())
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0, seen]), pa.array(total[1, seen])],
                                         ["feature", "n0", "n1"])

    rows = (texts.select("label", "text").mapInArrow(count, "feature long, n0 long, n1 long")
            .groupBy("feature").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow())
    total = np.zeros((2, size + 1), np.int64)
    for value in (0, 1):
        total[value, rows.column("feature").to_numpy()] = rows.column(f"n{value}").to_numpy()
    return total[0, :size], total[1, :size], total[:, size]


def class_weights(label: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights, 1 on average, that give both labels of a sample the share that ``counts`` say."""
    weight = counts[label] / np.bincount(label, minlength=2)[label]
    return weight / weight.mean()


def sample_texts(texts: DataFrame, rows_per_label: int) -> pa.Table:
    """Up to ``rows_per_label`` texts of each label, chosen by the hash of their ids."""
    parts = [texts.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(rows_per_label).toArrow() for value in (0, 1)]
    return pa.concat_tables(parts).combine_chunks()


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a small logistic regression (last one: constant) by damped Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-6)

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(weight @ (np.logaddexp(0, z) - y * z) + penalty @ w ** 2 / 2)

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = sigmoid(x @ w)
        slope = x.T @ (weight * (p - y)) + penalty * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return w


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
