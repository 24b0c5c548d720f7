"""Quality classifier: naive Bayes features in a linear support vector machine.

A text is a set of n-gram indicators: its words and word pairs, the shapes
of its words and shape pairs (capitals, last character, length, repetition),
and shapes that make up a large share of it.  Each indicator is scaled by
the log of its count ratio between good and bad texts, and a linear
hinge-loss model is fitted to the scaled indicators by dual coordinate
descent.  The margins are turned into probabilities by logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm.labelled import (class_weights, counts_by_label, fit_logistic, fold, labelled_texts,
                                  sample_texts, sigmoid)
from logfold.llm.words import hash_words, mix, slices, text_bytes
from logfold.sources.tables import read_table

BITS = 16
FOLDS, HELD_OUT = 3, 1


@dataclass(frozen=True)
class Training:
    """Bounds and strengths of the fit.

    Count ratios use all texts given; the support vectors are sought among at
    most ``rows_per_label`` texts of each label.
    """

    rows_per_label: int = 4000
    epochs: int = 12
    penalty: float = 1.0
    smoothing: float = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Weight per n-gram indicator, and the line from margin to probability."""

    weights: np.ndarray
    slope: float
    constant: float

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(self.weights[features])])
        return (total[offsets[1:]] - total[offsets[:-1]]) / np.sqrt(np.maximum(np.diff(offsets), 1))

    def scores(self, column: pa.Array) -> np.ndarray:
        return sigmoid(self.slope * self.margins(*indicators(column)) + self.constant)


def _shapes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """First and second letter's case, last character if it is ASCII punctuation, and length class."""
    first, last = data[start], data[end - 1]
    second = data[np.minimum(start + 1, end - 1)]
    upper = lambda b: (b >= 65) & (b <= 90)
    mark = (last < 128) & ~(((last | 32) >= 97) & ((last | 32) <= 122)) & ~((last >= 48) & (last <= 57))
    digit = (first >= 48) & (first <= 57)
    length = np.minimum((end - start) // 6, 3)
    return (upper(first).astype(np.uint64) | upper(second).astype(np.uint64) << np.uint64(1)
            | digit.astype(np.uint64) << np.uint64(2) | length.astype(np.uint64) << np.uint64(3)
            | np.where(mark, last, 0).astype(np.uint64) << np.uint64(5))


def indicators(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-gram indicators of each text, and each text's offsets."""
    words = hash_words(column)
    text = words.text_of_word().astype(np.uint64)
    data, _ = text_bytes(column)
    shape = _shapes(data, words.start, words.end)
    pair = np.flatnonzero(text[1:] == text[:-1]) if len(text) else np.zeros(0, np.int64)
    again = np.zeros(len(text), np.uint64)
    again[pair + 1] = words.hash[pair + 1] == words.hash[pair]
    shape = mix(shape | again << np.uint64(16))
    prime = np.uint64(0x9E3779B97F4A7C55)
    kinds = [(text, words.hash), (text[pair], words.hash[pair] * prime + words.hash[pair + 1]),
             (text, shape), (text[pair], shape[pair] * prime + shape[pair + 1])]
    # a shape that makes up an eighth, a quarter or half of a text's words
    # (40 bits of a shape's hash tell shapes apart)
    forty = np.uint64(40)
    runs, count = np.unique((text << forty) | (shape >> np.uint64(24)), return_counts=True)
    of_text = runs >> forty
    share = count / np.maximum(np.diff(words.first), 1)[of_text.astype(np.int64)]
    kinds += [(of_text[share >= s], (runs[share >= s] << np.uint64(24)) + np.uint64(1000 * s)) for s in (0.125, 0.25, 0.5)]
    keys = np.concatenate([(t << np.uint64(BITS)) | (mix(f + np.uint64(k)) >> np.uint64(64 - BITS))
                           for k, (t, f) in enumerate(kinds)])
    keys = np.unique(keys)
    offsets = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(BITS))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), offsets


def dual_coordinate_descent(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray,
                            cost: np.ndarray, epochs: int) -> np.ndarray:
    """Weights of the linear hinge-loss model over indicators scaled by ``ratio`` and row length."""
    weights, alpha = np.zeros(len(ratio)), np.zeros(len(rows))
    values = [ratio[row] / np.sqrt(max(len(row), 1)) for row in rows]
    norms = np.array([v @ v for v in values])
    order = np.random.default_rng(22)
    for _ in range(epochs):
        for i in order.permutation(np.flatnonzero(norms > 0)):
            slope = y[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), cost[i])
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * y[i] * values[i]
                alpha[i] = new
    return weights


def train_quality(texts: DataFrame, label_counts: np.ndarray, training: Training | None = None) -> QualityModel:
    """Fits the model to labelled texts (doc_id, label, text), of labels as common as ``label_counts`` say."""
    training = training or Training()
    bad, good, totals = counts_by_label(texts, indicators, 1 << BITS)
    s = training.smoothing
    ratio = np.log((good + s) / (totals[1] + 2 * s)) - np.log((bad + s) / (totals[0] + 2 * s))
    sample = sample_texts(texts, training.rows_per_label)
    if not sample.num_rows:
        return QualityModel(np.zeros(1 << BITS), 1.0, 0.0)
    rows: list[np.ndarray] = []
    for batch in slices(sample.to_batches(), "text"):
        features, offsets = indicators(batch.column("text"))
        rows += [features[a:b].astype(np.int32) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    label = sample.column("label").to_numpy()
    # both labels weigh as much as they do among all labelled rows
    weight = class_weights(label, label_counts)
    weights = ratio * dual_coordinate_descent(rows, 2.0 * label - 1, ratio, training.penalty * weight, training.epochs)
    model = QualityModel(weights, 1.0, 0.0)
    offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])])
    slope, constant = fit_logistic(model.margins(np.concatenate(rows), offsets)[:, None], label, weight)
    return QualityModel(weights, float(slope), float(constant))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score``, the probability that a text is good; null and empty texts get the score of no words."""
    columns = [c for c in docs.columns if c != "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in columns] + [pa.array(model.scores(batch.column("text")))], [*columns, "score"])

    schema = docs.select(*columns, F.lit(0.0).alias("score")).schema
    return docs.select(*columns).mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: QualityModel, limit: float = 0.5) -> DataFrame:
    """The rows whose text scores ``limit`` or more, all columns as they are."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(model.scores(batch.column("text")) >= limit))

    return docs.mapInArrow(keep, docs.schema)


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learned from the labelled documents outside the held-out fold."""
    used = fold(F.col("doc_id"), FOLDS) != HELD_OUT
    return train_quality(*labelled_texts(docs, labels, "quality", used))


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, with the fold that tells whether it could be learned from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
