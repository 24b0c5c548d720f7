"""Toxic spans by a linear-chain conditional random field.

Only whole documents are labelled, so token labels are derived first: words
and word beginnings that occur almost only in toxic documents mark the toxic
tokens of those documents.  The field learns from these tokens how words,
beginnings and neighbouring tags tell toxic tokens; forward-backward
marginals give each token's probability, from which come the offending spans
and, by a small logistic regression, the score of the document.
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
from logfold.llm.words import Words, hash_spans, hash_words, slices, text_bytes
from logfold.sources.tables import read_table

BITS = 18
PREFIX_BYTES = (4, 5, 6, 7, 8)
# Words handled step by step; the links of a text's chain pass on what they know to their neighbours.
CHAIN = 32
FOLDS, HELD_OUT = 4, 2
NONE = 1 << BITS


@dataclass(frozen=True)
class Training:
    """Bounds and strengths of the fit.

    A feature marks toxic tokens if at least ``min_texts`` toxic texts hold
    it and it is ``min_odds`` times as frequent there as in other texts.
    Feature counts use all texts given, the field at most
    ``rows_per_label`` texts of each label.
    """

    min_texts: int = 4
    min_odds: float = 20.0
    rows_per_label: int = 1500
    steps: int = 40
    rate: float = 0.5
    ridge: float = 1e-4


def token_features(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Hashed features of each word: itself and its proper beginnings (NONE where too short)."""
    words = hash_words(column, punctuation=False)
    data, _ = text_bytes(column)
    features = np.full((len(words.start), 1 + len(PREFIX_BYTES)), NONE, np.int64)
    features[:, 0] = words.hash >> np.uint64(64 - BITS)
    for k, size in enumerate(PREFIX_BYTES, 1):
        longer = np.flatnonzero(words.end - words.start > size)
        start = words.start[longer]
        hashes = hash_spans(data, start, start + size) * np.uint64(0x9E3779B97F4A7C55)
        features[longer, k] = hashes >> np.uint64(64 - BITS)
    return words, features


def distinct_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct token features of each text, and each text's offsets."""
    words, features = token_features(column)
    text = np.repeat(words.text_of_word(), features.shape[1])
    flat = features.ravel()
    keys = np.unique((text << (BITS + 1) | flat)[flat != NONE])
    offsets = np.searchsorted(keys, np.arange(len(column) + 1) << (BITS + 1))
    return keys & ((1 << (BITS + 1)) - 1), offsets


def _chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers laid out as rows of CHAIN words of one text, -1 where there is none, and each row's place in its text."""
    count = np.diff(words.first)
    chains = -(-count // CHAIN)
    text = np.repeat(np.arange(len(count)), chains)
    nth = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
    at = (words.first[text] + nth * CHAIN)[:, None] + np.arange(CHAIN)
    return np.where(at < words.first[text + 1][:, None], at, -1), nth


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)


@dataclass
class ChainField:
    """A two-tag linear-chain field: emission weight per feature, and transition weights."""

    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def blank(cls) -> ChainField:
        return cls(np.zeros(NONE + 1), np.zeros((2, 2)))

    def marginals(self, words: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word is toxic, and the expected number of each tag pair."""
        chains, nth = _chains(words)
        there = chains >= 0
        potential = np.exp(np.clip(self.emission[features].sum(axis=1), -30, 30))
        toxic = np.where(there, potential[chains], 1.0) if len(potential) else np.ones(chains.shape)
        weight = np.stack([np.ones(toxic.shape), toxic], axis=2)
        move = np.exp(self.transition)
        n = len(chains)
        # what each row makes of the tag before it, then the states at the rows' borders
        through = np.tile(np.eye(2), (n, 1, 1)) * weight[:, :1]
        for t in range(1, CHAIN):
            through = np.where(there[:, t, None, None], _scaled(through @ move * weight[:, t, None]), through)
        order = np.argsort(nth, kind="stable")
        rows = np.split(order, np.cumsum(np.bincount(nth))[:-1]) if n else []
        before, after = np.ones((n, 2)), np.ones((n, 2))
        for later in rows[1:]:
            before[later] = _scaled((before[later - 1, None] @ through[later - 1])[:, 0] @ move)
        for later in reversed(rows[1:]):
            after[later - 1] = _scaled((through[later] @ after[later, :, None])[:, :, 0] @ move.T)
        forward, backward = np.ones((CHAIN, n, 2)), np.ones((CHAIN, n, 2))
        for t in range(CHAIN):
            ahead = forward[t - 1] @ move if t else before
            forward[t] = _scaled(ahead * weight[:, t])
        backward[-1] = after
        for t in range(CHAIN - 2, -1, -1):
            behind = _scaled((backward[t + 1] * weight[:, t + 1]) @ move.T)
            backward[t] = np.where(there[:, t + 1, None], behind, after)
        both = forward * backward
        share = (both[..., 1] / both.sum(axis=2)).T
        pairs = np.zeros((2, 2))
        for t in range(CHAIN):
            # a row's first word follows the last one of the row before
            right = np.flatnonzero(there[:, t] if t else nth > 0)
            left = forward[t - 1, right] if t else forward[-1, right - 1]
            joint = left[:, :, None] * move * (backward[t, right] * weight[right, t])[:, None, :]
            pairs += _scaled(joint).sum(axis=0)
        out = np.zeros(len(words.start))
        out[chains[there]] = share[there]
        return out, pairs

    def fit(self, words: Words, features: np.ndarray, tags: np.ndarray, training: Training) -> None:
        """Adaptive gradient ascent on the conditional likelihood of the tags."""
        text = words.text_of_word()
        follows = np.flatnonzero(text[1:] == text[:-1])
        seen = np.zeros((2, 2))
        np.add.at(seen, (tags[follows], tags[follows + 1]), 1)
        flat = features.ravel()
        observed = np.bincount(flat, np.repeat(tags, features.shape[1]), NONE + 1)
        emission_scale, transition_scale = np.full(NONE + 1, 1e-6), np.full((2, 2), 1e-6)
        for _ in range(training.steps):
            share, pairs = self.marginals(words, features)
            slope = observed - np.bincount(flat, np.repeat(share, features.shape[1]), NONE + 1)
            slope -= training.ridge * len(tags) * self.emission / 100
            slope[NONE] = 0
            emission_scale += slope ** 2
            self.emission += training.rate * slope / np.sqrt(emission_scale)
            slope = seen - pairs
            transition_scale += slope ** 2
            self.transition += training.rate * slope / np.sqrt(transition_scale)


@dataclass(frozen=True)
class ToxicityModel:
    """The field, and the weights that turn a text's marginals into its score."""

    field: ChainField
    weights: np.ndarray

    def token_shares(self, column: pa.Array) -> tuple[Words, np.ndarray]:
        words, features = token_features(column)
        return words, self.field.marginals(words, features)[0]

    def scores(self, words: Words, share: np.ndarray) -> np.ndarray:
        x = np.column_stack([summary(words, share), np.ones(len(words.first) - 1)])
        return sigmoid(x @ self.weights)


def summary(words: Words, share: np.ndarray) -> np.ndarray:
    """Per text: log of the expected number of toxic words, chance of at least one, and of two.

    A single toxic-looking word may be a coincidence, which the last tells.
    Words below a fifth don't count, or long texts would add up to toxic ones.
    """
    share = np.where(share < 0.2, 0.0, np.minimum(share, 1 - 1e-6))

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(values)])
        return sums[words.first[1:]] - sums[words.first[:-1]]

    none = np.exp(total(np.log1p(-share)))
    one = none * total(share / (1 - share))
    return np.column_stack([np.log1p(np.maximum(total(share), 0)), 1 - none, np.clip(1 - none - one, 0, 1)])


def train_toxicity(texts: DataFrame, label_counts: np.ndarray, training: Training | None = None) -> ToxicityModel:
    """Fits the model to labelled texts (doc_id, label, text), of labels as common as ``label_counts`` say."""
    training = training or Training()
    clean, toxic, totals = counts_by_label(texts, distinct_features, NONE)
    odds = (toxic / max(totals[1], 1)) / ((clean + 0.5) / max(totals[0], 1))
    marks = np.append((toxic >= training.min_texts) & (odds >= training.min_odds), False)
    sample = sample_texts(texts, training.rows_per_label)
    if not sample.num_rows:
        return ToxicityModel(ChainField.blank(), np.array([0.0, 0.0, 0.0, -2.0]))
    column, label = sample.column("text").combine_chunks(), sample.column("label").to_numpy()
    words, features = token_features(column)
    tags = (marks[features].any(axis=1) & (label[words.text_of_word()] == 1)).astype(np.int64)
    field = ChainField.blank()
    field.fit(words, features, tags, training)
    x = summary(words, field.marginals(words, features)[0])
    return ToxicityModel(field, fit_logistic(x, label, class_weights(label, label_counts)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score and offending spans (code points, end exclusive) of each whole text.

    Returns doc_id, score and spans, one row per input row; null and empty
    texts have no spans and the score of no words.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            column = batch.column("text")
            words, share = model.token_shares(column)
            data, offsets = text_bytes(column)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            spans: list[list[dict]] = [[] for _ in range(len(column))]
            text = words.text_of_word()
            last = -2
            for i in np.flatnonzero(share >= 0.5):
                own, base = spans[text[i]], chars[offsets[text[i]]]
                if i == last + 1 and own:
                    own[-1]["end"] = int(chars[words.end[i]] - base)
                else:
                    own.append({"start": int(chars[words.start[i]] - base), "end": int(chars[words.end[i]] - base)})
                last = i
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(words, share)), pa.array(spans, _SPANS)],
                ["doc_id", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, spans array<struct<start:long,end:long>>")


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and offending spans of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    used = fold(F.col("doc_id"), FOLDS) != HELD_OUT
    texts, label_counts = labelled_texts(docs, read_table(spark, tables_dir, "labels"), "toxic", used)
    return score_toxicity(docs, train_toxicity(texts, label_counts)).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")
