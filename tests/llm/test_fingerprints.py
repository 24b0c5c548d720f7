"""Weighted fingerprints against exact generalised Jaccard similarities."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from logfold.llm import fingerprints


def similarity(a: str, b: str) -> float:
    a, b = Counter(a.lower().split()), Counter(b.lower().split())
    return (a & b).total() / (a | b).total()


def test_estimates_match_exact_similarities():
    source = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    pairs = []
    for i in range(300):
        a = source.choices(words, [1 / (k + 1) for k in range(400)], k=source.choice([3, 40, 700]))
        b = a[:len(a) * (i % 11) // 10] + source.choices(words, k=source.randrange(1, 60))
        pairs.append((" ".join(a), " ".join(b).upper()))
    a, b = (fingerprints.signatures(pa.array(side)) for side in zip(*pairs, strict=True))
    error = fingerprints.same_share(a, b) - [similarity(*pair) for pair in pairs]
    assert abs(error.mean()) < 0.01 and np.abs(error).max() < 0.2


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (4, "One two"), (None, "two ONE"), (5, "x " * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS fingerprint", "'k' AS key")
    out = fingerprints.with_fingerprints(docs, {"text": "fingerprint"})
    assert out.columns == ["doc_id", "key", "fingerprint"]
    found = [(r.doc_id, bytes(r.fingerprint)) for r in out.collect()]
    prints = dict(found)
    assert len(found) == 7 and prints[1] == prints[2] == prints[3] == bytes(fingerprints.SAMPLES)
    assert prints[None] == prints[4] != prints[5]
    assert fingerprints.with_fingerprints(docs.limit(0), {"text": "fingerprint"}).count() == 0


def test_likeness(spark):
    docs = spark.createDataFrame([("a b c d", "a b c d"), ("a b c d", "e f g"), ("a b", None), (None, "")], "x string, y string")
    out = fingerprints.with_fingerprints(docs, {"x": "a", "y": "b"}).selectExpr("*", "CAST(NULL AS BINARY) AS c")
    found = out.select(fingerprints.likeness("a", "b"), fingerprints.likeness("a", "c")).collect()
    assert [r[0] for r in found] == pytest.approx([1, 0, 0, 1], abs=0.02) and {r[1] for r in found} == {None}
