"""Marginals of the chain field against an enumeration of all taggings."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from logfold.llm import toxicity


def field() -> toxicity.ChainField:
    source = np.random.default_rng(4)
    out = toxicity.ChainField.blank()
    out.emission = source.normal(0, 0.5, len(out.emission))
    out.transition = np.array([[0.4, -0.9], [-0.7, 1.1]])
    return out


@pytest.mark.parametrize("chain", [2, 3, 32])
def test_marginals_match_enumeration(monkeypatch, chain):
    monkeypatch.setattr(toxicity, "CHAIN", chain)
    words, features = toxicity.token_features(pa.array(["a b c d e f g", "", "h", "i j k", None, "l m n o p q"]))
    own = field()
    share, pairs = own.marginals(words, features)
    emission = own.emission[features].sum(axis=1)
    want, want_pairs = np.zeros(len(share)), np.zeros((2, 2))
    for low, high in zip(words.first, words.first[1:]):
        if low == high:
            continue
        taggings = np.array(list(product((0, 1), repeat=high - low)))
        steps = own.transition[taggings[:, :-1], taggings[:, 1:]].sum(axis=1)
        chance = np.exp(taggings @ emission[low:high] + steps)
        chance /= chance.sum()
        want[low:high] = chance @ taggings
        for a, b in product((0, 1), repeat=2):
            want_pairs[a, b] += chance @ ((taggings[:, :-1] == a) & (taggings[:, 1:] == b)).sum(axis=1)
    assert share == pytest.approx(want) and pairs == pytest.approx(want_pairs)


def test_place_in_the_text_changes_nothing():
    # made-up words; far from the ends, a phrase has the same marginals wherever it stands
    own = field()
    found = []
    for before in (25, 30, 31, 32, 40):
        words, features = toxicity.token_features(pa.array([" ".join(["w"] * before + ["some", "phrase"] + ["w"] * 40)]))
        found.append(own.marginals(words, features)[0][before:before + 2])
    assert np.ptp(found, axis=0).max() < 1e-6


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "x"), (4, "x"), (None, "y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS score", "'s' AS spans")
    model = toxicity.ToxicityModel(field(), np.array([1.0, 1.0, 1.0, -2.0]))
    out = toxicity.score_toxicity(docs, model)
    scores = {(r.doc_id, r.score) for r in out.collect()}
    assert out.count() == 6 and len({score for i, score in scores if i in (1, 2, 3)}) == 1
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
