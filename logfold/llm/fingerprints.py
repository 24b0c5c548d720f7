"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs.  Each of
SAMPLES independent samples picks one word and a step of its weight, by gamma
variates that depend on the word alone.  Two texts pick the same with a
probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones.  One byte of each pick makes
up the fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from logfold.llm.words import Words, hash_words, slices

SAMPLES = 128
_ROWS = 1 << 18
_TERM_BITS = 46
_HEAVIEST = (1 << 18) - 1
_BLOCK = 1 << 14
_FACTORS = np.random.default_rng(30).integers(0, 1 << 63, SAMPLES, np.uint64) * np.uint64(2) + np.uint64(1)
# Equally likely values of an exponential variate (65536) and of a Gamma(2, 1) one (256).
_EXPONENTIAL = -np.log((np.arange(65536) + 0.5) / 65536).astype(np.float32)
_GRID = np.linspace(0, 40, 1 << 18)
_GAMMA = np.interp((np.arange(256) + 0.5) / 256, 1 - (1 + _GRID) * np.exp(-_GRID), _GRID).astype(np.float32)


def _step_factor(log_weight: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """What a term's weight does to its rank, by 16 random bits: eight choose a rate, eight a phase."""
    rate, phase = _GAMMA[choice >> 8], ((choice & 0xFF) + 0.5).astype(np.float32) / np.float32(256)
    return np.exp(-rate * (np.floor(log_weight / rate + phase) - phase + np.float32(1)))


# The factors of the usual weights, looked up rather than worked out.
_LIGHT = 16
_LIGHT_FACTORS = np.concatenate([_step_factor(np.log(np.float32(w)), np.arange(65536)) for w in range(1, _LIGHT + 1)])


def weighted_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and number of the distinct words of each text, and each text's offsets."""
    text = words.text_of_word().astype(np.uint64) << np.uint64(_TERM_BITS)
    keys = np.sort(text | words.hash >> np.uint64(64 - _TERM_BITS))
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    terms = keys[starts]
    offsets = np.searchsorted(terms, np.arange(len(words.first), dtype=np.uint64) << np.uint64(_TERM_BITS))
    return terms & np.uint64((1 << _TERM_BITS) - 1), np.diff(np.append(starts, len(keys))), offsets


def _ranks(terms: np.ndarray, weights: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Rank of each weighted term in one sample; a text picks its lowest.  Weights are in ascending order."""
    out = np.empty(len(terms), np.float32)
    light = int(np.searchsorted(weights, _LIGHT, "right"))
    edges = [*range(0, light, _BLOCK), *range(light, len(terms), _BLOCK), len(terms)]
    for a, b in pairwise(edges):
        bits = terms[a:b] * factor
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0xC4CEB9FE1A85EC53)
        bits ^= bits >> np.uint64(29)
        chance = bits.view(np.uint16).reshape(-1, 4).T.astype(np.int64)
        if a < light:
            step = _LIGHT_FACTORS[(weights[a:b] - 1 << 16) + chance[0]]
        else:
            step = _step_factor(np.log(weights[a:b].astype(np.float32)), chance[0])
        out[a:b] = (_EXPONENTIAL[chance[1]] + _EXPONENTIAL[chance[2]]) * step
    return out


def signatures(column: pa.Array) -> np.ndarray:
    """One row of SAMPLES bytes for each text; zeros for a text without words."""
    if len(column) > _ROWS:
        return np.concatenate([signatures(column.slice(low, _ROWS)) for low in range(0, len(column), _ROWS)])
    terms, weights, offsets = weighted_terms(hash_words(column))
    out = np.zeros((len(column), SAMPLES), np.uint8)
    filled = np.flatnonzero(np.diff(offsets))
    if not len(filled):
        return out
    # a term of the same weight in several texts is worked out once
    keys = np.minimum(weights, _HEAVIEST).astype(np.uint64) << np.uint64(_TERM_BITS) | terms
    keys, place = np.unique(keys, return_inverse=True)
    terms, weights = keys & np.uint64((1 << _TERM_BITS) - 1), (keys >> np.uint64(_TERM_BITS)).astype(np.int64)
    for k, factor in enumerate(_FACTORS):
        picked = np.minimum.reduceat(_ranks(terms, weights, factor)[place], offsets[filled])
        out[filled, k] = (picked.view(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replaces text columns by binary columns with their fingerprints; the other columns stay.

    ``columns`` maps each text column to the name of its fingerprint.  Null,
    empty and blank texts have a fingerprint of zeros, so they are like each
    other and unlike the rest; upper and lower case of A-Z count as the same.
    Rows keep their order.
    """
    rest = [c for c in docs.columns if c not in columns and c not in columns.values()]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns))):
            texts = pa.chunked_array([batch.column(c).cast(pa.large_string()) for c in columns]).combine_chunks()
            rows = signatures(texts).reshape(len(columns), batch.num_rows, SAMPLES)
            made = [pa.Array.from_buffers(pa.binary(SAMPLES), batch.num_rows, [None, pa.py_buffer(part.tobytes())])
                    .cast(pa.binary()) for part in rows]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *made], [*rest, *columns.values()])

    schema = StructType([*docs.select(rest).schema, *(StructField(name, BinaryType()) for name in columns.values())])
    return docs.select(*rest, *columns).mapInArrow(fingerprint, schema)


def same_share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of texts from their signatures, without the bytes that agree by chance."""
    return np.clip(((a == b).mean(axis=1) * 256 - 1) / 255, 0, 1)


def _matrix(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint8).reshape(len(values), SAMPLES)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Estimated generalised Jaccard similarity, from 0 to 1, of the texts behind two fingerprints; null without both."""
    both = a.notna() & b.notna()
    out = pd.Series(np.nan, a.index, float)
    if both.any():
        out[both] = same_share(_matrix(a[both]), _matrix(b[both]))
    return out
