"""Token alignment against a plain comparison of all token pairs, with the tokenizers' own libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
import tokenizers

from logfold.llm import tokenizer_alignment as alignment


def expected(texts):
    """The result for each text, by comparing the byte ranges of all its tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    sides = alignment.Aligner(*alignment.read_models())
    rows, held = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(sides.b.tokens[i] for i in b) != f" {text}".encode():
            a = b = []
        spans = []
        for side, ids in ((sides.a, a), (sides.b, b)):
            ends = np.cumsum([0] + [len(side.tokens[i]) for i in ids]).tolist()
            spans.append([(i, low, high) for i, low, high in zip(ids, ends, ends[1:])])
        links = [(i, j) for i, a0, a1 in spans[0] for j, b0, b1 in spans[1] if a0 < b1 and b0 < a1]
        held.update(set(links))
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, low, high in side if start <= low and high <= end) for side in spans)
                          for start, end in zip([0, *cuts], cuts))
        rows.append((len(a), len(b), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    most = {}
    for (i, _), n in held.items():
        most[i] = max(n, most.get(i, 0))
    return [(n_a, n_b, n_groups, len(links), sum(held[k] == most[k[0]] for k in links), sum(held[k] for k in links), digest)
            for n_a, n_b, n_groups, links, digest in rows]


def test_alignment_matches_all_pairs(spark, monkeypatch):
    source = random.Random(3)
    letters = ["the ", "aligned", " tokens", "é", "你好", "\n", "  ", "1234", "<|endoftext|>", "</s>", "▁", "😀", "ing", "\x00"]
    texts = [None, "", " ", "\n", "x", "x", *("".join(source.choices(letters, k=source.randrange(1, 40))) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 AS chunk", "1 AS pair", "2 AS count")
    want = expected(texts)
    rows = alignment.align_documents(docs.repartition(5)).collect()
    assert sorted(map(tuple, rows)) == [(i, *row) for i, row in enumerate(want)]
    assert alignment.align_documents(docs.limit(0)).count() == 0
    same = docs.where("doc_id = 5").union(docs.where("doc_id = 5"))
    assert [tuple(r) for r in alignment.align_documents(same).collect()] == [(5, 1, 1, 1, 1, 1, 2, want[5][-1])] * 2


def test_bitmaps_keep_all_links():
    source = np.random.default_rng(2)
    pairs, docs = source.integers(0, 9, 4000) << 16, np.sort(source.integers(0, 1 << 16, 60)[source.integers(0, 60, 4000)])
    pair, plane, (offsets, place, data) = alignment.pair_bitmaps(pairs, docs)
    found = Counter()
    for i, (p, k) in enumerate(zip(pair.tolist(), plane.tolist(), strict=True)):
        for at, byte in zip(place[offsets[i]:offsets[i + 1]].tolist(), data[offsets[i]:offsets[i + 1]].tolist(), strict=True):
            for bit in range(8):
                found[p, at * 8 + bit] += (byte >> bit & 1) << max(k - 1, 0)
    assert +found == Counter(zip(pairs.tolist(), docs.tolist(), strict=True))
