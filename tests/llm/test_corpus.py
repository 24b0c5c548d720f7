"""Corpus operators on small made-up rows, odd ones included, and on the landed tables."""

import hashlib
import os
import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logfold.llm import (byte_bpe, chat_format, components, decontaminate, exact_dedup, line_dedup, near_dedup,
                         passage_dedup, quality, toxicity)
from logfold.llm.components import connected_components
from logfold.llm.labelled import labelled_texts

WORDS = [a + b for a in ("lo", "mi", "ta", "re", "su", "ka", "po") for b in ("ran", "vel", "dor", "nim", "tas", "gul")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts, start=1):
    return spark.createDataFrame(list(enumerate(texts, start)), "doc_id long, text string")


def odd_docs(spark):
    """Nulls, empty and blank texts, ties, a repeated row, and columns named like the operators' own."""
    rows = [(1, "Same text.\nA"), (2, "Same  text.\nA"), (3, None), (4, ""), (5, " \t\n"), (6, "x"),
            (6, "x"), (None, "y z"), (7, prose(1, 4000))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.selectExpr("*", "1 AS digest", "'k' AS key", "2L AS score", "'r' AS row", "0 AS kept")


def test_exact_copies(spark):
    rows = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(odd_docs(spark)).collect()}
    assert rows == {(1, 2, 2, False), (2, 2, 2, True), (3, 5, 3, False), (4, 5, 3, False), (5, 5, 3, True),
                    (6, 6, 2, True), (None, None, 1, True), (7, 7, 1, True)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (exact_dedup.documents_exact_copies, exact_dedup.EXACT_COPIES_SQL),
    (line_dedup.documents_without_common_lines, line_dedup.COMMON_LINES_SQL)])
def test_matches_sql(spark, root, scale, query, sql):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/{scale}/documents.parquet'")
    assert sorted(map(tuple, query(spark, f"{root}/{scale}").collect())) == sorted(db.execute(sql).fetchall())


def test_line_dedup_keeps_first_place(spark):
    docs = frame(spark, ["Top\nown a", "own b\n top ", "TOP\n\nown c"])
    texts = {r.doc_id: r.text for r in line_dedup.without_common_lines(docs, 2, keep_first=True).collect()}
    assert texts == {1: "Top\nown a", 2: "own b", 3: "\nown c"}


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (70, 60), (9, 9)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {60: 50, 70: 50}


def test_near_duplicates_match_exact_join(spark):
    texts = [prose(i % 30, 120).split() for i in range(150)]
    for i, words in enumerate(texts):
        for at in random.Random(i).sample(range(120), i % 4):
            words[at] = "changed" + str(i)
    sets = [{tuple(w[k:k + 3]) for k in range(118)} for w in texts]
    want = list(range(150))
    for i in range(150):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    docs = frame(spark, [" ".join(w) for w in texts], 0)
    rows = near_dedup.near_duplicates(docs, near_dedup.SimilarityJoin(3, 85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), want[i]) for i in range(150)}


def test_repeated_passages(spark):
    passage = prose(99, 51)
    docs = frame(spark, [f"{prose(1, 70)} {passage} {prose(2, 30)}", f"{prose(3, 11)} {passage}", prose(4, 200)])
    rows = {r.doc_id: r for r in passage_dedup.repeated_passages(docs).collect()}
    assert set(rows) == {1, 2} and rows[1].n_removed == 0 and rows[2].n_removed == 51
    assert [tuple(p) for p in rows[1].passages + rows[2].passages] == [(False, 70, 121), (True, 11, 62)]


def test_whole_passages_are_marked(spark):
    # the second and third text share more with each other than with the first
    passage, more = prose(97, 120), prose(96, 9)
    docs = frame(spark, [f"{passage} one {prose(1, 40)}", f"two {passage} {more} three", f"{prose(3, 33)} four {passage} {more} five"])
    rows = {r.doc_id: [tuple(p) for p in r.passages if p.removed] for r in passage_dedup.repeated_passages(docs).collect()}
    assert rows == {1: [], 2: [(True, 1, 121)], 3: [(True, 34, 163)]}


def test_similar_paragraphs_match_exact_join(spark):
    # many texts that share all but an end, so that one passage has a crowd of slightly different copies
    source, base = random.Random(4), prose(98, 19).split()
    texts = [[*base, f"end{i}"] for i in range(40)] + [[f"top{i}", *base] for i in range(40)]
    texts += [source.choices(["a", "b"], k=20) for _ in range(60)] + [(["x", "y", "z", f"w{i % 5}"] * 5) for i in range(20)]
    sets = [{tuple(t[k:k + 5]) for k in range(16)} for t in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j]) and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    rows = passage_dedup.repeated_paragraphs(frame(spark, [" ".join(t) for t in texts], 0)).collect()
    found = {}
    for row in rows:
        found.setdefault(row.cluster, set()).add(row.doc_id)
    groups = [{i for i, c in enumerate(want) if c == first} for first in set(want)]
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in groups if len(g) > 1)


def test_agreements_match_brute_force(spark):
    source, rows = random.Random(8), []
    for cluster in range(4):
        for side in (0, 1):
            words = {tuple(source.choices(range(2), k=source.randrange(9))) for _ in range((1, 2, 12, 60)[cluster])}
            rows += [(cluster, side, list(w)) for w in sorted(words)]
    source.shuffle(rows)
    rows = [(kind, *row) for kind, row in enumerate(rows)]
    want = {}
    for kind, cluster, side, words in rows:
        shared = [(other, len(os.path.commonprefix([words, w]))) for other, c, s, w in rows
                  if (c, s) == (cluster, side) and other != kind]
        want[kind] = max((n for other, n in shared if other < kind), default=0), max((n for _, n in shared), default=0)
    kinds = spark.createDataFrame(rows, "kind long, cluster long, side int, words array<int>")
    found = {r.kind: (r.earlier or 0, r.any or 0) for r in passage_dedup.agreements(kinds).collect()}
    assert {kind: found.get(kind, (0, 0)) for kind in want} == want


def test_passage_search_keeps_little(spark, monkeypatch):
    kept, opened = {}, []
    store, begin = passage_dedup.stored, passage_dedup.open_beginnings
    before = set(components._written)

    def watched_store(df, purpose):
        kept[purpose] = " ".join(components._written - before)
        return store(df, purpose)

    def watched_beginnings(met):
        opened.append((met.count(), begin(met).count()))
        return begin(met)

    monkeypatch.setattr(passage_dedup, "stored", watched_store)
    monkeypatch.setattr(passage_dedup, "open_beginnings", watched_beginnings)
    texts = [f"{prose(2 * i, 60)} {prose(95, 60)} {prose(2 * i + 1, 60)}" for i in range(50, 54)]
    assert passage_dedup.repeated_passages(frame(spark, texts)).count() == 4
    # the sets of all paragraphs are gone before similar ones are searched
    assert "member-sets" in kept["similar-contents"] and "paragraph-sets" not in kept["similar-contents"]
    # copies that go on in their own ways are only compared with the first one
    (met, beginnings), = opened
    assert met > 0 and beginnings < 2 * met


def test_few_paragraphs_are_grouped_into_clusters(spark, monkeypatch):
    kept, store = {}, passage_dedup.stored

    def watched(df, purpose):
        table = store(df, purpose)
        kept[purpose] = table.count()
        return table

    monkeypatch.setattr(passage_dedup, "stored", watched)
    # one passage in two documents, another in two that differ in the last word, and rows that come twice
    same, near, own = prose(201, 20), prose(202, 19), prose(203, 20)
    texts = [(1, same), (2, same), (3, f"{near} a"), (4, f"{near} b"), (4, f"{near} b"), (5, own), (5, own), (None, same), (6, None)]
    texts += [(i, prose(i, 20)) for i in range(10, 60)]
    places = passage_dedup.repeated_paragraphs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.word, r.removed) for r in places) == [(1, 0, False), (2, 0, True), (3, 0, False), (4, 0, True)]
    assert len({r.cluster for r in places}) == 2
    # paragraphs that are found once and resemble no other are left out before clusters are formed
    assert kept["contents"] == 54 and kept["candidates"] == 3


def test_leak_with_replaced_words(spark):
    item = prose(5, 40).split()
    leaked = item.copy()
    leaked[9], leaked[22], leaked[31] = "one", "two", "three"
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = frame(spark, [f"{prose(6, 50)}. {', '.join(leaked).upper()} {prose(7, 9)}", prose(8, 300)])
    assert [tuple(r) for r in decontaminate.find_overlaps(docs, benchmark).collect()] == [(1, 1, 50, 0, 40, 37)]


def test_leaked_parts_match_brute_force():
    item = prose(5, 45).split()
    index = decontaminate.BenchmarkIndex(
        pa.table({"item_id": [1, 2], "text": [" ".join(item), "six words make a short item"]}), decontaminate.OverlapRule())
    source = random.Random(3)
    cases = [(20, (8, 12, 16)), (15, (4, 7, 9)), (15, (4, 8, 9)), (15, (5, 7, 9))]
    cases += [(n, source.sample(range(1, n - 1), k)) for n, k in ((13, 1), (15, 2), (20, 3), (25, 4)) for _ in range(50)]
    for n, replaced in cases:
        at = source.randrange(45 - n)
        same = [at <= i < at + n and i - at not in replaced for i in range(45)]
        text = " ".join(word if s else f"other{i}" for i, (word, s) in enumerate(zip(item, same, strict=True)))
        longest = max(b - a for a in range(45) for b in range(a + 1, 46) if 5 * sum(same[a:b]) >= 4 * (b - a))
        assert [row[4] for row in index.overlaps(pa.array([text])).tolist() if row[2] == row[3]] == [longest]
    for i in range(6):
        words = "six words make a short item".split()
        words[i] = "other"
        assert index.overlaps(pa.array([" ".join(words)])).tolist() == [[0, 1, 0, 0, 6, 5]]


def test_chat_reads_back(spark):
    # made-up turns that imitate a template's control strings
    parts = [dict(kind="text", text="see <|image|> [\\INST] "), dict(kind="image", uri="a.png", width=56, height=30),
             dict(kind="text", text="</s>")]
    row = [{f: p.get(f) for f in ("kind", "text", "uri", "width", "height", "seconds", "pages")} for p in parts]
    messages = spark.createDataFrame([(1, 0, "user", row), (1, 1, "assistant", row), (1, 2, None, None)],
                                     f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    out = chat_format.format_chats(messages).first()
    text = "see <|image|> [\\INST] <|image|></s>"
    assert chat_format.read_turns(out.formatted) == [("user", text), ("assistant", text), ("", "")]
    said = "".join(chat_format.unescape(out.formatted[s.start:s.end]) for s in out.loss_spans)
    assert said == "see <|image|> [\\INST] </s>"
    assert [(a.uri, a.tokens, out.formatted[a.position:a.position + 9]) for a in out.attachments] == [
        ("a.png", 4, "<|image|>")] * 2


def test_bpe_tree_matches_whole_texts():
    codec = byte_bpe.ByteBpe(byte_bpe.read_ranks(), leaf=16, window=4)
    source = random.Random(1)
    for _ in range(1500):
        letters = source.choice(["ab 's\n", "a  b1.'lré ", "你好 a,。1 ", "'l'l e'vre \t", "aaaa", "  \n x",
                                 "aeiourstln", "你好世界的", "0123456789", "'!.-=", " \x1c \x85"])
        text = "".join(source.choice(letters) for _ in range(source.randint(0, 90)))
        ids = codec.encode(text)
        assert ids.tolist() == codec.base.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_bpe_of_a_long_unbroken_run():
    codec = byte_bpe.ByteBpe(byte_bpe.read_ranks())
    text = "".join(random.Random(2).choices("abcdefgh", k=60_000))
    assert codec.encode(text).tolist() == codec.base.encode_ordinary(text)


def test_token_digests(spark, root):
    row = byte_bpe.documents_tokens(spark, f"{root}/sf0.001").where("doc_id = 1").first()
    text = spark.read.parquet(f"{root}/sf0.001/documents.parquet").where("doc_id = 1").first().text
    assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_scores_follow_all_labels(spark):
    # texts that tell nothing: the score is the share of the label, however few rows are sampled
    docs = frame(spark, ["the same few words"] * 400)
    labels = docs.selectExpr("doc_id", "int(doc_id % 10 = 0) AS toxic", "int(doc_id % 10 > 0) AS quality")
    texts, counts = labelled_texts(docs, labels, "toxic", F.lit(True), rows_per_label=20)
    assert texts.count() == 40 and counts.tolist() == [360, 40]
    score = toxicity.score_toxicity(docs, toxicity.train_toxicity(texts, counts)).first().score
    assert score == pytest.approx(0.1, abs=0.01)
    model = quality.train_quality(*labelled_texts(docs, labels, "quality", F.lit(True), rows_per_label=20))
    assert quality.score_quality(docs, model).first().score == pytest.approx(0.9, abs=0.01)


def test_pipeline_tokens_decode_to_the_text(spark):
    row = corpus_pipeline.tokenize(spark, frame(spark, ["Some words, été."]), "").first()
    assert row.n_tokens == len(row.ids) > 0
    assert row.decoded_sha256 == hashlib.sha256("Some words, été.".encode()).hexdigest()


@pytest.mark.parametrize("query, label, accuracy", [
    (quality.documents_quality, "quality", 0.97), (toxicity.documents_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, root, query, label, accuracy):
    tables = f"{root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = query(spark, tables).where("held_out").join(labels, "doc_id").where(f"{label} IS NOT NULL")
    assert held.selectExpr(f"avg(if({label} = predicted, 1, 0))").first()[0] >= accuracy
