"""Word count and web-log jobs."""

import os

import pytest

from logfold.plans import weblog, words
from tests.oracle import assert_same, duck

ORACLES = {
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "line_tokens": (words.line_tokens, words.LINE_TOKENS_SQL),
    "url_counts": (weblog.url_counts, weblog.URL_COUNTS_SQL),
    "url_hosts": (weblog.url_hosts, weblog.URL_HOSTS_SQL),
    "distinct_hosts": (weblog.distinct_hosts, weblog.DISTINCT_HOSTS_SQL),
    "host_request_counts": (weblog.host_request_counts, weblog.HOST_REQUEST_COUNTS_SQL),
    "top_urls_per_host": (weblog.top_urls_per_host, weblog.TOP_URLS_PER_HOST_SQL),
    "daily_top_urls_per_host": (weblog.daily_top_urls_per_host, weblog.DAILY_TOP_URLS_PER_HOST_SQL),
    "host_daily_requests": (weblog.host_daily_requests, weblog.HOST_DAILY_REQUESTS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_expected_sql(spark, root, scale, name):
    job, sql = ORACLES[name]
    tables = f"{root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)


def _lines(spark, folder, table, lines):
    spark.createDataFrame([("f.txt", i, v) for i, v in enumerate(lines)],
                          "src_file string, line_no bigint, value string") \
        .write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_tokenising_edge_cases(spark, scratch):
    # lines made up for the test, with odd spacing, a tab and a CR
    t = _lines(spark, scratch, "text_lines", ["a b a", "a  b ", " A", "", "  ", "x\ty\r"])
    got = [(r.word, r["count"]) for r in words.word_count(spark, t).collect()]
    assert got == [("", 3), ("a", 3), ("b", 2), ("A", 1), ("x\ty", 1)]
    toks = {(r.line_no, r.pos): r.token for r in words.line_tokens(spark, t).collect()}
    assert toks[(1, 1)] == "" and toks[(3, 0)] == "" and (4, 0) not in toks


def test_word_count_writes_tuple_text(spark, scratch):
    t = _lines(spark, f"{scratch}/in", "text_lines", ["a b a", "a  b ", " A", ""])
    out = f"{scratch}/out"
    words.run_word_count(spark, t, out)
    lines = spark.read.text(out).collect()
    assert [r.value for r in lines] == ["(,3)", "(a,3)", "(b,2)", "(A,1)"]
    with pytest.raises(Exception):
        words.run_word_count(spark, t, out)


def test_approx_top_words_bounds(spark, root):
    t = f"{root}/sf0.01"
    exact = {r.word: r["count"] for r in words.count_words(spark.read.parquet(f"{t}/text_lines.parquet")).collect()}
    total = sum(exact.values())
    got = {r.word: r["count"] for r in words.approx_top_words(spark, t).collect()}
    assert len(got) == min(100, len(exact))
    c100 = sorted(exact.values(), reverse=True)[99]
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.001 * total
    for w, c in exact.items():
        if c > c100 + 0.002 * total:
            assert w in got


# URLs below are made up for the test.
HOSTS = [
    ("http://A.example.com:80/x", "A.example.com"),
    ("http://u:p@a.example.com/x", "a.example.com"),
    ("http://a_b.example.com/x", "a_b.example.com"),
    ("http://a.example.com/x y", "a.example.com"),
    ("http://a.example.com/?q=a|b", "a.example.com"),
    ("http://[::1]:80/x", "[::1]"),
    ("nourl", None),
    ("http:///x", None),
]


def test_top_urls_per_host_writes_folders(spark, scratch):
    lines = (["t\thttp://a.example.com/1"] * 3 + ["t\thttp://a.example.com/2"] * 2
             + ["t\thttp://a.example.com/3"] * 2 + ["t\thttp://b.example.com/1", "t", "t\tnourl"])
    t = _lines(spark, f"{scratch}/in", "url_log", lines)
    out = f"{scratch}/out"
    result = weblog.run_top_urls_per_host(spark, t, out)
    got = sorted((r.host, r.url, r["count"], r.rank) for r in result.collect())
    assert got == [("a.example.com", "http://a.example.com/1", 3, 1),
                   ("a.example.com", "http://a.example.com/2", 2, 2),
                   ("b.example.com", "http://b.example.com/1", 1, 1)]
    folders = sorted(os.listdir(f"{out}/by_host"))
    assert [f for f in folders if f.startswith("host_key=")] == ["host_key=a.example.com", "host_key=b.example.com"]
    text = spark.read.text(f"{out}/by_host/host_key=b.example.com").collect()
    assert [r.value for r in text] == ["(b.example.com,(http://b.example.com/1,1))"]
    assert spark.read.parquet(f"{out}/rejects").count() == 2


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_url_rejects_sql(spark, root, scale):
    tables = f"{root}/{scale}"
    assert_same(weblog.url_log_rejects(spark, tables), duck(tables), weblog.URL_LOG_REJECTS_SQL)


def test_word_count_text_export_is_globally_ordered(spark, root, scratch):
    import glob
    out = f"{scratch}/wc"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        words.run_word_count(spark, f"{root}/sf0.01", out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = sorted(glob.glob(f"{out}/part-*"))
    assert len(parts) > 1
    lines = [line.rstrip("\n") for p in parts for line in open(p, encoding="utf-8")]
    pairs = []
    for line in lines:
        word, count = line[1:-1].rsplit(",", 1)
        pairs.append((-int(count), word))
    assert pairs == sorted(pairs)
    assert len(pairs) == words.count_words(spark.read.parquet(f"{root}/sf0.01/text_lines.parquet")).count()
