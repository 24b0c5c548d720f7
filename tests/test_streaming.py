"""Streaming jobs: final results against batch versions, batches and restarts."""

import datetime
import subprocess
import sys
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from logfold.plans import geoip, stations, weblog
from logfold.sources.streams import landing_stream
from logfold.streaming import live, log_streams, runner, stateful
from tests.oracle import assert_same, duck, norm

EPOCH = datetime.datetime(1970, 1, 1)


def py_tokens(line):
    if line is None:
        return []
    if line == "":
        return [""]
    s = line.rstrip(" ")
    return s.split(" ") if s else []


def topic_messages(tables, topic="lines"):
    rows = duckdb.connect().execute(
        f"SELECT partition, \"offset\", value, epoch_us(timestamp) FROM '{tables}/messages.parquet' "
        f"WHERE topic = '{topic}'").fetchall()
    seen = {}
    for p, o, v, us in rows:
        seen.setdefault((p, o), (v.decode("utf-8", "replace") if v is not None else None, us))
    return seen


@pytest.mark.parametrize("scale", ["odd"])
def test_stream_jobs_equal_batch_sql(spark, root, scale):
    tables = f"{root}/{scale}"
    con = duck(tables)
    assert_same(log_streams.stream_station_dwell(spark, tables), con,
                "SELECT phone, lac, dwell FROM (" + stations.DWELL_BY_PHONE_STATION_SQL + ")")
    assert_same(log_streams.stream_top_urls_per_host(spark, tables), con, weblog.TOP_URLS_PER_HOST_SQL)
    assert_same(log_streams.stream_requests_by_province(spark, tables), con,
                geoip.REQUESTS_BY_PROVINCE_SQL)


def _land(spark, source, folder, parts):
    """Split a table into ``parts`` files landing one after another."""
    df = spark.read.parquet(source).withColumn("_part", F.abs(F.hash("line_no", "src_file")) % parts)
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/file-{i:03d}")


def test_station_dwell_restart_neither_loses_nor_repeats(spark, root, scratch):
    tables = f"{root}/odd"
    src = f"{tables}/cell_log.parquet"
    staged = f"{scratch}/staged"
    _land(spark, src, staged, 4)
    landing = f"{scratch}/landing"
    schema = spark.read.parquet(src).schema
    ckpt, out, rej = f"{scratch}/ckpt", f"{scratch}/out", f"{scratch}/rej"
    import shutil
    for i in range(4):
        shutil.copytree(f"{staged}/file-{i:03d}", f"{landing}/file-{i:03d}")
        if i % 2 == 1:  # stop after every second file, then restart from the checkpoint
            lines = landing_stream(spark, landing + "/*", schema, max_files_per_trigger=1)
            log_streams.run_station_dwell(lines, ckpt, out, rej)
    result = log_streams.station_dwell_result(spark, out)
    want = stations.dwell_by_phone_station(spark, tables).drop("events")
    assert sorted(result.collect()) == sorted(want.collect())
    assert spark.read.parquet(rej).count() == stations.cell_log_rejects(spark, tables).count()
    assert runner.all_batches(spark, out, "phone string").select("batch_id").distinct().count() == 4


def test_state_updates_total_equals_batch(spark, root):
    tables = f"{root}/odd"
    rows = stateful.running_word_count_updates(spark, tables)
    latest = rows.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))
    want = Counter(w for line, _ in topic_messages(tables).values() for w in py_tokens(line))
    assert {r.word: r["count"] for r in latest.collect()} == dict(want)


def _commits_want(tables, group="wordcount"):
    con = duckdb.connect()
    pos = dict(((t, p), n) for t, p, n in con.execute(
        f"SELECT topic, partition, arg_max(next_offset, (committed_at, next_offset)) FROM "
        f"'{tables}/consumer_commits.parquet' WHERE group_id = '{group}' GROUP BY 1, 2").fetchall())
    msgs = topic_messages(tables)
    earliest = {}
    for (p, o) in msgs:
        earliest[p] = min(earliest.get(p, o), o)
    want = Counter()
    for (p, o), (line, _) in msgs.items():
        start = pos.get(("lines", p))
        start = earliest[p] if start is None or start < earliest[p] else start
        if o >= start:
            want.update(py_tokens(line))
    return want


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_resumable_word_count(spark, root, scale):
    tables = f"{root}/{scale}"
    got = {r.word: r["count"] for r in live.resumable_word_count(spark, tables).collect()}
    assert got == dict(_commits_want(tables))


def test_url_and_province_streams_restart(spark, root, scratch):
    import shutil
    tables = f"{root}/odd"
    rules = geoip.parse_rules(spark.read.parquet(f"{tables}/ip_rules.parquet"))
    for name in ("url_log", "access_log"):
        src = f"{tables}/{name}.parquet"
        staged, landing = f"{scratch}/{name}/staged", f"{scratch}/{name}/landing"
        _land(spark, src, staged, 3)
        schema = spark.read.parquet(src).schema
        ckpt, out = f"{scratch}/{name}/ckpt", f"{scratch}/{name}/out"
        for i in range(3):
            shutil.copytree(f"{staged}/file-{i:03d}", f"{landing}/file-{i:03d}")
            lines = landing_stream(spark, landing + "/*", schema, max_files_per_trigger=1)
            if name == "url_log":
                log_streams.run_top_urls(lines, ckpt, out)
            else:
                log_streams.run_requests_by_province(lines, rules, ckpt, out)
        if name == "url_log":
            got = log_streams.top_urls_result(spark, out)
            want = weblog.top_urls_per_host(spark, tables)
        else:
            got = runner.latest_batch(spark, out, "location string, counts bigint")
            want = geoip.requests_by_province(spark, tables)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_table_replay_of_a_folder_table(spark, root, scratch):
    """A landed table stored as a folder of part files streams all of its parts."""
    tables = f"{root}/odd"
    spark.read.parquet(f"{tables}/cell_log.parquet").repartition(4).write.parquet(f"{scratch}/cell_log.parquet")
    got = sorted(tuple(r) for r in log_streams.stream_station_dwell(spark, scratch).collect())
    want = sorted(tuple(r) for r in stations.dwell_by_phone_station(spark, tables).drop("events").collect())
    assert got == want


STREAM_ORACLES = {
    "resumable_word_count": (live.resumable_word_count, live.RESUMABLE_WORD_COUNT_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(STREAM_ORACLES))
def test_stream_results_match_expected_sql(spark, root, scale, name):
    job, sql = STREAM_ORACLES[name]
    tables = f"{root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_rerank_hosts_is_exact_and_idempotent(spark):
    schema = "url string, count bigint"
    # counts made up for the test: running totals after two batches
    first = spark.createDataFrame([("http://h/a", 5), ("http://h/b", 3), ("http://h/c", 1),
                                   ("http://g/x", 2)], schema)
    top1 = log_streams.rerank_hosts(first, None)
    assert sorted(map(tuple, top1.collect())) == [("g", "http://g/x", 2, 1), ("h", "http://h/a", 5, 1),
                                                  ("h", "http://h/b", 3, 2)]
    second = spark.createDataFrame([("http://h/c", 6), ("http://h/b", 4)], schema)
    top2 = log_streams.rerank_hosts(second, top1)
    assert sorted(map(tuple, top2.collect())) == [("h", "http://h/a", 5, 2), ("h", "http://h/c", 6, 1)]
    merged = top1.join(top2.select("host").distinct(), "host", "left_anti").unionByName(top2)
    again = log_streams.rerank_hosts(second, merged)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, top2.collect()))


def test_frequent_word_is_counted_before_its_group(spark):
    words = spark.range(4000).selectExpr("if(id % 2 = 0, 'hot', concat('w', id)) AS word").repartition(4)
    parts = stateful.partial_counts(words).where("word = 'hot'").collect()
    assert len(parts) <= 4 and sum(r.n for r in parts) == 2000


CONSOLE_JOB = """
import sys
from logfold.session import build_session
from logfold.sources.streams import landing_stream
from logfold.streaming import runner
spark = build_session("local[1]", conf={"spark.sql.shuffle.partitions": "1"})
schema = spark.createDataFrame([], "line string").schema
stream = landing_stream(spark, sys.argv[1] + "/in", schema, max_files_per_trigger=1)
query = runner.print_stream(stream, sys.argv[1] + "/ckpt", n=1, processing_time=None)
query.processAllAvailable()
query.stop()
"""


def test_console_shows_each_batch(spark, scratch):
    # lines made up for the test; the console is that of a process of its own
    for lines in (["first line", "second"], ["third"]):
        spark.createDataFrame([(v,) for v in lines], "line string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    shown = subprocess.run([sys.executable, "-c", CONSOLE_JOB, scratch], capture_output=True, text=True, timeout=120).stdout
    assert "Batch: 0" in shown and "first line" in shown and "second" not in shown
    assert "Batch: 1" in shown and "third" in shown
