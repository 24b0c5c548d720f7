"""Message-log jobs against expected-result SQL and brute-force Python versions."""

import duckdb
import pytest

from logfold.plans import message_log as ml
from tests.oracle import assert_same, duck, norm

ORACLES = {
    "distinct_messages": (ml.distinct_messages, ml.DISTINCT_MESSAGES_SQL),
    "offset_ledger": (ml.offset_ledger, ml.OFFSET_LEDGER_SQL),
    "latest_commits": (ml.latest_commits, ml.LATEST_COMMITS_SQL),
    "consumer_lag": (ml.consumer_lag, ml.CONSUMER_LAG_SQL),
    "unconsumed_messages": (ml.unconsumed_messages, ml.UNCONSUMED_MESSAGES_SQL),
    "offset_gaps": (ml.offset_gaps, ml.OFFSET_GAPS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_expected_sql(spark, root, scale, name):
    job, sql = ORACLES[name]
    tables = f"{root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)


def _python_messages(tables):
    rows = duckdb.connect().execute(
        f"SELECT topic, partition, \"offset\", key, value, timestamp FROM '{tables}/messages.parquet'").fetchall()
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[1], r[2]), r)
    return list(seen.values())


def _split(text, sep):
    """The JVM's split: trailing empty fields dropped, '' gives ['']."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_decoded_messages_brute_force(spark, root, scale):
    tables = f"{root}/{scale}"
    want = sorted(norm((t, p, o, ts, k.decode("utf-8", "replace") if k is not None else None,
                        v.decode("utf-8", "replace") if v is not None else None))
                  for t, p, o, k, v, ts in _python_messages(tables))
    got = sorted(norm(tuple(r)) for r in ml.decoded_messages(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_trade_keys_brute_force(spark, root, scale):
    tables = f"{root}/{scale}"
    want = {}
    for t, p, o, k, v, ts in _python_messages(tables):
        if t != "trades" or v is None:
            continue
        f = _split(v.decode("utf-8", "replace"), ",")
        want[(t, p, o)] = f"{f[0][:10]}-{f[26]}" if len(f) >= 27 else None
    got = {(r.topic, r.partition, r.offset): r.prefix_key for r in ml.trade_prefix_keys(spark, tables).collect()}
    assert got == want
    counts = {}
    for key in want.values():
        if key is not None:
            counts[key] = counts.get(key, 0) + 1
    assert {r.prefix_key: r.trades for r in ml.trade_counts_by_prefix(spark, tables).collect()} == counts


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_agent_bodies_brute_force(spark, root, scale):
    tables = f"{root}/{scale}"
    rows = duckdb.connect().execute(f"SELECT headers, body FROM '{tables}/agent_events.parquet'").fetchall()
    want = []
    for headers, body in rows:
        ts = headers.get("timestamp")
        want.append((int(ts) if ts is not None and ts.isascii() and ts.isdigit() else None,
                     headers.get("host"), body.decode("utf-8", "replace")))
    got = [tuple(r) for r in ml.decoded_agent_bodies(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


POSITIONS = [  # stored position, reset, expected offsets for a partition holding 10..19
    (15, "earliest", list(range(15, 20))), (15, "latest", list(range(15, 20))),
    (3, "earliest", list(range(10, 20))), (3, "latest", list(range(10, 20))),
    (20, "earliest", []), (None, "earliest", list(range(10, 20))), (None, "latest", []),
]


@pytest.mark.parametrize("stored,reset,expected", POSITIONS)
def test_start_position_rules(spark, stored, reset, expected):
    import datetime
    msgs = spark.createDataFrame([(None, b"x", "t", 0, o) for o in range(10, 20)],
                                 "key binary, value binary, topic string, partition int, offset bigint")
    commits = spark.createDataFrame(
        [("g", "t", 0, stored, datetime.datetime(2024, 1, 1))] if stored is not None else [],
        "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp")
    got = sorted(r.offset for r in ml.unconsumed(msgs, commits, "g", reset).collect())
    assert got == expected


def test_positions_merge_never_goes_back(spark, scratch):
    import datetime
    schema = "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp"
    t0, t1 = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 2)
    target = f"{scratch}/positions"
    ml.merge_positions(spark, target, spark.createDataFrame([("g", "t", 0, 50, t1)], schema))
    merged = ml.merge_positions(spark, target, spark.createDataFrame([("g", "t", 0, 70, t0),
                                                                      ("g", "t", 1, 5, t0)], schema))
    assert sorted((r.partition, r.next_offset) for r in merged.collect()) == [(0, 50), (1, 5)]


def test_trade_counts_job_counts_rejects_apart(spark, root, scratch):
    tables = f"{root}/odd"
    out = ml.run_trade_counts_by_prefix(spark, tables, f"{scratch}/counts", f"{scratch}/rej")
    keys = ml.trade_prefix_keys(spark, tables)
    assert spark.read.parquet(f"{scratch}/rej").first().rejected == keys.where("prefix_key IS NULL").count()
    assert out.agg({"trades": "sum"}).first()[0] == keys.where("prefix_key IS NOT NULL").count()


def test_positions_table_from_commit_log(spark, root, scratch):
    tables = f"{root}/odd"
    target = f"{scratch}/positions"
    first = sorted(tuple(r) for r in ml.run_latest_commits(spark, tables, target).collect())
    again = sorted(tuple(r) for r in ml.run_latest_commits(spark, tables, target).collect())
    assert first == again == sorted(tuple(r) for r in ml.latest_commits(spark, tables).collect())


ORACLES_DECODED = {
    "decoded_messages": (ml.decoded_messages, ml.DECODED_MESSAGES_SQL),
    "trade_prefix_keys": (ml.trade_prefix_keys, ml.TRADE_PREFIX_KEYS_SQL),
    "trade_counts_by_prefix": (ml.trade_counts_by_prefix, ml.TRADE_COUNTS_BY_PREFIX_SQL),
    "trade_key_rejects": (ml.trade_key_rejects, ml.TRADE_KEY_REJECTS_SQL),
    "decoded_agent_bodies": (ml.decoded_agent_bodies, ml.DECODED_AGENT_BODIES_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES_DECODED))
def test_decoding_queries_match_expected_sql(spark, root, scale, name):
    job, sql = ORACLES_DECODED[name]
    tables = f"{root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_sql_decoder_matches_python_on_generated_bytes():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    con = duckdb.connect()
    expr = ml.utf8_decode_sql("b")

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(st.binary(max_size=12),
                              st.text(max_size=6).map(lambda t: t.encode("utf-8"))), min_size=1, max_size=4))
    def check(chunks):
        data = b"".join(chunks)
        got = con.execute(f"SELECT {expr} FROM (SELECT ?::BLOB AS b)", [data]).fetchone()[0]
        assert got == data.decode("utf-8", "replace")

    check()
