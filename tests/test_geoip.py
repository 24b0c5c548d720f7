"""Address-range jobs: lookups, counts, rule checks and the database append."""

import datetime

import pytest

from logfold.functions.netaddr import ipv4_fold, ipv4_number, is_valid_ipv4
from logfold.operators.intervals import overlapping_pairs
from logfold.operators.range_join import range_lookup
from logfold.plans import geoip
from tests.oracle import assert_same, duck

ORACLES = {
    "parsed_ip_rules": (geoip.parsed_ip_rules, geoip.PARSED_IP_RULES_SQL),
    "access_ip_numbers": (geoip.access_ip_numbers, geoip.ACCESS_IP_NUMBERS_SQL),
    "access_provinces": (geoip.access_provinces, geoip.ACCESS_PROVINCES_SQL),
    "enrich_ips": (geoip.enrich_ips, geoip.ENRICH_IPS_SQL),
    "unmatched_addresses": (geoip.unmatched_addresses, geoip.UNMATCHED_ADDRESSES_SQL),
    "requests_by_province": (geoip.requests_by_province, geoip.REQUESTS_BY_PROVINCE_SQL),
    "hourly_requests_by_province": (geoip.hourly_requests_by_province,
                                    geoip.HOURLY_REQUESTS_BY_PROVINCE_SQL),
    "ip_rule_overlaps": (geoip.ip_rule_overlaps, geoip.IP_RULE_OVERLAPS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_expected_sql(spark, root, scale, name):
    job, sql = ORACLES[name]
    tables = f"{root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_address_conversions(spark):
    cases = ["1.2.3", "1.2.3.256", "120.55.185.61", "255.255.255.255", "010.0.0.1", " 1.2.3.4",
             "unknown", "", "::1", None]
    df = spark.createDataFrame([(c,) for c in cases], "a string")
    got = {r.a: (r.fold, r.valid, r.num) for r in df.select(
        "a", ipv4_fold("a").alias("fold"), is_valid_ipv4("a").alias("valid"),
        ipv4_number("a").alias("num")).collect()}
    assert got["1.2.3"] == (66051, False, None)
    assert got["1.2.3.256"] == (16909056, False, None)
    assert got["120.55.185.61"] == (2016917821, True, 2016917821)
    assert got["255.255.255.255"] == (4294967295, True, 4294967295)
    assert got["010.0.0.1"] == (167772161, True, 167772161)
    assert got[" 1.2.3.4"] == (None, False, None)
    assert got["unknown"][0] is None and got[""][0] is None and got[None] == (None, False, None)


# Rules and addresses below are made up for the test.
RULES = ["x|x|167772160|167772415|x|x|North", "x|x|167772672|167903231|x|x|South",
         "x|x|4294967295|4294967295|x|x|Edge"]
ADDRESSES = ["10.0.0.0", "10.0.0.255", "10.0.1.0", "10.0.2.0", "10.1.255.255",
             "255.255.255.255", "120.55.185.61"]


def _tables(spark, folder):
    def lines(rows, name):
        spark.createDataFrame([("f", i, v) for i, v in enumerate(rows)],
                              "src_file string, line_no bigint, value string") \
            .write.parquet(f"{folder}/{name}.parquet")
    lines(RULES, "ip_rules")
    lines([f"t|{a}|h" for a in ADDRESSES] + ["t"], "access_log")
    return folder


def test_boundaries_and_counts(spark, scratch):
    t = _tables(spark, scratch)
    prov = {r.line_no: r.province for r in geoip.access_provinces(spark, t).collect()}
    assert prov == {0: "North", 1: "North", 2: None, 3: "South", 4: "South", 5: "Edge", 6: None}
    counts = {r.location: r.counts for r in geoip.requests_by_province(spark, t).collect()}
    assert counts == {"North": 2, "South": 2, "Edge": 1, None: 2}


def test_range_lookup_is_a_hash_join(spark, scratch):
    t = _tables(spark, scratch)
    plan = geoip.access_provinces(spark, t)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "HashJoin" in plan


def test_range_lookup_equals_naive_join_without_broadcast(spark):
    ranges = spark.createDataFrame([(0, 99, "a"), (100, 100, "b"), (70000, 200000, "c"),
                                    (300000, 300010, "d")], "s bigint, e bigint, tag string")
    points = spark.range(0, 310000, 997).withColumnRenamed("id", "p")
    fast = range_lookup(points, ranges, "p", "s", "e", broadcast_bytes=0)
    naive = points.join(ranges, (points.p >= ranges.s) & (points.p <= ranges.e), "left")
    assert sorted(fast.select("p", "tag").collect()) == sorted(naive.select("p", "tag").collect())
    with pytest.raises(Exception):
        range_lookup(points, ranges, "p", "s", "e", on_miss="error").collect()


def test_overlapping_pairs_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(300):
        s = rnd.randrange(0, 5000)
        rows.append((i, s, s + rnd.choice([0, 1, 5, 50, 400, 3000])))
    rows.append((1000, 0, 10**6))  # one interval covering all others
    df = spark.createDataFrame(rows, "id bigint, s bigint, e bigint")
    got = sorted(tuple(r) for r in overlapping_pairs(df, "id", "s", "e", chunk=16).collect())
    want = sorted((min(a[0], b[0]), max(a[0], b[0])) for i, a in enumerate(rows) for b in rows[i + 1:]
                  if a[1] <= b[2] and b[1] <= a[2])
    assert got == want


def test_append_to_database_twice(spark, scratch):
    t = _tables(spark, scratch)
    url = "jdbc:derby:memory:geoip_append;create=true"
    day = datetime.date(2024, 3, 1)
    geoip.run_requests_by_province(spark, t, url, load_date=day, rejects_path=f"{scratch}/rej")
    geoip.run_requests_by_province(spark, t, url, load_date=day)
    back = spark.read.format("jdbc").option("url", url).option("dbtable", "local_info").load()
    rows = sorted((r.location or "", r.counts) for r in back.collect())
    assert len(rows) == 8 and rows.count(("North", 2)) == 2
    assert {r.accesse_date for r in back.collect()} == {day}
    assert spark.read.parquet(f"{scratch}/rej").count() == 1


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_reject_tables_sql(spark, root, scale):
    tables = f"{root}/{scale}"
    con = duck(tables)
    assert_same(geoip.access_log_rejects(spark, tables), con, geoip.ACCESS_LOG_REJECTS_SQL)
    assert_same(geoip.ip_rule_rejects(spark, tables), con, geoip.IP_RULE_REJECTS_SQL)


def test_counts_agree_on_broadcast_and_shuffled_paths(spark, root, monkeypatch):
    from logfold.operators import range_join
    tables = f"{root}/odd"
    broadcast = sorted(map(tuple, geoip.requests_by_province(spark, tables).collect()), key=repr)
    monkeypatch.setattr(range_join, "DEFAULT_BROADCAST_BYTES", 0)
    monkeypatch.setattr(range_join.prepare_ranges, "__defaults__", (16, 0))
    shuffled_df = geoip.requests_by_province(spark, tables)
    plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
    shuffled = sorted(map(tuple, shuffled_df.collect()), key=repr)
    assert broadcast == shuffled
    assert "partial_count" in plan


def test_rule_wider_than_the_address_space(spark):
    from logfold.operators.range_join import range_lookup
    rules = spark.createDataFrame([(0, 99, "a"), (100, 2**63 - 1, "b")], "low long, high long, name string")
    points = spark.createDataFrame([(7,), (2**32 - 1,)], "ip long")
    found = range_lookup(points, rules, "ip", "low", "high").collect()
    assert {(r.ip, r.name, r.high) for r in found} == {(7, "a", 99), (2**32 - 1, "b", 2**63 - 1)}
