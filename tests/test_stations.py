"""Station jobs against their DuckDB statements and small hand-made inputs."""

import pytest
from pyspark.sql import functions as F

from logfold.plans import stations
from tests.oracle import assert_same, duck

ORACLES = {
    "signed_cell_events": (stations.signed_cell_events, stations.SIGNED_CELL_EVENTS_SQL),
    "cell_log_rejects": (stations.cell_log_rejects, stations.CELL_LOG_REJECTS_SQL),
    "dwell_by_phone_station": (stations.dwell_by_phone_station, stations.DWELL_BY_PHONE_STATION_SQL),
    "parsed_cell_sites": (stations.parsed_cell_sites, stations.PARSED_CELL_SITES_SQL),
    "dwell_with_coordinates": (stations.dwell_with_coordinates, stations.DWELL_WITH_COORDINATES_SQL),
    "top_stations_per_phone": (stations.top_stations_per_phone, stations.TOP_STATIONS_PER_PHONE_SQL),
    "top_stations_by_seconds": (stations.top_stations_by_seconds, stations.TOP_STATIONS_BY_SECONDS_SQL),
    "top_dwell_per_phone": (stations.top_dwell_per_phone, stations.TOP_DWELL_PER_PHONE_SQL),
    "unknown_station_visits": (stations.unknown_station_visits, stations.UNKNOWN_STATION_VISITS_SQL),
    "station_visitor_counts": (stations.station_visitor_counts, stations.STATION_VISITOR_COUNTS_SQL),
    "late_cell_events": (stations.late_cell_events, stations.LATE_CELL_EVENTS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_expected_sql(spark, root, scale, name):
    job, sql = ORACLES[name]
    tables = f"{root}/{scale}"
    assert_same(job(spark, tables), duck(tables), sql)


# Station events and sites below are made up for the test, dirty lines included.
EVENTS = [
    "u1,20240101082400,A,1", "u1,20240101170000,A,0", "u1,20240101180000,B,1",
    "u1,20240101231200,B,0", "u1,20240101070000,C,1", "u1,20240101071000,C,0",
    "u2,20240101082500,A,1", "u2,20240101180000,A,0", "u2,20240101181000,B,1",
    "u2,20240101235000,B,0", "u2,20240102000000,X,1", "u2,20240102230000,X,0",
    "u3,20240101235900,A,1", "u3,20240102000100,A,0", "u3,20240102010000,B,1",
    "u3,20240102090000,B,0",
    # odd lines: CR ending, extra field, short, bad time, empty, flag 2
    "u4,20240101000000,A,1\r", "u4,20240101000100,A,0,-70", "u5,20240101", "u5,x1,A,1", "",
    "u6,20240101000000,B,2",
]
SITES = ["A,116.10,40.10", "B,116.20,40.20,ignored", "C,116.30,40.30", "D,1"]


def _tables(spark, folder):
    def rows(lines, f):
        return [(f, i, v) for i, v in enumerate(lines)]
    spark.createDataFrame(rows(EVENTS, "lac/2024-01-02/c.log"), "src_file string, line_no bigint, value string") \
        .write.parquet(f"{folder}/cell_log.parquet")
    spark.createDataFrame(rows(SITES, "sites/a.csv"), "src_file string, line_no bigint, value string") \
        .write.parquet(f"{folder}/cell_sites.parquet")
    return folder


def test_top_stations_small(spark, scratch):
    t = _tables(spark, scratch)
    got = {(r.phone, r.rank): (r.lac, r.dwell) for r in stations.top_stations_per_phone(spark, t).collect()}
    assert got[("u1", 1)] == ("A", 87600) and got[("u1", 2)] == ("B", 51200)
    assert got[("u2", 1)] == ("A", 97500) and got[("u2", 2)] == ("B", 54000)
    assert got[("u3", 1)] == ("A", 764200) and got[("u3", 2)] == ("B", 80000)
    secs = {(r.phone, r.rank): (r.lac, r.dwell) for r in stations.top_stations_by_seconds(spark, t).collect()}
    assert secs[("u3", 1)] == ("B", 28800) and secs[("u3", 2)] == ("A", 120)
    assert secs[("u1", 1)] == ("A", 30960)
    top = {(r.phone, r.rank): (r.lac, r.dwell) for r in stations.top_dwell_per_phone(spark, t).collect()}
    assert top[("u2", 1)] == ("X", 230000)


def test_rejects_and_nested(spark, scratch):
    t = _tables(spark, scratch)
    rej = {r.line_no: r.reason for r in stations.cell_log_rejects(spark, t).collect()}
    assert rej == {18: "short", 19: "bad_time", 20: "empty"}
    nested = {r.phone: r.stations for r in stations.top_stations_nested(spark, t).collect()}
    assert [s.rank for s in nested["u1"]] == [1, 2]
    assert nested["u1"][0].lac == "A" and nested["u1"][0].dwell == 87600
    signed = {r.line_no: r.signed_time for r in stations.signed_cell_events(spark, t).collect()}
    assert signed[16] == -20240101000000 and signed[17] == 20240101000100 and signed[21] == 20240101000000


def test_top_k_plan_limits_groups_early(spark, root):
    plan = stations.top_dwell_per_phone(spark, f"{root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_run_top_stations_writes_table_and_quarantine(spark, scratch):
    t = _tables(spark, f"{scratch}/in")
    out = stations.run_top_stations(spark, t, f"{scratch}/out")
    # three phones with two known stations each, u4 and u6 with one
    assert out.count() == 8
    assert spark.read.parquet(f"{scratch}/out/rejects").where(F.col("reason") == "empty").count() == 1


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_nested_and_site_rejects_sql(spark, root, scale):
    tables = f"{root}/{scale}"
    con = duck(tables)
    assert_same(stations.top_stations_nested(spark, tables), con, stations.TOP_STATIONS_NESTED_SQL)
    assert_same(stations.cell_site_rejects(spark, tables), con, stations.CELL_SITE_REJECTS_SQL)


def test_approximate_station_queries_within_bounds(spark, root):
    import math
    tables = f"{root}/sf0.01"
    exact = {r.lac: r.phones for r in stations.signed_cell_events(spark, tables)
             .groupBy("lac").agg(F.count_distinct("phone").alias("phones")).collect()}
    approx = {r.lac: r.phones for r in stations.approx_station_visitors(spark, tables).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    dwell = stations.dwell_totals(stations.signed_event_seconds(
        spark.read.parquet(f"{tables}/cell_log.parquet")))
    known = {r.lac for r in stations.parsed_cell_sites(spark, tables).collect()}
    values = {}
    for r in dwell.collect():
        if r.lac in known:
            values.setdefault(r.lac, []).append(r.dwell)
    got = {r.lac: r for r in stations.approx_station_dwell_quantiles(spark, tables).collect()}
    assert set(got) == set(values)
    for lac, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[lac].phones == n
        for q, v in ((0.5, got[lac].p50), (0.9, got[lac].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_top_stations_from_line_frames(spark, scratch):
    t = _tables(spark, scratch)
    ev = spark.read.parquet(f"{t}/cell_log.parquet")
    sites = spark.read.parquet(f"{t}/cell_sites.parquet")
    plain = {(r.phone, r.rank): r.dwell for r in stations.top_stations(ev, sites).collect()}
    secs = {(r.phone, r.rank): r.dwell for r in stations.top_stations(ev, sites, time_format="yyyyMMddHHmmss").collect()}
    assert plain[("u1", 1)] == 87600 and secs[("u1", 1)] == 30960
    with pytest.raises(ValueError):
        stations.top_stations(ev, sites, time_format="epoch")


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_daily_top_stations_sql(spark, root, scale):
    tables = f"{root}/{scale}"
    assert_same(stations.top_stations_by_day(spark, tables), duck(tables), stations.TOP_STATIONS_BY_DAY_SQL)


def test_unreal_times_are_rejected(spark):
    # made-up lines: second 60 and 30 February among good ones
    times = ["20240301120059", "20240301120060", "20240230120000", "20240301120100"]
    lines = spark.createDataFrame([("f", i, f"p,{t},A,1") for i, t in enumerate(times)],
                                  "src_file string, line_no bigint, value string")
    assert stations.signed_event_seconds(lines).count() == 2
    rejects = stations.event_rejects(lines, real_times=True).collect()
    assert {(r.line_no, r.reason) for r in rejects} == {(1, "unreal_time"), (2, "unreal_time")}
