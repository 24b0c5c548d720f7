"""Station visits, moves, peak load and access sessions against SQL and small inputs."""

import random

import pytest
from pyspark.sql import functions as F

from logfold.operators.sequence import with_neighbours
from logfold.plans import sessions, stations, visits
from tests.oracle import assert_same, duck

JOBS = {
    "station_visits": (visits.station_visits, visits.STATION_VISITS_SQL),
    "station_moves": (visits.station_moves, visits.STATION_MOVES_SQL),
    "station_peak_load": (visits.station_peak_load, visits.STATION_PEAK_LOAD_SQL),
    "access_sessions": (sessions.access_sessions, sessions.ACCESS_SESSIONS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_expected_sql(spark, root, scale, name):
    job, sql = JOBS[name]
    assert_same(job(spark, f"{root}/{scale}"), duck(f"{root}/{scale}"), sql)


def test_neighbours_across_blocks(spark):
    rng = random.Random(5)
    values = {k: sorted(rng.sample(range(1000), 40)) for k in "ab"} | {"c": [7]}
    rows = spark.createDataFrame([(k, v, v // 50) for k, vs in values.items() for v in vs], "k string, v long, block long")
    got = {(r.k, r.v): (r.before, r.after) for r in with_neighbours(rows, ["k"], "block", ["v"], F.col("v")).collect()}
    assert got == {(k, v): (vs[i - 1] if i else None, vs[i + 1] if i + 1 < len(vs) else None)
                   for k, vs in values.items() for i, v in enumerate(vs)}


def test_sessions_over_midnight_and_at_the_limit(spark):
    # requests made up for the test
    lines = ["20240301235000000|a|h|/1|-|-", "20240302002000000|a|h|/1|-|-", "20240302005000001|a|h|/2|-|-", "x|a|h|/3"]
    rows = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "src_file string, line_no long, value string")
    got = sorted((r.started_at.isoformat(), r.requests, r.pages) for r in sessions.sessions(sessions.timed_requests(rows)).collect())
    assert got == [("2024-03-01T23:50:00", 2, 1), ("2024-03-02T00:50:00.001000", 1, 1)]


def test_visits_are_written_with_their_rejects(spark, scratch):
    # events made up for the test: a visit over midnight, one without an end, an unreal date
    lines = ["p,20240301235900,A,1", "p,20240302000100,A,0", "p,20240302000100,A,1", "p,20240230000000,A,1"]
    spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "src_file string, line_no long, value string") \
        .write.parquet(f"{scratch}/cell_log.parquet")
    written = visits.run_station_visits(spark, scratch, f"{scratch}/out")
    assert sorted(r.seconds or 0 for r in written.collect()) == [0, 120]
    assert [(r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/out/rejects").collect()] == [(3, "unreal_time")]


def test_days_before_1970(spark, scratch):
    # events made up for the test: a visit on the last day of 1969 and one over midnight
    lines = ["p,19691231100001,A,1", "p,19691231100101,A,0", "p,19691231235901,B,1", "p,19700101000101,B,0"]
    for table, rows in {"cell_log": lines, "cell_sites": ["A,1,1", "B,2,2"]}.items():
        spark.createDataFrame([("f", i, v) for i, v in enumerate(rows)], "src_file string, line_no long, value string") \
            .write.parquet(f"{scratch}/{table}.parquet")
    found = visits.station_visits(spark, scratch).collect()
    assert sorted((r.lac, r.seconds) for r in found) == [("A", 60), ("B", 120)]
    days = stations.top_stations_by_day(spark, scratch).collect()
    assert sorted((r.day.isoformat(), r.lac, r.dwell) for r in days) == [
        ("1969-12-31", "A", 60), ("1969-12-31", "B", 59), ("1970-01-01", "B", 61)]
