"""Home and work, contacts, impossible moves, outages, keywords and address blocks against SQL and brute force."""

import ipaddress
import random

import pytest

from logfold.plans import address_blocks, movements, visits, words
from logfold.streaming import log_streams
from tests.oracle import duck


def land(spark, folder, **tables):
    for table, lines in tables.items():
        spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "src_file string, line_no long, value string") \
            .write.parquet(f"{folder}/{table}.parquet")


def test_long_visits_and_contacts(spark, scratch):
    # events made up for the test: p sleeps and works at A for a week (from a Monday) and meets q over midnight;
    # r leaves when p comes
    land(spark, scratch, cell_log=[
        "p,20240304000000,A,1", "p,20240311000000,A,0", "p,20240312090000,B,1", "p,20240312090010,B,0",
        "q,20240305235950,A,1", "q,20240306000010,A,0", "r,20240303230000,A,1", "r,20240304000000,A,0"])
    found = {r.phone: tuple(r)[1:] for r in movements.home_and_work_stations(spark, scratch).collect()}
    assert found == {"p": ("A", 7 * 8 * 3600, "B", 10), "q": ("A", 20, None, None), "r": ("A", 3600, None, None)}
    met = movements.phone_contacts(spark, scratch).collect()
    assert [(r.phone, r.seconds, r.stations, r.first_at.isoformat(), r.last_at.isoformat()) for r in met] == [
        ("q", 20, 1, "2024-03-05T23:59:50", "2024-03-06T00:00:10")]
    assert [r.phone for r in movements.contacts(visits.station_visits(spark, scratch), "q").collect()] == ["p"]


def test_too_fast_moves(spark, scratch):
    # events made up for the test: one degree at the equator is 111 km; C has a second position next to A
    land(spark, scratch, cell_sites=["lac,lon,lat", "A,0,0", "B,1.0,0\r", "C,50,0", "C,0.001,0", "D,x,0"], cell_log=[
        "p,20240301000000,A,1", "p,20240301000000,B,1", "p,20240301010000,A,0", "p,20240301010000,D,1", "p,20240301010100,C,1",
        "p,20240302000000,B,1", "p,20240302000100,A,1"])
    found = movements.impossible_moves(spark, scratch).collect()
    assert sorted((r.from_lac, r.to_lac, round(r.km)) for r in found) == [("A", "B", 111), ("B", "A", 111)]


def smallest_blocks(ranges):
    nets = [n for a, b in ranges for n in ipaddress.summarize_address_range(ipaddress.IPv4Address(a), ipaddress.IPv4Address(b))]
    return {str(n) for n in ipaddress.collapse_addresses(nets)}


def blocks_by_key(df):
    found = {}
    for key, block in df.collect():
        assert block not in found.setdefault(key, set())
        found[key].add(block)
    return found


def test_address_blocks_of_random_ranges(spark):
    rng = random.Random(3)
    ranges = {"all": [(0, 5), (6, (1 << 32) - 1)], "one": [(7, 7)], "": [((1 << 24) - 1, 5 << 24)]}
    for key in "abcd":
        ranges[key] = []
        for _ in range(60):
            start = rng.randrange(1 << 32)
            ranges[key].append((start, min((1 << 32) - 1, start + rng.randrange(1 << rng.randrange(1, 31)))))
    ranges["near"] = [(a, a + rng.randrange(9)) for a in rng.choices(range(300), k=40)]
    rows = spark.createDataFrame([(k, a, b) for k, rs in ranges.items() for a, b in rs], "k string, first long, last long")
    assert blocks_by_key(address_blocks.address_blocks(rows, "k")) == {k: smallest_blocks(rs) for k, rs in ranges.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_address_blocks_of_provinces(spark, root, scale, scratch):
    ranges = {}
    for (line,) in duck(f"{root}/{scale}").execute("SELECT value FROM ip_rules").fetchall():
        f = line.rstrip("|").split("|")
        if len(f) >= 7 and f[2].isdigit() and f[3].isdigit() and int(f[2]) <= int(f[3]) < 1 << 32:
            ranges.setdefault(f[6], []).append((int(f[2]), int(f[3])))
    found = address_blocks.run_province_address_blocks(spark, f"{root}/{scale}", f"{scratch}/out")
    assert blocks_by_key(found) == {k: smallest_blocks(rs) for k, rs in ranges.items()}


def test_last_station_of_late_lines_over_restarts(spark, scratch):
    # events made up for the test, landed newest first in three runs; the last run repeats an old line
    schema = "src_file string, line_no long, value string"
    runs = [["p,20240302000000,B,0", "q,20240301000000,A,1"], ["p,20240301000000,A,1", "q,bad,A,1"],
            ["p,20240302000000,C,1", "p,20240302000000,D,1", "p,20240301000000,A,1"]]
    seen = []
    for n, lines in enumerate(runs):
        spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        log_streams.run_last_stations(spark.readStream.schema(schema).parquet(f"{scratch}/in"), f"{scratch}/ckpt",
                                      f"{scratch}/out", f"{scratch}/rejects")
        seen.append({r.phone: (r.lac, r.present) for r in log_streams.last_station_result(spark, f"{scratch}/out").collect()})
    assert seen == [{"p": ("B", False), "q": ("A", True)}] * 2 + [{"p": ("C", True), "q": ("A", True)}]
    assert [r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()] == ["bad_time"]


def test_copied_sightings_are_found_in_order(spark, capsys):
    rows = [("p", lac, at) for lac, at in (("A", 10), ("B", 20), ("B", 20), ("A", 86_400), ("A", 86_400), ("B", 86_401))]
    events = spark.createDataFrame(rows + rows[:1], "phone string, lac string, at long")
    positions = spark.createDataFrame([("A", [(0.0, 0.0)]), ("B", [(9.0, 0.0)])],
                                      "lac string, positions array<struct<lon double, lat double>>")
    found = movements.too_fast(events, positions)
    assert sorted((r.from_lac, r.to_lac, r.to_at.timestamp()) for r in found.collect()) == [("A", "B", 20), ("A", "B", 86_401)]
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out       # a table of all sightings would fill a task's memory


def test_stations_are_sorted_by_number_in_the_order_of_their_names(spark, capsys):
    # sightings made up for the test: one phone at five stations in one second, one of them without a position
    lacs = ["é", "b", "B", "10", "9"]
    events = spark.createDataFrame([("p", lac, 5) for lac in [*lacs, "b", "x", None]], "phone string, lac string, at long")
    positions = spark.createDataFrame([(lac, [(float(i), 0.0)]) for i, lac in enumerate(lacs)],
                                      "lac string, positions array<struct<lon double, lat double>>")
    found = movements.too_fast(events, positions)
    assert sorted((r.from_lac, r.to_lac) for r in found.collect()) == [("10", "9"), ("9", "B"), ("B", "b"), ("b", "é")]
    found.explain()
    sorts = [line for line in capsys.readouterr().out.splitlines() if "Sort [phone" in line]
    assert sorts and not any("lac" in line for line in sorts)       # names would be shuffled with every sighting
