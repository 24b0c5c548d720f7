"""Where phones live and work, whom they met, and moves that cannot be true.

Built on the visits and events of ``logfold.plans.visits``: phones and stations
are compared exactly, repeated lines change nothing, and all times are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.text import strip_cr, split_fields
from logfold.operators.rank import with_position
from logfold.operators.relational import broadcast_if_small, join_dimension
from logfold.operators.sequence import with_neighbours
from logfold.plans.stations import timed_events
from logfold.plans.visits import DAY_SECONDS, TIMED_EVENTS_SQL_CTE, station_visits
from logfold.sources.tables import read_table

HOUR = 3600
EARTH_RADIUS_KM = 6371.0


def complete_visits(visits: DataFrame) -> DataFrame:
    """Visits with both times: ``phone, lac, start, end`` in epoch seconds."""
    return visits.where("seconds IS NOT NULL").select(
        "phone", "lac", F.unix_seconds("entered_at").alias("start"), F.unix_seconds("left_at").alias("end"))

# ------------------------------------------------------- home and work


def night_seconds_until(at: Column) -> Column:
    """Seconds between 22:00 and 06:00 from a fixed midnight up to ``at``."""
    second = F.pmod(at, F.lit(DAY_SECONDS))
    today = F.least(second, F.lit(6 * HOUR)) + F.greatest(second - 22 * HOUR, F.lit(0))
    return F.floor(at / DAY_SECONDS) * (8 * HOUR) + today


def working_seconds_until(at: Column) -> Column:
    """Seconds between 09:00 and 17:00, Monday to Friday, from a fixed Monday up to ``at``."""
    day = F.floor(at / DAY_SECONDS) + 3     # 1 January 1970 was a Thursday
    weekday = F.pmod(day, F.lit(7))
    today = F.least(F.greatest(F.pmod(at, F.lit(DAY_SECONDS)) - 9 * HOUR, F.lit(0)), F.lit(8 * HOUR))
    full_days = F.floor(day / 7) * 5 + F.least(weekday, F.lit(5))
    return full_days * (8 * HOUR) + F.when(weekday < 5, today).otherwise(0)


def home_and_work(visits: DataFrame) -> DataFrame:
    """Each phone's station of most night seconds, and of the others that of most working seconds.

    A visit of any length is measured by two differences, not day by day.
    """
    start, end = F.col("start"), F.col("end")
    totals = complete_visits(visits).groupBy("phone", "lac").agg(
        F.sum(night_seconds_until(end) - night_seconds_until(start)).alias("night"),
        F.sum(working_seconds_until(end) - working_seconds_until(start)).alias("working"))
    home = F.min(F.when(F.col("night") > 0, F.struct((-F.col("night")).alias("rank"), "lac")))
    totals = totals.withColumn("home", home.over(Window.partitionBy("phone")))
    can_be_work = (F.col("working") > 0) & ~F.col("lac").eqNullSafe(F.col("home.lac"))
    found = totals.groupBy("phone").agg(
        F.first("home").alias("home"),
        F.min(F.when(can_be_work, F.struct((-F.col("working")).alias("rank"), "lac"))).alias("work"))
    return found.select("phone", F.col("home.lac").alias("home_lac"), (-F.col("home.rank")).alias("home_seconds"),
                        F.col("work.lac").alias("work_lac"), (-F.col("work.rank")).alias("work_seconds"))


def home_and_work_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and workplace of every phone with a complete visit."""
    return home_and_work(station_visits(spark, tables_dir))

# ------------------------------------------------------------ contacts


def by_day(visits: DataFrame) -> DataFrame:
    """Visits cut at midnight, with their ``day``; visits without length have no row."""
    first, last = F.floor(F.col("start") / DAY_SECONDS), F.floor((F.col("end") - 1) / DAY_SECONDS)
    days = visits.where("start < end").withColumn("day", F.explode(F.sequence(first, last)))
    return days.select("phone", "lac", "day", F.greatest("start", F.col("day") * DAY_SECONDS).alias("start"),
                       F.least("end", (F.col("day") + 1) * DAY_SECONDS).alias("end"))


def most_frequent_visitor(visits: DataFrame) -> str | None:
    """The phone with the most visits, the least string among ties; None without visits."""
    top = visits.groupBy("phone").count().orderBy(F.desc("count"), "phone").first()
    return top and top.phone


def contacts(visits: DataFrame, phone: str | None = None) -> DataFrame:
    """Phones that were at a station together with ``phone``: how long, at how many stations, first and last.

    Without ``phone`` the most frequent visitor is traced.  Visits meet only
    those of the same station and day.
    """
    visits = complete_visits(visits)
    phone = most_frequent_visitor(visits) if phone is None else phone
    days = by_day(visits)
    traced = days.where(F.col("phone") == F.lit(phone)).select(
        "lac", "day", F.col("start").alias("traced_start"), F.col("end").alias("traced_end"))
    together = days.where(F.col("phone") != F.lit(phone)).join(broadcast_if_small(traced), ["lac", "day"]).select(
        "phone", "lac", F.greatest("start", "traced_start").alias("start"), F.least("end", "traced_end").alias("end"))
    return together.where("start < end").groupBy("phone").agg(
        F.sum(F.col("end") - F.col("start")).alias("seconds"), F.count_distinct("lac").alias("stations"),
        F.timestamp_seconds(F.min("start")).alias("first_at"), F.timestamp_seconds(F.max("end")).alias("last_at"))


def phone_contacts(spark: SparkSession, tables_dir: str, phone: str | None = None) -> DataFrame:
    """Contacts of one phone, by default of the one with the most visits."""
    return contacts(station_visits(spark, tables_dir), phone)

# ---------------------------------------------------- impossible moves


def site_positions(lines: DataFrame) -> DataFrame:
    """``lac`` and its ``positions`` (lon, lat in degrees), from lines whose coordinates are decimal numbers."""
    parts = lines.select(split_fields(strip_cr("value"), ",").alias("parts"))
    lon, lat = F.get("parts", F.lit(1)), F.get("parts", F.lit(2))
    number = F.lit(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    numbers = parts.where(F.regexp_like(lon, number) & F.regexp_like(lat, number))
    return numbers.groupBy(F.get("parts", F.lit(0)).alias("lac")).agg(F.collect_set(
        F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))).alias("positions"))


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance on a sphere between two positions, by the haversine formula."""
    lat_a, lat_b = F.radians(a["lat"]), F.radians(b["lat"])
    half_lat, half_lon = (lat_b - lat_a) / 2, F.radians(b["lon"] - a["lon"]) / 2
    chord = F.sin(half_lat) * F.sin(half_lat) + F.cos(lat_a) * F.cos(lat_b) * F.sin(half_lon) * F.sin(half_lon)
    return F.asin(F.sqrt(F.least(chord, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def too_fast(events: DataFrame, positions: DataFrame, max_kmh: float = 1000.0) -> DataFrame:
    """Successive sightings of a phone whose stations are too far apart for the time between.

    ``positions`` has one row for each station; of several positions the
    closest ones count.
    """
    # stations are sorted and compared by numbers, which follow the order of their names and are shorter
    stations = with_position(positions, [F.col("lac")], "station").checkpoint()
    known = join_dimension(events.select("phone", "lac", "at"), stations.select("lac", "station"), "lac").select("phone", "station", "at")
    # copies of a sighting follow each other, so the order that finds neighbours finds them too
    in_order = Window.partitionBy("phone", "day").orderBy("at", "station")
    days = known.withColumn("day", F.floor(F.col("at") / DAY_SECONDS)).withColumns(
        {"last_at": F.lag("at").over(in_order), "last_station": F.lag("station").over(in_order)})
    copied = F.col("at").eqNullSafe(F.col("last_at")) & F.col("station").eqNullSafe(F.col("last_station"))
    sightings = days.where(~copied).drop("last_at", "last_station")
    linked = with_neighbours(sightings, ["phone"], "day", ["at", "station"], F.struct("station", "at"))
    moves = linked.where(F.col("before.station") != F.col("station")).select(
        "phone", F.col("before.station").alias("from_station"), F.col("before.at").alias("from_at"),
        F.col("station").alias("to_station"), F.col("at").alias("to_at"))
    for side in ("from", "to"):
        moves = join_dimension(moves, stations.select(
            F.col("station").alias(f"{side}_station"), F.col("lac").alias(f"{side}_lac"),
            F.col("positions").alias(f"{side}_positions")), f"{side}_station")
    distances = F.transform("from_positions", lambda a: F.array_min(
        F.transform("to_positions", lambda b: great_circle_km(a, b))))
    moves = moves.withColumn("km", F.array_min(distances))
    return moves.where(F.col("km") * HOUR > (F.col("to_at") - F.col("from_at")) * max_kmh).select(
        "phone", "from_lac", F.timestamp_seconds("from_at").alias("from_at"),
        "to_lac", F.timestamp_seconds("to_at").alias("to_at"), "km")


def impossible_moves(spark: SparkSession, tables_dir: str, max_kmh: float = 1000.0) -> DataFrame:
    """Moves of phones faster than ``max_kmh``: a cloned card, or a station with a wrong position."""
    return too_fast(timed_events(read_table(spark, tables_dir, "cell_log")),
                    site_positions(read_table(spark, tables_dir, "cell_sites")), max_kmh)


# -------------------------------------------- expected-result SQL (DuckDB)

HOME_AND_WORK_SQL = TIMED_EVENTS_SQL_CTE + """
, v AS (SELECT phone, lac, entered_at AS a, left_at AS b FROM visits WHERE entered_at IS NOT NULL AND left_at IS NOT NULL
), days AS (
  SELECT *, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS day FROM v
), parts AS (
  SELECT phone, lac, a, b, day, day AS s, day + INTERVAL 6 HOUR AS e, 'night' AS kind FROM days
  UNION ALL SELECT phone, lac, a, b, day, day + INTERVAL 22 HOUR, day + INTERVAL 24 HOUR, 'night' FROM days
  UNION ALL SELECT phone, lac, a, b, day, day + INTERVAL 9 HOUR, day + INTERVAL 17 HOUR, 'work' FROM days WHERE isodow(day) < 6
), t AS (
  SELECT phone, lac, kind, sum(epoch(least(b, e)) - epoch(greatest(a, s)))::BIGINT AS n
  FROM parts WHERE least(b, e) > greatest(a, s) GROUP BY ALL
), home AS (
  SELECT * FROM t WHERE kind = 'night' QUALIFY row_number() OVER (PARTITION BY phone ORDER BY n DESC, lac) = 1
), work AS (
  SELECT t.* FROM t LEFT JOIN home USING (phone) WHERE t.kind = 'work' AND t.lac IS DISTINCT FROM home.lac
  QUALIFY row_number() OVER (PARTITION BY phone ORDER BY t.n DESC, t.lac) = 1
)
SELECT phone, home.lac AS home_lac, home.n AS home_seconds, work.lac AS work_lac, work.n AS work_seconds
FROM (SELECT DISTINCT phone FROM v) LEFT JOIN home USING (phone) LEFT JOIN work USING (phone)
"""

PHONE_CONTACTS_SQL = TIMED_EVENTS_SQL_CTE + """
, v AS (SELECT phone, lac, entered_at AS a, left_at AS b FROM visits WHERE entered_at IS NOT NULL AND left_at IS NOT NULL
), traced AS (SELECT phone FROM v GROUP BY phone ORDER BY count(*) DESC, phone LIMIT 1
), pairs AS (
  SELECT o.phone, o.lac, greatest(o.a, m.a) AS s, least(o.b, m.b) AS e
  FROM v o JOIN v m ON o.lac = m.lac AND o.phone <> m.phone AND greatest(o.a, m.a) < least(o.b, m.b)
  WHERE m.phone = (SELECT phone FROM traced)
)
SELECT phone, sum(epoch(e) - epoch(s))::BIGINT AS seconds, count(DISTINCT lac) AS stations, min(s) AS first_at, max(e) AS last_at
FROM pairs GROUP BY phone
"""

IMPOSSIBLE_MOVES_SQL = TIMED_EVENTS_SQL_CTE + r"""
, sites AS (
  SELECT DISTINCT f[1] AS lac, f[2]::DOUBLE AS lon, f[3]::DOUBLE AS lat
  FROM (SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM cell_sites)
  WHERE regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
), seen AS (
  SELECT DISTINCT phone, lac, ts FROM e WHERE lac IN (SELECT lac FROM sites)
), moves AS (
  SELECT phone, lag(lac) OVER w AS from_lac, lag(ts) OVER w AS from_at, lac AS to_lac, ts AS to_at
  FROM seen WINDOW w AS (PARTITION BY phone ORDER BY ts, lac)
), far AS (
  SELECT m.*, min(2 * 6371 * asin(sqrt(least(1, power(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2))))) AS km
  FROM moves m JOIN sites a ON a.lac = from_lac JOIN sites b ON b.lac = to_lac WHERE from_lac <> to_lac GROUP BY ALL
)
SELECT phone, from_lac, from_at, to_lac, to_at, km FROM far WHERE km * 3600 > 1000 * (epoch(to_at) - epoch(from_at))
"""
