"""Visits, moves and peak load of stations, from enter and leave lines.

An event is a valid line with a real UTC time; lines equal in phone, time,
station and direction are one event.  Phones and stations are compared
exactly.  Long histories are cut into days that are sorted apart, so a phone
or station with a large share of all lines is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.operators.sequence import with_neighbours
from logfold.plans.stations import event_rejects, timed_events
from logfold.sources.sinks import write_with_quarantine
from logfold.sources.tables import read_table

DAY_SECONDS = 86400


def pair_visits(events: DataFrame) -> DataFrame:
    """One row per visit, and one per event without a partner.

    An enter directly followed by a leave of the same phone and station is a
    visit.  In one second, a leave comes before an enter.
    """
    events = events.withColumn("day", F.floor(F.col("at") / DAY_SECONDS))
    events = events.repartition("phone", "lac", "day").distinct()
    # the time, doubled, plus one for an enter: sorts events and tells their direction
    step = F.col("at") * 2 + F.col("enter").cast("int")
    linked = with_neighbours(events.withColumn("step", step), ["phone", "lac"], "day", ["step"], F.col("step"))
    left = F.when(F.pmod("after", F.lit(2)) == 0, F.floor(F.col("after") / 2))
    follows_enter = F.coalesce(F.pmod("before", F.lit(2)) == 1, F.lit(False))
    return linked.where(F.col("enter") | ~follows_enter).select(
        "phone", "lac", F.timestamp_seconds(F.when(F.col("enter"), F.col("at"))).alias("entered_at"),
        F.timestamp_seconds(F.when(F.col("enter"), left).otherwise(F.col("at"))).alias("left_at"),
        F.when(F.col("enter"), left - F.col("at")).alias("seconds"))


def count_moves(events: DataFrame) -> DataFrame:
    """Moves between stations: successive arrivals of a phone at different ones."""
    arrivals = events.where("enter").select("phone", "lac", "at", F.floor(F.col("at") / DAY_SECONDS).alias("day"))
    linked = with_neighbours(arrivals, ["phone"], "day", ["at", "lac"], F.col("lac"))
    per_phone = (linked.where(F.col("before") != F.col("lac"))
                 .groupBy(F.col("before").alias("from_lac"), F.col("lac").alias("to_lac"), "phone")
                 .agg(F.count("*").alias("moves")))
    return per_phone.groupBy("from_lac", "to_lac").agg(F.sum("moves").alias("moves"), F.count("*").alias("phones"))


def peak_load(visits: DataFrame) -> DataFrame:
    """Per station, the most phones present at once and the first time of that.

    Each day is summed up by itself; the phones left over from earlier days
    are added to its peak afterwards.
    """
    entered, left = F.unix_seconds("entered_at"), F.unix_seconds("left_at")
    changes = visits.where("seconds IS NOT NULL").select("lac", F.inline(F.array(
        F.struct(entered.alias("at"), F.lit(1).alias("change")), F.struct(left.alias("at"), F.lit(-1).alias("change")))))
    changes = changes.withColumn("day", F.floor(F.col("at") / DAY_SECONDS))
    until_now = (Window.partitionBy("lac", "day").orderBy("at")
                 .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    days = changes.withColumn("present", F.sum("change").over(until_now)).groupBy("lac", "day").agg(
        F.max(F.struct("present", (-F.col("at")).alias("earlier"))).alias("peak"), F.sum("change").alias("change"))
    earlier_days = Window.partitionBy("lac").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    present = F.col("peak.present") + F.coalesce(F.sum("change").over(earlier_days), F.lit(0))
    peaks = days.select("lac", F.struct(present.alias("present"), "peak.earlier").alias("peak"))
    return peaks.groupBy("lac").agg(F.max("peak").alias("peak")).select(
        "lac", F.col("peak.present").alias("peak_phones"), F.timestamp_seconds(-F.col("peak.earlier")).alias("peak_at"))


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timed_events(read_table(spark, tables_dir, "cell_log")).select("phone", "lac", "at", "enter")


def station_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits with start, end and length; events without a partner have no length."""
    return pair_visits(_events(spark, tables_dir))


def station_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, and by how many phones, one station was followed by another."""
    return count_moves(_events(spark, tables_dir))


def station_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest moment of every station with at least one complete visit."""
    return peak_load(station_visits(spark, tables_dir))


def run_station_visits(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write the visits, and the rejected lines with file and line number."""
    write_with_quarantine(station_visits(spark, tables_dir),
                          event_rejects(read_table(spark, tables_dir, "cell_log"), real_times=True),
                          f"{output_dir}/visits", f"{output_dir}/rejects")
    return spark.read.parquet(f"{output_dir}/visits")


# -------------------------------------------- expected-result SQL (DuckDB)

TIMED_EVENTS_SQL_CTE = r"""
WITH s AS (
  SELECT string_split(regexp_replace(regexp_replace(value, '\r$', ''), ',+$', ''), ',') AS f FROM cell_log
), e AS (
  SELECT DISTINCT f[1] AS phone, f[3] AS lac, f[4] = '1' AS enter, try_strptime(f[2], '%Y%m%d%H%M%S') AS ts
  FROM s WHERE len(f) >= 4 AND regexp_full_match(f[2], '[0-9]{14}') AND f[2][13:14] < '60'
    AND try_strptime(f[2], '%Y%m%d%H%M%S') IS NOT NULL
), n AS (
  SELECT *, lead(enter) OVER w AS next_enter, lead(ts) OVER w AS next_at, lag(enter) OVER w AS last_enter
  FROM e WINDOW w AS (PARTITION BY phone, lac ORDER BY ts, enter)
), visits AS (
  SELECT phone, lac, ts AS entered_at, CASE WHEN NOT next_enter THEN next_at END AS left_at FROM n WHERE enter
  UNION ALL
  SELECT phone, lac, NULL, ts FROM n WHERE NOT enter AND last_enter IS DISTINCT FROM true
)
"""

STATION_VISITS_SQL = TIMED_EVENTS_SQL_CTE + """
SELECT phone, lac, entered_at, left_at, (epoch(left_at) - epoch(entered_at))::BIGINT AS seconds FROM visits
"""

STATION_MOVES_SQL = TIMED_EVENTS_SQL_CTE + """
SELECT from_lac, lac AS to_lac, count(*) AS moves, count(DISTINCT phone) AS phones
FROM (SELECT phone, lac, lag(lac) OVER (PARTITION BY phone ORDER BY ts, lac) AS from_lac FROM e WHERE enter)
WHERE from_lac <> lac GROUP BY ALL
"""

STATION_PEAK_LOAD_SQL = TIMED_EVENTS_SQL_CTE + """
, c AS (
  SELECT lac, entered_at AS ts, 1 AS change FROM visits WHERE entered_at IS NOT NULL AND left_at IS NOT NULL
  UNION ALL
  SELECT lac, left_at, -1 FROM visits WHERE entered_at IS NOT NULL AND left_at IS NOT NULL
), p AS (
  SELECT lac, ts, sum(sum(change)) OVER (PARTITION BY lac ORDER BY ts) AS present FROM c GROUP BY lac, ts
)
SELECT lac, present::BIGINT AS peak_phones, ts AS peak_at FROM p
QUALIFY row_number() OVER (PARTITION BY lac ORDER BY present DESC, ts) = 1
"""
