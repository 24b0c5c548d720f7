"""Phone/station jobs: where each phone stays longest.

Input lines are ``phone,time,lac,flag``: flag ``1`` means the phone entered
station ``lac`` at ``time`` and anything else means it left.  The dwell of a
phone at a station is the *signed sum* of its event times (entries count
negative, departures positive), so a visit with both events contributes
``leave - enter`` and an unmatched event leaves a huge total; events are
not paired or repaired.  With packed ``yyyyMMddHHmmss`` times the default
dwell is not in seconds; ``top_stations_by_seconds`` converts to epoch
seconds first.

Every job validates every line: a line needs four fields and an all-digit
time; the rest go to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.text import field, is_digits, strip_cr, with_parts
from logfold.functions.timefmt import packed_date, packed_epoch_seconds
from logfold.operators.aggregate import nest_ranked
from logfold.operators.rank import top_k_per_group
from logfold.operators.relational import join_dimension
from logfold.sources.sinks import write_table, write_with_quarantine
from logfold.sources.tables import read_table

# ---------------------------------------------------------------- parsing


def classify_events(lines: DataFrame) -> DataFrame:
    """Every event line with its fields and a reject reason (null if valid).

    Reasons: ``empty`` (nothing after dropping one trailing CR), ``short``
    (fewer than four fields) and ``bad_time`` (field 1 not all ASCII digits).
    """
    split = with_parts(lines, ",", strip_cr("value"))
    parts = F.col("parts")
    empty = (F.size(parts) == 1) & (field(parts, 0) == "")
    reason = (F.when(empty, F.lit("empty"))
               .when(F.size(parts) < 4, F.lit("short"))
               .when(~is_digits(field(parts, 1)), F.lit("bad_time")))
    return split.select("src_file", "line_no", "value",
                        field(parts, 0).alias("phone"),
                        field(parts, 1).alias("time_text"),
                        field(parts, 2).alias("lac"),
                        field(parts, 3).alias("flag"),
                        reason.alias("reason"))


def event_rejects(lines: DataFrame, real_times: bool = False) -> DataFrame:
    """Quarantine rows: ``src_file, line_no, value, reason``.

    Jobs that need real date-times set ``real_times``, which also rejects
    lines whose time is not one (``unreal_time``).
    """
    events = classify_events(lines)
    if real_times:
        unreal = F.col("reason").isNull() & packed_epoch_seconds("time_text").isNull()
        events = events.withColumn("reason", F.when(unreal, "unreal_time").otherwise(F.col("reason")))
    return (events.where(F.col("reason").isNotNull())
            .select("src_file", "line_no", "value", "reason"))


def signed_events(lines: DataFrame, enter_flag: str = "1") -> DataFrame:
    """Valid event lines as typed rows with their signed time.

    ``signed_time`` is ``-time`` when the flag is exactly ``enter_flag`` and
    ``+time`` otherwise.
    """
    ev = classify_events(lines).where(F.col("reason").isNull())
    time = F.col("time_text").try_cast("bigint")
    enter = F.col("flag") == enter_flag
    return ev.select("src_file", "line_no", "phone", "lac",
                     time.alias("time"), enter.alias("enter"),
                     F.when(enter, -time).otherwise(time).alias("signed_time"))


def timed_events(lines: DataFrame, enter_flag: str = "1") -> DataFrame:
    """Valid lines whose time is a real UTC ``yyyyMMddHHmmss``, as epoch seconds ``at``.

    The time comes from a generator, so that filters and sums read it instead
    of building it again.
    """
    ev = classify_events(lines).where(F.col("reason").isNull())
    return (ev.select("src_file", "line_no", "phone", "lac", (F.col("flag") == enter_flag).alias("enter"),
                      F.explode(F.array(packed_epoch_seconds("time_text"))).alias("at"))
              .where(F.col("at").isNotNull()))


def signed_event_seconds(lines: DataFrame, enter_flag: str = "1") -> DataFrame:
    """Events with a real time, signed in epoch seconds."""
    return timed_events(lines, enter_flag).select(
        "src_file", "line_no", "phone", "lac",
        F.when(F.col("enter"), -F.col("at")).otherwise(F.col("at")).alias("signed_time"))


def site_lines(lines: DataFrame) -> DataFrame:
    """Station lines with ``lac, lon, lat`` as written, plus a reject flag."""
    parts = F.col("parts")
    return with_parts(lines, ",", strip_cr("value")).select(
                        "src_file", "line_no", "value",
                        field(parts, 0).alias("lac"), field(parts, 1).alias("lon"),
                        field(parts, 2).alias("lat"),
                        (F.size(parts) >= 3).alias("usable"))


def parse_sites(lines: DataFrame) -> DataFrame:
    """Station coordinate rows from lines with at least three fields.

    The header line and repeated lines are kept like any other line: a
    station listed twice yields two candidate rows in the joins below.
    """
    return (site_lines(lines).where("usable")
            .select("src_file", "line_no", "lac", "lon", "lat"))


def site_rejects(lines: DataFrame) -> DataFrame:
    """Station lines with fewer than three fields."""
    return (site_lines(lines).where(~F.col("usable"))
            .select("src_file", "line_no", "value", F.lit("short").alias("reason")))

# ----------------------------------------------------------- aggregation


def dwell_totals(events: DataFrame) -> DataFrame:
    """``phone, lac, dwell, events``: signed sum and line count per pair."""
    return events.groupBy("phone", "lac").agg(
        F.sum("signed_time").alias("dwell"), F.count(F.lit(1)).alias("events"))


def with_coordinates(dwell: DataFrame, sites: DataFrame) -> DataFrame:
    """Inner join on the exact station code; each matching site line is a row.

    The site list is broadcast when its counted size is small and shuffled
    with the dwell totals otherwise.
    """
    return (join_dimension(dwell, sites.select("lac", "lon", "lat"), "lac")
            .select("phone", "lac", "lon", "lat", "dwell"))


def rank_known_stations(dwell: DataFrame, sites: DataFrame, k: int = 2) -> DataFrame:
    """Per phone, the ``k`` known stations with the largest dwell.

    The join comes before the ranking so that an unknown station never takes
    a slot.  Ties: station code, then longitude and latitude text.
    """
    joined = with_coordinates(dwell, sites)
    ranked = top_k_per_group(joined, ["phone"],
                             [F.col("dwell").desc(), F.col("lac"), F.col("lon"), F.col("lat")], k)
    return ranked.select("phone", "lac", "lon", "lat", "dwell",
                         F.col("rank").cast("int").alias("rank"))


def top_stations(event_lines: DataFrame, site_lines_df: DataFrame, k: int = 2,
                 time_format: str | None = None) -> DataFrame:
    """Each phone's ``k`` known stations by dwell, from raw event and site lines.

    ``time_format=None`` sums the times as plain integers;
    ``"yyyyMMddHHmmss"`` reads them as UTC wall-clock times and sums epoch
    seconds.
    """
    if time_format is None:
        events = signed_events(event_lines)
    elif time_format == "yyyyMMddHHmmss":
        events = signed_event_seconds(event_lines)
    else:
        raise ValueError("time_format must be None or 'yyyyMMddHHmmss'")
    return rank_known_stations(dwell_totals(events), parse_sites(site_lines_df), k)


def rank_all_stations(dwell: DataFrame, k: int = 2) -> DataFrame:
    """Per phone, the ``k`` stations with the largest dwell, known or not."""
    ranked = top_k_per_group(dwell, ["phone"], [F.col("dwell").desc(), F.col("lac")], k)
    return ranked.select("phone", "lac", "dwell", F.col("rank").cast("int").alias("rank"))

# ------------------------------------------------------------ path jobs


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def signed_cell_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, signed event rows of every valid ``cell_log`` line."""
    return signed_events(_lines(spark, tables_dir, "cell_log"))


def cell_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``cell_log`` line that cannot be parsed, with its reason."""
    return event_rejects(_lines(spark, tables_dir, "cell_log"))


def dwell_by_phone_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed dwell and event count per (phone, station)."""
    return dwell_totals(signed_cell_events(spark, tables_dir))


def parsed_cell_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station table from ``cell_sites``."""
    return parse_sites(_lines(spark, tables_dir, "cell_sites"))


def dwell_with_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwell totals of known stations with their coordinates."""
    return with_coordinates(dwell_by_phone_station(spark, tables_dir),
                            parsed_cell_sites(spark, tables_dir))


def top_stations_per_phone(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Each phone's ``k`` known stations with the largest signed dwell."""
    return rank_known_stations(dwell_by_phone_station(spark, tables_dir),
                               parsed_cell_sites(spark, tables_dir), k)


def top_stations_by_day(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Each phone's ``k`` known stations with the longest stay per UTC day, in seconds.

    Days are cut at midnight: a stay that is still open at the end of a day
    counts up to midnight, and the leave line of the next day counts from it.
    """
    events = timed_events(_lines(spark, tables_dir, "cell_log"))
    enter, second = F.col("enter"), F.pmod("at", F.lit(86400))
    stays = events.groupBy("phone", F.date_from_unix_date(F.floor(F.col("at") / 86400).cast("int")).alias("day"), "lac").agg(
        F.sum(F.when(enter, -second).otherwise(second)).alias("dwell"),
        F.max(F.when(enter, second)).alias("entered"), F.max(F.when(~enter, second)).alias("left"))
    open_end = F.col("entered") > F.coalesce("left", F.lit(-1))
    stays = stays.select("phone", "day", "lac", (F.col("dwell") + F.when(open_end, 86400).otherwise(0)).alias("dwell"))
    known = join_dimension(stays, parsed_cell_sites(spark, tables_dir).select("lac", "lon", "lat"), "lac")
    ranked = top_k_per_group(known, ["phone", "day"], [F.col("dwell").desc(), F.col("lac"), F.col("lon"), F.col("lat")], k)
    return ranked.select("phone", "day", "lac", "lon", "lat", "dwell", F.col("rank").cast("int").alias("rank"))


def top_stations_by_seconds(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Like ``top_stations_per_phone`` with times read as UTC and dwell in seconds."""
    events = signed_event_seconds(_lines(spark, tables_dir, "cell_log"))
    return rank_known_stations(dwell_totals(events), parsed_cell_sites(spark, tables_dir), k)


def top_dwell_per_phone(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Each phone's ``k`` largest dwell totals, with no station lookup."""
    return rank_all_stations(dwell_by_phone_station(spark, tables_dir), k)


def top_stations_nested(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """One row per phone with its ranked stations as an ordered list."""
    ranked = top_stations_per_phone(spark, tables_dir, k)
    return nest_ranked(ranked, ["phone"], ["rank", "lac", "lon", "lat", "dwell"], "stations")


def unknown_station_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station codes used by events but missing from the site list.

    Events are reduced to one row per station before the anti-join, so the
    join sees stations, not events.
    """
    events = signed_cell_events(spark, tables_dir)
    per_station = events.groupBy("lac").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("phone").alias("phones"))
    sites = parsed_cell_sites(spark, tables_dir).select("lac")
    return join_dimension(per_station, sites, "lac", "left_anti").select("lac", "events", "phones")


def station_visitor_counts(spark: SparkSession, tables_dir: str, enter_flag: str = "1") -> DataFrame:
    """Per station, distinct phones that entered it and the number of entries."""
    entries = signed_cell_events(spark, tables_dir).where(F.col("enter"))
    return entries.groupBy("lac").agg(F.count_distinct("phone").alias("phones"),
                                      F.count(F.lit(1)).alias("enters"))


def cell_site_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station lines too short to give a position, for a quarantine table."""
    return site_rejects(_lines(spark, tables_dir, "cell_sites"))


def approx_station_visitors(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct phones per station from mergeable HLL sketches.

    Each task keeps one sketch per station (at most ``2**lg_k`` small
    registers; a short exact list while the station has few phones), and
    sketches merge across tasks.  With ``lg_k=14`` the relative standard
    error is about 0.8%, and small counts are exact.
    """
    events = signed_cell_events(spark, tables_dir)
    return events.groupBy("lac").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("p"), "phone"), lg_k)).cast("double").alias("phones"))


def approx_station_dwell_quantiles(spark: SparkSession, tables_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of per-phone dwell seconds.

    ``percentile_approx`` keeps a bounded quantile summary per station; its
    rank error is at most ``n / accuracy``.  ``phones`` is exact.
    """
    events = signed_event_seconds(_lines(spark, tables_dir, "cell_log"))
    dwell = dwell_totals(events)
    known = parsed_cell_sites(spark, tables_dir).select("lac").distinct()
    per_station = join_dimension(dwell, known, "lac", "left_semi")
    q = F.percentile_approx("dwell", [0.5, 0.9], accuracy)
    return (per_station.groupBy("lac")
            .agg(F.count(F.lit(1)).alias("phones"), q.alias("_q"))
            .select("lac", "phones", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def late_cell_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines by event date and days until their arrival folder's date.

    Files land as ``lac/<yyyy-MM-dd arrival date>/...``.  Lines are counted
    per (file, event day text) first, so dates are parsed once per group
    rather than once per line.
    """
    ev = classify_events(_lines(spark, tables_dir, "cell_log")).where(F.col("reason").isNull())
    per_file_day = ev.groupBy("src_file", F.substring("time_text", 1, 8).alias("day_text")).agg(
        F.count(F.lit(1)).alias("n"))
    arrival = F.try_to_date(F.regexp_extract("src_file", r"(?:^|/)lac/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1),
                            "yyyy-MM-dd")
    dated = per_file_day.select(packed_date("day_text").alias("event_date"),
                                arrival.alias("arrival"), "n")
    return (dated.where(F.col("event_date").isNotNull() & F.col("arrival").isNotNull())
            .groupBy("event_date",
                     F.datediff("arrival", "event_date").cast("int").alias("lag_days"))
            .agg(F.sum("n").alias("lines")))

# ------------------------------------------------------ jobs with output


def run_top_stations(spark: SparkSession, tables_dir: str, output_dir: str, k: int = 2) -> DataFrame:
    """Validate, rank and write: result table and quarantine table.

    Writes ``<output_dir>/top_stations`` and ``<output_dir>/rejects`` (file
    and line number of every rejected line, with its reason).
    """
    lines = _lines(spark, tables_dir, "cell_log")
    write_table(event_rejects(lines), f"{output_dir}/rejects")
    result = top_stations_per_phone(spark, tables_dir, k)
    write_table(result, f"{output_dir}/top_stations")
    return spark.read.parquet(f"{output_dir}/top_stations")

def run_top_stations_by_day(spark: SparkSession, tables_dir: str, output_dir: str, k: int = 2) -> DataFrame:
    """Write each phone's daily top stations and the lines rejected on the way."""
    write_with_quarantine(top_stations_by_day(spark, tables_dir, k),
                          event_rejects(_lines(spark, tables_dir, "cell_log"), real_times=True),
                          f"{output_dir}/top_stations_by_day", f"{output_dir}/rejects")
    return spark.read.parquet(f"{output_dir}/top_stations_by_day")


def run_with_rejects(spark: SparkSession, tables_dir: str, job, output_path: str,
                     rejects_path: str) -> DataFrame:
    """Run a station query and write its result and the rejected event lines.

    ``job`` is any query of this module taking ``(spark, tables_dir)``, for
    example ``signed_cell_events`` or ``dwell_by_phone_station``.
    """
    write_with_quarantine(job(spark, tables_dir), cell_log_rejects(spark, tables_dir),
                          output_path, rejects_path)
    return spark.read.parquet(output_path)


def run_parsed_cell_sites(spark: SparkSession, tables_dir: str, output_path: str,
                          rejects_path: str) -> DataFrame:
    """Write the typed station table and its short lines."""
    write_with_quarantine(parsed_cell_sites(spark, tables_dir), cell_site_rejects(spark, tables_dir),
                          output_path, rejects_path)
    return spark.read.parquet(output_path)


# -------------------------------------------- expected-result SQL (DuckDB)
# Independent statements of what the station queries return, written for
# DuckDB over the raw line tables registered as views.  Tests compare the
# Spark jobs with them.

TOP_STATIONS_BY_DAY_SQL = r"""
WITH e AS (
  SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM cell_log
), v AS (
  SELECT f[1] AS phone, f[3] AS lac, f[4] = '1' AS entering, try_strptime(f[2], '%Y%m%d%H%M%S') AS ts
  FROM e WHERE len(f) >= 4 AND regexp_full_match(f[2], '[0-9]{14}') AND f[2][13:14] < '60'
), d AS (
  SELECT phone, ts::DATE AS day, lac,
         sum(CASE WHEN entering THEN -s ELSE s END)
         + CASE WHEN max(s) FILTER (entering) > coalesce(max(s) FILTER (NOT entering), -1) THEN 86400 ELSE 0 END AS dwell
  FROM (SELECT *, epoch(ts)::BIGINT % 86400 AS s FROM v WHERE ts IS NOT NULL) GROUP BY ALL
), c AS (
  SELECT string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM cell_sites
)
SELECT phone, day, lac, c.f[2] AS lon, c.f[3] AS lat, dwell::BIGINT AS dwell,
       row_number() OVER (PARTITION BY phone, day ORDER BY dwell DESC, lac, c.f[2], c.f[3])::INTEGER AS rank
FROM d JOIN c ON c.f[1] = lac AND len(c.f) >= 3
QUALIFY rank <= 2
"""

CELL_EVENTS_SQL_CTE = r"""
WITH ev_lines AS (
  SELECT src_file, line_no, value, regexp_replace(value, '\r$', '') AS v FROM cell_log
), ev_split AS (
  SELECT src_file, line_no, value, v,
         CASE WHEN v = '' THEN ['']
              WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS f
  FROM ev_lines
), ev AS (
  SELECT src_file, line_no, f[1] AS phone, f[2] AS time_text, f[3] AS lac, f[4] AS flag,
         TRY_CAST(f[2] AS BIGINT) AS time
  FROM ev_split WHERE len(f) >= 4 AND regexp_full_match(f[2], '[0-9]+')
), sites AS (
  SELECT s[1] AS lac, s[2] AS lon, s[3] AS lat FROM (
    SELECT CASE WHEN v = '' THEN ['']
                WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS s
    FROM (SELECT regexp_replace(value, '\r$', '') AS v FROM cell_sites))
  WHERE len(s) >= 3
)
"""

SIGNED_CELL_EVENTS_SQL = CELL_EVENTS_SQL_CTE + r"""
SELECT src_file, line_no, phone, lac, time, flag = '1' AS enter,
       CASE WHEN flag = '1' THEN -time ELSE time END AS signed_time
FROM ev
"""

CELL_LOG_REJECTS_SQL = CELL_EVENTS_SQL_CTE + r"""
SELECT src_file, line_no, value,
       CASE WHEN v = '' THEN 'empty' WHEN len(f) < 4 THEN 'short' ELSE 'bad_time' END AS reason
FROM ev_split
WHERE v = '' OR len(f) < 4 OR NOT coalesce(regexp_full_match(f[2], '[0-9]+'), false)
"""

DWELL_BY_PHONE_STATION_SQL = CELL_EVENTS_SQL_CTE + r"""
SELECT phone, lac, CAST(sum(CASE WHEN flag = '1' THEN -time ELSE time END) AS BIGINT) AS dwell,
       CAST(count(*) AS BIGINT) AS events
FROM ev GROUP BY phone, lac
"""

PARSED_CELL_SITES_SQL = r"""
SELECT src_file, line_no, s[1] AS lac, s[2] AS lon, s[3] AS lat FROM (
  SELECT src_file, line_no,
         CASE WHEN v = '' THEN ['']
              WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS s
  FROM (SELECT src_file, line_no, regexp_replace(value, '\r$', '') AS v FROM cell_sites))
WHERE len(s) >= 3
"""

DWELL_WITH_COORDINATES_SQL = CELL_EVENTS_SQL_CTE + r"""
, dwell AS (
  SELECT phone, lac, sum(CASE WHEN flag = '1' THEN -time ELSE time END) AS dwell
  FROM ev GROUP BY phone, lac)
SELECT d.phone, d.lac, s.lon, s.lat, CAST(d.dwell AS BIGINT) AS dwell
FROM dwell d JOIN sites s ON d.lac = s.lac
"""

TOP_STATIONS_PER_PHONE_SQL = CELL_EVENTS_SQL_CTE + r"""
, dwell AS (
  SELECT phone, lac, sum(CASE WHEN flag = '1' THEN -time ELSE time END) AS dwell
  FROM ev GROUP BY phone, lac)
SELECT * FROM (
  SELECT d.phone, d.lac, s.lon, s.lat, CAST(d.dwell AS BIGINT) AS dwell,
         CAST(row_number() OVER (PARTITION BY d.phone ORDER BY d.dwell DESC, d.lac, s.lon, s.lat) AS INTEGER) AS rank
  FROM dwell d JOIN sites s ON d.lac = s.lac) WHERE rank <= 2
"""

TOP_STATIONS_BY_SECONDS_SQL = CELL_EVENTS_SQL_CTE + r"""
, secs AS (
  SELECT phone, lac, flag,
         epoch(try_strptime(time_text, '%Y%m%d%H%M%S')::TIMESTAMP)::BIGINT AS t
  FROM ev WHERE regexp_full_match(time_text, '[0-9]{14}')
    AND try_strptime(time_text, '%Y%m%d%H%M%S') IS NOT NULL
), dwell AS (
  SELECT phone, lac, sum(CASE WHEN flag = '1' THEN -t ELSE t END) AS dwell FROM secs GROUP BY phone, lac
)
SELECT * FROM (
  SELECT d.phone, d.lac, s.lon, s.lat, CAST(d.dwell AS BIGINT) AS dwell,
         CAST(row_number() OVER (PARTITION BY d.phone ORDER BY d.dwell DESC, d.lac, s.lon, s.lat) AS INTEGER) AS rank
  FROM dwell d JOIN sites s ON d.lac = s.lac) WHERE rank <= 2
"""

TOP_DWELL_PER_PHONE_SQL = CELL_EVENTS_SQL_CTE + r"""
, dwell AS (
  SELECT phone, lac, sum(CASE WHEN flag = '1' THEN -time ELSE time END) AS dwell FROM ev GROUP BY phone, lac)
SELECT * FROM (
  SELECT phone, lac, CAST(dwell AS BIGINT) AS dwell,
         CAST(row_number() OVER (PARTITION BY phone ORDER BY dwell DESC, lac) AS INTEGER) AS rank
  FROM dwell) WHERE rank <= 2
"""

UNKNOWN_STATION_VISITS_SQL = CELL_EVENTS_SQL_CTE + r"""
SELECT lac, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT phone) AS BIGINT) AS phones
FROM ev WHERE lac NOT IN (SELECT lac FROM sites WHERE lac IS NOT NULL)
GROUP BY lac
"""

STATION_VISITOR_COUNTS_SQL = CELL_EVENTS_SQL_CTE + r"""
SELECT lac, CAST(count(DISTINCT phone) AS BIGINT) AS phones, CAST(count(*) AS BIGINT) AS enters
FROM ev WHERE flag = '1' GROUP BY lac
"""

LATE_CELL_EVENTS_SQL = CELL_EVENTS_SQL_CTE + r"""
, dated AS (
  SELECT try_strptime(substr(time_text, 1, 8), '%Y%m%d')::DATE AS event_date,
         try_strptime(regexp_extract(src_file, '(?:^|/)lac/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), '%Y-%m-%d')::DATE AS arrival
  FROM ev WHERE regexp_full_match(substr(time_text, 1, 8), '[0-9]{8}')
)
SELECT event_date, CAST(arrival - event_date AS INTEGER) AS lag_days, CAST(count(*) AS BIGINT) AS lines
FROM dated WHERE event_date IS NOT NULL AND arrival IS NOT NULL
GROUP BY event_date, lag_days
"""

TOP_STATIONS_NESTED_SQL = """
SELECT phone, list({'rank': rank, 'lac': lac, 'lon': lon, 'lat': lat, 'dwell': dwell} ORDER BY rank) AS stations
FROM (""" + TOP_STATIONS_PER_PHONE_SQL + """) GROUP BY phone
"""

CELL_SITE_REJECTS_SQL = r"""
SELECT src_file, line_no, value, 'short' AS reason FROM (
  SELECT src_file, line_no, value,
         CASE WHEN v = '' THEN ['']
              WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS s
  FROM (SELECT src_file, line_no, value, regexp_replace(value, '\r$', '') AS v FROM cell_sites))
WHERE len(s) < 3
"""
