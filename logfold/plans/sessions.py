"""Sessions of client addresses in the site access log.

A session ends when the address's next request comes more than thirty
minutes later.  Every day of an address is cut into pieces first, and only
the pieces are joined over days, so a shared gateway is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.functions.text import field, is_digits, with_parts
from logfold.functions.timefmt import packed_timestamp
from logfold.sources.tables import read_table

DAY_MILLIS = 86_400_000


def timed_requests(lines: DataFrame) -> DataFrame:
    """``address, at, page`` of lines with a real ``yyyyMMddHHmmssSSS`` UTC time.

    ``at`` is in epoch milliseconds; ``page`` (host and path) is null where
    the line lacks one of them.
    """
    parts = F.col("parts")
    text = field(parts, 0)
    millis = F.unix_millis(packed_timestamp(text)) + F.substring(text, 15, 3).try_cast("int")
    at = F.when((F.length(text) == 17) & is_digits(text), millis)
    return (with_parts(lines, "|").where(F.size(parts) >= 2)
            .select(field(parts, 1).alias("address"), F.explode(F.array(at)).alias("at"),
                    F.when(F.size(parts) >= 4, F.struct(field(parts, 2).alias("host"), field(parts, 3).alias("path")))
                    .alias("page"))
            .where(F.col("at").isNotNull()))


def sessions(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session: its first and last request, their number and the distinct pages."""
    gap = gap_minutes * 60_000
    requests = requests.withColumn("day", F.floor(F.col("at") / DAY_MILLIS))
    in_day = Window.partitionBy("address", "day").orderBy("at")
    before = F.lag("at").over(in_day)
    starts = requests.withColumn("start", F.when(before.isNull() | (F.col("at") - before > gap), F.col("at")))
    pieces = starts.withColumn("piece", F.max("start").over(in_day))
    per_page = pieces.groupBy("address", "day", "piece", "page").agg(
        F.count("*").alias("requests"), F.max("at").alias("last"))

    # a piece continues the one before if the gap between them is short enough
    of_address = Window.partitionBy("address").orderBy("piece")
    ends = per_page.groupBy("address", "day", "piece").agg(F.max("last").alias("last"))
    last = F.lag("last").over(of_address)
    ends = ends.withColumn("start", F.when(last.isNull() | (F.col("piece") - last > gap), F.col("piece")))
    started = ends.select("address", "day", "piece", F.max("start").over(of_address).alias("started"))

    pages = per_page.join(started, ["address", "day", "piece"]).groupBy("address", "started", "page").agg(
        F.sum("requests").alias("requests"), F.max("last").alias("last"))
    return pages.groupBy("address", "started").agg(
        F.max("last").alias("last"), F.sum("requests").alias("requests"), F.count("page").alias("pages")).select(
        "address", F.timestamp_millis("started").alias("started_at"), F.timestamp_millis("last").alias("ended_at"),
        "requests", "pages")


def access_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of every client address, as written in the access log."""
    return sessions(timed_requests(read_table(spark, tables_dir, "access_log")))


# -------------------------------------------- expected-result SQL (DuckDB)

ACCESS_SESSIONS_SQL = r"""
WITH s AS (
  SELECT string_split(regexp_replace(value, '\|+$', ''), '|') AS f FROM access_log
), r AS (
  SELECT f[2] AS address, CASE WHEN len(f) >= 4 THEN (f[3], f[4]) END AS page,
         try_strptime(f[1][1:14], '%Y%m%d%H%M%S') + to_milliseconds(f[1][15:17]::INTEGER) AS ts
  FROM s WHERE len(f) >= 2 AND regexp_full_match(f[1], '[0-9]{17}') AND f[1][13:14] < '60'
), g AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY address ORDER BY ts) > INTERVAL 30 MINUTE, true) AS fresh
  FROM r WHERE ts IS NOT NULL
), n AS (
  SELECT *, sum(fresh::INTEGER) OVER (PARTITION BY address ORDER BY ts ROWS UNBOUNDED PRECEDING) AS nth FROM g
)
SELECT address, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests, count(DISTINCT page) AS pages
FROM n GROUP BY address, nth
"""
