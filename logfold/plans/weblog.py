"""Web-log jobs: request counts per exact URL and the top URLs of each host.

Lines are tab separated with the URL in field 1.  URLs are counted as exact
strings (case, ports and trailing '/' matter).  Each job counts first and
parses hosts afterwards, so the host pattern runs once per distinct URL per
task, not once per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.text import field, with_parts
from logfold.functions.timefmt import packed_epoch_seconds
from logfold.functions.urls import ascii_lower, url_host
from logfold.operators.aggregate import count_by, distinct_keys
from logfold.operators.rank import top_k_per_group
from logfold.sources.sinks import tuple_text, write_by_key, write_table
from logfold.sources.tables import read_table


def request_urls(lines: DataFrame) -> DataFrame:
    """``url`` of every line that has a field 1 (the empty URL included)."""
    parts = F.col("parts")
    return (with_parts(lines, "\t").where(F.size(parts) >= 2)
            .select(field(parts, 1).alias("url")))


def url_rejects(lines: DataFrame) -> DataFrame:
    """Lines without a URL field or without a host, with the reason."""
    parts = F.col("parts")
    host = url_host(field(parts, 1))
    reason = F.when(F.size(parts) < 2, F.lit("no_url")).when(host.isNull(), F.lit("no_host"))
    return (with_parts(lines, "\t").select("src_file", "line_no", "value", reason.alias("reason"))
                 .where(F.col("reason").isNotNull()))


def count_urls(lines: DataFrame) -> DataFrame:
    """``url, count`` per exact URL string."""
    return count_by(request_urls(lines), "url")


def rank_urls_per_host(url_counts: DataFrame, k: int = 2, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per host (and ``keys``), the ``k`` URLs with most requests, ties by URL."""
    with_host = (url_counts.withColumn("host", url_host("url"))
                           .where(F.col("host").isNotNull()))
    ranked = top_k_per_group(with_host, [*keys, "host"], [F.col("count").desc(), F.col("url")], k)
    return ranked.select(*keys, "host", "url", "count", F.col("rank").cast("int").alias("rank"))


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "url_log")


def url_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request count of every distinct URL string."""
    return count_urls(_log(spark, tables_dir))


def url_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host of each distinct URL (null when it has none)."""
    urls = request_urls(_log(spark, tables_dir)).distinct()
    return urls.select("url", url_host("url").alias("host"))


def distinct_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts, compared exactly."""
    hosts = count_urls(_log(spark, tables_dir)).select(url_host("url").alias("host"))
    return distinct_keys(hosts.where(F.col("host").isNotNull()), "host")


def host_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct URLs per host, host compared without ASCII case.

    Counting per URL first makes ``distinct_urls`` a plain row count per host.
    """
    counts = count_urls(_log(spark, tables_dir))
    with_host = (counts.select(ascii_lower(url_host("url")).alias("host"), "count")
                       .where(F.col("host").isNotNull()))
    return with_host.groupBy("host").agg(F.sum("count").alias("requests"),
                                         F.count(F.lit(1)).alias("distinct_urls"))


def top_urls_per_host(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` most requested URLs of each host."""
    return rank_urls_per_host(count_urls(_log(spark, tables_dir)), k)


def daily_top_urls_per_host(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """The ``k`` most requested URLs of each host on each UTC day."""
    lines = with_parts(_log(spark, tables_dir), "\t")
    parts = F.col("parts")
    time_text = field(parts, 0)
    day = F.when(packed_epoch_seconds(time_text).isNotNull(),
                 F.try_to_date(F.substring(time_text, 1, 8), "yyyyMMdd"))
    dated = (lines.where(F.size(parts) >= 2)
                  .select(day.alias("day"), field(parts, 1).alias("url"))
                  .where(F.col("day").isNotNull()))
    counts = dated.groupBy("day", "url").agg(F.count(F.lit(1)).alias("count"))
    return rank_urls_per_host(counts, k, keys=("day",))


def host_daily_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct URLs per UTC day and host (host without ASCII case).

    Lines need a 14-digit real UTC time in field 0 and a URL with a host.
    Counting per (day, URL) first makes ``distinct_urls`` a row count.
    """
    lines = with_parts(_log(spark, tables_dir), "\t")
    parts = F.col("parts")
    time_text = field(parts, 0)
    day = F.when(packed_epoch_seconds(time_text).isNotNull(),
                 F.try_to_date(F.substring(time_text, 1, 8), "yyyyMMdd"))
    per_url = (lines.where(F.size(parts) >= 2)
               .select(day.alias("day"), field(parts, 1).alias("url"))
               .where(F.col("day").isNotNull())
               .groupBy("day", "url").agg(F.count(F.lit(1)).alias("n")))
    with_host = (per_url.select("day", ascii_lower(url_host("url")).alias("host"), "n")
                        .where(F.col("host").isNotNull()))
    return with_host.groupBy("day", "host").agg(F.sum("n").alias("requests"),
                                                F.count(F.lit(1)).alias("distinct_urls"))


def url_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web-log lines without a URL field (``no_url``) or a host (``no_host``)."""
    return url_rejects(_log(spark, tables_dir))


def run_top_urls_per_host(spark: SparkSession, tables_dir: str, output_dir: str,
                          k: int = 2) -> DataFrame:
    """Rank, quarantine, and write one folder per host of ``(host,(url,count))`` lines."""
    lines = _log(spark, tables_dir)
    write_table(url_rejects(lines), f"{output_dir}/rejects")
    result = rank_urls_per_host(count_urls(lines), k)
    write_table(result, f"{output_dir}/top_urls")
    saved = spark.read.parquet(f"{output_dir}/top_urls")
    line = tuple_text("host", tuple_text("url", "count"))
    write_by_key(saved.withColumn("host_key", F.col("host")), f"{output_dir}/by_host",
                 "host_key", line)
    return saved


# -------------------------------------------- expected-result SQL (DuckDB)

URL_LOG_SQL_CTE = r"""
WITH p AS (
  SELECT src_file, line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f
  FROM url_log
), u AS (
  SELECT f[1] AS time_text, f[2] AS url, f[4] AS status,
         nullif(regexp_extract(f[2], '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '') AS host
  FROM p WHERE len(f) >= 2
)
"""

URL_COUNTS_SQL = URL_LOG_SQL_CTE + r"""
SELECT url, CAST(count(*) AS BIGINT) AS count FROM u GROUP BY url
"""

URL_HOSTS_SQL = URL_LOG_SQL_CTE + r"""
SELECT DISTINCT url, host FROM u
"""

DISTINCT_HOSTS_SQL = URL_LOG_SQL_CTE + r"""
SELECT DISTINCT host FROM u WHERE host IS NOT NULL
"""

HOST_REQUEST_COUNTS_SQL = URL_LOG_SQL_CTE + r"""
SELECT translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls
FROM u WHERE host IS NOT NULL
GROUP BY 1
"""

TOP_URLS_PER_HOST_SQL = URL_LOG_SQL_CTE + r"""
SELECT * FROM (
  SELECT host, url, count,
         CAST(row_number() OVER (PARTITION BY host ORDER BY count DESC, url) AS INTEGER) AS rank
  FROM (SELECT host, url, CAST(count(*) AS BIGINT) AS count FROM u WHERE host IS NOT NULL GROUP BY host, url))
WHERE rank <= 2
"""

DAILY_TOP_URLS_PER_HOST_SQL = URL_LOG_SQL_CTE + r"""
, d AS (
  SELECT CAST(try_strptime(time_text, '%Y%m%d%H%M%S') AS DATE) AS day, host, url FROM u
  WHERE regexp_full_match(time_text, '[0-9]{14}') AND host IS NOT NULL
)
SELECT * FROM (
  SELECT day, host, url, count,
         CAST(row_number() OVER (PARTITION BY day, host ORDER BY count DESC, url) AS INTEGER) AS rank
  FROM (SELECT day, host, url, CAST(count(*) AS BIGINT) AS count FROM d WHERE day IS NOT NULL
        GROUP BY day, host, url))
WHERE rank <= 2
"""

URL_LOG_REJECTS_SQL = r"""
SELECT src_file, line_no, value, reason FROM (
  SELECT src_file, line_no, value,
         CASE WHEN len(f) < 2 THEN 'no_url'
              WHEN nullif(regexp_extract(f[2], '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)', 1), '') IS NULL
              THEN 'no_host' END AS reason
  FROM (SELECT src_file, line_no, value,
               CASE WHEN value = '' THEN ['']
                    WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f
        FROM url_log))
WHERE reason IS NOT NULL
"""

HOST_DAILY_REQUESTS_SQL = URL_LOG_SQL_CTE + r"""
SELECT CAST(try_strptime(time_text, '%Y%m%d%H%M%S') AS DATE) AS day,
       translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls
FROM u
WHERE regexp_full_match(time_text, '[0-9]{14}') AND try_strptime(time_text, '%Y%m%d%H%M%S') IS NOT NULL
  AND host IS NOT NULL
GROUP BY 1, 2
"""
