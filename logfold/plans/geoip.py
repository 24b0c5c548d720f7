"""Address-range jobs: which region each access-log client address is in.

Rules are pipe-separated lines with the inclusive range start and end as
integers in fields 2 and 3 and region text in fields 4 to 10 (continent,
country, province, city, district, ISP, area code).  Access-log lines are
pipe separated with the dotted client address in field 1.

Lookups use the bucketed range join of ``logfold.operators.range_join``.
Counting jobs look requests up map-side when the rule table is small enough
to broadcast, and otherwise aggregate by address number before a shuffled
lookup, so the join sees distinct addresses rather than requests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.netaddr import ipv4_fold, ipv4_number, is_valid_ipv4
from logfold.functions.text import field, is_digits, with_parts
from logfold.functions.timefmt import packed_timestamp
from logfold.operators.intervals import overlapping_pairs
from logfold.operators.range_join import lookup_prepared, prepare_ranges, range_lookup
from logfold.operators.relational import with_load_date
from logfold.sources.jdbc import append_jdbc
from logfold.sources.sinks import write_with_quarantine
from logfold.sources.tables import read_table

RULE_TEXT_FIELDS = {"continent": 4, "country": 5, "province": 6, "city": 7,
                    "district": 8, "isp": 9, "area_code": 10}

# ---------------------------------------------------------------- parsing


def classify_rules(lines: DataFrame) -> DataFrame:
    """Every rule line with its typed range and a ``valid`` flag.

    Valid: at least seven fields, fields 2 and 3 only ASCII digits that fit
    64 bits, and start <= end.
    """
    parts = F.col("parts")
    start = F.when(is_digits(field(parts, 2)), field(parts, 2).try_cast("bigint"))
    end = F.when(is_digits(field(parts, 3)), field(parts, 3).try_cast("bigint"))
    cols = [field(parts, i).alias(name) for name, i in RULE_TEXT_FIELDS.items()]
    typed = with_parts(lines, "|").select(
        "src_file", "line_no", "value", start.alias("ip_start"), end.alias("ip_end"),
        *cols, F.size(parts).alias("_fields"))
    valid = ((F.col("_fields") >= 7) & F.col("ip_start").isNotNull() & F.col("ip_end").isNotNull()
             & (F.col("ip_start") <= F.col("ip_end")))
    return typed.withColumn("valid", F.coalesce(valid, F.lit(False))).drop("_fields")


def parse_rules(lines: DataFrame) -> DataFrame:
    """Valid rules: ``line_no, ip_start, ip_end`` and the region text fields."""
    return classify_rules(lines).where("valid").drop("valid", "src_file", "value")


def rule_rejects(lines: DataFrame) -> DataFrame:
    """Malformed rule lines, for a quarantine table."""
    return classify_rules(lines).where(~F.col("valid")).select("src_file", "line_no", "value")


def access_addresses(lines: DataFrame) -> DataFrame:
    """``src_file, line_no, time_text, address`` of lines with a field 1."""
    parts = F.col("parts")
    return (with_parts(lines, "|").where(F.size(parts) >= 2)
                 .select("src_file", "line_no", field(parts, 0).alias("time_text"),
                         field(parts, 1).alias("address")))


def access_rejects(lines: DataFrame) -> DataFrame:
    """Access-log lines without an address field."""
    parts = F.col("parts")
    return with_parts(lines, "|").where(F.size(parts) < 2).select("src_file", "line_no", "value")


def lookup(points: DataFrame, rules: DataFrame, point: str = "ip_number",
           fields: tuple[str, ...] = ("province",)) -> DataFrame:
    """Left range lookup keeping ``ip_start``, ``ip_end`` and ``fields``."""
    ranges = rules.select("ip_start", "ip_end", *fields)
    return range_lookup(points, ranges, point, "ip_start", "ip_end", on_miss="null")


def count_by_region(access: DataFrame, rules: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Requests per (``keys``, province).

    With a broadcastable rule table each request is looked up where it is
    read and only per-province partial counts are shuffled.  Otherwise the
    requests are first reduced to one row per address number, so the
    shuffled join sees distinct addresses instead of requests (a gateway
    address carrying much of the traffic becomes one row per task).
    """
    numbers = access.select(*keys, ipv4_number("address").alias("ip_number"))
    bucketed, small = prepare_ranges(rules.select("ip_start", "ip_end", "province"),
                                     "ip_start", "ip_end")
    if small:
        located = lookup_prepared(numbers, bucketed, "ip_number", "ip_start", "ip_end")
        return (located.groupBy(*keys, F.col("province").alias("location"))
                       .agg(F.count(F.lit(1)).alias("counts")))
    per_number = numbers.groupBy(*keys, "ip_number").agg(F.count(F.lit(1)).alias("n"))
    located = lookup_prepared(per_number, bucketed, "ip_number", "ip_start", "ip_end")
    return (located.groupBy(*keys, F.col("province").alias("location"))
                   .agg(F.sum("n").alias("counts")))

# ------------------------------------------------------------ path jobs


def _access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access_addresses(read_table(spark, tables_dir, "access_log"))


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rules(read_table(spark, tables_dir, "ip_rules"))


def access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log lines without an address field, for a quarantine table."""
    return access_rejects(read_table(spark, tables_dir, "access_log"))


def ip_rule_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed rule lines, for a quarantine table."""
    return rule_rejects(read_table(spark, tables_dir, "ip_rules"))


def parsed_ip_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rule table: ``line_no, ip_start, ip_end, country, province, city``."""
    return _rules(spark, tables_dir).select("line_no", "ip_start", "ip_end", "country",
                                            "province", "city")


def access_ip_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address as its shift-and-or fold, with strict validity."""
    return _access(spark, tables_dir).select(
        "src_file", "line_no", "address", ipv4_fold("address").alias("ip_number"),
        is_valid_ipv4("address").alias("valid"))


def access_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province of the matching rule for every access line (null if none)."""
    points = _access(spark, tables_dir).select(
        "src_file", "line_no", ipv4_number("address").alias("ip_number"))
    located = lookup(points, _rules(spark, tables_dir))
    return located.select("src_file", "line_no", "ip_number", "province",
                          F.col("ip_start").isNotNull().alias("matched"))


def enrich_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole matching rule record attached to every access line."""
    points = _access(spark, tables_dir).select(
        "src_file", "line_no", "address", ipv4_number("address").alias("ip_number"))
    located = lookup(points, _rules(spark, tables_dir), fields=tuple(RULE_TEXT_FIELDS))
    return located.select("src_file", "line_no", "address",
                          F.col("ip_start").alias("rule_start"), F.col("ip_end").alias("rule_end"),
                          *RULE_TEXT_FIELDS)


def unmatched_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses no rule places, with ``invalid`` or ``no_rule`` and their request count."""
    per_address = (_access(spark, tables_dir).groupBy("address")
                   .agg(F.count(F.lit(1)).alias("requests"))
                   .withColumn("ip_number", ipv4_number("address")))
    located = lookup(per_address, _rules(spark, tables_dir))
    reason = F.when(F.col("ip_number").isNull(), F.lit("invalid")).otherwise(F.lit("no_rule"))
    return (located.where(F.col("ip_start").isNull())
                   .select("address", reason.alias("reason"), "requests"))


def requests_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per province (``location``; null for unplaced addresses)."""
    return count_by_region(_access(spark, tables_dir), _rules(spark, tables_dir))


def hourly_requests_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC hour of access time and province."""
    access = _access(spark, tables_dir).withColumn("hour", packed_timestamp("time_text", 10))
    counts = count_by_region(access.where(F.col("hour").isNotNull()), _rules(spark, tables_dir),
                             keys=("hour",))
    return counts.select("hour", "location", "counts")


def ip_rule_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed rule lines and every pair of overlapping well-formed rules."""
    rules = classify_rules(read_table(spark, tables_dir, "ip_rules"))
    malformed = rules.where(~F.col("valid")).select(
        F.col("line_no").alias("line_a"), F.lit(None).cast("bigint").alias("line_b"),
        F.lit("malformed").alias("problem"))
    pairs = overlapping_pairs(rules.where("valid").select("line_no", "ip_start", "ip_end"),
                              "line_no", "ip_start", "ip_end")
    overlaps = pairs.select(F.col("id_a").alias("line_a"), F.col("id_b").alias("line_b"),
                            F.lit("overlap").alias("problem"))
    return malformed.unionByName(overlaps)


def run_parsed_ip_rules(spark: SparkSession, tables_dir: str, output_path: str,
                        rejects_path: str) -> DataFrame:
    """Write the typed rule table and the malformed rule lines."""
    write_with_quarantine(parsed_ip_rules(spark, tables_dir), ip_rule_rejects(spark, tables_dir),
                          output_path, rejects_path)
    return spark.read.parquet(output_path)


def run_requests_by_province(spark: SparkSession, tables_dir: str, jdbc_url: str,
                             table: str = "local_info", load_date: datetime.date | None = None,
                             properties: dict[str, str] | None = None,
                             rejects_path: str | None = None) -> DataFrame:
    """Count per province and append ``(location, counts, accesse_date)`` rows.

    ``accesse_date`` is the date of the load (``load_date`` for repeatable
    output).  An append is not idempotent: a rerun adds the rows again.
    Lines without an address field go to ``rejects_path`` when given.
    """
    lines = read_table(spark, tables_dir, "access_log")
    if rejects_path:
        access_rejects(lines).write.parquet(rejects_path)
    counts = count_by_region(access_addresses(lines), _rules(spark, tables_dir))
    rows = with_load_date(counts.select("location", "counts"), load_date)
    append_jdbc(rows, jdbc_url, table, properties)
    return counts


# -------------------------------------------- expected-result SQL (DuckDB)

ACCESS_AND_RULES_SQL_CTE = r"""
WITH a0 AS (
  SELECT src_file, line_no,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM access_log
), acc AS (
  SELECT src_file, line_no, f[1] AS time_text, f[2] AS address,
         CASE WHEN regexp_full_match(f[2], '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
               AND CAST(regexp_extract(f[2], '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 1) AS INTEGER) <= 255
               AND CAST(regexp_extract(f[2], '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 2) AS INTEGER) <= 255
               AND CAST(regexp_extract(f[2], '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 3) AS INTEGER) <= 255
               AND CAST(regexp_extract(f[2], '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 4) AS INTEGER) <= 255
              THEN CAST(regexp_extract(f[2], '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 1) AS BIGINT) * 16777216
                 + CAST(regexp_extract(f[2], '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 2) AS BIGINT) * 65536
                 + CAST(regexp_extract(f[2], '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 3) AS BIGINT) * 256
                 + CAST(regexp_extract(f[2], '^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)$', 4) AS BIGINT)
         END AS ip_number
  FROM a0 WHERE len(f) >= 2
), r0 AS (
  SELECT line_no,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM ip_rules
), rules AS (
  SELECT line_no, TRY_CAST(f[3] AS BIGINT) AS ip_start, TRY_CAST(f[4] AS BIGINT) AS ip_end,
         f[5] AS continent, f[6] AS country, f[7] AS province, f[8] AS city, f[9] AS district,
         f[10] AS isp, f[11] AS area_code
  FROM r0
  WHERE len(f) >= 7 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
    AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
    AND TRY_CAST(f[3] AS BIGINT) <= TRY_CAST(f[4] AS BIGINT)
), located AS (
  SELECT acc.*, rules.ip_start, rules.ip_end, rules.continent, rules.country, rules.province,
         rules.city, rules.district, rules.isp, rules.area_code
  FROM acc LEFT JOIN rules ON acc.ip_number BETWEEN rules.ip_start AND rules.ip_end
)
"""

PARSED_IP_RULES_SQL = ACCESS_AND_RULES_SQL_CTE + r"""
SELECT line_no, ip_start, ip_end, country, province, city FROM rules
"""

ACCESS_IP_NUMBERS_SQL = ACCESS_AND_RULES_SQL_CTE + r"""
, parts AS (
  SELECT src_file, line_no, address,
         CASE WHEN address = '' THEN ['']
              WHEN regexp_replace(address, '\.+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(address, '\.+$', ''), '.') END AS p
  FROM acc
)
SELECT src_file, line_no, address,
       CASE WHEN len(p) = 0 THEN 0::BIGINT
            WHEN list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
            THEN list_reduce(list_transform(p, lambda x: TRY_CAST(x AS BIGINT)), lambda acc2, x: (acc2 << 8) | x, 0::BIGINT)
       END AS ip_number,
       coalesce(regexp_full_match(address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
         AND list_bool_and(list_transform(p, lambda x: TRY_CAST(x AS INTEGER) <= 255)), false) AS valid
FROM parts
"""

ACCESS_PROVINCES_SQL = ACCESS_AND_RULES_SQL_CTE + r"""
SELECT src_file, line_no, ip_number, province, ip_start IS NOT NULL AS matched FROM located
"""

ENRICH_IPS_SQL = ACCESS_AND_RULES_SQL_CTE + r"""
SELECT src_file, line_no, address, ip_start AS rule_start, ip_end AS rule_end, continent, country,
       province, city, district, isp, area_code
FROM located
"""

UNMATCHED_ADDRESSES_SQL = ACCESS_AND_RULES_SQL_CTE + r"""
SELECT address, CASE WHEN ip_number IS NULL THEN 'invalid' ELSE 'no_rule' END AS reason,
       CAST(count(*) AS BIGINT) AS requests
FROM located WHERE ip_start IS NULL
GROUP BY address, reason
"""

REQUESTS_BY_PROVINCE_SQL = ACCESS_AND_RULES_SQL_CTE + r"""
SELECT province AS location, CAST(count(*) AS BIGINT) AS counts FROM located GROUP BY province
"""

HOURLY_REQUESTS_BY_PROVINCE_SQL = ACCESS_AND_RULES_SQL_CTE + r"""
SELECT try_strptime(substr(time_text, 1, 10), '%Y%m%d%H') AS hour, province AS location,
       CAST(count(*) AS BIGINT) AS counts
FROM located
WHERE regexp_full_match(substr(time_text, 1, 10), '[0-9]{10}')
  AND try_strptime(substr(time_text, 1, 10), '%Y%m%d%H') IS NOT NULL
GROUP BY 1, 2
"""

IP_RULE_OVERLAPS_SQL = ACCESS_AND_RULES_SQL_CTE + r"""
SELECT r0.line_no AS line_a, CAST(NULL AS BIGINT) AS line_b, 'malformed' AS problem
FROM r0 WHERE r0.line_no NOT IN (SELECT line_no FROM rules)
UNION ALL
SELECT x.line_no AS line_a, y.line_no AS line_b, 'overlap' AS problem
FROM rules x JOIN rules y ON x.line_no < y.line_no AND x.ip_start <= y.ip_end AND y.ip_start <= x.ip_end
"""

ACCESS_LOG_REJECTS_SQL = ACCESS_AND_RULES_SQL_CTE + r"""
SELECT l.src_file, l.line_no, l.value FROM access_log l JOIN a0 USING (src_file, line_no) WHERE len(a0.f) < 2
"""

IP_RULE_REJECTS_SQL = ACCESS_AND_RULES_SQL_CTE + r"""
SELECT src_file, line_no, value FROM ip_rules WHERE line_no NOT IN (SELECT line_no FROM rules)
"""
