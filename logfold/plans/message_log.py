"""Message-log jobs: replay-safe reads, offset audits and consumer positions.

The message log is an export of a partitioned topic log: ``key, value``
bytes plus ``topic, partition, offset, timestamp``.  A message is one
``(topic, partition, offset)``; rows repeating one are copies and count
once.  Consumer groups commit ``next_offset`` positions (everything before
it is processed).

A group's start on a partition follows these rules: its committed
position if still retained; the earliest retained offset if the position
expired or, with reset ``earliest``, if there is none; the end of the
partition if there is none and the reset is ``latest``.  The rules are
applied per partition, so a new partition does not reset its topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.text import decode_utf8, field, is_digits, with_parts
from logfold.operators.sequence import with_neighbours
from logfold.operators.merge import merge_table
from logfold.sources.tables import read_table

MESSAGE_KEY = ["topic", "partition", "offset"]
POSITION_KEY = ["group_id", "topic", "partition"]


def distinct_rows(messages: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``; producer retries stay."""
    return messages.dropDuplicates(MESSAGE_KEY)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, bad bytes as U+FFFD, nulls kept."""
    return messages.select("topic", "partition", "offset", "timestamp",
                           decode_utf8("key").alias("key_text"),
                           decode_utf8("value").alias("value_text"))


def partition_ranges(messages: DataFrame) -> DataFrame:
    """Per ``(topic, partition)``: least offset, greatest plus one, distinct count."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count_distinct("offset").alias("messages"))


def latest_positions(commits: DataFrame) -> DataFrame:
    """Each group's current position per partition: the latest commit wins.

    Ties on commit time go to the greater offset.  A later commit with a
    lower offset (a reset) still wins.
    """
    latest = commits.groupBy(*POSITION_KEY).agg(
        F.max_by(F.struct("next_offset", "committed_at"),
                 F.struct("committed_at", "next_offset")).alias("c"))
    return latest.select(*POSITION_KEY, "c.next_offset", "c.committed_at")


def start_offsets(ranges: DataFrame, positions: DataFrame, group: str,
                  reset: str = "earliest") -> DataFrame:
    """Start offset of ``group`` on every partition present in ``ranges``."""
    if reset not in ("earliest", "latest"):
        raise ValueError("reset must be 'earliest' or 'latest'")
    mine = (positions.where(F.col("group_id") == group)
                     .select("topic", "partition", "next_offset"))
    joined = ranges.join(mine, ["topic", "partition"], "left")
    no_position = F.col("from_offset") if reset == "earliest" else F.col("until_offset")
    start = (F.when(F.col("next_offset").isNull(), no_position)
              .when(F.col("next_offset") < F.col("from_offset"), F.col("from_offset"))
              .otherwise(F.col("next_offset")))
    return joined.select("topic", "partition", "from_offset", "until_offset",
                         start.alias("start_offset"))


def unconsumed(messages: DataFrame, commits: DataFrame, group: str,
               reset: str = "earliest") -> DataFrame:
    """Distinct messages at or after the group's start on their partition."""
    distinct = distinct_rows(messages)
    starts = start_offsets(partition_ranges(distinct), latest_positions(commits), group, reset)
    return (distinct.join(starts.select("topic", "partition", "start_offset"), ["topic", "partition"])
                    .where(F.col("offset") >= F.col("start_offset"))
                    .drop("start_offset"))


def offset_gap_ranges(messages: DataFrame, block_offsets: int = 1_000_000) -> DataFrame:
    """Maximal runs of absent offsets inside each partition's range.

    Every offset is compared with the one before it.  Partitions are cut into
    blocks of ``block_offsets``, so one of any length spreads over many
    tasks.  A message's copies leave no gap between them.
    """
    present = messages.select(*MESSAGE_KEY, F.floor(F.col("offset") / block_offsets).alias("block"))
    linked = with_neighbours(present, ["topic", "partition"], "block", ["offset"], F.col("offset"))
    return linked.where(F.col("offset") - F.col("before") > 1).select(
        "topic", "partition", (F.col("before") + 1).alias("gap_from"), F.col("offset").alias("gap_until"))


def trade_keys(messages: DataFrame, topic: str = "trades") -> DataFrame:
    """Date-and-branch key of each trade: ten characters of field 0, '-', field 26.

    Null when the record has fewer than 27 comma-separated fields.
    """
    trades = distinct_rows(messages.where((F.col("topic") == topic) & F.col("value").isNotNull()))
    parts = F.col("parts")
    key = F.when(F.size(parts) >= 27,
                 F.concat(F.substring(field(parts, 0), 1, 10), F.lit("-"), field(parts, 26)))
    return (with_parts(trades, ",", decode_utf8("value"))
            .select("topic", "partition", "offset", key.alias("prefix_key")))

# ------------------------------------------------------------ path jobs


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "consumer_commits")


def distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log without replayed copies."""
    return distinct_rows(_messages(spark, tables_dir)).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text record per message."""
    return decode_messages(distinct_rows(_messages(spark, tables_dir)))


def offset_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range held per topic and partition, end exclusive."""
    return partition_ranges(_messages(spark, tables_dir))


def latest_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position of every group on every partition it committed on."""
    return latest_positions(_commits(spark, tables_dir))


def unconsumed_messages(spark: SparkSession, tables_dir: str, group: str = "wordcount",
                        reset: str = "earliest") -> DataFrame:
    """Messages ``group`` has yet to process, over all topics."""
    rows = unconsumed(_messages(spark, tables_dir), _commits(spark, tables_dir), group, reset)
    return rows.select("topic", "partition", "offset", "key", "value", "timestamp")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group is behind on each partition it committed on."""
    positions = latest_positions(_commits(spark, tables_dir))
    ranges = partition_ranges(_messages(spark, tables_dir))
    j = positions.join(ranges, ["topic", "partition"], "left")
    expired = F.coalesce(F.col("next_offset") < F.col("from_offset"), F.lit(False))
    lag = F.col("until_offset") - F.greatest("next_offset", "from_offset")
    return j.select("group_id", "topic", "partition", "next_offset",
                    F.col("from_offset").alias("earliest_offset"), "until_offset",
                    expired.alias("expired"),
                    F.when(F.col("until_offset").isNotNull(), lag).alias("lag"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset runs per partition."""
    return offset_gap_ranges(_messages(spark, tables_dir))


def trade_prefix_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date-and-branch key of every trade message."""
    return trade_keys(_messages(spark, tables_dir))


def trade_counts_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades per date-and-branch key."""
    keys = trade_keys(_messages(spark, tables_dir))
    return (keys.where(F.col("prefix_key").isNotNull())
                .groupBy("prefix_key").agg(F.count(F.lit(1)).alias("trades")))


def trade_key_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of trade messages without a key (too few fields)."""
    keys = trade_keys(_messages(spark, tables_dir))
    return keys.where(F.col("prefix_key").isNull()).agg(F.count(F.lit(1)).alias("rejected"))


def run_trade_counts_by_prefix(spark: SparkSession, tables_dir: str, output_path: str,
                              rejects_path: str) -> DataFrame:
    """Write trades per key, and the number of trades without a key apart."""
    trade_key_rejects(spark, tables_dir).write.parquet(rejects_path)
    trade_counts_by_prefix(spark, tables_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def run_latest_commits(spark: SparkSession, tables_dir: str, positions_path: str) -> DataFrame:
    """Merge the commit log into the positions table at ``positions_path``."""
    return merge_positions(spark, positions_path, _commits(spark, tables_dir))


def agent_bodies(events: DataFrame) -> DataFrame:
    """``ts_ms, host, text`` of log-agent events; a bad or missing time is null."""
    ts = F.try_element_at("headers", F.lit("timestamp"))
    return events.select(F.when(is_digits(ts), ts.try_cast("bigint")).alias("ts_ms"),
                         F.try_element_at("headers", F.lit("host")).alias("host"),
                         decode_utf8("body").alias("text"))


def decoded_agent_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded log-agent events with their time and host headers."""
    return agent_bodies(read_table(spark, tables_dir, "agent_events"))


def merge_positions(spark: SparkSession, target_path: str, commits: DataFrame) -> DataFrame:
    """Merge commits into a positions table keyed by group, topic and partition.

    A position is only ever replaced by a later commit.
    """
    return merge_table(spark, target_path, commits.select(*POSITION_KEY, "next_offset", "committed_at"),
                       POSITION_KEY, ["committed_at", "next_offset"])


# -------------------------------------------- expected-result SQL (DuckDB)
# Message timestamps are compared as UTC instants.

DISTINCT_MESSAGES_SQL = r"""
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value,
       timestamp, timestampType
FROM messages
"""

OFFSET_LEDGER_SQL = r"""
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       CAST(count(DISTINCT "offset") AS BIGINT) AS messages
FROM messages GROUP BY topic, partition
"""

LATEST_COMMITS_SQL = r"""
SELECT group_id, topic, partition, c.next_offset AS next_offset, c.committed_at AS committed_at FROM (
  SELECT group_id, topic, partition,
         arg_max({'next_offset': next_offset, 'committed_at': committed_at}, (committed_at, next_offset)) AS c
  FROM consumer_commits GROUP BY group_id, topic, partition)
"""

_POSITIONS_SQL_CTE = r"""
WITH pos AS (
  SELECT group_id, topic, partition, c.next_offset AS next_offset FROM (
    SELECT group_id, topic, partition,
           arg_max({'next_offset': next_offset, 'committed_at': committed_at}, (committed_at, next_offset)) AS c
    FROM consumer_commits GROUP BY group_id, topic, partition)
), rng AS (
  SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS until FROM messages
  GROUP BY topic, partition
)
"""

CONSUMER_LAG_SQL = _POSITIONS_SQL_CTE + r"""
SELECT p.group_id, p.topic, p.partition, p.next_offset, r.earliest AS earliest_offset,
       r.until AS until_offset, coalesce(p.next_offset < r.earliest, false) AS expired,
       r.until - greatest(p.next_offset, r.earliest) AS lag
FROM pos p LEFT JOIN rng r ON p.topic = r.topic AND p.partition = r.partition
"""

UNCONSUMED_MESSAGES_SQL = _POSITIONS_SQL_CTE + r"""
, st AS (
  SELECT r.topic, r.partition,
         CASE WHEN p.next_offset IS NULL THEN r.earliest
              WHEN p.next_offset < r.earliest THEN r.earliest ELSE p.next_offset END AS start
  FROM rng r LEFT JOIN (SELECT * FROM pos WHERE group_id = 'wordcount') p
    ON p.topic = r.topic AND p.partition = r.partition
), m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key, value, timestamp
  FROM messages
)
SELECT m.* FROM m JOIN st ON m.topic = st.topic AND m.partition = st.partition
WHERE m."offset" >= st.start
"""

OFFSET_GAPS_SQL = r"""
SELECT topic, partition, prev + 1 AS gap_from, "offset" AS gap_until FROM (
  SELECT topic, partition, "offset",
         lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev
  FROM (SELECT DISTINCT topic, partition, "offset" FROM messages))
WHERE "offset" - prev > 1
"""

# Byte patterns, over upper-case hex, of the well-formed UTF-8 sequences and
# of their proper prefixes (truncated sequences).  DuckDB's decode() rejects
# ill-formed bytes, so the expected-result SQL splits the hex text into
# well-formed sequences, maximal truncated prefixes and single stray bytes,
# decodes the first and turns each of the others into one U+FFFD.
UTF8_HEX_WELL_FORMED = "|".join([
    "[0-7][0-9A-F]",                                          # 00-7F
    "(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]",                  # C2-DF 80-BF
    "E0[AB][0-9A-F][89AB][0-9A-F]",                           # E0 A0-BF 80-BF
    "(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]",        # E1-EC, EE-EF 80-BF 80-BF
    "ED[89][0-9A-F][89AB][0-9A-F]",                           # ED 80-9F 80-BF
    "F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]",  # F0 90-BF 80-BF 80-BF
    "F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]",       # F1-F3 80-BF x3
    "F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]",                # F4 80-8F 80-BF 80-BF
])
UTF8_HEX_TRUNCATED = "|".join([
    "F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F]",
    "F[1-3][89AB][0-9A-F][89AB][0-9A-F]",
    "F48[0-9A-F][89AB][0-9A-F]",
    "E0[AB][0-9A-F]",
    "(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]",
    "ED[89][0-9A-F]",
    "F0(?:9[0-9A-F]|[AB][0-9A-F])",
    "F[1-3][89AB][0-9A-F]",
    "F48[0-9A-F]",
])


def utf8_decode_sql(column: str) -> str:
    """DuckDB expression decoding a BLOB column like ``decode_utf8``."""
    pieces = f"regexp_extract_all(hex({column}), '{UTF8_HEX_WELL_FORMED}|{UTF8_HEX_TRUNCATED}|[0-9A-F]{{2}}')"
    char = f"CASE WHEN regexp_full_match(t, '{UTF8_HEX_WELL_FORMED}') THEN decode(unhex(t)) ELSE chr(65533) END"
    return (f"CASE WHEN {column} IS NULL THEN NULL "
            f"ELSE array_to_string(list_transform({pieces}, lambda t: {char}), '') END")


DECODED_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", timestamp, {utf8_decode_sql('key')} AS key_text,
       {utf8_decode_sql('value')} AS value_text
FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM messages)
"""

_TRADE_KEYS_SQL_CTE = f"""
WITH d AS (
  SELECT topic, partition, "offset", {utf8_decode_sql('value')} AS v
  FROM (SELECT DISTINCT ON (topic, partition, "offset") * FROM messages
        WHERE topic = 'trades' AND value IS NOT NULL)
), s AS (
  SELECT topic, partition, "offset",
         CASE WHEN v = '' THEN ['']
              WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS f
  FROM d
), k AS (
  SELECT topic, partition, "offset",
         CASE WHEN len(f) >= 27 THEN substr(f[1], 1, 10) || '-' || f[27] END AS prefix_key
  FROM s
)
"""

TRADE_PREFIX_KEYS_SQL = _TRADE_KEYS_SQL_CTE + "SELECT topic, partition, \"offset\", prefix_key FROM k"

TRADE_COUNTS_BY_PREFIX_SQL = _TRADE_KEYS_SQL_CTE + """
SELECT prefix_key, CAST(count(*) AS BIGINT) AS trades FROM k WHERE prefix_key IS NOT NULL GROUP BY prefix_key
"""

TRADE_KEY_REJECTS_SQL = _TRADE_KEYS_SQL_CTE + """
SELECT CAST(count(*) AS BIGINT) AS rejected FROM k WHERE prefix_key IS NULL
"""

DECODED_AGENT_BODIES_SQL = f"""
SELECT CASE WHEN regexp_full_match(headers['timestamp'], '[0-9]+')
            THEN TRY_CAST(headers['timestamp'] AS BIGINT) END AS ts_ms,
       headers['host'] AS host, {utf8_decode_sql('body')} AS text
FROM agent_events
"""
