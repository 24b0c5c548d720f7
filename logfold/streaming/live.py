"""Live consumption of message topics by one consumer group.

The group starts every partition at its stored position, those that appear
later too.  Spark's checkpoint alone tells what was read.  Each batch first
keeps its word counts, then the offset range it held per partition, then the
group's new positions, all under the batch's id.  A batch that stopped in
between is replayed with the same messages and replaces what it wrote.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.text import decode_utf8, tokens
from logfold.operators.aggregate import sum_by
from logfold.plans.message_log import MESSAGE_KEY, latest_positions, utf8_decode_sql
from logfold.session import scratch_path
from logfold.sources.batches import commit_batch
from logfold.sources.streams import stream_kafka, table_stream
from logfold.sources.tables import read_table
from logfold.streaming import runner

LEDGER = ("topic string, partition int, position long, earliest long, until_offset long, "
          "messages long, words long")
BATCH_BYTES = 64 << 20


def group_positions(commits: DataFrame, group: str) -> DataFrame:
    """``topic, partition, position``: where ``group`` stands on the partitions it committed on."""
    return latest_positions(commits.where(F.col("group_id") == group)).select(
        "topic", "partition", F.col("next_offset").alias("position"))


def starting_offsets(positions: DataFrame, partitions: DataFrame) -> str:
    """The ``startingOffsets`` option of a Kafka source for the given partitions.

    Partitions without a position start at the earliest offset, which -2
    stands for.  One small row per partition is collected.
    """
    offsets: dict[str, dict[str, int]] = {}
    starts = partitions.select("topic", "partition").distinct().join(positions, ["topic", "partition"], "left")
    for row in starts.collect():
        offsets.setdefault(row.topic, {})[str(row.partition)] = -2 if row.position is None else row.position
    return json.dumps(offsets, sort_keys=True)


def group_stream(spark: SparkSession, brokers: str, offsets: str, rate: int = 5, seconds: int = 2) -> DataFrame:
    """Kafka stream from ``starting_offsets``, at ``rate`` messages per partition and second on average.

    Spark caps a batch as a whole and shares the cap out by the partitions'
    backlogs, so one that lags gets more than one that is nearly read.
    """
    topics = json.loads(offsets)
    return stream_kafka(spark, brokers, sorted(topics), offsets, rate * seconds * sum(map(len, topics.values())))


def consume(messages: DataFrame, positions: DataFrame, checkpoint: str, output_path: str, group: str,
            dedupe: bool = True, available_now: bool = False, seconds: int = 2) -> StreamingQuery:
    """Count the words of a message stream, batch by batch, from the group's positions on.

    ``messages`` has topic, partition, offset and the text ``value``; the
    source's options pace it (``max_files_per_trigger``, ``group_stream``).
    Messages before the position of their partition are passed over; a
    partition without one is read in full.  Live topics hold no copies and can
    turn ``dedupe`` off, which otherwise keeps message keys in state.
    """
    rows = messages.select(*MESSAGE_KEY, tokens("value").alias("words"))
    rows = rows.dropDuplicates(MESSAGE_KEY) if dedupe else rows

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = positions.sparkSession
        # the state has as many partitions as the whole log needs; one batch is small
        tasks = spark.sparkContext.defaultParallelism
        stored = spark.createDataFrame(positions.collect(), positions.schema)     # one row per partition
        batch = batch.coalesce(tasks).join(F.broadcast(stored), ["topic", "partition"], "left").withColumn(
            "new", F.col("offset") >= F.coalesce("position", "offset"))
        counts = batch.where("new").select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("count"))
        commit_batch(counts.repartition(tasks), output_path, batch_id)
        n_words = F.when(F.col("new"), F.size("words"))
        held = batch.groupBy("topic", "partition").agg(
            F.first("position").alias("position"), F.min("offset").alias("earliest"),
            (F.max("offset") + 1).alias("until_offset"), F.count_if("new").alias("messages"),
            F.sum(F.coalesce(n_words, F.lit(0))).cast("bigint").alias("words")).repartition(1).persist()
        commit_batch(held, f"{checkpoint}/ledger", batch_id)
        reached = held.select(F.lit(group).alias("group_id"), "topic", "partition",
                              F.greatest("until_offset", "position").alias("next_offset"),
                              F.current_timestamp().alias("committed_at"))
        commit_batch(reached, f"{checkpoint}/positions", batch_id)
        held.unpersist()

    return runner.run_resumable(rows, process, f"{checkpoint}/stream", f"{seconds} seconds", available_now)


def batch_ledger(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What each batch held of every partition: its offset range, and the messages and words that were new."""
    return runner.all_batches(spark, f"{checkpoint}/ledger", LEDGER).select(
        "batch_id", "topic", "partition", F.col("earliest").alias("from_offset"), "until_offset", "messages", "words")


def consumed(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What each partition gave so far: its start, new position, messages and words.

    ``start`` is ``stored`` for a position that was still retained,
    ``expired`` for one below the earliest offset and ``reset`` where there
    was none; the last two started at the earliest offset.
    """
    given = runner.all_batches(spark, f"{checkpoint}/ledger", LEDGER).groupBy("topic", "partition").agg(
        F.min(F.struct("batch_id", "position")).alias("first"), F.min("earliest").alias("earliest"),
        F.max("until_offset").alias("until"), F.sum("messages").alias("messages"), F.sum("words").alias("words"))
    position = F.col("first.position")
    start = F.when(position.isNull(), "reset").when(position < F.col("earliest"), "expired").otherwise("stored")
    begin = F.greatest("earliest", position)
    return given.select("topic", "partition", start.alias("start"), begin.alias("from_offset"),
                        F.greatest(begin, "until").alias("until_offset"), "messages", "words")


def _replay(spark: SparkSession, tables_dir: str, group: str, topic: str | None = None) -> tuple[str, str]:
    """Consume the landed message log as a live stream, ``BATCH_BYTES`` of files a batch; checkpoint and output folders.

    A batch has a fixed cost, so the log is paced by size, however many files it came in.
    """
    messages = table_stream(spark, tables_dir, "messages", max_bytes_per_trigger=BATCH_BYTES)
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    positions = group_positions(read_table(spark, tables_dir, "consumer_commits"), group)
    checkpoint, output = scratch_path(spark, "live-ckpt"), scratch_path(spark, "live-words")
    runner.run_until_done(consume(messages.withColumn("value", decode_utf8("value")), positions, checkpoint, output,
                                  group, available_now=True))
    return checkpoint, output


def live_topic_consumption(spark: SparkSession, tables_dir: str, group: str = "wordcount") -> DataFrame:
    """Replay the landed message log as a live stream and report what each partition gave ``group``."""
    return consumed(spark, _replay(spark, tables_dir, group)[0])


def word_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Counts summed over every batch that ``consume`` wrote to ``output_path``."""
    return sum_by(runner.all_batches(spark, output_path, "word string, count bigint"), ["word"], "count")


def resumable_word_count(spark: SparkSession, tables_dir: str, group: str = "wordcount") -> DataFrame:
    """Word count of topic ``lines`` from ``group``'s stored position, read as a live stream."""
    return word_totals(spark, _replay(spark, tables_dir, group, "lines")[1])


# -------------------------------------------- expected-result SQL (DuckDB)

LIVE_CONSUMPTION_SQL = f"""
WITH pos AS (
  SELECT topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS next_offset
  FROM consumer_commits WHERE group_id = 'wordcount' GROUP BY topic, partition
), m AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM messages
), st AS (
  SELECT r.*, CASE WHEN next_offset IS NULL THEN 'reset' WHEN next_offset < earliest THEN 'expired' ELSE 'stored' END AS start,
         greatest(earliest, coalesce(next_offset, earliest)) AS from_offset
  FROM (SELECT topic, partition, min("offset") AS earliest, max("offset") + 1 AS until FROM m GROUP BY topic, partition) r
  LEFT JOIN pos USING (topic, partition)
), l AS (
  SELECT m.topic, m.partition, {utf8_decode_sql('m.value')} AS v
  FROM m JOIN st USING (topic, partition) WHERE m."offset" >= st.from_offset
), n AS (
  SELECT topic, partition, count(*) AS messages,
         sum(CASE WHEN v IS NULL THEN 0 WHEN v = '' THEN 1 WHEN rtrim(v, ' ') = '' THEN 0
                  ELSE len(string_split(rtrim(v, ' '), ' ')) END)::BIGINT AS words
  FROM l GROUP BY topic, partition
)
SELECT topic, partition, start, from_offset, greatest(from_offset, until) AS until_offset,
       coalesce(messages, 0) AS messages, coalesce(words, 0) AS words
FROM st LEFT JOIN n USING (topic, partition)
"""

RESUMABLE_WORD_COUNT_SQL = f"""
WITH pos AS (
  SELECT topic, partition, arg_max(next_offset, (committed_at, next_offset)) AS next_offset
  FROM consumer_commits WHERE group_id = 'wordcount' GROUP BY topic, partition
), m AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM messages WHERE topic = 'lines'
), rng AS (
  SELECT topic, partition, min("offset") AS earliest FROM m GROUP BY topic, partition
), st AS (
  SELECT r.topic, r.partition,
         CASE WHEN p.next_offset IS NULL OR p.next_offset < r.earliest THEN r.earliest
              ELSE p.next_offset END AS start
  FROM rng r LEFT JOIN pos p ON p.topic = r.topic AND p.partition = r.partition
), l AS (
  SELECT {utf8_decode_sql('m.value')} AS v
  FROM m JOIN st ON m.topic = st.topic AND m.partition = st.partition
  WHERE m."offset" >= st.start
), t AS (
  SELECT CASE WHEN v IS NULL THEN []::VARCHAR[]
              WHEN v = '' THEN ['']
              WHEN regexp_replace(v, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(v, ' +$', ''), ' ') END AS toks
  FROM l
)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""
