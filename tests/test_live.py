"""Live consumption from stored positions: restarts, failures, late partitions and the Kafka options."""

import glob

import pytest

from logfold.functions.text import decode_utf8
from logfold.sources.streams import landing_stream
from logfold.streaming import live, runner
from tests.oracle import assert_same, duck

SCHEMA = "topic string, partition int, offset long, value binary"


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_matches_expected_sql(spark, root, scale):
    tables = f"{root}/{scale}"
    assert_same(live.live_topic_consumption(spark, tables), duck(tables), live.LIVE_CONSUMPTION_SQL)


class Log:
    """A message log of one topic that grows file by file, and its consumer."""

    def __init__(self, spark, folder, commits=()):
        self.spark, self.folder = spark, folder
        self.commits = [("g", "t", partition, offset, "2024-03-01") for partition, offset in commits]

    def land(self, *rows):
        rows = [("t", *row) for row in rows]
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def consume(self):
        stream = landing_stream(self.spark, f"{self.folder}/log", self.spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
        commits = self.spark.createDataFrame(
            self.commits, "group_id string, topic string, partition int, next_offset long, committed_at string")
        runner.run_until_done(live.consume(
            stream.withColumn("value", decode_utf8("value")), live.group_positions(commits, "g"),
            f"{self.folder}/ckpt", f"{self.folder}/out", "g", available_now=True))

    def report(self):
        return sorted(tuple(r)[1:] for r in live.consumed(self.spark, f"{self.folder}/ckpt").collect())

    def words(self):
        return {r.word: r["count"] for r in live.word_totals(self.spark, f"{self.folder}/out").collect()}


def test_failure_and_restart_lose_and_repeat_nothing(spark, scratch, monkeypatch):
    # messages made up for the test; the second file repeats one of the first
    log = Log(spark, scratch, [(0, 1)])
    log.land(*((0, i, b"a b") for i in range(4)), (1, 7, None))
    commit = live.commit_batch

    def failing(df, path, batch_id):
        if path.endswith("ledger"):
            raise OSError("disk lost")
        commit(df, path, batch_id)

    monkeypatch.setattr(live, "commit_batch", failing)
    with pytest.raises(Exception, match="disk lost"):
        log.consume()
    monkeypatch.setattr(live, "commit_batch", commit)
    log.consume()
    log.land((0, 3, b"a b"), (0, 4, b"c"))
    log.consume()
    assert log.report() == [(0, "stored", 1, 5, 4, 7), (1, "reset", 7, 8, 1, 0)]
    assert log.words() == {"a": 3, "b": 3, "c": 1}
    positions = runner.all_batches(spark, f"{scratch}/ckpt/positions", "").groupBy("partition").max("next_offset")
    assert {r[0]: r[1] for r in positions.collect()} == {0: 5, 1: 8}


def test_partition_that_appears_later_starts_at_its_position(spark, scratch):
    log = Log(spark, scratch, [(1, 5), (2, 40)])
    log.land((0, 0, b"a"))
    log.consume()
    log.land(*((1, i, b"b c") for i in range(8)), (2, 9, b"d"))
    log.consume()
    log.consume()
    assert log.report() == [(0, "reset", 0, 1, 1, 1), (1, "stored", 5, 8, 3, 6), (2, "stored", 40, 40, 0, 0)]
    assert log.words() == {"a": 1, "b": 3, "c": 3}


def test_source_option_paces_the_batches(spark, scratch):
    log = Log(spark, scratch)
    for i in range(10):
        log.land((0, 2 * i, b"a"), (0, 2 * i + 1, b"a"))
    log.consume()
    ledger = live.batch_ledger(spark, f"{scratch}/ckpt").orderBy("batch_id").collect()
    assert [tuple(r)[2:] for r in ledger] == [(0, 2 * i, 2 * i + 2, 2, 2) for i in range(10)]


def test_kafka_options(spark, monkeypatch):
    partitions = spark.createDataFrame([("t", 0), ("t", 1), ("u", 0)], "topic string, partition int")
    positions = spark.createDataFrame([("t", 0, 5), ("u", 0, 2)], "topic string, partition int, position long")
    offsets = live.starting_offsets(positions, partitions)
    assert offsets == '{"t": {"0": 5, "1": -2}, "u": {"0": 2}}'
    # no broker and no connector here: a reader that records what it is told
    told = {}

    class Reader:
        def format(self, name):
            told["format"] = name
            return self

        def option(self, key, value):
            told[key] = value
            return self

        def load(self):
            columns = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
            return spark.createDataFrame([(b"k", "é".encode(), "t", 0, 1, None)], columns)

    monkeypatch.setattr(type(spark), "readStream", property(lambda _: Reader()))
    stream = live.group_stream(spark, "broker:9092", offsets, rate=5, seconds=2)
    assert told == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "t,u",
                    "startingOffsets": offsets, "maxOffsetsPerTrigger": "30"}
    assert stream.select("key", "value").first() == ("k", "é")


def test_small_files_of_a_log_share_a_batch(spark, scratch):
    for i in range(6):
        rows = spark.createDataFrame([("t", 0, i, b"a b")], SCHEMA)     # messages made up for the test
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/messages.parquet")
    commits = "group_id string, topic string, partition int, next_offset long, committed_at string"
    spark.createDataFrame([("g", "t", 0, 2, "2024-03-01")], commits).write.parquet(f"{scratch}/consumer_commits.parquet")
    checkpoint, output = live._replay(spark, scratch, "g")
    assert [tuple(r) for r in live.batch_ledger(spark, checkpoint).collect()] == [(0, "t", 0, 0, 6, 4, 8)]
    assert {r.word: r["count"] for r in live.word_totals(spark, output).collect()} == {"a": 4, "b": 4}


@pytest.fixture
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_counts_of_a_batch_take_few_files(spark, scratch, many_partitions):
    log = Log(spark, scratch)
    log.land(*((0, i, f"w{i}".encode()) for i in range(300)))
    log.consume()
    assert log.words() == {f"w{i}": 1 for i in range(300)}
    files = glob.glob(f"{scratch}/out/batch_id=0/*/part-*")
    assert len(files) <= min(spark.sparkContext.defaultParallelism, 32)


def test_ledger_of_a_batch_takes_one_file(spark, scratch, many_partitions):
    log = Log(spark, scratch, [(p, 1) for p in range(5)])
    log.land(*((p, i, b"a") for p in range(9) for i in range(2)))
    log.consume()
    assert log.report() == [(p, "stored", 1, 2, 1, 1) if p < 5 else (p, "reset", 0, 2, 2, 2) for p in range(9)]
    for kept in ("ledger", "positions"):
        assert len(glob.glob(f"{scratch}/ckpt/{kept}/batch_id=0/*/part-*")) == 1
