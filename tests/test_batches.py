"""Append-only results: replays, snapshots and merges."""

import os

from logfold.operators.merge import merge_table
from logfold.sources import batches
from logfold.streaming import runner


def counts(spark, **words):
    return spark.createDataFrame(list(words.items()), "word string, count bigint")


def found(df):
    return {r.word: r["count"] for r in df.collect()}


def test_replayed_batch_replaces_without_deleting(spark, scratch):
    out = f"{scratch}/out"
    batches.commit_batch(counts(spark, a=1), out, 0)
    batches.commit_batch(counts(spark, b=5), out, 1)
    batches.commit_batch(counts(spark, a=2), out, 0)
    # an attempt that died before it was recorded
    counts(spark, a=9).write.parquet(f"{out}/batch_id=0/attempt=aorphan")
    rows = sorted((r.batch_id, r.word, r["count"]) for r in batches.read_batches(spark, out).collect())
    assert rows == [(0, "a", 2), (1, "b", 5)]
    assert len([d for d in os.listdir(f"{out}/batch_id=0") if d.startswith("attempt=")]) == 3
    assert batches.read_batches(spark, f"{scratch}/none") is None


def test_snapshots_bound_what_a_reader_opens(spark, scratch):
    out = f"{scratch}/out"
    write = runner.batch_writer(out, ["word"], snapshot_every=4)
    for n in range(11):
        write(counts(spark, **{"every": n + 1, f"w{n}": 1}), n)
    write = runner.batch_writer(out, ["word"], snapshot_every=4)      # a restart replays the last batch
    write(counts(spark, every=11, w10=1), 10)
    result = batches.latest_per_key(spark, out, ["word"])
    assert found(result) == {"every": 11} | {f"w{n}": 1 for n in range(11)}
    opened = {file.split("/out/")[1].split("/attempt")[0] for file in result.inputFiles()}
    newest = max(int(f.split("=")[1]) for f in opened if f.startswith("_snapshots"))
    assert opened == {f"_snapshots/batch_id={newest}"} | {f"batch_id={n}" for n in range(newest + 1, 11)}
    assert newest >= 6


def test_merge_keeps_later_rows(spark, scratch):
    def merge(*rows):
        updates = spark.createDataFrame(list(rows), "id int, at int, name string")
        return set(map(tuple, merge_table(spark, f"{scratch}/table", updates, ["id"], ["at"]).collect()))

    assert merge((1, 5, "a"), (2, 1, "b"), (1, 3, "old")) == {(1, 5, "a"), (2, 1, "b")}
    assert merge((1, 4, "late"), (2, 2, "new"), (None, 0, "c")) == {(1, 5, "a"), (2, 2, "new"), (None, 0, "c")}
