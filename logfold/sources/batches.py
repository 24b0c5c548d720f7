"""Numbered results in append-only folders.

Every result is written as a new attempt, ``batch_id=<n>/attempt=<id>``, and
then recorded in ``_commits``, or in one file of ``_group_commits`` for all the
batches written together.  Readers open the newest recorded attempt of a
number and nothing else, so a batch that is repeated after a failure replaces
what it wrote before, and an attempt that died is never read.  Nothing is
deleted.

Results whose batches only hold what changed are read with
``latest_per_key``.  Snapshots keep that cheap: a reader opens the newest
snapshot and the batches after it.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.sources.tables import read_parquet_if_exists

COMMITS, GROUP_COMMITS, SNAPSHOTS = "_commits", "_group_commits", "_snapshots"


def commit_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the result of batch ``batch_id``.

    The attempt's name starts with a letter so that it is never read as a number.
    """
    attempt = f"a{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")
    record = df.sparkSession.createDataFrame([(attempt, time.time_ns())], "attempt string, committed_ns long")
    record.coalesce(1).write.mode("append").parquet(f"{path}/{COMMITS}/batch_id={batch_id}")


def commit_batches(df: DataFrame, path: str, numbers: DataFrame) -> None:
    """Write ``df`` as the results of all the batches that its ``batch_id`` names, each as ``commit_batch`` would.

    ``numbers`` lists these batches (``batch_id``), so that ``df`` is computed
    only once.
    """
    attempt = f"a{uuid.uuid4().hex}"
    # one file for each batch
    df.repartition("batch_id").withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(
        "batch_id", "attempt").parquet(path)
    records = numbers.select("batch_id", F.lit(attempt).alias("attempt"), F.lit(time.time_ns()).alias("committed_ns"))
    records.coalesce(1).write.mode("append").parquet(f"{path}/{GROUP_COMMITS}")


def committed_folders(spark: SparkSession, path: str, after: int | None = None, before: int | None = None) -> dict[int, str]:
    """Folder of each finished batch, or of those after and before the given numbers."""
    records = [read_parquet_if_exists(spark, f"{path}/{folder}") for folder in (COMMITS, GROUP_COMMITS)]
    records = [some for some in records if some is not None]
    if not records:
        return {}
    commits = reduce(DataFrame.unionByName, records)
    for limit, inside in ((after, F.col("batch_id") > after), (before, F.col("batch_id") < before)):
        commits = commits if limit is None else commits.where(inside)
    newest = commits.groupBy("batch_id").agg(F.max_by("attempt", "committed_ns").alias("attempt"))
    return {r.batch_id: f"{path}/batch_id={r.batch_id}/attempt={r.attempt}" for r in newest.collect()}


def read_batches(spark: SparkSession, path: str, after: int | None = None, before: int | None = None) -> DataFrame | None:
    """Rows of the finished batches with their ``batch_id``; None if there are none."""
    folders = committed_folders(spark, path, after, before)
    if not folders:
        return None
    rows = spark.read.option("basePath", path).parquet(*folders.values())
    return rows.withColumn("batch_id", F.col("batch_id").cast("bigint")).drop("attempt")


def newest_batch(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, DataFrame] | None:
    """Number and rows of the newest finished batch; None if there is none."""
    folders = committed_folders(spark, path, before=before)
    if not folders:
        return None
    batch_id = max(folders)
    return batch_id, spark.read.parquet(folders[batch_id])


def latest_per_key(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    """Newest row of every key over all finished batches, or those before a number; None if there are none."""
    snapshot = newest_batch(spark, f"{path}/{SNAPSHOTS}", before)
    rows = read_batches(spark, path, after=snapshot and snapshot[0], before=before)
    if snapshot is not None:
        kept = snapshot[1].withColumn("batch_id", F.lit(snapshot[0]).cast("bigint"))
        rows = kept if rows is None else rows.unionByName(kept)
    if rows is None:
        return None
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
    return newest.select(*keys, *(F.col(f"_row.{c}").alias(c) for c in values))


def take_snapshot(spark: SparkSession, path: str, keys: list[str], before: int) -> None:
    """Keep the newest row of every key over the batches before ``before``, which must all be finished for good."""
    rows = latest_per_key(spark, path, keys, before)
    if rows is not None:
        commit_batch(rows, f"{path}/{SNAPSHOTS}", before - 1)
