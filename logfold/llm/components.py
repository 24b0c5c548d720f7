"""Connected components of very large graphs by alternating stars.

Every round links each node's neighbours to the smallest one, first those
above the node and then those below.  Links shrink to one star per component
in a number of rounds that grows with the logarithm of its size.  Nothing is
collected; each round is written to shared storage, which cuts its lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.session import scratch_path


# Drops the shuffle files of a finished write from the executors' disks.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df``, written to a new folder in shared storage and read back.

    What was shuffled on the way is not needed again and frees its disk.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, purpose)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    _written.add(path)
    return spark.read.parquet(path)


# Folders that ``stored`` made in this run.
_written: set[str] = set()


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``stored`` returned in this run and that nothing reads any more."""
    for table in tables:
        jvm = table.sparkSession._jvm
        for folder in {os.path.dirname(file) for file in table.inputFiles()}:
            made = next((path for path in _written if os.path.basename(path) == os.path.basename(folder)), None)
            if made is not None:
                path = jvm.org.apache.hadoop.fs.Path(made)
                path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
                _written.remove(made)


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    below = links.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return below.union(least).distinct()


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Node and component (its smallest node) of all nodes but the smallest of each component.

    ``links`` has two columns of numbers, in either direction; links of a
    node to itself and null ends are ignored.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links = stored(links.na.drop(), "links")
    before, now = None, _summary(links)
    while now != before:
        links = stored(_small_star(_large_star(links)), "links")
        before, now = now, _summary(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def no_links(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "a long, b long")
