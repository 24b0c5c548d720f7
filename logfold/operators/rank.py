"""Top-k per group, global sorts and positions.

Ties are always broken by the caller's full order so that results do not
depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logfold.session import checkpoint_root


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int = 2,
                    rank: str = "rank") -> DataFrame:
    """At most ``k`` rows per group, first by ``order``, numbered from 1.

    ``row_number() <= k`` plans as a ``WindowGroupLimit``: each partition keeps
    only its best ``k`` rows per group before the shuffle, so a hot group
    costs ``k`` rows per partition in the exchange.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
              .where(F.col(rank) <= k))


def sort_by_measure(df: DataFrame, measure: str, *ties: str) -> DataFrame:
    """Global sort, largest measure first, ties by ``ties`` ascending.

    A range-partitioned sort: no single task sees all rows.
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(t).asc() for t in ties])


def sort_multi(df: DataFrame, order: list[Column]) -> DataFrame:
    """Global sort by several keys with their own directions."""
    return df.orderBy(*order)


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``; plans as ``TakeOrderedAndProject``."""
    return sort_multi(df, order).limit(n)


def with_position(df: DataFrame, order: list[Column], name: str = "pos",
                  start: int = 1) -> DataFrame:
    """Number rows consecutively in a total order without one big task.

    Rows are range-partitioned and sorted by ``order``; each partition
    numbers its own rows, and a table with one row per partition (its row
    count) gives every partition its starting offset.  Only that small table
    is broadcast; the rows themselves never meet in one task.  The sorted,
    tagged rows are checkpointed to the shared checkpoint folder first, so
    the counting pass and the numbering pass see the same partitions even if
    an executor is lost in between.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    # monotonically_increasing_id puts the partition index in the upper 31
    # bits, so subtracting the partition's smallest id gives a 0-based index.
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                           F.min("_local").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_part.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, (F.col("_before") + F.col("_local") - F.col("_first")
                                     + F.lit(start)).cast("bigint"))
                  .drop("_part", "_local", "_first", "_before"))
