"""Grouped counts and sums.

Counts and sums are combinable, so Spark aggregates each input partition
before the shuffle: a key holding a third of all rows sends one partial row
per partition, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys: list[str], value: str, name: str | None = None) -> DataFrame:
    """Sum of ``value`` per composite key (a 64-bit sum for integer input)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name or value))


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Distinct key values (an aggregate with no measures)."""
    return df.select(*keys).distinct()


def nest_ranked(df: DataFrame, keys: list[str], fields: list[str], name: str,
                rank: str = "rank") -> DataFrame:
    """One row per key with its rows as a list ordered by ``rank``.

    Run it after a top-k so that each list is bounded; ``rank`` must be the
    first field so that the struct order is the rank order.
    """
    if fields[0] != rank:
        fields = [rank] + [f for f in fields if f != rank]
    return df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
