"""Tables keyed by a column set, merged with new rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.sources.batches import commit_batch, newest_batch


def latest_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row of every key with the greatest values in ``order``."""
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.struct(*order)).alias("_row"))
    return newest.select("_row.*")


def merge_table(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Merge ``updates`` into the table kept at ``path`` and return its rows.

    New keys are inserted, and a row is replaced by one that comes later in
    ``order``, so updates may arrive late and more than once.  A merge writes
    the whole table as one new folder; readers keep the former one until it is
    complete.
    """
    current = newest_batch(spark, path)
    rows = updates if current is None else updates.unionByName(current[1])
    commit_batch(latest_rows(rows, keys, order), path, 0 if current is None else current[0] + 1)
    return newest_batch(spark, path)[1]
