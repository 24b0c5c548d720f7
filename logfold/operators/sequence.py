"""Neighbouring rows of very long ordered sequences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(rows: DataFrame, keys: list[str], block: str, order: list[str | Column], item: Column) -> DataFrame:
    """Add ``before`` and ``after``: ``item`` of the previous and the next row of the same keys.

    ``block`` is a column that never falls along ``order``, such as the day
    of a time.  Each block of a key is sorted on its own and only its two end
    rows meet those of other blocks, so a key of any size spreads over many
    tasks.  ``item`` must not be null; the result is null at a key's ends.
    """
    inside = Window.partitionBy(*keys, block).orderBy(*order)
    across = Window.partitionBy(*keys).orderBy(*order)
    linked = rows.withColumns({"before": F.lag(item).over(inside), "after": F.lead(item).over(inside)})
    at_end = F.col("before").isNull() | F.col("after").isNull()
    ends = linked.where(at_end).withColumns({
        "before": F.coalesce("before", F.lag(item).over(across)),
        "after": F.coalesce("after", F.lead(item).over(across))})
    return linked.where(~at_end).union(ends)
