"""Pairs of overlapping closed integer intervals, found by a sorted sweep.

After sorting intervals by start, the intervals that overlap interval ``a``
and come after it are exactly those at positions ``pos(a)+1 .. last(a)``,
where ``last(a)`` is the position of the last interval whose start is at or
below ``a``'s end.  Both positions come from distributed numbering
(``with_position``), so no step compares every pair in a group: the work is
one sort plus the size of the answer.  The candidate positions are expanded
in chunks and joined to the intervals on the chunk number, so a very long
interval is spread over many join keys instead of one huge array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.operators.rank import with_position

CHUNK = 1024


def overlapping_pairs(intervals: DataFrame, id_col: str, start: str, end: str,
                      chunk: int = CHUNK) -> DataFrame:
    """``id_a < id_b`` for every two intervals sharing at least one value.

    ``start <= end`` must hold for every row; ids must be unique.
    """
    base = intervals.select(F.col(id_col).alias("_id"), F.col(start).alias("_s"),
                            F.col(end).alias("_e"))
    # Position of every interval in (start, id) order, from 0.
    by_start = with_position(base, [F.col("_s"), F.col("_id")], "_pos", start=0)

    # Count starts at or below each end: in the merged order (value, kind)
    # a start (kind 0) sorts before an end (kind 1) of the same value, so the
    # starts before an end event are its merged position minus its position
    # among end events.
    events = (base.select(F.col("_s").alias("_v"), F.lit(0).alias("_k"), "_id")
              .unionByName(base.select(F.col("_e").alias("_v"), F.lit(1).alias("_k"), "_id")))
    merged = with_position(events, [F.col("_v"), F.col("_k"), F.col("_id")], "_m", start=0)
    ends_only = with_position(base.select(F.col("_e").alias("_v"), "_id"),
                              [F.col("_v"), F.col("_id")], "_q", start=0)
    starts_upto = (merged.where(F.col("_k") == 1).select("_id", "_m")
                   .join(ends_only.select("_id", "_q"), "_id")
                   .select("_id", (F.col("_m") - F.col("_q")).alias("_upto")))

    spans = (by_start.join(starts_upto, "_id")
             .select(F.col("_id").alias("_a"), F.col("_pos").alias("_pa"),
                     (F.col("_upto") - 1).alias("_last"))
             .where(F.col("_last") > F.col("_pa")))
    probes = spans.withColumn(
        "_chunk", F.explode(F.sequence(F.floor((F.col("_pa") + 1) / chunk),
                                       F.floor(F.col("_last") / chunk))))
    targets = by_start.select(F.col("_id").alias("_b"), F.col("_pos").alias("_pb"),
                              F.floor(F.col("_pos") / chunk).alias("_chunk"))
    pairs = probes.join(targets, "_chunk").where(
        (F.col("_pb") > F.col("_pa")) & (F.col("_pb") <= F.col("_last")))
    return pairs.select(F.least("_a", "_b").alias("id_a"), F.greatest("_a", "_b").alias("id_b"))
