"""Point-in-range lookups and overlap checks on integer ranges.

A bare ``start <= point AND point <= end`` join condition plans as a nested
loop join.  Here every range is copied into each fixed-width bucket it
touches (``value >> bits``), and the lookup becomes an equi-join on the
bucket with the range test as an extra condition.  For disjoint ranges a
point's bucket holds at most one match, so no point is duplicated, and the
bucketed rule table grows by at most one row per bucket in the key space
(65,536 for IPv4 with 16-bit buckets) on top of one row per rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.operators.relational import measured_bytes

# Largest bucketed range table that is broadcast; beyond it the lookup is a
# shuffled join on the bucket, with adaptive skew handling for hot buckets.
DEFAULT_BROADCAST_BYTES = 128 << 20


# Points looked up are IPv4 numbers, from 0 to this one.
LAST_POINT = 2**32 - 1


def bucket_ranges(ranges: DataFrame, start: str, end: str, bits: int = 16,
                  bucket: str = "_bucket") -> DataFrame:
    """One row per (range, bucket of possible points it touches); bounds stay as given."""
    low = F.greatest(F.col(start), F.lit(0))
    high = F.least(F.col(end), F.lit(LAST_POINT))
    buckets = F.sequence(F.shiftright(low, bits), F.shiftright(high, bits))
    return ranges.withColumn(bucket, F.explode(F.when(low <= high, buckets)))


def prepare_ranges(ranges: DataFrame, start: str, end: str, bits: int = 16,
                   broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Bucket the ranges and decide, from their measured size, whether to broadcast.

    Returns the bucketed table (with a broadcast hint when small) and the
    decision, so callers can shape the rest of the plan around it.
    """
    bucketed = bucket_ranges(ranges, start, end, bits)
    small = broadcast_bytes is not None and measured_bytes(bucketed) <= broadcast_bytes
    return (F.broadcast(bucketed) if small else bucketed), small


def lookup_prepared(points: DataFrame, bucketed: DataFrame, point: str, start: str, end: str,
                    bits: int = 16, on_miss: str = "null") -> DataFrame:
    """Range lookup against a table from ``prepare_ranges``."""
    if on_miss not in ("null", "drop", "error"):
        raise ValueError("on_miss must be 'null', 'drop' or 'error'")
    keyed = points.withColumn("_pbucket", F.shiftright(F.col(point), bits))
    cond = ((keyed["_pbucket"] == bucketed["_bucket"])
            & (keyed[point] >= bucketed[start]) & (keyed[point] <= bucketed[end]))
    how = "inner" if on_miss == "drop" else "left"
    joined = keyed.join(bucketed, cond, how).drop("_pbucket", "_bucket")
    if on_miss == "error":
        # A filter, not a dropped column, so that the check is never pruned.
        failure = F.raise_error(F.concat(F.lit("no range holds "),
                                         F.coalesce(F.col(point).cast("string"), F.lit("null"))))
        joined = joined.where(F.when(F.col(start).isNull(), failure).isNull())
    return joined


def range_lookup(points: DataFrame, ranges: DataFrame, point: str, start: str, end: str,
                 bits: int = 16, on_miss: str = "null",
                 broadcast_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Attach the range with ``start <= point <= end`` to every point row.

    ``ranges`` must be disjoint; its other columns come along.  ``on_miss``
    is ``"null"`` (keep the row, range columns null), ``"drop"`` or
    ``"error"`` (fail on the first point without a range).

    The bucketed range table is counted before the join: it is broadcast
    only when that count is at most ``broadcast_bytes``; otherwise both sides
    are shuffled on the bucket.
    """
    bucketed, _ = prepare_ranges(ranges, start, end, bits, broadcast_bytes)
    return lookup_prepared(points, bucketed, point, start, end, bits, on_miss)
