"""Packed wall-clock times (``yyyyMMddHHmmss`` and friends), read as UTC.

All conversions name UTC explicitly, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logfold.functions.text import ColumnOrName, _col, is_digits


def _digit_run(s: Column, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits."""
    return F.coalesce((F.length(s) == n) & is_digits(s), F.lit(False))


def _part(s: Column, start: int, length: int) -> Column:
    return F.substring(s, start, length).try_cast("int")


def packed_timestamp(c: ColumnOrName, digits: int = 14) -> Column:
    """Timestamp of a packed UTC time with ``digits`` leading digits used.

    ``digits`` is 14 for ``yyyyMMddHHmmss``, 12 for ``yyyyMMddHHmm`` and 10
    for ``yyyyMMddHH``.  The text must start with that many ASCII digits that
    form a real date-time; otherwise the result is null.
    """
    if digits not in (10, 12, 14):
        raise ValueError("digits must be 10, 12 or 14")
    s = _col(c)
    head = F.substring(s, 1, digits)
    minute = _part(s, 11, 2) if digits >= 12 else F.lit(0)
    second = (F.substring(s, 13, 2).try_cast("decimal(8,6)") if digits == 14
              else F.lit(0).cast("decimal(8,6)"))
    ts = F.try_make_timestamp(_part(s, 1, 4), _part(s, 5, 2), _part(s, 7, 2),
                              _part(s, 9, 2), minute, second, F.lit("UTC"))
    # second 60 would roll over into the next minute
    return F.when(_digit_run(head, digits) & (second < 60), ts)


def packed_epoch_seconds(c: ColumnOrName) -> Column:
    """Epoch seconds of an exact 14-digit ``yyyyMMddHHmmss`` UTC time."""
    s = _col(c)
    exact = _digit_run(s, 14)
    return F.when(exact, F.unix_seconds(packed_timestamp(s, 14)))


def packed_date(c: ColumnOrName) -> Column:
    """Date of the first eight characters as ``yyyyMMdd``, null if not real."""
    head = F.substring(_col(c), 1, 8)
    ok = _digit_run(head, 8)
    return F.when(ok, F.try_to_date(head, "yyyyMMdd"))


def hour_start(ts: ColumnOrName) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)
