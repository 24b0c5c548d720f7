"""Dotted IPv4 addresses as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logfold.functions.text import ColumnOrName, _col, is_digits, split_fields


def ipv4_fold(address: ColumnOrName) -> Column:
    """Fold the '.'-separated parts: ``n = (n << 8) | part``, from 0.

    No validation beyond "every part is digits that fit 64 bits": ``1.2.3``
    gives 66051 and ``1.2.3.256`` gives 16909056.  Anything else is null.
    """
    parts = split_fields(address, ".")
    usable = F.forall(parts, lambda p: is_digits(p) & p.try_cast("bigint").isNotNull())
    folded = F.aggregate(parts, F.lit(0).cast("bigint"),
                         lambda acc, p: F.shiftleft(acc, 8).bitwiseOR(p.try_cast("bigint")))
    return F.when(_col(address).isNotNull() & usable, folded)


def _octets(address: Column) -> tuple[list[Column], Column]:
    """The first four '.'-separated parts (null past the end) and the number of parts."""
    parts = F.split(address, r"\.", -1)
    return [F.get(parts, i) for i in range(4)], F.size(parts)


def is_valid_ipv4(address: ColumnOrName) -> Column:
    """Exactly four parts of one to three ASCII digits, each at most 255.

    A split and per-part digit tests rather than regular expressions, since
    this runs on every access line.
    """
    octets, count = _octets(_col(address))
    ok = count == 4
    for o in octets:
        ok = ok & is_digits(o) & (F.length(o) <= 3) & (o.try_cast("int") <= 255)
    return F.coalesce(ok, F.lit(False))


def ipv4_number(address: ColumnOrName) -> Column:
    """``a*16777216 + b*65536 + c*256 + d`` for a valid address, else null."""
    a = _col(address)
    octets = [o.try_cast("bigint") for o in _octets(a)[0]]
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(is_valid_ipv4(a), value)
