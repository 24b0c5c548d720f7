"""Field splitting, tokens and byte decoding as column expressions.

Landed files are split the way the JVM's ``String.split`` does with a
one-character separator: leading and inner empty fields are kept, trailing
empty fields are dropped, an empty string gives one empty field and a string
made only of separators gives none.  Spark's ``split`` keeps trailing empty
fields, so the trailing run is removed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(c: ColumnOrName) -> Column:
    """Drop one trailing carriage return (a CRLF file read as LF lines).

    A suffix test and a substring, not a regular expression: this runs on
    every landed line.
    """
    s = _col(c)
    return F.when(s.endswith("\r"), s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)


def split_fields(c: ColumnOrName, sep: str) -> Column:
    """Split on a one-character literal separator, trailing empties dropped."""
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    s = _col(c)
    pattern = re.escape(sep)
    # rtrim with a one-character set drops exactly the trailing run of the
    # separator, without a regular expression.
    trimmed = F.rtrim(s, F.lit(sep))
    return (F.when(s == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, pattern, -1)))


def with_parts(lines: DataFrame, sep: str, value: ColumnOrName = "value",
               name: str = "parts") -> DataFrame:
    """Add the fields of ``value`` as one array column, split once per row.

    Catalyst pushes filters below projections by substituting aliases, and a
    filter does not share common subexpressions, so a split referenced by
    several conditions would be recomputed for each of them.  Producing the
    array from a generator (a one-element explode) makes it a real column
    that every later filter and projection reads instead.
    """
    return lines.select("*", F.explode(F.array(split_fields(value, sep))).alias(name))


def field(fields: ColumnOrName, index: int) -> Column:
    """Field ``index`` (0-based), null when the line is too short."""
    return F.get(_col(fields), index)


def tokens(line: ColumnOrName, drop_empty: bool = False) -> Column:
    """Word tokens of a line: split at every single space (U+0020 only).

    An empty line gives one empty token, a line of spaces gives none, empty
    tokens between adjacent spaces and before a leading space are kept, and
    case, punctuation and Unicode form are left as written.  ``drop_empty``
    removes the empty tokens.
    """
    parts = split_fields(line, " ")
    return F.filter(parts, lambda t: t != "") if drop_empty else parts


def is_digits(c: ColumnOrName) -> Column:
    """True when the text is one or more ASCII digits and nothing else.

    Deleting the ten digits with ``translate`` must leave nothing; no
    regular expression runs per row.
    """
    s = _col(c)
    return F.coalesce((F.length(s) > 0) & (F.length(F.translate(s, "0123456789", "")) == 0),
                      F.lit(False))


def is_integer_text(c: ColumnOrName) -> Column:
    """True for an optionally signed run of ASCII digits."""
    s = _col(c)
    signed = s.startswith("+") | s.startswith("-")
    return is_digits(F.when(signed, s.substr(F.lit(2), F.length(s))).otherwise(s))


def decode_utf8(c: ColumnOrName) -> Column:
    """Bytes to text; each maximal ill-formed subsequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))
