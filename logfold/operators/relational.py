"""Projections, inclusive range filters and SQL over named tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def project(df: DataFrame, *cols: Column | str, **renamed: Column | str) -> DataFrame:
    """Keep, reorder and rename columns: ``project(df, "a", b="x")``."""
    extra = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in renamed.items()]
    return df.select(*cols, *extra)


def filter_range(df: DataFrame, col: str, lower=None, upper=None) -> DataFrame:
    """Rows with ``lower <= col <= upper``; either bound may be left open.

    A simple comparison on a column, so it is pushed into Parquet and JDBC
    scans.
    """
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (F.col(col) >= F.lit(lower))
    if upper is not None:
        cond = cond & (F.col(col) <= F.lit(upper))
    return df.where(cond)


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register ``tables`` as temporary views under their names and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


# Largest table (in bytes) that is broadcast after measuring it.
DEFAULT_BROADCAST_BYTES = 64 << 20


def measured_bytes(df: DataFrame) -> int:
    """Bytes that the rows take in memory: 16 for each field and the length of texts and binary values."""
    texts = [f.name for f in df.schema if f.dataType.typeName() in ("string", "binary")]
    row = sum((F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c in texts), F.lit(16 * len(df.columns)))
    return df.agg(F.sum(row.cast("bigint"))).first()[0] or 0


def broadcast_if_small(dim: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``dim`` with a broadcast hint when it takes at most ``max_bytes``.

    The rows are measured, so the decision rests on the real size rather
    than an estimate; a larger table is joined by shuffling both sides.
    """
    return F.broadcast(dim) if measured_bytes(dim) <= max_bytes else dim


def join_dimension(facts: DataFrame, dim: DataFrame, on: list[str] | str, how: str = "inner",
                   max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Equi-join of facts to a dimension table (inner by default).

    Facts without a match drop out and a key listed twice in the dimension
    repeats its facts.  The dimension is broadcast only when counted small.
    """
    return facts.join(broadcast_if_small(dim, max_broadcast_bytes), on, how)


def with_load_date(df: DataFrame, as_of=None, name: str = "accesse_date") -> DataFrame:
    """Stamp rows with the date of the load (``as_of`` for repeatable output)."""
    return df.withColumn(name, F.lit(as_of) if as_of is not None else F.current_date())
