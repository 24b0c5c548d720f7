"""Writers: tuple text, one folder per key, JSON Lines and tables.

Writers default to mode ``errorifexists``: Spark fails before any task runs
when the folder exists, so no existing output is ever replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tuple_text(*cols: Column | str) -> Column:
    """Render columns as ``(a,b)``; a struct column renders nested, ``(a,(b,c))``."""
    def render(c: Column | str) -> Column:
        return F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                          F.lit("null"))
    return F.concat(F.lit("("), F.concat_ws(",", *[render(c) for c in cols]), F.lit(")"))


def write_text(df: DataFrame, path: str, *cols: Column | str, mode: str = "errorifexists") -> None:
    """Write one text line per row, rendered as a tuple of ``cols``.

    Row order is kept: a sorted DataFrame gives sorted part files.
    """
    df.select(tuple_text(*(cols or df.columns)).alias("value")).write.mode(mode).text(path)


def write_by_key(df: DataFrame, path: str, key: str, line: Column,
                 mode: str = "errorifexists") -> None:
    """One output folder per value of ``key`` (``key=value/``), lines ``line``.

    Rows are rebalanced by the key first: a key's rows go to one task, so
    its folder usually holds one part file, while adaptive execution splits
    a partition that grows past the advisory size over several tasks.  A
    key holding a large share of the rows is then written as several part
    files in parallel rather than by one task.  The number of keys is not
    limited by the driver.
    """
    (df.select(F.col(key), line.alias("value"))
       .hint("rebalance", F.col(key))
       .write.mode(mode).partitionBy(key).text(path))


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines export."""
    df.write.mode(mode).json(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Parquet table, optionally partitioned into folders by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def preview(df: DataFrame, n: int = 20, truncate: bool = False) -> None:
    """Print the first ``n`` rows; only those rows reach the driver."""
    df.limit(n).show(n, truncate=truncate)


def write_with_quarantine(result: DataFrame, rejects: DataFrame, output_path: str,
                          rejects_path: str, mode: str = "errorifexists") -> None:
    """Write a job's result and its rejected input lines as two Parquet tables."""
    rejects.write.mode(mode).parquet(rejects_path)
    result.write.mode(mode).parquet(output_path)
