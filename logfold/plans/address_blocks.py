"""Address blocks in CIDR form, as firewalls and routers take them, from address-range rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.plans.geoip import classify_rules
from logfold.sources.sinks import write_with_quarantine
from logfold.sources.tables import read_table

LAST_ADDRESS = (1 << 32) - 1
# Ranges are merged within cells of this many addresses (a /8 block each).
CELL = 1 << 24


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Ranges (``first``, ``last``) of the same keys that overlap or adjoin, as one each."""
    in_order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = ranges.withColumn("begins", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    numbered = begins.withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def dotted(number: Column) -> Column:
    """Address number as ``a.b.c.d``."""
    return F.concat_ws(".", *(F.shiftright(number, bits).bitwiseAND(255).cast("string") for bits in (24, 16, 8, 0)))


def range_blocks(ranges: DataFrame) -> DataFrame:
    """The fewest blocks that hold exactly the addresses of each range; adds ``block``.

    Counted in blocks of one size, a range goes from ``low`` up to ``high``.
    All of them pair up into blocks of twice the size, but for an odd one at
    either end.
    """
    sized = ranges.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(32))))
    size = F.expr("shiftleft(1L, bits)")
    sized = sized.withColumns({"low": F.expr("(first + shiftleft(1L, bits) - 1) div shiftleft(1L, bits)"),
                               "high": F.expr("(last + 1) div shiftleft(1L, bits)")}).where("low < high")
    odd_ends = F.array(F.when(F.col("low") % 2 == 1, F.col("low")), F.when(F.col("high") % 2 == 1, F.col("high") - 1))
    blocks = sized.withColumn("number", F.explode(odd_ends)).where("number IS NOT NULL")
    block = F.concat(dotted(F.col("number") * size), F.lit("/"), (32 - F.col("bits")).cast("string"))
    return blocks.withColumn("block", block).drop("first", "last", "bits", "low", "high", "number")


def address_blocks(ranges: DataFrame, key: str) -> DataFrame:
    """``key`` and ``block``: the smallest set of blocks for the ranges of each key.

    Ranges are cut into cells first, so that a key with most of the ranges is
    spread over many tasks.  Only cells that are full can be part of a larger
    block; they are merged again, at most 256 for each key.
    """
    cells = ranges.withColumn("cell", F.explode(F.expr(f"sequence(first div {CELL}, last div {CELL})"))).select(
        key, "cell", F.greatest("first", F.col("cell") * CELL).alias("first"),
        F.least("last", (F.col("cell") + 1) * CELL - 1).alias("last"))
    merged = merge_ranges(cells, [key, "cell"]).drop("cell")
    full = F.col("last") - F.col("first") == CELL - 1
    return range_blocks(merged.where(~full).unionByName(merge_ranges(merged.where(full), [key])))


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules = classify_rules(read_table(spark, tables_dir, "ip_rules"))
    return rules.withColumn("valid", F.col("valid") & (F.col("ip_end") <= LAST_ADDRESS))


def province_address_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest list of blocks for each province of the address rules."""
    return address_blocks(_rules(spark, tables_dir).where("valid").select(
        "province", F.col("ip_start").alias("first"), F.col("ip_end").alias("last")), "province")


def run_province_address_blocks(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Write the blocks, and the malformed rule lines with file and line number."""
    rejects = _rules(spark, tables_dir).where(~F.col("valid")).select("src_file", "line_no", "value")
    write_with_quarantine(province_address_blocks(spark, tables_dir), rejects, f"{output_dir}/blocks", f"{output_dir}/rejects")
    return spark.read.parquet(f"{output_dir}/blocks")
