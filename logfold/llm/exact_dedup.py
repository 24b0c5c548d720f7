"""Exact deduplication of document texts by skew-safe combining.

Two texts are copies when they agree after dropping ASCII white space.  Rows
are combined three times, each time grouped by the whole normalised text next
to its digest: inside each map task, per salt after a first shuffle, and over
all salts after a second.  A text that makes up a third of the corpus thus
reaches any one task as a handful of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.sources.tables import read_table

SALTS = 64
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ID_SPAN = str(1 << 64)
_NO_ID = str(1 << 63)


def without_white_space(text: Column) -> Column:
    """The text without space, tab, line feed, vertical tab, form feed or return."""
    return reduce(lambda t, c: F.replace(t, F.lit(c)), _WHITE_SPACE, text)


def _combine(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, "digest", "content").agg(
        F.sum("copies").alias("copies"), F.max("n_chars").alias("n_chars"),
        F.max("rank").alias("rank"))


def copy_groups(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per distinct text: digest, keep_id and group_size.

    The row kept is the one with the most characters before normalisation,
    then the smallest ``doc_id``; rows without an id come last.  ``rank``
    orders both in one number, so that partial sums stay in a hash map.
    """
    wide = "decimal(20,0)"
    doc = F.coalesce(F.col("doc_id").cast(wide), F.lit(_NO_ID).cast(wide))
    rows = docs.select(
        (F.spark_partition_id() % salts).alias("salt"), "digest", "content",
        F.lit(1).cast("long").alias("copies"), "n_chars",
        (F.col("n_chars").cast("decimal(10,0)") * F.lit(_ID_SPAN).cast(wide) - doc).alias("rank"))
    groups = _combine(_combine(rows, "salt"))
    keep = F.col("n_chars").cast("decimal(10,0)") * F.lit(_ID_SPAN).cast(wide) - F.col("rank")
    return groups.select(
        "digest", F.when(keep < F.lit(_NO_ID).cast(wide), keep.cast("long")).alias("keep_id"),
        F.col("copies").alias("group_size"))


def mark_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Every document with the id of the copy that stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the
    normalised text), one row per input row; other columns of ``docs`` are
    ignored.  A null text is empty, and empty texts are copies of each other.
    Rows repeated with the winning id are all marked kept.  Only texts with
    copies go through the join back, spread over ``salts`` keys each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.length(text).alias("n_chars"),
                       without_white_space(text).alias("content"))
    rows = rows.withColumn("digest", F.sha2("content", 256))
    copied = (copy_groups(rows, salts).where("group_size > 1")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))
    keys = rows.select("doc_id", "digest",
                       F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int").alias("salt"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return keys.join(copied, ["digest", "salt"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.col("digest").alias("text_sha256"))


def documents_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies among all documents: which row of each group of equal texts stays."""
    return mark_copies(read_table(spark, tables_dir, "documents"))


# The same marking stated in DuckDB SQL over a ``documents`` view.
EXACT_COPIES_SQL = r"""
WITH rows AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, first(doc_id) OVER w AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id IS NOT DISTINCT FROM first(doc_id) OVER w AS kept, text_sha256
FROM rows
WINDOW w AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id NULLS LAST)
"""
