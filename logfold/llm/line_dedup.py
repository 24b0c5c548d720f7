"""Line deduplication that returns per-document keep bitmaps, not text.

Lines become 128-bit keys.  The places of each key are first combined per
document and then per salt, so a line found in a third of all documents is a
few rows; these are range-partitioned by key and sorted by document and
position, and a running window streams over them to find each key's first
place and number of documents.  The result is a bitmap per document, one bit
per line, and only for documents that lose a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logfold.session import scratch_path
from logfold.sources.tables import read_table

SALTS = 64
WORD_BITS = 64
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key_text(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(_WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.length(bare)
    # lower() is the quick way and the same where no other letters occur
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _with_text_id(docs: DataFrame) -> DataFrame:
    """Tells apart rows that share a ``doc_id`` but not a text."""
    return docs.withColumn("text_id", F.xxhash64("text"))


def line_places(docs: DataFrame) -> DataFrame:
    """Key and place of every line that is not blank."""
    lines = _with_text_id(docs.select("doc_id", "text")).select(
        "doc_id", "text_id", F.posexplode(text_lines(F.col("text"))).alias("pos", "line"))
    lines = lines.select("doc_id", "text_id", "pos", line_key_text(F.col("line")).alias("line"))
    return lines.where("line <> ''").select(
        "doc_id", "text_id", "pos", F.unhex(F.md5("line")).alias("key"))


def key_summary(places: DataFrame, salts: int = SALTS) -> DataFrame:
    """First place and number of documents of each line key, by streaming sorted places."""
    place = F.struct("doc_id", "text_id", "pos")
    per_doc = places.groupBy("key", "doc_id").agg(F.min(place).alias("place"))
    salted = (per_doc.groupBy("key", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
              .agg(F.count("*").alias("docs"), F.min("place").alias("place")))
    in_order = Window.partitionBy("key").orderBy("place")
    return (salted.repartitionByRange("key").sortWithinPartitions("key", "place")
            .select("key", F.row_number().over(in_order).alias("turn"), "place",
                    F.sum("docs").over(Window.partitionBy("key")).alias("n_docs"))
            .where("turn = 1").drop("turn"))


def keep_bitmaps(places: DataFrame, min_docs: int = 10,
                 keep_first: bool = False) -> DataFrame:
    """Bitmaps (doc_id, text_id, keep_bits) of the documents that lose lines.

    Lines whose key occurs in at least ``min_docs`` documents are dropped
    everywhere or, with ``keep_first``, everywhere but at their first place.
    Bit ``i % 64`` of ``keep_bits[i / 64]`` is set if line i stays; lines
    beyond the array stay, as do all lines of documents without a row.
    """
    common = key_summary(places).where(F.col("n_docs") >= min_docs)
    dropped = places.join(common, "key")
    if keep_first:
        dropped = dropped.where(F.struct("doc_id", "text_id", "pos") != F.col("place"))
    words = (dropped.groupBy("doc_id", "text_id", F.expr(f"pos div {WORD_BITS}").cast("int").alias("word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, pos % {WORD_BITS}))").alias("bits")))
    by_doc = words.groupBy("doc_id", "text_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("drops"),
        F.max("word").alias("last"))
    return by_doc.select("doc_id", "text_id", F.expr(
        "transform(sequence(0, last), w -> ~coalesce(try_element_at(drops, w), 0L))").alias("keep_bits"))


def dedupe_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Each document's row with its kept text: row, text, n_lines and n_dropped.

    ``row`` holds all columns of ``docs`` as they were.  Null and empty texts
    hold one empty line, which is never dropped, and become empty.  Repeated
    rows of one ``doc_id`` count as one document; so do rows without an id.
    """
    places_path = scratch_path(docs.sparkSession, "line-places")
    line_places(docs).write.parquet(places_path)
    places = docs.sparkSession.read.parquet(places_path)
    bitmaps = keep_bitmaps(places, min_docs, keep_first).select(
        F.col("doc_id").alias("bitmap_doc"), F.col("text_id").alias("bitmap_text"), "keep_bits")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.struct(*docs.columns).alias("row"))
    rows = rows.join(bitmaps, F.col("doc_id").eqNullSafe(F.col("bitmap_doc"))
                     & (F.col("text_id") == F.col("bitmap_text")), "left")
    rows = rows.withColumn("lines", text_lines(F.col("row.text")))
    kept = F.expr(f"""CASE WHEN keep_bits IS NULL THEN lines ELSE filter(lines, (line, i) ->
        (shiftright(coalesce(get(keep_bits, cast(i div {WORD_BITS} AS int)), -1L), i % {WORD_BITS}) & 1L) = 1L) END""")
    return rows.withColumn("kept", kept).select(
        "row", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))


def without_common_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """The documents with ``text`` reduced to its kept lines, all other columns as they are."""
    return dedupe_lines(docs, min_docs, keep_first).select(
        *[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document after lines found in ten or more documents are dropped."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedupe_lines(docs).select("row.doc_id", "n_lines", "n_dropped",
                                     F.sha2("text", 256).alias("kept_sha256"))


# The same digests stated in DuckDB SQL over a ``documents`` view.
COMMON_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, pos, line[pos] AS line,
         translate(trim(line[pos], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS line,
               unnest(range(1, len(line) + 1)) AS pos FROM documents)),
common AS (
  SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (common.key IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key) GROUP BY doc_id
"""
