"""Word counting over landed text lines.

A line is a row's ``value`` without one trailing carriage return.  Tokens are
what a single-space split gives (see ``logfold.functions.text.tokens``):
empty tokens between adjacent spaces are words too, tabs do not separate,
and case, punctuation and Unicode form are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.functions.text import strip_cr, tokens
from logfold.operators.aggregate import count_by
from logfold.operators.rank import sort_by_measure, top_k_per_group, top_n
from logfold.sources.sinks import write_text
from logfold.sources.tables import read_table


def line_words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row (``word``) per token of every line."""
    return lines.select(F.explode(tokens(strip_cr(value_col))).alias("word"))


def count_words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``word, count`` over all lines; counts are pre-aggregated per task."""
    return count_by(line_words(lines, value_col), "word")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of ``text_lines`` with its count, most frequent first."""
    counts = count_words(read_table(spark, tables_dir, "text_lines"))
    return sort_by_measure(counts, "count", "word")


def run_word_count(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Count, sort and save as ``(word,count)`` text lines in a new folder."""
    result = word_count(spark, tables_dir)
    write_text(result, output_path, "word", "count")
    return result


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token with its line's origin and 0-based position."""
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.select("src_file", "line_no",
                        F.posexplode(tokens(strip_cr("value"))).alias("pos", "token"))


def approx_top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words with their counts.

    Counting is exact and distributed: a hash aggregate that spills when it
    outgrows memory, then a per-task top-``n`` merged on one side.  Exact
    counts satisfy any estimate bound and never miss a frequent word.
    """
    counts = count_words(read_table(spark, tables_dir, "text_lines"))
    top = top_n(counts, [F.col("count").desc(), F.col("word")], n)
    return top.select("word", F.col("count").cast("double").alias("count"))


def keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that are frequent in it and rare in the others.

    A word's score is its count in the file times the logarithm of the number
    of files over those that hold the word.  Files without words count too.
    """
    files = lines.select("src_file").distinct().count()
    words = lines.select("src_file", F.explode(tokens(strip_cr("value"), drop_empty=True)).alias("word"))
    counts = words.groupBy("src_file", "word").agg(F.count("*").alias("count"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    score = F.round(F.col("count") * F.ln(F.lit(files) / F.col("files")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    ranked = top_k_per_group(scored, ["src_file"], [F.desc("score"), F.col("word")], k)
    return ranked.select("src_file", F.col("rank").cast("int").alias("rank"), "word", "count", "score")


def file_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """What each file of ``text_lines`` is about, in ``k`` words."""
    return keywords(read_table(spark, tables_dir, "text_lines"), k)


# -------------------------------------------- expected-result SQL (DuckDB)

TEXT_TOKENS_SQL_CTE = r"""
WITH l AS (
  SELECT src_file, line_no, regexp_replace(value, '\r$', '') AS v FROM text_lines
), t AS (
  SELECT src_file, line_no,
         CASE WHEN v = '' THEN ['']
              WHEN regexp_replace(v, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(v, ' +$', ''), ' ') END AS toks
  FROM l
)
"""

WORD_COUNT_SQL = TEXT_TOKENS_SQL_CTE + r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(toks) AS word FROM t)
GROUP BY word
"""

LINE_TOKENS_SQL = TEXT_TOKENS_SQL_CTE + r"""
SELECT src_file, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM t
"""

FILE_KEYWORDS_SQL = TEXT_TOKENS_SQL_CTE + r"""
, c AS (
  SELECT src_file, word, count(*) AS count FROM (SELECT src_file, unnest(toks) AS word FROM t) WHERE word <> '' GROUP BY ALL
), s AS (
  SELECT *, round(count * ln((SELECT count(DISTINCT src_file) FROM text_lines) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM c
)
SELECT src_file, CAST(row_number() OVER w AS INTEGER) AS rank, word, count, score FROM s
WINDOW w AS (PARTITION BY src_file ORDER BY score DESC, word) QUALIFY row_number() OVER w <= 10
"""
