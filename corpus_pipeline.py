"""The training-corpus pipeline: from raw documents to token ids.

``STAGES`` names the stages in order; each takes the session, the documents
left by the stage before and the folder of the tables, and returns the
documents it keeps.  ``run`` applies them all, writing each stage's result to
shared storage before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.llm import byte_bpe, decontaminate, line_dedup, near_dedup, quality
from logfold.llm.components import stored
from logfold.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.quality_model(docs, read_table(spark, tables_dir, "labels")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes lines found in ten or more documents; ``n_chars`` follows the text."""
    lines = line_dedup.without_common_lines(docs)
    if "n_chars" in docs.columns:
        lines = lines.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return lines


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the texts and decodes them again; returns doc_id, ids, n_tokens and the decoded bytes' digest."""
    encoded = byte_bpe.encode_documents(docs).select(
        "doc_id", F.col("ids").alias("tokens"), F.size("ids").cast("long").alias("n_tokens"), "ids")
    return byte_bpe.decode_documents(encoded).select(
        "doc_id", F.col("tokens").alias("ids"), "n_tokens", F.sha2("data", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_common_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of the documents that pass every stage."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
