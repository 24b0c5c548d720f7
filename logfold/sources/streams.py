"""Stream sources: landed files, message topics, log-agent events, sockets.

File streams are replayable: a restarted query continues from its
checkpoint, which records the files already processed.  A landing folder
receives new files over time; ``max_files_per_trigger`` bounds each batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logfold.functions.text import decode_utf8


def landing_stream(spark: SparkSession, folder: str, schema: StructType,
                   fmt: str = "parquet", max_files_per_trigger: int | None = None,
                   file_glob: str | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the files that land in ``folder`` (oldest first).

    A batch is bounded by a number of files or by their bytes, not by both; it
    takes one file at least.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table stored as ``<tables_dir>/<name>.parquet``.

    A folder table streams its part files; a single-file table streams from
    its parent folder with a file-name filter (a file stream needs a folder).
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    pace = {"max_files_per_trigger": max_files_per_trigger, "max_bytes_per_trigger": max_bytes_per_trigger}
    if os.path.isdir(path):
        return landing_stream(spark, path, schema, **pace)
    return landing_stream(spark, tables_dir, schema, file_glob=f"{name}.parquet", **pace)


def stream_lines(spark: SparkSession, source: str = "text", **options: str) -> DataFrame:
    """A stream of text lines (``value``).

    ``source="text"`` reads files landing in ``options["path"]``;
    ``source="socket"`` reads a TCP socket (``host``, ``port``) and is not
    replayable.
    """
    if source == "socket":
        return spark.readStream.format("socket").options(**options).load()
    path = options.pop("path")
    return spark.readStream.format("text").options(**options).load(path)


def stream_kafka(spark: SparkSession, brokers: str, topics: list[str],
                 start: str = "earliest", max_offsets_per_trigger: int | None = None,
                 **options: str) -> DataFrame:
    """A topic stream with key and value decoded to text.

    Needs the Kafka connector on the classpath.  ``max_offsets_per_trigger``
    caps each batch across all partitions; the checkpoint, not the broker's
    committed offsets, decides where a restarted query resumes.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", start))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(decode_utf8("key").alias("key"), decode_utf8("value").alias("value"),
                      "topic", "partition", "offset", "timestamp")
