"""Readers for landed tables and raw text files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in a folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line (``value``) of a text file, folder or glob.

    Files are split across tasks like any text input.  With ``with_file``
    each row also carries ``src_file``, the path of the file it came from.
    """
    lines = spark.read.text(path)
    if with_file:
        lines = lines.select(F.col("_metadata.file_path").alias("src_file"), "value")
    return lines


def from_rows(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A table from an in-memory list of tuples (small inputs and tests)."""
    return spark.createDataFrame(rows, schema)
