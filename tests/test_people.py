"""Person-record jobs: schemas, sorts, exports, database reads and merges."""

import os

import pytest
from pyspark.sql import functions as F


# Person lines below are made up for the test, bad lines included.
LINES = ["1 ann 27", "2 bob 28", "3 cyd 35", "4 dee 35 ignored", "5 eli 100", "6 fay", "7 gus x"]


def _tables(spark, folder, lines=LINES, name="people", file="a.txt"):
    spark.createDataFrame([(f"people/{file}", i, v) for i, v in enumerate(lines)],
                          "src_file string, line_no bigint, value string") \
        .write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_positions_are_consecutive_over_many_partitions(spark):
    from logfold.operators.rank import with_position
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v")).repartition(13)
    got = with_position(df, [F.col("v")], "pos").collect()
    assert sorted((r.pos, r.v) for r in got) == [(i + 1, i) for i in range(5000)]


def test_positions_of_empty_input(spark):
    from logfold.operators.rank import with_position
    empty = spark.createDataFrame([], "v bigint")
    assert with_position(empty, [F.col("v")]).count() == 0
