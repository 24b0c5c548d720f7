"""Projection, range filter, SQL over views, preview and tuple text."""

from pyspark.sql import functions as F

from logfold.operators.relational import filter_range, project, run_sql
from logfold.sources.sinks import preview, tuple_text


def test_filter_range_inclusive_and_pushed_down(spark, scratch):
    spark.range(0, 10).write.parquet(f"{scratch}/t")
    df = spark.read.parquet(f"{scratch}/t")
    got = filter_range(df, "id", 1, 3)
    assert sorted(r.id for r in got.collect()) == [1, 2, 3]
    assert sorted(r.id for r in filter_range(df, "id", lower=8).collect()) == [8, 9]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,1), LessThanOrEqual(id,3)]" in plan


def test_project_and_sql(spark, capsys):
    df = spark.createDataFrame([(1, "a", 30), (2, "b", 27)], "id int, name string, age int")
    assert project(df, "name", years="age").columns == ["name", "years"]
    out = run_sql(spark, "SELECT name FROM user WHERE age >= 28", user=df)
    assert [r.name for r in out.collect()] == ["a"]
    preview(df, 1)
    shown = capsys.readouterr().out
    assert "|1  |a   |30 |" in shown and "|2 " not in shown


def test_tuple_text_nesting(spark):
    df = spark.createDataFrame([("h", "u", 3)], "host string, url string, count bigint")
    row = df.select(tuple_text("host", tuple_text("url", "count")).alias("t")).first()
    assert row.t == "(h,(u,3))"
    assert df.select(tuple_text(F.lit(None).cast("string")).alias("t")).first().t == "(null)"


def test_cast_fields_and_delimited_file(spark, scratch):
    import pytest
    from pyspark.sql import types as T

    from logfold.sources.delimited import cast_fields, read_delimited_file
    df = spark.createDataFrame([("1", "x"), (" 2", "y"), ("+3", "z")], "a string, b string")
    lenient = cast_fields(df, {"a": T.IntegerType()}, strict=False)
    assert [r.a for r in lenient.collect()] == [1, None, 3]
    with pytest.raises(Exception):
        cast_fields(df, {"a": T.IntegerType()}).collect()
    path = f"{scratch}/lines.txt"
    with open(path, "w") as f:
        f.write("x|x|10|20|x|x|North\nx|x|30|40|x|x|South|extra\n")
    got = read_delimited_file(spark, path, "|", {"start": (2, T.LongType()), "province": (6, T.StringType())})
    assert sorted(tuple(r) for r in got.collect()) == [(10, "North"), (30, "South")]


def test_join_dimension_and_load_date(spark):
    import datetime

    from logfold.operators.relational import join_dimension, with_load_date
    facts = spark.createDataFrame([("A", 1), ("B", 2), ("X", 3)], "lac string, v int")
    dim = spark.createDataFrame([("A", "1.0"), ("B", "2.0"), ("B", "2.5")], "lac string, lon string")
    assert sorted(tuple(r) for r in join_dimension(facts, dim, "lac").collect()) == [
        ("A", 1, "1.0"), ("B", 2, "2.0"), ("B", 2, "2.5")]
    day = datetime.date(2024, 3, 1)
    assert with_load_date(facts, day).first().accesse_date == day


def test_agent_body_decoding_replaces_bad_bytes(spark):
    from logfold.plans.message_log import agent_bodies
    # made-up agent events for the test: a body with an invalid byte and a bad time header
    events = spark.createDataFrame(
        [({"timestamp": "1709251400555", "host": "h1"}, bytes([0x61, 0xFF])),
         ({"timestamp": "12x", "host": "h2"}, b""),
         ({"host": "h3"}, "café".encode())],
        "headers map<string,string>, body binary")
    got = [tuple(r) for r in agent_bodies(events).collect()]
    assert got == [(1709251400555, "h1", "a�"), (None, "h2", ""), (None, "h3", "café")]
