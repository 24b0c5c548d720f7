"""Typed tables from delimited lines, with fields picked by position.

Lines have no header and no quoting; extra fields are ignored.  Three ways to
attach a schema are offered: an explicit ``StructType`` (``with_schema``), a
record class whose annotated fields become the schema (``as_records``), and
plain names over text fields (``with_names``).

``strict=True`` makes a short line or a bad number fail the job, as an
untyped split-and-convert program would.  ``strict=False`` gives nulls
instead, and ``split_valid`` separates good lines from rejects with a reason.
"""

from __future__ import annotations

import dataclasses
import typing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logfold.functions.text import field, is_integer_text, with_parts
from logfold.sources.tables import read_lines

_PY_TO_SPARK = {int: T.IntegerType(), str: T.StringType(), float: T.DoubleType(),
                bool: T.BooleanType()}


def _typed(value: Column, data_type: T.DataType, strict: bool, name: str) -> Column:
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        # Only an optionally signed run of ASCII digits is a number; the
        # plain cast would also accept surrounding spaces.
        number = F.when(is_integer_text(value), value.try_cast(data_type))
    else:
        number = value.try_cast(data_type)
    if not strict:
        return number
    return F.when(number.isNotNull(), number).otherwise(
        F.raise_error(F.concat(F.lit(f"bad value for {name}: "),
                               F.coalesce(value, F.lit("<missing>")))))


def with_schema(lines: DataFrame, schema: T.StructType, sep: str = " ",
                value_col: str = "value", strict: bool = True,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Field ``i`` of each line becomes column ``schema[i]``, cast to its type."""
    parts = F.col("_parts")
    cols = [F.col(k) for k in keep]
    for i, f in enumerate(schema.fields):
        cols.append(_typed(field(parts, i), f.dataType, strict, f.name).alias(f.name))
    return with_parts(lines, sep, value_col, "_parts").select(*cols)


def schema_of_record(record_class: type) -> T.StructType:
    """A ``StructType`` from a dataclass's annotated fields, in order."""
    hints = typing.get_type_hints(record_class)
    fields = []
    for f in dataclasses.fields(record_class):
        py_type = hints[f.name]
        nullable = py_type is not int
        fields.append(T.StructField(f.name, _PY_TO_SPARK[py_type], nullable))
    return T.StructType(fields)


def as_records(lines: DataFrame, record_class: type, sep: str = " ",
               value_col: str = "value", strict: bool = True) -> DataFrame:
    """Typed table whose schema comes from a record class."""
    return with_schema(lines, schema_of_record(record_class), sep, value_col, strict)


def with_names(lines: DataFrame, names: list[str], sep: str = " ",
               value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Fields ``0..len(names)-1`` as text columns, null when missing."""
    parts = F.col("_parts")
    return with_parts(lines, sep, value_col, "_parts").select(
        *[F.col(k) for k in keep], *[field(parts, i).alias(n) for i, n in enumerate(names)])


def read_delimited(lines: DataFrame, sep: str, fields: dict[str, tuple[int, T.DataType]],
                   value_col: str = "value", strict: bool = True,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Pick named fields by position: ``{"name": (index, type)}``."""
    parts = F.col("_parts")
    return with_parts(lines, sep, value_col, "_parts").select(
        *[F.col(k) for k in keep],
        *[_typed(field(parts, i), t, strict, name).alias(name) for name, (i, t) in fields.items()])


def cast_fields(df: DataFrame, types: dict[str, T.DataType], strict: bool = True) -> DataFrame:
    """Cast text columns to numbers; a bad value fails the job when ``strict``.

    Integers accept only an optionally signed run of ASCII digits; with
    ``strict=False`` bad values become null.
    """
    return df.select(*[_typed(F.col(c), types[c], strict, c).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def read_delimited_file(spark: SparkSession, path: str, sep: str, fields: dict[str, tuple[int, T.DataType]],
                        strict: bool = True) -> DataFrame:
    """Read a text file or folder and pick typed fields by position."""
    return read_delimited(read_lines(spark, path), sep, fields, strict=strict)
