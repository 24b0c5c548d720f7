"""Column functions against plain Python models, on generated strings."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logfold.functions.netaddr import ipv4_fold, ipv4_number
from logfold.functions.text import is_digits, is_integer_text, split_fields, strip_cr, tokens
from logfold.functions.timefmt import packed_date

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def jvm_split(text, sep):
    """The JVM's one-character split: trailing empty fields dropped."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r.out for r in df.select(expr(F.col("v")).alias("out")).collect()]


@SETTINGS
@given(st.lists(st.text(alphabet="ab ,|\t\r.", max_size=8), min_size=1, max_size=40))
def test_split_matches_jvm_rules(spark, values):
    for sep in (",", "|", " ", "."):
        got = _eval(spark, values, lambda c: split_fields(c, sep))
        assert got == [jvm_split(v, sep) for v in values]


def test_split_on_all_short_strings(spark):
    """Every string of up to five letters, spaces and tabs (364 of them)."""
    import itertools
    values = ["".join(p) for n in range(6) for p in itertools.product("a \t", repeat=n)]
    assert len(values) == 364
    assert _eval(spark, values, tokens) == [jvm_split(v, " ") for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet="ab\r\n", max_size=5), min_size=1, max_size=30))
def test_strip_cr_removes_one_trailing_return(spark, values):
    got = _eval(spark, values, strip_cr)
    assert got == [v[:-1] if v.endswith("\r") else v for v in values]


def py_fold(address):
    parts = jvm_split(address, ".")
    if not all(p.isascii() and p.isdigit() and int(p) < 2 ** 63 for p in parts):
        return None
    n = 0
    for p in parts:
        n = ((n << 8) | int(p)) & (2 ** 64 - 1)
    return n - 2 ** 64 if n >= 2 ** 63 else n


def py_number(address):
    m = re.fullmatch(r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})", address)
    if not m or any(int(x) > 255 for x in m.groups()):
        return None
    a, b, c, d = map(int, m.groups())
    return a * 16777216 + b * 65536 + c * 256 + d


@SETTINGS
@given(st.lists(st.one_of(
    st.builds(lambda xs: ".".join(map(str, xs)), st.lists(st.integers(0, 300), min_size=1, max_size=5)),
    st.text(alphabet="0123456789. x+\r\u0661", max_size=12)), min_size=1, max_size=40))
def test_address_fold_and_number(spark, values):
    assert _eval(spark, values, ipv4_fold) == [py_fold(v) for v in values]
    assert _eval(spark, values, ipv4_number) == [py_number(v) for v in values]


# '\u0661' is ARABIC-INDIC DIGIT ONE: a Unicode digit that is not ASCII.
DIGIT_TEXT = st.text(alphabet="0123456789+- a\r\u0661", max_size=10)


@SETTINGS
@given(st.lists(st.one_of(DIGIT_TEXT, st.none()), min_size=1, max_size=40))
def test_digit_tests_match_patterns(spark, values):
    def full(pattern, v):
        return v is not None and re.fullmatch(pattern, v, flags=re.ASCII) is not None
    assert _eval(spark, values, is_digits) == [full(r"[0-9]+", v) for v in values]
    assert _eval(spark, values, is_integer_text) == [full(r"[+-]?[0-9]+", v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.builds(lambda y, m, d, t: f"{y:04d}{m:02d}{d:02d}{t}",
                                    st.integers(1, 9999), st.integers(0, 13),
                                    st.integers(0, 32), DIGIT_TEXT),
                          DIGIT_TEXT), min_size=1, max_size=40))
def test_packed_date_needs_eight_ascii_digits(spark, values):
    import datetime

    def model(v):
        head = v[:8]
        if not re.fullmatch(r"[0-9]{8}", head, flags=re.ASCII):
            return None
        try:
            return datetime.date(int(head[:4]), int(head[4:6]), int(head[6:8]))
        except ValueError:
            return None
    # Text starting with year 0000 is left out: Python dates begin at year 1.
    values = [v for v in values if not v.startswith("0000")] or ["x"]
    assert _eval(spark, values, packed_date) == [model(v) for v in values]
