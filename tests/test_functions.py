"""Column expressions on small hand-built rows, including odd values."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions import calendar as C
from starforge.functions import cleaning as X
from starforge.functions.keys import hash_key


def one_col(spark, values, typ, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blanks_to_null(spark):
    assert one_col(spark, ["", "   ", "\t", " a ", None], "string", X.blanks_to_null) == [None, None, None, " a ", None]


def test_truncate_utf8_never_splits_a_character(spark):
    assert one_col(spark, ["aéé"], "string", lambda c: X.truncate_utf8(c, 4)) == ["aé"]
    assert one_col(spark, ["abc", "€€", "a€"], "string", lambda c: X.truncate_utf8(c, 3)) == ["abc", "€", "a"]
    long = "x" * 255 + "é" + "y"
    assert one_col(spark, [long], "string", X.truncate_utf8) == ["x" * 255]


def test_strict_integer_text(spark):
    vals = [" 7 ", "8", "", "x", "7.5", "99999999999", "-3", None]
    assert one_col(spark, vals, "string", X.parse_int_text) == [7, 8, None, None, None, None, -3, None]
    assert one_col(spark, vals, "string", X.int_text_fails) == [False, False, False, True, True, True, False, False]


def test_decimal_truncates_toward_zero(spark):
    got = one_col(spark, [218.9, -73.5, float("nan"), None], "double", X.truncate_to_decimal0)
    assert [None if v is None else int(v) for v in got] == [218, -73, None, None]


def test_double_text(spark):
    assert one_col(spark, [1540919166796.0, 1.5, None], "double", X.double_text) == ["1540919166796.0", "1.5", None]


def test_text_to_date_and_numbers(spark):
    assert one_col(spark, ["1743-11-01", "junk", "2013-13-01", "n/a"], "string", X.text_to_date) == [
        dt.date(1743, 11, 1), None, None, None,
    ]
    assert one_col(spark, ["1.25", "", " 2 ", "x"], "string", X.text_to_double) == [1.25, None, 2.0, None]


def test_epoch_conversions_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(1541289600796,)], "ts bigint")
        r = df.select(
            C.from_epoch_millis(F.col("ts")).alias("ms"),
            C.from_epoch_whole_seconds(F.col("ts")).alias("s"),
            C.weekday_name(C.from_epoch_millis(F.col("ts"))).alias("name"),
            C.weekday_number(C.from_epoch_millis(F.col("ts"))).alias("num"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r["ms"] == dt.datetime(2018, 11, 4, 0, 0, 0, 796000)
    assert r["s"] == dt.datetime(2018, 11, 4, 0, 0, 0)
    assert r["name"] == "Sunday"
    assert r["num"] == 0


def test_iso_week_and_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 5),)], "t timestamp_ntz")
    parts = C.calendar_parts(F.col("t"))
    r = df.select(parts["week"].alias("w"), parts["year"].alias("y")).first()
    assert (r["w"], r["y"]) == (1, 2018)


def test_sas_dates(spark):
    got = one_col(spark, [20545.0, 0.0, -0.5, None, float("nan")], "double", C.from_sas_date)
    assert got == [dt.date(2016, 4, 1), dt.date(1960, 1, 1), dt.date(1959, 12, 31), None, None]


def test_hash_key(spark):
    df = spark.createDataFrame([(7, dt.datetime(2018, 11, 4)), (None, dt.datetime(2018, 11, 4))], "s int, t timestamp_ntz")
    got = [r[0] for r in df.select(hash_key(F.col("s"), F.col("t"))).collect()]
    assert got == ["93256ceca7165604d798212fa0d846eb", None]


def longest_prefix(s, width):
    out = ""
    for ch in s:
        if len((out + ch).encode("utf-8")) > width:
            break
        out += ch
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=20), st.integers(4, 30))
def test_truncate_utf8_is_the_longest_fitting_prefix(spark, texts, width):
    got = one_col(spark, texts, "string", lambda c: X.truncate_utf8(c, width))
    assert got == [longest_prefix(t, width) for t in texts]


def int_or_none(text):
    s = text.strip(" \t")
    body = s[1:] if s[:1] in "+-" else s
    if not body.isdigit() or not body.isascii():
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(alphabet=" \t+-0123456789x.", max_size=12), min_size=1, max_size=25))
def test_strict_integer_text_matches_a_plain_rule(spark, texts):
    texts = texts + ["2147483647", "2147483648", "-2147483648", "+0007"]
    assert one_col(spark, texts, "string", X.parse_int_text) == [int_or_none(t) for t in texts]
