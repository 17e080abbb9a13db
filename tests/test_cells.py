"""Cell trimming, strict parsing and lenient coercion on small made-up cells,
including odd ones (padding with tabs and no-break spaces, U+0085, junk)."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions import cells as C


def one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(fn(F.col("c"))).collect()]


def test_null_if_blank(spark):
    got = one(spark, [" a ", "\ta\t", " a ", "   ", "\u0085a", None, "a b", "　x "],
              C.null_if_blank)
    assert got == ["a", "a", "a", None, "\u0085a", None, "a b", "x"]


def test_null_if_blank_is_idempotent(spark):
    vals = ["   x \t", "", None, " y", "z\u0085 "]
    once = one(spark, vals, C.null_if_blank)
    twice = one(spark, vals, lambda c: C.null_if_blank(C.null_if_blank(c)))
    assert once == twice


def test_strict_int(spark):
    assert one(spark, ["+6", "007", "-1", "", " 12 ", None], C.strict_int) == [6, 7, -1, None, 12, None]
    for bad in ["6.0", "1e3", "2147483648", "1 000", "x12"]:
        with pytest.raises(Exception, match="invalid Quantity"):
            one(spark, [bad], C.strict_int)


def test_strict_double(spark):
    got = one(spark, [".5", "1e3", "1.5d", "NaN", "Infinity", "-Infinity", "2.6e+00", "3"], C.strict_double)
    assert got[:3] == [0.5, 1000.0, 1.5]
    assert got[3] != got[3]
    assert got[4:] == [float("inf"), float("-inf"), 2.6, 3.0]
    for bad in ["nan", "inf", "1,5", "£3", "0x1p3"]:
        with pytest.raises(Exception, match="invalid UnitPrice"):
            one(spark, [bad], C.strict_double)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_strict_epoch_millis_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = one(spark, ["12/1/2010 8:26", "01/02/2011 08:05", "3/13/2011 2:30", "2/30/2011 8:00",
                          "12/1/2010 24:00", "4/31/2023 1:00", ""], C.strict_epoch_millis)
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert got == [1291191960000, 1293955500000, 1299983400000, 1298880000000, 1291248000000,
                   1682816400000, None]


def test_strict_epoch_millis_rejects(spark):
    for bad in ["2/32/2011 8:00", "12/1/10 8:26", "12/1/2010 8:26:00", "13/1/2010 8:26", "12/1/2010 24:01",
                "2024-01-01"]:
        with pytest.raises(Exception, match="invalid InvoiceDate"):
            one(spark, [bad], C.strict_epoch_millis)


def test_strict_parsers_hold_with_ansi_off(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert one(spark, ["+6"], C.strict_int) == [6]
        with pytest.raises(Exception):
            one(spark, ["6.0"], C.strict_int)
        with pytest.raises(Exception):
            one(spark, ["nan"], C.strict_double)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_safe_int(spark):
    assert one(spark, [4294967297, 2147483648, -1], lambda c: C.safe_int(c, T.LongType()), "bigint") == \
        [1, -2147483648, -1]
    assert one(spark, ["6", " 6", "abc", "+6", "6\n", None], lambda c: C.safe_int(c, T.StringType())) == \
        [6, None, None, 6, None, None]
    assert one(spark, [6.0], lambda c: C.safe_int(c, T.DoubleType()), "double") == [None]


def test_safe_long(spark):
    assert one(spark, ["9223372036854775807", "9223372036854775808", "C123", " 5"],
               lambda c: C.safe_long(c, T.StringType())) == [9223372036854775807, None, None, None]
    assert one(spark, [7], lambda c: C.safe_long(c, T.IntegerType()), "int") == [7]


def test_safe_double(spark):
    got = one(spark, ["2.5", ".85", "2.6e+00", " 2.5\t", " 2.5", "NaN", "Infinity", "1e999", "1,5", None],
              lambda c: C.safe_double(c, T.StringType()))
    assert got == [2.5, 0.85, 2.6, 2.5, None, None, None, None, None, None]
    got = one(spark, [float("nan"), float("inf"), 3.0], lambda c: C.safe_double(c, T.DoubleType()), "double")
    assert got == [None, None, 3.0]


def test_record_summary_prints_null(spark):
    df = spark.createDataFrame([("C2", "B", -1, None, None)], "a string, b string, q int, c string, d string")
    line = df.select(C.record_summary("a", "b", "q", "c", "d")).first()[0]
    assert line == "invoice=C2, stock=B, qty=-1, customer=null, country=null"


def test_payload_length_line(spark):
    df = spark.createDataFrame([(b"abc",), (b"",), (None,)], "v binary")
    assert [r[0] for r in df.select(C.payload_length_line("v")).collect()] == ["len=3", "len=0", None]
