"""Rule tables for the per-row cleaning functions, on rows built here."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartstar.functions.alloys import alloy_or_default, normalize_alloy
from cartstar.functions.calendar import calendar_columns, date_key, unpadded_date_key, utc_date
from cartstar.functions.keys import surrogate_key
from cartstar.functions.money import exact_sum, line_total
from cartstar.functions.prices import parse_price

PRICES = [
    ("1,234.56", 1234.56), ("60.00", 60.0), ("1.234,56", 1234.56), ("1.234", 1234.0),
    ("12٫50", 12.5), ("60,00", 60.0), ("1'88,00", 188.0), ("1,88.00", 1.88),
    ("1234.56", 123456.0), ("1'234.56", 123456.0), ("12.5", 125.0), ("1,234", 1.234),
    ("12,345", 12.345), ("1,234,567", None), ("1 234,56", None), ("", None), (None, None),
    ("abc", None), ("1,234,567.89", 1234567.89), ("12,34.56", 123456.0 / 10000 * 100),
]


def test_price_rule(spark):
    df = spark.createDataFrame([(t,) for t, _ in PRICES], "t string")
    got = dict(df.select("t", parse_price(F.col("t")).alias("p")).collect())
    for text, expected in PRICES:
        if text == "12,34.56":
            # Not comma-grouped (two digits after the comma): dots go, the comma becomes the point.
            expected = 12.3456
        assert got[text] == expected, text


def test_long_prices_keep_their_value_and_total(spark):
    df = spark.createDataFrame([("1234567890123,45",), ("1,2345678",)], "t string").withColumn("p", parse_price(F.col("t")))
    one, rate = F.lit(1).cast("bigint"), F.lit(decimal.Decimal("1")).cast(RATE)
    rows = df.select("p", line_total(F.col("p"), one, rate).alias("total")).collect()
    assert [tuple(r) for r in rows] == [(1234567890123.45, 1234567890123.45), (1.2345678, 1.23)]


ALLOYS = [
    ("white-585", "white 585"), ("red_white-375", "red white 375"), ("stainless_steel", "stainless steel"),
    ("yellow-750-matte", "yellow 750"), ("white585", "whit 585"), ("950_platinum", "9 950"),
    ("", None), (None, None), ("Alloy-9", "Alloy 9"), ("ab1", "a 1"), ("ёлка-375", "ёлка 375"), ("7", "7 7"),
]


def test_alloy_rule(spark):
    df = spark.createDataFrame([(a,) for a, _ in ALLOYS], "a string")
    got = dict(df.select("a", normalize_alloy(F.col("a")).alias("n")).collect())
    for raw, expected in ALLOYS:
        assert got[raw] == expected, raw


def test_alloy_default(spark):
    df = spark.createDataFrame([("",), (None,)], "a string")
    assert {r.n for r in df.select(alloy_or_default(F.col("a")).alias("n")).collect()} == {"Undefined"}


DATES = [
    (1578700800, "2020-01-11", "20200111", "2020111", 1, 7, "Sat", "Weekend"),
    (1604188800, "2020-11-01", "20201101", "2020111", 4, 1, "Sun", "Weekend"),
    (1586217600, "2020-04-07", "20200407", "202047", 2, 3, "Tues", "Weekday"),
    (1586303999, "2020-04-07", "20200407", "202047", 2, 3, "Tues", "Weekday"),
    (-1, "1969-12-31", "19691231", "19691231", 4, 4, "Wed", "Weekday"),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_is_utc_whatever_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(d[0],) for d in DATES], "ts bigint")
        day = utc_date(F.col("ts"))
        cols = calendar_columns(day)
        rows = df.select("ts", cols["full_date"].alias("d"), date_key(day).alias("k"),
                         unpadded_date_key(day).alias("u"), cols["quarter"].alias("q"),
                         cols["day_of_week"].alias("w"), cols["day_of_week_short"].alias("s"),
                         cols["is_weekday_or_weekend"].alias("c")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    got = {r.ts: (r.d.isoformat(), r.k, r.u, r.q, r.w, r.s, r.c) for r in rows}
    for ts, *expected in DATES:
        assert got[ts] == tuple(expected), ts


def test_surrogate_key_writes_null_as_token(spark):
    import hashlib
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    key = df.select(surrogate_key("x", "y", "z").alias("k")).first().k
    assert key == hashlib.md5("a-<null>-c".encode()).hexdigest()


RATE = T.DecimalType(14, 11)


def test_line_total_rounds_half_away_from_zero_exactly(spark):
    rows = [(decimal.Decimal("1000.5"), 1, decimal.Decimal("1.25")),      # 1250.625 -> 1250.63
            (decimal.Decimal("100"), 2, decimal.Decimal("0.00004012345")),  # 0.00802469 -> 0.01
            (decimal.Decimal("1.005"), 1, decimal.Decimal("1")),            # 1.005 -> 1.01
            (decimal.Decimal("25"), 4, None)]
    schema = T.StructType([T.StructField("p", T.DecimalType(18, 6)), T.StructField("a", T.LongType()),
                           T.StructField("r", RATE)])
    df = spark.createDataFrame(rows, schema)
    got = [r.t for r in df.select(line_total(F.col("p"), F.col("a"), F.col("r")).alias("t")).collect()]
    assert got == [1250.63, 0.01, 1.01, None]


def test_exact_sum_does_not_drift(spark):
    df = spark.createDataFrame([(0.1,)] * 10 + [(0.2,)] * 10 + [(None,)], "v double")
    assert df.agg(exact_sum(F.col("v")).alias("s")).first().s == 3.0
    assert spark.createDataFrame([(None,)], "v double").agg(exact_sum(F.col("v")).alias("s")).first().s is None


def test_dates_are_dates(spark):
    df = spark.createDataFrame([(0,)], "ts bigint")
    assert df.select(utc_date(F.col("ts")).alias("d")).first().d == dt.date(1970, 1, 1)
