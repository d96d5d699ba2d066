"""Column functions: day parsing, calendar arithmetic, clipping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopcast.functions import clip, daily_calendar, fill_zero, in_period, month_index, nan_to_null, sale_day


def test_sale_day_is_strict(spark):
    texts = {
        "2015-10-01": dt.date(2015, 10, 1),
        "  2015-10-31  ": dt.date(2015, 10, 31),
        "2016-02-29": dt.date(2016, 2, 29),
        "2015-02-30": None,
        "2014-13-01": None,
        "2015-10-32": None,
        "0000-00-00": None,
        "31.10.2015": None,
        "2015/10/31": None,
        "2015-1-05": None,
        "\t2015-10-01": None,
        "": None,
        "NULL": None,
        "n/a": None,
    }
    df = spark.createDataFrame([(k,) for k in texts] + [(None,)], "date string")
    got = {r["date"]: r["day"] for r in df.select("date", sale_day("date").alias("day")).collect()}
    assert got == {**texts, None: None}


def test_month_index(spark):
    df = spark.createDataFrame([(2013, 1), (2015, 10), (2012, 12), (2000, 1)], "y int, m int")
    assert [r[0] for r in df.select(month_index("y", "m")).collect()] == [1, 34, 0, -155]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-3.0,), (5.0,), (25.0,), (None,)], "x double")
    assert [r[0] for r in df.select(clip("x")).collect()] == [0.0, 5.0, 20.0, None]


def test_nan_to_null_and_fill(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [None, 1.5, None]
    assert [r[0] for r in df.select(fill_zero(nan_to_null("x"))).collect()] == [0.0, 1.5, 0.0]


def test_in_period_half_open(spark):
    df = spark.createDataFrame(
        [(dt.date(2015, 9, 30),), (dt.date(2015, 10, 1),), (dt.date(2015, 10, 31),), (dt.date(2015, 11, 1),), (None,)],
        "d date",
    )
    got = [r[0] for r in df.select(in_period("d", "2015-10-01", "2015-11-01")).collect()]
    assert got == [False, True, True, False, False]


def test_daily_calendar(spark):
    days = [r["day"] for r in daily_calendar(spark, "2015-10-01", "2015-11-01").collect()]
    assert len(days) == 31 and days[0] == dt.date(2015, 10, 1) and days[-1] == dt.date(2015, 10, 31)
    assert daily_calendar(spark, "2015-10-01", "2015-10-01").count() == 0
    assert daily_calendar(spark, "2015-11-01", "2015-10-01").count() == 0
    leap = daily_calendar(spark, "2016-02-01", "2016-03-01").agg(F.count("*")).first()[0]
    assert leap == 29


def test_sale_day_with_several_formats(spark):
    df = spark.createDataFrame([("2015-10-31",), ("31.10.2015",), ("2015/10/31",), ("10/31/2015",)], "date string")
    fmts = ("yyyy-MM-dd", "dd.MM.yyyy", "yyyy/MM/dd")
    got = [r[0] for r in df.select(sale_day("date", fmts)).collect()]
    assert got == [dt.date(2015, 10, 31)] * 3 + [None]
