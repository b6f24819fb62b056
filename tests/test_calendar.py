"""Calendar expressions: Istanbul day, window bounds, date ranges, date text."""

import datetime as dt

from pyspark.sql import functions as F

from kasa.functions import dates, text
from kasa.operators.asof import date_spine


def test_istanbul_day_and_window(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 12, 31, 20, 59, 59, tzinfo=dt.timezone.utc),),
         (dt.datetime(2021, 12, 31, 21, 30, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
    day = dates.local_date(F.col("ts"))
    rows = df.select(day.alias("d"), dates.previous_year_start(day).alias("s")).collect()
    assert [(r.d, r.s) for r in rows] == [
        (dt.date(2021, 12, 31), dt.date(2020, 1, 1)), (dt.date(2022, 1, 1), dt.date(2021, 1, 1))]


def test_istanbul_day_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame(
            [(dt.datetime(2021, 12, 31, 21, 30, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(dates.local_date(F.col("ts"))).first()[0] == dt.date(2022, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_window_bounds():
    assert dates.window_bounds("2022-01-10") == (dt.date(2021, 1, 1), dt.date(2022, 1, 10))


def test_date_spine_ranges(spark):
    keys = spark.createDataFrame([("a",)], "instrument string")
    assert date_spine(keys, dt.date(2020, 2, 28), dt.date(2020, 3, 1)).count() == 3
    assert date_spine(keys, dt.date(2020, 3, 2), dt.date(2020, 3, 1)).count() == 0


def test_reorder_and_parse_date_text(spark):
    df = spark.createDataFrame([("3-1-2022",), ("07-01-2022",), ("07.01.2022",),
                                ("30-02-2019",), ("1-2",), ("01-02-2022-x",)], "t string")
    iso = text.reorder_date_text(F.col("t"))
    got = [(r.i, r.d) for r in df.select(iso.alias("i"), dates.parse_ymd(iso).alias("d")).collect()]
    assert got == [("2022-1-3", dt.date(2022, 1, 3)), ("2022-01-07", dt.date(2022, 1, 7)),
                   (None, None), ("2019-02-30", None), (None, None),
                   ("2022-02-01", dt.date(2022, 2, 1))]


def test_normalize_price_text(spark):
    from decimal import Decimal as D
    df = spark.createDataFrame([("13,7012 ₺",), ("1.234,5600 ₺",), ("13,7012 TL",),
                                ("13,0500 ₺",), ("7",), ("",)], "t string")
    clean = text.normalize_price_text(F.col("t"))
    got = [(r.c, r.p) for r in df.select(clean.alias("c"), text.parse_price(clean).alias("p")).collect()]
    assert got == [("13.7012", D("13.7012")), ("1.234.5600", None), ("13.7012 ", None),
                   ("13.0500", D("13.0500")), ("", None), ("", None)]
