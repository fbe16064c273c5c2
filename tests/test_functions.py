"""Calendar, rounding and quarter flags."""

import datetime

from pyspark.sql import functions as F

from panelcast.functions.calendar import parse_date, week_ordinal, week_start
from panelcast.functions.numeric import quarter_flags, round_half_even, truncate


def test_week_start_covers_every_calendar_week(spark):
    rows = []
    for y in range(1988, 2016):
        for k in range(52):
            d = datetime.date(y, 1, 1) + datetime.timedelta(days=7 * k)
            rows.append((y, d.isocalendar()[1], d, y * 52 + k))
    df = spark.createDataFrame(rows, "y int, w int, d date, o long")
    bad = df.where(~week_start("y", "w").eqNullSafe(F.col("d")) | (week_ordinal("d") != F.col("o")))
    assert bad.count() == 0


def test_week_start_rejects_missing_weeks(spark):
    # 1992 starts with ISO week 1, so it has no week 53 slot; 1993 begins with week 53.
    df = spark.createDataFrame([(1992, 53), (1993, 53), (1993, 52), (2000, 0), (2000, 60)], "y int, w int")
    got = [r[0] for r in df.select(week_start("y", "w")).collect()]
    assert got == [None, datetime.date(1993, 1, 1), None, None, None]


def test_year_boundary_order(spark):
    df = spark.createDataFrame([(1992, 52), (1993, 53), (1993, 1)], "y int, w int")
    dates = [r[0] for r in df.select(week_start("y", "w")).collect()]
    assert dates == [datetime.date(1992, 12, 23), datetime.date(1993, 1, 1), datetime.date(1993, 1, 8)]


def test_parse_date_is_strict(spark):
    df = spark.createDataFrame([("1990-01-01",), ("1990-1-1",), ("1990-02-30",), ("junk",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_date("s")).collect()]
    assert got == [datetime.date(1990, 1, 1), None, None, None, None]


def test_rounding_and_truncation(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (2.7,), (-2.7,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0, 2, 2, 3, -3]
    assert [r[0] for r in df.select(truncate("x")).collect()] == [0, 1, 2, 2, -2]


def test_quarter_flags(spark):
    dates = [datetime.date(2001, 3, 31), datetime.date(2001, 4, 1), datetime.date(2001, 9, 30), datetime.date(2001, 10, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    flags = [tuple(r) for r in df.select(*quarter_flags(F.col("d"))).collect()]
    assert flags == [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1)]
