"""Validation rules on made-up rows, and the CSV sinks' file format."""

import datetime
import glob
import math
import os
import tempfile

from panelcast.functions.columns import MEASUREMENTS
from panelcast.sources import ingest
from panelcast.sources.schemas import CASE_REPORTS, WEATHER_FEED

T0 = datetime.datetime(2001, 1, 20, 12, 0, 0)


def feed_row(city, year, week, date, received, value=1.0):
    return (city, "rg-001", year, week, date, *([value] * len(MEASUREMENTS)), received)


def test_feed_reasons_and_latest_valid_delivery(spark):
    # Made-up deliveries: each invalid kind once, a revision, and a later invalid
    # delivery that must not hide the older valid one.
    later = T0 + datetime.timedelta(days=3)
    rows = [
        feed_row("aa01", 2001, 1, "2001-01-01", T0, 1.0),
        feed_row("aa01", 2001, 1, "2001-01-01", later, 2.0),
        feed_row("aa01", 2001, 1, "2001-01-01", later, 2.0),
        feed_row("aa01", 2001, 2, None, T0),
        feed_row("aa01", 2001, 3, "2001-1-15", T0),
        feed_row("aa01", 2001, 4, "2001-02-30", T0),
        feed_row("aa01", 2001, 5, "2001-01-30", T0),
        feed_row("aa01", 2001, 6, "2001-02-05", T0, 6.0),
        feed_row("aa01", 2001, 6, None, later, 7.0),
        feed_row("aa01", 2001, 7, "2001-02-12", T0, float("nan")),
    ]
    raw = spark.createDataFrame(rows, WEATHER_FEED)
    reasons = {(r["weekofyear"], r["reason"]) for r in ingest.quarantine_feed(raw).collect()}
    assert reasons == {(2, "null_date"), (3, "bad_date"), (4, "bad_date"), (5, "date_mismatch"), (6, "null_date")}
    clean = {r["weekofyear"]: r for r in ingest.clean_feed(raw).collect()}
    assert sorted(clean) == [1, 6, 7]
    assert clean[1]["ndvi_ne"] == 2.0 and clean[1]["received_at"] == later
    assert clean[6]["ndvi_ne"] == 6.0 and clean[6]["week_start_date"] == datetime.date(2001, 2, 5)
    assert clean[7]["station_precip_mm"] is None  # NaN counts as missing


def test_case_reasons_normalisation_and_ties(spark):
    # Made-up reports: padded and upper-case codes, a revision, a tie on time.
    rows = [
        ("  AB12 ", 2001, 1, 5, T0),
        ("ab12", 2001, 1, 9, T0 + datetime.timedelta(days=7)),
        ("ab12\t", 2001, 2, 4, T0),
        ("ab12", 2001, 2, 6, T0),
        ("ab12", 2001, 3, None, T0),
        ("ab12", 2001, 4, -1, T0),
        ("ab12", 1992, 53, 3, T0),
        ("ab12", 1993, 53, 3, T0),
    ]
    raw = spark.createDataFrame(rows, CASE_REPORTS)
    reasons = {(r["year"], r["weekofyear"], r["reason"]) for r in ingest.quarantine_cases(raw).collect()}
    assert reasons == {(2001, 3, "null_cases"), (2001, 4, "negative_cases"), (1992, 53, "bad_week")}
    clean = {(r["year"], r["weekofyear"]): r for r in ingest.clean_cases(raw).collect()}
    assert {r["city"] for r in clean.values()} == {"ab12"}
    assert clean[(2001, 1)]["total_cases"] == 9
    assert clean[(2001, 2)]["total_cases"] == 6
    assert (1993, 53) in clean


def _forecast(spark):
    rows = [("b", 1993, 1, 4), ("b", 1993, 53, None), ("a", 1992, 52, 7), ("b", 1992, 52, 2), ("a", 1993, 53, 1)]
    return spark.createDataFrame(rows, "city string, year int, weekofyear int, total_cases bigint")


def _single_csv(path):
    files = glob.glob(os.path.join(path, "*.csv"))
    assert len(files) == 1
    return open(files[0]).read().splitlines()
