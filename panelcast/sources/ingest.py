"""Validation, quarantine and deduplication of the raw feeds.

Each raw row gets a rejection ``reason`` (null when valid).  Valid rows are
reduced to one row per (city, year, weekofyear): the latest delivery of a
weather week, the final report of a case week.  The reduction is a
``groupBy`` with a ``max`` over a struct whose leading fields are the
ordering, so Spark combines map-side before the shuffle and a hot key never
ships more than one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import is_week_start, parse_date, week_start
from panelcast.functions.columns import KEY, MEASUREMENTS
from panelcast.functions.numeric import nan_to_null

FEED_REASONS = ["null_date", "bad_date", "date_mismatch"]
CASE_REASONS = ["null_cases", "negative_cases", "bad_week"]

CLEAN_FEED_COLUMNS = (
    ["city", "region", "year", "weekofyear", "week_start_date"] + MEASUREMENTS + ["received_at"]
)
CLEAN_CASE_COLUMNS = ["city", "year", "weekofyear", "total_cases", "reported_at"]


WHITESPACE = " \t\n\r\f\u000b"  # space, tab, newline, carriage return, form feed, vertical tab


def normalise_city(c: Column) -> Column:
    """Trim white space at both ends and lower-case a reported city code."""
    return F.lower(F.trim(c, F.lit(WHITESPACE)))


def feed_reason() -> Column:
    """First failing validity rule of a weather feed row, or null.

    A parsed date d is the start of week (year, weekofyear) exactly when it is
    a calendar week start, lies in that year and has that ISO week.
    """
    d = parse_date(F.col("week_start_date"))
    matches = is_week_start(d) & (F.year(d) == F.col("year")) & (F.weekofyear(d) == F.col("weekofyear"))
    return (
        F.when(F.col("week_start_date").isNull(), F.lit("null_date"))
        .when(d.isNull(), F.lit("bad_date"))
        .when(~F.coalesce(matches, F.lit(False)), F.lit("date_mismatch"))
    )


def case_reason() -> Column:
    """First failing validity rule of a case report, or null."""
    return (
        F.when(F.col("total_cases").isNull(), F.lit("null_cases"))
        .when(F.col("total_cases") < 0, F.lit("negative_cases"))
        .when(week_start(F.col("year"), F.col("weekofyear")).isNull(), F.lit("bad_week"))
    )


def tag_feed(raw: DataFrame) -> DataFrame:
    """Raw feed rows with ``reason``, the parsed date, and NaN measurements as null."""
    return raw.select(
        "city",
        "region",
        "year",
        "weekofyear",
        parse_date(F.col("week_start_date")).alias("week_start_date"),
        *[nan_to_null(m).alias(m) for m in MEASUREMENTS],
        "received_at",
        feed_reason().alias("reason"),
    )


def valid_feed_rows(raw: DataFrame) -> DataFrame:
    """All valid rows of a weather feed (repeats and revisions kept)."""
    return tag_feed(raw).where(F.col("reason").isNull()).drop("reason")


def latest_per_key(rows: DataFrame, order: list[str], key: list[str] = KEY) -> DataFrame:
    """Keep per key the row that is largest in ``order`` (then in the other columns)."""
    payload = [c for c in rows.columns if c not in key and c not in order]
    best = F.max(F.struct(*order, *payload)).alias("_best")
    return rows.groupBy(*key).agg(best).select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in order + payload]
    )


def clean_feed(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per city-week: the latest valid delivery.

    ``columns`` limits the kept payload, so a job that needs a few columns
    reads and shuffles only those (the struct aggregate would otherwise keep
    every column alive).
    """
    wanted = CLEAN_FEED_COLUMNS if columns is None else [c for c in CLEAN_FEED_COLUMNS if c in set(columns) | set(KEY)]
    valid = valid_feed_rows(raw).select(*[c for c in wanted if c != "received_at"], "received_at")
    latest = latest_per_key(valid, ["received_at"])
    return latest.select(*wanted)


def quarantine_feed(raw: DataFrame) -> DataFrame:
    """Invalid feed rows, as delivered, with the first failing reason."""
    return raw.withColumn("reason", feed_reason()).where(F.col("reason").isNotNull())


def tag_cases(raw: DataFrame) -> DataFrame:
    """Raw case reports with normalised city and ``reason``."""
    return raw.select(
        normalise_city(F.col("city")).alias("city"),
        "year",
        "weekofyear",
        "total_cases",
        "reported_at",
        case_reason().alias("reason"),
    )


def valid_case_rows(raw: DataFrame) -> DataFrame:
    return tag_cases(raw).where(F.col("reason").isNull()).drop("reason")


def clean_cases(raw: DataFrame) -> DataFrame:
    """One row per city-week: the latest report, ties to the larger count."""
    latest = latest_per_key(valid_case_rows(raw), ["reported_at", "total_cases"])
    return latest.select(*CLEAN_CASE_COLUMNS)


def quarantine_cases(raw: DataFrame) -> DataFrame:
    """Invalid case reports, city normalised, with the first failing reason."""
    return tag_cases(raw).where(F.col("reason").isNotNull())
