"""Clean inputs shared by the jobs, derived lazily from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.imputation import drop_sparse_rows
from panelcast.operators.joins import JOINED_COLUMNS, outer_join_labels
from panelcast.sources.ingest import clean_cases, clean_feed
from panelcast.sources.readers import read_table

MIN_PRESENT = 20  # of the 25 joined columns, at most 5 may be missing


def clean_weather(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest valid training delivery per city-week (optionally only some columns)."""
    return clean_feed(read_table(spark, data_dir, "weather_weekly"), columns)


def clean_scoring(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest valid scoring delivery per city-week (optionally only some columns)."""
    return clean_feed(read_table(spark, data_dir, "scoring_weekly"), columns)


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_cases(read_table(spark, data_dir, "case_counts"))


def template(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_slots")


def city_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region of each city, from the valid training deliveries (a city has one region)."""
    from panelcast.sources.ingest import valid_feed_rows

    return valid_feed_rows(read_table(spark, data_dir, "weather_weekly")).select("city", "region").distinct()


def joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean features full-outer-joined to clean labels (25 columns)."""
    return outer_join_labels(clean_weather(spark, data_dir), clean_labels(spark, data_dir))


def sparse_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_table(read_table(spark, data_dir, "weather_weekly"), read_table(spark, data_dir, "case_counts"))


def training_table(weather: DataFrame, cases: DataFrame) -> DataFrame:
    """The joined, sparse-dropped table of a raw weather feed and raw case reports."""
    return drop_sparse_rows(outer_join_labels(clean_feed(weather), clean_cases(cases)), JOINED_COLUMNS, MIN_PRESENT)
