"""Readers of the raw panel tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of a data folder with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV file (or folder) of one panel table with a header and its declared schema.

    Dates stay strings, as in the raw feeds; they are parsed and checked by
    the ingest rules.
    """
    return spark.read.schema(TABLES[name]).option("header", True).option("mode", "PERMISSIVE").csv(path)


def read_keyed_csv(spark: SparkSession, path: str, name: str, n_keys: int = 3) -> tuple[DataFrame, list[str]]:
    """Read a CSV whose first ``n_keys`` columns form the row key; returns the table and its key."""
    df = read_csv_table(spark, path, name)
    return df, df.columns[:n_keys]
