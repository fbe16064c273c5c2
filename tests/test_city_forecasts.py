"""Laws of the jobs with a forest for each city, and of the job that runs any list of models."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from panelcast.functions.columns import KEY
from panelcast.plans import inputs, tables


def rows(df, key=KEY):
    return {tuple(r[c] for c in key): r for r in df.collect()}


def without(spark, data_dir, folder, table, condition):
    """A copy of the tables in which one table lacks the rows that meet a condition."""
    for name in ("weather_weekly", "scoring_weekly", "case_counts", "forecast_slots"):
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        (df.where(f"not ({condition})") if name == table else df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_table_after_the_last_arrival_is_the_whole_one(spark, small_dir):
    late = tables.training_table_as_of(spark, small_dir, datetime(2100, 1, 1, tzinfo=timezone.utc))
    assert rows(late) == rows(tables.drop_sparse_rows(spark, small_dir))
    with pytest.raises(ValueError):
        tables.training_table_as_of(spark, small_dir, datetime(2100, 1, 1))
