"""Missing-value profiling, sparse-row dropping and mean imputation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def non_null_count(columns: list[str]):
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in columns])


def drop_sparse_rows(df: DataFrame, columns: list[str], min_present: int) -> DataFrame:
    """Keep rows with at least ``min_present`` non-null values among ``columns``."""
    return df.where(non_null_count(columns) >= min_present)


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: its null count, from a single aggregation pass."""
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    return wide.unpivot("_rows", columns, "column_name", "nulls").withColumnRenamed("_rows", "rows")


def impute_mean_global(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls with the column's mean over all rows (one-row aggregate, broadcast)."""
    means = df.agg(*[F.avg(c).alias(f"_mean_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(means))
    filled = {c: F.coalesce(F.col(c), F.col(f"_mean_{c}").cast(df.schema[c].dataType)) for c in columns}
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])


def impute_mean_by(df: DataFrame, columns: list[str], series: str = "city") -> DataFrame:
    """Fill nulls with the column's mean within the same series.

    A whole-series window: the mean is computed once per series and reused
    for its rows, the input is not read twice, and rows already partitioned
    by series from earlier windows are not shuffled again.
    """
    w = Window.partitionBy(series)
    filled = {c: F.coalesce(F.col(c), F.avg(c).over(w)) for c in columns}
    return df.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])


def impute_with(df: DataFrame, means: DataFrame, columns: list[str]) -> DataFrame:
    """Fill nulls with values of a one-row table of means named like the columns."""
    m = means.select(*[F.col(c).alias(f"_mean_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(m))
    filled = {c: F.coalesce(F.col(c), F.col(f"_mean_{c}").cast(df.schema[c].dataType)) for c in columns}
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])
