"""Feature sets of the forecasting jobs, each one lazy plan per series window.

* lagged features: lags 1..4 of 19 measurements, the first four rows of each
  series trimmed, trailing three-row mean and sample std computed after the
  trim, then every gap filled with the series' own column mean;
* seasonal features: four readings, two five-row means computed before any
  filling, forward fill within the series, all-series mean fill, and
  quarter flags;
* city indicators for pooled models, with categories learned once.
"""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from panelcast.functions.columns import (
    KEY,
    LAGGED,
    MEASUREMENTS,
    N_LAGS,
    SEASONAL_AVERAGED,
    SEASONAL_FEATURES,
    SEASONAL_READINGS,
    TARGET,
    lag_name,
    rolling_mean_name,
    rolling_std_name,
)
from panelcast.functions.numeric import quarter_flags
from panelcast.operators.imputation import impute_mean_by, impute_mean_global
from panelcast.operators.scan import exclusive_prefix_sum
from panelcast.operators.windows import (
    add_trailing_stats,
    forward_fill,
    lag_columns,
    last_rows,
    mean_of,
    running,
    series_window,
    std_of,
)


def add_lags_and_trim(df: DataFrame, n_lags: int = N_LAGS, keep=None, series: str | list[str] = "city") -> DataFrame:
    """Add ``<c>_lag_k`` for k = 1..n_lags and drop each series' first n_lags rows.

    ``keep``, when given, is a boolean column selecting the rows to keep
    instead of the positional trim (used when history rows were prepended).
    ``_pos`` is the row's 1-based position among the kept rows of its series.
    """
    w = series_window(series)
    kept = (F.col("_rn") > n_lags) if keep is None else keep
    lagged = df.select(
        "*",
        *lag_columns(LAGGED, n_lags, lag_name, series),
        F.row_number().over(w).alias("_rn"),
        *([] if keep is None else [F.sum(keep.cast("int")).over(running(series)).alias("_kept_so_far")]),
    )
    pos = (F.col("_rn") - n_lags) if keep is None else F.col("_kept_so_far")
    out = lagged.where(kept).withColumn("_pos", pos).drop("_rn")
    return out.drop("_kept_so_far") if keep is not None else out


def add_rolling(df: DataFrame, n: int = 3) -> DataFrame:
    """Trailing n-row mean and sample std of the lagged measurements, over the kept rows.

    After the trim, a kept row's previous kept rows are its lag columns, so
    the statistics are arithmetic on existing columns; the first n-1 kept
    rows of a series get null.
    """
    stats = []
    for c in LAGGED:
        values = [F.col(lag_name(c, k)) for k in range(n - 1, 0, -1)] + [F.col(c)]
        full = F.col("_pos") >= n
        stats.append(F.when(full, mean_of(values)).alias(rolling_mean_name(c)))
        stats.append(F.when(full, std_of(values)).alias(rolling_std_name(c)))
    return df.select("*", *stats).drop("_pos")


def lagged_feature_columns() -> list[str]:
    lags = [lag_name(c, k) for c in LAGGED for k in range(1, N_LAGS + 1)]
    rolls = [rolling_mean_name(c) for c in LAGGED] + [rolling_std_name(c) for c in LAGGED]
    return MEASUREMENTS + lags + rolls


def lagged_features(sparse_dropped: DataFrame) -> DataFrame:
    """Lags, trimmed warm-up rows and rolling statistics of the joined, sparse-dropped table, with their gaps.

    A row's features depend on earlier rows of its city only.
    """
    return add_rolling(add_lags_and_trim(sparse_dropped.select(*KEY, "week_start_date", *MEASUREMENTS, TARGET)))


def lagged_feature_set(sparse_dropped: DataFrame) -> DataFrame:
    """Training features per city from the joined, sparse-dropped table.

    Order matters: lag, trim, roll, then fill with the city's means over the
    trimmed rows.  The target is never lagged or filled.
    """
    return impute_mean_by(lagged_features(sparse_dropped), lagged_feature_columns())


def _dated(series: str | list[str]) -> list[str]:
    """Key, week start and further series columns."""
    return [*dict.fromkeys([*KEY, *([series] if isinstance(series, str) else series)]), "week_start_date"]


def history_for_scoring(filled_training: DataFrame, n: int = N_LAGS, series: str | list[str] = "city") -> DataFrame:
    """Each city's last n forward-filled training rows without the label."""
    return last_rows(filled_training, n, series).select(*_dated(series), *MEASUREMENTS)


def prepend_history(history: DataFrame, scoring: DataFrame, series: str | list[str] = "city") -> DataFrame:
    """History rows ahead of each city's forward-filled scoring rows (cities with history only)."""
    s = forward_fill(scoring.select(*_dated(series), *MEASUREMENTS), MEASUREMENTS, series)
    with_history = s.join(history.select(series).distinct(), series, "left_semi")
    return history.withColumn("is_history", F.lit(True)).unionByName(
        with_history.withColumn("is_history", F.lit(False))
    )


def known_scoring_features(prepended: DataFrame, series: str | list[str] = "city") -> DataFrame:
    """Lags and rolling statistics of the scoring rows, with their gaps, lags reaching into the prepended history.

    A row's features depend on it and on earlier rows only. History rows are trimmed after the lags, so the rolling
    statistics use the scoring rows alone.
    """
    return add_rolling(add_lags_and_trim(prepended, keep=~F.col("is_history"), series=series)).drop("is_history")


def scoring_lagged_features(prepended: DataFrame, series: str | list[str] = "city") -> DataFrame:
    """Features of the scoring rows, with gaps filled by the means of the city's scoring rows."""
    return impute_mean_by(known_scoring_features(prepended, series), lagged_feature_columns(), series)


def seasonal_feature_set(clean_features: DataFrame) -> DataFrame:
    """The ten seasonal features of each city-week, keyed and dated."""
    base = clean_features.select(*KEY, "week_start_date", *SEASONAL_READINGS)
    averaged = add_trailing_stats(base, SEASONAL_AVERAGED, 5, lambda c: f"{c}_mv_avg")
    value_cols = SEASONAL_READINGS + [f"{c}_mv_avg" for c in SEASONAL_AVERAGED]
    filled = impute_mean_global(forward_fill(averaged, value_cols), value_cols)
    return filled.select(*KEY, "week_start_date", *value_cols, *quarter_flags(F.col("week_start_date")))


SEASONAL_COLUMNS = KEY + ["week_start_date"] + SEASONAL_FEATURES

# Clean feed columns the seasonal feature set reads.
SEASONAL_INPUTS = ["week_start_date"] + SEASONAL_READINGS


def city_categories(df: DataFrame, column: str = "city") -> list[str]:
    """Sorted distinct values of a category column (the learned category list)."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def one_hot(df: DataFrame, categories: list[str], column: str = "city") -> DataFrame:
    """Append one 0/1 column per learned category, named for it; unseen values give all zeros.

    Each row looks its value up once and compares numbers from there on, since there may be thousands of columns.
    """
    place = {value: i for i, value in enumerate(dict.fromkeys(categories))}
    known = StructType([StructField("_value", df.schema[column].dataType), StructField("_place", IntegerType())])
    values = df.sparkSession.createDataFrame(list(place.items()), known)
    placed = df.join(F.broadcast(values), F.col(column).eqNullSafe(F.col("_value")), "left")
    # One text for each column: building thousands of column objects would take minutes.
    names = [f"`{str(c).replace('`', '``')}`" for c in (*df.columns, *categories)]
    flags = [f"int(_place <=> {place[v]}) as {name}" for v, name in zip(categories, names[len(df.columns) :])]
    return placed.selectExpr(*names[: len(df.columns)], *flags)


def category_dictionary(df: DataFrame, column: str = "city") -> DataFrame:
    """Each value of a category column with its ``index``: 0, 1, ... in the values' order."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_one", F.lit(1))
    return exclusive_prefix_sum(values, column, "_one", "index").select(column, F.col("index").cast("double").alias("index"))


def sparse_one_hot(df: DataFrame, dictionary: DataFrame, column: str = "city", out: str = "indicators") -> DataFrame:
    """Add the 0/1 indicators of a category as one sparse vector, as wide as the dictionary; unseen values give all zeros.

    The values stay in tables, whatever their number: only the width of the vectors reaches the driver.
    """
    width = dictionary.count()
    indexed = df.join(dictionary, column, "left").withColumn("index", F.coalesce("index", F.lit(float(width))))
    # The encoder takes its width from a table's largest index; the last one, of unseen values, has no place of its own.
    widest = df.sparkSession.createDataFrame([(float(width),)], "index double")
    encoder = OneHotEncoder(inputCol="index", outputCol=out, dropLast=True).fit(widest)
    return encoder.transform(indexed).drop("index")
