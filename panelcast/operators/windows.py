"""Per-series window operators: fills, lags, rolling statistics, smoothing.

Every window is ``partitionBy(series).orderBy(order)`` with a row frame, so
positions count rows, not calendar days (the step over New Year is 8 or 9
days).  A series' rows are bounded by the calendar, so one task per series
never holds more than a few thousand rows; parallelism grows with the number
of series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.operators.scan import carry_last_non_null, exclusive_prefix_sum


def series_window(series: str = "city", order: str = "week_start_date") -> WindowSpec:
    return Window.partitionBy(series).orderBy(order)


def trailing(n: int, series: str = "city", order: str = "week_start_date") -> WindowSpec:
    """The current row and the n-1 rows before it."""
    return series_window(series, order).rowsBetween(-(n - 1), 0)


def running(series: str = "city", order: str = "week_start_date") -> WindowSpec:
    return series_window(series, order).rowsBetween(Window.unboundedPreceding, 0)


def forward_filled(c: str, series: str = "city", order: str = "week_start_date") -> Column:
    """The column's last non-null value up to the current row of the series."""
    return F.last(c, ignorenulls=True).over(running(series, order))


def forward_fill(df: DataFrame, columns: list[str], series: str = "city", order: str = "week_start_date") -> DataFrame:
    """Carry each series' last known value forward; leading nulls stay null."""
    filled = {c: forward_filled(c, series, order) for c in columns}
    return df.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])


def forward_fill_across(
    df: DataFrame, columns: list[str], series: str = "city", order: str = "week_start_date"
) -> DataFrame:
    """Forward fill over one sequence of all series (series in byte order, then ``order``).

    Within a series the usual window fill runs; a leading gap takes the last
    non-null value of the nearest earlier series, found by an ordered scan
    over one summary row per series.
    """
    last_of_series = df.groupBy(series).agg(
        *[
            F.max(F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("o"), F.col(c).alias("v"))))
            .getField("v")
            .alias(c)
            for c in columns
        ]
    )
    carry = carry_last_non_null(last_of_series, series, columns, "_carry_").select(
        series, *[f"_carry_{c}" for c in columns]
    )
    filled = {c: F.coalesce(forward_filled(c, series, order), F.col(f"_carry_{c}")) for c in columns}
    joined = df.join(carry, series, "left")
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])


def lag_columns(
    columns: list[str], n_lags: int, name, series: str = "city", order: str = "week_start_date"
) -> list[Column]:
    w = series_window(series, order)
    return [F.lag(c, k).over(w).alias(name(c, k)) for c in columns for k in range(1, n_lags + 1)]


def mean_of(values: list[Column]) -> Column:
    """Mean of n columns; null when any is null."""
    total = values[0]
    for v in values[1:]:
        total = total + v
    return total / F.lit(float(len(values)))


def std_of(values: list[Column]) -> Column:
    """Sample standard deviation (divisor n-1) of n columns; null when any is null."""
    m = mean_of(values)
    sq = None
    for v in values:
        d = (v - m) * (v - m)
        sq = d if sq is None else sq + d
    return F.sqrt(sq / F.lit(float(len(values) - 1)))


def add_trailing_stats(
    df: DataFrame,
    columns: list[str],
    n: int,
    mean_name,
    std_name=None,
    series: str = "city",
    order: str = "week_start_date",
) -> DataFrame:
    """Add trailing n-row means (and sample stds) of columns, null unless all n values exist.

    The n-1 previous values are taken once with cheap offset windows; the
    statistics are then code-generated arithmetic on those columns.  A missing
    row or value makes the arithmetic null, which is exactly the rule.
    """
    w = series_window(series, order)
    lagged = df.select("*", *[F.lag(c, k).over(w).alias(f"_prev{k}_{c}") for c in columns for k in range(1, n)])
    stats = []
    for c in columns:
        values = [F.col(f"_prev{k}_{c}") for k in range(n - 1, 0, -1)] + [F.col(c)]
        stats.append(mean_of(values).alias(mean_name(c)))
        if std_name is not None:
            stats.append(std_of(values).alias(std_name(c)))
    return lagged.select(*df.columns, *stats)


def cumulative_moving_average(c: str, n: int, series: str = "city", order: str = "week_start_date") -> Column:
    """Prefix-sum moving average: running sums for the first n-1 rows, then n-row means.

    A null anywhere before or at the row voids the output from there on.
    """
    run = running(series, order)
    gaps = F.count(F.lit(1)).over(run) - F.count(c).over(run)
    rn = F.row_number().over(series_window(series, order))
    value = F.when(rn < n, F.sum(c).over(run)).otherwise(F.avg(c).over(trailing(n, series, order)))
    return F.when(gaps == 0, value)


def smooth(c: str, n: int = 3, series: str = "city", order: str = "week_start_date") -> Column:
    """Trailing n-row mean truncated toward zero; the first n-1 rows keep their value."""
    rn = F.row_number().over(series_window(series, order))
    mean = F.avg(c).over(trailing(n, series, order))
    return F.when(rn < n, F.col(c).cast("long")).otherwise(mean.cast("double").cast("long"))


def last_rows(df: DataFrame, n: int, series: str = "city", order: str = "week_start_date") -> DataFrame:
    """Each series' n rows with the largest ``order`` (all rows if fewer)."""
    w = Window.partitionBy(series).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def previous_across(
    df: DataFrame, column: str, n: int, series: str = "city", order: str = "week_start_date"
) -> DataFrame:
    """Add ``_g`` (0-based position in the sequence of all series, series in byte
    order, then ``order``) and ``_prev1`` .. ``_prev{n-1}``: the column's values
    1 .. n-1 rows earlier in that sequence, reaching into earlier series.

    Inside a series the values are plain lags; only the first n-1 rows of each
    series fetch their predecessors, by an equi-join on global position.
    """
    counts = df.groupBy(series).agg(F.count(F.lit(1)).alias("_count"))
    offsets = exclusive_prefix_sum(counts, series, "_count", "_offset").select(series, "_offset")
    w = series_window(series, order)
    pos = df.join(offsets, series).select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(column, k).over(w).alias(f"_lag{k}") for k in range(1, n)],
    ).withColumn("_g", F.col("_offset") + F.col("_rn") - 1)
    source = pos.select(F.col("_g").alias("_src"), F.col(column).alias("_value"))
    wanted = (
        pos.where(F.col("_rn") < n)
        .select("_g", "_rn", F.explode(F.sequence(F.lit(1), F.lit(n - 1))).alias("_k"))
        .where(F.col("_k") >= F.col("_rn"))
        .withColumn("_src", F.col("_g") - F.col("_k"))
    )
    fetched = (
        wanted.join(source, "_src")
        .groupBy("_g")
        .agg(*[F.max(F.when(F.col("_k") == k, F.col("_value"))).alias(f"_far{k}") for k in range(1, n)])
    )
    out = pos.join(fetched, "_g", "left")
    prev = [
        F.when(F.col("_rn") > k, F.col(f"_lag{k}")).otherwise(F.col(f"_far{k}")).alias(f"_prev{k}")
        for k in range(1, n)
    ]
    return out.select(*df.columns, "_g", *prev)


def smooth_across(df: DataFrame, column: str, n: int = 3, series: str = "city", order: str = "week_start_date") -> DataFrame:
    """Smoothing over one sequence of all series (parity with a whole-table rolling mean).

    The first n-1 rows of the whole sequence keep their value; every other row
    gets the truncated mean of its value and the n-1 values before it, which
    may belong to the previous series.
    """
    prev = previous_across(df, column, n, series, order)
    values = [F.col(f"_prev{k}") for k in range(n - 1, 0, -1)] + [F.col(column)]
    smoothed = F.when(F.col("_g") < n - 1, F.col(column).cast("long")).otherwise(mean_of(values).cast("long"))
    return prev.select(*df.columns, smoothed.alias(f"{column}_smoothed"))


def rolling_mean_across(df: DataFrame, column: str, n: int, series: str = "city", order: str = "week_start_date") -> DataFrame:
    """Trailing n-row mean over one sequence of all series; null unless all n values exist."""
    prev = previous_across(df, column, n, series, order)
    values = [F.col(f"_prev{k}") for k in range(n - 1, 0, -1)] + [F.col(column)]
    return prev.select(*df.columns, mean_of(values).alias(f"{column}_mean_{n}"))
