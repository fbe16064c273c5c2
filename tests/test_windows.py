"""Window operators on small series built here, including gaps and short series."""

import math

import pytest
from pyspark.sql import functions as F

from panelcast.functions.calendar import week_start
from panelcast.operators import windows as win
from panelcast.operators.imputation import impute_mean_by, impute_mean_global

N = None
A = [N, 2.0, N, 4.0, 6.0, 8.0, 10.0]
B = [N, 20.0, 30.0]


def panel(spark, series):
    rows = [(s, t, None if v is None else float(v)) for s, vals in series.items() for t, v in enumerate(vals)]
    return spark.createDataFrame(rows, "city string, t int, x double")


def column(df, name, city):
    return [r[name] for r in df.where(F.col("city") == city).orderBy("t").collect()]


def close(xs, ys):
    assert len(xs) == len(ys)
    for x, y in zip(xs, ys):
        assert (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-12)), (xs, ys)


@pytest.fixture
def gaps(spark):
    return panel(spark, {"a": A, "b": B}).repartition(3)


def test_global_and_series_means(gaps):
    g = impute_mean_global(gaps, ["x"])
    close(column(g, "x", "a"), [80 / 7, 2, 80 / 7, 4, 6, 8, 10])
    close(column(g, "x", "b"), [80 / 7, 20, 30])
    s = impute_mean_by(gaps, ["x"])
    close(column(s, "x", "a"), [6, 2, 6, 4, 6, 8, 10])
    close(column(s, "x", "b"), [25, 20, 30])


def test_forward_fill_stays_in_series(gaps):
    f = win.forward_fill(gaps, ["x"], order="t")
    close(column(f, "x", "a"), [N, 2, 2, 4, 6, 8, 10])
    close(column(f, "x", "b"), [N, 20, 30])


def test_forward_fill_across_series(gaps):
    f = win.forward_fill_across(gaps, ["x"], order="t")
    close(column(f, "x", "a"), [N, 2, 2, 4, 6, 8, 10])
    close(column(f, "x", "b"), [10, 20, 30])


def test_forward_fill_across_many_series_matches_sequential(spark):
    # Many short series, so the ordered scan spans several blocks.
    import random

    rng = random.Random(3)
    series = {f"c{i:03d}": [rng.choice([None, None, float(i * 10 + t)]) for t in range(rng.randint(1, 4))] for i in range(60)}
    df = panel(spark, series).repartition(5)
    out = win.forward_fill_across(df, ["x"], order="t")
    got = {(r["city"], r["t"]): r["x"] for r in out.collect()}
    last = None
    for city in sorted(series):
        for t, v in enumerate(series[city]):
            last = v if v is not None else last
            assert got[(city, t)] == last


def test_lag_and_rolling(gaps):
    lagged = gaps.select("city", "t", *win.lag_columns(["x"], 1, lambda c, k: f"{c}_lag_{k}", order="t"))
    close(column(lagged, "x_lag_1", "a"), [N, N, 2, N, 4, 6, 8])
    close(column(lagged, "x_lag_1", "b"), [N, N, 20])
    rolled = win.add_trailing_stats(gaps, ["x"], 3, lambda c: "m", lambda c: "s", order="t")
    close(column(rolled, "m", "a"), [N, N, N, N, N, 6, 8])
    close(column(rolled, "s", "a"), [N, N, N, N, N, 2, 2])
    close(column(rolled, "m", "b"), [N, N, N])


def test_rolling_mean_five(spark):
    df = panel(spark, {"a": [1.0, 2, 3, 4, 5, 6], "b": [12.0]})
    out = win.add_trailing_stats(df, ["x"], 5, lambda c: "m", order="t")
    close(column(out, "m", "a"), [N, N, N, N, 3, 4])
    close(column(out, "m", "b"), [N])


def test_cumulative_moving_average(spark):
    df = panel(spark, {"a": [1.0, 2, 3, 4, 5], "b": [1.0, N, 3, 4]})
    out = df.select("city", "t", win.cumulative_moving_average("x", 3, order="t").alias("v"))
    close(column(out, "v", "a"), [1, 3, 2, 3, 4])
    close(column(out, "v", "b"), [1, N, N, N])


def test_smoothing(spark):
    rows = [("a", t, v) for t, v in enumerate([10, 20, 31, 40])] + [("b", t, v) for t, v in enumerate([1, 2, 4])]
    rows += [("c", t, v) for t, v in enumerate([-5, -7, -8])]
    df = spark.createDataFrame(rows, "city string, t int, f bigint")
    out = df.select("city", "t", win.smooth("f", 3, order="t").alias("s"))
    assert column(out, "s", "a") == [10, 20, 20, 30]
    assert column(out, "s", "b") == [1, 2, 2]
    assert column(out, "s", "c") == [-5, -7, -6]  # truncation toward zero


def test_last_rows(spark):
    df = panel(spark, {"a": [1.0, 2, 3, 4, 5, 6], "b": [7.0, 8]})
    out = win.last_rows(df, 4, order="t")
    assert sorted(column(out, "x", "a")) == [3, 4, 5, 6]
    assert sorted(column(out, "x", "b")) == [7, 8]


def test_shuffled_input_gives_same_fill(gaps):
    a = sorted(win.forward_fill(gaps, ["x"], order="t").collect())
    b = sorted(win.forward_fill(gaps.repartition(7).orderBy(F.rand(1)), ["x"], order="t").collect())
    assert a == b


def test_smoothing_across_series(spark):
    rows = [("a", t, v) for t, v in enumerate([10, 20, 31, 40])] + [("b", t, v) for t, v in enumerate([1, 2, 4])]
    df = spark.createDataFrame(rows, "city string, t int, f bigint").repartition(3)
    out = win.smooth_across(df, "f", 3, order="t")
    assert column(out, "f_smoothed", "a") == [10, 20, 20, 30]
    assert column(out, "f_smoothed", "b") == [24, 14, 2]


def test_rolling_mean_across_series(spark):
    df = panel(spark, {"a": [1, 2, 3, 4, 5, 6], "b": [12]})
    out = win.rolling_mean_across(df, "x", 5, order="t")
    close(column(out, "x_mean_5", "a"), [N, N, N, N, 3, 4])
    close(column(out, "x_mean_5", "b"), [6])


def test_across_series_reaches_past_short_series(spark):
    df = panel(spark, {"a": [3, 6], "b": [9], "c": [12, 15]})
    out = win.rolling_mean_across(df, "x", 3, order="t")
    close(column(out, "x_mean_3", "c"), [9, 12])


def test_linear_forecasts_smoothed_across_cities(spark, small_dir):
    from panelcast.plans import linear_models

    filled = linear_models.fill_template_linear(spark, small_dir).toPandas()
    found = linear_models.smoothed_forecast_across_cities(spark, small_dir).toPandas()
    dates = spark.createDataFrame(filled[["city", "year", "weekofyear"]]).select("*", week_start("year", "weekofyear").alias("start")).toPandas()
    rows = filled.merge(dates).dropna(subset=["total_cases"]).sort_values(["city", "start"])
    values = rows.total_cases.tolist()
    rows["wanted"] = [v if i < 2 else int((values[i - 2] + values[i - 1] + v) / 3) for i, v in enumerate(values)]
    both = found.merge(rows[["city", "year", "weekofyear", "wanted"]], how="left")
    assert len(both) == len(filled) and both.total_cases.equals(both.wanted)
