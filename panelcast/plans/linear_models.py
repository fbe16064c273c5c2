"""Baselines and linear models: pooled OLS and Lasso, per-city lines, holdouts.

The pooled fits need one pass for approximate means and one for the moment
sums (per fold when cross-validating), over a checkpointed modelling table.
Per-city fits aggregate moments with ``groupBy(city)`` and solve each city's
small system in ``applyInPandas`` next to its summary row, so thousands of
cities cost one aggregation and no driver loop.
"""

from __future__ import annotations

import sys
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.calendar import week_start
from panelcast.functions.columns import KEY, POOLED_PREDICTORS, QUARTERS, SEASONAL_FEATURES, TARGET, LAGGED, lag_name
from panelcast.functions.numeric import round_half_even, truncate
from panelcast.operators import linear
from panelcast.operators import features as feat
from panelcast.operators import splits
from panelcast.operators import windows as win
from panelcast.operators.imputation import impute_with
from panelcast.operators.joins import fill_template
from panelcast.operators.features import SEASONAL_INPUTS
from panelcast.plans import inputs, tables
from panelcast.session import run_dir, ship_by_value, stable

LASSO_ALPHA = 0.01
N_FOLDS = 10
HUMIDITY = "reanalysis_specific_humidity_g_per_kg"


# ---------------------------------------------------------------- baselines

def mean_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and RMSE of predicting the pooled mean label everywhere."""
    table = tables.pooled_training_table(spark, data_dir)
    mean = table.agg(F.avg(TARGET).alias("prediction"))
    err = F.col(TARGET) - F.col("prediction")
    return table.crossJoin(F.broadcast(mean)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("prediction").alias("prediction"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def mean_baseline_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: errors of predicting the city's own mean label."""
    rows = inputs.sparse_dropped(spark, data_dir).where(F.col(TARGET).isNotNull())
    pred = F.avg(TARGET).over(Window.partitionBy("city"))
    err = F.col(TARGET) - F.col("prediction")
    return rows.select("city", TARGET, pred.alias("prediction")).groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("prediction").alias("prediction"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


# ---------------------------------------------------------------- pooled OLS / Lasso

def pooled_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled modelling table with its contiguous fold, checkpointed for reuse."""
    return stable(splits.contiguous_folds(tables.pooled_training_table(spark, data_dir), N_FOLDS))


def _coefficients_frame(spark, rows, schema) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled least-squares coefficients, ranked by signed value (intercept unranked)."""
    table = tables.pooled_training_table(spark, data_dir)
    b0, beta = linear.solve_ols(linear.collect_moments(table, POOLED_PREDICTORS, TARGET))
    order = sorted(range(len(beta)), key=lambda i: (beta[i], POOLED_PREDICTORS[i]))
    rank = {POOLED_PREDICTORS[i]: r + 1 for r, i in enumerate(order)}
    rows = [(f, float(v), rank.get(f)) for f, v in linear.coefficient_rows(POOLED_PREDICTORS, b0, beta)]
    return _coefficients_frame(spark, rows, "feature string, coefficient double, rank int")


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled Lasso (alpha 0.01, unit-norm scaling) coefficients on the original scale."""
    table = tables.pooled_training_table(spark, data_dir)
    b0, beta = linear.solve_lasso(linear.collect_moments(table, POOLED_PREDICTORS, TARGET), LASSO_ALPHA)
    rows = [(f, float(v), bool(v == 0.0)) for f, v in linear.coefficient_rows(POOLED_PREDICTORS, b0, beta)]
    return _coefficients_frame(spark, rows, "feature string, coefficient double, zero boolean")


def _fit(kind: str, m: linear.Moments):
    if kind == "ols":
        return linear.solve_ols(m, min_norm=True)
    return linear.solve_lasso(m, LASSO_ALPHA)


def fold_errors(table: DataFrame, kind: str, features=POOLED_PREDICTORS, per_fold: dict | None = None) -> DataFrame:
    """Per fold: rows on each side and MAE of a model fitted on the other folds.

    One grouped aggregation yields every fold's moments; each training set's
    moments are the total minus its fold's.
    """
    per_fold = per_fold or linear.collect_moments(table, features, TARGET, group="fold")
    total = _total(per_fold)
    models = {f: _fit(kind, total - m) for f, m in per_fold.items()}
    pred = linear.by_group_expression("fold", models, features)
    n_total = int(total.n)
    return (
        table.withColumn("_pred", pred)
        .groupBy("fold")
        .agg(F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(F.col(TARGET) - F.col("_pred"))).alias("mae"))
        .select("fold", (F.lit(n_total) - F.col("test_rows")).alias("train_rows"), "test_rows", "mae")
    )


def _total(per_fold: dict) -> linear.Moments:
    total = None
    for m in per_fold.values():
        total = m if total is None else _add(total, m)
    return total


def _add(a: linear.Moments, b: linear.Moments) -> linear.Moments:
    return linear.Moments(a.n + b.n, a.sx + b.sx, a.sy + b.sy, a.sxx + b.sxx, a.sxy + b.sxy, a.syy + b.syy, a.x_shift, a.y_shift)


def cv_fold_errors_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold cross-validated MAE of pooled least squares, one row per fold."""
    return fold_errors(pooled_with_folds(spark, data_dir), "ols")


def summarise_folds(train_mae: DataFrame, folds: DataFrame) -> DataFrame:
    """Training MAE beside mean, median, population std, min and max of fold MAEs."""
    summary = folds.agg(
        F.avg("mae").alias("cv_mean"),
        F.median("mae").alias("cv_median"),
        F.stddev_pop("mae").alias("cv_std"),
        F.min("mae").alias("cv_min"),
        F.max("mae").alias("cv_max"),
    )
    return train_mae.crossJoin(summary)


def linear_report(table: DataFrame, kind: str, with_rmse: bool = False) -> DataFrame:
    """Training errors and CV summary; the full fit reuses the per-fold moments."""
    per_fold = linear.collect_moments(table, POOLED_PREDICTORS, TARGET, group="fold")
    b0, beta = _fit(kind, _total(per_fold))
    err = F.col(TARGET) - linear.linear_expression(POOLED_PREDICTORS, b0, beta)
    aggs = [F.avg(F.abs(err)).alias("train_mae")]
    if with_rmse:
        aggs.append(F.sqrt(F.avg(err * err)).alias("train_rmse"))
    return summarise_folds(table.agg(*aggs), fold_errors(table, kind, per_fold=per_fold))


def ols_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled least squares: training MAE and ten-fold CV summary."""
    return linear_report(pooled_with_folds(spark, data_dir), "ols")


def lasso_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled Lasso: training MAE and ten-fold CV summary (each fold rescales its own rows)."""
    return linear_report(pooled_with_folds(spark, data_dir), "lasso")


# ---------------------------------------------------------------- per-city simple fits

def simple_fit(rows: DataFrame, x: str, y: str, group: str = "city") -> DataFrame:
    """Per group least-squares line y = intercept + slope * x over rows with both values."""
    both = rows.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = both.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
    )
    slope = F.when(F.col("_vx") > 0, F.col("_cxy") / F.col("_vx"))
    return agg.select(
        group,
        "n",
        slope.alias("slope"),
        F.coalesce(F.col("_my") - slope * F.col("_mx"), F.col("_my")).alias("intercept"),
        F.when((F.col("_vx") > 0) & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )


def per_city_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression line per city of weekly cases on specific humidity."""
    return simple_fit(tables.lagged_feature_set(spark, data_dir), HUMIDITY, TARGET)


def lag1_linear_vs_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: held-out MAE of a line on last week's humidity vs. the train mean."""
    rows = inputs.sparse_dropped(spark, data_dir)
    w = Window.partitionBy("city").orderBy("week_start_date")
    lagged = rows.select(
        "city", "week_start_date", TARGET, F.lag(HUMIDITY, 1).over(w).alias("x"), F.row_number().over(w).alias("_rn")
    ).where((F.col("_rn") > 1) & F.col("x").isNotNull() & F.col(TARGET).isNotNull())
    split = splits.ordered_holdout(lagged)
    city = Window.partitionBy("city")
    train = F.col("split") == "train"
    tx, ty = F.when(train, F.col("x")), F.when(train, F.col(TARGET).cast("double"))
    vx = F.var_pop(tx).over(city)
    slope = F.when(vx > 0, F.covar_pop(tx, ty).over(city) / vx).otherwise(F.lit(0.0))
    mx, my = F.avg(tx).over(city), F.avg(ty).over(city)
    scored = split.select(
        "city", "split", TARGET, "x",
        slope.alias("_b"), mx.alias("_mx"), my.alias("_my"),
        F.count_if(train).over(city).alias("_ntrain"),
    ).where((F.col("split") == "test") & (F.col("_ntrain") > 0))
    model = round_half_even(F.col("_my") + F.col("_b") * (F.col("x") - F.col("_mx")))
    return scored.groupBy("city").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col(TARGET) - model)).alias("model_mae"),
        F.avg(F.abs(F.col(TARGET) - F.col("_my"))).alias("baseline_mae"),
    )


def lag_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, measurement and lag 0..4: Pearson correlation with weekly cases.

    Rows are reshaped to (city, measurement, lag, x, y) so one small set of
    aggregates runs per group instead of 95 wide ones per city.
    """
    rows = tables.lagged_feature_set(spark, data_dir)
    pairs = [
        F.struct(F.lit(m).alias("measurement"), F.lit(lag).alias("lag"), F.col(m if lag == 0 else lag_name(m, lag)).alias("x"))
        for m in LAGGED
        for lag in range(0, 5)
    ]
    long = rows.select("city", F.col(TARGET).cast("double").alias("y"), F.inline(F.array(*pairs)))
    both = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = both.groupBy("city", "measurement", "lag").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.corr("x", "y").alias("_r"),
    )
    grid = rows.select("city").distinct().crossJoin(
        F.broadcast(spark.createDataFrame([(m, lag) for m in LAGGED for lag in range(5)], "measurement string, lag int"))
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return grid.join(stats, ["city", "measurement", "lag"], "left").select(
        "city", "measurement", F.col("lag").cast("int").alias("lag"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.when(ok, F.col("_r")).alias("correlation"),
    )


# ---------------------------------------------------------------- per-city OLS on seasonal features

def _city_least_squares(features: list[str], target: str):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[features].to_numpy(dtype=float)
        y = pdf[target].to_numpy(dtype=float)
        mx, my = x.mean(axis=0), y.mean()
        beta = np.linalg.lstsq(x - mx, y - my, rcond=None)[0]
        out = {"city": [pdf["city"].iloc[0]], "_b0": [float(my - mx @ beta)]}
        out.update({f"_b_{f}": [float(b)] for f, b in zip(features, beta)})
        return pd.DataFrame(out)

    return solve


def per_city_ols(train: DataFrame, features: list[str], target: str = TARGET) -> DataFrame:
    """Per city least squares with intercept: city, _b0 and _b_<feature>.

    Each city's rows (bounded by the calendar, at most a few thousand weeks)
    are solved in one pandas task with an SVD least-squares solve on centred
    predictors, which stays accurate when two readings are almost collinear
    and gives the minimum-norm solution when they are exactly collinear.
    """
    schema = T.StructType(
        [T.StructField("city", T.StringType()), T.StructField("_b0", T.DoubleType())]
        + [T.StructField(f"_b_{f}", T.DoubleType()) for f in features]
    )
    ship_by_value(sys.modules[__name__])
    rows = train.select("city", *[F.col(f).cast("double") for f in features], F.col(target).cast("double"))
    return rows.groupBy("city").applyInPandas(_city_least_squares(features, target), schema)


def per_city_prediction(features: list[str]):
    expr = F.col("_b0")
    for f in features:
        expr = expr + F.col(f"_b_{f}") * F.col(f).cast("double")
    return expr


def _seasonal_split(spark, data_dir) -> DataFrame:
    return stable(splits.ordered_holdout(tables.labelled_seasonal_rows(spark, data_dir)))


def _seasonal_models(split: DataFrame) -> DataFrame:
    """Per city models on train rows, with the quarters seen in training."""
    train = split.where(F.col("split") == "train")
    eligible = train.groupBy("city").agg(
        F.count(F.lit(1)).alias("train_rows"), *[F.max(q).alias(f"_seen_{q}") for q in QUARTERS]
    ).where(F.col("train_rows") >= len(SEASONAL_FEATURES) + 1)
    models = per_city_ols(train.join(eligible.select("city"), "city", "left_semi"), SEASONAL_FEATURES)
    return models.join(eligible, "city")


def _unseen_quarter():
    return F.greatest(*[(F.col(q) == 1) & (F.col(f"_seen_{q}") == 0) for q in QUARTERS])


def holdout_linear_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: least squares on seasonal features fitted on train, MAE on the held-out third."""
    split = _seasonal_split(spark, data_dir)
    models = _seasonal_models(split)
    test = split.where(F.col("split") == "test").join(models, "city")
    bad = test.groupBy("city").agg(F.max(_unseen_quarter()).alias("_bad")).where("_bad")
    test = test.join(bad, "city", "left_anti")
    return test.groupBy("city").agg(
        F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col(TARGET) - per_city_prediction(SEASONAL_FEATURES))).alias("mae"),
    )


def holdout_forecast_linear(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Template filled with per-city seasonal least-squares forecasts (train part only), truncated."""
    from panelcast.sources.sinks import write_indexed_csv

    split = _seasonal_split(spark, data_dir)
    models = _seasonal_models(split)
    test = split.where(F.col("split") == "test").join(models, "city")
    bad = test.groupBy("city").agg(F.max(_unseen_quarter()).alias("_bad")).where("_bad")
    models = models.join(bad, "city", "left_anti")
    scoring = feat.seasonal_feature_set(inputs.clean_scoring(spark, data_dir, SEASONAL_INPUTS))
    scored = scoring.join(models, "city").where(~_unseen_quarter())
    forecasts = scored.select(*KEY, truncate(per_city_prediction(SEASONAL_FEATURES)).alias(TARGET))
    result = stable(fill_template(inputs.template(spark, data_dir), forecasts))
    write_indexed_csv(result, out_dir or run_dir(spark, "holdout_forecast_linear"))
    return result


# ---------------------------------------------------------------- pooled linear forecasts

def pooled_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the pooled table, scoring every clean scoring week (rounded half to even)."""
    table = stable(tables.pooled_training_table(spark, data_dir))
    b0, beta = linear.solve_ols(linear.collect_moments(table, POOLED_PREDICTORS, TARGET), min_norm=True)
    means = table.agg(*[F.avg(c).alias(c) for c in POOLED_PREDICTORS])
    scoring = impute_with(inputs.clean_scoring(spark, data_dir), means, POOLED_PREDICTORS)
    pred = linear.linear_expression(POOLED_PREDICTORS, b0, beta)
    return scoring.select(*KEY, round_half_even(pred).alias(TARGET))


def fill_template_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The template with pooled linear forecasts matched by key (null where none)."""
    return fill_template(inputs.template(spark, data_dir), pooled_linear_forecast(spark, data_dir))


def smooth_template(filled: DataFrame) -> DataFrame:
    """Per city three-week smoothing with truncation over rows that have a forecast."""
    dated = filled.withColumn("_start", week_start("year", "weekofyear"))
    present = dated.where(F.col(TARGET).isNotNull())
    smoothed = present.select(*KEY, win.smooth(TARGET, 3, order="_start").alias(TARGET))
    missing = dated.where(F.col(TARGET).isNull()).select(*KEY, TARGET)
    return smoothed.unionByName(missing)


def smoothed_linear_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flagship's smoothing applied to the template-form pooled linear forecasts."""
    from panelcast.sources.sinks import write_forecast_csv

    # The forecast table is a stage boundary: checkpointing it keeps the long
    # linear expression out of the smoothing plan.
    result = smooth_template(stable(fill_template_linear(spark, data_dir)))
    write_forecast_csv(result, out_dir or run_dir(spark, "smoothed_linear_forecast"))
    return result


def smoothed_forecast_across_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled linear forecasts smoothed as one sequence of all cities, so a city's first weeks take in the city before.

    Slots without a forecast stay empty and are left out of the sequence. `smoothed_linear_forecast` keeps cities apart.
    """
    filled = stable(fill_template_linear(spark, data_dir))
    present = filled.where(F.col(TARGET).isNotNull()).withColumn("_start", week_start("year", "weekofyear"))
    smoothed = win.smooth_across(present, TARGET, 3, order="_start").select(*KEY, F.col(f"{TARGET}_smoothed").alias(TARGET))
    return smoothed.unionByName(filled.where(F.col(TARGET).isNull()))
