"""Properties of the forest jobs on the smallest tables."""

import math

import numpy as np
from pyspark.sql import functions as F

from panelcast.functions.columns import POOLED_PREDICTORS, TARGET
from panelcast.plans import forests, inputs, tables


def test_lagged_forecast_properties(spark, small_dir):
    out = forests.lagged_forecast(spark, small_dir)
    slots = inputs.template(spark, small_dir)
    assert out.count() == slots.count()
    assert out.select("city", "year", "weekofyear").distinct().count() == slots.distinct().count()
    top = {r["city"]: r["m"] for r in forests.lagged_training(spark, small_dir).groupBy("city").agg(F.max(TARGET).alias("m")).collect()}
    for r in out.where(F.col(TARGET).isNotNull()).collect():
        assert 0 <= r[TARGET] <= math.ceil(top[r["city"]])


def test_holdout_mae_is_bounded_by_training_range(spark, small_dir):
    report = {r["city"]: r for r in forests.holdout_evaluation(spark, small_dir).collect()}
    split = tables.ordered_holdout_split(spark, small_dir).join(tables.labelled_seasonal_rows(spark, small_dir), ["city", "year", "weekofyear"]).toPandas()
    assert report
    for city, g in split.groupby("city"):
        train, test = g[g.split == "train"][TARGET], g[g.split == "test"][TARGET]
        bound = np.maximum(np.abs(test - train.min()), np.abs(test - train.max())).mean()
        assert report[city]["mae"] <= bound + 1e-9
        assert report[city]["train_rows"] == len(train) and report[city]["test_rows"] == len(test)


def test_pooled_forecast_range(spark, small_dir):
    out = forests.pooled_forecast(spark, small_dir)
    assert out.count() == inputs.clean_scoring(spark, small_dir).count()
    lo, hi = tables.pooled_training_table(spark, small_dir).agg(F.min(TARGET), F.max(TARGET)).first()
    got = out.agg(F.min(TARGET), F.max(TARGET)).first()
    assert round(lo) <= got[0] and got[1] <= round(hi)


def test_compare_models_report(spark, small_dir):
    rows = {r["model"]: r for r in forests.compare_models(spark, small_dir).collect()}
    assert sorted(rows) == ["forest", "lasso", "mean", "ols"]
    for r in rows.values():
        assert r["cv_min"] <= r["cv_median"] <= r["cv_max"] and r["cv_min"] <= r["cv_mean"] <= r["cv_max"]
    pooled = tables.pooled_training_table(spark, small_dir).toPandas()
    y = pooled[TARGET].to_numpy(float)
    assert math.isclose(rows["mean"]["train_mae"], np.abs(y - y.mean()).mean(), rel_tol=1e-9)
    a = np.c_[np.ones(len(y)), pooled[POOLED_PREDICTORS].to_numpy(float)]
    pred = a @ np.linalg.lstsq(a, y, rcond=None)[0]
    assert math.isclose(rows["ols"]["train_rmse"], math.sqrt(((y - pred) ** 2).mean()), rel_tol=1e-6)


def test_feature_importances(spark, small_dir):
    rows = forests.forest_feature_importances(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    values = [r["importance"] for r in rows]
    assert values == sorted(values, reverse=True) and min(values) >= 0 and sum(values) <= 1 + 1e-9
    assert {r["feature"] for r in rows} <= set(POOLED_PREDICTORS)


def test_pooled_forests_use_every_feature_and_full_depth(spark):
    for params in (forests.COMPARISON_FOREST, forests.POOLED_FOREST):
        fitted_by = forests.pooled_forest_pipeline(params).getStages()[-1]
        assert (fitted_by.getMaxDepth(), fitted_by.getFeatureSubsetStrategy()) == (30, "all")
