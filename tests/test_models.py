"""Linear models against NumPy brute force; forest properties on a planted signal."""

import math

import numpy as np
import pandas as pd
import pytest

from panelcast.functions.columns import POOLED_PREDICTORS, TARGET
from panelcast.plans import linear_models, tables


def lasso_brute(X, y, alpha):
    n = len(y)
    Xc = X - X.mean(0)
    norms = np.sqrt((Xc**2).sum(0))
    live = norms > 0
    Z = Xc[:, live] / norms[live]
    yc = y - y.mean()
    L = np.linalg.eigvalsh(Z.T @ Z).max() / n
    w = np.zeros(Z.shape[1])
    for _ in range(500000):
        g = -(Z.T @ (yc - Z @ w)) / n
        w2 = w - g / L
        w2 = np.sign(w2) * np.maximum(np.abs(w2) - alpha / L, 0)
        if np.max(np.abs(w2 - w)) < 1e-15:
            w = w2
            break
        w = w2
    coef = np.zeros(X.shape[1])
    coef[live] = w / norms[live]
    return y.mean() - X.mean(0) @ coef, coef


@pytest.fixture(scope="module")
def pooled(spark, small_dir):
    return tables.pooled_training_table(spark, small_dir).toPandas()


def test_ols_matches_lstsq(spark, small_dir, pooled):
    X = pooled[POOLED_PREDICTORS].to_numpy(float)
    y = pooled[TARGET].to_numpy(float)
    ref = np.linalg.lstsq(np.c_[np.ones(len(y)), X], y, rcond=None)[0]
    got = {r["feature"]: r["coefficient"] for r in linear_models.ols_coefficients(spark, small_dir).collect()}
    pred_ref = np.c_[np.ones(len(y)), X] @ ref
    pred = got["(intercept)"] + X @ np.array([got[f] for f in POOLED_PREDICTORS])
    assert np.max(np.abs(pred - pred_ref)) < 1e-6 * max(1.0, np.abs(pred_ref).max())


def test_lasso_matches_brute_force(spark, small_dir, pooled):
    X = pooled[POOLED_PREDICTORS].to_numpy(float)
    y = pooled[TARGET].to_numpy(float)
    b0, coef = lasso_brute(X, y, 0.01)
    got = {r["feature"]: r["coefficient"] for r in linear_models.lasso_coefficients(spark, small_dir).collect()}
    for f, c in zip(POOLED_PREDICTORS, coef):
        assert math.isclose(got[f], c, rel_tol=1e-4, abs_tol=1e-9), f
    assert math.isclose(got["(intercept)"], b0, rel_tol=1e-4)


def test_cv_fold_errors_match_numpy(spark, small_dir):
    folds = tables.contiguous_folds(spark, small_dir).toPandas()
    table = tables.pooled_training_table(spark, small_dir).toPandas().merge(folds, on=["city", "year", "weekofyear"])
    got = {r["fold"]: r["mae"] for r in linear_models.cv_fold_errors_ols(spark, small_dir).collect()}
    for f in range(10):
        tr, te = table[table.fold != f], table[table.fold == f]
        A = np.c_[np.ones(len(tr)), tr[POOLED_PREDICTORS].to_numpy(float)]
        b = np.linalg.lstsq(A, tr[TARGET].to_numpy(float), rcond=None)[0]
        p = np.c_[np.ones(len(te)), te[POOLED_PREDICTORS].to_numpy(float)] @ b
        assert math.isclose(got[f], np.abs(te[TARGET].to_numpy(float) - p).mean(), rel_tol=1e-6)


def test_cv_summary_statistics(spark):
    folds = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 6])], "fold int, mae double")
    train = spark.createDataFrame([(0.0,)], "train_mae double")
    row = linear_models.summarise_folds(train, folds).first()
    assert (row.cv_mean, row.cv_median, row.cv_min, row.cv_max) == (3, 2.5, 1, 6)
    assert math.isclose(row.cv_std, 1.870829, rel_tol=1e-6)


def test_per_city_line_matches_numpy(spark, small_dir):
    rows = tables.lagged_feature_set(spark, small_dir).select("city", "reanalysis_specific_humidity_g_per_kg", TARGET).toPandas()
    got = {r["city"]: r for r in linear_models.per_city_linear_fit(spark, small_dir).collect()}
    for city, g in rows.dropna().groupby("city"):
        x, y = g.iloc[:, 1].to_numpy(float), g[TARGET].to_numpy(float)
        slope, intercept = np.polyfit(x, y, 1)
        assert math.isclose(got[city]["slope"], slope, rel_tol=1e-6)
        assert math.isclose(got[city]["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(got[city]["r2"], np.corrcoef(x, y)[0, 1] ** 2, rel_tol=1e-6)


def test_holdout_linear_matches_lstsq(spark, small_dir):
    split = tables.ordered_holdout_split(spark, small_dir).toPandas()
    rows = tables.labelled_seasonal_rows(spark, small_dir).toPandas().merge(split, on=["city", "year", "weekofyear"])
    got = {r["city"]: r["mae"] for r in linear_models.holdout_linear_per_city(spark, small_dir).collect()}
    from panelcast.functions.columns import SEASONAL_FEATURES

    for city, g in rows.groupby("city"):
        tr, te = g[g.split == "train"], g[g.split == "test"]
        if len(tr) < 11 or (te[[f"quarter_{i}" for i in range(1, 5)]].to_numpy().max(0) > tr[[f"quarter_{i}" for i in range(1, 5)]].to_numpy().max(0)).any():
            assert city not in got
            continue
        x, y = tr[SEASONAL_FEATURES].to_numpy(float), tr[TARGET].to_numpy(float)
        b = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
        p = y.mean() + (te[SEASONAL_FEATURES].to_numpy(float) - x.mean(0)) @ b
        assert math.isclose(got[city], np.abs(te[TARGET].to_numpy(float) - p).mean(), rel_tol=1e-6)


def test_lag1_slice_matches_pandas(spark, small_dir):
    table = tables.drop_sparse_rows(spark, small_dir).toPandas().sort_values(["city", "week_start_date"])
    got = {r["city"]: r for r in linear_models.lag1_linear_vs_mean(spark, small_dir).collect()}
    for city, g in table.groupby("city"):
        g = g.assign(x=g["reanalysis_specific_humidity_g_per_kg"].shift(1)).iloc[1:]
        g = g.dropna(subset=["x", TARGET])
        n = len(g)
        n_test = math.ceil(0.33 * n)
        tr, te = g.iloc[: n - n_test], g.iloc[n - n_test:]
        if len(tr) == 0 or len(te) == 0:
            assert city not in got
            continue
        x, y = tr.x.to_numpy(float), tr[TARGET].to_numpy(float)
        b = 0.0 if np.var(x) == 0 else np.cov(x, y, bias=True)[0, 1] / np.var(x)
        a = y.mean() - b * x.mean()
        p = np.round(a + b * te.x.to_numpy(float))  # NumPy rounds half to even
        assert math.isclose(got[city]["model_mae"], np.abs(te[TARGET] - p).mean(), rel_tol=1e-9)
        assert math.isclose(got[city]["baseline_mae"], np.abs(te[TARGET] - y.mean()).mean(), rel_tol=1e-9)
