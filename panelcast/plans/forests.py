"""Forest jobs: the lagged per-city forecast, seasonal holdouts, pooled models.

Per-city forests are fitted in one grouped job (see ``operators.series_forest``);
pooled forests grow likewise, in parts of the checkpointed modelling table.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.columns import KEY, LAGGED_PREDICTORS, POOLED_PREDICTORS, SEASONAL_FEATURES, TARGET
from panelcast.functions.numeric import round_half_even, truncate
from panelcast.operators import features as feat
from panelcast.operators import forest, series_forest
from panelcast.operators import splits
from panelcast.operators import windows as win
from panelcast.operators.imputation import impute_with
from panelcast.operators.models import TASK_ROWS, ForestRegression
from panelcast.operators.joins import fill_template
from panelcast.operators.features import SEASONAL_INPUTS
from panelcast.plans import inputs, tables
from panelcast.plans.ingest import flag_template_problems
from panelcast.plans.linear_models import N_FOLDS, summarise_folds
from panelcast.session import run_dir, stable
from panelcast.sources import sinks

# Lagged forests: the settings of single cities, and those of all others.
LAGGED_FOREST = forest.ForestParams(
    num_trees=840, max_depth=65, max_features="120", min_samples_split=70, min_samples_leaf=3, seed=11
)
LAGGED_BY_CITY = {
    "iq": forest.ForestParams(
        num_trees=751, max_depth=76, max_features="10", min_samples_split=4, min_samples_leaf=45, seed=11
    )
}

# Seasonal forests with median leaves, likewise.
SEASONAL_FOREST = forest.ForestParams(num_trees=200, max_depth=6, max_features="all", seed=5)
SEASONAL_BY_CITY = {
    "iq": forest.ForestParams(
        num_trees=20, max_depth=6, max_features="all", min_samples_leaf=0.005, min_weight_fraction_leaf=0.1, seed=5
    )
}

# The two tuned presets compared per city.
SHALLOW_PRESET = SEASONAL_FOREST
DEEP_PRESET = forest.ForestParams(
    num_trees=840, max_depth=65, max_features="10", min_samples_split=70, min_samples_leaf=3, seed=5
)

# Pooled forests: 200 trees for the comparison, 300 for the pooled forecast, as deep as MLlib allows.
COMPARISON_FOREST = forest.ForestParams(num_trees=200, max_depth=forest.MAX_DEPTH, max_features="all", seed=3)
POOLED_FOREST = forest.ForestParams(num_trees=300, max_depth=forest.MAX_DEPTH, max_features="all", seed=3)


def training_means(train: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Each city's mean of every lagged predictor; rows without a city hold the means over all cities.

    With ``within``, both are taken for each value of these columns.
    """
    keys = [*within, "city"]
    return stable(train.groupingSets([keys, list(within)], *keys).agg(*[F.avg(c).alias(c) for c in LAGGED_PREDICTORS]))


def fill_from_means(rows: DataFrame, means: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Fill gaps in the lagged predictors with the city's training mean, else with that over all cities.

    A predictor without any training value becomes 0.
    """
    own = means.where("city is not null").select(*within, "city", *[F.col(c).alias(f"_own_{c}") for c in LAGGED_PREDICTORS])
    overall = means.where("city is null").select(*within, *[F.col(c).alias(f"_all_{c}") for c in LAGGED_PREDICTORS])
    filled = {c: F.coalesce(c, f"_own_{c}", f"_all_{c}", F.lit(0.0)).cast(rows.schema[c].dataType) for c in LAGGED_PREDICTORS}
    # One row, or one for each value of the columns within which means are taken.
    both = rows.join(own, [*within, "city"], "left").join(F.broadcast(overall), list(within) or None, "left")
    return both.withColumns(filled).select(*rows.columns)


# ---------------------------------------------------------------- lagged per-city forecast

def lagged_training(spark: SparkSession, data_dir: str) -> DataFrame:
    train = stable(tables.lagged_feature_set(spark, data_dir))
    return stable(fill_from_means(train, training_means(train)))


def lagged_scoring(spark: SparkSession, data_dir: str, means: DataFrame) -> DataFrame:
    """Scoring features; what a city's scoring rows lack comes from its training means."""
    return stable(fill_from_means(tables.scoring_lagged_features(spark, data_dir), means))


def fit_lagged_models(
    train: DataFrame,
    model_dir: str,
    settings: Mapping[str, forest.ForestParams] = LAGGED_BY_CITY,
    default: forest.ForestParams = LAGGED_FOREST,
) -> DataFrame:
    """One forest per city on its lagged training rows, as a table stored in ``model_dir``."""
    models = series_forest.fit_forests(train, LAGGED_PREDICTORS, TARGET, default, settings)
    models.write.mode("overwrite").parquet(model_dir)
    return train.sparkSession.read.schema(models.schema).parquet(model_dir)


def lagged_predictions(models: DataFrame, scoring: DataFrame) -> DataFrame:
    """Rounded (half to even), unsmoothed predictions of every scoring row with a model."""
    raw = series_forest.predict(models, scoring, LAGGED_PREDICTORS, KEY + ["week_start_date"])
    return raw.select(*KEY, "week_start_date", round_half_even("prediction").alias(TARGET))


def lagged_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Mapping[str, forest.ForestParams] = LAGGED_BY_CITY,
    default: forest.ForestParams = LAGGED_FOREST,
) -> DataFrame:
    """Flagship job: per-city forests on lagged features, smoothed, in template form.

    ``settings`` holds the forest settings of single cities; the others use
    ``default``.  Writes the fitted models, the raw predictions and one header CSV in
    city-then-week order under ``out_dir`` (overwritten on rerun) and returns
    the CSV read back.
    """
    out_dir = out_dir or run_dir(spark, "lagged_forecast")
    flag_template_problems(spark, data_dir, out_dir)
    train = lagged_training(spark, data_dir)
    scoring = lagged_scoring(spark, data_dir, training_means(train))
    models = fit_lagged_models(train, os.path.join(out_dir, "models"), settings, default)
    predictions = os.path.join(out_dir, "predictions")
    lagged_predictions(models, scoring).write.mode("overwrite").parquet(predictions)
    return publish(spark.read.parquet(predictions), inputs.template(spark, data_dir), out_dir)


def publish(predicted: DataFrame, template: DataFrame, out_dir: str) -> DataFrame:
    """Smooth rounded predictions per city, put them into the template's slots and write one CSV; returns it read back."""
    smoothed = predicted.select(*KEY, win.smooth(TARGET, 3).alias(TARGET))
    path = sinks.write_forecast_csv(fill_template(template, smoothed), out_dir)
    return sinks.read_forecast_csv(template.sparkSession, path)


# ---------------------------------------------------------------- seasonal holdout forests

def seasonal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return stable(splits.ordered_holdout(tables.labelled_seasonal_rows(spark, data_dir)))


def _eligible(split: DataFrame) -> DataFrame:
    """Cities with at least one train and one test row."""
    counts = split.groupBy("city").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
    )
    return counts.where((F.col("train_rows") > 0) & (F.col("test_rows") > 0))


def seasonal_models(
    split: DataFrame, default: forest.ForestParams, settings: Mapping[str, forest.ForestParams] | None = None
) -> DataFrame:
    """Per-city median-leaf forests on the training part of the cities that also have test rows."""
    train = split.where(F.col("split") == "train").join(_eligible(split).select("city"), "city", "left_semi")
    return stable(series_forest.fit_forests(train, SEASONAL_FEATURES, TARGET, default, settings, median=True))


def _holdout_mae(split: DataFrame, models: DataFrame) -> DataFrame:
    test = split.where(F.col("split") == "test")
    scored = series_forest.predict(models, test, SEASONAL_FEATURES, ["city", TARGET])
    return scored.groupBy("city").agg(F.avg(F.abs(F.col(TARGET) - F.col("prediction"))).alias("mae"))


def _holdout_report(split: DataFrame, models: DataFrame) -> DataFrame:
    return _eligible(split).join(_holdout_mae(split, models), "city").select("city", "train_rows", "test_rows", "mae")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: absolute-error forest on seasonal features, fitted on 67%, MAE on the rest."""
    split = seasonal_split(spark, data_dir)
    return _holdout_report(split, seasonal_models(split, SEASONAL_FOREST, SEASONAL_BY_CITY))


def holdout_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Template weeks forecast by the holdout forests (no refit), truncated; writes an indexed CSV."""
    out_dir = out_dir or run_dir(spark, "holdout_forecast")
    flag_template_problems(spark, data_dir, out_dir)
    split = seasonal_split(spark, data_dir)
    scoring = feat.seasonal_feature_set(inputs.clean_scoring(spark, data_dir, SEASONAL_INPUTS))
    models = seasonal_models(split, SEASONAL_FOREST, SEASONAL_BY_CITY)
    _holdout_report(split, models).write.mode("overwrite").parquet(os.path.join(out_dir, "holdout_mae"))
    scored = series_forest.predict(models, scoring, SEASONAL_FEATURES, KEY)
    forecasts = stable(scored.select(*KEY, truncate("prediction").alias(TARGET)))
    result = fill_template(inputs.template(spark, data_dir), forecasts)
    sinks.write_indexed_csv(result, out_dir)
    return result


def compare_forest_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: holdout MAE of the shallow and deep absolute-error presets, and which is better."""
    split = seasonal_split(spark, data_dir)
    shallow, deep = (
        _holdout_mae(split, seasonal_models(split, params)).withColumn("preset", F.lit(name))
        for name, params in (("shallow", SHALLOW_PRESET), ("deep", DEEP_PRESET))
    )
    both = stable(shallow.unionByName(deep))
    w = Window.partitionBy("city")
    best = F.min("mae").over(w)
    ties = F.count_if(F.col("mae") == best).over(w)
    return both.select("city", "preset", "mae", ((F.col("mae") == best) & (ties == 1)).alias("better"))


# ---------------------------------------------------------------- pooled forests

def pooled_forest_pipeline(params: forest.ForestParams) -> Pipeline:
    """The pooled forest as a pipeline of MLlib, for small settings: deep trees take it thousands of passes.

    City indicators (categories learned at fit; unseen cities get all zeros) + weather + forest.
    """
    indexer = StringIndexer(inputCol="city", outputCol="_city_index", handleInvalid="keep", stringOrderType="alphabetAsc")
    encoder = OneHotEncoder(inputCols=["_city_index"], outputCols=["_city_flags"], dropLast=True)
    assembler = VectorAssembler(inputCols=POOLED_PREDICTORS + ["_city_flags"], outputCol="_features")
    return Pipeline(stages=[indexer, encoder, assembler, params.estimator("_features", TARGET)])


def pooled_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One pooled forest with city indicators; every clean scoring week forecast, rounded."""
    out_dir = out_dir or run_dir(spark, "pooled_forecast")
    table = stable(tables.pooled_training_table(spark, data_dir))
    model = ForestRegression(POOLED_PREDICTORS, TARGET, POOLED_FOREST, KEY, group="city").fit(table)
    model.save(os.path.join(out_dir, "model"))
    means = table.agg(*[F.avg(c).alias(c) for c in POOLED_PREDICTORS])
    scoring = impute_with(inputs.clean_scoring(spark, data_dir), means, POOLED_PREDICTORS)
    result = model.transform(scoring).select(*KEY, round_half_even("prediction").alias(TARGET))
    result.write.mode("overwrite").parquet(os.path.join(out_dir, "forecast"))
    return spark.read.parquet(os.path.join(out_dir, "forecast"))


def _train_errors(table: DataFrame, pred) -> DataFrame:
    err = F.col(TARGET) - pred
    return table.agg(F.avg(F.abs(err)).alias("train_mae"), F.sqrt(F.avg(err * err)).alias("train_rmse"))


def forest_report(table: DataFrame, params: forest.ForestParams, task_rows: int = TASK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Training errors with the summary of the fold errors (one row), and the importance of every predictor.

    All eleven forests grow side by side in one grouped job; beyond ``task_rows`` rows, in parts of the table.
    """
    scored, shares = series_forest.cross_validate(table, "fold", N_FOLDS, POOLED_PREDICTORS, TARGET, params, KEY, task_rows)
    scored = scored.withColumnRenamed("y", TARGET)
    train = _train_errors(scored.where("held_out < 0"), F.col("prediction"))
    folds = scored.where("held_out >= 0").groupBy(F.col("held_out").alias("fold"))
    return summarise_folds(train, folds.agg(F.avg(F.abs(F.col(TARGET) - F.col("prediction"))).alias("mae"))), shares


def _mean_fold_errors(table: DataFrame) -> DataFrame:
    per = table.groupBy("fold").agg(F.sum(TARGET).alias("_s"), F.count(F.lit(1)).alias("_n"))
    tot = per.agg(F.sum("_s").alias("_ts"), F.sum("_n").alias("_tn"))
    means = per.crossJoin(F.broadcast(tot)).select(
        "fold", ((F.col("_ts") - F.col("_s")) / (F.col("_tn") - F.col("_n"))).alias("_m")
    )
    return table.join(F.broadcast(means), "fold").groupBy("fold").agg(
        F.avg(F.abs(F.col(TARGET) - F.col("_m"))).alias("mae")
    )


def _linear_rows(table: DataFrame, kind: str):
    from panelcast.plans.linear_models import linear_report

    return linear_report(table, kind, with_rmse=True)


def top_features(shares: DataFrame, k: int = 10) -> DataFrame:
    """The k most important predictors with their rank; equal ones by name."""
    best = shares.orderBy(F.desc("importance"), "feature").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))  # over k rows
    return best.select("feature", "importance", rank.cast("int").alias("rank"))


def compare_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean baseline, OLS, Lasso and a 200-tree forest by training error and ten-fold CV.

    The pooled table with its folds is checkpointed once and read by all 44 fits.
    """
    from panelcast.plans.linear_models import pooled_with_folds

    out_dir = out_dir or run_dir(spark, "compare_models")
    table = pooled_with_folds(spark, data_dir)
    mean = table.agg(F.avg(TARGET).alias("_m"))
    mean_train = _train_errors(table.crossJoin(F.broadcast(mean)), F.col("_m"))
    parts = [
        summarise_folds(mean_train, _mean_fold_errors(table)).withColumn("model", F.lit("mean")),
        _linear_rows(table, "ols").withColumn("model", F.lit("ols")),
        _linear_rows(table, "lasso").withColumn("model", F.lit("lasso")),
    ]
    forest_row, shares = forest_report(table, COMPARISON_FOREST)
    parts.append(forest_row.withColumn("model", F.lit("forest")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report = report.select("model", "train_mae", "train_rmse", "cv_mean", "cv_median", "cv_std", "cv_min", "cv_max")
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    top_features(shares).write.mode("overwrite").parquet(os.path.join(out_dir, "top_features"))
    return spark.read.parquet(os.path.join(out_dir, "report"))


def forest_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled 200-tree forest: training MAE and ten-fold CV summary."""
    from panelcast.plans.linear_models import pooled_with_folds

    row, _ = forest_report(pooled_with_folds(spark, data_dir), COMPARISON_FOREST)
    return row.drop("train_rmse")


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten predictors with the largest share of the pooled forest's impurity reduction."""
    whole = stable(tables.pooled_training_table(spark, data_dir).withColumn("fold", F.lit(0)))
    return top_features(series_forest.cross_validate(whole, "fold", 0, POOLED_PREDICTORS, TARGET, COMPARISON_FOREST, KEY)[1])
