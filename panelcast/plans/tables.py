"""Modelling tables: joins, gap profiles, fills, window features and splits.

Every function takes a SparkSession and the folder of raw tables and returns
a lazy DataFrame derived from the clean inputs.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import week_ordinal, week_start
from panelcast.functions.columns import KEY, LAGGED, MEASUREMENTS, SEASONAL_AVERAGED, SEASONAL_READINGS, TARGET, rolling_mean_name, rolling_std_name
from panelcast.functions.numeric import quarter_flags
from panelcast.operators import features as feat
from panelcast.operators import imputation as imp
from panelcast.operators import joins
from panelcast.operators import splits
from panelcast.operators import windows as win
from panelcast.plans import inputs
from panelcast.operators.features import SEASONAL_INPUTS
from panelcast.session import stable
from panelcast.sources.readers import read_table

FILLED = MEASUREMENTS + [TARGET]


def feature_label_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean features and clean labels, full outer join on city and week."""
    return inputs.joined(spark, data_dir)


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with at least 20 of their 25 values present."""
    return inputs.sparse_dropped(spark, data_dir)


def training_table_as_of(spark: SparkSession, data_dir: str, moment: datetime = datetime(2009, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """The sparse-dropped table as it stood at a past moment, to reproduce a forecast made then.

    Deliveries and reports that arrived later don't exist for it, so a week has the reading and the count that were
    the latest at that moment. ``moment`` must name its time zone; the session's zone doesn't matter.
    """
    if moment.tzinfo is None:
        raise ValueError("the moment needs a time zone")
    until = F.timestamp_micros(F.lit((moment - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)))
    weather = read_table(spark, data_dir, "weather_weekly").where(F.col("received_at") <= until)
    return inputs.training_table(weather, read_table(spark, data_dir, "case_counts").where(F.col("reported_at") <= until))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per joined column before and after sparse rows are dropped."""
    before = imp.null_counts(inputs.joined(spark, data_dir), joins.JOINED_COLUMNS)
    after = imp.null_counts(inputs.sparse_dropped(spark, data_dir), joins.JOINED_COLUMNS)
    return before.select(
        "column_name", F.col("nulls").alias("nulls_before"), F.col("rows").alias("rows_before")
    ).join(
        after.select("column_name", F.col("nulls").alias("nulls_after"), F.col("rows").alias("rows_after")),
        "column_name",
    ).select("column_name", "nulls_before", "nulls_after", "rows_before", "rows_after")


def city_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows and labelled rows per city, largest first."""
    return (
        inputs.sparse_dropped(spark, data_dir)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(TARGET).alias("labelled_rows"))
        .orderBy(F.desc("rows"), "city")
    )


def one_hot_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse-dropped table with one 0/1 column per city code."""
    table = inputs.sparse_dropped(spark, data_dir)
    return feat.one_hot(table, feat.city_categories(table))


def sparse_city_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each row's 1 among the city indicators, and their number: what sparse indicators hold.

    Unlike `one_hot_cities` this has no column for each city, so it works for any number of them.
    """
    table = inputs.sparse_dropped(spark, data_dir)
    encoded = feat.sparse_one_hot(table, feat.category_dictionary(table)).select(*KEY, "indicators")
    parts = F.from_json(F.to_json(F.struct("indicators")), "indicators struct<size: int, indices: array<int>>")
    return encoded.select(*KEY, parts["indicators"]["indices"][0].alias("indicator"), parts["indicators"]["size"].alias("indicators"))


def impute_mean_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean features with gaps filled by all-city column means."""
    clean = inputs.clean_weather(spark, data_dir).select(*KEY, "week_start_date", *MEASUREMENTS)
    return imp.impute_mean_global(clean, MEASUREMENTS)


def impute_mean_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean features with gaps filled by the city's column means."""
    clean = inputs.clean_weather(spark, data_dir).select(*KEY, "week_start_date", *MEASUREMENTS)
    return imp.impute_mean_by(clean, MEASUREMENTS)


def pooled_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse-dropped rows, every measurement and the label filled with all-city means."""
    table = inputs.sparse_dropped(spark, data_dir).withColumn(TARGET, F.col(TARGET).cast("double"))
    return imp.impute_mean_global(table, FILLED)


def seasonal_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten seasonal features of every clean training city-week."""
    return feat.seasonal_feature_set(inputs.clean_weather(spark, data_dir, SEASONAL_INPUTS))


def seasonal_features_across_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal features with all cities as one sequence: means and fills run on from one city into the next.

    This is how a table is treated that is never split by city. `seasonal_feature_set` keeps cities apart.
    """
    rows = inputs.clean_weather(spark, data_dir, SEASONAL_INPUTS).select(*KEY, "week_start_date", *SEASONAL_READINGS)
    for c in SEASONAL_AVERAGED:
        rows = stable(win.rolling_mean_across(rows, c, 5)).withColumnRenamed(f"{c}_mean_5", f"{c}_mv_avg")
    values = SEASONAL_READINGS + [f"{c}_mv_avg" for c in SEASONAL_AVERAGED]
    filled = imp.impute_mean_global(stable(win.forward_fill_across(rows, values)), values)
    return filled.select(*KEY, "week_start_date", *values, *quarter_flags(F.col("week_start_date")))


def scoring_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring city and measurement: how many readings lie outside the range of its training weeks.

    A forest cannot extrapolate, so its forecasts for such weeks deserve less trust.
    """
    train, scoring = (
        clean(spark, data_dir).unpivot("city", MEASUREMENTS, "measurement", "value") for clean in (inputs.clean_weather, inputs.clean_scoring)
    )
    seen = train.groupBy("city", "measurement").agg(
        F.count("value").alias("training_values"), F.min("value").alias("training_min"),
        F.max("value").alias("training_max"), F.avg("value").alias("training_mean"),
    )
    met = scoring.join(seen, ["city", "measurement"], "left")
    known = F.first("training_min").isNotNull()
    return met.groupBy("city", "measurement").agg(
        F.coalesce(F.first("training_values"), F.lit(0)).alias("training_values"), F.count("value").alias("scoring_values"),
        *[F.first(c).alias(c) for c in ("training_min", "training_max", "training_mean")], F.avg("value").alias("scoring_mean"),
        F.when(known, F.count_if(F.col("value") < F.col("training_min"))).alias("below"),
        F.when(known, F.count_if(F.col("value") > F.col("training_max"))).alias("above"),
    )


def lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal features with the clean label of the same city-week."""
    return joins.lookup_labels(seasonal_feature_set(spark, data_dir), inputs.clean_labels(spark, data_dir))


def features_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feature weeks without a clean label."""
    clean = inputs.clean_weather(spark, data_dir, ["week_start_date"])
    return joins.missing_labels(clean, inputs.clean_labels(spark, data_dir))


def forward_fill_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse-dropped rows with gaps carried forward within each city."""
    return win.forward_fill(inputs.sparse_dropped(spark, data_dir), FILLED)


def forward_fill_across_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward fill over all cities as one sequence (parity with a whole-table fill)."""
    return win.forward_fill_across(inputs.sparse_dropped(spark, data_dir), FILLED)


def rolling_mean_std_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-row mean and sample std of 19 measurements per city."""
    clean = inputs.clean_weather(spark, data_dir, ["week_start_date", *LAGGED]).select(*KEY, "week_start_date", *LAGGED)
    stats = win.add_trailing_stats(clean, LAGGED, 3, rolling_mean_name, rolling_std_name)
    return stats.select(
        *KEY,
        "week_start_date",
        *[rolling_mean_name(c) for c in LAGGED],
        *[rolling_std_name(c) for c in LAGGED],
    )


def moving_average_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-row means of station temperature and rainfall per city."""
    clean = inputs.clean_weather(spark, data_dir, ["week_start_date", *SEASONAL_AVERAGED]).select(*KEY, "week_start_date", *SEASONAL_AVERAGED)
    stats = win.add_trailing_stats(clean, SEASONAL_AVERAGED, 5, lambda c: f"{c}_mv_avg")
    return stats.select(*KEY, "week_start_date", *[f"{c}_mv_avg" for c in SEASONAL_AVERAGED])


def cumulative_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix-sum moving average of rainfall per city (running sums first, voided by a gap)."""
    clean = inputs.clean_weather(spark, data_dir, ["week_start_date", "precipitation_amt_mm"])
    return clean.select(
        *KEY, "week_start_date", win.cumulative_moving_average("precipitation_amt_mm", 3).alias("value")
    )


def smooth_case_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast smoothing rule applied to each city's clean case counts."""
    labels = inputs.clean_labels(spark, data_dir).withColumn("_start", week_start("year", "weekofyear"))
    return labels.select(*KEY, TARGET, win.smooth(TARGET, 3, order="_start").alias("smoothed"))


def last_weeks_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's last four forward-filled training weeks, without the label."""
    return feat.history_for_scoring(forward_fill_by_city(spark, data_dir))


def prepend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows ahead of each city's forward-filled scoring rows."""
    return feat.prepend_history(last_weeks_per_city(spark, data_dir), inputs.clean_scoring(spark, data_dir))


def lagged_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with lags, rolling statistics and city-mean fills."""
    return feat.lagged_feature_set(inputs.sparse_dropped(spark, data_dir))


def scoring_lagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows with lags reaching into prepended training history."""
    return feat.scoring_lagged_features(prepend_history(spark, data_dir))


def quarter_flags_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four calendar-quarter flags per clean training week."""
    clean = inputs.clean_weather(spark, data_dir, ["week_start_date"])
    return clean.select(*KEY, "week_start_date", *quarter_flags(F.col("week_start_date")))


def labelled_seasonal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookup_labels(spark, data_dir).where(F.col(TARGET).isNotNull())


def ordered_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test split of each city's labelled weeks: the last third is test."""
    rows = splits.ordered_holdout(labelled_seasonal_rows(spark, data_dir))
    return rows.select(*KEY, "week_start_date", "position", "split")


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten contiguous folds over the pooled table ordered by city, then week."""
    return splits.contiguous_folds(pooled_training_table(spark, data_dir)).select(*KEY, "fold")


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: weeks with features, labels, both, or one side only."""
    f = inputs.clean_weather(spark, data_dir, KEY).withColumn("_f", F.lit(1))
    lab = inputs.clean_labels(spark, data_dir).select(*KEY).withColumn("_l", F.lit(1))
    both = f.join(lab, KEY, "full")
    out = both.groupBy("city").agg(
        F.count("_f").alias("feature_weeks"),
        F.count("_l").alias("label_weeks"),
        F.count_if(F.col("_f").isNotNull() & F.col("_l").isNotNull()).alias("both_weeks"),
    )
    return out.select(
        "city",
        "feature_weeks",
        "label_weeks",
        "both_weeks",
        (F.col("feature_weeks") - F.col("both_weeks")).alias("feature_only"),
        (F.col("label_weeks") - F.col("both_weeks")).alias("label_only"),
    )


def week_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: calendar weeks expected between first and last clean week, and how many are missing."""
    clean = inputs.clean_weather(spark, data_dir, ["week_start_date"])
    out = clean.groupBy("city").agg(
        F.min("week_start_date").alias("first_week"),
        F.max("week_start_date").alias("last_week"),
        F.count(F.lit(1)).alias("present_weeks"),
    )
    expected = week_ordinal("last_week") - week_ordinal("first_week") + 1
    return out.select(
        "city",
        "first_week",
        "last_week",
        expected.alias("expected_weeks"),
        "present_weeks",
        (expected - F.col("present_weeks")).alias("missing_weeks"),
    )


def missing_runs_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and measurement: nulls, longest run of consecutive nulls, leading nulls.

    Runs are found with the gaps-and-islands rule: within a city, the rows of
    one null run share the running count of non-null values before them.
    """
    clean = inputs.clean_weather(spark, data_dir).select("city", "week_start_date", *MEASUREMENTS)
    run = Window.partitionBy("city").orderBy("week_start_date").rowsBetween(Window.unboundedPreceding, 0)
    seen = clean.select(
        "city", *[F.col(m).isNull().alias(f"_null_{m}") for m in MEASUREMENTS],
        *[F.count(m).over(run).alias(f"_seen_{m}") for m in MEASUREMENTS],
    )
    long = seen.select(
        "city",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measurement"), F.col(f"_null_{m}").alias("_null"), F.col(f"_seen_{m}").alias("_seen"))
                    for m in MEASUREMENTS
                ]
            )
        ),
    )
    runs = (
        long.where("_null")
        .groupBy("city", "measurement", "_seen")
        .agg(F.count(F.lit(1)).alias("_len"))
    )
    per = runs.groupBy("city", "measurement").agg(
        F.sum("_len").alias("nulls"),
        F.max("_len").alias("longest_run"),
        F.sum(F.when(F.col("_seen") == 0, F.col("_len"))).alias("leading_nulls"),
    )
    rows = clean.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    grid = rows.crossJoin(F.broadcast(clean.sparkSession.createDataFrame([(m,) for m in MEASUREMENTS], "measurement string")))
    return grid.join(per, ["city", "measurement"], "left").select(
        "city",
        "measurement",
        "rows",
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("longest_run", F.lit(0)).cast("long").alias("longest_run"),
        F.coalesce("leading_nulls", F.lit(0)).cast("long").alias("leading_nulls"),
    )


def measurement_profile_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and measurement: count, mean, sample std, min and max of clean values."""
    clean = inputs.clean_weather(spark, data_dir)
    aggs = []
    for m in MEASUREMENTS:
        aggs.append(
            F.struct(
                F.lit(m).alias("measurement"),
                F.count(m).alias("n"),
                F.avg(m).alias("mean"),
                F.stddev_samp(m).alias("stddev"),
                F.min(m).alias("min_value"),
                F.max(m).alias("max_value"),
            ).alias(m)
        )
    wide = clean.groupBy("city").agg(*aggs)
    return wide.select("city", F.inline(F.array(*MEASUREMENTS))).select(
        "city",
        "measurement",
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"),
        "min_value",
        "max_value",
    )


def scoring_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: does the first scoring week follow the last training week?"""
    t = inputs.clean_weather(spark, data_dir, ["week_start_date"]).groupBy("city").agg(F.max("week_start_date").alias("last_training_week"))
    s = inputs.clean_scoring(spark, data_dir, ["week_start_date"]).groupBy("city").agg(
        F.min("week_start_date").alias("first_scoring_week"), F.count(F.lit(1)).alias("scoring_weeks")
    )
    both = t.join(s, "city", "full")
    steps = week_ordinal("first_scoring_week") - week_ordinal("last_training_week") - 1
    gap = F.when(steps.isNotNull(), F.greatest(steps, F.lit(0)))
    return both.select(
        "city",
        "last_training_week",
        "first_scoring_week",
        "scoring_weeks",
        gap.alias("gap_weeks"),
        (F.col("first_scoring_week") <= F.col("last_training_week")).alias("overlap"),
    )
