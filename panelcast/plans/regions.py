"""Region-level case summaries and approximate quantiles.

Region aggregates combine map-side (partial sums and quantile sketches), so
the hot region, which holds a large share of all rows, never sends more than
one partial state per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import week_start
from panelcast.functions.columns import TARGET
from panelcast.plans import inputs
from panelcast.sources.readers import read_table

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000


def labels_with_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labels of cities that have feature rows, with the city's region."""
    return inputs.clean_labels(spark, data_dir).join(inputs.city_regions(spark, data_dir), "city")


def region_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities reporting and total cases per region and week."""
    return weekly_region_totals(labels_with_region(spark, data_dir))


def weekly_region_totals(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("region", "year", "weekofyear").agg(
        F.count(F.lit(1)).alias("cities"), F.sum(TARGET).cast("long").alias(TARGET)
    ).select("region", "year", "weekofyear", week_start("year", "weekofyear").alias("week_start_date"), "cities", TARGET)


def region_case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region with its cities, labelled weeks and cases (zeros when it has none)."""
    per_region = labels_with_region(spark, data_dir).groupBy("region").agg(
        F.count_distinct("city").alias("cities"),
        F.count(F.lit(1)).alias("city_weeks"),
        F.sum(TARGET).alias("_cases"),
    )
    regions = read_table(spark, data_dir, "regions").select("region", "region_name", "country")
    joined = regions.join(per_region, "region", "left")
    return joined.select(
        "region",
        "region_name",
        "country",
        F.coalesce("cities", F.lit(0)).cast("long").alias("cities"),
        F.coalesce("city_weeks", F.lit(0)).cast("long").alias("city_weeks"),
        F.coalesce("_cases", F.lit(0)).cast("long").alias(TARGET),
        (F.col("_cases") / F.col("city_weeks")).alias("mean_weekly_cases"),
    )


def approx_case_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of weekly cases per city."""
    q = F.percentile_approx(TARGET, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return inputs.clean_labels(spark, data_dir).groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select("city", "n", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_region_week_case_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median weekly cases per region and week of year."""
    return labels_with_region(spark, data_dir).groupBy("region", "weekofyear").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(TARGET, 0.5, QUANTILE_ACCURACY).cast("long").alias("median_cases"),
    )
