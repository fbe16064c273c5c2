"""Declared schemas of the raw panel tables (no type inference on read)."""

from pyspark.sql import types as T

from panelcast.functions.columns import MEASUREMENTS

_FEED_FIELDS = [
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekofyear", T.IntegerType()),
    T.StructField("week_start_date", T.StringType()),
    *[T.StructField(m, T.DoubleType()) for m in MEASUREMENTS],
    T.StructField("received_at", T.TimestampType()),
]

WEATHER_FEED = T.StructType(_FEED_FIELDS)

CASE_REPORTS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekofyear", T.IntegerType()),
        T.StructField("total_cases", T.LongType()),
        T.StructField("reported_at", T.TimestampType()),
    ]
)

FORECAST_TABLE = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("weekofyear", T.IntegerType()),
        T.StructField("total_cases", T.LongType()),
    ]
)

REGIONS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("climate_zone", T.StringType()),
    ]
)

TABLES = {
    "weather_weekly": WEATHER_FEED,
    "scoring_weekly": WEATHER_FEED,
    "case_counts": CASE_REPORTS,
    "forecast_slots": FORECAST_TABLE,
    "regions": REGIONS,
}
