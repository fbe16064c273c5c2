"""Key joins between features, labels and the forecast template.

All joins are equi-joins on (city, year, weekofyear); predictions meet the
template by key, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import KEY, MEASUREMENTS, TARGET

JOINED_COLUMNS = KEY + ["week_start_date"] + MEASUREMENTS + [TARGET]


def outer_join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Full outer join of clean features and clean labels; one row per key of either."""
    f = features.select(*KEY, "week_start_date", *MEASUREMENTS)
    lab = labels.select(*KEY, TARGET)
    return f.join(lab, KEY, "full").select(*JOINED_COLUMNS)


def lookup_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the label of each feature row's own key; other labels are ignored."""
    return features.join(labels.select(*KEY, TARGET), KEY, "left")


def missing_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows whose key has no label."""
    return features.join(labels.select(*KEY), KEY, "left_anti")


def fill_template(template: DataFrame, forecasts: DataFrame, value: str = TARGET) -> DataFrame:
    """Replace the template's target by the forecast of the same key (null if none)."""
    f = forecasts.select(*KEY, F.col(value).alias("_forecast"))
    return (
        template.select(*KEY)
        .join(f, KEY, "left")
        .select(*KEY, F.col("_forecast").cast("long").alias(TARGET))
    )
