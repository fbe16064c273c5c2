"""Export jobs: write forecast tables as submission CSV files and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.inputs import template
from panelcast.session import run_dir
from panelcast.sources import sinks


def export_forecast_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the forecast template as one header CSV in template order; return it read back."""
    out_dir = out_dir or run_dir(spark, "export_forecast_csv")
    path = sinks.write_forecast_csv(template(spark, data_dir), out_dir)
    return sinks.read_forecast_csv(spark, path)


def export_indexed_forecast_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the template with a leading 0-based row number; return it read back."""
    out_dir = out_dir or run_dir(spark, "export_indexed_forecast_csv")
    path = sinks.write_indexed_csv(template(spark, data_dir), out_dir)
    return sinks.read_indexed_csv(spark, path)
