"""Scalar conversions of forecasts and calendar flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.columns import QUARTERS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c) -> Column:
    """Round to the nearest integer, ties to even (2.5 -> 2, -2.7 -> -3), as BIGINT."""
    return F.bround(_col(c).cast("double"), 0).cast("long")


def truncate(c) -> Column:
    """Truncate toward zero (2.7 -> 2, -2.7 -> -2), as BIGINT."""
    return _col(c).cast("double").cast("long")


def quarter_flags(date) -> list[Column]:
    """Four 0/1 columns; quarter_i is 1 when 3(i-1) < month <= 3i."""
    month = F.month(_col(date))
    return [
        ((month > 3 * (i - 1)) & (month <= 3 * i)).cast("int").alias(name)
        for i, name in enumerate(QUARTERS, start=1)
    ]


def nan_to_null(c) -> Column:
    x = _col(c)
    return F.when(~F.isnan(x), x)
