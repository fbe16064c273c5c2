"""The weekly calendar of the panel, as Spark column expressions.

Week k (k = 0..51) of year Y starts on 1 January Y plus 7k days.  A week is
keyed by the calendar year Y and the ISO week number of its start date, so a
year can begin with week 52 or 53 and sorting by (year, weekofyear) is not
chronological.  All helpers here are pure expressions: no calendar table is
joined, so nothing is broadcast and nothing grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKS_PER_YEAR = 52


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(year, weekofyear) -> Column:
    """Start date of the calendar week keyed (year, weekofyear); null if none exists."""
    y, w = _col(year), _col(weekofyear)
    safe_y = F.when(y.between(1, 9998), y)
    jan1 = F.make_date(safe_y, F.lit(1), F.lit(1))
    first_week = F.weekofyear(jan1)
    # 1 January is in ISO week 1 -> slot k holds week k+1; otherwise slot 0 holds
    # week 52/53 of the previous ISO year and slot k (k >= 1) holds week k.
    slot = (
        F.when(first_week == 1, w - 1)
        .when(w == first_week, F.lit(0))
        .otherwise(w)
    )
    start = F.date_add(jan1, (F.when(slot.between(0, WEEKS_PER_YEAR - 1), slot) * 7).cast("int"))
    return F.when(F.weekofyear(start) == w, start)


def parse_date(text) -> Column:
    """Strict YYYY-MM-DD parse; null for anything else, never an error."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def week_slot(date) -> Column:
    """Slot k of a calendar week start date within its year (0..51)."""
    return F.floor((F.dayofyear(_col(date)) - 1) / 7).cast("int")


def week_ordinal(date) -> Column:
    """Position of a calendar week start date on one global week axis (52 per year)."""
    d = _col(date)
    return (F.year(d) * WEEKS_PER_YEAR + week_slot(d)).cast("long")


def is_week_start(date) -> Column:
    """True when the date starts a calendar week (1 January plus 7k days, k < 52)."""
    d = _col(date)
    return ((F.dayofyear(d) - 1) % 7 == 0) & (week_slot(d) < WEEKS_PER_YEAR)
