"""Period keys of the sales report, as native Column expressions.

The keys are integers built from the order timestamp:

* day:   year, then the month *unpadded*, then the day padded to two digits
         (2017-01-01 -> 2017101, 2016-12-31 -> 20161231). Keys are unique per
         day but do not sort by date.
* week:  year * 100 + week, where weeks start on Sunday and the days before the
         year's first Sunday form week 0 (2017-12-31 -> 201753,
         2018-01-01 -> 201800). This is the C ``%U`` week, not the ISO week.
* month: year * 100 + month.

All three are plain arithmetic on ``year``/``month``/``dayofmonth``/
``dayofyear``/``dayofweek``, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERVALS = ("day", "week", "month")


def _col(t) -> Column:
    return F.col(t) if isinstance(t, str) else t


def day_number(t) -> Column:
    """Year, unpadded month, two-digit day as one integer (2017-01-01 -> 2017101)."""
    t = _col(t)
    year = F.year(t).cast("bigint")
    month = F.month(t).cast("bigint")
    scale = F.when(month < 10, F.lit(1000)).otherwise(F.lit(10000))
    return year * scale + month * 100 + F.dayofmonth(t).cast("bigint")


def week_number(t) -> Column:
    """Year * 100 + Sunday-based week; days before the first Sunday are week 0."""
    t = _col(t)
    # dayofweek: Sunday = 1 .. Saturday = 7; dayofyear is 1-based.
    week = F.floor((F.dayofyear(t) + 7 - F.dayofweek(t)) / 7).cast("bigint")
    return F.year(t).cast("bigint") * 100 + week


def month_number(t) -> Column:
    """Year * 100 + month."""
    t = _col(t)
    return F.year(t).cast("bigint") * 100 + F.month(t).cast("bigint")


def period_number(t, interval: str) -> Column:
    """The key for ``interval`` ('day', 'week' or 'month')."""
    if interval == "day":
        return day_number(t)
    if interval == "week":
        return week_number(t)
    if interval == "month":
        return month_number(t)
    raise ValueError("interval not found")
