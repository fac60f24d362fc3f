"""Date expressions over the stored date text."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketflow import rules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """Date from a leading M/D/YYYY; trailing text is ignored, bad input gives NULL.

    `try_to_date` rejects trailing text on its own and raises nothing under ANSI
    mode, so the leading date is cut out first.
    """
    head = F.regexp_extract(_col(c), rules.DATE_PREFIX, 1)
    return F.try_to_date(F.nullif(head, F.lit("")), "M/d/yyyy")


def month_start(c) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def week_start(c) -> Column:
    """Sunday on or before the date (weeks start on Sunday, not ISO Monday)."""
    d = _col(c)
    return F.date_sub(d, F.dayofweek(d) - 1)


def within(c, period: tuple[_dt.date, _dt.date | None]) -> Column:
    """Three-valued test that a date lies in [start, end]; no end means open-ended."""
    start, end = period
    d = _col(c)
    cond = d >= F.lit(start)
    if end is not None:
        cond = cond & (d <= F.lit(end))
    return cond


def flag(cond: Column) -> Column:
    """Boolean as 1/0, keeping NULL as NULL."""
    return cond.cast("int")


def flag0(cond: Column) -> Column:
    """Boolean as 1/0 with NULL read as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")
