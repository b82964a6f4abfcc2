"""Date parsing and calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from frostwell.functions.text import col_of

# Month/day/year with one- or two-digit month and day and a four-digit year.
MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_month_day_year(c: str | Column) -> Column:
    """``1/5/2018`` or ``01/05/2018`` -> date; anything else (``TBD``, ``2/30/2018``) -> null."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(MONTH_DAY_YEAR), F.try_to_date(t, "M/d/yyyy"))


def parse_month_day_year_strict(c: str | Column) -> Column:
    """Like :func:`parse_month_day_year` but unreadable text fails the job."""
    return F.to_date(F.trim(col_of(c)), "M/d/yyyy")


def as_date(value: str | dt.date | None) -> Column | None:
    if value is None:
        return None
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.lit(dt.date.fromisoformat(value))


def month_index(c: str | Column, origin: str = "2015-01") -> Column:
    """Whole months since the origin month: ``12*(year - y0) + month - m0``."""
    y0, m0 = (int(p) for p in origin.split("-"))
    d = col_of(c)
    return (F.lit(12) * (F.year(d) - F.lit(y0)) + F.month(d) - F.lit(m0)).cast("int")


def in_period(c: str | Column, start, end) -> Column:
    """``start <= c <= end``; a missing end is open."""
    d = col_of(c)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= as_date(start))
    if end is not None:
        cond = cond & (d <= as_date(end))
    return cond


def in_months(c: str | Column, months=(12, 1, 2, 3)) -> Column:
    return F.month(col_of(c)).isin(list(months))
