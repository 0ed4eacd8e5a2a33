"""Column builders for the warehouse's date rules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.text import col


def int_to_date(c: str | Column, strict: bool = False) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    NULL when the integer is NULL, zero or negative, not exactly eight digits, or names no calendar day
    (20230231). With ``strict`` an eight-digit impossible day raises instead of giving NULL.
    """
    c = col(c)
    eight_digits = c.between(10_000_000, 99_999_999)
    if strict:
        return F.when(eight_digits, F.to_date(c.cast("string"), "yyyyMMdd"))
    # Reckoned from the first of the month, as parsing text takes most of the time of cleaning a sales line.
    year, month = (c / 10_000).cast("int"), (c / 100).cast("int") % 100
    date = F.date_add(F.make_date(year, F.when(month.between(1, 12), month), F.lit(1)), (c % 100 - 1).cast("int"))
    return F.when(eight_digits & (F.month(date) == month), date)


def malformed_int_date(c: str | Column) -> Column:
    """A raw integer date that is <= 0 or not 8 characters long; NULL passes."""
    c = col(c)
    return c.isNotNull() & ((c <= 0) | (F.length(c.cast("string")) != 8))


def as_of_literal(as_of: _dt.datetime | _dt.date | str) -> Column:
    """The run's reference time as a ``timestamp_ntz`` literal."""
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime(as_of.year, as_of.month, as_of.day)
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_date(as_of: _dt.datetime | _dt.date | str) -> Column:
    return as_of_literal(as_of).cast("date")


def null_after(c: str | Column, as_of: _dt.datetime | _dt.date | str) -> Column:
    """NULL for dates later than the run date; other values, very old ones included, are kept."""
    c = col(c)
    return F.when(c <= as_of_date(as_of), c)


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col(c), "month")


def whole_months(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    later, earlier = col(later), col(earlier)
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def completed_months(later: str | Column, earlier: str | Column) -> Column:
    """Whole months elapsed from ``earlier`` to ``later``, rounded down."""
    return F.floor(F.months_between(col(later), col(earlier), roundOff=False)).cast("int")


def completed_years(later: str | Column, earlier: str | Column) -> Column:
    """Whole years completed from ``earlier`` (e.g. a birthdate) to ``later``."""
    later, earlier = col(later), col(earlier)
    birthday_not_reached = (F.month(later) < F.month(earlier)) | (
        (F.month(later) == F.month(earlier)) & (F.dayofmonth(later) < F.dayofmonth(earlier))
    )
    return (F.year(later) - F.year(earlier) - F.when(birthday_not_reached, 1).otherwise(0)).cast("int")
