"""Expressions over columns, kept inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text the source systems write for an unknown sector or industry.
MISSING_MARKER = "N/A"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def known_label(c) -> Column:
    """True when a label is present: not NULL, not empty and not exactly 'N/A'."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit(MISSING_MARKER))


def year_of(c="date") -> Column:
    return F.year(_col(c)).cast("int")


def year_range_filter(start: int, end: int, c="date") -> Column:
    """Inclusive calendar-year range written as a half-open date range.

    A range on the raw date column reaches the Parquet reader as pushed
    filters (row-group skipping); ``year(date) BETWEEN`` would not.
    """
    c = _col(c)
    return (c >= F.lit(dt.date(start, 1, 1))) & (c < F.lit(dt.date(end + 1, 1, 1)))


def change(first, last, percent: bool = True) -> Column:
    """(last - first) / first, times 100 when ``percent``; NULL when first is 0."""
    ratio = F.try_divide(_col(last) - _col(first), _col(first))
    return ratio * F.lit(100.0) if percent else ratio


def round_half_up(c, digits: int = 0) -> Column:
    """Round half away from zero (SQL ROUND)."""
    return F.round(_col(c), digits)


def round_to(c, digits: int = 0, rounding: str = "half_up") -> Column:
    """Round with ties away from zero ('half_up') or to even ('half_even')."""
    if rounding == "half_even":
        return F.bround(_col(c), digits)
    if rounding != "half_up":
        raise ValueError(f"unknown rounding {rounding!r}")
    return F.round(_col(c), digits)


def pct_label(year: int, value) -> Column:
    """'<year>: <value>%' with a plain integer value, e.g. '2018: -3%'."""
    return F.concat(F.lit(f"{year}: "), _col(value).cast("string"), F.lit("%"))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts) -> Column:
    """The UTC hour (0-23) of a timestamp, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")
