"""Date keys (``yyyyMMdd`` integers) and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a validity range in versioned dimensions.
OPEN_END = dt.date(9999, 12, 31)


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def aware(ts: dt.datetime) -> dt.datetime:
    """``ts`` with its zone; without one it is taken as UTC, wherever the program runs."""
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def timestamp_literal(ts: dt.datetime) -> Column:
    return F.lit(aware(ts)).cast("timestamp")


def date_from_key(key) -> Column:
    """The calendar date of a ``yyyyMMdd`` key; NULL for NULL or impossible keys."""
    k = as_column(key)
    return F.when(
        k.between(10000101, 99991231), F.try_to_date(k.cast("string"), "yyyyMMdd")
    )


def key_from_date(d) -> Column:
    """``yyyyMMdd`` integer key of a date."""
    d = as_column(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def valid_sale_day(key, first_year: int = 2023, last_year: int = 2025) -> Column:
    """True when the key is a real date within the given years (NULL counts as false)."""
    d = date_from_key(key)
    return F.coalesce(F.year(d).between(first_year, last_year), F.lit(False))


def day_of_week(d) -> Column:
    """Sunday = 1 through Saturday = 7."""
    return F.dayofweek(as_column(d))


def is_weekend(d) -> Column:
    """'Y' on Saturday and Sunday, 'N' otherwise (also for NULL)."""
    return F.when(F.dayofweek(as_column(d)).isin(1, 7), F.lit("Y")).otherwise(F.lit("N"))


def week_of_year(d) -> Column:
    """Week number counted from 1 January in blocks of seven days (not ISO)."""
    return (F.floor((F.dayofyear(as_column(d)) - 1) / 7) + 1).cast("int")


def fiscal_year(d) -> Column:
    """Fiscal year starting 1 October, named for the calendar year it ends in."""
    return F.year(F.add_months(as_column(d), 3))


def fiscal_quarter(d) -> Column:
    return F.quarter(F.add_months(as_column(d), 3))


def month_name(d) -> Column:
    """English month name, unpadded ('January')."""
    return F.date_format(as_column(d), "MMMM")


def day_name(d) -> Column:
    """English day name, unpadded ('Monday')."""
    return F.date_format(as_column(d), "EEEE")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(as_column(ts), F.current_timezone()))
