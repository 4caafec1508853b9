"""Date expressions: integer day keys, year filters that reach the Parquet scan, UTC dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date, the time dimension's key."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def in_year(date: Column | str, year: int) -> Column:
    """True for dates in one calendar year.

    Written as a range rather than ``year(d) = y`` so that Parquet min/max statistics and
    partition pruning can use it.
    """
    d = F.col(date) if isinstance(date, str) else date
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def time_id_in_year(time_id: Column | str, year: int) -> Column:
    """True for ``yyyymmdd`` keys in one calendar year."""
    t = F.col(time_id) if isinstance(time_id, str) else time_id
    return (t >= F.lit(year * 10000)) & (t < F.lit((year + 1) * 10000))


def year_of_key(time_id: Column | str) -> Column:
    t = F.col(time_id) if isinstance(time_id, str) else time_id
    return F.floor(t / 10000).cast("int")


def month_of_key(time_id: Column | str) -> Column:
    t = F.col(time_id) if isinstance(time_id, str) else time_id
    return (F.floor(t / 100) % 100).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))
