"""Time conversions as built-in column expressions, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _days(count: Column, per_day: int) -> Column:
    """Whole days in a count of time units, rounded down, computed exactly.

    The remainder is removed in integer arithmetic first, so the division is
    of an exact multiple and cannot round across midnight.
    """
    whole = count - F.pmod(count, F.lit(per_day))
    return F.date_from_unix_date(F.round(whole / F.lit(per_day)).cast("int"))


def epoch_ms_to_day(t: Column | str) -> Column:
    """UTC calendar day of an epoch-milliseconds value."""
    return _days(_col(t), MS_PER_DAY)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp instant, whatever the session zone."""
    return _days(F.unix_micros(_col(ts)), US_PER_DAY)


def local_day(ts: Column | str, zone: str | Column) -> Column:
    """Calendar day of a timestamp instant in the given IANA zone."""
    shifted = F.from_utc_timestamp(_col(ts), zone if isinstance(zone, Column) else F.lit(zone))
    return _days(F.unix_micros(shifted), US_PER_DAY)


def date_numeric(day: Column | str) -> Column:
    """A date as the integer YYYYMMDD."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def day_from_numeric(n: Column | str) -> Column:
    """The date spelled by a YYYYMMDD integer; null when it is not a real date."""
    n = _col(n)
    text = F.when(n.between(10_101, 99_991_231), F.lpad(n.cast("string"), 8, "0"))
    return F.try_to_date(text, "yyyyMMdd")


def lookback_start(as_of: Column | str | dt.date, months: int = 24) -> Column:
    """as_of minus whole calendar months; 29 February clamps to the 28th."""
    if isinstance(as_of, (dt.date, str)) and not isinstance(as_of, Column):
        as_of = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    return F.add_months(as_of, -months)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
