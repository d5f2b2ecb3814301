"""Scalar column expressions for dates, temperatures and rule predicates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The comparison operators a wave rule may use.
RULE_OPERATORS = (">=", ">", "<", "<=")


def parse_yyyymmdd(col: Column | str) -> Column:
    """An 8-digit integer date (``20030101``) as a DATE; NULL when it is NULL or not a real
    calendar date (``20030230``, month 13, day 00, too few or too many digits).

    Year, month and day are taken apart arithmetically and checked against the calendar
    (Gregorian leap years) before ``make_date`` sees them, so nothing throws under ANSI
    mode and no string is formatted or parsed per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    year = F.floor(c / 10000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    real = c.between(10000101, 99991231) & month.between(1, 12) & (day >= 1) & (day <= month_days)
    return F.when(real, F.make_date(year, month, day))


def tenths_to_celsius(col: Column | str) -> Column:
    """Tenths of a degree to degrees Celsius as a double division (no rounding)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double") / F.lit(10.0)


def compare(col: Column | str, op: str, threshold: float) -> Column:
    """``col op threshold`` for one of the rule operators; NULL when ``col`` is NULL."""
    if op not in RULE_OPERATORS:
        raise ValueError(f"unsupported comparison {op!r}; expected one of {RULE_OPERATORS}")
    c = F.col(col) if isinstance(col, str) else col
    t = F.lit(float(threshold))
    if op == ">=":
        return c >= t
    if op == ">":
        return c > t
    if op == "<":
        return c < t
    return c <= t


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(value: _dt.datetime) -> Column:
    """A timestamp literal for an instant given in UTC, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
