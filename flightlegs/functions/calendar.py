"""Calendar expressions: UTC day bounds, local dates, seasons and weekdays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(value: str) -> dt.date:
    """A ``yyyyMMdd`` or ``yyyy-MM-dd`` parameter as a date."""
    text = value.replace("-", "")
    return dt.date(int(text[:4]), int(text[4:6]), int(text[6:8]))


def utc_day_bounds(start: str, end: str) -> tuple[dt.datetime, dt.datetime | None]:
    """Half-open instant range ``[start 00:00 UTC, end + 1 day 00:00 UTC)``.

    The upper bound is ``None`` when ``end`` is the last representable day.

    Comparing the timestamp column itself with two literal instants (instead
    of ``to_date(ts)`` with two dates) lets Parquet row-group statistics skip
    data and keeps the predicate in ``PushedFilters``.
    """
    lo = parse_day(start)
    last = parse_day(end)
    utc = dt.timezone.utc
    low = dt.datetime(lo.year, lo.month, lo.day, tzinfo=utc)
    if last >= dt.date.max:
        return low, None
    hi = last + dt.timedelta(days=1)
    return low, dt.datetime(hi.year, hi.month, hi.day, tzinfo=utc)


def in_utc_days(ts: Column, start: str, end: str) -> Column:
    """``ts`` falls on a UTC date within ``[start, end]`` (inclusive)."""
    lo, hi = utc_day_bounds(start, end)
    if hi is None:
        return ts >= F.lit(lo)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def local_date(ts: Column, zone: Column) -> Column:
    """Calendar date of instant ``ts`` in the IANA zone ``zone`` (per row).

    Requires the session time zone to be UTC (see ``flightlegs.session``).
    """
    return F.to_date(F.from_utc_timestamp(ts, zone))


def season_of(day: Column) -> Column:
    """Meteorological season of a date, the same in both hemispheres."""
    month = F.month(day)
    return (F.when(month.isin(12, 1, 2), F.lit("Winter"))
            .when(month.isin(3, 4, 5), F.lit("Spring"))
            .when(month.isin(6, 7, 8), F.lit("Summer"))
            .when(month.isin(9, 10, 11), F.lit("Autumn")))


def weekday_of(day: Column) -> Column:
    """Full English day name (``Monday`` ... ``Sunday``)."""
    return F.date_format(day, "EEEE")
