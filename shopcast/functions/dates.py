"""Sale-day parsing and calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text form of a sale day in the feed.
DAY_FORMAT = "yyyy-MM-dd"
# Year whose January is month 1 of the one-based month index.
BASE_YEAR = 2013


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_day(text: str | Column = "date", fmt: str | tuple[str, ...] = DAY_FORMAT) -> Column:
    """Calendar day of a date text, or null.

    The text is trimmed of spaces and must match ``fmt`` exactly and name a
    real day: ``2015-02-30``, ``31.10.2015``, ``2015/10/31`` and junk give null
    instead of failing the job. A tuple of formats is tried in order and the
    first that parses wins, for feeds that mix layouts.
    """
    t = F.trim(_col(text))
    if isinstance(fmt, str):
        return F.try_to_date(t, fmt)
    return F.coalesce(*[F.try_to_date(t, f) for f in fmt])


def date_parts(day: str | Column) -> tuple[Column, Column]:
    """Year and month (1 to 12) of a day, as integers."""
    d = _col(day)
    return F.year(d).cast("int"), F.month(d).cast("int")


def month_index(year: str | Column, month: str | Column, base_year: int = BASE_YEAR) -> Column:
    """One-based month number: January of ``base_year`` is 1, earlier months are 0 or less."""
    return ((_col(year) - F.lit(base_year)) * 12 + _col(month)).cast("int")


def utc_day(moment: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(moment)) / 86400).cast("int"))


def _as_date(value: str | dt.date) -> Column:
    if isinstance(value, dt.date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def in_period(day: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """True when ``start <= day < end``; null days are never in a period."""
    d = _col(day)
    return d.isNotNull() & (d >= _as_date(start)) & (d < _as_date(end))


def _iso(value: str | dt.date) -> str:
    return value.isoformat() if isinstance(value, dt.date) else dt.date.fromisoformat(value).isoformat()


def text_in_period(text: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """``start <= day < end`` decided on the trimmed date text, without parsing it.

    A text that is a valid day reads ``YYYY-MM-DD``, and such texts sort as
    their days do, so for valid days this equals ``in_period`` on the parsed
    day. Invalid texts may pass; callers keep only rows whose day parses.
    Filters written this way stay cheap when Spark pushes them below the
    projection that parses the day.
    """
    t = F.trim(_col(text))
    return (t >= F.lit(_iso(start))) & (t < F.lit(_iso(end)))


def daily_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "day") -> DataFrame:
    """One row per day of ``[start, end)``; no rows when the range is empty."""
    s, e = _as_date(start), _as_date(end)
    one_day = F.expr("INTERVAL 1 DAY")
    days = F.when(s < e, F.sequence(s, F.date_sub(e, 1), one_day)).otherwise(F.array().cast("array<date>"))
    return spark.range(1).select(F.explode(days).alias(name))
