"""Row filters written so that Catalyst can push them into the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ts(value) -> F.Column:
    if isinstance(value, str):
        return F.lit(value).cast(T.TimestampNTZType())
    if isinstance(value, dt.datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())
    if isinstance(value, dt.date):
        return F.lit(value.isoformat()).cast(T.TimestampNTZType())
    return F.lit(value)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is not NULL."""
    return df.where(F.col(column).isNotNull())


def filter_time_range(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Half-open range ``[start, end)``; NULL times drop out."""
    return df.where((F.col(ts) >= _ts(start)) & (F.col(ts) < _ts(end)))


def filter_calendar(df: DataFrame, ts: str, year: int, month: int | None = None, day: int | None = None) -> DataFrame:
    """One calendar year, month or day, expressed as a half-open range so it reaches the scan."""
    if month is None:
        start, end = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    elif day is None:
        start = dt.date(year, month, 1)
        end = dt.date(year + (month == 12), month % 12 + 1, 1)
    else:
        start = dt.date(year, month, day)
        end = start + dt.timedelta(days=1)
    return filter_time_range(df, ts, start, end)


def dev_window(df: DataFrame, ts: str, window: tuple | None) -> DataFrame:
    """Keep pick-ups inside an optional development window ``(start, end)``; all rows when None."""
    if window is None:
        return df
    return filter_time_range(df, ts, window[0], window[1])
