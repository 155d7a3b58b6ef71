"""Calendar helpers on zone-less timestamps.

All of them use timestamp_ntz arithmetic only, so results never depend on the
session time zone (a zoned truncation turns 02:30 on a spring-forward day into
a different minute).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _minute_index(ts: Column) -> Column:
    """Minutes from 1970-01-01 00:00 to the start of the timestamp's minute, zone-free.

    Built from the calendar date and the hour and minute fields, which on a
    zone-less timestamp do not consult the session zone.
    """
    local = ts.cast(T.TimestampNTZType())
    days = F.datediff(local.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * F.lit(1440) + F.hour(local) * F.lit(60) + F.minute(local)


def epoch_seconds(ts: Column) -> Column:
    """Seconds (with fraction) from 1970-01-01 00:00:00 to a zone-less timestamp, zone-free."""
    local = ts.cast(T.TimestampNTZType())
    days = F.datediff(local.cast("date"), F.lit("1970-01-01").cast("date")).cast("double")
    seconds = F.extract(F.lit("SECOND"), local).cast("double")
    return days * F.lit(86400.0) + F.hour(local) * F.lit(3600.0) + F.minute(local) * F.lit(60.0) + seconds


def duration_minutes(start: Column, end: Column) -> Column:
    """Signed count of minute boundaries between two times (10:00:59 to 10:01:01 is 1)."""
    return (_minute_index(end) - _minute_index(start)).cast("bigint")


def day_of(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return ts.cast("date")


def month_of(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(ts.cast("date"), "month")
