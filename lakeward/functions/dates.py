"""Date arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

These functions don't depend on the session time zone, so results are consistent across clusters
and daylight saving transitions.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    dayofmonth,
    floor,
    lit,
    make_dt_interval,
    month,
    raise_error,
    substring_index,
    trunc,
    unix_micros,
    weekday,
    when,
    year,
)
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType


def timestamp_literal(moment: datetime) -> Column:
    """Return ``moment`` as an NTZ literal. ``F.lit`` would apply the local time zone offset."""
    return lit(moment.isoformat()).cast(TimestampNTZType())


def parse_timestamp(text: Column, strict: bool = True) -> Column:
    """Parse an ISO timestamp. Invalid input fails the job if ``strict``, otherwise returns null."""
    parsed = text.try_cast(TimestampNTZType())
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("Unreadable timestamp: "), text))
    return when(text.isNotNull(), coalesce(parsed, parse_error))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware ``timestamp``, such as a file modification time, to NTZ in UTC."""
    since_epoch = lit(timedelta(microseconds=1)) * unix_micros(timestamp)
    return timestamp_literal(datetime(1970, 1, 1)) + since_epoch


def date_parts(moment: Column) -> dict[str, Column]:
    """Extract ``year``, ``month``, ``day`` and ``day_of_week`` (Monday = 0, Sunday = 6)."""
    return {
        "year": year(moment),
        "month": month(moment),
        "day": dayofmonth(moment),
        "day_of_week": weekday(moment),
    }


def month_key(moment: Column) -> Column:
    """Format the calendar month as ``yyyy-MM``."""
    return substring_index(moment.cast(DateType()).cast(StringType()), "-", 2)


def month_start(moment: Column) -> Column:
    """Truncate a timestamp, date or month key to the first day of the month."""
    return trunc(moment.cast(DateType()), "month")


def month_index(moment: Column) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(moment) * 12 + month(moment)


def days_since(moment: Column, as_of: datetime) -> Column:
    """Return the days from ``moment`` to ``as_of``, floored: 10.5 becomes 10, -0.5 becomes -1."""
    end = timestamp_literal(as_of)
    calendar_days = datediff(end, moment)
    last_day_incomplete = moment + make_dt_interval(calendar_days) > end
    return calendar_days - last_day_incomplete.cast(LongType())


def time_bucket(moment: Column, width: timedelta) -> Column:
    """Return the time bucket index for ``moment``, with ``width`` truncated to whole seconds."""
    seconds = (moment - timestamp_literal(datetime.min)).cast(LongType())
    return floor(seconds / int(width.total_seconds()))
