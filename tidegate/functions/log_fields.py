"""Convert log fields: text is UTF-8 bytes, and times are *stamps* (yyyyMMddHHmmss in UTC).

Stamp components are extracted arithmetically, which is faster than parsing and does not depend on
the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400

_STAMP_FORMAT = "%Y%m%d%H%M%S"


def decode_text(raw: Column) -> Column:
    """Decode bytes as UTF-8 without altering them, returning null if they are invalid."""
    return F.try_validate_utf8(raw.cast("string"))


def decode_stamp(raw: Column) -> Column:
    """Decode 14 ASCII digits into a numeric stamp."""
    return raw.cast("string").cast("long")


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def datetime_to_stamp(dt: datetime) -> int:
    """Convert a datetime to a stamp."""
    return int(to_utc(dt).strftime(_STAMP_FORMAT))


def stamp_to_datetime(stamp: int) -> datetime:
    """Convert a stamp to a UTC datetime."""
    return to_utc(datetime.strptime(f"{stamp:014d}", _STAMP_FORMAT))


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def stamp_to_month(stamp: Column) -> Column:
    """Return a stamp's month as a yyyyMM integer."""
    return integer_divide(stamp, 10**8).cast("int")


def stamp_to_date(stamp: Column) -> Column:
    """Convert a stamp to a date."""
    year, month, day = (integer_divide(stamp, 10**digits) for digits in (10, 8, 6))
    return F.make_date(year, month % 100, day % 100)


def stamp_to_epoch_seconds(stamp: Column) -> Column:
    """Convert a stamp to Unix epoch seconds."""
    hours = integer_divide(stamp, 10**4) % 100
    minutes = integer_divide(stamp, 100) % 100
    return (
        date_to_epoch_seconds(stamp_to_date(stamp))
        + hours * 3600
        + minutes * 60
        + stamp % 100
    )


def date_to_epoch_seconds(date: Column) -> Column:
    """Return midnight UTC on ``date`` as Unix epoch seconds."""
    return F.unix_date(date).cast("long") * DAY_SECONDS


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )
