"""Time parsing and conversion as native expressions.

All helpers give the same answer whatever the session time zone is: instants
are read from text that carries its own offset, and UTC dates are derived from
epoch microseconds rather than from the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# Seconds between 1970-01-01 and 2001-01-01, the epoch of device activity stores.
APPLE_EPOCH_OFFSET_SECONDS = 978_307_200

_ISO_WALL = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(Z|z|[+-]\d{2}(?::?\d{2})?)?$"
_LOCAL_WALL = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / MICROS_PER_DAY).cast("int"))


def utc_day_start(day: str) -> Column:
    """Instant at 00:00 UTC of a ``yyyy-MM-dd`` day, as a literal."""
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")


def iso_instant(text: str | Column, strict: bool = False) -> Column:
    """ISO-8601 text with ``Z`` or an offset as an instant (offset honoured).

    ``strict`` raises on malformed text (ANSI cast); otherwise it gives null.
    """
    c = col_(text)
    return c.cast("timestamp") if strict else c.try_cast("timestamp")


def iso_wall_time_as_utc(text: str | Column) -> Column:
    """ISO text whose offset is discarded: the wall time is read as UTC."""
    c = F.trim(col_(text))
    day = F.regexp_extract(c, _ISO_WALL, 1)
    clock = F.regexp_extract(c, _ISO_WALL, 2)
    wall = F.concat(day, F.lit("T"), F.when(clock == "", F.lit("00:00:00")).otherwise(clock), F.lit("Z"))
    return F.when(c.rlike(_ISO_WALL), wall.try_cast("timestamp"))


def report_time(text: str | Column) -> Column:
    """Report time: ISO first (offset discarded), else ``MMM d, yyyy at h:mm a``.

    Any run of white space, narrow no-break spaces included, counts as one space.
    """
    c = col_(text)
    spaced = F.trim(F.regexp_replace(c, r"[\s\p{Z}]+", " "))
    without_at = F.regexp_replace(spaced, r" at ", " ")
    spoken = F.try_to_timestamp(F.concat(without_at, F.lit(" +00:00")), F.lit("MMM d, yyyy h:mm a XXX"))
    return F.coalesce(iso_wall_time_as_utc(c), spoken)


def local_wall_time(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd HH:mm`` as a zone-less timestamp; else null."""
    c = F.trim(col_(text))
    return F.when(c.rlike(_LOCAL_WALL), c.try_cast("timestamp_ntz"))


def local_day(ts: str | Column, zone: str) -> Column:
    """Calendar date of an instant in the given zone."""
    shifted = F.from_utc_timestamp(col_(ts), zone)
    return utc_date(shifted)


def apple_seconds_to_instant(seconds: str | Column) -> Column:
    """Seconds since 2001-01-01 UTC as an instant (microsecond precision)."""
    return F.timestamp_micros((( col_(seconds) + APPLE_EPOCH_OFFSET_SECONDS) * 1_000_000).cast("long"))


def epoch_millis(ts: str | Column) -> Column:
    return F.unix_millis(col_(ts))
