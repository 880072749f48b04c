"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended ISO 8601 date-time: date, T, time, optional 1-9 fraction digits, optional Z or offset.
ISO_INSTANT = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(?:\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def parse_iso_instant(text: Column) -> Column:
    """ISO 8601 text to a UTC timestamp, or NULL when it is not a full, real date and time.

    No zone means UTC; an offset is subtracted; fraction digits past the sixth are
    dropped.  The shape is checked first because Spark's own parsers accept bare
    dates and times.
    """
    ok = text.rlike(ISO_INSTANT)

    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_INSTANT, i)

    frac = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = F.concat(part(6), F.lit("."), frac).cast("decimal(16,6)")
    zone = part(8)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(zone, 2, 2).cast("int")
    off_m = F.substring(zone, 5, 2).cast("int")
    has_offset = (zone != "") & (zone != "Z")
    offset_ok = ~has_offset | ((off_h <= 23) & (off_m <= 59))
    local = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds,
        F.lit("UTC"),
    )
    offset_seconds = (sign * (off_h * 3600 + off_m * 60)).cast("long")
    offset_us = F.when(has_offset, offset_seconds * F.lit(MICROS_PER_SECOND)).otherwise(F.lit(0).cast("long"))
    valid = ok & (part(6).cast("int") < 60) & offset_ok & local.isNotNull()
    return F.when(valid, F.timestamp_micros(F.unix_micros(local) - offset_us.cast("long")))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds with microsecond precision, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
