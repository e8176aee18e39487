"""UTC time arithmetic and parsing that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

DAY_FIRST_PATTERN = r"\A *\d{1,2}/\d{1,2}/\d{4} +\d{1,2}:\d{1,2} *\z"
ISO_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?\z"


def periods_since_epoch(time: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``time``."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def floor_hours(time: Column | str, hours: int = 1) -> Column:
    """Floor ``time`` to a multiple of ``hours``; six-hour periods start at 00, 06, 12 and 18 UTC."""
    period_seconds = hours * HOUR_SECONDS
    return F.timestamp_seconds(
        periods_since_epoch(time, period_seconds) * period_seconds
    )


def is_on_the_hour(time: Column | str) -> Column:
    """Test whether ``time`` falls on a UTC hour boundary."""
    return F.unix_seconds(time) % HOUR_SECONDS == 0


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(periods_since_epoch(time, DAY_SECONDS).cast("int"))


def weeks_since_epoch(time: Column | str) -> Column:
    """Return the number of whole weeks between the Unix epoch and ``time``."""
    return F.floor(F.unix_seconds(time) / (7 * DAY_SECONDS))


def utc_month(time: Column | str) -> Column:
    """Return the UTC month of ``time``, e.g. ``2024-03``."""
    return F.substring_index(utc_date(time).cast("string"), "-", 2)


def utc_quarter(time: Column | str) -> Column:
    """Return the UTC quarter of ``time``, e.g. ``2024-Q1``."""
    date = utc_date(time)
    return F.concat(
        F.year(date).cast("string"), F.lit("-Q"), F.quarter(date).cast("string")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (HOUR_SECONDS * 1e6)


def rounded_hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the hours from ``start`` to ``end``, rounded half to even."""
    return F.rint(hours_between(start, end)).cast("bigint")


def parse_day_first_parts(text: Column) -> Column:
    """Parse text like ``31/1/2024 7:00`` into ``[31, 1, 2024, 7, 0]``; null for other formats."""
    parts = F.regexp_extract_all(text, F.lit(r"\d+"), 0).cast("array<int>")
    return F.when(text.rlike(DAY_FIRST_PATTERN), parts)


def timestamp_from_parts(parts: Column, zone: str = "UTC") -> Column:
    """Build a timestamp in ``zone`` from :func:`parse_day_first_parts` output; null if invalid.

    ``24:00`` means midnight at the end of the day and is passed to Spark as 23:59:60.
    """
    day, month, year, hour, minute = (F.get(parts, position) for position in range(5))
    is_end_of_day = ((hour == 24) & (minute == 0)).cast("int")
    time_parts = (hour - is_end_of_day, minute + 59 * is_end_of_day, 60 * is_end_of_day)
    return F.try_make_timestamp_ltz(year, month, day, *time_parts, F.lit(zone))


def parse_iso(text: Column) -> Column:
    """``2024-01-31 07:00:00`` with ``Z``, an offset or neither (UTC); null unless a real time."""
    zoned = F.rpad(
        text, F.greatest(F.length(text), F.lit(len("yyyy-mm-dd hh:mm:ssZ"))), "Z"
    )
    return F.when(text.rlike(ISO_PATTERN), zoned.try_cast("timestamp"))
