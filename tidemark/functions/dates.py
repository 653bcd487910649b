"""Date and time conversions.

The warehouse stores every observation time as ``TIMESTAMP_NTZ``: a wall
clock without a zone.  None of the conversions here depends on the session
time zone, so results are the same on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year with one or two digits for day and month and four for the year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Trailing UTC offset of a primary-feed bar time, e.g. "-03:00".
OFFSET_PATTERN = r"([+-])([0-9]{2}):([0-9]{2})\z"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def day_first_date(text: Column) -> Column:
    """Strict ``d/M/yyyy`` parse to midnight of that day, zone-less.

    Padded and unpadded day and month are accepted; impossible dates such as
    ``31/02/2020`` and any other text give null.  Parsing goes through
    ``DATE`` so no session zone (and no daylight-saving gap) is involved.
    """
    parsed = F.try_to_date(text, "d/M/yyyy")
    return F.when(text.rlike(DAY_FIRST_PATTERN), parsed.cast("timestamp_ntz"))


def wall_clock_from_offset_text(text: Column) -> Column:
    """``'2020-01-02 00:00:00-03:00'`` -> ``2020-01-02 00:00:00`` (zone dropped).

    A direct cast to ``TIMESTAMP_NTZ`` ignores the offset and keeps the wall
    clock, fractions of a second included; unparsable text gives null.
    """
    return text.try_cast("timestamp_ntz")


def offset_minutes(text: Column) -> Column:
    """Signed UTC offset in minutes of a ``...+hh:mm`` / ``...-hh:mm`` text."""
    sign = F.when(F.regexp_extract(text, OFFSET_PATTERN, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.regexp_extract(text, OFFSET_PATTERN, 2).try_cast("int")
    minutes = F.regexp_extract(text, OFFSET_PATTERN, 3).try_cast("int")
    return sign * (hours * 60 + minutes)


def utc_clock_from_offset_text(text: Column) -> Column:
    """The same instant as a zone-less UTC clock: wall clock minus the offset."""
    return F.timestamp_add("MINUTE", -offset_minutes(text), wall_clock_from_offset_text(text))


def epoch_seconds_to_utc_clock(seconds: Column) -> Column:
    """Epoch seconds -> zone-less UTC clock, not truncated to the day.

    Adding seconds to a zone-less epoch avoids ``timestamp_seconds``, whose
    cast to ``TIMESTAMP_NTZ`` would depend on the session zone.
    """
    return F.timestamp_add("SECOND", seconds.try_cast("bigint"), _epoch())


def seconds_since_epoch(utc_clock: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less UTC clock."""
    return F.timestamp_diff("SECOND", _epoch(), utc_clock)


def instant_to_utc_clock(instant: Column) -> Column:
    """A ``TIMESTAMP`` instant as a zone-less UTC clock, in any session zone."""
    return F.timestamp_add("SECOND", F.unix_seconds(instant.cast("timestamp")), _epoch())


def utc_text(instant: Column) -> Column:
    """Format an instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, in any session zone."""
    return F.date_format(instant_to_utc_clock(instant), "yyyy-MM-dd'T'HH:mm:ss'Z'")
