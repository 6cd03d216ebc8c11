"""Time parsing and rendering that do not depend on the session time zone.

Audit rows carry open-ended validity ranges; a missing start means
1800-01-01 00:00:00 UTC and a missing end 2999-12-31 00:00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-ended validity bounds, as epoch seconds: 1800-01-01 and 2999-12-31 (UTC midnight).
VALID_FROM_OPEN_EPOCH_S = -5364662400
VALID_TO_OPEN_EPOCH_S = 32503593600

# ISO patterns accepted by strict parsing: with a +hh:mm zone, and plain (read as UTC).
ISO_WITH_ZONE = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
ISO_PLAIN = "yyyy-MM-dd'T'HH:mm:ss.SSS"



def valid_from_open() -> Column:
    return F.timestamp_seconds(F.lit(VALID_FROM_OPEN_EPOCH_S))


def valid_to_open() -> Column:
    return F.timestamp_seconds(F.lit(VALID_TO_OPEN_EPOCH_S))


def parse_strict(text: Column, with_zone: bool) -> Column:
    """Parse an ISO text with millisecond precision; NULL for impossible dates (no roll-over).

    Plain texts are read as UTC whatever the session zone.
    """
    if with_zone:
        return F.try_to_timestamp(text, F.lit(ISO_WITH_ZONE))
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(ISO_WITH_ZONE))


def _two_digits(value: Column) -> Column:
    return F.lpad(value.cast("string"), 2, "0")


def utc_date_text(ts: Column) -> Column:
    """The UTC calendar date of an instant as ``yyyy-MM-dd``, without any time-zone conversion."""
    seconds = F.unix_seconds(ts)
    days = ((seconds - F.pmod(seconds, F.lit(86400))) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_clock_text(ts: Column) -> Column:
    """The UTC time of day of an instant as ``HH:mm:ss``, from integer arithmetic on epoch seconds."""
    of_day = F.pmod(F.unix_seconds(ts), F.lit(86400))
    hours = (of_day / 3600).cast("int")
    minutes = (F.pmod(of_day, F.lit(3600)) / 60).cast("int")
    return F.concat_ws(":", _two_digits(hours), _two_digits(minutes), _two_digits(F.pmod(of_day, F.lit(60))))


def utc_seconds_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    return F.concat(utc_date_text(ts), F.lit(" "), utc_clock_text(ts))


def utc_iso_millis_text(ts: Column, suffix: str = "Z") -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSS`` in UTC followed by ``suffix``."""
    millis = F.lpad(F.pmod(F.unix_millis(ts), F.lit(1000)).cast("string"), 3, "0")
    return F.concat(utc_date_text(ts), F.lit("T"), utc_clock_text(ts), F.lit("."), millis, F.lit(suffix))


def utc_text_to_instant(text: Column) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss[.f]`` text read as UTC; a text that names its own zone keeps it.

    Appending ``Z`` makes the reading independent of the session time zone,
    including around daylight-saving changes.  A text that is no time raises an
    error when the query runs.
    """
    read = F.coalesce(F.concat(text, F.lit("Z")).try_cast("timestamp"), text.try_cast("timestamp"))
    return F.when(text.isNull() | read.isNotNull(), read).otherwise(
        F.raise_error(F.concat(F.lit("not a time: "), text)).cast("timestamp"))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def epoch_seconds_floor(ts: Column) -> Column:
    """Whole epoch seconds, rounded down (also before 1970)."""
    ms = F.unix_millis(ts)
    return ((ms - F.pmod(ms, F.lit(1000))) / F.lit(1000)).cast("long")
