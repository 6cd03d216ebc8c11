"""Column expressions for Apache access-log lines.

A line starts ``<client> <ident> <user> [dd/MMM/yyyy:HH:mm:ss +hhmm]`` and
anything may follow.  All expressions here are built-in Spark functions, so
they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations as written in access logs, case-sensitive.
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# The same prefix captured whole, from the client to the closing bracket, so
# one regex evaluation per line suffices.  Leading white space is never given
# back, so it cannot become the client: the fields sit at fixed places in
# the short capture (time text ends 8 characters, zone 1 character before its end).
REQUEST_HEAD = (
    r"^[ \t\r\n]*+([^ ]+ [^ ]+ [^ ]+ \[\d{2}/(?:" + MONTHS + r")/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\])"
)

# The same shape with any 20 characters as the time, for cutting the time text
# out before validating it.  Groups: 4 time text, 5 zone text.
BRACKETED_TIME = r"^[ \t\r\n]*+([^ ]+) ([^ ]+) ([^ ]+) \[(.{20}) ([+-]\d{4})\]"

# A line that is empty after trimming white space.
BLANK_LINE = r"^[ \t\r\n]*$"

# Local time pattern of the log and of wire messages.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

# White space removed around log lines: space, tab, CR and LF.
LINE_WHITESPACE = " \t\r\n"


def request_head(value: Column) -> Column:
    """The request head of a line (client to closing bracket), or '' when the line has none."""
    return F.regexp_extract(value, REQUEST_HEAD, 1)


def head_client(head: Column) -> Column:
    """The client field of a captured request head."""
    return F.substring_index(head, " ", 1)


def head_time_text(head: Column) -> Column:
    """The ``dd/MMM/yyyy:HH:mm:ss`` text of a captured request head."""
    return F.substring(head, -27, 20)


def head_zone_text(head: Column) -> Column:
    """The ``+hhmm`` zone text of a captured request head."""
    return F.substring(head, -6, 5)


def wall_clock_as_utc(time_text: Column) -> Column:
    """A shape-checked ``dd/MMM/yyyy:HH:mm:ss`` text as a UTC instant; NULL for impossible times.

    Built from integer fields instead of a pattern parser, which is several
    times faster per row.  Day 30 of February, hour 24 or second 60 give NULL.
    """
    def field(start: int, length: int) -> Column:
        return F.substring(time_text, start, length).try_cast("int")

    month = ((F.instr(F.lit(MONTHS.replace("|", "")), F.substring(time_text, 4, 3)) + 2) / 3).cast("int")
    second = field(19, 2)
    made = F.try_make_timestamp(field(8, 4), month, field(1, 2), field(13, 2), field(16, 2), second, F.lit("UTC"))
    return F.when(second < 60, made)


def head_time_to_utc(head: Column) -> Column:
    """The request time of a captured head as a whole-second UTC instant (local minus offset)."""
    return log_time_to_utc(head_time_text(head), head_zone_text(head))


def zone_offset_seconds(zone_text: Column) -> Column:
    """Seconds east of UTC for a ``+hhmm`` / ``-hhmm`` zone text."""
    sign = F.when(F.substring(zone_text, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(zone_text, 2, 2).cast("int")
    minutes = F.substring(zone_text, 4, 2).cast("int")
    return sign * (hours * 3600 + minutes * 60)


def log_time_to_utc(time_text: Column, zone_text: Column) -> Column:
    """A shape-checked local log time and its zone as a whole-second UTC instant (local minus offset)."""
    local = wall_clock_as_utc(time_text)
    return F.timestamp_seconds(F.unix_seconds(local) - zone_offset_seconds(zone_text).cast("long"))


def render_log_time(ts: Column) -> Column:
    """A UTC instant as ``dd/MMM/yyyy:HH:mm:ss`` text in UTC, whatever the session zone."""
    from gapwatch.functions.timestamps import utc_clock_text, utc_date_text

    date = utc_date_text(ts)
    month = F.element_at(F.split(F.lit(MONTHS), r"\|"), F.substring(date, 6, 2).cast("int"))
    return F.concat(F.substring(date, 9, 2), F.lit("/"), month, F.lit("/"), F.substring(date, 1, 4), F.lit(":"),
                    utc_clock_text(ts))
