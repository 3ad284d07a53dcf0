"""Sale day parsing and calendar-month arithmetic.

Days are wall-clock times. An ISO date, optionally with a time and an optional zone suffix,
parses; the zone suffix is dropped without shifting the clock, because a report month is the
month the shop wrote down. Any other layout, an impossible date or junk does not parse, and the
line is dropped from every report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions.text import is_missing

# yyyy-MM-dd, then optionally a space or T and HH:mm or HH:mm:ss with an optional fraction,
# then optionally Z or a +HH:mm / -HH:mm offset. Group 1 is the date, group 2 the time.
DAY_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?))?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

# A date alone, which most exports write: it is read without being taken apart.
PLAIN_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_day(c: Column | str) -> Column:
    """``timestamp_ntz`` of a raw ``day`` field, or null when it does not parse.

    The layout is checked by :data:`DAY_PATTERN`; the calendar check (no 2023-02-29, no hour
    24) is done by a ``try_cast``, which returns null instead of failing.
    """
    c = _col(c)
    trimmed = F.trim(c)
    date_part = F.regexp_extract(trimmed, DAY_PATTERN, 1)
    time_part = F.regexp_extract(trimmed, DAY_PATTERN, 2)
    wall = F.concat_ws(" ", date_part, F.when(time_part != "", time_part))
    rest = F.when(~is_missing(c) & trimmed.rlike(DAY_PATTERN), wall.try_cast("timestamp_ntz"))
    return F.when(c.rlike(PLAIN_DATE), c.try_cast("timestamp_ntz")).otherwise(rest)


MONTH_FIRST_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def parse_month_first_day(c: Column | str) -> Column:
    """Midnight of a raw ``day`` field written ``MM/dd/yyyy``, or null when it is no such real date."""
    iso = F.regexp_replace(F.trim(_col(c)), MONTH_FIRST_PATTERN, "$3-$1-$2")
    return F.when(F.trim(_col(c)).rlike(MONTH_FIRST_PATTERN), iso.try_cast("timestamp_ntz"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of time zone."""
    ts = _col(ts)
    seconds = (F.unix_date(ts.cast("date")).cast("long") * 24 + F.hour(ts)) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def wall_clock(moment: dt.datetime) -> Column:
    """A literal ``timestamp_ntz``; a plain datetime literal would pass through the session's zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def purchase_month(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` label of the timestamp's month, the name of a monthly cohort."""
    return F.date_format(_col(ts), "yyyy-MM")


def months_since(day: Column | str, first_day: Column | str) -> Column:
    """Calendar-month boundaries crossed from ``first_day`` to ``day``.

    Days within the month do not matter: 31 January to 1 February is 1, and 30 December to
    2 January is 1. This is not ``months_between``, which counts fractional months.
    """
    day, first_day = _col(day), _col(first_day)
    return (
        (F.year(day) - F.year(first_day)) * 12 + (F.month(day) - F.month(first_day))
    ).cast("int")
