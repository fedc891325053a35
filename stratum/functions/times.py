"""Time-text parsing that does not depend on the session time zone.

Feed times are ISO text without a zone and are read as UTC.  Accepted forms are
a date, a blank or ``T``, a time and an optional fraction, with surrounding
blanks ignored.  Anything else, including impossible dates such as February 30,
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted time text after trimming: date, blank or T, time, optional fraction.
ISO_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text) -> Column:
    """ISO date-time text to a UTC timestamp; NULL when the text is not valid.

    The shape is checked with a regular expression and the calendar by a
    ``try_cast`` with an explicit ``Z`` zone, so results are the same under any
    session time zone and stay inside whole-stage code generation.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(ISO_DATETIME_PATTERN), F.concat(trimmed, F.lit("Z")).try_cast("timestamp"))


def is_malformed_time(text) -> Column:
    """True for non-NULL time text that does not parse."""
    return _col(text).isNotNull() & parse_iso_timestamp(text).isNull()


def iso_date(text) -> Column:
    """UTC calendar date of an ISO date-time text; NULL when the text is not valid.

    Taken from the date part of the text itself, so it is the UTC date whatever
    the session time zone.
    """
    return F.when(parse_iso_timestamp(text).isNotNull(),
                  F.substring(F.trim(_col(text)), 1, 10).try_cast("date"))


def seconds_between(later, earlier) -> Column:
    """Exact seconds from ``earlier`` to ``later`` as a double (fractions kept)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
