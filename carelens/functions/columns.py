"""Row-level definitions used across the hospital reports.

Each function returns a Spark ``Column`` built from built-in expressions, so
it runs inside whole-stage code generation and can be pushed or pruned by
Catalyst like any other expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date ages are measured against unless a report is given another one.
DEFAULT_AS_OF = dt.date(2024, 6, 30)

# Keyword that marks an admission when found, case-insensitively, in a
# visit description ("Hospital admission", "Pre-admission screening").
ADMISSION_KEYWORD = "admission"

# Age bands as (label, lowest age, highest age), bounds inclusive.  Ages under
# 21 are 'BELOW 21'; everything else, NULL age included, is 'ABOVE 90'.
AGE_BANDS = [
    ("21-30", 21, 30),
    ("31-40", 31, 40),
    ("41-50", 41, 50),
    ("51-60", 51, 60),
    ("61-70", 61, 70),
    ("71-80", 71, 80),
    ("81-90", 81, 90),
]
BELOW_BAND = "BELOW 21"
ABOVE_BAND = "ABOVE 90"

# Characters kept in cleaned names: ASCII letters plus space, tab, newline,
# carriage return and form feed.
NAME_DROP_PATTERN = "[^a-zA-Z \t\n\r\f]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def is_admission(description="description", keyword: str = ADMISSION_KEYWORD) -> Column:
    """True when the lower-cased description contains the keyword; NULL stays NULL."""
    return F.lower(_col(description)).contains(keyword.lower())


def start_year(ts="start") -> Column:
    """Calendar year of a timestamp as a bigint."""
    return F.year(_col(ts)).cast("bigint")


MICROS_PER_HOUR = 3_600_000_000


def micros_between(start, stop) -> Column:
    """Microseconds from start to stop, read as wall-clock times.

    Subtracting zone-less timestamps gives a day-time interval that does not
    depend on the session zone (``timestamp_diff`` on zone-less values does:
    a wall-clock time inside a daylight-saving gap would shift by an hour),
    so the interval's fields are added up instead.
    """
    iv = _col(stop) - _col(start)
    days = F.extract(F.lit("DAY"), iv).cast("bigint")
    hours = F.extract(F.lit("HOUR"), iv).cast("bigint")
    minutes = F.extract(F.lit("MINUTE"), iv).cast("bigint")
    seconds = F.extract(F.lit("SECOND"), iv)
    return ((days * 24 + hours) * 60 + minutes) * 60_000_000 + (seconds * 1_000_000).cast("bigint")


def stay_hours(start="start", stop="stop") -> Column:
    """Whole hours elapsed from start to stop, truncated toward zero."""
    us = micros_between(start, stop)
    return ((us - us % MICROS_PER_HOUR) / MICROS_PER_HOUR).cast("bigint")


def patient_age(birthdate="birthdate", deathdate="deathdate", as_of=None) -> Column:
    """Calendar-year age: year of death (or of ``as_of``) minus year of birth.

    Birthdays are ignored, so 1993-12-31 to 2024-06-30 is 31.  NULL without a
    birthdate; negative when the death year precedes the birth year.
    """
    end = F.coalesce(_col(deathdate), _as_date(as_of))
    return (F.year(end) - F.year(_col(birthdate))).cast("bigint")


def age_group(age="age") -> Column:
    """Age band label; NULL age falls into 'ABOVE 90', negative into 'BELOW 21'."""
    a = _col(age)
    expr = F.when(a < 21, F.lit(BELOW_BAND))
    for label, low, high in AGE_BANDS:
        expr = expr.when(a.between(low, high), F.lit(label))
    return expr.otherwise(F.lit(ABOVE_BAND))


def _clean(c, replacement: str) -> Column:
    return F.regexp_replace(_col(c), NAME_DROP_PATTERN, replacement)


def patient_name(first="first", last="last") -> Column:
    """First and last name with every other character replaced by a space.

    'Ann12' and "O'Neil3" give 'Ann   O Neil '.  No trimming; NULL when
    either part is NULL.
    """
    return F.concat(_clean(first, " "), F.lit(" "), _clean(last, " "))


def compact_name(first="first", last="last") -> Column:
    """First and last name with the other characters deleted: 'Ann ONeil'."""
    return F.concat(_clean(first, ""), F.lit(" "), _clean(last, ""))


_EPOCH = "1970-01-01 00:00:00"


def as_instant(wall_clock="start") -> Column:
    """Zone-less wall-clock time as the instant with the same reading in UTC.

    Event-time features of Structured Streaming (watermarks, windows) need
    zoned timestamps; this conversion does not depend on the session zone,
    so hourly windows fall on wall-clock hours.
    """
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return F.timestamp_micros(micros_between(epoch, _col(wall_clock)))


def as_wall_clock(instant) -> Column:
    """Inverse of :func:`as_instant`: a zoned instant back to zone-less time."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    seconds = (F.unix_micros(_col(instant)) / F.lit(1_000_000)).cast("decimal(38,6)")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
