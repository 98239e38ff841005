"""Date and time expressions.

All day and hour boundaries are UTC and computed from epoch microseconds, so the
results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_DATE_OPTIONAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """'YYYY-MM-DD' text as a date; any other text (including 'NA') gives null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def visit_date(c: Column | str) -> Column:
    """A typed visit date: 'YYYY-MM-DD', optionally followed by ' HH:MM:SS' (dropped)."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_OPTIONAL_TIME), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def day_start_micros(d: Column | str) -> Column:
    """Epoch microseconds of 00:00 UTC on a date."""
    return F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_text(ts: Column | str) -> Column:
    """A timestamp as UTC text 'dd-MM-yyyy HH:mm:ss'."""
    micros = F.unix_micros(_col(ts))
    seconds_of_day = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_SECOND)).cast("int")
    text = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(utc_date(_col(ts)), "dd-MM-yyyy"),
        F.floor(seconds_of_day / 3600).cast("int"),
        F.floor(F.pmod(seconds_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(seconds_of_day, F.lit(60)),
    )
    return F.when(_col(ts).isNotNull(), text)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def to_utc_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A parameter given as text, date or datetime, as an aware UTC datetime.

    Naive values are taken to be UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_micros(value: dt.datetime) -> int:
    """Epoch microseconds of an aware datetime."""
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds
