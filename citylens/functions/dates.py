"""Date and timestamp column expressions."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# English month and weekday names.
MONTHS = "January February March April May June July August September October November December".split()
WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# Season names by calendar quarter. They apply to both hemispheres.
SEASONS = ("Hiver", "Printemps", "Été", "Automne")

# Date and timestamp formats used in responses, landing files and file names.
ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return F.date_from_unix_date(
        F.floor(epoch_seconds / SECONDS_PER_DAY).try_cast("int")
    )


def parse_date_prefix(text: Column) -> Column:
    """Parse a leading yyyy-MM-dd date, returning null if it is missing or invalid."""
    return F.when(
        text.rlike(rf"\A{ISO_DATE}"), F.substring(text, 1, 10).try_cast("date")
    )


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss string as ``timestamp_ntz``, returning null if it is invalid."""
    return F.when(
        text.rlike(rf"\A{ISO_DATE} \d\d:\d\d:\d\d\z"), text.try_cast("timestamp_ntz")
    )


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Return a wall-clock time as a ``timestamp_ntz`` literal. Plain ``lit`` would apply the host time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def ntz_to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since 1970-01-01 00:00."""
    seconds_of_day = (
        F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)
    )
    return (
        F.unix_date(timestamp.cast("date")).cast("long") * SECONDS_PER_DAY
        + seconds_of_day
    )


def date_key(date: Column | str) -> Column:
    """Return the star schema's yyyyMMdd date key. ``date_format`` would depend on the session time zone."""
    numeric_key = (
        F.year(date).cast("long") * 10_000 + F.month(date) * 100 + F.dayofmonth(date)
    )
    return F.lpad(
        numeric_key.cast("string"), F.greatest(F.length(numeric_key), F.lit(8)), "0"
    )


def month_name(date: Column | str) -> Column:
    """Return the English month name for a date."""
    return F.element_at(F.lit(MONTHS), F.month(date))


def weekday_name(date: Column | str) -> Column:
    """Return the English weekday name for a date."""
    return F.lit(WEEKDAYS)[F.weekday(date)]


def season(date: Column | str) -> Column:
    """Return the season name for a date's calendar quarter."""
    return F.element_at(F.lit(list(SEASONS)), F.quarter(date))
