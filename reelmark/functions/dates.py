"""UTC date arithmetic on Unix epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    concat_ws,
    date_from_unix_date,
    get,
    left,
    length,
    lit,
    lower,
    ltrim,
    split,
    trunc,
    when,
)

SECONDS_PER_DAY = 86_400
LAST_SECOND_OF_9999 = 253_402_300_799

_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_CATALOG_DATE_PATTERN = r"\A[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\z"


def period_index(seconds: Column, period_seconds: int) -> Column:
    """Return a timestamp's period index by floor division by ``period_seconds``; exact for all 64-bit values."""
    return call_function("div", seconds, lit(period_seconds)) - (
        seconds % period_seconds < 0
    ).cast("int")


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if outside the supported date range."""
    return date_from_unix_date(period_index(seconds, SECONDS_PER_DAY).try_cast("int"))


def utc_month(seconds: Column) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return trunc(utc_day(seconds), "month")


def format_month(date: Column) -> Column:
    """Format a date as year and month, e.g. ``2021-03``."""
    text = ltrim(date.cast("string"), lit("+"))
    return left(text, length(text) - len("-01"))


def parse_catalog_date(text: Column) -> Column:
    """Parse a date such as ``9-Mar-1994`` or ``09-MAR-1994``; return null if it is invalid.

    The date is built from its parts because ``to_date`` raises an error, even in its ``try``
    variant, on some strings that only Spark's legacy parser accepts.
    """
    parts = split(text, "-")
    month = array_position(lit(_MONTHS), lower(get(parts, 1)))
    iso_text = concat_ws("-", get(parts, 2), month.cast("string"), get(parts, 0))
    return when(text.rlike(_CATALOG_DATE_PATTERN), iso_text.try_cast("date"))
