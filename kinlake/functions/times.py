"""Timestamp, UTC date and duration helpers, independent of the session time zone and the system clock."""

from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    instr,
    lit,
    octet_length,
    raise_error,
    substring,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from kinlake.functions.numbers import floor_div
from kinlake.functions.text import is_full_match

# Durations are represented as integer microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
TIMESTAMP_PATTERN = (
    DATE_PATTERN + r"(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?"
)
DATE_LENGTH = len("YYYY-MM-DD")
FULL_TIMESTAMP_LENGTH = len("YYYY-MM-DDThh:mm:ss.ffffffZ")
MAX_DAY_PREFIXES = 7


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time.min, UTC)


def end_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the next day."""
    return start_of_day(day + timedelta(days=1))


def date_range(first: date, last: date) -> list[date]:
    """Return all dates from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"The range of days ends ({last}) before it starts ({first}).")
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def parse_timestamp_lenient(text: Column) -> Column:
    """Parse an ISO date or datetime, assuming UTC if it has no offset. Return null for invalid input.

    The format is validated first because a plain cast would accept ``2024`` and give ``12:30`` today's date.
    """
    has_timezone = text.endswith("Z") | substring(text, -len("+hh:mm"), 1).isin(
        "+", "-"
    )
    suffix = (
        when(octet_length(text) == DATE_LENGTH, "T00:00:00Z")
        .when(has_timezone, "")
        .otherwise("Z")
    )
    return when(
        is_full_match(text, TIMESTAMP_PATTERN),
        concat(text, suffix).try_cast("timestamp"),
    )


def parse_timestamp_strict(text: Column) -> Column:
    """Parse like :func:`parse_timestamp_lenient`, but fail the job on invalid input. Nulls are preserved."""
    # Fast path: the full UTC format written by the lake is unambiguous, so it can skip regex validation.
    is_full_utc = (
        (octet_length(text) == FULL_TIMESTAMP_LENGTH)
        & text.endswith("Z")
        & (instr(text, "T") > DATE_LENGTH)
    )
    parsed = when(is_full_utc, text.try_cast("timestamp")).otherwise(
        parse_timestamp_lenient(text)
    )
    return when(
        text.isNotNull(),
        coalesce(parsed, raise_error(concat(lit("Unreadable time: "), text))),
    )


def format_timestamp(instant: Column) -> Column:
    """Format a timestamp as a UTC string that round-trips through :func:`parse_timestamp_lenient`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + as_interval(unix_micros(instant))).cast("string")


def parse_date_prefix(text: Column) -> Column:
    """Parse the leading ISO date of a string, ignoring the rest. Return null if there is no valid date."""
    return when(
        text.rlike(r"\A" + DATE_PATTERN),
        substring(text, 1, DATE_LENGTH).try_cast("date"),
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(instant), MICROS_PER_DAY).cast("int")
    )


def next_midnight(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC following the given date."""
    return timestamp_micros((unix_date(day) + 1) * lit(MICROS_PER_DAY))


def in_date_range(instant: Column, first: date, last: date) -> Column:
    """Check whether a timestamp is in the inclusive UTC date range. Compares the raw column to allow pushdown."""
    return (instant >= start_of_day(first)) & (instant < end_of_day(last))


def date_prefix_in_range(text: Column, first: date, last: date) -> Column:
    """Check whether a string starts with a date in the inclusive range.

    Prefix filters can be pushed down to the source and, unlike range filters, do not depend on collation.
    """
    days = date_range(first, last)
    prefixes = sorted(
        {
            day.isoformat() if len(days) <= MAX_DAY_PREFIXES else f"{day:%Y-%m}"
            for day in days
        }
    )
    return reduce(or_, map(text.startswith, prefixes)) & parse_date_prefix(
        text
    ).between(first, last)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def add_micros(instant: Column | str, micros: int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(instant) + micros)


def floor_timestamp(instant: Column | str, micros: int) -> Column:
    """Round a timestamp down to a multiple of ``micros``, such as the start of its UTC hour."""
    return timestamp_micros(floor_div(unix_micros(instant), micros) * micros)


def as_interval(micros: Column) -> Column:
    """Convert microseconds to a day-time interval."""
    return expr("INTERVAL '0 00:00:00.000001' DAY TO SECOND") * micros


def interval_micros(interval: Column) -> Column:
    """Convert a day-time interval to microseconds."""
    return (interval.cast("decimal(20,6)") * MICROS_PER_SECOND).cast("bigint")
