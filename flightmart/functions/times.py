"""Time parsing, durations and arrival time correction.

All timestamps are timezone-naive, so the session time zone and daylight saving time never affect results.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.numbers import null_to_false, round_half_even
from flightmart.functions.text import is_full_match

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Accepted time-of-day formats, such as "9:05:00 am" and "22:30:00".
TIME_12H_PATTERN = r"(?:0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d [AaPp][Mm]"
TIME_24H_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
# An elapsed time such as "02:15:00", and a timestamp such as "2025-01-31 22:30:00".
ELAPSED_TIME_PATTERN = r"\d\d:[0-5]\d:[0-5]\d"
TIMESTAMP = r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _as_seconds(hours_minutes_seconds: Column) -> Column:
    hours = F.substring_index(hours_minutes_seconds, ":", 1)
    minutes = F.substring_index(
        F.substring_index(hours_minutes_seconds, ":", 2), ":", -1
    )
    seconds = F.substring_index(hours_minutes_seconds, ":", -1)
    return (
        hours.try_cast("int") * SECONDS_PER_HOUR
        + minutes.try_cast("int") * 60
        + seconds.try_cast("int")
    )


def clock_seconds(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a 12-hour or 24-hour time string into seconds since midnight, returning null for invalid input.

    ``other_formats`` are fallback Spark datetime patterns, such as ``H:mm`` or ``yyyy-MM-dd HH:mm:ss``.
    """
    half_day = SECONDS_PER_DAY // 2
    seconds_12h = _as_seconds(F.substring_index(text, " ", 1)) % half_day
    pm_offset = F.when(F.substring(text, -2, 1).isin("P", "p"), half_day).otherwise(0)
    utc_text = F.concat(text, F.lit(" Z"))
    timestamps = [
        F.try_to_timestamp(utc_text, F.lit(f"{pattern} X")) for pattern in other_formats
    ]
    return F.coalesce(
        F.when(is_full_match(text, TIME_12H_PATTERN), seconds_12h + pm_offset),
        F.when(is_full_match(text, TIME_24H_PATTERN), _as_seconds(text)),
        *[
            F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
            for timestamp in timestamps
        ],
    )


def clock_duration_hours(
    departure: Column, arrival: Column, other_formats: Sequence[str] = ()
) -> Column:
    """Return the hours between two time strings, to two decimals. An earlier arrival rolls over to the next day."""
    seconds = clock_seconds(arrival, other_formats) - clock_seconds(
        departure, other_formats
    )
    return round_half_even(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR)


def elapsed_seconds(text: Column) -> Column:
    """Parse an ``HH:mm:ss`` duration into seconds, returning null for invalid input."""
    return F.when(is_full_match(text, ELAPSED_TIME_PATTERN), _as_seconds(text))


def parse_timestamp(text: Column) -> Column:
    """The zone-less timestamp of a valid ``yyyy-MM-dd HH:mm:ss`` text, else null."""
    return F.when(is_full_match(text, TIMESTAMP), text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return the hours from ``start`` to ``end``, without rounding."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to seconds since 1970-01-01 00:00:00."""
    return seconds_between(F.lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def add_days(timestamp: Column, days: Column) -> Column:
    """Add ``days`` to a timestamp, preserving the time of day."""
    return timestamp + F.make_dt_interval(days)


def min_valid_day_shift(hours: Column, max_hours: float, max_days: int) -> Column:
    """Return the smallest whole-day shift, up to ``max_days``, that puts a duration between 0 and ``max_hours``.

    Returns null if no such shift exists. Only the smallest shift that makes the duration non-negative is checked.
    """
    days = F.greatest(F.ceil(-hours / 24), F.lit(0))
    return F.when(
        (days <= max_days) & (hours + days * 24 <= max_hours), days.cast("int")
    )


def is_overnight(departure: Column, arrival: Column) -> Column:
    """Check whether the arrival date is after the departure date. Returns false if either is null."""
    return null_to_false(arrival.cast("date") > departure.cast("date"))
