"""Normalization of airline names, booking statuses and route labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.text import strip, tidy_name

UNKNOWN = "UNKNOWN"
INVALID = "INVALID"
CANCELLED = "CANCELLED"
CONFIRMED = "CONFIRMED"


def normalize_label(label: Column) -> Column:
    """Trim and uppercase a label."""
    return F.upper(strip(label))


def _is_missing(label: Column) -> Column:
    return label.isNull() | normalize_label(label).isin("", "NAN")


def canonical_airline(airline: Column) -> Column:
    """Return the airline name in title case, or ``Unknown`` if it is null, blank or the string ``nan``."""
    return F.when(_is_missing(airline), UNKNOWN.title()).otherwise(tidy_name(airline))


def canonical_status(status: Column) -> Column:
    """Trim and uppercase a booking status, mapping missing values to ``UNKNOWN`` and ``INVALID`` to ``CANCELLED``."""
    normalized = normalize_label(status)
    return (
        F.when(_is_missing(status), UNKNOWN)
        .when(normalized == INVALID, CANCELLED)
        .otherwise(normalized)
    )


def route_label(source: Column, destination: Column) -> Column:
    """Return ``source-destination``, or null if either input is null."""
    return F.concat(source, F.lit("-"), destination)
