"""Number parsing, rounding and null-safe arithmetic."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.text import is_full_match

DECIMAL_PATTERN = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+"


def parse_amount(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null for invalid input.

    A plain cast would also accept ``NaN``, ``inf``, ``12d`` and hexadecimal.
    """
    number = text.try_cast("double")
    return F.when(
        is_full_match(text, DECIMAL_PATTERN), F.when(F.abs(number) < math.inf, number)
    )


def round_half_even(number: Column, decimals: int = 2) -> Column:
    """Round half to even at ``decimals`` places by scaling, rounding and rescaling in double precision.

    ``round`` and ``bround`` use decimal arithmetic and can give different results near ties.
    """
    scale = 10**decimals
    return F.rint(number * scale) / scale


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100


def sum_or_zero(values: Column | str) -> Column:
    """Sum a column, returning zero instead of null for empty or all-null input."""
    return F.zeroifnull(F.sum(values))


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))
