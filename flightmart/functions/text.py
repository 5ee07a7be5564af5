"""Text standardization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters. Spark's trim removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that spreadsheets and DataFrame libraries use to represent missing values.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or all whitespace. Never returns null."""
    return text.isNull() | (strip(text) == "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_if_missing_word(text: Column, words: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of ``words`` with null."""
    return F.when(~text.isin(*words), text)


def title_case(text: Column) -> Column:
    """Title-case each run of letters, as in ``D'Avo-Ren``."""
    segments = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(segments, lambda segment: F.initcap(segment)), "")


def tidy_name(name: Column) -> Column:
    """Trim and title-case a name, preserving internal whitespace and nulls."""
    return title_case(strip(name))


def normalize_id(identifier: Column) -> Column:
    """Trim and uppercase an ID, mapping the string ``nan`` to null. Symbols are preserved."""
    return F.nullif(F.upper(strip(identifier)), F.lit("NAN"))


def strip_id_symbols(identifier: Column) -> Column:
    """Return an ID's ASCII letters and digits in uppercase, or null if the result is empty or ``NAN``."""
    alphanumeric = F.upper(F.regexp_replace(identifier, "[^A-Za-z0-9]+", ""))
    return F.nullif(F.nullif(alphanumeric, F.lit("")), F.lit("NAN"))
