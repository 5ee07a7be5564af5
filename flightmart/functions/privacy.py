"""PII masking and hashing. Lengths are measured in code points, and inputs are not trimmed.

The silver-layer masks keep values recognizable and are weak on short input: ``mask_phone_fixed`` fully exposes
phone numbers of four to eight characters, and ``hash_plain`` can be reversed by brute-forcing the ID space.
Prefer ``hash_salted``, ``mask_email_ends`` and ``mask_phone_middle`` for data shared outside the team.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.errors import ConfigurationError
from flightmart.functions.text import is_blank, is_full_match

# Placeholders for masked or malformed values.
EMAIL_MASK = "***"
PHONE_MASK = "XXXXX"
DOCUMENT_MASK = "XXXX"

SALTED_HASH_DIGITS = 16


def _mask_unless_blank(value: Column, masked: Column) -> Column:
    return F.when(is_blank(value), value).otherwise(masked)


def _prefix(value: Column, length: int) -> Column:
    return F.substring(value, 1, length)


def _suffix(value: Column, length: int) -> Column:
    return F.substring(value, -length, length)


def _mask_middle(
    value: Column, mask_char: str, show_first: int, show_last: int
) -> Column:
    mask = F.repeat(F.lit(mask_char), F.length(value) - (show_first + show_last))
    return F.concat(_prefix(value, show_first), mask, _suffix(value, show_last))


def _email_local_part(email: Column) -> Column:
    return F.substring_index(email, "@", 1)


def _replace_local_part(email: Column, local_part: Column) -> Column:
    return F.concat(local_part, F.lit("@"), F.substring_index(email, "@", -1))


def mask_email_initial(email: Column) -> Column:
    """Mask an email as ``j***@example.com``, or ``***`` unless it has exactly one ``@``. Blanks are unchanged."""
    masked = _replace_local_part(
        email, F.concat(_prefix(_email_local_part(email), 1), F.lit(EMAIL_MASK))
    )
    return _mask_unless_blank(
        email, F.when(is_full_match(email, "[^@]*@[^@]*"), masked).otherwise(EMAIL_MASK)
    )


def mask_phone_fixed(phone: Column) -> Column:
    """Mask a phone number as ``+99-XXXXX2922``, or ``XXXXX`` if under four characters. Blanks are unchanged."""
    masked = F.concat(_prefix(phone, 4), F.lit(PHONE_MASK), _suffix(phone, 4))
    return _mask_unless_blank(
        phone, F.when(F.length(phone) < 4, PHONE_MASK).otherwise(masked)
    )


def mask_keep_last_four(document: Column) -> Column:
    """Mask a document number as ``XXXXXX1028``, or ``XXXX`` if under four characters. Blanks are unchanged."""
    masked = _mask_middle(document, "X", show_first=0, show_last=4)
    return _mask_unless_blank(
        document, F.when(F.length(document) < 4, DOCUMENT_MASK).otherwise(masked)
    )


def hash_plain(value: Column) -> Column:
    """Return the unsalted SHA-256 hash as 64 hex digits. Blanks are unchanged."""
    return _mask_unless_blank(value, F.sha2(value, 256))


def hash_salted(value: Column, salt: str) -> Column:
    """Return a truncated SHA-256 of ``salt + value``, usable as a join key but not guessable without the salt."""
    if not salt:
        raise ConfigurationError("Refusing to hash personal data with an empty salt")
    return _prefix(F.sha2(F.concat(F.lit(salt), value), 256), SALTED_HASH_DIGITS)


def mask_email_ends(email: Column) -> Column:
    """Mask an email as ``j**n@example.com``, ``j*@example.com`` for a short local part, or ``***`` if malformed."""
    local_part = _email_local_part(email)
    masked = F.when(
        F.length(local_part) > 2,
        _mask_middle(local_part, "*", show_first=1, show_last=1),
    ).otherwise(F.concat(_prefix(local_part, 1), F.lit("*")))
    return F.when(
        is_full_match(email, "[^@]+@[^@]*"), _replace_local_part(email, masked)
    ).when(email.isNotNull(), EMAIL_MASK)


def mask_phone_middle(phone: Column) -> Column:
    """Mask a phone number as ``+99-97******22``, or fully if it has at most eight characters. Length is preserved."""
    return F.when(
        F.length(phone) > 8, _mask_middle(phone, "*", show_first=6, show_last=2)
    ).otherwise(F.repeat(F.lit("*"), F.length(phone)))
