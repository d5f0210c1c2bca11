"""Key and code column expressions: UUIDs, card numbers, store and product
codes, EANs, prices and staff counts.

A validator returns its input when the value has the expected shape and null
otherwise; a null input stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
DIGITS_PATTERN = r"^[0-9]+\z"
STORE_CODE_PATTERN = r"^[A-Za-z0-9]+-[A-Za-z0-9]+\z"
PRODUCT_CODE_PATTERN = r"^[A-Za-z0-9]{2}-[A-Za-z0-9]+\z"
NUMBER_PATTERN = r"^-?[0-9]*\.?[0-9]+\z"

SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


def canonical_uuid(text: Column) -> Column:
    """Trimmed, lower-cased UUID when it is 8-4-4-4-12 hex digits, else null.

    Only spaces are trimmed, so keys equal up to case and padding compare equal.
    """
    canon = F.lower(F.trim(text))
    return F.when(canon.rlike(UUID_PATTERN), canon)


def uuid_bytes(canonical: Column) -> Column:
    """The 16 bytes of a canonical UUID; less than half its text when rows are shuffled."""
    return F.unhex(F.replace(canonical, F.lit("-"), F.lit("")))


def uuid_text(sixteen: Column) -> Column:
    """The canonical text of ``uuid_bytes``."""
    digits = F.lower(F.hex(sixteen))
    parts = [F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(sixteen.isNotNull(), F.concat_ws("-", *parts))


def short_key(text: Column) -> Column:
    """Bytes that are equal exactly when two texts are: 16 for a canonical UUID, always more for any other text."""
    return F.when(text.rlike(UUID_PATTERN), uuid_bytes(text)).otherwise(F.concat(text.cast("binary"), F.lit(bytes(17))))


def valid_digits(text: Column) -> Column:
    """The text when it is one or more ASCII digits (leading zeros kept)."""
    return F.when(text.rlike(DIGITS_PATTERN), text)


def valid_store_code(text: Column) -> Column:
    """Letters or digits, one hyphen, letters or digits."""
    return F.when(text.rlike(STORE_CODE_PATTERN), text)


def valid_product_code(text: Column) -> Column:
    """Exactly two letters or digits, a hyphen, one or more letters or digits."""
    return F.when(text.rlike(PRODUCT_CODE_PATTERN), text)


def strip_question_marks(text: Column) -> Column:
    """Remove every ``?`` (PDF extraction noise in card numbers)."""
    return F.replace(text, F.lit("?"), F.lit(""))


def clean_card_number(text: Column) -> Column:
    """Card number without ``?`` when the rest is all digits, else null."""
    return valid_digits(strip_question_marks(text))


def strip_pound(text: Column) -> Column:
    """When the text starts with a pound sign, remove every pound sign."""
    return F.when(text.startswith("£"), F.replace(text, F.lit("£"), F.lit(""))).otherwise(text)


def price_value(text: Column) -> Column:
    """Price text in pounds to a double: optional minus, digits, optional
    point and at least one digit after any pound sign is stripped; else null."""
    stripped = strip_pound(text)
    return F.when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("double"))


def to_smallint(value: Column) -> Column:
    """Integer value as a 16-bit integer; out of range (or non-integer) is null."""
    as_long = value.cast("long")
    return F.when(as_long.between(SMALLINT_MIN, SMALLINT_MAX), as_long.cast("smallint"))


def digits_to_int(text: Column) -> Column:
    """Keep only the ASCII digits of a noisy count; 0 when none; null stays null.

    ``3n9`` gives 39 and ``-5`` gives 5. A number too large for a long is null.
    """
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(text.isNull(), F.lit(None).cast("long")).when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))


def pence(price: Column) -> Column:
    """A price in pounds as whole pence, so sums are exact and order-free."""
    return F.round(price * 100).cast("long")


def line_pence(quantity: Column, price: Column) -> Column:
    """Value of a sale line in pence: quantity times price; null if either is."""
    return quantity.cast("long") * pence(price)


def pence_to_pounds(total_pence: Column) -> Column:
    """Exact pence total back to pounds as a double."""
    return total_pence / F.lit(100.0)
