"""Validators and casts for typing text columns at a sink.

A validator returns its input when the value has the expected shape and null
otherwise. Casts never raise, whatever the session's ANSI setting: a value
that cannot be typed becomes null (callers record it through the rejects).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.codes import NUMBER_PATTERN
from tillstar.functions.dates import EXPIRY_PATTERN, make_date

ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def valid_number(text: Column) -> Column:
    """Optional minus, digits, optional point and at least one digit:
    ``.5`` passes; ``5.``, ``+5``, ``1e3`` and ``1,000`` do not."""
    return F.when(text.rlike(NUMBER_PATTERN), text)


def valid_expiry(text: Column) -> Column:
    """``MM/YY`` by shape only (month 13 passes)."""
    return F.when(text.rlike(EXPIRY_PATTERN), text)


def valid_iso_date(text: Column) -> Column:
    """``YYYY-MM-DD`` text to a date; anything else, or no such day, is null."""
    return F.when(
        text.rlike(ISO_DATE_PATTERN),
        make_date(
            F.regexp_extract(text, ISO_DATE_PATTERN, 1).try_cast("int"),
            F.regexp_extract(text, ISO_DATE_PATTERN, 2).try_cast("int"),
            F.regexp_extract(text, ISO_DATE_PATTERN, 3).try_cast("int"),
        ),
    )


def cast_varchar(value: Column, length: int, name: str) -> Column:
    """Text of at most ``length`` characters (longer values are cut, as a
    ``VARCHAR(n)`` cast does); the width is kept in the field's metadata so a
    database sink can declare the column."""
    return F.substring(value.cast("string"), 1, length).alias(name, metadata={"maxLength": length})


def cast_date(value: Column) -> Column:
    """Date of a date, timestamp or ``YYYY-MM-DD`` text; otherwise null."""
    return value.try_cast("date")


def cast_double(value: Column) -> Column:
    """8-byte float, or null when the value does not read as a number."""
    return value.try_cast("double")


def map_boolean(value: Column, true_text: str, false_text: str) -> Column:
    """True for ``true_text``, false for ``false_text``, null otherwise."""
    return F.when(value == true_text, F.lit(True)).when(value == false_text, F.lit(False))
