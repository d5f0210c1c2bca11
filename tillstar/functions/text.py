"""Text column expressions: names, ASCII folding and whole-value patterns.

Patterns are ASCII-only and anchored with ``^`` and ``\\z`` so that a value
with a trailing newline never passes (Java's ``$`` would accept it).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Latin letters that fold to more than one ASCII letter, or to a base letter
# that Unicode decomposition does not reveal (stroke letters, thorn, eth).
MULTI_LETTER_FOLDS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "þ": "th",
    "ø": "o",
    "đ": "d",
    "ð": "d",
    "ł": "l",
    "ħ": "h",
    "ŧ": "t",
    "ı": "i",
}


def _single_letter_folds() -> tuple[str, str]:
    """Lower-case Latin letters with diacritics (U+00C0 to U+024F and U+1E00 to
    U+1EFF) and their base letter, derived from Unicode canonical decomposition."""
    source, target = [], []
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]:
        ch = chr(code)
        if ch != ch.lower() or ch in MULTI_LETTER_FOLDS:
            continue
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            source.append(ch)
            target.append(base)
    return "".join(source), "".join(target)


_FOLD_FROM, _FOLD_TO = _single_letter_folds()

# Surrounding white space in the Unicode sense: spaces, tabs, newlines.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
# Combining marks left on a Latin letter (such as the dot of a lower-cased İ).
_LATIN_MARKS = r"(?<=\p{IsLatin})\p{M}+"


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def ascii_fold(text: Column) -> Column:
    """Fold lower-case Latin letters with diacritics to ASCII; letters of other
    scripts pass unchanged."""
    folded = text
    for letter, replacement in MULTI_LETTER_FOLDS.items():
        folded = F.replace(folded, F.lit(letter), F.lit(replacement))
    folded = F.translate(folded, _FOLD_FROM, _FOLD_TO)
    return F.regexp_replace(folded, _LATIN_MARKS, "")


def normalize_name(text: Column) -> Column:
    """Lower-case, strip surrounding white space, then fold Latin letters."""
    return ascii_fold(strip_edges(F.lower(text)))


NAME_PATTERN = r"^[A-Za-z ._'-]+\z"


def valid_name(text: Column) -> Column:
    """The text when it is ASCII letters, space, point, underscore, apostrophe
    or hyphen (one or more), else null."""
    return F.when(text.rlike(NAME_PATTERN), text)


# Whole-value shapes used by the cleaning filters.
COUNTRY_CODE_PATTERN = r"^[A-Z]{2}\z"
PLACE_PATTERN = r"^[A-Za-z -]+\z"
CATEGORY_PATTERN = r"^[A-Za-z-]+\z"
YEAR_PATTERN = r"^[0-9]{4}\z"
DIGITS_PATTERN = r"^[0-9]+\z"
