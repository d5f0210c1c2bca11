"""Date and time column expressions.

Every function here maps Columns to a Column, runs inside the JVM (no Python
UDF) and never depends on the session time zone or on ANSI mode: dates are
recognised by regular expressions and built with ``try_make_timestamp_ntz``,
which yields null instead of raising on an impossible date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter abbreviations, matched in any case.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Accepted free-form date layouts, tried in this order; the first that yields a
# real calendar date wins, so an ambiguous 03/04/2020 is read month first.
DATE_LAYOUTS = [
    "yyyy-M-d", "yyyy/M/d", "yyyy MMMM d", "yyyy MMM d", "MMMM yyyy d",
    "MMM yyyy d", "d MMMM yyyy", "d MMM yyyy", "MMMM d, yyyy", "MMM d, yyyy",
    "M/d/yyyy", "d/M/yyyy", "yyyyMMdd", "yyyy-M-d H:m:s",
]

# The shape of each layout as an anchored pattern, with the positions of year,
# month and day among the text's letter/digit tokens. A month position given
# as a name is looked up in ``MONTH_NAMES``. Layouts with the same shape share
# one entry: a name is either a full name or an abbreviation.
_DIGIT_1_2 = "[0-9]{1,2}"
_SHAPES = [
    # (layout(s), pattern, year token, month token, day token, month is a name)
    ("yyyy-M-d", rf"^[0-9]{{4}}-{_DIGIT_1_2}-{_DIGIT_1_2}\z", 0, 1, 2, False),
    ("yyyy/M/d", rf"^[0-9]{{4}}/{_DIGIT_1_2}/{_DIGIT_1_2}\z", 0, 1, 2, False),
    ("yyyy MMMM d", rf"^[0-9]{{4}} [A-Za-z]+ {_DIGIT_1_2}\z", 0, 1, 2, True),
    ("MMMM yyyy d", rf"^[A-Za-z]+ [0-9]{{4}} {_DIGIT_1_2}\z", 1, 0, 2, True),
    ("d MMMM yyyy", rf"^{_DIGIT_1_2} [A-Za-z]+ [0-9]{{4}}\z", 2, 1, 0, True),
    ("MMMM d, yyyy", rf"^[A-Za-z]+ {_DIGIT_1_2}, [0-9]{{4}}\z", 2, 0, 1, True),
    ("M/d/yyyy", rf"^{_DIGIT_1_2}/{_DIGIT_1_2}/[0-9]{{4}}\z", 2, 0, 1, False),
    ("yyyyMMdd", r"^[0-9]{8}\z", None, None, None, False),
    (
        "yyyy-M-d H:m:s",
        rf"^[0-9]{{4}}-{_DIGIT_1_2}-{_DIGIT_1_2} {_DIGIT_1_2}:{_DIGIT_1_2}:{_DIGIT_1_2}\z",
        0, 1, 2, False,
    ),
]
_SLASH_DATE = 6  # M/d/yyyy, falling back to d/M/yyyy when month first is impossible
_COMPACT = 7
_WITH_TIME = 8


def _month_names_map() -> Column:
    pairs, seen = [], set()
    for number, name in enumerate(MONTH_NAMES, start=1):
        for text in (name, name[:3]):
            if text not in seen:
                seen.add(text)
                pairs += [F.lit(text), F.lit(number)]
    return F.create_map(*pairs)


def make_date(year: Column, month: Column, day: Column) -> Column:
    """The date of integer parts, or null when they name no calendar day."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def _date_of_parts(parts: Column) -> Column:
    kind, tokens, text = parts["kind"], parts["tokens"], parts["text"]
    names = _month_names_map()

    def token(i: int) -> Column:
        return F.try_element_at(tokens, F.lit(i + 1))

    def num(i: int) -> Column:
        return token(i).try_cast("int")

    def pick(position: str, shape_index: int) -> Column:
        year_at, month_at, day_at, named = _SHAPES[shape_index][2:6]
        at = {"y": year_at, "m": month_at, "d": day_at}[position]
        if position == "m" and named:
            return F.try_element_at(names, F.lower(token(at)))
        return num(at)

    def by_kind(position: str) -> Column:
        expr = None
        for i in range(len(_SHAPES)):
            if i == _COMPACT:
                continue
            value = pick(position, i)
            expr = F.when(kind == i, value) if expr is None else expr.when(kind == i, value)
        compact = {"y": (1, 4), "m": (5, 2), "d": (7, 2)}[position]
        return expr.when(kind == _COMPACT, F.substring(text, *compact).try_cast("int"))

    y, m, d = by_kind("y"), by_kind("m"), by_kind("d")
    valid_time = (num(3) < 24) & (num(4) < 60) & (num(5) < 60)
    return (
        F.when(kind == _SLASH_DATE, F.coalesce(make_date(y, m, d), make_date(y, d, m)))
        .when(kind == _WITH_TIME, F.when(valid_time, make_date(y, m, d)))
        .otherwise(make_date(y, m, d))
    )


def parse_free_date(text: Column) -> Column:
    """Parse a free-form date text to a date.

    The whole text must fit one layout of ``DATE_LAYOUTS``; the first layout
    giving a valid calendar date wins, so an ambiguous ``03/04/2020`` is read
    month first and ``13/04/2020`` day first. Impossible dates, partial dates,
    tokens and null give null.

    The layout is recognised once and the text split once; the parts are
    bound with a one-element ``transform`` so they are not recomputed per
    field, which keeps the generated code small.
    """
    kind = None
    for i, shape in enumerate(_SHAPES):
        kind = F.when(text.rlike(shape[1]), F.lit(i)) if kind is None else kind.when(text.rlike(shape[1]), F.lit(i))
    parts = F.struct(
        kind.alias("kind"),
        F.split(text, "[^0-9A-Za-z]+").alias("tokens"),
        text.alias("text"),
    )
    bound = F.transform(F.array(parts), _date_of_parts)
    return F.when(kind.isNotNull(), bound[0])


EXPIRY_PATTERN = r"^[0-9]{2}/[0-9]{2}\z"


def is_expiry_text(text: Column) -> Column:
    """True when the text is exactly MM/YY in ASCII digits (null stays null)."""
    return text.rlike(EXPIRY_PATTERN)


def expiry_to_timestamp(text: Column) -> Column:
    """``MM/YY`` to midnight on the first day of that month.

    Two-digit years 69-99 are 19YY and 00-68 are 20YY; a month outside 01-12
    gives null. Texts not of the form MM/YY give null.
    """
    month = F.substring(text, 1, 2).try_cast("int")
    yy = F.substring(text, 4, 2).try_cast("int")
    year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    return F.when(
        is_expiry_text(text),
        F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)),
    )


_INT_TEXT = r"^[0-9]+\z"
_TIME_TEXT = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def assemble_timestamp(year: Column, month: Column, day: Column, clock: Column) -> Column:
    """Zone-less timestamp from integer texts year, month, day and an H:M:S text.

    Null when any part is not an unsigned integer or the parts form no valid
    date and time of day.
    """
    def as_int(c: Column) -> Column:
        return F.when(c.rlike(_INT_TEXT), c.try_cast("long"))

    hh = F.regexp_extract(clock, _TIME_TEXT, 1).try_cast("int")
    mm = F.regexp_extract(clock, _TIME_TEXT, 2).try_cast("int")
    ss = F.regexp_extract(clock, _TIME_TEXT, 3).try_cast("int")
    valid_clock = clock.rlike(_TIME_TEXT) & (hh < 24) & (mm < 60) & (ss < 60)
    y, mo, d = as_int(year), as_int(month), as_int(day)
    in_range = (y <= 9999) & (mo <= 12) & (d <= 31)
    return F.when(
        valid_clock & in_range,
        F.try_make_timestamp_ntz(y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"), hh, mm, ss),
    )


def epoch_seconds(ts_ntz: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, as a long.

    Computed from calendar fields, so no session zone (and no daylight-saving
    gap) can shift it.
    """
    days = F.datediff(ts_ntz.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return (
        days * 86400
        + F.hour(ts_ntz).cast("long") * 3600
        + F.minute(ts_ntz).cast("long") * 60
        + F.floor(F.second(ts_ntz)).cast("long")
    )


def format_duration(seconds: Column) -> Column:
    """Seconds to ``HH hours, MM minutes, SS seconds``.

    Whole hours may exceed 23 and have two digits at least; fractions of a
    second are cut; null stays null.
    """
    whole = F.floor(seconds).cast("long")
    return F.when(
        seconds.isNotNull(),
        F.format_string(
            "%02d hours, %02d minutes, %02d seconds",
            F.floor(whole / 3600).cast("long"),
            F.floor((whole % 3600) / 60).cast("long"),
            (whole % 60).cast("long"),
        ),
    )
