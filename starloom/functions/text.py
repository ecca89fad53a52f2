"""Cleaning and parsing expressions for the customer feed.

Everything here is a plain ``Column`` built from Spark built-ins, so it runs inside
whole-stage code generation and never raises on dirty text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid email as a whole: local part of ASCII letters, digits or ._%+-, one @,
# a domain of ASCII letters, digits, dots or hyphens, then a dot and a top-level
# domain of two or more ASCII letters. \z anchors at the very end, so a trailing
# newline does not slip through.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

# Shape guards: the parsers below only see text that has exactly these shapes, so a
# one-digit day, a five-digit year or surrounding blanks give NULL.
DAY_MONTH_YEAR_SHAPE = r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z"
DATE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# The two forms of the retail customers' registration date: month/day/year with one-
# or two-digit month and day, and ISO year-month-day.
MONTH_DAY_YEAR_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(_col(c))


def title_case(c: Column | str) -> Column:
    """Upper-case the first character of each space-separated word, lower the rest.

    Works per character, so ``mARY-ann`` becomes ``Mary-ann``, and a first letter whose upper
    case has several characters (``ß``) stays as it is.
    """
    c = _col(c)

    def word(w: Column) -> Column:
        first = F.substring(w, 1, 1)
        upper = F.upper(first)
        # Lower-casing a whole word would turn its last sigma into the final form.
        rest = F.lower(F.translate(F.substring(w, 2, 1 << 30), "\u03a3", "\u03c3"))
        return F.concat(F.when(F.length(upper) == 1, upper).otherwise(first), rest)

    ascii_only = F.octet_length(c) == F.length(c)
    return F.when(ascii_only, F.initcap(c)).otherwise(F.array_join(F.transform(F.split(c, " "), word), " "))


def parse_day_month_year(c: Column | str) -> Column:
    """``dd-MMM-yyyy`` (month abbreviation in any case) to a midnight timestamp.

    Impossible dates, one-digit days and any other text give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DAY_MONTH_YEAR_SHAPE), F.try_to_timestamp(c, F.lit("dd-MMM-yyyy")))


def parse_timestamp(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` to a timestamp; anything else gives NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TIME_SHAPE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_registration_date(c: Column | str) -> Column:
    """``M/d/yyyy`` or ``yyyy-MM-dd`` text to a date; impossible dates and other text give NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(MONTH_DAY_YEAR_SHAPE), F.try_to_date(c, "M/d/yyyy"))
        .when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
    )


def is_valid_email(c: Column | str) -> Column:
    """True when the whole value matches ``EMAIL_PATTERN``; NULL for a NULL value."""
    return _col(c).rlike(EMAIL_PATTERN)
