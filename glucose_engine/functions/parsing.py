"""Lenient parsing of text payloads into typed values.

Bad text never raises: it becomes null, which callers turn into a reject
reason where the data must be refused.  The accepted shapes are checked with a
regular expression before any cast, so the result does not depend on the
cast's own leniency (trailing type suffixes, hex floats and the like).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of form and export text (ASCII and Unicode spaces).
_SPACES = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional point, optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number with an optional sign.
_WHOLE = r"^[+-]?[0-9]+$"

# Day-first device time: dd-MM-yyyy HH:mm with optional :ss.
_DAYFIRST = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2})(:([0-9]{2}))?$"

# ISO local date-time: yyyy-MM-dd, optionally T or space then HH:mm, optional :ss and fraction.
_ISO_LOCAL = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"([T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.([0-9]{1,6}))?)?)?$"
)

# A calendar date yyyy-MM-dd.
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Text without leading and trailing white space; null stays null.

    A character-set trim (no regular expression), covering ASCII white space and
    the Unicode space characters Python's str.strip() also removes.
    """
    return F.btrim(_c(col), F.lit(_SPACES))


def blank_to_null(col: Column | str) -> Column:
    """Null when the text is null or empty after stripping, else the stripped text."""
    s = strip(col)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def empty_to_null(col: Column | str) -> Column:
    """Null when the text is exactly empty, else the text as sent."""
    c = _c(col)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def normalize_email(col: Column | str) -> Column:
    """Stripped and lower-cased login; null becomes the empty string."""
    return F.lower(F.coalesce(strip(col), F.lit("")))


def finite_number(col: Column | str) -> Column:
    """The stripped text as a finite double, else null (empty, words, NaN, infinities)."""
    return stripped_number(strip(col))


def stripped_number(col: Column | str) -> Column:
    """:func:`finite_number` for text that is stripped already."""
    s = _c(col)
    num = s.try_cast("double")
    return F.when(s.rlike(_NUMBER) & ~F.isnan(num) & (F.abs(num) != float("inf")), num)


def whole_number(col: Column | str, typ: str = "int") -> Column:
    """The stripped text as a whole number of type ``typ``, else null (fractions, words, overflow)."""
    s = strip(col)
    return F.when(s.rlike(_WHOLE), s.try_cast(typ))


def bad_number(col: Column | str, parsed: Column) -> Column:
    """True when the text is non-empty after stripping but did not parse."""
    s = strip(col)
    return s.isNotNull() & (s != "") & parsed.isNull()


def _part(s: Column, pos: int, length: int) -> Column:
    return F.substring(s, pos, length).cast("int")


def parse_dayfirst(col: Column | str) -> Column:
    """Device time text ``dd-MM-yyyy HH:mm[:ss]`` as timestamp_ntz; anything else is null.

    Impossible dates (31-02-2025, a month-first date with day above 12) are null;
    a month-first date whose day is at most 12 reads as the swapped date.  The
    shape is checked once; the fields then sit at fixed positions.
    """
    return stripped_dayfirst(strip(col))


def stripped_dayfirst(col: Column | str) -> Column:
    """:func:`parse_dayfirst` for text that is stripped already."""
    s = _c(col)
    seconds = F.when(F.length(s) == 19, F.substring(s, 18, 2)).otherwise(F.lit("0"))
    ts = F.try_make_timestamp_ntz(
        _part(s, 7, 4), _part(s, 4, 2), _part(s, 1, 2), _part(s, 12, 2), _part(s, 15, 2),
        seconds.cast("decimal(16,6)"),
    )
    return F.when(s.rlike(_DAYFIRST) & (seconds.cast("int") < 60), ts)


def parse_iso_local(col: Column | str) -> Column:
    """ISO local date-time text as timestamp_ntz, else null.

    Accepts ``yyyy-MM-ddTHH:mm`` with optional ``:ss`` and fraction, a space in
    place of ``T``, or a date alone meaning midnight.  The text is taken as sent.
    """
    s = _c(col)
    n = F.length(s)
    hh = F.when(n >= 16, _part(s, 12, 2)).otherwise(F.lit(0))
    mi = F.when(n >= 16, _part(s, 15, 2)).otherwise(F.lit(0))
    seconds = F.when(n >= 19, F.substring(s, 18, n - 17)).otherwise(F.lit("0"))
    ts = F.try_make_timestamp_ntz(
        _part(s, 1, 4), _part(s, 6, 2), _part(s, 9, 2), hh, mi, seconds.cast("decimal(16,6)")
    )
    return F.when(s.rlike(_ISO_LOCAL) & (seconds.cast("decimal(16,6)") < 60), ts)


def parse_iso_date(col: Column | str) -> Column:
    """Stripped ``yyyy-MM-dd`` text as a date; impossible dates such as 31.02 are null."""
    s = strip(col)
    midnight = F.try_make_timestamp_ntz(
        _part(s, 1, 4), _part(s, 6, 2), _part(s, 9, 2), F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)")
    )
    return F.when(s.rlike(_ISO_DATE), midnight.cast("date"))
