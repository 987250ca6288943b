"""Cleaning and type-conversion expressions used when staging raw text.

All conversions use the ``try_`` forms so that a bad value becomes NULL
instead of failing the job under ANSI mode; callers decide whether a value
that turned NULL is a reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest staged string, in UTF-8 bytes (a warehouse VARCHAR's default width).
DEFAULT_WIDTH = 256


def is_blank(c: Column) -> Column:
    """True for an empty or white-space-only string, NULL for NULL."""
    return ~c.rlike(r"\S")


def blanks_to_null(c: Column) -> Column:
    """Empty and white-space-only strings become NULL; other strings are kept untrimmed."""
    return F.when(c.rlike(r"\S"), c)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def utf8_bytes(c: Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(c)


def truncate_utf8(c: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Cut a string to its longest prefix of at most ``width`` UTF-8 bytes.

    The cut never splits a character: the byte prefix is shortened by up to
    three bytes until it is valid UTF-8 again.
    """
    raw = F.encode(c, "UTF-8")
    candidates = [F.try_validate_utf8(F.substring(raw, 1, width - k).cast("string")) for k in range(4)]
    return F.when(F.octet_length(c) <= width, c).otherwise(F.coalesce(*candidates))


def stage_string(c: Column, width: int = DEFAULT_WIDTH) -> Column:
    """Bulk-staging rule for text: blank to NULL, then cut to ``width`` bytes."""
    return truncate_utf8(blanks_to_null(c), width)


def truncate_to_decimal0(c: Column) -> Column:
    """A double as DECIMAL(18,0), truncated toward zero (218.9 -> 218, -73.5 -> -73).

    NaN, infinities and values beyond 18 digits become NULL.
    """
    whole = c.try_cast("long")
    return F.when(whole.between(1 - 10**18, 10**18 - 1), whole).cast("decimal(18,0)")


def decimal0_fails(c: Column) -> Column:
    """True when a non-NULL double cannot be stored as DECIMAL(18,0)."""
    return c.isNotNull() & truncate_to_decimal0(c).isNull()


def parse_int_text(c: Column) -> Column:
    """Text holding a decimal integer in INT range, white space around it allowed, as INT.

    Anything else (blank, fractions, letters, overflow) gives NULL.
    """
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def int_text_fails(c: Column) -> Column:
    """True for a non-blank text value that is not a decimal integer in INT range."""
    return c.isNotNull() & c.rlike(r"\S") & parse_int_text(c).isNull()


def to_int_checked(c: Column) -> Column:
    """A BIGINT as INT, NULL when out of range."""
    return c.try_cast("int")


def int_range_fails(c: Column) -> Column:
    """True for a non-NULL BIGINT outside the INT range."""
    return c.isNotNull() & c.try_cast("int").isNull()


def text_to_int(c: Column) -> Column:
    """Text to INT for conformed figures: blank gives NULL, bad text gives NULL."""
    return parse_int_text(c)


def text_to_double(c: Column) -> Column:
    """Text to DOUBLE: blank gives NULL, bad text gives NULL."""
    number = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    return F.when(strip_ws(c).rlike(number), strip_ws(c).try_cast("double"))


def text_to_date(c: Column) -> Column:
    """Text ``yyyy-mm-dd`` to DATE; any other shape or an impossible date gives NULL."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(c: Column) -> Column:
    """NaN doubles become NULL."""
    return F.when(~F.isnan(c), c)


def double_to_int(c: Column) -> Column:
    """A double code or count as INT (truncated); NULL, NaN or overflow give NULL."""
    return nan_to_null(c).try_cast("int")


def double_to_long(c: Column) -> Column:
    """A double id as BIGINT (truncated); NULL, NaN or overflow give NULL."""
    return nan_to_null(c).try_cast("long")


def double_text(c: Column) -> Column:
    """Plain decimal text of a double, as the JSON source wrote it (1540919166796.0).

    Integral values keep one fractional zero; other values keep their digits up
    to ten decimal places with trailing zeros removed.  NULL stays NULL.
    """
    plain = c.try_cast("decimal(38,10)").cast("string")
    stripped = F.regexp_replace(plain, r"0+$", "")
    return F.when(c.isNotNull(), F.regexp_replace(stripped, r"\.$", ".0"))
