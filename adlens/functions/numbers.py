"""Number parsing with the rules of the JVM parsers the log format was designed for.

Integers follow ``Integer.parseInt``: an optional sign and decimal digits, no
white space, within 32 bits. Full-width digits count as digits, as the JVM
parser accepts them. Doubles follow ``Double.parseDouble``: surrounding
control characters and spaces are ignored, an optional sign, decimal digits
with an optional fraction and exponent, an optional ``f``/``d`` suffix, or
the words ``NaN`` and ``Infinity``. Anything else parses as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# \z, unlike $, does not match before a final line break.
INT_PATTERN = r"\A[+-]?[0-9]+\z"
# After trimming characters <= U+0020, as Double.parseDouble does.
DOUBLE_PATTERN = r"\A[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))\z"
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def _int_text(c: Column) -> Column:
    return F.translate(c, FULL_WIDTH_DIGITS, ASCII_DIGITS)


def is_valid_int(c: Column) -> Column:
    """True when the text parses as a 32-bit int; NULL input gives False."""
    t = _int_text(c)
    return F.coalesce(t.rlike(INT_PATTERN) & t.try_cast("int").isNotNull(), F.lit(False))


def parse_int(c: Column) -> Column:
    t = _int_text(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int")).otherwise(F.lit(None)).cast("int")


def _double_text(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def is_valid_double(c: Column) -> Column:
    return F.coalesce(_double_text(c).rlike(DOUBLE_PATTERN), F.lit(False))


def parse_double(c: Column) -> Column:
    t = _double_text(c)
    body = F.regexp_replace(t, r"[fFdD]\z", "")
    return F.when(t.rlike(DOUBLE_PATTERN), body.try_cast("double")).cast("double")


def int_or_zero(c: Column) -> Column:
    return F.coalesce(parse_int(c), F.lit(0))


def double_or_zero(c: Column) -> Column:
    return F.coalesce(parse_double(c), F.lit(0.0))
