"""Text tests used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is NULL, empty, or made only of JVM white space:
# space, tab, line breaks, U+3000 and the other Unicode space separators,
# but not the no-break spaces. Java's \p{javaWhitespace} class is exactly that.
_NON_WHITESPACE = r"\P{javaWhitespace}"


def not_blank(c: Column | str) -> Column:
    """True when the text holds at least one non-white-space character; never NULL."""
    col = F.col(c) if isinstance(c, str) else c
    # Most values are empty or start with a visible ASCII character; only the others need the pattern.
    visible = (col >= F.lit("!")) & (col < F.lit("\x7f"))
    return F.coalesce((col != F.lit("")) & (visible | col.rlike(_NON_WHITESPACE)), F.lit(False))


def is_blank(c: Column | str) -> Column:
    return ~not_blank(c)


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def blank_to_empty(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(""))
