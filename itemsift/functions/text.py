"""Column expressions for the line-oriented layouts.

All of these are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns anchor with \A and \z: Java's $ would also match before a final line
# terminator such as a carriage return, which belongs to the line here.
#
# White space as Java's regex class \s knows it: space, tab, line feed, vertical tab,
# form feed and carriage return. A line made only of these counts as blank.
BLANK_PATTERN = r"\A[ \t\n\x0B\f\r]*\z"

# An optional minus sign and ASCII decimal digits: the integer text the stored
# layouts allow. Range is checked separately by a 64-bit cast.
INTEGER_PATTERN = r"\A-?[0-9]+\z"

# A finite number in decimal or scientific notation, such as 12.0, 7, .5 or 2.5E9.
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: str | Column) -> Column:
    """True for an empty line or one made only of white space."""
    return col(line).rlike(BLANK_PATTERN)


def strip_trailing_commas(line: str | Column) -> Column:
    """Remove trailing commas, so that a split drops trailing empty fields as Java does."""
    return F.regexp_replace(col(line), r",+\z", "")


def comma_fields(line: str | Column) -> Column:
    """Split on every comma, dropping trailing empty fields (Java ``String.split``)."""
    return F.split(strip_trailing_commas(line), ",", -1)


def field_count(line: str | Column) -> Column:
    """Number of comma-separated fields once trailing empty fields are removed."""
    stripped = strip_trailing_commas(line)
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(F.split(stripped, ",", -1)))


def integer_or_null(text: str | Column) -> Column:
    """The 64-bit integer written in ``text``, or null when it is not one.

    Spark's own cast trims spaces and accepts ``+``; the pattern keeps only what the
    stored layouts allow, and ``try_cast`` turns out-of-range values into null.
    """
    t = col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def number_or_null(text: str | Column) -> Column:
    """The finite double written in ``text``, or null when it is not one."""
    t = col(text)
    value = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def double_text(value: str | Column) -> Column:
    """A number printed as a Java double: ``14.0`` below ten million, else ``2.5E9``."""
    return col(value).cast("double").cast("string")


def holds_any(text: str | Column, chars: str) -> Column:
    """True when ``text`` holds any of the single characters in ``chars``."""
    pattern = "[" + "".join("\\t" if ch == "\t" else "\\" + ch if ch in "\\]^-[" else ch for ch in chars) + "]"
    return col(text).rlike(pattern)


def parent_dir(path: str | Column) -> Column:
    """The name of the directory holding a file: the part just before the last '/'."""
    return F.regexp_extract(col(path), r"([^/]*)/[^/]*$", 1)
