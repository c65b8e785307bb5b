"""Lenient text-to-value casts: bad input becomes null instead of failing (ANSI-safe)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation, optionally signed, optionally with an exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An ISO calendar date, or a bare year that stands for 1 January.
_DATE = r"^[0-9]{4}(-[0-9]{2}-[0-9]{2})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Text without surrounding white space (spaces of any script, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def to_float(c) -> Column:
    """Text read as a decimal number, as a double; junk, NaN and infinities give null."""
    t = strip(c)
    return F.when(t.rlike(_NUMBER), t.try_cast("double"))


def _truncated(c, target: str) -> Column:
    t = strip(c)
    whole = F.regexp_extract(t, r"^[+-]?([0-9]*)", 0)
    digits = F.when(whole.rlike("[0-9]"), whole.try_cast(target)).otherwise(F.lit(0).cast(target))
    value = F.when(t.rlike("[eE]"), t.try_cast("double").try_cast(target)).otherwise(digits)
    return F.when(t.rlike(_NUMBER), value)


def to_int(c) -> Column:
    """Text read as a decimal number, truncated toward zero to a 32-bit int ('92.9' -> 92)."""
    return _truncated(c, "int")


def to_long(c) -> Column:
    """Text read as a decimal number, truncated toward zero to a 64-bit integer."""
    return _truncated(c, "bigint")


def parse_date(c) -> Column:
    """ISO date text to a date; a bare year means 1 January; impossible dates and junk give null."""
    t = strip(c)
    return F.when(t.rlike(_DATE), t.try_cast("date"))


def release_year(c) -> Column:
    """Calendar year of a date."""
    return F.year(_col(c))
