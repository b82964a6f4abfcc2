"""Text cleaning as column expressions (all JVM-side, inside codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or
# a bare fraction.  Anything else (T, M, 32F, 1e5, NaN) is not a measurement.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing(c: str | Column, chars: str = "s") -> Column:
    """Removes every trailing occurrence of the flag characters (``31ss`` -> ``31``)."""
    cls = "".join("\\" + ch if ch in "]\\^-" else ch for ch in chars)
    return F.regexp_replace(col_of(c), f"[{cls}]+$", "")


def decimal_or_null(c: str | Column) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else null.

    ``try_cast`` alone would accept ``32F``, ``1d`` and ``NaN``; the pattern
    guard rejects them first.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def decimal_strict(c: str | Column) -> Column:
    """Trimmed text as a double; text that is not a plain decimal number fails the job, null stays null."""
    t = F.trim(col_of(c))
    unreadable = F.raise_error(F.concat(F.lit("not a number: "), t)).cast("double")
    return F.when(t.isNull() | t.rlike(PLAIN_DECIMAL), t.cast("double")).otherwise(unreadable)


def null_if_equals(c: str | Column, sentinel: str) -> Column:
    """The whole trimmed value equal to ``sentinel`` becomes null."""
    t = F.trim(col_of(c))
    return F.when(t != F.lit(sentinel), t)


def replace_whole(c: str | Column, sentinel: str, value: str) -> Column:
    """The whole trimmed value equal to ``sentinel`` becomes ``value``."""
    t = F.trim(col_of(c))
    return F.when(t == F.lit(sentinel), F.lit(value)).otherwise(t)


def normalize_api(c: str | Column, width: int = 10) -> Column:
    """Well number as typed in a sheet -> stored form: trimmed, zero-padded on the left.

    Spreadsheets drop leading zeros; padding restores them.  Values already at
    least ``width`` long are kept whole (``lpad`` alone would cut them).
    """
    t = F.trim(col_of(c))
    return F.when(F.length(t) >= width, t).otherwise(F.lpad(t, width, "0"))


def format_number(c: str | Column) -> Column:
    """A double as exact decimal text; null prints as ``nan``."""
    return F.coalesce(col_of(c).cast("string"), F.lit("nan"))
