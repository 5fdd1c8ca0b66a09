"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_symbol(c: str | Column) -> Column:
    """An instrument symbol with surrounding spaces removed and letters upper-cased; null stays null."""
    return F.upper(F.trim(col(c)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional seconds (negative when ``end`` is earlier)."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(1_000_000.0)


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    diff = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.floor(diff / F.lit(1_000_000)).cast("long")


def strip_whitespace(c: str | Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def is_blank(c: str | Column) -> Column:
    return F.regexp_like(col(c), F.lit(r"^\s*$"))
