"""Parsing of untyped export text into typed values, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings read as a boolean (compared after trimming and lower-casing).
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
FALSE_WORDS = ["f", "false", "n", "no", "0"]


def strict_boolean(col: Column, what: str = "value") -> Column:
    """Read t/f text (and the usual boolean spellings) as a boolean.

    NULL stays NULL. Any other text raises an error when the row is
    evaluated, so a bad value fails the job instead of turning into NULL.
    """
    word = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return (
        F.when(col.isNull(), F.lit(None).cast("boolean"))
        .when(word.isin(TRUE_WORDS), F.lit(True))
        .when(word.isin(FALSE_WORDS), F.lit(False))
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid boolean {what}: "), col)).cast("boolean"))
    )


def parse_id(col: Column) -> Column:
    """Read id text as a 64-bit integer.

    Surrounding spaces are ignored. A decimal form whose value is whole, such
    as ``123.0``, is that integer. Anything else (``n/a``, ``1.5``, empty,
    NULL) gives NULL.
    """
    text = F.trim(col)
    whole = F.regexp_extract(text, r"^[+-]?\d+", 0).try_cast("bigint")
    return F.when(text.rlike(r"^[+-]?\d+(\.0*)?\z"), whole)


def parse_review_time(col: Column) -> Column:
    """Read review date text as a UTC timestamp.

    The text must start with year-month-day. ``YYYY-MM-DD`` is midnight UTC and
    ``YYYY-MM-DD HH:MM:SS`` is that instant; impossible calendar dates, other
    text, empty and NULL give NULL. Expects the session time zone to be UTC.
    """
    text = F.trim(col)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), text.try_cast("timestamp"))


def has_content(col: Column) -> Column:
    """True when the text holds a character other than a Unicode space separator.

    NULL, empty text and text made only of spaces or no-break spaces are
    false; a lone tab is content.
    """
    return F.coalesce(col.rlike(r"[^\p{Zs}]"), F.lit(False))


def is_blank(col: Column) -> Column:
    """True for non-NULL text that is empty or only Unicode space separators."""
    return col.isNotNull() & ~col.rlike(r"[^\p{Zs}]")
