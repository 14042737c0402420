"""Strict text-to-value parsers built from Spark column expressions.

Each returns null for text that does not match, so callers can route such
rows to a quarantine instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# English month abbreviation, day without a leading zero, four-digit year: "Jan 1 2000".
MONTH_DAY_YEAR_PATTERN = r"^[A-Z][a-z]{2} [1-9][0-9]? [0-9]{4}\z"
# ISO-8601 date-time with a zone ("Z" or "+hh:mm"), fractional seconds optional.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """Optional minus sign then ASCII digits, within 32 bits; else null."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def strict_long(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def truncated_int(c: Column | str) -> Column:
    """Integer, or decimal truncated toward zero, white space around ignored.

    ``1.5`` gives 1, ``-3.7`` gives -3; ``1e3``, ``n/a`` and values beyond
    32 bits give null.
    """
    c = _col(c)
    integer_part = F.regexp_extract(c, r"^\s*(-?[0-9]+)(\.[0-9]+)?\s*$", 1)
    return F.when(integer_part != "", integer_part.try_cast("int"))


def strict_decimal(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def strict_iso_date(c: Column | str) -> Column:
    """``yyyy-mm-dd`` naming a real calendar day; else null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def month_day_year_date(c: Column | str) -> Column:
    """``Mmm d yyyy`` (``Jan 1 2000``) naming a real calendar day; else null."""
    c = _col(c)
    return F.when(c.rlike(MONTH_DAY_YEAR_PATTERN), F.try_to_date(c, "MMM d yyyy"))


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 date-time with an explicit zone, as the instant it denotes."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def epoch_millis(c: Column | str) -> Column:
    """Epoch milliseconds (a long) as a timestamp."""
    return F.timestamp_millis(_col(c))


def token(tokens: Column, i: int) -> Column:
    """0-based token of a split array, null past the end."""
    return F.get(tokens, i)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)
